"""Tests for query plans specific to large or skewed data, and invariants shared by all plans."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from aerostrata.catalog import get_all_queries
from aerostrata.operators import joins, ranks
from aerostrata.operators.execution import ensure_parallelism
from aerostrata.operators.merge import merge_feeds
from aerostrata.plans import bronze
from aerostrata.sources.workspace import get_shared_folder
from tests.support import assert_same_rows, at, silver_row, run_named_sql, table

QUERIES = get_all_queries()


@pytest.fixture
def as_if_large(monkeypatch, configure):
    """Lower size thresholds so inputs count as too large to broadcast or fit in one task."""
    monkeypatch.setattr(bronze, "CHECKPOINTED_RESPONSES", 0)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "HOT_ROWS", 50)
    monkeypatch.setattr(ranks, "IN_MEMORY_VALUES", 250)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("listed", [0, joins.LISTED_HOT_KEYS], ids=["all", "some"])
@pytest.mark.parametrize(
    "name",
    [
        "forecast_revision_history",
        "forecast_drift_by_lead",
        "merge_with_last_good_air_quality",
        "run_to_run_changes",
    ],
)
def test_hot_key_plans_match_reference_sql(spark, awkward, monkeypatch, name, listed):
    monkeypatch.setattr(joins, "HOT_ROWS", 4)
    monkeypatch.setattr(joins, "LISTED_HOT_KEYS", listed)

    assert_same_rows(QUERIES[name](spark, awkward), run_named_sql(name, awkward))


def test_hot_key_is_detected_and_salted_across_partitions(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(joins, "HOT_ROWS", 50_000)
    df = spark.range(300_000).withColumn("key", expr("if(id % 3 = 0, 0, id % 999)"))

    joined = joins.salted_join(df, df.groupBy("key").count(), ["key"])

    assert df.filter(joins.is_hot_key(df, ["key"])).select(
        "key"
    ).distinct().collect() == [(0,)]
    partition_sizes = joined.groupBy(spark_partition_id()).count()
    assert partition_sizes.agg(F.sum("count"), F.max("count") < 65_000).first() == (
        300_000,
        True,
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("rows_per_task, sorts", [(100, False), (1, True)])
def test_join_sorts_only_when_lookup_exceeds_task_capacity(
    spark, as_if_large, monkeypatch, plan_of, how, rows_per_task, sorts
):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", rows_per_task)
    df = spark.range(600).selectExpr(
        "if(id % 3 = 0, 0, nullif(id % 100, 1)) AS key", "id"
    )
    lookup = spark.range(60).selectExpr("nullif(id % 50, 2) AS key", "id AS value")

    joined = joins.broadcast_or_salted_join(df, lookup, ["key"], how)

    assert ("Sort" in plan_of(joined)) == sorts
    assert_same_rows(joined, df.join(lookup, "key", how))


@pytest.mark.parametrize("feeds, hot_feed", [(2, 0), (2, 1), (3, 0), (3, 2)])
def test_merge_uses_aqe_skew_join(
    spark, as_if_large, configure, plan_of, feeds, hot_feed
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )
    keys = ["0 AS ds", "0 AS run_at", "0 AS city_name"]
    tables = [spark.range(500).selectExpr(*keys, "id AS time")] * feeds
    tables[hot_feed] = spark.range(150_000).selectExpr(
        *keys, "if(id < 500, id, 0) AS time", "id"
    )
    merged = merge_feeds(tables)

    assert len(merged.collect()) == 150_000
    assert "skew=true" in plan_of(merged)


@pytest.mark.parametrize(
    "name, columns",
    [
        ("wind_effect", {"wind_speed_10m", "pm10", "pm2_5", "ozone"}),
        ("missing_hour_gaps", {"city_name", "time", "pm2_5"}),
        ("fill_short_gaps", {"city_name", "time", "run_at", "pm2_5"}),
        ("feed_freshness", {"city_name", "feed", "run_at", "status"}),
        ("join_loss_audit", {"ds", "run_at", "city_name", "time"}),
    ],
)
def test_scans_prune_unused_columns(spark, sample, plan_of, name, columns):
    schemas = re.findall(
        "ReadSchema: struct<(.*)>", plan_of(QUERIES[name](spark, sample))
    )

    assert set(re.findall(r"(\w+):", ",".join(schemas))) == columns


@pytest.mark.parametrize("name", ["flatten_any_indicators", "schema_drift_report"])
def test_hourly_arrays_are_parsed_once_and_in_the_jvm(spark, sample, plan_of, name):
    plan = plan_of(QUERIES[name](spark, sample))

    assert plan.count("StructField(hourly,MapType") == 1 and "Python" not in plan


def test_ensure_parallelism_repartitions_only_scans_with_few_splits(spark):
    cores = spark.sparkContext.defaultParallelism
    serial, parallel = (
        spark.range(1000 * cores, numPartitions=splits) for splits in (1, cores)
    )

    assert (
        ensure_parallelism(serial, "id").select(spark_partition_id()).distinct().count()
        == cores
    )
    assert ensure_parallelism(parallel, "id") is parallel


def test_read_lists_only_requested_date_partitions(spark, lake):
    lake.silver.append(
        table(spark, "silver_history", [silver_row(), silver_row(run=24)])
    )

    (file,) = lake.silver.read([at(24).date(), at(99).date()]).inputFiles()

    assert "ds=2025-03-30" in file


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
