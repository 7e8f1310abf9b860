"""Tests for merging feeds and maintaining the tables derived from the merged rows."""

import random

import pytest
from pyspark.sql.functions import input_file_name

from aerostrata.feeds import INDICATORS
from aerostrata.operators import joins
from aerostrata.operators.latest import city_hours
from aerostrata.operators.merge import merge_feeds
from aerostrata.plans import serving, silver
from aerostrata.plans.strict import BadInputError
from aerostrata.quality.ranges import quarantine_by_range
from aerostrata.reports.cities import daily_summary
from aerostrata.sources.dated import DatePartitionedTable
from aerostrata.sources.paths import StoragePath
from aerostrata.sources.tables import SILVER_SCHEMA, read_history
from tests.support import (
    assert_same_rows,
    at,
    make_bronze_row,
    get_file_mtimes,
    silver_row,
    table,
    values,
)


def make_bronze_tables(spark, *rows):
    return [table(spark, name, rows) for name in ("weather_hours", "air_quality_hours")]


def test_merge_preserves_single_feed_and_suffixes_duplicate_columns(spark):
    soil = table(spark, "soil_hours", [make_bronze_row()]).drop(
        "soil_temperature", "soil_moisture"
    )

    assert_same_rows(merge_feeds([soil]), soil)
    assert merge_feeds([soil] * 3).columns == [
        *soil.columns,
        "precipitation_right",
        "precipitation_right_right",
    ]


def test_duplicate_join_keys_fan_out_only_within_a_run(spark, lake):
    silver.build_silver(
        lake,
        make_bronze_tables(
            spark, make_bronze_row(), make_bronze_row(), make_bronze_row(run=1)
        ),
    )

    assert values(lake.silver.read(), "run_at") == [at(0)] * 4 + [at(1)]


def test_invalid_timestamps_are_quarantined_or_raise_in_strict_mode(spark, lake):
    bronze = make_bronze_tables(
        spark,
        make_bronze_row(),
        make_bronze_row(time="n/a"),
        make_bronze_row(time=None),
    )
    with pytest.raises(BadInputError, match="Alba .* n/a"):
        silver.build_silver(lake, bronze, strict=True)

    silver.build_silver(lake, bronze)

    assert values(lake.silver.read(), "time") == [at(0)]
    assert values(lake.silver_quarantine.read(), "time") == ["n/a"]


def test_new_run_appends_files_and_retry_overwrites_its_rows(spark, lake, tmp_path):
    partition_dir = tmp_path / "silver/hours/ds=2025-03-29"
    silver.build_silver(lake, make_bronze_tables(spark, make_bronze_row(run=0)))
    initial_mtimes = get_file_mtimes(partition_dir)

    silver.build_silver(
        lake,
        make_bronze_tables(
            spark, make_bronze_row(run=1), make_bronze_row(hour=5, run=1)
        ),
    )
    assert initial_mtimes.items() < get_file_mtimes(partition_dir).items()

    silver.build_silver(
        lake, make_bronze_tables(spark, make_bronze_row(run=1, ozone=9))
    )
    assert values(lake.silver.read(), "run_at", "ozone") == [(at(0), 1), (at(1), 9)]


def test_append_preserves_existing_runs_and_files(spark, lake, tmp_path):
    partition_dir = tmp_path / "silver/hours/ds=2025-03-29"
    lake.silver.append(table(spark, "silver_history", [silver_row()]))
    initial_mtimes = get_file_mtimes(partition_dir)

    for _ in range(2):
        bronze = make_bronze_tables(
            spark, make_bronze_row(ozone=9), make_bronze_row(run=1, ozone=9)
        )
        silver.append_new_runs(lake.silver, bronze)

    assert values(lake.silver.read(), "run_at", "ozone") == [(at(0), 1), (at(1), 9)]
    assert initial_mtimes.items() < get_file_mtimes(partition_dir).items()


def test_retry_completes_partially_appended_run(spark, lake, monkeypatch):
    def append_one_row_then_fail(target, df, arranged):
        append(target, df.limit(1), arranged)
        raise InterruptedError

    bronze = make_bronze_tables(spark, make_bronze_row(), make_bronze_row(hour=1))
    append = DatePartitionedTable.append
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DatePartitionedTable, "append", append_one_row_then_fail)
        silver.append_new_runs(lake.silver, bronze)

    silver.append_new_runs(lake.silver, bronze)

    assert values(lake.silver.read(), "time") == [at(0), at(1)]


def test_compaction_is_idempotent_and_writes_one_file_per_date(
    spark, tmp_path, awkward
):
    compacted = DatePartitionedTable(spark, str(tmp_path), SILVER_SCHEMA)
    silver.compact(read_history(spark, awkward), compacted)
    first_pass = compacted.read().toArrow()

    silver.compact(compacted.read(), compacted)

    assert_same_rows(compacted.read(), first_pass)
    assert len(compacted.read().inputFiles()) == len(compacted.dates())


@pytest.mark.parametrize(
    "hot_rows", [50, joins.HOT_ROWS], ids=["hot copies", "few copies"]
)
def test_compaction_splits_only_large_date_partitions(
    spark, tmp_path, monkeypatch, hot_rows
):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 300)
    monkeypatch.setattr(joins, "HOT_ROWS", hot_rows)
    expected = [silver_row(run=1, ozone=value, pm10=None) for value in range(1000)]
    expected += [silver_row(run=24, hour=hour) for hour in range(20)]
    rows = expected + expected[:100] + expected[:1] * 60 + [silver_row(hour=7)]
    compacted = DatePartitionedTable(spark, str(tmp_path), SILVER_SCHEMA)

    silver.compact(table(spark, "silver_history", rows), compacted)

    assert_same_rows(compacted.read(), table(spark, "silver_history", expected))
    files = compacted.read().select("ds", input_file_name().alias("file"))
    rows_per_file = files.groupBy("ds", "file").count()
    assert values(rows_per_file, "ds") == [at(0).date()] * 4 + [at(24).date()]
    assert max(values(rows_per_file, "count")) <= 300


def test_serving_upsert_is_idempotent_and_order_independent(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        silver_row(
            rng.choice("AB"), 9 * rng.randrange(8), rng.randrange(3), ozone=ozone
        )
        for ozone in rng.choices([None, 1, 2], k=60)
    ]
    forecasts = serving.open_current_forecast_table(spark, str(tmp_path))

    for batch in (rows[40:], rows[:3], rows[3:40], rows[:3]):
        serving.upsert_forecasts(forecasts, table(spark, "silver_history", batch))

    assert_same_rows(
        forecasts.read(), city_hours(table(spark, "silver_history", rows), INDICATORS)
    )


def test_hourly_analyses_accept_the_serving_table_in_place_of_silver(
    spark, awkward, tmp_path
):
    history = read_history(spark, awkward)
    forecasts = serving.open_current_forecast_table(spark, str(tmp_path))

    serving.upsert_forecasts(forecasts, history)

    assert_same_rows(daily_summary(forecasts.read()), daily_summary(history))


def test_interrupted_upsert_leaves_serving_table_unchanged(
    spark, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    forecasts = serving.open_current_forecast_table(spark, str(tmp_path))
    serving.upsert_forecasts(forecasts, table(spark, "silver_history", [silver_row()]))
    updates = table(spark, "silver_history", [silver_row(run=1, ozone=None)])

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoragePath, "move_to", raise_interrupted)
        serving.upsert_forecasts(forecasts, updates)
    assert values(forecasts.read(), "ozone") == [1]

    serving.upsert_forecasts(forecasts, updates)
    assert values(forecasts.read(), "ozone") == [None]


def test_clean_and_quarantined_union_equals_input_when_limits_change(
    spark, awkward, tmp_path
):
    history = read_history(spark, awkward)
    clean_dir = str(tmp_path / "clean")
    quarantine_dir = str(tmp_path / "quarantine")

    for limits in ({"ozone": (0, 20)}, {}):
        quarantined = quarantine_by_range(history, limits, clean_dir, quarantine_dir)

        assert quarantined.isEmpty() == (not limits)
        combined = quarantined.drop("violations").unionByName(
            spark.read.parquet(clean_dir)
        )
        assert_same_rows(combined, history)
