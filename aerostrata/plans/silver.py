"""Silver layer: merge each run's feeds into a single table that accumulates all runs."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, count_distinct, pmod

from aerostrata.feeds import Feed
from aerostrata.operators.execution import (
    collect_small,
    run_concurrently,
    distinct_dates,
)
from aerostrata.operators.joins import Scope, is_hot_key, estimate_num_partitions
from aerostrata.operators.latest import get_latest_runs
from aerostrata.operators.merge import (
    RUN_KEY,
    merge_feeds,
    merge_hours,
    merge_invalid_hours,
    with_valid_time,
)
from aerostrata.plans.lake import Lake
from aerostrata.plans.strict import fail_on_invalid_rows
from aerostrata.sources.dated import DatePartitionedTable
from aerostrata.sources.tables import create_small_df


def build_silver(
    lake: Lake,
    bronze_dfs: Sequence[DataFrame],
    strict: bool = False,
    scope: Scope | None = None,
) -> None:
    """Join one bronze DataFrame per merged feed into silver, quarantining rows with invalid times.

    The output replaces existing rows within ``scope`` (default: the runs of the first feed), so a
    retried run overwrites only its own rows. In strict mode, an invalid time raises instead.
    """
    is_single_partition = scope is not None and len(scope.parts) == 1
    required = bronze_dfs[: len(lake.required_feeds)]
    optional = bronze_dfs[len(lake.required_feeds) :]
    scope = scope or Scope(bronze_dfs[0].select(RUN_KEY))
    # A second, highly selective scan is cheaper than caching the whole join.
    invalid = merge_invalid_hours(required)
    if strict:
        fail_on_invalid_rows(
            invalid.select("city_name", "run_at", "time"),
            "Invalid times",
            lake.offenders_dir,
        )
    run_concurrently(
        partial(
            lake.silver.replace,
            merge_hours(required, optional),
            scope,
            arranged=is_single_partition,
        ),
        partial(lake.silver_quarantine.replace, invalid, scope),
    )


def add_optional_feed(lake: Lake, feed: Feed, bronze_df: DataFrame) -> None:
    """Backfill the silver columns of one of the lake's optional feeds from its bronze rows.

    Only dates present in ``bronze_df`` are rewritten, atomically. No rows are added or removed, so
    the reports remain valid. This also works for runs whose other bronze rows no longer exist.
    """
    feed_index = lake.merged_feeds.index(feed, len(lake.required_feeds))
    offset_from_end = sum(len(f.indicators) for f in lake.merged_feeds[feed_index:])
    feed_cols = lake.silver.schema.names[-offset_from_end:][: len(feed.indicators)]
    aliased_cols = (
        col(name).alias(column) for name, column in zip(feed.indicators, feed_cols)
    )
    dates = distinct_dates(bronze_df)
    existing = lake.silver.read(dates).drop(*feed_cols)
    feed_df = with_valid_time(
        bronze_df.select(*RUN_KEY, "city_name", "time", *aliased_cols)
    )
    lake.silver.overwrite_partitions(merge_feeds([existing], [feed_df]), dates)


def append_new_runs(
    silver: DatePartitionedTable, bronze_dfs: Sequence[DataFrame]
) -> None:
    """Append the runs not yet in silver, leaving existing runs and their files unchanged.

    Pending runs are recorded in a write-ahead log. If a job fails after a partial write, the next
    job finds the log and rewrites those runs instead of treating them as complete.
    """

    def write_pending_runs() -> None:
        scope = Scope(silver.spark.read.parquet((wal_dir / "runs").uri))
        if scope.dates:
            filtered_dfs = (df.filter(col("ds").isin(scope.dates)) for df in bronze_dfs)
            silver.replace(
                merge_hours([scope.inside(df) for df in filtered_dfs]), scope
            )
        silver.root.retire("_appending")

    wal_dir = silver.root / "_appending"
    if wal_dir.exists():
        write_pending_runs()
    with silver.root.staging() as staging_dir:
        incoming_runs = bronze_dfs[0].select(RUN_KEY).distinct()
        existing_runs = (
            silver.read(silver.parts_of(incoming_runs)).select(RUN_KEY).distinct()
        )
        incoming_runs.join(existing_runs, RUN_KEY, "anti").write.parquet(
            (staging_dir / "runs").uri
        )
        staging_dir.move_to(wal_dir)
    write_pending_runs()


def compact(silver_df: DataFrame, target: DatePartitionedTable) -> None:
    """Write the deduplicated rows of the latest run for each date and city to ``target``.

    The number of tasks per date scales with its row count. Identical rows hash to the same task,
    which deduplicates and writes them, so task size stays bounded as the table grows.
    """
    row_counts = dict(collect_small(silver_df.groupBy("ds").count()))
    latest = get_latest_runs(silver_df)
    is_hot = is_hot_key(silver_df, silver_df.columns)
    # Deduplicate heavily repeated rows map-side first, so they do not all shuffle to one task.
    pre_deduplicated = latest.filter(~is_hot).unionByName(
        latest.filter(is_hot).distinct()
    )
    deduplicated = (
        _repartition_by_date(pre_deduplicated, row_counts)
        .distinct()
        .select(silver_df.columns)
    )
    target.overwrite_partitions(deduplicated, sorted(row_counts), arranged=True)


def summarize_runs(silver_df: DataFrame) -> DataFrame:
    """Return each run's row and city counts, forecast range, and mean PM2.5 and temperature."""
    return silver_df.groupBy(RUN_KEY).agg(
        count("*").alias("row_count"),
        count_distinct("city_name").alias("cities"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        avg("pm2_5").alias("avg_pm2_5"),
        avg("temperature_2m").alias("avg_temperature_2m"),
    )


def _repartition_by_date(df: DataFrame, row_counts: Mapping[date, int]) -> DataFrame:
    """Hash each date's rows into its own range of partitions, adding the ID as ``_task``."""
    partition_counts = [
        estimate_num_partitions(row_count) for row_count in row_counts.values()
    ]
    ranges = list(
        zip(row_counts, accumulate(partition_counts, initial=0), partition_counts)
    )
    ranges_df = create_small_df(
        df.sparkSession, ranges, "ds date, _first_task int, _tasks int"
    )
    partition_id = col("_first_task") + pmod(F.hash(*df.columns), col("_tasks"))
    assigned_df = df.join(broadcast(ranges_df), "ds").select(
        *df.columns, partition_id.alias("_task")
    )
    return assigned_df.repartitionById(max(sum(partition_counts), 1), "_task")
