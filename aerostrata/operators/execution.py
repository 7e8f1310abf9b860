"""Helpers for jobs that run multiple Spark actions."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, spark_partition_id

# Large enough for settings, model parameters or a century of hourly rows.
MAX_SMALL_ROWS = 1_000_000

# A date and an hour of the day, from 0 to 23.
Hour = tuple[date, int]


def collect_small(df: DataFrame, limit: int = MAX_SMALL_ROWS) -> list[Row]:
    """Collect a small DataFrame, raising rather than truncating if it exceeds ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} rows of {', '.join(df.columns)}")
    return rows


def distinct_dates(df: DataFrame, column: str = "ds") -> list[date]:
    """Return the distinct dates in a column, in ascending order."""
    return sorted(row[0] for row in collect_small(df.select(column).distinct()))


def ensure_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition before expensive work, but only if the scan would leave half the cores idle.

    The check stops at the first row of a high-numbered partition, so its cost does not grow with
    the table.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    partition_ids_df = df.select(spark_partition_id().alias("split"))
    needs_repartition = partition_ids_df.filter(
        col("split") >= num_cores // 2
    ).isEmpty()
    return df.repartition(num_cores, key) if needs_repartition else df


def run_concurrently(*actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently to make use of otherwise idle cores."""
    inherit_job_group = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(inherit_job_group(action)) for action in actions]
        return [future.result() for future in futures]
