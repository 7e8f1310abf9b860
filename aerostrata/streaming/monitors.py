"""Streaming jobs that publish statistics, alerts and feed health metrics."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    stddev_samp,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from aerostrata.functions.clock import DAY, HOUR, forecast_day, start_of_hour
from aerostrata.functions.stats import snap_to_zero
from aerostrata.operators.execution import run_concurrently, distinct_dates
from aerostrata.reports.statistics import unpivot_metrics
from aerostrata.sources.dated import DatePartitionedTable
from aerostrata.sources.paths import StoragePath
from aerostrata.sources.tables import (
    RESPONSES_SCHEMA,
    SILVER_SCHEMA,
    create_empty_df,
    make_schema,
    with_columns,
)
from aerostrata.sources.workspace import checkpoint
from aerostrata.streaming.batch_log import BatchLog
from aerostrata.streaming.inbox import for_each_batch, read_inbox


class RunningStatistics:
    """Maintains summary statistics per city and metric as running aggregates in the state store."""

    SCHEMA = make_schema(
        city_name="string",
        metric="string",
        count="long",
        null_count="long",
        **dict.fromkeys(["mean", "std", "min", "max"], "double"),
        last_run_at="timestamp_ntz",
    )

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._published = StoragePath(spark, f"{folder}/statistics")

    def job(self, inbox: str) -> DataStreamWriter:
        """Build the streaming job that aggregates silver rows from ``inbox``."""
        metrics_df = unpivot_metrics(
            read_inbox(self.spark, inbox, SILVER_SCHEMA), ["city_name", "run_at"]
        )
        stats_df = metrics_df.groupBy("city_name", "metric").agg(
            count("value").alias("count"),
            count_if(isnull("value")).alias("null_count"),
            snap_to_zero(avg("value")).alias("mean"),
            snap_to_zero(stddev_samp("value")).alias("std"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
            F.max("run_at").alias("last_run_at"),
        )
        return for_each_batch(stats_df, self.folder, self._publish).outputMode(
            "complete"
        )

    def read(self) -> DataFrame:
        """Return the statistics as of the latest micro-batch."""
        if not self._published.names():
            return create_empty_df(self.spark, self.SCHEMA)
        return (
            self.spark.read.schema(self.SCHEMA)
            .parquet(self._published.uri)
            .to(self.SCHEMA)
        )

    def _publish(self, stats_df: DataFrame, _: int) -> None:
        # Unlike a full overwrite, dynamic partition overwrite keeps the data readable during the write.
        writer = stats_df.withColumn("edition", lit("latest")).write.partitionBy(
            "edition"
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self._published.uri, "overwrite"
        )


class PollutionAlerts:
    """Raises an alert when a run forecasts PM2.5 above the limit for a city and day.

    The alert is ``active`` while the latest run for that day exceeds the limit, and is retained after.
    Each micro-batch is merged into one stored row per city and day, so earlier runs are not reread.
    """

    WARNINGS = make_schema(
        ds="date", run_at="timestamp_ntz", city_name="string", day="date"
    )
    SCHEMA = make_schema(
        city_name="string",
        day="date",
        raised_at="timestamp_ntz",
        warning_runs="long",
        worst_pm2_5="double",
        latest_run_at="timestamp_ntz",
        latest_pm2_5="double",
        active="boolean",
    )

    def __init__(self, spark: SparkSession, folder: str, limit: float = 50.0):
        self.spark = spark
        self.folder = folder
        self.limit = limit
        storage_schema = with_columns(self.SCHEMA, batch="long")
        self._days = DatePartitionedTable(
            spark, f"{folder}/alerts", storage_schema, ("day",)
        )
        self._warnings = BatchLog(spark, f"{folder}/warnings", self.WARNINGS)

    def job(self, inbox: str) -> DataStreamWriter:
        """Build the streaming job that reads silver rows from ``inbox``."""
        return for_each_batch(
            read_inbox(self.spark, inbox, SILVER_SCHEMA), self.folder, self.on_batch
        )

    def read(self) -> DataFrame:
        """Return the alerts as of the latest micro-batch."""
        return self._days.read().filter(col("warning_runs") > 0).drop("batch")

    def on_batch(self, silver_df: DataFrame, batch_id: int) -> None:
        """Log warnings not seen in earlier batches and upsert the affected forecast days."""
        key_cols = self.WARNINGS.names
        exceeds_limit = col("peak") > self.limit
        readings_df = silver_df.filter(isnotnull("pm2_5")).select(
            col("run_at").cast("date").alias("ds"),
            "run_at",
            "city_name",
            forecast_day(),
            "pm2_5",
        )
        batch_hours = self._warnings.hours_of(readings_df)
        peaks_df = checkpoint(
            readings_df.groupBy(key_cols)
            .agg(F.max("pm2_5").alias("peak"))
            .join(self._warnings.before(batch_id, batch_hours), key_cols, "left")
            .select(
                *key_cols, "peak", (exceeds_limit & isnull("batch")).alias("is_news")
            )
        )
        updates_df = peaks_df.select(
            "city_name",
            "day",
            when(exceeds_limit, col("run_at")).alias("raised_at"),
            col("is_news").cast("long").alias("warning_runs"),
            col("peak").alias("worst_pm2_5"),
            col("run_at").alias("latest_run_at"),
            col("peak").alias("latest_pm2_5"),
        )
        existing_df = self._days.read(distinct_dates(peaks_df, "day"))
        combined_df = existing_df.unionByName(updates_df, allowMissingColumns=True)
        run_concurrently(
            partial(
                self._warnings.write, peaks_df.filter("is_news"), batch_id, batch_hours
            ),
            partial(
                self._days.overwrite_partitions, self._folded(combined_df, batch_id)
            ),
        )

    def _folded(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Merge rows per city and day. Only the count is not idempotent, so a replay reuses it."""
        existing_count = F.max(when(col("batch") == batch_id, col("warning_runs")))
        latest = F.max(struct("latest_run_at", "latest_pm2_5"))
        return df.groupBy("city_name", "day").agg(
            F.min("raised_at").alias("raised_at"),
            coalesce(existing_count, F.sum("warning_runs")).alias("warning_runs"),
            F.max("worst_pm2_5").alias("worst_pm2_5"),
            *(latest[name].alias(name) for name in ("latest_run_at", "latest_pm2_5")),
            (latest["latest_pm2_5"] > self.limit).alias("active"),
            lit(batch_id).alias("batch"),
        )


class FetchHealth:
    """Counts failed and late responses per feed in three-hour windows that slide every hour."""

    WINDOW = timedelta(hours=3)
    RECEIPTS = make_schema(
        response_id="long",
        feed="string",
        run_at="timestamp_ntz",
        received_at="timestamp_ntz",
        status="integer",
        day="date",
    )
    COUNTS = dict.fromkeys(
        ["responses", "failures", "timeouts", "throttled", "late"], "long"
    )
    HOURS = make_schema(feed="string", hour="timestamp_ntz", **COUNTS, day="date")
    SCHEMA = make_schema(
        feed="string",
        window_start="timestamp_ntz",
        **COUNTS,
        failure_rate="double",
        day="date",
    )

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._windows = DatePartitionedTable(
            spark, f"{folder}/windows", self.SCHEMA, ("day",)
        )
        self._receipts = BatchLog(
            spark, f"{folder}/receipts", self.RECEIPTS, "day", "received_at"
        )
        self._hours = DatePartitionedTable(
            spark, f"{folder}/hours", self.HOURS, ("day",)
        )

    def job(self, inbox: str) -> DataStreamWriter:
        """Build the streaming job that reads responses from ``inbox``, pruning the body column."""
        responses_df = read_inbox(self.spark, inbox, RESPONSES_SCHEMA).drop("body")
        return for_each_batch(responses_df, self.folder, self.on_batch)

    def read(self) -> DataFrame:
        """Return the windows as of the latest micro-batch, including those that are still open."""
        return self._windows.read().drop("day")

    def on_batch(self, responses_df: DataFrame, batch_id: int) -> None:
        """Log response metadata, recompute the affected hourly counts and roll them up into windows."""
        receipts_df = responses_df.withColumn("day", col("received_at").cast("date"))
        batch_hours = self._receipts.hours_of(receipts_df)
        self._receipts.write(receipts_df, batch_id, batch_hours)
        batch_days = {day for day, _ in batch_hours}
        updates_df = self._count(
            self._receipts.read(batch_hours).drop("batch").distinct()
        )
        # Counts never decrease, so the max of an hour's stored and recomputed count is current.
        max_counts = (F.max(name).alias(name) for name in self.COUNTS)
        combined_df = self._hours.read(batch_days).unionByName(updates_df)
        self._hours.overwrite_partitions(
            combined_df.groupBy("feed", "hour", "day").agg(*max_counts)
        )
        # Windows cross midnight: a response can affect the previous day's windows, and
        # recomputing a day's windows requires the next day's counts.
        affected_days = batch_days | {day - DAY for day in batch_days}
        windows_df = self._windows_from(
            self._hours.read(affected_days | {day + DAY for day in affected_days})
        )
        self._windows.overwrite_partitions(
            windows_df.filter(col("day").isin(affected_days))
        )

    def _count(self, receipts_df: DataFrame) -> DataFrame:
        status = col("status")
        hour = start_of_hour(col("received_at")).alias("hour")
        return receipts_df.groupBy("feed", hour, "day").agg(
            count("*").alias("responses"),
            count_if(~status.eqNullSafe(200)).alias("failures"),
            count_if(status.isNull()).alias("timeouts"),
            count_if(status == 429).alias("throttled"),
            count_if(col("received_at") > col("run_at") + lit(HOUR)).alias("late"),
        )

    def _windows_from(self, hourly_df: DataFrame) -> DataFrame:
        window_starts = [
            col("hour") - lit(offset * HOUR) for offset in range(self.WINDOW // HOUR)
        ]
        return (
            hourly_df.withColumn("window_start", explode(array(window_starts)))
            .groupBy("feed", "window_start")
            .agg(*(F.sum(name).alias(name) for name in self.COUNTS))
            .withColumn("failure_rate", col("failures") / col("responses"))
            .withColumn("day", col("window_start").cast("date"))
        )
