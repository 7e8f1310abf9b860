"""Queries that replay input tables through the streaming jobs in several batches, with restarts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from aerostrata.feeds import AIR_QUALITY
from aerostrata.plans.gold import read_report
from aerostrata.plans.lake import Lake
from aerostrata.reports.effects import HOURLY
from aerostrata.sources.tables import read_history, read_table
from aerostrata.sources.workspace import new_workspace
from aerostrata.streaming.inbox import replay
from aerostrata.streaming.layers import BronzeIngest, FeedJoin, refresh_job
from aerostrata.streaming.monitors import (
    FetchHealth,
    PollutionAlerts,
    RunningStatistics,
)


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh bronze, silver and the reports as responses arrive, and return the hourly reports."""
    root = new_workspace(spark, "lake")
    lake = Lake.under(spark, root)
    responses_df = read_table(spark, data_dir, "feed_responses")
    replay(partial(refresh_job, lake, root), responses_df, arrival="received_at")
    return read_report(lake.gold, HOURLY)


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming air-quality documents to a bronze log exactly once."""
    ingest = BronzeIngest(spark, new_workspace(spark, "bronze-log"), AIR_QUALITY)
    replay(
        ingest.job, read_table(spark, data_dir, "feed_responses"), arrival="received_at"
    )
    return ingest.log.read().drop("batch")


def stream_feed_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the hourly weather and air-quality streams, ignoring duplicate rows."""
    feed_join = FeedJoin(spark, new_workspace(spark, "feed-join"))
    weather_df = read_table(spark, data_dir, "weather_hours")
    replay(
        feed_join.job,
        weather_df,
        read_table(spark, data_dir, "air_quality_hours"),
        arrival="run_at",
    )
    return feed_join.silver.read().drop("batch")


def stream_running_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each city's summary statistics incrementally, without rereading the history."""
    statistics = RunningStatistics(spark, new_workspace(spark, "running-statistics"))
    replay(statistics.job, read_history(spark, data_dir), arrival="run_at")
    return statistics.read()


def stream_pollution_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on very high PM2.5 forecasts, deactivating alerts when a later run is within the limit."""
    alerts = PollutionAlerts(spark, new_workspace(spark, "pollution-alerts"))
    replay(alerts.job, read_history(spark, data_dir), arrival="run_at")
    return alerts.read()


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor each feed's failure rate and late responses in sliding three-hour windows."""
    health = FetchHealth(spark, new_workspace(spark, "fetch-health"))
    replay(
        health.job, read_table(spark, data_dir, "feed_responses"), arrival="received_at"
    )
    return health.read()
