"""Time-series queries, each reading from a directory of input tables."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.functions.clock import DAY, forecast_day
from aerostrata.series import events, fallback, gaps, revisions, windows
from aerostrata.sources.dated import DatePartitionedTable
from aerostrata.sources.tables import read_history, read_table
from aerostrata.sources.workspace import new_workspace


def missing_hour_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps in each city's hourly series where no run reported PM2.5."""
    return gaps.missing_hours(read_history(spark, data_dir))


def fill_short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Produce each city's hourly PM2.5 series with gaps of up to six hours interpolated."""
    return gaps.fill_short_gaps(read_history(spark, data_dir))


def rolling_air_quality_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling 24-hour particulate and 8-hour ozone means used to assess air quality."""
    return windows.rolling_means(read_history(spark, data_dir))


def lagged_weather_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate wind and rain with PM2.5 at hourly lags to show how long their effect lasts."""
    return windows.lagged_correlations(read_history(spark, data_dir))


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's high PM2.5 episodes of three or more hours, with peak and mean wind."""
    return events.find_pollution_episodes(read_history(spark, data_dir))


def rain_event_washout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare PM2.5 just before and just after every rain episode."""
    return events.rain_washout(read_history(spark, data_dir))


def pm25_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours whose PM2.5 is an outlier for their city."""
    return events.find_outliers(read_history(spark, data_dir))


def forecast_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the temperature forecasts with validity periods for point-in-time queries."""
    history = revisions.build_revision_history(read_history(spark, data_dir))
    history_with_day = history.withColumn("day", forecast_day())
    table = DatePartitionedTable(
        spark, new_workspace(spark, "revisions"), history_with_day.schema, ("day",)
    )
    table.overwrite_partitions(history_with_day)
    return table.read().drop("day")


def forecast_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored forecast versions as of 06:00 four days before the latest date."""
    latest_date = read_history(spark, data_dir).agg(F.max("ds")).first()[0] or date.max
    as_of_time = datetime.combine(latest_date - 4 * DAY, time(6))
    return revisions.get_versions_as_of(
        forecast_revision_history(spark, data_dir), as_of_time
    )


def forecast_drift_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far earlier forecasts deviate from the final one, by days of lead time."""
    return revisions.drift_by_lead_time(read_history(spark, data_dir))


def merge_with_last_good_air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep every weather hour in the merge, falling back to air quality up to one day old."""
    weather = read_table(spark, data_dir, "weather_hours")
    air_quality = read_table(spark, data_dir, "air_quality_hours")
    return fallback.merge_with_last_good_air_quality(weather, air_quality)
