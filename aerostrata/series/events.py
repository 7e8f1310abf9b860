"""Event detection in each city's time series: pollution episodes, rain episodes and outliers."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, isnotnull, lit, struct, try_divide

from aerostrata.feeds import POLLUTED_PM2_5
from aerostrata.functions.bands import has_precipitation
from aerostrata.functions.clock import HOUR, MICROSECOND
from aerostrata.functions.stats import peak_order, percent_drop
from aerostrata.operators.joins import broadcast_or_salted_join
from aerostrata.operators.latest import city_hours, get_latest_non_null_hours
from aerostrata.operators.ranks import exact_medians
from aerostrata.operators.timeline import CITY_TIMELINE
from aerostrata.sources.workspace import checkpoint

_EPISODE_COLUMNS = ["city_name", "start_time", "end_time", "hours"]


def find_pollution_episodes(
    silver: DataFrame, threshold: float = POLLUTED_PM2_5, min_hours: int = 3
) -> DataFrame:
    """Find contiguous episodes of PM2.5 above the threshold, with peak and mean wind speed."""
    polluted_hours = city_hours(silver, ["pm2_5", "wind_speed_10m"]).filter(
        col("pm2_5") > threshold
    )
    aggregations = {
        "hours": (lit(1), F.sum),
        "peak": (peak_order("pm2_5"), F.min),
        "pm2_5_sum": (col("pm2_5"), F.sum),
        "wind_sum": (col("wind_speed_10m"), F.sum),
        "wind_hours": (isnotnull("wind_speed_10m").cast("int"), F.sum),
    }
    episodes = CITY_TIMELINE.spells(
        CITY_TIMELINE.in_blocks(polluted_hours), aggregations
    )
    return episodes.filter(col("hours") >= min_hours).select(
        *_EPISODE_COLUMNS,
        (-col("peak.negated")).alias("peak_pm2_5"),
        col("peak.time").alias("peak_time"),
        (col("pm2_5_sum") / col("hours")).alias("avg_pm2_5"),
        try_divide("wind_sum", "wind_hours").alias("avg_wind_speed"),
    )


def rain_washout(silver: DataFrame, margin_hours: int = 3) -> DataFrame:
    """Find contiguous rain episodes, with mean PM2.5 in the hours just before and after each."""

    def mean_between(start: timedelta, end: timedelta) -> Column:
        mean = avg("pm2_5").over(CITY_TIMELINE.between(start, end))
        return struct("time", mean.alias("mean"))

    margin = margin_hours * HOUR
    hours = CITY_TIMELINE.in_blocks(
        city_hours(silver, ["precipitation", "pm2_5"]), margin, margin
    )
    rainy_hours = hours.withColumns(
        {
            "before": mean_between(-margin, -MICROSECOND),
            "after": mean_between(MICROSECOND, margin),
        }
    ).filter(has_precipitation())
    # An episode takes "before" from its first hour and "after" from its last.
    aggregations = {
        "hours": (lit(1), F.sum),
        "total_precipitation": (col("precipitation"), F.sum),
        "before": (col("before"), F.min),
        "after": (col("after"), F.max),
    }
    mean_before = col("before.mean")
    mean_after = col("after.mean")
    return CITY_TIMELINE.spells(rainy_hours, aggregations).select(
        *_EPISODE_COLUMNS,
        "total_precipitation",
        mean_before.alias("pm2_5_before"),
        mean_after.alias("pm2_5_after"),
        percent_drop(mean_before, mean_after).alias("pm25_improvement"),
    )


def find_outliers(
    silver: DataFrame, threshold: float = 6.0, min_hours: int = 24
) -> DataFrame:
    """Find hours with PM2.5 over ``threshold`` median absolute deviations from the city median."""

    def with_median(df: DataFrame, input_column: str, output_column: str) -> DataFrame:
        medians = exact_medians(df, ["city_name"], input_column).filter(
            col("values") >= min_hours
        )
        medians = checkpoint(
            medians.select("city_name", col("median").alias(output_column))
        )
        return broadcast_or_salted_join(df, medians, ["city_name"])

    deviation = col("pm2_5") - col("median_pm2_5")
    hours = with_median(
        checkpoint(get_latest_non_null_hours(silver, "pm2_5")), "pm2_5", "median_pm2_5"
    )
    return (
        with_median(hours.withColumn("distance", F.abs(deviation)), "distance", "mad")
        .withColumn("score", try_divide(deviation, "mad"))
        .filter(F.round(F.abs("score"), 6) > threshold)
        .drop("distance")
    )
