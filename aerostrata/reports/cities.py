"""Per-city reports over hourly data deduplicated to the latest run for each city and hour."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    greatest,
    isnotnull,
    lit,
    row_number,
    struct,
    when,
    year,
)

from aerostrata.functions.bands import has_precipitation, wind_sector
from aerostrata.functions.clock import forecast_day
from aerostrata.functions.stats import snap_to_zero, peak_order
from aerostrata.operators.joins import broadcast_or_salted_join
from aerostrata.operators.latest import (
    city_hours,
    daily_pm2_5,
    get_latest_non_null_hours,
)
from aerostrata.sources.workspace import checkpoint

# A daily aggregate is considered reliable when at least 75% of the day's hours have a value.
FULL_DAY_HOURS = 18


def daily_summary(silver: DataFrame) -> DataFrame:
    """Aggregate weather and air-quality metrics per city and day."""
    indicators = [
        "temperature_2m",
        "precipitation",
        "wind_speed_10m",
        "pm2_5",
        "pm10",
        "ozone",
    ]
    return (
        city_hours(silver, indicators)
        .groupBy("city_name", forecast_day())
        .agg(
            count("*").alias("hours"),
            count_if(has_precipitation()).alias("wet_hours"),
            F.min("temperature_2m").alias("min_temperature"),
            snap_to_zero(avg("temperature_2m")).alias("avg_temperature"),
            F.max("temperature_2m").alias("max_temperature"),
            snap_to_zero(F.sum("precipitation")).alias("total_precipitation"),
            F.max("wind_speed_10m").alias("max_wind_speed"),
            snap_to_zero(avg("pm2_5")).alias("avg_pm2_5"),
            snap_to_zero(avg("pm10")).alias("avg_pm10"),
            F.max("ozone").alias("max_ozone"),
            F.min(peak_order("pm2_5"))["time"].alias("peak_pm2_5_time"),
        )
    )


def growing_degree_days(silver: DataFrame, base_celsius: float = 10.0) -> DataFrame:
    """Compute growing degree days, their year-to-date total and frost hours per city and day."""
    temperature = col("temperature_2m")
    degree_days = greatest(
        (F.min(temperature) + F.max(temperature)) / 2 - base_celsius, lit(0.0)
    )
    ytd_window = Window.partitionBy("city_name", year("day")).orderBy("day")
    running_total = coalesce(F.sum("degree_days").over(ytd_window), lit(0.0))
    return (
        get_latest_non_null_hours(silver, "temperature_2m")
        .groupBy("city_name", forecast_day())
        .agg(
            count("*").alias("hours"),
            count_if(temperature < 0).alias("frost_hours"),
            when(count("*") >= FULL_DAY_HOURS, snap_to_zero(degree_days)).alias(
                "degree_days"
            ),
        )
        .withColumn("cumulative_degree_days", running_total)
    )


def wind_rose(silver: DataFrame) -> DataFrame:
    """Compute wind frequency, mean wind speed and mean pollution per city and compass sector."""
    indicators = ["wind_direction_10m", "wind_speed_10m", "pm2_5", "nitrogen_dioxide"]
    city_total = F.sum(count("*")).over(Window.partitionBy("city_name"))
    return (
        city_hours(silver, indicators)
        .withColumn("sector", wind_sector())
        .filter(isnotnull("sector"))
        .groupBy("city_name", "sector")
        .agg(
            count("*").alias("hours"),
            (count("*") / city_total).alias("share"),
            avg("wind_speed_10m").alias("avg_wind_speed"),
            avg("pm2_5").alias("avg_pm2_5"),
            avg("nitrogen_dioxide").alias("avg_nitrogen_dioxide"),
        )
    )


def rank_most_polluted_cities(silver: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` cities by mean PM2.5, with their overall rank the previous day.

    This avoids fully sorting any day: each task emits only its local top N, and a city's previous
    rank is computed by counting the cities ranked at or above it.
    """
    full_days = daily_pm2_5(silver).filter(col("hours") >= FULL_DAY_HOURS)
    sort_key = struct((-F.round("avg_pm2_5", 6)).alias("cleanness"), "city_name")
    candidates = checkpoint(full_days.withColumn("standing", sort_key))
    rank = row_number().over(Window.partitionBy("day").orderBy("standing"))
    top_cities = candidates.withColumn("rank", rank).filter(col("rank") <= top_n)

    join_key = ["day", "city_name"]
    previous_day_keys = top_cities.select(date_sub("day", 1).alias("day"), "city_name")
    previous_sort_keys = checkpoint(
        candidates.join(previous_day_keys, join_key).select(
            "day", col("standing").alias("mark")
        )
    )
    previous_ranks = (
        broadcast_or_salted_join(
            candidates.select("day", "standing"), previous_sort_keys, ["day"]
        )
        .filter(col("standing") <= col("mark"))
        .groupBy(date_add("day", 1).alias("day"), "mark.city_name")
        .agg(count("*").cast("int").alias("previous_rank"))
    )
    return top_cities.join(previous_ranks, join_key, "left").select(
        "day", "rank", "city_name", "avg_pm2_5", "hours", "previous_rank"
    )
