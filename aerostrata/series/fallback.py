"""A merge that keeps every weather row, falling back to air quality from a recent run."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, last, lit, struct, when

from aerostrata.feeds import POLLUTANTS
from aerostrata.functions.clock import DAY, HOUR, period_index
from aerostrata.operators.joins import is_hot_key
from aerostrata.operators.latest import CITY_HOUR_KEY
from aerostrata.operators.merge import with_valid_time

_FORECAST_KEY = [*CITY_HOUR_KEY, "run_at"]


def merge_with_last_good_air_quality(
    weather: DataFrame, air_quality: DataFrame, max_age: timedelta = DAY
) -> DataFrame:
    """Left join each bronze weather row to the latest pollutants for its hour as of its run.

    ``air_run_at`` identifies the source run, which is at most ``max_age`` older.
    """
    weather = with_valid_time(weather)
    latest_readings = join_air_quality_as_of(
        weather, with_valid_time(air_quality), max_age
    )
    return weather.join(latest_readings, _FORECAST_KEY, "left").select(
        *weather.columns, "air.*"
    )


def join_air_quality_as_of(
    weather: DataFrame, air_quality: DataFrame, max_age: timedelta
) -> DataFrame:
    """Return the latest reading as ``air`` for each weather run and city-hour that has one.

    This as-of join unions both feeds, orders the runs per city-hour and forward-fills the latest
    reading, which avoids joining each run to all earlier runs. To limit skew, hot city-hours are
    split into blocks by run hour, each seeded with the latest reading from earlier blocks.
    """
    readings = air_quality.dropna(how="all", subset=POLLUTANTS)
    combined = weather.select(*_FORECAST_KEY, lit(True).alias("wanted")).unionByName(
        readings.select(*_FORECAST_KEY, *POLLUTANTS), allowMissingColumns=True
    )
    is_hot = is_hot_key(combined, CITY_HOUR_KEY)
    block_key = [*CITY_HOUR_KEY, "block"]
    runs = (
        combined.groupBy(_FORECAST_KEY)
        .agg(*(F.max(name).alias(name) for name in ("wanted", *POLLUTANTS)))
        .withColumn("block", when(is_hot, period_index(col("run_at"), HOUR)))
    )
    reading = struct(col("run_at").alias("air_run_at"), *POLLUTANTS)
    reading = when(coalesce(*POLLUTANTS).isNotNull(), reading)
    city_hour_window = Window.partitionBy(CITY_HOUR_KEY).orderBy("block")
    last_before_block = F.max(F.max(reading)).over(
        city_hour_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    last_in_block = last(reading, ignorenulls=True).over(
        Window.partitionBy(block_key).orderBy("run_at")
    )
    latest_readings = (
        runs.withColumn("air", last_in_block)
        .filter("wanted")
        .join(
            runs.filter(is_hot)
            .groupBy(block_key)
            .agg(last_before_block.alias("handed_on")),
            block_key,
            "left",
        )
        .withColumn("air", coalesce("air", "handed_on"))
        .filter(col("air.air_run_at") >= col("run_at") - lit(max_age))
    )
    return latest_readings.select(*_FORECAST_KEY, "air")
