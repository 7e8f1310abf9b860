"""Reports that aggregate cities by location. Cities without known coordinates are excluded.

Hourly rows are pre-aggregated per city before joining the coordinates, so the join has a bounded
number of rows per city, regardless of how often that city was polled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    floor,
    hour,
    inline,
    lit,
    pmod,
    struct,
    weekday,
    when,
)

from aerostrata.feeds import POLLUTED_PM2_5
from aerostrata.functions.clock import forecast_day, start_of_week
from aerostrata.operators.latest import city_hours
from aerostrata.operators.subtotals import mean_names, pooled_means, subtotals


def area_rollup(silver: DataFrame, cities: DataFrame) -> DataFrame:
    """Aggregate weekly temperature and air quality by 1- and 10-degree grid cell, and overall."""

    def build_grid_cell(level: str, degrees: int | None) -> Column:
        corner = (
            (floor(floor(axis) / lit(degrees)) * lit(degrees)).cast("int").alias(name)
            for axis, name in (("latitude", "cell_lat"), ("longitude", "cell_lon"))
        )
        return struct(lit(level).alias("level"), *corner)

    mean_cols = mean_names("pm2_5", "temperature_2m")
    hourly = city_hours(silver, list(mean_cols.values())).withColumns(
        {
            "week": start_of_week(forecast_day()),
            "polluted": when(col("pm2_5") > POLLUTED_PM2_5, 1),
        }
    )
    cells = array(
        build_grid_cell("degree", 1),
        build_grid_cell("ten_degrees", 10),
        build_grid_cell("all", None),
    )
    return (
        subtotals(hourly, ["city_name", "week"], [*mean_cols.values(), "polluted"])
        .join(cities, "city_name")
        .select("*", inline(cells))
        .groupBy("week", "level", "cell_lat", "cell_lon")
        .agg(
            count("*").alias("cities"),
            F.sum("rows").alias("hours"),
            F.sum("count_polluted").alias("polluted_hours"),
            *pooled_means(mean_cols),
        )
    )


def local_hour_patterns(silver: DataFrame, cities: DataFrame) -> DataFrame:
    """Average pollution and temperature by local solar hour, for weekdays and weekends."""
    mean_cols = mean_names("pm2_5", "nitrogen_dioxide", "ozone", "temperature_2m")
    hourly = city_hours(silver, list(mean_cols.values()))
    hourly = hourly.withColumn(
        "hour_of_week", weekday(forecast_day()) * 24 + hour("time")
    )
    offset_hours = floor(col("longitude") / 15 + 0.5)
    local_hour_of_week = pmod(col("hour_of_week") + offset_hours, lit(7 * 24)).cast(
        "int"
    )
    return (
        subtotals(hourly, ["city_name", "hour_of_week"], mean_cols.values())
        .join(cities, "city_name")
        .groupBy(
            (local_hour_of_week >= 5 * 24).alias("weekend"),
            (local_hour_of_week % 24).alias("local_hour"),
        )
        .agg(
            F.sum("rows").alias("hours"),
            count_distinct("city_name").alias("cities"),
            *pooled_means(mean_cols),
        )
    )
