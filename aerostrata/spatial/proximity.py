"""Distance-based PM2.5 analyses: neighbour comparison, interpolation and clustering."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    avg,
    col,
    cos,
    count,
    degrees,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    radians,
    sequence,
    struct,
    try_divide,
    when,
)

from aerostrata.functions.geo import EARTH_RADIUS_KM, distance_km, point
from aerostrata.functions.stats import snap_to_zero
from aerostrata.operators.joins import salted_join, broadcast_or_salted_join
from aerostrata.operators.latest import daily_pm2_5, get_latest_non_null_hours
from aerostrata.operators.linking import cluster_observations
from aerostrata.operators.neighbours import nearest_neighbours
from aerostrata.sources.workspace import checkpoint


def compare_with_neighbours(
    silver: DataFrame,
    cities: DataFrame,
    num_neighbours: int = 3,
    radius_km: float = 50.0,
) -> DataFrame:
    """Average the hourly PM2.5 differences between each city and its nearest neighbours."""
    city_points = _get_city_points(cities).withColumnRenamed("city_name", "name")
    neighbours = nearest_neighbours(
        city_points, num_neighbours, radius_km
    ).withColumnRenamed("name", "city_name")
    neighbours = checkpoint(neighbours)

    pair_keys = ["city_name", "neighbour"]
    hourly = checkpoint(get_latest_non_null_hours(silver, "pm2_5"))
    difference = col("pm2_5") - col("other_pm2_5")
    pair_stats = (
        broadcast_or_salted_join(hourly, neighbours.select(pair_keys), ["city_name"])
        .join(hourly.toDF("neighbour", "time", "other_pm2_5"), ["neighbour", "time"])
        .groupBy(pair_keys)
        .agg(
            count("*").alias("shared_hours"),
            snap_to_zero(avg(difference)).alias("mean_difference"),
            snap_to_zero(avg(F.abs(difference))).alias("mean_abs_difference"),
        )
    )
    comparison = neighbours.join(pair_stats, pair_keys, "left").fillna(
        {"shared_hours": 0}
    )
    return comparison.select(*neighbours.columns, *pair_stats.drop(*pair_keys).columns)


def interpolate_to_grid(
    silver: DataFrame,
    cities: DataFrame,
    points_per_degree: int = 4,
    radius_km: float = 30.0,
) -> DataFrame:
    """Interpolate daily PM2.5 onto a regular grid using inverse squared distance weighting.

    Each city is exploded into its nearby grid points, avoiding a spatial search or grid join.
    """
    # Bounding box of the radius around each city. It spans all longitudes if it touches a pole.
    radius_rad = radius_km / EARTH_RADIUS_KM * (1 + 1e-9)
    latitude = col("point.latitude")
    longitude = col("point.longitude")
    sin_half_width = try_divide(lit(math.sin(radius_rad)), cos(radians(latitude)))
    half_width = degrees(asin(sin_half_width))
    lat_indices = sequence(
        greatest(
            floor((latitude - math.degrees(radius_rad)) * points_per_degree),
            lit(-90 * points_per_degree),
        ),
        least(
            floor((latitude + math.degrees(radius_rad)) * points_per_degree),
            lit(90 * points_per_degree),
        ),
    )
    west, east = (
        floor((longitude + sign * half_width) * points_per_degree) for sign in (-1, 1)
    )
    antimeridian_index = lit(180 * points_per_degree)
    lon_indices = when(sin_half_width < 1, sequence(west, east))
    lon_indices = lon_indices.otherwise(
        sequence(-antimeridian_index, antimeridian_index - 1)
    )
    wrapped_lon_index = (
        pmod(col("lon_index") + antimeridian_index, 2 * antimeridian_index)
        - antimeridian_index
    )

    grid_point = point(
        col("lat_index") / points_per_degree, col("lon_index") / points_per_degree
    )
    weight = F.pow(greatest(col("distance"), lit(1.0)), -2)
    return (
        daily_pm2_5(silver)
        .join(_get_city_points(cities), "city_name")
        .withColumn("lat_index", explode(lat_indices))
        .withColumn("lon_index", explode(lon_indices))
        .withColumn("distance", distance_km(col("point"), grid_point))
        .filter(col("distance") <= radius_km)
        .groupBy(
            "day",
            col("lat_index").cast("int"),
            wrapped_lon_index.cast("int").alias("lon_index"),
        )
        .agg(
            count("*").alias("cities"),
            (F.sum(weight * col("avg_pm2_5")) / F.sum(weight)).alias("pm2_5"),
        )
    )


def find_smog_regions(
    silver: DataFrame,
    cities: DataFrame,
    threshold: float = 15.0,
    radius_km: float = 30.0,
) -> DataFrame:
    """Return each polluted city-day with the origin and size of its regional event.

    An event is a connected component of polluted city-days, linked by nearby cities and
    adjacent days.
    """
    polluted = daily_pm2_5(silver).filter(F.round("avg_pm2_5", 6) > threshold)
    clustered = cluster_observations(
        checkpoint(polluted.join(_get_city_points(cities), "city_name")), radius_km
    )
    events = clustered.groupBy("group").agg(
        F.min(struct("day", "city_name")).alias("origin"),
        count("*").alias("event_size"),
    )
    return salted_join(
        clustered, events, ["group"], spread=["city_name", "day"]
    ).select(
        "city_name",
        "day",
        "avg_pm2_5",
        col("origin.day").alias("origin_day"),
        col("origin.city_name").alias("origin_city"),
        "event_size",
    )


def _get_city_points(cities: DataFrame) -> DataFrame:
    return cities.select(
        "city_name", point(col("latitude"), col("longitude")).alias("point")
    )
