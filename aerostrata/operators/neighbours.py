"""Exact geospatial k-nearest-neighbour search that scales to any point density."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    floor,
    get,
    least,
    lit,
    log2,
    posexplode,
    row_number,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    transform,
)

from aerostrata.functions.geo import distance_km, position_km, z_order
from aerostrata.operators.joins import salted_join

# Distances are compared to the millimetre, so the search radius is padded to include all ties.
_DECIMALS = 6
_TOLERANCE_KM = 2e-6


def nearest_neighbours(locations: DataFrame, count: int, reach_km: float) -> DataFrame:
    """Find each location's ``count`` nearest neighbours within ``reach_km``.

    Each location needs a unique ``name`` and a ``point``. Returns ``name``, ``rank``, ``neighbour``
    and ``distance_km``, breaking ties by ascending name. The search first computes an upper bound
    on each point's radius, then probes a grid with a matching cell size. The cost per location is
    therefore the same in dense and sparse areas.
    """
    # When locations share a point, only the first count + 1 by name can be nearest neighbours.
    point_window = Window.partitionBy("point").orderBy("name")
    candidates = locations.withColumn("seat", row_number().over(point_window))
    candidates = candidates.filter(col("seat") <= count + 1)

    query_points = _with_search_radius(candidates, count, reach_km).filter(
        col("seat") == 1
    )
    matches = _join_within_radius(
        query_points.select("point", "radius"), candidates, reach_km
    )
    sort_key = struct(F.round("distance_km", _DECIMALS), "neighbour", "distance_km")
    nearest_df = (
        matches.withColumn(
            "place", row_number().over(Window.partitionBy("point").orderBy(sort_key))
        )
        .filter(col("place") <= count + 1)
        .groupBy("point")
        .agg(sort_array(collect_list(sort_key)).alias("nearest"))
    )
    neighbours = F.filter(
        "nearest", lambda candidate: candidate["neighbour"] != col("name")
    )
    return (
        salted_join(locations, nearest_df, ["point"])
        .select(
            "name", posexplode(F.slice(neighbours, 1, count)).alias("index", "near")
        )
        .select(
            "name",
            (col("index") + 1).alias("rank"),
            "near.neighbour",
            "near.distance_km",
        )
    )


def _with_search_radius(locations: DataFrame, count: int, reach_km: float) -> DataFrame:
    """Add ``radius``, an upper bound on each location's search distance.

    Any ``count`` other locations give a valid bound; those adjacent in Z-order give a tight one.
    """
    z_order_df = locations.withColumn("curve", z_order(col("point")))
    partitioned_df = z_order_df.repartitionByRange("curve").withColumn(
        "slice", spark_partition_id()
    )
    adjacent_window = (
        Window.partitionBy("slice").orderBy("curve", "name").rowsBetween(-count, count)
    )
    distances = transform("around", lambda other: distance_km(col("point"), other))
    upper_bound = least(get(sort_array(distances), count), lit(reach_km))
    adjacent_df = partitioned_df.withColumn(
        "around", collect_list("point").over(adjacent_window)
    )
    return adjacent_df.withColumn("radius", upper_bound + _TOLERANCE_KM)


def _join_within_radius(
    query_points: DataFrame, locations: DataFrame, reach_km: float
) -> DataFrame:
    """Join each query point to the locations within its radius, using a multi-level grid.

    Cells are 2**level km wide. Each query uses the finest level that fits its search diameter.
    """
    radius = col("radius")
    cell_size = F.pow(2, "level")
    min_level, max_level = (
        ceil(log2(lit(2 * km))) for km in (_TOLERANCE_KM, reach_km + _TOLERANCE_KM)
    )
    probes = query_points.withColumn("level", ceil(log2(2 * radius)))
    grid_index = locations.withColumn("level", explode(sequence(min_level, max_level)))
    for axis, coord in position_km(col("point")).items():
        cell_range = sequence(
            floor((coord - radius) / cell_size), floor((coord + radius) / cell_size)
        )
        probes = probes.withColumn(axis, explode(cell_range))
        grid_index = grid_index.withColumn(axis, floor(coord / cell_size))
    grid_index = grid_index.withColumnsRenamed({"name": "neighbour", "point": "other"})
    return (
        salted_join(grid_index, probes, ["level", "x", "y", "z"], spread=["neighbour"])
        .withColumn("distance_km", distance_km(col("point"), col("other")))
        .filter(col("distance_km") <= least(radius, lit(reach_km)))
        .select("point", "neighbour", "distance_km")
    )
