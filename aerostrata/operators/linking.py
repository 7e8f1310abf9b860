"""Spatiotemporal clustering of observations without an all-pairs comparison.

Space is divided into cubic grid cells small enough that all observations in the same cell on the
same day are connected (as in Gan and Tao, SIGMOD 2015). Each cell and day forms a graph *node*, and
one pair of points within range is enough to add an edge between two nodes. The search starts with
a few sample points per cell (``witnesses``). If no pair matches and either cell may have unsampled
points, both cells are subdivided and the search repeats, so the result is exact.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    date_add,
    exists,
    explode,
    floor,
    greatest,
    lit,
    row_number,
    sequence,
    size,
    sqrt,
    struct,
    unix_date,
    xxhash64,
)

from aerostrata.functions.geo import EARTH_RADIUS_KM, chord_km, distance_km, position_km
from aerostrata.operators.components import connected_components
from aerostrata.operators.joins import broadcast_or_salted_join
from aerostrata.sources.workspace import checkpoint

WITNESSES = 32

_AXES = ("x", "y", "z")
# Number of subcells along each axis when a cell is subdivided.
_SUBDIVISIONS_PER_AXIS = 4
# Below this cell size, double precision cannot distinguish the points within a cell.
_MIN_CELL_SIZE_KM = 1e-10


def cluster_observations(observations: DataFrame, reach_km: float) -> DataFrame:
    """Add a cluster ID, ``group``, to rows with a ``day`` and a ``point``.

    Two observations are connected if they are at most one day and ``reach_km`` apart. Each
    connected component is a cluster. The input is scanned several times.
    """
    cell_size = 0.999 * chord_km(reach_km) / math.sqrt(3)
    cells_per_axis = 2 * math.ceil(EARTH_RADIUS_KM / cell_size) + 3
    node_id = unix_date("day").cast("bigint")
    for index in _grid_cell_indices(cell_size):
        node_id = node_id * cells_per_axis + index
    indexed_df = observations.withColumn("node", node_id)
    edges = _find_edges(
        indexed_df.select("node", "day", "point").distinct(), cell_size, reach_km
    )
    return (
        broadcast_or_salted_join(
            indexed_df, checkpoint(connected_components(edges)), ["node"], "left"
        )
        .withColumn("group", coalesce("component", "node"))
        .drop("node", "component")
    )


def _find_edges(points: DataFrame, cell_size: float, reach_km: float) -> DataFrame:
    """Return the node pairs (``a``, ``b``) that have points within ``reach_km`` of each other."""
    node_cols = [col("one.node").alias("a"), col("other.node").alias("b")]
    has_close_pair = exists(
        "one.witnesses",
        lambda a: exists("other.witnesses", lambda b: distance_km(a, b) <= reach_km),
    )
    is_dense = greatest(size("one.witnesses"), size("other.witnesses")) > WITNESSES

    edges = None
    pairs = _nearby_pairs(_build_grid_cells(points, cell_size))
    while True:
        evaluated_pairs = checkpoint(
            pairs.filter(_min_cell_distance() * cell_size <= reach_km).select(
                *node_cols,
                col("one.cube").alias("one_whole"),
                col("other.cube").alias("other_whole"),
                has_close_pair.alias("linked"),
                is_dense.alias("crowded"),
            )
        )
        new_edges = evaluated_pairs.filter("linked").select("a", "b")
        edges = new_edges if edges is None else edges.union(new_edges.distinct())
        unresolved_pairs = evaluated_pairs.filter("crowded AND NOT linked").join(
            edges, ["a", "b"], "anti"
        )
        cell_size /= _SUBDIVISIONS_PER_AXIS
        if cell_size < _MIN_CELL_SIZE_KM or unresolved_pairs.isEmpty():
            return edges
        subcells = _build_grid_cells(points, cell_size).select(
            _parent_cell(col("cube")), struct("*")
        )
        pairs = unresolved_pairs.join(subcells.toDF("one_whole", "one"), "one_whole")
        pairs = pairs.join(subcells.toDF("other_whole", "other"), "other_whole")


def _grid_cell_indices(cell_size: float) -> list[Column]:
    return [floor(coord / cell_size) for coord in position_km(col("point")).values()]


def _grid_cell_key(day: Column, indices: list[Column]) -> Column:
    return struct(
        day.alias("day"), *(index.alias(axis) for axis, index in zip(_AXES, indices))
    )


def _parent_cell(cell: Column) -> Column:
    return _grid_cell_key(
        cell["day"], [floor(cell[axis] / _SUBDIVISIONS_PER_AXIS) for axis in _AXES]
    )


def _build_grid_cells(points: DataFrame, cell_size: float) -> DataFrame:
    """Return non-empty cells with sample points. Over ``WITNESSES`` samples marks a dense cell."""
    cell_window = Window.partitionBy("node", "cube").orderBy(xxhash64("point"), "point")
    return (
        points.withColumn(
            "cube", _grid_cell_key(col("day"), _grid_cell_indices(cell_size))
        )
        .withColumn("turn", row_number().over(cell_window))
        .filter(col("turn") <= WITNESSES + 1)
        .groupBy("node", "cube")
        .agg(collect_list("point").alias("witnesses"))
    )


def _nearby_pairs(cells: DataFrame) -> DataFrame:
    """Pair each node with nearby nodes on the same or next day, returning each pair once."""
    probes = cells.select(struct("*").alias("one"))
    day = col("one.cube.day")
    probes = probes.withColumn("day", explode(array(day, date_add(day, 1))))
    for axis in _AXES:
        # The search radius is under two cell widths, so it spans at most two parent cells per axis.
        bounds = [
            floor((col(f"one.cube.{axis}") + offset) / _SUBDIVISIONS_PER_AXIS)
            for offset in (-2, 2)
        ]
        probes = probes.withColumn(axis, explode(sequence(*bounds)))
    probes = probes.select(struct("day", *_AXES).alias("area"), "one")
    targets = cells.select(
        _parent_cell(col("cube")).alias("area"), struct("*").alias("other")
    )
    pairs = probes.hint("merge").join(targets, "area")
    return pairs.filter(col("one.node") < col("other.node"))


def _min_cell_distance() -> Column:
    """Return the minimum distance between cells ``one`` and ``other``, in cell widths."""
    deltas = (
        F.abs(col(f"one.cube.{axis}") - col(f"other.cube.{axis}")) for axis in _AXES
    )
    return sqrt(sum(F.pow(greatest(delta - 1, lit(0)), 2) for delta in deltas))
