"""Tests for nearest-neighbour search, clustering and connected components against brute force."""

import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from aerostrata.functions.geo import point
from aerostrata.operators import linking
from aerostrata.operators.components import connected_components
from aerostrata.operators.neighbours import nearest_neighbours
from tests.support import values


def make_clustered_points(count: int, seed: int, stddevs: list[float]) -> np.ndarray:
    """Generate point clusters of widely varying density, including at the poles and antimeridian."""
    rng = np.random.default_rng(seed)
    centres = np.array(
        [(50, 20), (50.25, 20.2), (0, 0), (-30, 180), (89.9, 0), (-90, 0)]
    )
    offsets = rng.normal(size=(count, 2)) * rng.choice(stddevs, (count, 1))
    points = centres[rng.integers(len(centres), size=count)] + offsets
    return np.column_stack(
        [points[:, 0].clip(-90, 90), (points[:, 1] + 180) % 360 - 180]
    )


def pairwise_distances(points: np.ndarray) -> np.ndarray:
    latitude, longitude = np.radians(points).T
    lat_term, lon_term = (
        np.sin(np.subtract.outer(angles, angles) / 2) ** 2
        for angles in (latitude, longitude)
    )
    haversine = lat_term + np.outer(np.cos(latitude), np.cos(latitude)) * lon_term
    return 2 * 6371 * np.arcsin(np.sqrt(haversine).clip(max=1))


def make_places_df(spark, points: np.ndarray, days=None):
    days = [0] * len(points) if days is None else days.tolist()
    rows = [
        (name, *coordinates, date(2025, 1, 1) + timedelta(day))
        for name, (coordinates, day) in enumerate(zip(points.tolist(), days))
    ]
    places = spark.createDataFrame(
        rows, "name int, latitude double, longitude double, day date"
    )
    return places.select(
        "name", "day", point(col("latitude"), col("longitude")).alias("point")
    )


def group_by_label(pairs) -> set[frozenset]:
    members = {}
    for member, label in pairs:
        members.setdefault(label, set()).add(member)
    return set(map(frozenset, members.values()))


def flood_fill(adjacency: np.ndarray) -> set[frozenset]:
    labels = np.arange(len(adjacency))
    previous_labels = None
    while not np.array_equal(labels, previous_labels):
        labels, previous_labels = (
            np.where(adjacency, labels, len(adjacency)).min(axis=1),
            labels,
        )
    return group_by_label(enumerate(labels))


@pytest.mark.parametrize("count", [2, 40, 1500])
def test_nearest_neighbours_match_brute_force(spark, configure, count):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    points = make_clustered_points(count, count, [0, 1e-8, 1e-4, 0.01, 0.3, 3])
    expected = []
    for name, distances in enumerate(pairwise_distances(points)):
        order = np.argsort(distances.round(6), kind="stable")
        nearest = [
            other for other in order if other != name and distances[other] <= 50
        ][:3]
        expected += [(name, rank, other) for rank, other in enumerate(nearest, start=1)]

    neighbours_df = nearest_neighbours(
        make_places_df(spark, points).drop("day"), count=3, reach_km=50
    )

    assert values(neighbours_df, "name", "rank", "neighbour") == expected


@pytest.mark.parametrize("witnesses", [1, 32])
def test_clustering_matches_brute_force(spark, monkeypatch, witnesses):
    monkeypatch.setattr(linking, "WITNESSES", witnesses)
    rng = np.random.default_rng(5)
    points = make_clustered_points(250, 5, [0, 0.3, 0.6]).repeat(
        6, axis=0
    ) + rng.normal(0, 0.02, (1500, 2))
    points = points.clip([-90, -180], [90, 180])
    days = rng.choice([0, 1, 2, 4, 6, 7], 250).repeat(6)
    adjacency = (pairwise_distances(points) <= 30) & (
        abs(np.subtract.outer(days, days)) <= 1
    )

    clusters_df = linking.cluster_observations(
        make_places_df(spark, points, days), reach_km=30
    )

    assert group_by_label(values(clusters_df, "name", "group")) == flood_fill(adjacency)


@pytest.mark.parametrize("closest_km, groups", [(29.999, 1), (30.001, 2)])
def test_dense_clusters_merge_only_if_closest_pair_is_within_radius(
    spark, closest_km, groups
):
    rng = np.random.default_rng(0)
    cluster = np.vstack([(0, 0), rng.uniform([0.001, -0.02], [0.04, 0.02], (3000, 2))])
    points = np.vstack([-cluster, cluster + (np.degrees(closest_km / 6371), 0)]) + (
        45,
        10,
    )

    clusters_df = linking.cluster_observations(
        make_places_df(spark, points), reach_km=30
    )

    assert clusters_df.select("group").distinct().count() == groups


def test_connected_components_of_chains_and_star_spanning_multiple_batches(
    spark, configure, monkeypatch
):
    monkeypatch.setattr("aerostrata.operators.components.LAST_STEP_EDGES", 5)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "40"})
    nodes = random.Random(2).sample(range(-(10**12), 10**12), 600)
    shuffled = nodes[:200]
    ascending = sorted(nodes[200:400])
    star = nodes[400:]
    edges = [*zip(shuffled, shuffled[1:]), *zip(ascending, ascending[1:])]
    edges += [(star[0], leaf) for leaf in star] + edges[:5]

    components = connected_components(spark.createDataFrame(edges, "a long, b long"))

    assert group_by_label(components.collect()) == set(
        map(frozenset, (shuffled, ascending, star))
    )
