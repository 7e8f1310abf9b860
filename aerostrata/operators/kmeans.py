"""Deterministic k-means that iterates until the cluster assignments converge.

MLlib's version seeds by partition, caps the number of iterations and may leave clusters empty.
Here only the centroids are collected to the driver, and each iteration is a single aggregation.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    col,
    expr,
    get,
    lit,
    log,
    pmod,
    sqrt,
    struct,
    xxhash64,
)

_CONVERGENCE_TOLERANCE = 1e-7


def kmeans(
    points_df: DataFrame, key: str, features: Sequence[str], num_clusters: int
) -> DataFrame:
    """Add each point's ``cluster`` ID and its ``distance`` from that cluster's centroid.

    ``key`` identifies a point. Clusters are never empty, so too few distinct points give fewer
    clusters. ``points_df`` is scanned once per iteration, so it should be cheap to read.
    """
    centroids = _init_centroids(points_df, key, features, [], num_clusters)
    if not centroids:
        return points_df.withColumns({"cluster": lit(0), "distance": lit(0.0)})
    while True:
        sq_distances = col("squares")
        assigned_df = (
            points_df.withColumn("squares", _squared_distances(features, centroids))
            .withColumn(
                "cluster",
                array_position(sq_distances, array_min(sq_distances)).cast("int") - 1,
            )
            .drop("squares")
        )
        means = [
            row[1:]
            for row in sorted(assigned_df.groupBy("cluster").avg(*features).collect())
        ]
        if len(means) < len(centroids):
            means = _init_centroids(points_df, key, features, means, num_clusters)
        elif (
            np.linalg.norm(np.subtract(means, centroids), axis=1).max()
            < _CONVERGENCE_TOLERANCE
        ):
            assigned_sq_distance = get(_squared_distances(features, means), "cluster")
            return assigned_df.withColumn("distance", sqrt(assigned_sq_distance))
        centroids = means


def _init_centroids(
    points_df: DataFrame,
    key: str,
    features: Sequence[str],
    centroids: list,
    num_clusters: int,
) -> list:
    """Add centroids using k-means++ seeding, with a hash of the key in place of a random number."""
    while len(centroids) < num_clusters:
        key_hash = pmod(xxhash64(lit(len(centroids)), key), lit(2**40))
        weight = (
            array_min(_squared_distances(features, centroids))
            if centroids
            else lit(1.0)
        )
        # Weighted sampling: maximising weight / Exp(1) picks points in proportion to their weight.
        score = weight / -log((key_hash + 0.5) / 2**40)
        best = (
            points_df.filter(weight > 0).agg(F.max(struct(score, *features))).first()[0]
        )
        if best is None:
            break
        centroids = [*centroids, best[1:]]
    return centroids


def _squared_distances(features: Sequence[str], centroids: list) -> Column:
    distance_exprs = (
        " + ".join(
            f"pow(`{name}` - ({value!r}D), 2)"
            for name, value in zip(features, centroid)
        )
        for centroid in centroids
    )
    return expr(f"array({', '.join(distance_exprs)})")
