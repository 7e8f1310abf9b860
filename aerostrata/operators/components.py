"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from aerostrata.sources.workspace import checkpoint

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Graphs with at most this many edges are labelled in a single task, using a few dozen megabytes.
LAST_STEP_EDGES = 200_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Assign a ``component`` ID to each ``node`` in an edge list (``a``, ``b``: bigint).

    Each iteration assigns every node to a leader it is connected to, then contracts the graph to
    the edges between different leaders. Leaders are chosen by hash, so even a long chain needs
    only a logarithmic number of iterations before the remaining edges fit in one task.
    """
    leader_dfs = []
    edges_df = checkpoint(edges_df.select("a", "b"))
    while edges_df.count() > LAST_STEP_EDGES:
        leader_dfs.append(checkpoint(_pick_leaders(edges_df, seed=len(leader_dfs))))
        edges_df = checkpoint(_contract_edges(edges_df, leader_dfs[-1]))

    components_df = edges_df.coalesce(1).mapInPandas(
        _label_remaining_nodes, "node long, component long"
    )
    for leaders_df in reversed(leader_dfs):
        components_df = leaders_df.join(
            components_df.toDF("leader", "component"), "leader", "left"
        ).select("node", coalesce("component", "leader").alias("component"))
    return components_df


def local_connected_components(
    num_nodes: int, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Label each node of a zero-indexed in-memory graph with the lowest node in its component."""
    labels = np.arange(num_nodes)
    while (labels_differ := labels[a] != labels[b]).any():
        a = labels[a[labels_differ]]
        b = labels[b[labels_differ]]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent_labels := labels[labels], labels):
            labels = parent_labels
    return labels


def _pick_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    # Sorting co-locates related edges in one Arrow batch, so whole subgraphs contract at once.
    sorted_df = edges_df.repartitionByRange("a", "b").sortWithinPartitions("a", "b")
    hashed_df = sorted_df.select(
        xxhash64("a", lit(seed)), "a", xxhash64("b", lit(seed)), "b"
    )
    candidates_df = hashed_df.mapInPandas(
        _propose_leaders, "node long, draw long, leader long"
    )
    return candidates_df.groupBy("node").agg(min_by("leader", "draw").alias("leader"))


def _propose_leaders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield each node's candidate leader: the lowest-hash node connected to it within a batch."""
    for batch in batches:
        endpoints = batch.to_numpy().reshape(-1, 2)
        hashes, first_idx, inverse_idx = np.unique(
            endpoints[:, 0], return_index=True, return_inverse=True
        )
        nodes = endpoints[first_idx, 1]
        leaders = local_connected_components(
            len(nodes), inverse_idx[0::2], inverse_idx[1::2]
        )
        yield pd.DataFrame(
            {"node": nodes, "draw": hashes[leaders], "leader": nodes[leaders]}
        )


def _label_remaining_nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    if edge_batches := list(batches):
        nodes, inverse_idx = np.unique(
            pd.concat(edge_batches).to_numpy().ravel(), return_inverse=True
        )
        leaders = local_connected_components(
            len(nodes), inverse_idx[0::2], inverse_idx[1::2]
        )
        yield pd.DataFrame({"node": nodes, "component": nodes[leaders]})


def _contract_edges(edges_df: DataFrame, leaders_df: DataFrame) -> DataFrame:
    joined_df = edges_df.join(leaders_df.toDF("a", "x"), "a").join(
        leaders_df.toDF("b", "y"), "b"
    )
    cross_edges_df = joined_df.where(col("x") != col("y"))
    return cross_edges_df.select(
        least("x", "y").alias("a"), greatest("x", "y").alias("b")
    ).distinct()
