"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from aerostrata.llm import arrays, near_duplicates, signature_tree
from aerostrata.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from aerostrata.operators import components, joins
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    make_prose,
    split_words,
    with_clashing_columns,
)


def corpus() -> list[tuple]:
    rng = random.Random(1)

    def mutate_text(text: str, n_edits: int) -> str:
        words = text.split()
        for _ in range(n_edits):
            words[rng.randrange(len(words))] = f"x{rng.randrange(40)}"
        return " ".join(words)

    def make_numbered_text(prefix: str, start: int, end: int) -> str:
        return " ".join(f"{prefix}{number}" for number in range(start, end))

    texts = [
        mutate_text(make_prose(i % 12, 40 + 9 * (i % 12)), rng.randrange(4))
        for i in range(150)
    ]
    texts += [
        mutate_text(make_prose("crowd", 100), rng.randrange(1, 3)) for _ in range(120)
    ]
    texts += [
        f"{make_prose('banner', 60)} {make_prose(('own', i), i % 25)}"
        for i in range(60)
    ]
    texts += [
        f"{make_prose('form', 20)} id{i} {make_prose('rest', n)}"
        for i in range(6)
        for n in (10, 80)
    ]
    texts += [make_numbered_text("chain", 4 * i, 4 * i + 50) for i in range(25)]
    # One pair exactly at the similarity threshold and one just below it.
    texts += [make_numbered_text("tie", 0, 14), make_numbered_text("tie", 0, 12)]
    texts += [make_numbered_text("no", 0, 23), make_numbered_text("no", 0, 19)]
    texts += [
        "One two",
        "one\tTWO",
        "two one",
        "É",
        "é",
        "a a a a a",
        "a a a a a a a",
        "a a a a",
    ]
    ids = rng.sample(range(-500, 500), len(texts))
    return [
        *zip(ids, texts),
        *make_edge_case_rows(),
        (None, texts[0]),
        (ids[0], texts[1]),
    ]


def classes_by_brute_force(
    rows: list[tuple], width: int, threshold_pct: int
) -> Counter:
    def extract_shingles(text: str | None) -> set:
        words = split_words((text or "").encode().lower().decode())
        starts = range(max(len(words) - width + 1, 1)) if words else ()
        return {tuple(words[start : start + width]) for start in starts}

    ids = [row[0] for row in rows]
    sets = [extract_shingles(row[1]) for row in rows]
    eligible_indices = [
        i for i, shingles in enumerate(sets) if shingles and ids[i] is not None
    ]
    edges = [
        (a, b)
        for a, b in combinations(eligible_indices, 2)
        if (100 + threshold_pct) * len(sets[a] & sets[b])
        >= threshold_pct * (len(sets[a]) + len(sets[b]))
    ]
    cluster_ids = list(ids)
    degree = Counter(node for edge in edges for node in edge)
    while any(cluster_ids[a] != cluster_ids[b] for a, b in edges):
        for a, b in edges:
            cluster_ids[a] = cluster_ids[b] = min(cluster_ids[a], cluster_ids[b])
    return Counter(
        (ids[i], len(sets[i]), cluster_ids[i], degree[i]) for i in range(len(rows))
    )


def test_clusters_and_edge_counts_match_brute_force(spark):
    clusters_df = cluster_near_duplicates(
        with_clashing_columns(documents(spark, corpus()))
    )

    assert Counter(map(tuple, clusters_df.collect())) == classes_by_brute_force(
        corpus(), 5, 80
    )


@pytest.mark.parametrize("count_links", [True, False])
def test_grouping_small_trees_and_shuffle_joins_preserve_all_edges(
    spark, monkeypatch, count_links
):
    def record_grouped_count(profiles_df):
        grouped_counts.append(profiles_df.filter("clan IS NOT NULL").count())
        return original_fn(profiles_df)

    grouped_counts = []
    original_fn = near_duplicates._planted
    monkeypatch.setattr(near_duplicates, "_planted", record_grouped_count)
    monkeypatch.setattr(near_duplicates, "TREE_PROFILES", 20)
    monkeypatch.setattr(near_duplicates, "TREE_SHINGLES", 1000)
    monkeypatch.setattr(near_duplicates, "CROWD_TREES", 1)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(components, "LAST_STEP_EDGES", 10)

    clusters_df = cluster_near_duplicates(
        documents(spark, corpus()), 3, 85, count_links
    )

    expected = classes_by_brute_force(corpus(), 3, 85).elements()
    assert Counter(clusters_df.collect()) == Counter(
        row[: len(clusters_df.columns)] for row in expected
    )
    assert grouped_counts[0] > near_duplicates.TREE_PROFILES * (1 if count_links else 5)


def test_tree_traversal_prunes_most_pairs_before_leaf_level(monkeypatch):
    def count_comparisons(left, right, a, b, threshold_pct):
        comparison_counts.append(len(a))
        return original_fn(left, right, a, b, threshold_pct)

    comparison_counts = []
    original_fn = signature_tree._may_match
    monkeypatch.setattr(signature_tree, "_may_match", count_comparisons)
    sizes = np.full(500, 20)
    tokens = np.concatenate(
        [100 * (i // 2) + i % 2 + np.arange(20) for i in range(500)]
    )
    bitmaps = signature_tree.token_bitmaps(tokens, arrays.counts_to_offsets(sizes))

    batches = signature_tree.similar_pairs(
        signature_tree.Level(bitmaps, sizes, sizes), None, 80
    )

    pairs = sorted(pair for a, b in batches for pair in zip(a, b))
    assert pairs == [(i, i + 1) for i in range(0, 500, 2)]
    assert sum(comparison_counts) < 0.02 * 500 * 499 / 2


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (3, make_prose(1, 99)),
        (2, make_prose(1, 99) + " more"),
        (4, make_prose(2, 99)),
        *make_edge_case_rows(),
    ]

    deduplicated = drop_near_duplicates(
        with_clashing_columns(documents(spark, rows))
    ).collect()

    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [2, 4, None, *range(9001, 9007)]
    )
    assert_extra_columns_preserved(deduplicated)


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="percent"):
        cluster_near_duplicates(documents(spark, []), percent=0)
