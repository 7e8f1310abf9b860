"""Tests for source mixing against a reference implementation of the water-filling algorithm."""

from collections import Counter

import pytest

from aerostrata.llm.mixing import plan_mix, assign_cyclic_weights
from aerostrata.llm.queries import plan_training_mix
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    split_words,
    with_clashing_columns,
)

SOURCES = ["hot"] * 8 + ["B", "a", "a", "￮", None]
ROWS = [
    (i, "w " * (1 + 37 * i % 900), "en", SOURCES[i % len(SOURCES)]) for i in range(600)
]
ROWS += make_edge_case_rows()


def targets_by_brute_force(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    capped = {}
    while True:
        remaining = 1.5 * sizes.total() - sum(capped.values())
        shares = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        newly_capped = {
            name: 2 * sizes[name] for name in shares if shares[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped
        weights = {
            name: weight for name, weight in weights.items() if name not in newly_capped
        }


@pytest.fixture(scope="module")
def report(spark):
    return plan_training_mix(documents(spark, ROWS)).report().collect()


def test_each_source_is_within_half_a_document_of_target(report):
    sizes = Counter()
    for _, text, _, source in ROWS:
        sizes[source] += len(split_words(text))

    assert Counter(row[:2] for row in report) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, *_ in ROWS
    )
    for source, target in targets_by_brute_force(sizes).items():
        source_rows = [row for row in report if row.source == source]
        assert all(
            row[2:4] == (sizes[source], pytest.approx(target)) for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert all(abs(row.repeats - target / sizes[source]) < 1 for row in source_rows)
    assert all(row.taken <= 2 * row.size for row in report)


def test_mix_is_deterministic_regardless_of_partitioning(spark, report):
    docs = with_clashing_columns(documents(spark, ROWS[::-1])).repartition(5)

    mixed_rows = plan_training_mix(docs).apply(docs).collect()

    expected_ids = [row.doc_id for row in report for _ in range(row.repeats)]
    assert Counter(row.doc_id for row in mixed_rows) == Counter(expected_ids)
    assert_extra_columns_preserved(mixed_rows)


def test_skips_unweighted_or_empty_sources_and_caps_at_max_epochs(spark):
    docs = documents(
        spark, [(1, "a b", "en", "A"), (2, "c", "en", "B"), (3, None, "en", "C")]
    )
    weights_df = spark.sql("VALUES ('A', 1), ('A', 1), ('B', NULL), ('C', 5)").toDF(
        "source", "weight"
    )

    rows = plan_mix(docs, weights_df, epochs=9, max_epochs=3).report().collect()

    assert sorted((row.doc_id, row.target, row.taken) for row in rows) == [
        (1, 6, 6),
        (2, 0, 0),
        (3, 0, 0),
    ]


def test_empty_input_returns_empty_mix(spark):
    docs = documents(spark, [])

    mix = plan_mix(docs, assign_cyclic_weights(docs, (1.0,)))

    assert mix.report().isEmpty() and mix.apply(docs).isEmpty()
