"""Tests for secret detection and masking. All credentials in this file are fake."""

import hashlib
import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from aerostrata.llm import queries
from aerostrata.llm.secrets import (
    ENCODINGS,
    fdr_threshold,
    find_secrets,
    mask_secrets,
    randomness_scores,
)
from tests.llm.support import (
    arrow_documents,
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    with_clashing_columns,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = "AKIA" + "EXAMPLE" * 2 + "77"
NON_SECRETS = [
    "getUserAccountManagerFactoryInstance",
    "AbstractSingletonProxyFactoryBean2",
    "Donaudampfschifffahrtsgesellschaft",
    "usr/local/share/python3/site/packages",
    "how-to-bake-bread-in-10minutes-at-home",
    "aB3aB3aB3aB3aB3aB3aB3aB3aB3aB3",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "0000000000000000000000000000000a",
    "0f1e2d3c4b5a69780f1e2d3c4b5a69780f1e2d3c4b5a6978",
]


def known_shapes_by_brute_force(text: str) -> list[str]:
    rules = [("assign", ASSIGNMENT_PATTERN, 2, 12), ("access", "AKIA[A-Z0-9]+", 0, 18)]
    rules.append(("hex", "[0-9a-f]+", 0, 16))
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def test_pattern_detection_matches_brute_force(spark, tmp_path):
    fragments = [
        "Token",
        "API_key",
        "paſſword",
        '"',
        " ",
        "=",
        ": ",
        "😀",
        "é",
        "\n",
        "AKIA",
    ]
    fragments += ["deadbeef", "secret=", "0123456", "ABCDEFG", ACCESS_KEY]
    rows = [
        (i, "".join(random.Random(i).choices(fragments, k=i % 50))) for i in range(300)
    ]
    rows += [(300, "é 0123456789abcdef " * 5000), (301, None)]
    pq.write_table(arrow_documents(rows), tmp_path / "documents.parquet")

    by_id = {
        row.doc_id: row for row in queries.secret_scan(spark, str(tmp_path)).collect()
    }

    for doc_id, text in rows:
        row, spans = by_id[doc_id], known_shapes_by_brute_force(text or "")
        assert [
            span for span in row.spans.split(",") if span[:1] in ("a", "h")
        ] == spans
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert list(row[1:4]) == [
            ",".join(spans).count(kind) for kind in ("assign", "access", "hex")
        ]


def test_detects_random_keys_in_all_encodings_without_false_positives(spark):
    rng = random.Random(1)
    keys = [
        "".join(rng.choices(alphabet, k=40))
        for alphabet in list(ENCODINGS.values()) * 30
    ]
    rows = [(i, f"é {token} end") for i, token in enumerate(keys + NON_SECRETS)]

    actual = find_secrets(
        with_clashing_columns(documents(spark, rows + make_edge_case_rows()))
    ).collect()

    flagged = {
        row.text.split()[1] for row in actual if (2, "random", 42) in row.secrets
    }
    assert len(flagged) >= 0.98 * len(keys)
    assert sum("random" in str(row.secrets) for row in actual) == len(
        flagged & set(keys)
    )
    assert [row.secrets for row in actual if row.doc_id in (None, 9001, 9005)] == [
        []
    ] * 4
    assert_extra_columns_preserved(actual, "secrets")


def test_randomness_scores_match_hand_computed_values(spark):
    scores = (
        spark.range(1)
        .select(randomness_scores(lit("00ff")), randomness_scores(lit("+-")))
        .first()
    )

    variance = (16**2 - 1) / 12
    assert (scores[0].encoding, scores[0].n_groups, scores[1]) == ("hex", 3, None)
    assert scores[0].symbols == pytest.approx((28 - 15) / 30**0.5)
    assert scores[0].groups == pytest.approx(0.5**2 / 2.5 + 0.5 + 1)
    assert scores[0][-2:] == pytest.approx((1 / 3**0.5, 7.5**2 / variance / 3**0.5))


def test_fdr_threshold_corrects_for_multiple_comparisons(spark):
    p_value_sets = [[0.04], [0.04, 0.9], [0.03, 0.04], [0.001, 0.04, 0.9]]

    thresholds_df = spark.range(1).select(
        *(fdr_threshold(lit(p_values), 0.05) for p_values in p_value_sets)
    )

    assert list(thresholds_df.first()) == [0.04, None, 0.04, 0.001]


def test_masking_merges_overlapping_spans_and_preserves_other_data(spark):
    masked_by_text = {
        f"😀 token = {'0123456789abcdef' * 2} é {ACCESS_KEY}": "😀 [SECRET] é [SECRET]",
        f"{ACCESS_KEY}deadbeefdeadbeef, and more": "[SECRET], and more",
    }
    rows = [*enumerate(masked_by_text), *make_edge_case_rows()]
    docs = with_clashing_columns(documents(spark, rows))

    masked_df = mask_secrets(docs)
    actual = masked_df.collect()

    assert (masked_df.columns, len(actual)) == (docs.columns, len(rows))
    assert {row[:2] for row in actual} == {
        (i, masked_by_text.get(text, text)) for i, text, *_ in rows
    }
    assert_extra_columns_preserved(actual)


def test_masking_handles_empty_input(spark):
    assert mask_secrets(documents(spark, [])).isEmpty()
