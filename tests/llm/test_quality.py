"""Tests for quality rules, using brute-force counts and injected low-quality documents."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from aerostrata.llm.quality import (
    fit_references,
    jensen_shannon_distance,
    evaluate_quality,
)
from tests.llm.support import (
    FUNCTION_WORDS,
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    make_prose,
    split_words,
    with_clashing_columns,
)

CLEAN_ROWS = [
    (i, make_prose(i, 60 + 9 * i, lang), lang)
    for i, lang in enumerate(["en", "de"] * 20)
]
# Deliberately degraded texts.
LOW_QUALITY_ROWS = [
    (100, make_prose(100, 200).upper()),
    (101, make_prose(101, 200).replace(" ", "### ")),
    (102, " ".join(word for word in make_prose(102, 900).split() if len(word) > 5)),
    (103, " ".join(map(str, range(200)))),
]
REPETITIVE_ROWS = [
    (
        200 + i,
        "".join(random.Random(i).choices(["a ", "b ", "A\n", "<|> ", "\n"], k=3 * i)),
    )
    for i in range(40)
]
BOUNDARY_ROWS = [
    (300, " ".join(f"w{i}" for i in range(49))),
    (301, " ".join(["x"] * 25 + [f"w{i}" for i in range(25)])),
    (302, " ".join(["x"] * 26 + [f"w{i}" for i in range(24)])),
    (303, make_prose(303, 300, "de"), None),
]


def counts_by_brute_force(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, gram in enumerate(trigrams)
        if counts[gram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


@pytest.fixture(scope="module")
def docs(spark):
    rows = (
        CLEAN_ROWS
        + LOW_QUALITY_ROWS
        + REPETITIVE_ROWS
        + BOUNDARY_ROWS
        + make_edge_case_rows()
    )
    rows = [(*row, None) if 200 <= (row[0] or 0) < 300 else row for row in rows]
    return with_clashing_columns(documents(spark, rows))


@pytest.fixture(scope="module")
def references(docs):
    return fit_references(docs)


@pytest.fixture(scope="module")
def judged(docs, references):
    return evaluate_quality(docs, references).collect()


def test_counts_match_brute_force(docs, judged):
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )

    assert len(judged) == docs.count()
    for row in judged:
        assert tuple(row[name] for name in columns) == counts_by_brute_force(
            row.text
        ), row.doc_id
    assert_extra_columns_preserved(judged, "n_words", "kept")


def test_references_contain_function_words_per_language(references):
    assert [reference.lang for reference in references] == ["en", "de"]
    for reference in references:
        assert set(reference.words[:8]) == set(FUNCTION_WORDS[reference.lang])
        assert sum(reference.class_shares) == pytest.approx(1, abs=0.02)


def test_distance_filter_keeps_clean_text_and_rejects_low_quality_text(judged):
    by_id = {row.doc_id: row for row in judged}

    assert all(
        by_id[doc_id].kept for doc_id in [*range(len(CLEAN_ROWS)), None, 9005, 9006]
    )
    assert [(by_id[i].base_failed, by_id[i].kept) for i, _ in LOW_QUALITY_ROWS] == [
        (False, False)
    ] * len(LOW_QUALITY_ROWS)
    assert (by_id[303].reference_lang, by_id[303].kept) == ("de", True)
    assert (by_id[9001].kept, by_id[9001].word_distance) == (False, None)


def test_empty_input_yields_no_references_and_falls_back_to_count_rules(spark):
    empty_df = documents(spark, [])

    assert fit_references(empty_df) == []
    assert evaluate_quality(empty_df, []).isEmpty()
    assert evaluate_quality(documents(spark, LOW_QUALITY_ROWS[:1]), []).first().kept


def test_jensen_shannon_distance(spark):
    pairs = [([1, 3], [2, 6]), ([1, 0], [0, 5]), ([1, 0], [1, 1]), ([0, 0], [1, 1])]

    distances_df = spark.range(1).select(
        *(jensen_shannon_distance(*map(lit, pair)) for pair in pairs)
    )

    partial_overlap_distance = math.sqrt(1.5 - 0.75 * math.log2(3))
    assert list(distances_df.first()) == [
        0,
        1,
        pytest.approx(partial_overlap_distance),
        None,
    ]
