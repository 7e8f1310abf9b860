"""Tests that sketch decoding (peeling) recovers exactly the paragraphs that differ between versions."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from aerostrata.llm.fingerprints import (
    DEFAULT_SKETCH_CELLS,
    LONG_LINE,
    LONG_SENTENCE,
    compare_fingerprints,
    compare_versions,
    fingerprint,
    paragraph_digests,
)
from tests.llm.support import documents, make_prose, with_clashing_columns


def split_paragraphs(text: str | None) -> list[str]:
    paragraphs = []
    for line in re.findall(r"[^\r\n]+", text or ""):
        paragraphs.append("")
        is_long = len(line.encode()) >= LONG_LINE
        for sentence in re.split(r"(?<=[.!?] )", line):
            paragraphs[-1] += sentence
            if is_long and len(sentence.encode()) >= LONG_SENTENCE:
                paragraphs.append("")
    return list(filter(None, paragraphs))


def make_single_line_text(seed: int, n_sentences: int) -> str:
    """Generate a single line of short and long sentences."""
    rng = random.Random(seed)
    return "".join(
        make_prose((seed, i), rng.randrange(1, 20), sentence_words=20)[:-1]
        + rng.choice(".!?")
        + " "
        for i in range(n_sentences)
    )


def make_text_versions(seed: int) -> tuple[str, str]:
    rng = random.Random(seed)
    old = [
        f"é {rng.randrange(60)} " * rng.randrange(3) for _ in range(rng.randrange(80))
    ]
    new = [line if rng.random() > seed / 200 else f"new {rng.random()}" for line in old]
    return "\n".join(old), "\r\n".join(new)


@pytest.fixture(scope="module")
def compared(spark):
    lines = [f"line {number}" for number in range(40_000)]
    pairs = [
        (None, None),
        (None, ""),
        ("a", None),
        ("a\na", "a"),
        ("a\nb", "b\na"),
        ("a", "a\0"),
    ]
    pairs += [
        ("\n".join(lines), "\n".join(subset)) for subset in (lines[1:], lines[20_000:])
    ]
    pairs += [make_text_versions(seed) for seed in [*range(200), 7]]
    pairs += [
        (
            make_single_line_text(n, n),
            f" {make_single_line_text(-n, 3)}\n{make_single_line_text(n, n)[9:-1]}",
        )
        for n in range(40)
    ]
    docs = documents(spark, [(None, *pair) for pair in pairs]).withColumnRenamed(
        "lang", "new"
    )
    old, new = col("text"), col("new")
    return (
        with_clashing_columns(docs)
        .withColumns({"old_print": fingerprint(old), "new_print": fingerprint(new)})
        .withColumns(
            {
                "old_digests": paragraph_digests(old),
                "new_digests": paragraph_digests(new),
                "difference": compare_versions(old, new),
                "stored": compare_fingerprints(col("old_print"), col("new_print")),
                "unknown": compare_fingerprints(
                    col("old_print"), lit(None).cast("string")
                ),
            }
        )
        .collect()
    )


def test_diffs_match_brute_force(compared):
    assert len(compared) == 249
    for row in compared:
        old = Counter(split_paragraphs(row.text))
        new = Counter(split_paragraphs(row.new))
        paragraph_by_digest = dict(zip(row.old_digests, split_paragraphs(row.text)))
        paragraph_by_digest |= zip(row.new_digests, split_paragraphs(row.new))

        assert (
            Counter(map(paragraph_by_digest.get, row.difference.removed)) == old - new
        )
        assert Counter(map(paragraph_by_digest.get, row.difference.added)) == new - old
        union_size = (old | new).total()
        assert row.difference.likeness == (
            (old & new).total() / union_size if union_size else 1
        )
        assert (row.old_print == row.new_print) == (old == new)


def test_sketch_size_scales_with_diff_size_not_text_length(compared):
    diffs = (row.difference for row in compared if len(row.old_digests) > 99)
    cells_by_diff_size = {len(diff.removed): diff.cells for diff in diffs}

    assert (
        cells_by_diff_size[1] == DEFAULT_SKETCH_CELLS
        and 20_000 < cells_by_diff_size[20_000] < 200_000
    )
    assert len({len(row.old_print) for row in compared}) == 1


def test_stored_fingerprints_return_same_diff_or_null(compared):
    for row in compared:
        assert row.stored == (
            row.difference if row.difference.cells == DEFAULT_SKETCH_CELLS else None
        )
        assert row.unknown is None


def test_edit_to_single_line_text_produces_local_diff(spark):
    text = make_single_line_text(1, 5000)
    edit_pos = text.index(" the ", len(text) // 2)
    edited = lit(f"{text[:edit_pos]} all{text[edit_pos:]}")

    (diff,) = (
        documents(spark, [(1, text)]).select(compare_versions("text", edited)).first()
    )

    assert len(diff.removed) == 1 and len(diff.added) in (1, 2)
    assert diff.likeness > 0.99 and diff.cells == DEFAULT_SKETCH_CELLS


def test_empty_input_returns_no_fingerprints(spark):
    docs, text = documents(spark, []), col("text")

    assert docs.select(fingerprint(text), compare_versions(text, text)).collect() == []
