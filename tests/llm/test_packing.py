"""Tests that sequence packing places every token exactly once with minimal padding."""

import random
from collections import Counter, defaultdict
from itertools import batched, islice

import pytest

from aerostrata.llm.expressions import word_count, words
from aerostrata.llm.packing import best_fit, pack, pack_tokens, sequence_costs
from aerostrata.operators import joins
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    make_prose,
    split_words,
    with_clashing_columns,
)

COSTS = sequence_costs([32, 64, 128, 256], overhead=8, attention_parity=1024)


def run_best_fit(lengths: list[int], costs: dict) -> list[list[int]]:
    return [column.tolist() for column in best_fit(lengths, costs)]


def test_best_fit_places_item_in_tightest_bin():
    assert run_best_fit([7, 6, 3, 3], {10: 1}) == [
        [0, 1, 0, 1],
        [0, 0, 7, 6],
        [10, 9],
        [10, 10],
    ]


def test_best_fit_opens_bin_with_lowest_cost_per_token():
    assert run_best_fit([4] * 4, {4: 5, 8: 9})[3] == [8, 8]
    assert run_best_fit([4] * 4, {4: 4, 8: 9})[3] == [4] * 4


def test_best_fit_shrinks_oversized_bins():
    assert run_best_fit([6, 6, 5, 5], {6: 7, 10: 10})[2:] == [[6, 6, 10], [6, 6, 10]]


def test_pack_places_each_token_once_regardless_of_partitioning(spark):
    rng = random.Random(1)
    rows = [(i, "w " * int(rng.lognormvariate(3.5, 1))) for i in range(1500)]
    rows += [
        (7000, "w " * 256),
        (7001, "w " * 257),
        *[(7002, "a b c")] * 1100,
        *make_edge_case_rows(),
    ]
    docs = with_clashing_columns(documents(spark, rows))

    placements, repartitioned_placements = (
        pack(df, word_count(docs.text), COSTS, shard_pieces=500).collect()
        for df in (docs, docs.repartition(5, "text"))
    )

    assert Counter(placements) == Counter(repartitioned_placements)
    token_counts = Counter()
    sequences = defaultdict(list)
    for piece in sorted(placements, key=lambda piece: piece.start):
        assert piece.start == token_counts[piece.doc_id, piece.copy]
        token_counts[piece.doc_id, piece.copy] += piece.length
        sequences[piece.sequence_id].append(piece)
    expected = Counter((row[0], len(split_words(row[1]))) for row in rows)
    assert (
        Counter((doc_id, length) for (doc_id, _), length in token_counts.items())
        == expected
    )
    assert sorted(piece.doc_id for piece in sequences.pop(None)) == [9001, 9002, 9003]
    for pieces in sequences.values():
        positions = sorted(
            piece.position + i for piece in pieces for i in range(piece.length)
        )
        assert positions == list(range(pieces[0].filled))
        assert {piece.capacity for piece in pieces} == {
            min(c for c in COSTS if c >= len(positions))
        }
    assert token_counts.total() > 0.99 * sum(
        pieces[0].capacity for pieces in sequences.values()
    )


@pytest.mark.parametrize("hot_rows", [joins.HOT_ROWS, 100], ids=["plain", "salted"])
def test_packed_sequences_unpack_to_original_documents(spark, monkeypatch, hot_rows):
    monkeypatch.setattr(joins, "HOT_ROWS", hot_rows)
    rows = (
        [(i, make_prose(i, i)) for i in range(300)]
        + [(7002, "a b c")] * 1100
        + make_edge_case_rows()
    )
    rows += [(7002, "d e f"), (None, "g h"), (None, "i j")]
    docs = with_clashing_columns(documents(spark, rows))

    sequences = pack_tokens(docs, words(docs.text), COSTS, shard_pieces=500).collect()

    pieces = Counter()
    for sequence in sequences:
        assert len(sequence.tokens) == sum(sequence.lengths) <= sequence.capacity
        tokens = iter(sequence.tokens)
        for doc_id, start, length in zip(
            sequence.doc_ids, sequence.starts, sequence.lengths
        ):
            pieces[doc_id, start, tuple(islice(tokens, length))] += 1
    assert pieces == Counter(
        (row[0], piece_index * max(COSTS), piece)
        for row in rows
        for piece_index, piece in enumerate(batched(split_words(row[1]), max(COSTS)))
    )


def test_empty_input_produces_no_sequences(spark):
    docs = documents(spark, [])

    assert pack(docs, docs.n_chars, COSTS).isEmpty()
    assert pack_tokens(docs, words(docs.text), COSTS).isEmpty()
