"""Tests for span deduplication against a sequential reference implementation."""

import random
from collections import Counter

from aerostrata.llm.repeated_spans import STANDARD_RULES, remove_repeated_spans
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    make_prose,
    with_clashing_columns,
)


def deduplicate_spans_by_brute_force(corpus: list[list[str]]) -> list[list[str]]:
    def meets_min_length(span_sentences: list[str]) -> bool:
        n_words = len(" ".join(span_sentences).split())
        rules = STANDARD_RULES
        meets_sentence_rule = (
            len(span_sentences) >= rules.sentences and n_words >= rules.min_words
        )
        return meets_sentence_rule or n_words >= rules.enough_words

    seen, deduplicated = set(), []
    for sentences in corpus:
        boundaries, removed = range(len(sentences) + 1), set()
        spans = {
            (start, end)
            for start in boundaries
            for end in boundaries
            if meets_min_length(sentences[start:end])
        }
        for start, end in sorted(spans):
            if (start, end - 1) not in spans or (start + 1, end) not in spans:
                span_text = " ".join(sentences[start:end])
                removed.update(range(start, end) if span_text in seen else ())
                seen.add(span_text)
        deduplicated.append(
            [sentence for i, sentence in enumerate(sentences) if i not in removed]
        )
    return deduplicated


def test_span_removal_matches_brute_force(spark):
    rng = random.Random(1)
    sentence_pool = [
        make_prose(i, n, sentence_words=n)
        for i, n in enumerate([1, 2, 5, 7, 8, 9, 13, 30])
    ]
    corpus = [
        [
            rng.choice([*sentence_pool, make_prose((i, j), 6)])
            for j in range(rng.randrange(14))
        ]
        for i in range(150)
    ]

    docs = documents(
        spark, [(i, " ".join(sentences)) for i, sentences in enumerate(corpus)][::-1]
    )
    actual = sorted(remove_repeated_spans(docs).collect())

    for row, sentences, expected in zip(
        actual, corpus, deduplicate_spans_by_brute_force(corpus), strict=True
    ):
        assert row.text == " ".join(expected)
        assert (
            row.n_sentences == len(sentences) == row.removed_sentences + len(expected)
        )
        assert row.removed_words == len(" ".join(sentences).split()) - len(
            row.text.split()
        )


def test_removes_repeated_spans_from_later_documents_and_handles_edge_cases(spark):
    passage = make_prose("passage", 54)
    clauses = make_prose("clauses", 60, sentence_words=10).lower().replace(".", ",")
    cases = [
        (1, f"First.\n{passage} Own end.\n", None),
        (2, f" Héad. {passage}\n\nTail!\n", " Héad.\n\nTail!\n"),
        (3, passage.replace(" ", "  "), ""),
        (None, f'He said "so." {passage}', 'He said "so."'),
        (4, f"Before {clauses} after.", None),
        (5, f"Other {clauses} rest.", f"Other {clauses.split(',')[0]}, rest."),
        *((row[0], row[1], None) for row in make_edge_case_rows()),
    ]
    docs = with_clashing_columns(documents(spark, [case[:2] for case in cases]))

    actual = remove_repeated_spans(docs).collect()

    expected = [
        (doc_id, text if cleaned is None else cleaned)
        for doc_id, text, cleaned in cases
    ]
    assert Counter(row[:2] for row in actual) == Counter(expected)
    assert_extra_columns_preserved(actual, "removed_words")


def test_detects_unpunctuated_spans_at_any_offset(spark):
    def make_unpunctuated(seed: object, n_words: int) -> str:
        return make_prose(seed, n_words).lower().replace(".", "")

    passages = [make_unpunctuated(i, 51) for i in range(40)] * 3
    contexts = [
        (make_unpunctuated((i, "a"), i % 37), make_unpunctuated((i, "z"), i % 41))
        for i in range(120)
    ]
    texts = [
        f"{head} {passage} {tail}".strip()
        for passage, (head, tail) in zip(passages, contexts)
    ]

    actual = sorted(remove_repeated_spans(documents(spark, enumerate(texts))).collect())

    assert [row.text for row in actual[:40]] == texts[:40]
    assert all(row.removed_words >= STANDARD_RULES.min_words for row in actual[40:])
    assert sum(row.removed_words for row in actual) > 0.8 * 80 * 51
    for row, (head, tail) in zip(actual, contexts, strict=True):
        assert row.text.startswith(head) and row.text.endswith(tail)


def test_handles_empty_input_and_null_text(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []
    assert remove_repeated_spans(documents(spark, [(1, None)])).first()[-3:] == (
        0,
        0,
        0,
    )
