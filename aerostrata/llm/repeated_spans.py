"""Substring deduplication: remove sentence spans that already occurred earlier in the corpus."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    isnotnull,
    xxhash64,
)

from aerostrata.llm import arrays
from aerostrata.llm.expressions import carried, restore_columns
from aerostrata.operators.joins import salted_join
from aerostrata.sources.workspace import checkpoint

_CLEANED_SCHEMA = (
    "struct<text:string,n_sentences:long,removed_sentences:long,removed_words:long>"
)
_SENTENCE_MARKS = list(b".!?")
_CLAUSE_MARKS = list(b",:;")
_CLOSING_MARKS = list(b"\"')]")


@dataclass(frozen=True)
class SpanRules:
    """Length thresholds for splitting text into sentences and grouping them into spans.

    A span has ``sentences`` sentences by default. It is extended to at least ``min_words`` words,
    since short spans repeat by chance, and ends early once it reaches ``enough_words``. Quoted
    passages often start or end mid-sentence, so sentences over ``long_sentence`` words are split
    at commas, colons and semicolons. Transcripts and lists have no punctuation at all, so segments
    still over ``run_on`` words are split into chunks of at most ``piece_words``, at content-defined
    boundaries that depend only on nearby words.
    """

    sentences: int = 3
    min_words: int = 18
    enough_words: int = 24
    long_sentence: int = 16
    run_on: int = 32
    piece_words: int = 8


STANDARD_RULES = SpanRules()


def remove_repeated_spans(
    docs: DataFrame, rules: SpanRules = STANDARD_RULES
) -> DataFrame:
    """Remove the sentences of duplicate spans from ``text``, keeping each first occurrence.

    A sentence ends at a line break or at a word ending in ``.``, ``!`` or ``?``, optionally
    followed by a closing quote or bracket. Every sentence starts one span and ends another, so a
    repeated passage is removed in full. Spans are compared by a 64-bit hash of their words. The
    first occurrence is the earliest in the document with the lowest ``doc_id``. Adds or overwrites
    ``n_sentences``, ``removed_sentences`` and ``removed_words``.

    All rows are kept, even if their text becomes empty. Null texts and texts shorter than a span
    are unchanged, and long texts are searched in full. Null ids sort last. Rows with the same id
    are not deduplicated against each other. Empty input returns an empty DataFrame.
    """
    if min(rules.sentences, rules.min_words, rules.enough_words) < 1:
        raise ValueError("A span needs at least one sentence and one word")
    if not 1 <= rules.piece_words <= rules.run_on:
        raise ValueError("A piece needs at least one word, and no more than run_on")
    hash_spans = partial(_distinct_span_hashes, rules=rules)
    span_hashes_udf = arrays.make_text_udf(hash_spans, "array<long>", bulky=True)
    clean = arrays.make_text_udf(
        partial(_remove_spans, rules=rules), _CLEANED_SCHEMA, bulky=True
    )
    join_key = xxhash64("doc_id", "text").alias("key")

    doc_spans = checkpoint(
        docs.select("doc_id", join_key, span_hashes_udf("text").alias("spans"))
    )
    spans = doc_spans.select("doc_id", "key", explode("spans").alias("span"))
    repeated = checkpoint(
        spans.groupBy("span")
        .agg(F.min("doc_id").alias("first_id"), count("*").alias("rows"))
        .filter((col("rows") > 1) & isnotnull("first_id"))
        .drop("rows")
    )
    duplicates = salted_join(spans, repeated, ["span"]).filter(
        "doc_id IS DISTINCT FROM first_id"
    )
    # The collected sets are bounded: a text has at most two spans per sentence.
    removals = checkpoint(
        duplicates.groupBy("key").agg(collect_set("span").alias("lost"))
    )

    # Both sides come directly from a shuffle, so Spark can split partitions skewed by a hot key.
    joined = docs.select(*carried(docs), join_key).join(
        removals.hint("merge"), "key", "left"
    )
    text = col(f"carried{docs.columns.index('text')}")
    cleaned = col("cleaned")
    return restore_columns(
        joined.withColumn("cleaned", clean(text, "lost")),
        docs,
        text=coalesce(cleaned.text, text),
        **{
            name: cleaned[name]
            for name in ("n_sentences", "removed_sentences", "removed_words")
        },
    )


class _Sentences:
    """Sentence boundaries for a batch of texts, and their sorted spans ``[firsts, ends)``."""

    def __init__(self, column: pa.Array, rules: SpanRules):
        self.texts = texts = arrays.TextBuffer(column)
        starts, ends = texts.words()
        last_bytes = texts.data[ends - 1]
        is_enclosed_end = np.isin(last_bytes, _CLOSING_MARKS) & np.isin(
            texts.data[ends - 2], _SENTENCE_MARKS
        )
        is_start = np.concatenate(
            [[True], np.isin(last_bytes, _SENTENCE_MARKS) | is_enclosed_end]
        )
        is_start[np.searchsorted(starts, np.flatnonzero(texts.data == ord("\n")))] = (
            True
        )
        lengths = np.diff(np.flatnonzero(is_start))
        in_long_sentence = np.repeat(lengths > rules.long_sentence, lengths)
        is_start[1:] |= in_long_sentence & np.isin(last_bytes, _CLAUSE_MARKS)
        word_hashes = texts.hashes(starts, ends)
        is_start[_find_run_on_splits(word_hashes, np.flatnonzero(is_start), rules)] = (
            True
        )
        self.word_borders = offsets = np.flatnonzero(is_start)
        self.byte_starts = starts[offsets[:-1]]
        self.byte_ends = ends[offsets[1:] - 1]
        self.borders = texts.borders_among(self.byte_starts)
        self.owners = arrays.offsets_to_row_indices(self.borders)
        self.firsts, self.ends = self._spans(rules)
        self.hashes = arrays.hash_ranges(
            word_hashes, offsets[self.firsts], offsets[self.ends]
        )

    def _spans(self, rules: SpanRules) -> tuple[np.ndarray, np.ndarray]:
        def get_span_lengths(offsets: np.ndarray) -> np.ndarray:
            """Return the length, in sentences, of the span starting at each sentence."""
            min_lengths, max_lengths = (
                np.searchsorted(offsets, offsets[:-1] + n_words) - indices
                for n_words in (rules.min_words, rules.enough_words)
            )
            return np.minimum(np.maximum(min_lengths, rules.sentences), max_lengths)

        indices = np.arange(len(self.owners))
        offsets = self.word_borders
        starts = np.concatenate(
            [indices, indices + 1 - get_span_lengths(-offsets[::-1])[::-1]]
        )
        ends = np.concatenate([indices + get_span_lengths(offsets), indices + 1])
        row_indices = np.tile(self.owners, 2)
        in_text = (starts >= self.borders[row_indices]) & (
            ends <= self.borders[row_indices + 1]
        )
        return np.divmod(
            np.unique(starts[in_text] * len(offsets) + ends[in_text]), len(offsets)
        )

    def without(self, row: int, is_removed: np.ndarray) -> bytes:
        """Drop flagged sentences from a text, keeping the adjacent gap with more line breaks."""
        raw, (first, end) = self.texts.raw, self.borders[row : row + 2]
        position = self.texts.borders[row]
        stop = self.texts.borders[row + 1] - 1
        edges = first + np.flatnonzero(
            np.diff(is_removed[first:end], prepend=False, append=False)
        )
        parts = []
        for low, high in zip(edges[0::2], edges[1::2]):
            cut_start = self.byte_ends[low - 1] if low > first else position
            cut_end = self.byte_starts[high] if high < end else stop
            gaps = (
                raw[cut_start : self.byte_starts[low]],
                raw[self.byte_ends[high - 1] : cut_end],
            )
            gap = (
                max(gaps, key=lambda gap: gap.count(b"\n"))
                if first < low and high < end
                else b""
            )
            parts += [raw[position:cut_start], gap]
            position = cut_end
        return b"".join([*parts, raw[position:stop]])


def _find_run_on_splits(
    hashes: np.ndarray, offsets: np.ndarray, rules: SpanRules
) -> np.ndarray:
    """Return split points for run-on sentences: the index of each window's minimum-hash word.

    Uses winnowing (Schleimer et al., SIGMOD 2003). Copies of a passage are split identically
    regardless of their position, except within one window of either end.
    """
    lengths = np.diff(offsets)
    n_windows = np.where(lengths > rules.run_on, lengths - rules.piece_words + 1, 0)
    sentence_indices, window_offsets = arrays.expand_counts(n_windows)
    min_indices = starts = offsets[sentence_indices] + window_offsets
    for i in range(1, rules.piece_words):
        min_indices = np.where(
            hashes[starts + i] < hashes[min_indices], starts + i, min_indices
        )
    return min_indices


def _distinct_span_hashes(texts: pa.Array, rules: SpanRules) -> pa.Array:
    sentences = _Sentences(texts, rules)
    offsets = np.searchsorted(sentences.firsts, sentences.borders)
    return arrays.to_arrow_hash_lists(*arrays.distinct_rows(sentences.hashes, offsets))


def _remove_spans(texts: pa.Array, lost: pa.ListArray, rules: SpanRules) -> pa.Array:
    """Remove cross-row (``lost``) and within-text duplicate spans; text is null if unchanged."""

    def hash_with_row(hashes: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
        return hashes + arrays.mix64(row_indices.astype(np.uint64))

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.diff(arrays.counts_to_offsets(values)[sentences.borders])

    sentences = _Sentences(texts, rules)
    span_keys = hash_with_row(sentences.hashes, sentences.owners[sentences.firsts])
    row_indices, _ = arrays.expand_counts(lost.value_lengths().fill_null(0).to_numpy())
    is_duplicate = np.ones(len(span_keys), bool)
    is_duplicate[np.unique(span_keys, return_index=True)[1]] = False
    is_duplicate |= np.isin(
        span_keys, hash_with_row(lost.flatten().to_numpy().view(np.uint64), row_indices)
    )

    start_counts, end_counts = (
        np.bincount(bounds[is_duplicate], minlength=len(sentences.word_borders))
        for bounds in (sentences.firsts, sentences.ends)
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0
    n_removed = sum_per_text(is_removed)
    cleaned = [
        sentences.without(row, is_removed) if n else None
        for row, n in enumerate(n_removed)
    ]
    columns = {
        "text": pa.array(cleaned, pa.binary()).view(pa.string()),
        "n_sentences": pa.array(np.diff(sentences.borders)),
        "removed_sentences": pa.array(n_removed),
        "removed_words": pa.array(
            sum_per_text(is_removed * np.diff(sentences.word_borders))
        ),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
