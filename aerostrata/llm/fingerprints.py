"""Document fingerprints for recovering the paragraph-level diff between two versions.

A fingerprint is an invertible Bloom lookup table (Goodrich and Mitzenmacher, 2011) of paragraph
digests. Subtracting two tables cancels all shared paragraphs, regardless of their number. The
remainder is decoded by peeling, which succeeds while the number of differences is below roughly
two thirds of the cell count.

A paragraph is a non-empty line. Many texts have lost their line breaks and would differ entirely
after any edit, so long lines are also split after each long sentence. A digest includes its
paragraph's occurrence number, so duplicates affect the fingerprint but paragraph order does not.
These column functions depend only on their arguments: duplicate rows get identical results, empty
input gives empty output, and no other columns are read.
"""

from base64 import b64decode, b64encode
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from aerostrata.llm import arrays

# Each digest is inserted into one cell of every subtable in a sketch.
_NUM_SUBTABLES = 3
_CELL_DTYPE = np.dtype([("count", "<u4"), ("digests", "<u8"), ("checks", "<u4")])
_DIFF_SCHEMA = (
    "struct<removed:array<long>,added:array<long>,likeness:double,cells:long>"
)
_SENTENCE_MARKS = list(b".!?")

DEFAULT_SKETCH_CELLS = 24
# Minimum byte lengths of a long line and a long sentence. Stored fingerprints depend on both.
LONG_LINE, LONG_SENTENCE = 400, 80


def fingerprint(text: Column, cells: int = DEFAULT_SKETCH_CELLS) -> Column:
    """Return a fixed-length, Base64-encoded sketch of the full text. Null is treated as empty."""
    return arrays.make_text_udf(
        partial(_compute_fingerprints, width=_subtable_width(cells)), "string"
    )(text)


def paragraph_digests(text: Column) -> Column:
    """Return paragraph digests in text order, for mapping a diff back to its paragraphs."""
    digests_udf = arrays.make_text_udf(
        lambda texts: arrays.to_arrow_hash_lists(*_hash_paragraphs(texts)),
        "array<long>",
    )
    return digests_udf(text)


def compare_versions(
    old: Column, new: Column, cells: int = DEFAULT_SKETCH_CELLS
) -> Column:
    """Return the ``removed`` and ``added`` digests, each sorted ascending, and the ``likeness``.

    ``likeness`` is the Jaccard similarity of the two versions' paragraphs, or 1 if neither has any.
    Null is treated as empty. If decoding fails, both sketches are rebuilt with twice the cells, so
    texts of any length are compared in full. The ``cells`` field reports the final cell count.
    """
    return arrays.make_text_udf(
        partial(_compare_texts, width=_subtable_width(cells)), _DIFF_SCHEMA
    )(old, new)


def compare_fingerprints(
    old: Column, new: Column, cells: int = DEFAULT_SKETCH_CELLS
) -> Column:
    """Compute the ``compare_versions`` diff from two stored fingerprints of the given cell count.

    The result is null if either input is null, or if the diff is too large to decode at this size.
    """
    compare = partial(_compare_stored_fingerprints, width=_subtable_width(cells))
    return arrays.make_text_udf(compare, _DIFF_SCHEMA)(old, new)


def _subtable_width(cells: int) -> int:
    if cells < _NUM_SUBTABLES or cells % _NUM_SUBTABLES:
        raise ValueError(
            f"The number of cells must be a positive multiple of {_NUM_SUBTABLES}"
        )
    return cells // _NUM_SUBTABLES


def _paragraph_bounds(texts: arrays.TextBuffer) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each paragraph.

    Each split point depends on a single sentence, so an edit does not move the other split points.
    """
    starts, ends = texts.lines()
    spaces = np.flatnonzero(texts.data == ord(" "))
    sentence_ends = spaces[np.isin(texts.data[spaces - 1], _SENTENCE_MARKS)] + 1
    line_indices = np.searchsorted(starts, sentence_ends) - 1
    sentence_starts = np.maximum(
        np.concatenate([[0], sentence_ends])[:-1], starts[line_indices]
    )
    in_long_line = ((ends - starts)[line_indices] >= LONG_LINE) & (
        sentence_ends < ends[line_indices]
    )
    splits = sentence_ends[
        in_long_line & (sentence_ends - sentence_starts >= LONG_SENTENCE)
    ]
    return np.sort(np.concatenate([starts, splits])), np.sort(
        np.concatenate([splits, ends])
    )


def _hash_paragraphs(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = arrays.TextBuffer(column)
    starts, ends = _paragraph_bounds(texts)
    hashes = texts.hashes(starts, ends)
    offsets = texts.borders_among(starts)
    row_indices = arrays.offsets_to_row_indices(offsets)
    order = np.lexsort((hashes, row_indices))
    is_first = np.ones(len(order), bool)
    is_first[1:] = (np.diff(hashes[order]) != 0) | (np.diff(row_indices) != 0)
    ranks = np.arange(len(order), dtype=np.uint64)
    hashes[order] += ranks - np.maximum.accumulate(ranks * is_first)
    return arrays.mix64(hashes), offsets


def _cell_index(digests: np.ndarray, subtable: int, width: int) -> np.ndarray:
    return (arrays.mix64(digests + (width * _NUM_SUBTABLES + subtable)) % width).view(
        np.int64
    )


def _checksum(digests: np.ndarray) -> np.ndarray:
    return arrays.mix64(digests).astype(np.uint32)


def _update_sketches(
    sketches: np.ndarray, rows: np.ndarray, digests: np.ndarray, signs: np.ndarray
) -> None:
    """Insert (+1) or delete (-1) digests in their rows' sketches. All sums wrap on overflow."""
    width = sketches.shape[2]
    deltas = {
        "count": signs.astype(np.uint32),
        "digests": digests * signs.astype(np.uint64),
        "checks": _checksum(digests) * signs.astype(np.uint32),
    }
    for subtable in range(_NUM_SUBTABLES):
        flat_indices = (rows * _NUM_SUBTABLES + subtable) * width + _cell_index(
            digests, subtable, width
        )
        for field, delta in deltas.items():
            np.add.at(sketches.reshape(-1)[field], flat_indices, delta)


def _build_sketches(digests: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    sketches = np.zeros((len(offsets) - 1, _NUM_SUBTABLES, width), _CELL_DTYPE)
    _update_sketches(
        sketches,
        arrays.offsets_to_row_indices(offsets),
        digests,
        np.ones(len(digests), np.int64),
    )
    return sketches


def _decode_sketch_diff(old: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, ...]:
    """Subtract the sketches and decode the difference by peeling.

    Return a mask of fully decoded sketches, and the row indices, digests and signs they yielded.
    """
    residual = np.empty_like(old)
    for field in _CELL_DTYPE.names:
        residual[field] = old[field] - new[field]
    width = residual.shape[2]
    peeled = []
    # Each pass that recovers a digest permanently empties a cell, which bounds the pass count.
    for _ in range(_NUM_SUBTABLES * width + 1):
        for subtable in range(_NUM_SUBTABLES):
            counts = residual["count"][:, subtable].astype(np.int32)
            rows, cell_indices = np.nonzero(np.abs(counts) == 1)
            cells, signs = residual[rows, subtable, cell_indices], counts[
                rows, cell_indices
            ].astype(np.int64)
            digests = cells["digests"] * signs.astype(np.uint64)
            is_pure = _checksum(digests) == cells["checks"] * signs.astype(np.uint32)
            is_pure &= _cell_index(digests, subtable, width) == cell_indices
            peeled.append((rows[is_pure], digests[is_pure], signs[is_pure]))
            _update_sketches(residual, rows[is_pure], digests[is_pure], -signs[is_pure])
        if not any(len(rows) for rows, _, _ in peeled[-_NUM_SUBTABLES:]):
            break
    is_decoded = ~residual.view(np.uint64).any(axis=(1, 2))
    rows, digests, signs = map(np.concatenate, zip(*peeled))
    return is_decoded, *(column[is_decoded[rows]] for column in (rows, digests, signs))


def _compute_fingerprints(texts: pa.Array, width: int) -> pa.Array:
    sketches = _build_sketches(*_hash_paragraphs(texts), width)
    return pa.array([b64encode(sketch.tobytes()) for sketch in sketches], pa.string())


def _compare_texts(old: pa.Array, new: pa.Array, width: int) -> pa.Array:
    def build_pending_sketches(digests: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        counts = np.diff(offsets)
        is_pending = np.repeat(cell_counts == 0, counts)
        return _build_sketches(
            digests[is_pending], arrays.counts_to_offsets(counts[pending_rows]), width
        )

    versions = [_hash_paragraphs(texts) for texts in (old, new)]
    cell_counts = np.zeros(len(old), np.int64)
    diffs = []
    while not diffs or not cell_counts.all():
        pending_rows = np.flatnonzero(cell_counts == 0)
        is_decoded, rows, digests, signs = _decode_sketch_diff(
            *(build_pending_sketches(*version) for version in versions)
        )
        diffs.append((pending_rows[rows], digests, signs))
        cell_counts[pending_rows[is_decoded]] = _NUM_SUBTABLES * width
        width *= 2
    return _build_diff_array(
        np.diff(versions[0][1]), cell_counts, *map(np.concatenate, zip(*diffs))
    )


def _compare_stored_fingerprints(old: pa.Array, new: pa.Array, width: int) -> pa.Array:
    def deserialize_sketches(column: pa.Array) -> np.ndarray:
        empty_sketch = bytes(_NUM_SUBTABLES * width * _CELL_DTYPE.itemsize)
        raw_sketches = [
            empty_sketch if encoded is None else b64decode(encoded)
            for encoded in column.to_pylist()
        ]
        if any(len(sketch) != len(empty_sketch) for sketch in raw_sketches):
            raise ValueError(f"Expected fingerprints of {_NUM_SUBTABLES * width} cells")
        return np.frombuffer(b"".join(raw_sketches), _CELL_DTYPE).reshape(
            -1, _NUM_SUBTABLES, width
        )

    old_sketches = deserialize_sketches(old)
    is_decoded, *diff = _decode_sketch_diff(old_sketches, deserialize_sketches(new))
    for column in (old, new):
        is_decoded &= column.is_valid().to_numpy(zero_copy_only=False)
    old_paragraph_counts = old_sketches["count"][:, 0].sum(axis=1, dtype=np.int64)
    return _build_diff_array(
        old_paragraph_counts, is_decoded * _NUM_SUBTABLES * width, *diff
    )


def _build_diff_array(
    old_paragraph_counts: np.ndarray,
    cell_counts: np.ndarray,
    rows: np.ndarray,
    digests: np.ndarray,
    signs: np.ndarray,
) -> pa.Array:
    def group_digests_by_row(mask: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        counts = np.bincount(rows[mask], minlength=len(cell_counts))
        order = np.lexsort((digests[mask].view(np.int64), rows[mask]))
        return (
            arrays.to_arrow_hash_lists(
                digests[mask][order], arrays.counts_to_offsets(counts)
            ),
            counts,
        )

    (removed, n_removed), (added, n_added) = group_digests_by_row(
        signs > 0
    ), group_digests_by_row(signs < 0)
    union_sizes = old_paragraph_counts + n_added
    similarity = np.where(
        union_sizes > 0,
        (old_paragraph_counts - n_removed) / np.maximum(union_sizes, 1),
        1.0,
    )
    return pa.StructArray.from_arrays(
        [removed, added, pa.array(similarity), pa.array(cell_counts)],
        ["removed", "added", "likeness", "cells"],
        mask=pa.array(cell_counts == 0),
    )
