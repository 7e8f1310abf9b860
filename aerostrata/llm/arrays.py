"""Shared vectorized NumPy helpers for processing batches of text inside Spark tasks.

A ragged array, such as the words of each text, is a flat array plus ``offsets``: row ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Target bytes of text per slice. Bounds task memory unless a single text exceeds this size.
SLICE_BYTES = 1 << 18

# SplitMix64 constants.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, bulky: bool = False
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to size-bounded slices of its input columns.

    Set ``bulky`` to also stream large results slice by slice through an iterator UDF. Each use
    then needs its own Python worker, whereas all other UDFs in a projection share one.
    """

    def map_slices(columns: tuple[pa.Array, ...]) -> Iterator[pa.Array]:
        return (
            func(*(column[rows] for column in columns))
            for rows in iter_batch_slices(*columns)
        )

    def process_batch(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(map_slices(columns)))

    def stream_slices(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map_slices(batch if isinstance(batch, tuple) else (batch,))

    return arrow_udf(stream_slices if bulky else process_batch, return_type)


def iter_batch_slices(*columns: pa.Array) -> Iterator[slice]:
    """Split a batch into consecutive row slices, each with about ``SLICE_BYTES`` of string data."""
    row_sizes = np.full(len(columns[0]), 64)
    for column in columns:
        if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    split_indices = (
        np.flatnonzero(np.diff(counts_to_offsets(row_sizes)[:-1] // SLICE_BYTES)) + 1
    )
    return (
        slice(*bounds)
        for bounds in pairwise([0, *split_indices.tolist(), len(row_sizes)])
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + _GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert per-row element counts to row offsets."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand per-row counts into each element's row index and position within that row."""
    offsets = counts_to_offsets(counts)
    row_indices = offsets_to_row_indices(offsets)
    return row_indices, np.arange(len(row_indices)) - offsets[row_indices]


def sort_rows(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sort each row in place and return a mask of each value's first occurrence in its row."""
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return is_first[:-1]


def keep(
    values: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Filter a ragged array by a boolean mask and return the new values and offsets."""
    indices = np.flatnonzero(mask)
    return values[indices], np.searchsorted(indices, offsets)


def distinct_rows(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sort and deduplicate each row of a ragged array and return the new values and offsets."""
    values = values.copy()
    return keep(values, offsets, sort_rows(values, offsets))


def to_arrow_hash_lists(hashes: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array of hashes to Arrow lists of int64, since Spark longs are signed."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), hashes.view(np.int64))


def hash_ranges(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a polynomial rolling hash of each ``hashes[start:end]`` in O(1) time per range."""
    powers, inverse_powers = (
        np.full(len(hashes), base, np.uint64).cumprod()
        for base in (_GOLDEN_GAMMA, pow(_GOLDEN_GAMMA, -1, 1 << 64))
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), (hashes * powers).cumsum()])
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])


class TextBuffer:
    """A contiguous UTF-8 buffer of newline-terminated texts. Nulls are treated as empty strings."""

    def __init__(self, texts: pa.Array, lower_ascii: bool = False):
        encoded = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
        # Pad the buffer so an 8-byte read from anywhere in the last text stays in bounds.
        joined = b"\n".join([*encoded, b"\n" * 8])
        self.raw = joined.lower() if lower_ascii else joined
        self.data = np.frombuffer(self.raw, np.uint8)
        self.borders = counts_to_offsets(
            np.array([len(text) + 1 for text in encoded], np.int64)
        )

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end byte offsets of words delimited by ASCII whitespace."""
        return self._between((self.data == 32) | ((self.data >= 9) & (self.data <= 13)))

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end byte offsets of non-empty lines."""
        return self._between((self.data == ord("\n")) | (self.data == ord("\r")))

    def borders_among(self, starts: np.ndarray) -> np.ndarray:
        """Return the row offsets that group the sorted byte positions in ``starts`` by text."""
        return np.searchsorted(starts, self.borders)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte span. Spans must be non-empty."""
        lengths = ends - starts
        span_indices, chunk_indices = expand_counts((lengths + 7) >> 3)
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.raw, strides=(1,))
        chunk_starts = starts[span_indices] + 8 * chunk_indices
        excess_bits = 8 * np.maximum(chunk_starts + 8 - ends[span_indices], 0)
        chunks = uint64_view[chunk_starts] << excess_bits.view(np.uint64)
        chunk_hashes = mix64(chunks + chunk_indices.view(np.uint64) * _GOLDEN_GAMMA)
        return mix64(
            np.add.reduceat(chunk_hashes, np.flatnonzero(chunk_indices == 0))
            + lengths.view(np.uint64)
        )

    @staticmethod
    def _between(is_separator: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        boundaries = np.flatnonzero(np.diff(is_separator, prepend=True))
        return boundaries[0::2], boundaries[1::2]
