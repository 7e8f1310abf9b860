"""Set similarity joins using signature trees and dual-tree traversal."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from aerostrata.llm import arrays

_FANOUT = 4
# Number of 64-bit bitmap words to compare per batch.
_WORDS_PER_STEP = 1 << 19


@dataclass(frozen=True)
class Level:
    """One tree level. Each node holds the OR of its leaves' bitmaps and their min/max set size."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def __len__(self) -> int:
        return len(self.smallest)

    def parents(self) -> "Level":
        """Build the parent level by merging each group of up to ``_FANOUT`` adjacent nodes."""
        group_starts = np.arange(0, len(self), _FANOUT)
        bitmaps = self.bitmaps[group_starts]
        for child in range(1, _FANOUT):
            siblings = self.bitmaps[child::_FANOUT]
            bitmaps[: len(siblings)] |= siblings
        min_sizes = np.minimum.reduceat(self.smallest, group_starts)
        return Level(
            bitmaps, min_sizes, np.maximum.reduceat(self.largest, group_starts)
        )


def token_bitmaps(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build a bitmap per set, with one bit for each token that occurs in at least two sets.

    Tokens never share a bit, so the popcount of two ANDed bitmaps is the exact intersection size.
    """
    _, token_ids, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    is_shared = counts > 1
    token_mask = is_shared[token_ids]
    bit_indices = (np.cumsum(is_shared) - 1)[token_ids[token_mask]]
    n_words = int(is_shared.sum()) // 64 + 1
    bitmaps = np.zeros((len(offsets) - 1) * n_words, np.uint64)
    word_indices = arrays.offsets_to_row_indices(offsets)[token_mask] * n_words + (
        bit_indices >> 6
    )
    np.add.at(
        bitmaps, word_indices, np.uint64(1) << (bit_indices & 63).astype(np.uint64)
    )
    return bitmaps.reshape(-1, n_words)


def similar_pairs(
    left: Level, right: Level | None, percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of leaf pairs with a Jaccard similarity of at least ``percent``.

    Builds a tree for each side and traverses both together. A node pair is pruned when even its
    maximum possible overlap is too small for the smallest sets that could match. If ``right`` is
    None, performs a self-join on ``left`` and yields each pair once.
    """
    levels = [(left, left if right is None else right)]
    while max(map(len, levels[-1])) > 1:
        left_level = levels[-1][0].parents()
        levels.append(
            (left_level, left_level if right is None else levels[-1][1].parents())
        )
    batch_size = max(_WORDS_PER_STEP // (left.bitmaps.shape[1] * _FANOUT**2), 1)
    left_child_offsets, right_child_offsets = np.divmod(np.arange(_FANOUT**2), _FANOUT)

    root = np.zeros(1, np.int64)
    stack = [(len(levels) - 1, root, root)]
    while stack:
        height, left_parents, right_parents = stack.pop()
        left_level, right_level = levels[height]
        a = (left_parents[:, None] * _FANOUT + left_child_offsets).ravel()
        b = (right_parents[:, None] * _FANOUT + right_child_offsets).ravel()
        is_valid = (a < len(left_level)) & (b < len(right_level))
        if right is None:
            is_valid &= a <= b if height else a < b
        a, b = a[is_valid], b[is_valid]
        is_candidate = _may_match(left_level, right_level, a, b, percent)
        a, b = a[is_candidate], b[is_candidate]
        if height:
            starts = range(0, len(a), batch_size)
            stack += [
                (height - 1, a[i : i + batch_size], b[i : i + batch_size])
                for i in starts
            ]
        else:
            yield a, b


def _may_match(
    ours: Level, theirs: Level, a: np.ndarray, b: np.ndarray, percent: int
) -> np.ndarray:
    """Check whether each node pair's Jaccard upper bound reaches ``percent``. Exact for leaves."""
    common_bits = np.bitwise_count(ours.bitmaps[a] & theirs.bitmaps[b]).sum(
        axis=1, dtype=np.int64
    )
    overlap = np.minimum(common_bits, np.minimum(ours.largest[a], theirs.largest[b]))
    total_size = np.maximum(ours.smallest[a], overlap) + np.maximum(
        theirs.smallest[b], overlap
    )
    return 100 * overlap >= percent * (total_size - overlap)
