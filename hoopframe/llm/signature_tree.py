"""Signature trees over a block of sets, with a dual-tree traversal to find similar pairs.

Each node stores the bitwise OR of its descendants' token bitmaps and the range of their set sizes. Together these
bound the overlap, and therefore the similarity, of any pair of sets under two nodes. The traversal starts at the
two roots and prunes node pairs whose upper bound is below the threshold.

Sizes are stored as scaled overlap requirements (``needs``). At a threshold of ``p / q``, two sets are similar if
``2 * (p + q)`` times their overlap is at least the sum of their requirements. The requirement of a complete set is
``2 * p`` times its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from hoopframe.llm.flat import count_per_segment, counts_to_offsets, segment_ids, places

FANOUT = 4
# Approximate bitmap bits per token of an average set. With a larger vocabulary, multiple tokens map to one bit.
BITS_PER_TOKEN = 16
# Number of 64-bit bitmap words compared per batch.
WORDS_AT_ONCE = 1 << 19
# Fixed cost of a set in a block, on top of its token count. Bounds the number of sets, and so pairs, per task.
SET_WEIGHT = 1000
# Link schema: a node, a representative of its component, and a partial count of the rows linked to the node.
LINKS = "node long, partner long, n_linked long"

Pairs = tuple[np.ndarray, np.ndarray]


class TreeLevel(NamedTuple):
    """One level of a tree. ``folded`` is the maximum number of tokens any one set lost to bit collisions."""

    bitmaps: np.ndarray
    least_need: np.ndarray
    most_need: np.ndarray
    largest: np.ndarray
    folded: np.ndarray

    def take(self, indices: np.ndarray) -> TreeLevel:
        return TreeLevel(*(field[indices] for field in self))

    def parents(self) -> TreeLevel:
        starts = np.arange(0, len(self.bitmaps), FANOUT)
        reducers = (np.bitwise_or, np.minimum, np.maximum, np.maximum, np.maximum)
        return TreeLevel(
            *(reducer.reduceat(field, starts) for reducer, field in zip(reducers, self))
        )


class SignatureSets:
    """Non-empty sets and their bitmap signatures. Tokens unique to one set cannot overlap and are dropped.

    For sets that represent larger ones, pass their overlap requirements as ``needs``. Pairs that then require no
    overlap are skipped.
    """

    def __init__(self, sets: list[np.ndarray], needs: np.ndarray | None = None) -> None:
        self._sizes = np.array([len(tokens) for tokens in sets])
        self._needs = needs
        _, tokens, token_counts = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        is_shared = token_counts[tokens] > 1
        self._tokens = (np.cumsum(token_counts > 1) - 1)[tokens[is_shared]]
        self._offsets = counts_to_offsets(
            count_per_segment(is_shared, counts_to_offsets(self._sizes))
        )
        self._n_tokens = np.count_nonzero(token_counts > 1)

        n_words = (
            min(self._n_tokens, int(BITS_PER_TOKEN * self._sizes.mean())) // 64 + 1
        )
        bitmaps = np.zeros((len(sets), n_words), np.uint64)
        bits = np.uint64(1) << (self._tokens % 64).astype(np.uint64)
        np.bitwise_or.at(
            bitmaps, (segment_ids(self._offsets), self._tokens // 64 % n_words), bits
        )
        self._bitmaps, self._folded = bitmaps, np.diff(self._offsets) - _count_bits(
            bitmaps
        )
        # Sets with the same first token tend to be similar, and grouping them under one node keeps its bitmap sparse.
        self._order = np.lexsort([self._sizes, [tokens[0] for tokens in sets]])

    def similar_pairs(self, left_mask: np.ndarray, ratio: Fraction) -> Iterator[Pairs]:
        """Yield similar pairs between the sets in ``left_mask`` and the rest, or self-join if it selects all sets."""
        left = self._order[left_mask[self._order]]
        right = left if left_mask.all() else self._order[~left_mask[self._order]]
        needs = (
            2 * ratio.numerator * self._sizes if self._needs is None else self._needs
        )
        leaves = TreeLevel(self._bitmaps, needs, needs, self._sizes, self._folded)
        for left_idx, right_idx in traverse(
            leaves.take(left), leaves.take(right), ratio, mirrored=right is left
        ):
            left_idx = left[left_idx]
            right_idx = right[right_idx]
            is_similar = _meets_required_overlap(
                self._overlaps(left_idx, right_idx),
                needs[left_idx] + needs[right_idx],
                ratio,
            )
            yield left_idx[is_similar], right_idx[is_similar]

    def _overlaps(self, left_idx: np.ndarray, right_idx: np.ndarray) -> np.ndarray:
        bitmaps = self._bitmaps
        if self._n_tokens <= 64 * bitmaps.shape[1]:
            return _count_bits(bitmaps[left_idx] & bitmaps[right_idx])
        overlaps = np.zeros(len(left_idx), int)
        token_to_set = np.full(self._n_tokens, -1, np.int32)
        order = np.argsort(left_idx)
        for run in np.split(order, np.flatnonzero(np.diff(left_idx[order])) + 1):
            set_id = left_idx[run[0]]
            starts = self._offsets[right_idx[run]]
            token_to_set[
                self._tokens[self._offsets[set_id] : self._offsets[set_id + 1]]
            ] = set_id
            counts = self._offsets[right_idx[run] + 1] - starts
            right_tokens = self._tokens[np.repeat(starts, counts) + places(counts)]
            overlaps[run] = count_per_segment(
                token_to_set[right_tokens] == set_id, counts_to_offsets(counts)
            )
        return overlaps


def traverse(
    left: TreeLevel, right: TreeLevel, ratio: Fraction, mirrored: bool
) -> Iterator[Pairs]:
    """Build a tree over each side's leaves and yield candidate leaf pairs in bounded batches.

    Set ``mirrored`` for a self-join, where both sides have the same leaves and each pair is emitted once.
    """
    levels = [(left, right)]
    while max(len(side.bitmaps) for side in levels[-1]) > 1:
        levels.append(tuple(side.parents() for side in levels[-1]))
    batch_size = WORDS_AT_ONCE // left.bitmaps.shape[1] + 1
    left_child, right_child = np.divmod(np.arange(FANOUT * FANOUT), FANOUT)
    stack = [(len(levels) - 1, np.zeros(1, int), np.zeros(1, int))]
    while stack:
        height, left_idx, right_idx = stack.pop()
        if len(left_idx) > batch_size:
            stack.append((height, left_idx[batch_size:], right_idx[batch_size:]))
            left_idx = left_idx[:batch_size]
            right_idx = right_idx[:batch_size]
        left_level, right_level = levels[height]
        is_valid = (left_idx < len(left_level.bitmaps)) & (
            right_idx < len(right_level.bitmaps)
        )
        if mirrored:
            is_valid &= left_idx <= right_idx if height else left_idx < right_idx
        left_idx = left_idx[is_valid]
        right_idx = right_idx[is_valid]
        is_candidate = _may_be_similar(
            left_level.take(left_idx), right_level.take(right_idx), ratio
        )
        left_idx = left_idx[is_candidate]
        right_idx = right_idx[is_candidate]
        if len(left_idx) and height:
            children = (
                left_idx[:, None] * FANOUT + left_child,
                right_idx[:, None] * FANOUT + right_child,
            )
            stack.append((height - 1, *map(np.ravel, children)))
        elif len(left_idx):
            yield left_idx, right_idx


def reduce_pairs_to_links(pairs: Iterator[Pairs], rows: pa.Table) -> pa.Table:
    """Reduce a stream of row index pairs to ``LINKS`` using union-find, without buffering the pairs.

    ``rows`` must have ``node`` and ``copies`` columns.
    """
    nodes = rows["node"].to_numpy()
    copies = rows["copies"].to_numpy()
    roots = np.arange(len(nodes))
    n_linked = np.zeros(len(nodes), np.int64)
    for left, right in pairs:
        np.add.at(n_linked, left, copies[right])
        np.add.at(n_linked, right, copies[left])
        while (roots[left] != roots[right]).any():
            np.minimum.at(
                roots,
                np.maximum(roots[left], roots[right]),
                np.minimum(roots[left], roots[right]),
            )
            while (roots != roots[roots]).any():
                roots = roots[roots]
    return pa.table(
        {"node": nodes, "partner": nodes[roots], "n_linked": n_linked}
    ).filter(n_linked > 0)


def _may_be_similar(ours: TreeLevel, theirs: TreeLevel, ratio: Fraction) -> np.ndarray:
    max_overlap = _count_bits(ours.bitmaps & theirs.bitmaps) + np.minimum(
        ours.folded, theirs.folded
    )
    max_overlap = np.minimum(max_overlap, np.minimum(ours.largest, theirs.largest))
    return _meets_required_overlap(
        max_overlap, ours.least_need + theirs.least_need, ratio
    ) & (ours.most_need + theirs.most_need > 0)


def _meets_required_overlap(
    overlap: np.ndarray, needs: np.ndarray, ratio: Fraction
) -> np.ndarray:
    return 2 * (ratio.numerator + ratio.denominator) * overlap >= needs


def _count_bits(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=int)
