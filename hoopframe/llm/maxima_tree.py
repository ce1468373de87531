"""Dual-tree maximum inner-product search over non-negative sparse vectors.

Each node stores the element-wise maximum of the vectors in its subtree. The inner product of an item node and a
document node is therefore an upper bound on the score of every pair under them. If that bound is below the lowest
score threshold of those items, all the pairs are pruned at once (Ram and Gray, "Maximum inner-product search using
cone trees", 2012, uses the same traversal with different bounds).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np

from hoopframe.llm.flat import counts_to_offsets, segment_ids

FANOUT = 4
# Item nodes become dense sooner than document nodes, so they are split this many levels earlier.
ITEM_LEAD = 1


class SparseRows(NamedTuple):
    """Non-empty vectors in CSR format. Row ``i`` is ``offsets[i]:offsets[i + 1]`` of ``terms`` and ``values``."""

    terms: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def maxima(self, row_to_node: np.ndarray) -> SparseRows:
        """Return one row per node, holding the element-wise maximum of the rows assigned to it."""
        keys, inverse = np.unique(
            row_to_node[segment_ids(self.offsets)] << 32 | self.terms,
            return_inverse=True,
        )
        values = np.zeros(len(keys), np.int64)
        np.maximum.at(values, inverse, self.values)
        return SparseRows(
            keys & 0xFFFFFFFF, values, counts_to_offsets(np.bincount(keys >> 32))
        )

    def like_order(self, term_popularity: np.ndarray) -> np.ndarray:
        """Return a row order that keeps bounds tight: by most common term (a proxy for language), then total weight."""
        max_popularity = np.maximum.reduceat(
            term_popularity[self.terms], self.offsets[:-1]
        )
        return np.lexsort(
            [np.add.reduceat(self.values, self.offsets[:-1]), max_popularity]
        )


class ItemTree:
    """A tree of items, stored as sparse ``levels`` from the leaves up. Leaf ``i`` is the item ``order[i]``."""

    def __init__(self, items: SparseRows, term_popularity: np.ndarray) -> None:
        self.order = items.like_order(term_popularity)
        self.levels = [items.maxima(np.argsort(self.order))]
        while (n_nodes := len(self.levels[-1].offsets) - 1) > 1:
            self.levels.append(self.levels[-1].maxima(np.arange(n_nodes) // FANOUT))

    def weakest(self, thresholds: np.ndarray) -> list[np.ndarray]:
        """Return the minimum score threshold in each subtree, indexed by level and node."""
        levels = [thresholds[self.order]]
        for _ in self.levels[1:]:
            levels.append(
                np.minimum.reduceat(levels[-1], np.arange(0, len(levels[-1]), FANOUT))
            )
        return levels


class DocumentTree:
    """A tree over one block, with dense ``levels`` indexed by ``row_of[term]`` and node. Absent terms map to row 0."""

    def __init__(self, documents: SparseRows, term_popularity: np.ndarray) -> None:
        self.order = documents.like_order(term_popularity)
        is_present = np.bincount(documents.terms, minlength=len(term_popularity)) > 0
        self.row_of = np.cumsum(is_present) * is_present
        level = _allocate_level(np.count_nonzero(is_present) + 1, len(self.order))
        level[
            self.row_of[documents.terms],
            np.argsort(self.order)[segment_ids(documents.offsets)],
        ] = documents.values
        self.levels = [level]
        while (n_nodes := level.shape[1] // FANOUT) > 1:
            children, level = level, _allocate_level(len(level), n_nodes)
            level[:, :n_nodes] = reduce(
                np.maximum, (children[:, child::FANOUT] for child in range(FANOUT))
            )
            self.levels.append(level)


def _allocate_level(n_terms: int, n_nodes: int) -> np.ndarray:
    return np.zeros((n_terms, n_nodes + -n_nodes % FANOUT), np.int32)


def traverse(
    items: ItemTree, block: DocumentTree, thresholds: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each item with the documents that meet its threshold and their scores. Thresholds must be positive."""
    min_thresholds = items.weakest(thresholds)
    stack = [(len(items.levels) - 1, 0, len(block.levels) - 1, np.arange(FANOUT))]
    while stack:
        item_level, item_node, doc_level, doc_nodes = stack.pop()
        bounds = _bounds(
            items.levels[item_level], item_node, block, doc_level, doc_nodes
        )
        meets_threshold = bounds >= min_thresholds[item_level][item_node]
        doc_nodes = doc_nodes[meets_threshold]
        if not len(doc_nodes):
            continue
        if item_level and doc_level <= item_level + ITEM_LEAD:
            children = range(
                item_node * FANOUT,
                min((item_node + 1) * FANOUT, len(min_thresholds[item_level - 1])),
            )
            stack += [
                (item_level - 1, child, doc_level, doc_nodes) for child in children
            ]
        elif doc_level:
            stack.append(
                (
                    item_level,
                    item_node,
                    doc_level - 1,
                    (doc_nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel(),
                )
            )
        else:
            yield items.order[item_node], block.order[doc_nodes], bounds[
                meets_threshold
            ]


def _bounds(
    items: SparseRows, node: int, block: DocumentTree, level: int, nodes: np.ndarray
) -> np.ndarray:
    row_slice = slice(*items.offsets[node : node + 2])
    return (
        items.values[row_slice]
        @ block.levels[level][block.row_of[items.terms[row_slice], None], nodes]
    )
