"""Word shingle sets and blocking keys. Any two similar sets are guaranteed to share a minimum number of keys.

The keys are based on the pigeonhole principle (Arasu, Ganti and Kaushik, "Efficient exact set-similarity joins",
2006). Shingles are hash-partitioned into buckets, and each bucket is hashed to one key. Sets that differ in
``d`` shingles differ in at most ``d`` buckets, so they share ``s`` of their ``d + s`` largest buckets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from hoopframe.llm.flat import (
    GOLDEN,
    find_words,
    flatten_bytes,
    mix64,
    iter_slices,
    span_hashes,
    window_hashes,
)

# The low bits of a key store its level. Level k covers pairs that differ in fewer than 2 ** k shingles.
LEVEL_BITS = 5
LEVELS = 1 << LEVEL_BITS


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    If a text has fewer than ``width`` words, they form a single shingle.
    """
    data, offsets = flatten_bytes(texts)
    words = find_words(data, offsets)
    word_hashes = span_hashes(data.lower(), words.starts, words.ends)
    shingle_hashes = window_hashes(word_hashes, width)
    sets = []
    for start, end in pairwise(words.offsets.tolist()):
        if end - start >= width:
            sorted_hashes = np.sort(shingle_hashes[start : end - width + 1])
            sets.append(
                sorted_hashes[
                    np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
                ]
            )
        else:
            sets.append(window_hashes(word_hashes[start:end], max(end - start, 1)))
    return sets


def iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Compute ``shingle_sets`` lazily in batches to bound memory use."""
    return (
        shingles
        for batch in iter_slices(texts, 1 << 20)
        for shingles in shingle_sets(batch, width)
    )


def min_shared_keys(level: int) -> int:
    """Return the minimum number of keys that two similar sets share at the smaller set's level."""
    return 1 + (1 << level) // 5


def pigeonhole_keys(shingles: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return a set's blocking keys for its own level and the levels of any smaller sets that could be similar."""
    if not len(shingles):
        return np.empty(0, np.int64)
    max_diffs = _max_differences(len(shingles), threshold)
    min_level = _max_differences(
        math.ceil(len(shingles) * threshold), threshold
    ).bit_length()
    levels = range(min_level, max_diffs.bit_length() + 1)
    return np.concatenate(
        [
            _level_keys(shingles, level, min(max_diffs, (1 << level) - 1))
            for level in levels
        ]
    )


def _max_differences(size: int, threshold: Fraction) -> int:
    return size * (threshold.denominator - threshold.numerator) // threshold.numerator


def _level_keys(shingles: np.ndarray, level: int, max_diffs: int) -> np.ndarray:
    # Use more buckets than keys so that the smallest, least selective buckets can be dropped.
    n_buckets = (3 << level) // 2 + 6 if level else 1
    bucket_ids = ((shingles >> 32) * n_buckets >> 32).view(np.int64)
    sums = np.arange(1, n_buckets + 1, dtype=np.uint64) * GOLDEN
    np.add.at(sums, bucket_ids, shingles)
    keys = (mix64(sums) << LEVEL_BITS | level).view(np.int64)
    buckets_by_size = np.argsort(
        -np.bincount(bucket_ids, minlength=n_buckets), kind="stable"
    )
    return keys[buckets_by_size[: max_diffs + min_shared_keys(level)]]
