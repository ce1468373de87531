"""Suffix arrays via prefix-free parsing (Boucher et al., "Prefix-free parsing for building big BWTs", 2019).

Triggers split texts into phrases, each running from one trigger through the next. Every suffix of a text begins
with a phrase suffix that contains exactly one trigger, at its end, so these phrase suffixes are prefix-free. The
suffix array of the dictionary (the distinct phrases) therefore orders all suffixes that begin differently, and the
suffix array of the parse (the sequence of phrase ranks) breaks the ties.

A window is a trigger if its minimum rolling hash is its first or its last (Edgar, "Syncmers are more sensitive
than minimizers", 2021). This depends only on the window's bytes, yet guarantees a trigger in any ``gap``
consecutive positions, so phrase length is bounded for any input.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from hoopframe.llm.flat import GOLDEN, mix64, segment_ids, places

# Window size of the rolling hash.
NGRAM_BYTES = 8


class Phrases(NamedTuple):
    """The byte ranges of the phrases. The phrases of text ``i`` have indices ``offsets[i]:offsets[i + 1]``.

    Each suffix of a text belongs to exactly one phrase ``j``: it starts after ``lasts[j - 1]`` and at or before
    ``lasts[j]``.
    """

    starts: np.ndarray
    ends: np.ndarray
    lasts: np.ndarray
    offsets: np.ndarray


def max_phrase_gap(length: int) -> int:
    """Return the largest gap for which every string of ``length`` bytes contains a complete phrase."""
    return (length - NGRAM_BYTES + 1) // 3


def rolling_hashes(data: bytes) -> np.ndarray:
    return mix64(
        np.ndarray(len(data), "<u8", data + bytes(NGRAM_BYTES), strides=(1,)) + GOLDEN
    )


def parse(hashes: np.ndarray, offsets: np.ndarray, gap: int) -> Phrases:
    """Split texts into phrases using their ``rolling_hashes``. A text's first and last phrases have no outer trigger."""
    hashes32 = window_minima = (hashes >> 32).astype(np.uint32)
    window_size = 1
    while step := min(window_size, gap + 1 - window_size):
        window_minima = np.minimum(window_minima[:-step], window_minima[step:])
        window_size = window_size + step
    triggers = np.flatnonzero(
        (window_minima == hashes32[: len(window_minima)])
        | (window_minima == hashes32[gap:])
    )
    triggers = triggers[
        triggers + gap + NGRAM_BYTES
        <= offsets[np.searchsorted(offsets, triggers, "right")]
    ]
    trigger_offsets = np.searchsorted(triggers, offsets)
    return Phrases(
        starts=np.insert(triggers, trigger_offsets[:-1], offsets[:-1]),
        ends=np.insert(triggers + gap + NGRAM_BYTES, trigger_offsets[1:], offsets[1:]),
        lasts=np.insert(triggers, trigger_offsets[1:], offsets[1:] - 1),
        offsets=trigger_offsets + np.arange(len(offsets)),
    )


def suffix_array(
    data: bytes, offsets: np.ndarray, gap: int, shortest: int = 1
) -> np.ndarray:
    """Sort the suffixes of at least ``shortest`` bytes and return their start offsets. Suffixes end at text boundaries."""
    phrases = parse(rolling_hashes(data), offsets, gap)
    phrase_ranks = _rank_strings(data, phrases.starts, phrases.ends)
    next_suffix_ranks = _shift_ranks(
        _rank_suffixes(phrase_ranks, phrases.offsets), phrases.offsets, 1
    )

    counts = np.maximum(np.diff(offsets) - shortest + 1, 0)
    starts = np.repeat(offsets[:-1], counts) + places(counts)
    phrase_indices = np.searchsorted(phrases.lasts, starts)
    ends = phrases.ends[phrase_indices]
    # Deduplicate the dictionary suffixes so that each is sorted once, however often its phrase occurs.
    _, unique_indices, inverse = np.unique(
        phrase_ranks[phrase_indices] << 32 | ends - starts,
        return_index=True,
        return_inverse=True,
    )
    dictionary_ranks = _rank_strings(
        data, starts[unique_indices], ends[unique_indices]
    )[inverse]
    return starts[
        np.argsort(
            dictionary_ranks << 32 | next_suffix_ranks[phrase_indices], kind="stable"
        )
    ]


def byte_rows(data: bytes, starts: np.ndarray, width: int) -> np.ndarray:
    """Return a matrix with one row of ``width`` bytes for each start offset."""
    return sliding_window_view(np.frombuffer(data + bytes(width), np.uint8), width)[
        starts
    ]


def as_binary(rows: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.binary(rows.shape[1]), len(rows), [None, pa.py_buffer(rows.ravel())]
    )


def _rank_strings(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the one-based dense rank of each byte range in lexicographic order. Equal strings share a rank."""
    lengths = (ends - starts).astype(np.int32)
    rows = byte_rows(data, starts, lengths.max(initial=0) + 4)
    rows *= np.arange(rows.shape[1], dtype=np.int32) < lengths[:, None]
    # Append the length to distinguish padding from zero bytes in the text.
    rows[:, -4:] = lengths.astype(">u4").view(np.uint8).reshape(-1, 4)
    return pc.rank(as_binary(rows), tiebreaker="dense").to_numpy().astype(np.int64)


def _rank_suffixes(ranks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Rank the suffixes of sequences of symbol ranks, using prefix doubling."""
    for exponent in range(int(np.diff(offsets).max(initial=1) - 1).bit_length()):
        ranks = (
            np.unique(
                ranks << 32 | _shift_ranks(ranks, offsets, 1 << exponent),
                return_inverse=True,
            )[1]
            + 1
        )
    return ranks


def _shift_ranks(ranks: np.ndarray, offsets: np.ndarray, step: int) -> np.ndarray:
    """Return the rank ``step`` positions ahead in the same sequence, or 0 past its end."""
    shifted_indices = np.arange(len(ranks)) + step
    return np.where(
        shifted_indices < offsets[1:][segment_ids(offsets)],
        ranks.take(shifted_indices, mode="clip"),
        0,
    )
