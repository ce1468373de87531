"""Helpers for NumPy kernels, which represent a batch of texts or lists as one flat array plus offsets."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, MIX_FIRST, MIX_SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


class WordSpans(NamedTuple):
    """Byte ranges of words. The slice ``offsets[i]:offsets[i + 1]`` selects the words of text ``i``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def buffer_offsets(values: pa.Array) -> np.ndarray:
    """Return the buffer offset of each string, binary value or list, followed by the end offset of the last."""
    is_large_type = values.type in (
        pa.large_string(),
        pa.large_binary(),
    ) or pa.types.is_large_list(values.type)
    offsets = np.frombuffer(
        values.buffers()[1],
        np.int64 if is_large_type else np.int32,
        values.offset + len(values) + 1,
    )
    return offsets[values.offset :].astype(np.int64)


def iter_slices(values: pa.Array, target_size: int) -> Iterator[pa.Array]:
    """Yield slices of about ``target_size`` bytes or list items each, without splitting any value."""
    if len(values):
        boundaries = (
            np.flatnonzero(np.diff(buffer_offsets(values)[:-1] // target_size)) + 1
        )
        yield from (
            values.slice(start, end - start)
            for start, end in pairwise([0, *boundaries, len(values)])
        )


def flatten_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of non-null texts and the offsets that delimit each text."""
    offsets = buffer_offsets(texts)
    return (
        bytes(memoryview(texts.buffers()[2] or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def unflatten_bytes(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Build a binary array that shares memory with ``data``. Inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated items of non-null lists and the offsets that delimit each list."""
    offsets = buffer_offsets(lists)
    return lists.flatten().to_numpy(), offsets - offsets[0]


def unflatten_lists(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list array from flat items and offsets. Inverse of ``flatten_lists``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), items)


def code_points(data: bytes) -> np.ndarray:
    return np.frombuffer(data.decode().encode("utf-32-le"), np.uint32)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each item belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def places(counts: np.ndarray) -> np.ndarray:
    """Return each item's zero-based position within its segment, given the segment lengths."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def count_per_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values of ``mask`` in each segment."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def bytes_isin(data: bytes, members: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that occur in ``members``."""
    return np.frombuffer(
        data.translate(bytes(byte in members for byte in range(256))), bool
    )


def find_words(
    data: bytes, offsets: np.ndarray, separators: bytes = WHITESPACE
) -> WordSpans:
    """Find the maximal runs of non-separator bytes. Words never cross text boundaries."""
    in_word = ~bytes_isin(data, separators)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    return WordSpans(
        starts,
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
        np.searchsorted(starts, offsets),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * MIX_FIRST
    values = (values ^ (values >> 27)) * MIX_SECOND
    return values ^ (values >> 31)


def span_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span, reading eight bytes at a time."""
    n_chunks = np.maximum((ends - starts + 7) >> 3, 1)
    positions = np.repeat(starts, n_chunks) + 8 * places(n_chunks)
    remaining = (np.repeat(ends, n_chunks) - positions).astype(np.uint64)
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    chunks = uint64_view[positions] << (64 - 8 * np.minimum(remaining, 8))
    return np.add.reduceat(
        mix64(chunks ^ (remaining * GOLDEN)), counts_to_offsets(n_chunks)[:-1]
    )


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` consecutive hashes."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    combined = hashes[:n_windows]
    for offset in range(1, window_size):
        combined = combined * GOLDEN + hashes[offset : offset + n_windows]
    return mix64(combined)
