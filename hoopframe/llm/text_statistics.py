"""Word, symbol and repetition counts used by the basic quality rules."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from hoopframe.llm.flat import (
    WHITESPACE,
    WordSpans,
    bytes_isin,
    count_per_segment,
    find_words,
    mix64,
    segment_ids,
    span_hashes,
    window_hashes,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
UTF8_CONTINUATION = bytes(range(0x80, 0xC0))
STATISTICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def text_statistics(
    data: bytes, offsets: np.ndarray, words: WordSpans
) -> list[np.ndarray]:
    """Compute the ``STATISTICS_SCHEMA`` columns for texts stored as a flat byte buffer with offsets."""
    return [
        np.diff(words.offsets),
        np.diff(offsets)
        - count_per_segment(bytes_isin(data, WHITESPACE + UTF8_CONTINUATION), offsets),
        count_per_segment(bytes_isin(data, SYMBOLS), offsets),
        _count_duplicate_lines(data, offsets, words),
        _count_repeated_words(data, words),
    ]


def _count_duplicate_lines(
    data: bytes, offsets: np.ndarray, words: WordSpans
) -> np.ndarray:
    lines = find_words(data, offsets, b"\n")
    n_texts = len(offsets) - 1
    has_words = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    text_ids = segment_ids(lines.offsets)[has_words]
    _, unique_idx = np.unique(
        _salt_hashes_by_text(
            text_ids, span_hashes(data, lines.starts[has_words], lines.ends[has_words])
        ),
        return_index=True,
    )
    return np.bincount(text_ids, minlength=n_texts) - np.bincount(
        text_ids[unique_idx], minlength=n_texts
    )


def _count_repeated_words(data: bytes, words: WordSpans) -> np.ndarray:
    ngram_hashes = window_hashes(
        span_hashes(data, words.starts, words.ends), REPEAT_WINDOW
    )
    text_ids = segment_ids(words.offsets)
    starts = np.flatnonzero(
        text_ids[: len(ngram_hashes)] == text_ids[REPEAT_WINDOW - 1 :]
    )
    ngram_ids = (
        pa.array(_salt_hashes_by_text(text_ids[starts], ngram_hashes[starts]))
        .dictionary_encode()
        .indices.to_numpy()
    )
    is_repeated = np.zeros(len(text_ids), bool)
    is_repeated[
        starts[np.bincount(ngram_ids)[ngram_ids] > 1, None] + np.arange(REPEAT_WINDOW)
    ] = True
    return count_per_segment(is_repeated, words.offsets)


def _salt_hashes_by_text(text_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Salt hashes with their text ID so that they match only within the same text."""
    return hashes + mix64(text_ids.astype(np.uint64))
