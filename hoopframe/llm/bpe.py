"""Byte-level BPE encoding and decoding, vectorised with numpy.

The symbols of all distinct words in a batch are stored in one flat array. Each iteration merges the
lowest-ranked pair of every word and removes the finished words. Ranks are looked up by binary search over
the sorted pair keys.

A merge can only be pre-empted by an overlapping token built from a lower-ranked pair, and token length is
bounded by the vocabulary. Distant parts of a very long word can therefore merge in the same iteration.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col

from hoopframe.llm.columns import sanitize_text, with_kernel
from hoopframe.llm.flat import (
    code_points,
    unflatten_bytes,
    unflatten_lists,
    flatten_bytes,
    flatten_lists,
    counts_to_offsets,
    segment_ids,
)
from hoopframe.llm.word_memo import WordTokenCache

SLICE_BYTES = 2 << 20
NO_MERGE = np.iinfo(np.int32).max
# Suffixes that the byte-level pre-tokeniser keeps attached to the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Bytes that map to their own code point in a vocabulary file. The rest map to consecutive code points from U+0100.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
UNICODE_WHITE_SPACE = r"[\t-\r\x{85}\pZ]"
SPACE, LETTER, NUMBER, OTHER = range(1, 5)


class BytePairCodec:
    """Byte-level BPE encoder and decoder, loaded from a JSON file in the ``tokenizers`` library format."""

    def __init__(self, path: str) -> None:
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_level(spec)
        vocabulary = spec["model"]["vocab"]
        unprintable = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
        char_to_byte = {chr(byte): byte for byte in PRINTABLE_BYTES} | {
            chr(256 + n): byte for n, byte in enumerate(unprintable)
        }
        self._byte_ids = np.array(
            [vocabulary[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
            np.int32,
        )
        self._added = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }

        id_to_bytes = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocabulary.items()
        }
        id_to_bytes |= {token_id: content for content, token_id in self._added.items()}
        self._spellings = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 2)
            ],
            pa.binary(),
        )

        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        keys = np.array(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in merges],
            np.int64,
        )
        self._pair_ranks = np.argsort(keys).astype(np.int32)
        self._pair_keys = keys[self._pair_ranks]
        self._merged_ids = np.array(
            [vocabulary[left + right] for left, right in merges], np.int32
        )

        # Distant parts of a word are independent only if every merge ranks after the merges that produce its inputs.
        token_ranks = {left + right: rank for rank, (left, right) in enumerate(merges)}
        in_order = all(
            token_ranks.get(token, -1) < rank
            for rank, merge in enumerate(merges)
            for token in merge
        )
        self._reach = max(map(len, id_to_bytes.values())) if in_order else sys.maxsize

    def encode(self, texts: pa.Array, match_added: bool = True) -> pa.Array:
        """Encode each text as token ids. If ``match_added`` is false, special tokens are treated as plain text."""
        data, offsets = flatten_bytes(texts)
        boundaries = find_word_boundaries(
            data, offsets, self._find_added(data, offsets) if match_added else []
        )
        ids, word_offsets = flatten_lists(
            self._memo.ids(unflatten_bytes(data, boundaries).dictionary_encode())
        )
        return unflatten_lists(ids, word_offsets[np.searchsorted(boundaries, offsets)])

    def decode(self, id_lists: pa.Array) -> list[str]:
        """Decode each list of token ids. Unknown and null ids are skipped, and invalid UTF-8 is replaced."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._spellings) - 1
        data, token_offsets = flatten_bytes(
            self._spellings.take(
                np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
            )
        )
        offsets = token_offsets[
            counts_to_offsets(pc.list_value_length(id_lists).to_numpy())
        ]
        return [
            data[start:end].decode(errors="replace")
            for start, end in pairwise(offsets.tolist())
        ]

    @cached_property
    def _memo(self) -> WordTokenCache:
        return WordTokenCache(self._encode_words)

    def _find_added(self, data: bytes, offsets: np.ndarray) -> list[tuple[int, int]]:
        present_tokens = sorted(
            (content for content in self._added if content in data),
            key=len,
            reverse=True,
        )
        if not present_tokens:
            return []
        pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
        return [
            match.span()
            for start, end in pairwise(offsets)
            for match in pattern.finditer(data, start, end)
        ]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(words)
        symbols, word_ids = self._merge(
            self._byte_ids[np.frombuffer(data, np.uint8)],
            segment_ids(offsets).astype(np.int32),
        )
        merged = unflatten_lists(
            symbols, counts_to_offsets(np.bincount(word_ids, minlength=len(words)))
        )
        added_ids = pa.array(
            [[token_id] for token_id in self._added.values()], merged.type
        )
        return pc.coalesce(
            added_ids.take(
                pc.index_in(words, pa.array(list(self._added), pa.binary()))
            ),
            merged,
        )

    def _merge(
        self, symbols: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges until no word has a mergeable pair. ``word_ids`` maps each symbol to its word."""
        finished = []
        ranks = self._ranks(symbols, word_ids, np.arange(len(symbols)))
        while len(symbols):
            word_starts = np.flatnonzero(np.diff(word_ids, prepend=-1))
            is_active = np.repeat(
                np.minimum.reduceat(ranks, word_starts) != NO_MERGE,
                np.diff(word_starts, append=len(word_ids)),
            )
            finished.append((symbols[~is_active], word_ids[~is_active]))
            is_candidate = (ranks != NO_MERGE) & (
                ranks == _min_nearby_ranks(ranks, word_starts, self._reach)
            )
            left = _drop_overlapping_pairs(np.flatnonzero(is_candidate), ranks)
            symbols[left] = self._merged_ids[ranks[left]]
            is_active[left + 1] = False
            ranks[left] = ranks[left - 1] = -1
            symbols = symbols[is_active]
            word_ids = word_ids[is_active]
            ranks = ranks[is_active]
            changed = np.flatnonzero(ranks < 0)
            ranks[changed] = self._ranks(symbols, word_ids, changed)
        symbols, word_ids = map(np.concatenate, zip(*finished))
        order = np.argsort(word_ids, kind="stable")
        return symbols[order], word_ids[order]

    def _ranks(
        self, symbols: np.ndarray, word_ids: np.ndarray, left: np.ndarray
    ) -> np.ndarray:
        """Look up the merge rank of the pair starting at each position in ``left``."""
        right = np.minimum(left + 1, len(symbols) - 1)
        keys = symbols[left].astype(np.int64) << 32 | symbols[right]
        indices = np.minimum(
            np.searchsorted(self._pair_keys, keys), len(self._pair_keys) - 1
        )
        is_mergeable = (
            (self._pair_keys[indices] == keys)
            & (word_ids[left] == word_ids[right])
            & (left < right)
        )
        return np.where(is_mergeable, self._pair_ranks[indices], NO_MERGE)


def _min_nearby_ranks(
    ranks: np.ndarray, word_starts: np.ndarray, block_size: int
) -> np.ndarray:
    """For each pair, return its word's lowest rank within the pair's block and the two adjacent blocks."""
    is_word_start, is_block_start = np.zeros((2, len(ranks)), bool)
    is_word_start[word_starts] = is_block_start[::block_size] = True
    starts = np.flatnonzero(is_word_start | is_block_start)
    block_min = np.minimum.reduceat(ranks, starts)
    continuations = np.flatnonzero(~is_word_start[starts])
    nearby_min = block_min.copy()
    nearby_min[continuations] = np.minimum(
        block_min[continuations], block_min[continuations - 1]
    )
    nearby_min[continuations - 1] = np.minimum(
        nearby_min[continuations - 1], block_min[continuations]
    )
    return np.repeat(nearby_min, np.diff(starts, append=len(ranks)))


def _drop_overlapping_pairs(positions: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Keep every other pair, from the left, in a run of identical pairs such as ``aaaa``.

    A run is deferred until its first pair is in ``positions``.
    """
    run_start = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[
        ((positions - run_start) % 2 == 0) & (ranks[run_start - 1] != ranks[run_start])
    ]


def find_word_boundaries(
    data: bytes, offsets: np.ndarray, protected_spans: list[tuple[int, int]]
) -> np.ndarray:
    """Pre-tokenise texts and return the byte offsets of the words. Each byte range in ``protected_spans`` is one word.

    A word is a contraction; a run of letters, of numbers or of other characters with an optional leading
    space; or a run of whitespace, excluding its last character if more text follows.
    """
    chars = code_points(data)
    byte_offsets = np.append(
        np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80), len(data)
    )
    protected_char_spans = np.searchsorted(
        byte_offsets, np.array(protected_spans, int).reshape(-1, 2)
    )
    is_hard_boundary = np.zeros(len(chars) + 1, bool)
    is_hard_boundary[np.searchsorted(byte_offsets, offsets)] = is_hard_boundary[
        protected_char_spans
    ] = True

    char_classes = _classify_characters(chars)
    is_space = char_classes == SPACE
    is_word_start = is_hard_boundary.copy()
    is_word_start[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
        chars[:-1] != ord(" ")
    )
    is_word_start[:-2] |= is_space[:-1] & ~is_space[1:] & ~is_hard_boundary[1:-1]

    apostrophes = np.flatnonzero(is_word_start[:-1] & (chars == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for i, letter in enumerate(suffix, start=1):
            matches = matches[~is_hard_boundary[matches + i]]
            matches = matches[chars[matches + i] == ord(letter)]
        is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )
    for start, end in protected_char_spans:
        is_word_start[start + 1 : end] = False
    return byte_offsets[is_word_start]


def _classify_characters(codepoints: np.ndarray) -> np.ndarray:
    char_classes = np.zeros(codepoints.max(initial=127) + 1, np.uint8)
    char_classes[:128] = char_classes[codepoints[codepoints > 127]] = OTHER
    present = np.flatnonzero(char_classes)
    chars = pa.array(map(chr, present), pa.string())
    masks = (
        pc.match_substring_regex(chars, UNICODE_WHITE_SPACE),
        pc.utf8_is_alpha(chars),
        pc.utf8_is_numeric(chars),
    )
    char_classes[present] = np.select(
        [np.array(mask) for mask in masks], [SPACE, LETTER, NUMBER], OTHER
    )
    return char_classes[codepoints]


def _require_plain_byte_level(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (
            model.get("type"),
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex", True),
        )
        != ("BPE", "ByteLevel", True)
        or spec.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or any(model.get(option) for option in model_options)
        or any(
            token.get(option)
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(
            "Only plain byte-level BPE is supported: no normaliser, prefix space, affixes or dropout."
        )


def encode_texts(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Encode ``text`` into a ``token_ids`` column, without truncating, padding or inserting special tokens.

    Special tokens already in the text are mapped to their ids. Null or empty text yields an empty array. Rows
    are encoded independently without a shuffle, so duplicates are preserved and empty input gives empty output.
    """
    return with_kernel(
        docs,
        sanitize_text(),
        lambda texts: [codec.encode(texts)],
        "token_ids array<int>",
        SLICE_BYTES,
    )


def decode_tokens(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, keeping special tokens. A null array yields an empty string.

    Null and unknown ids are skipped, and invalid UTF-8 bytes become replacement characters.
    """
    ids = coalesce(col("token_ids"), array()).cast("array<int>")
    return with_kernel(
        df, ids, lambda id_lists: [codec.decode(id_lists)], "decoded string"
    )


def encode_and_decode(
    docs: DataFrame,
    codec: BytePairCodec,
    derive_columns: Callable[[pa.Array, list[str]], Sequence],
    schema: str,
) -> DataFrame:
    """Encode and decode ``text`` in one pass, adding columns derived from the token ids and decoded texts.

    ``derive_columns`` returns one array per column of ``schema``. Unlike chaining ``encode_texts`` and
    ``decode_tokens``, this needs only one Python worker per task. Only one slice of ids is in memory at a time.
    """

    def round_trip(texts: pa.Array) -> Sequence:
        # Arrow would otherwise retain memory from earlier slices, even when the worker is idle.
        pa.default_memory_pool().release_unused()
        id_lists = codec.encode(texts)
        return derive_columns(id_lists, codec.decode(id_lists))

    return with_kernel(docs, sanitize_text(), round_trip, schema, SLICE_BYTES)
