"""Word-level cache that avoids re-tokenising repeated words."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class WordTokenCache:
    """Per-task cache of token ids by word. The cache is cleared once it exceeds ``capacity`` bytes."""

    def __init__(
        self, tokenise: Callable[[pa.Array], pa.Array], capacity: int = 16 << 20
    ) -> None:
        self._tokenise = tokenise
        self._capacity = capacity
        self._forget()

    def ids(self, words: pa.DictionaryArray) -> pa.Array:
        """Return the list of token ids for each word in a dictionary-encoded binary array."""
        if self._words.nbytes + self._ids.nbytes > self._capacity:
            self._forget()
        cache_indices = (
            pc.index_in(words.dictionary, self._words).fill_null(-1).to_numpy().copy()
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        if len(cache_misses):
            cache_indices[cache_misses] = len(self._words) + np.arange(
                len(cache_misses)
            )
            new_words = words.dictionary.take(cache_misses)
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, self._tokenise(new_words)])
        return self._ids.take(cache_indices).take(words.indices)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.int32())
        )
