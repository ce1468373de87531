from __future__ import annotations

from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hoopframe.llm.flat import find_words, flatten_bytes, iter_slices, span_hashes

TEXTS = st.lists(st.text("ab\x00é🏀 \n\x1c\u00a0", max_size=40), min_size=1, max_size=6)


@pytest.mark.parametrize("kind", [pa.string(), pa.large_string()])
@settings(deadline=None, database=None)
@given(texts=TEXTS)
def test_word_spans_and_hashes_match_bytes_split(kind, texts):
    data, offsets = flatten_bytes(pa.array(["skipped", *texts], kind)[1:])
    words = find_words(data, offsets)
    tokens = [data[start:end] for start, end in zip(words.starts, words.ends)]
    assert [tokens[start:end] for start, end in pairwise(words.offsets)] == [
        text.encode().split() for text in texts
    ]
    hashes = span_hashes(data, words.starts, words.ends).tolist()
    assert len(set(hashes)) == len(set(tokens)) == len(set(zip(tokens, hashes)))


def test_slices_are_size_bounded_and_preserve_text_boundaries():
    texts = ["", "a" * 500, *["bb"] * 100, ""]
    batches = [batch.to_pylist() for batch in iter_slices(pa.array(texts), 50)]
    assert sum(batches, []) == texts
    assert all(len("".join(batch[:-1])) < 50 for batch in batches)
    assert not list(iter_slices(pa.array([], pa.string()), 50))
