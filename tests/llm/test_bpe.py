"""Tests for BPE encoding and decoding, using the ``tokenizers`` library as the reference."""

from __future__ import annotations

import random
import string
import struct
from hashlib import sha256
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hoopframe.llm.bpe import BytePairCodec, decode_tokens, encode_texts
from hoopframe.llm.queries import load_default_codec, token_round_trip
from hoopframe.llm.word_memo import WordTokenCache
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    add_conflicting_columns,
    documents,
    table,
    vocabulary_file,
)
from tests.support import data_dir, collect_records, tuples

PIECES = [
    *(
        "'",
        "'s",
        "'ll",
        "'re",
        "r",
        "e",
        "l",
        "S",
        "t",
        " ",
        "  ",
        "\n",
        "\t",
        "\x1c",
        "\x85",
        "\u00a0",
        "\u3000",
    ),
    *(
        "the",
        "aaa",
        "é",
        "東",
        "🏀",
        "7",
        "½",
        "!",
        "..",
        "\x00",
        "<|endoftext|>",
        "<|endof",
        "text|>",
    ),
]
TEXTS = st.lists(
    st.lists(st.sampled_from(PIECES), max_size=12).map("".join), min_size=1, max_size=5
)


@pytest.fixture(scope="module")
def codec():
    return load_default_codec()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(vocabulary_file("byte_bpe_50k.json"))


def encode_with_reference(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


@settings(max_examples=500, deadline=None, database=None)
@given(texts=TEXTS)
def test_contractions_spaces_and_special_tokens(codec, library, texts):
    assert codec.encode(pa.array(texts)).to_pylist() == encode_with_reference(
        library, texts
    )


def test_unicode_character_classes_match_reference(codec, library):
    chars = [
        chr(code_point)
        for code_point in range(0x34000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(f"{char}'s" for char in chars[start : start + 500])
        for start in range(0, len(chars), 500)
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == encode_with_reference(
        library, texts
    )


def test_long_words_match_reference(codec, library):
    texts = [
        "".join(random.Random(0).choices("etaoinshr", k=20_000)),
        "=" * 5001,
        " " * 999 + "x",
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == encode_with_reference(
        library, texts
    )


@pytest.mark.parametrize("signs", ["aeo", "-=.*_#", "0129", "ÃÂ"])
def test_repeated_characters_merge_left_to_right_across_blocks(codec, library, signs):
    rng = random.Random(0)
    texts = [
        "".join(
            char * rng.randint(1, max_run_length) for char in rng.choices(signs, k=40)
        )
        for max_run_length in (3, 20, 400, 900) * 5
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == encode_with_reference(
        library, texts
    )


def test_merge_steps_are_bounded_for_long_word(codec, library):
    texts = ["".join(random.Random(0).choices(string.ascii_letters, k=100_000))]
    with patch.object(codec, "_ranks", wraps=codec._ranks) as ranks_spy:
        assert codec.encode(pa.array(texts)).to_pylist() == encode_with_reference(
            library, texts
        )
    assert ranks_spy.call_count < 1000


def test_decoding_arbitrary_ids_matches_reference(codec, library):
    rng = random.Random(0)
    token_id_lists = [
        [],
        *(
            rng.choices([*range(256), 447, 50256, 50257, 99_999], k=8)
            for _ in range(500)
        ),
    ]
    decoded = codec.decode(pa.array(token_id_lists, pa.list_(pa.int32())))
    assert decoded == library.decode_batch(token_id_lists, skip_special_tokens=False)


def test_special_token_can_be_encoded_as_plain_text(codec):
    ids = codec.encode(pa.array(["<|endoftext|>"]), match_added=False)
    assert 50256 not in ids[0].as_py() and codec.decode(ids) == ["<|endoftext|>"]


def test_rejects_unsupported_vocabulary():
    with pytest.raises(ValueError, match="plain byte-level"):
        BytePairCodec(vocabulary_file("word_bpe_49k.json"))


def test_cache_returns_correct_ids_after_eviction():
    cache = WordTokenCache(
        lambda words: pa.array(map(list, words.to_pylist()), pa.list_(pa.int32())),
        capacity=30,
    )
    for batch in ([b"a", b"bc", b"a"], [b"bc", b"def"], [b"a", b"def"], []):
        assert cache.ids(
            pa.array(batch, pa.binary()).dictionary_encode()
        ).to_pylist() == list(map(list, batch))


def test_edge_case_and_duplicate_rows_round_trip(spark, codec, library):
    docs_df = add_conflicting_columns(
        table(spark, "documents", [(None, text) for text in EDGE_CASE_TEXTS * 2]),
        "TOKEN_IDS",
        "decoded",
    )
    rows = collect_records(decode_tokens(encode_texts(docs_df, codec), codec))
    texts = [row["text"] or "" for row in rows]
    assert (
        len(rows) == 2 * len(EDGE_CASE_TEXTS)
        and [row["decoded"] for row in rows] == texts
    )
    assert [row["token_ids"] for row in rows] == encode_with_reference(library, texts)
    assert_extra_columns_preserved(rows)
    assert encode_texts(documents(spark, []), codec).isEmpty()


def test_null_arrays_and_null_ids_decode_to_empty_string(spark, codec):
    tokens_df = spark.createDataFrame(
        [(None,), ([None, 64, -1],)], "token_ids array<long>"
    )
    assert tuples(decode_tokens(tokens_df, codec), "decoded") == [("",), ("a",)]


def test_sample_document_digests_match_reference(spark, library):
    docs = pq.read_table(f"{data_dir('sf0.01')}/documents.parquet").to_pydict()
    expected = [
        (
            doc_id,
            len(ids),
            sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text, ids in zip(
            docs["doc_id"], docs["text"], encode_with_reference(library, docs["text"])
        )
    ]
    assert tuples(token_round_trip(spark, data_dir("sf0.01"))) == sorted(expected)
