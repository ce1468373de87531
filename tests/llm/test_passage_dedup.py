"""Test prefix-free parsing and passage deduplication against brute-force suffix sorting and substring counting."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hoopframe.llm import passage_dedup
from hoopframe.llm.flat import counts_to_offsets
from hoopframe.llm.passage_dedup import remove_repeated_passages
from hoopframe.llm.prefix_free_parse import (
    NGRAM_BYTES,
    parse,
    rolling_hashes,
    suffix_array,
)
from hoopframe.llm.queries import repeated_passages
from hoopframe.llm.queries_sql import REPEATED_BYTES
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    assert_matches_sql,
    add_conflicting_columns,
    documents,
    replace_random_words,
    generate_text,
    table,
    write_tables,
)
from tests.support import assert_same_rows, data_dir, collect_records, tuples

PIECES = st.sampled_from(
    [b"\0", b"a", b"b", b"\xff", b"\0" * 9, b"ab" * 7, b"a made-up phrase that recurs"]
)
REPETITIVE_TEXTS = st.lists(
    st.lists(PIECES, max_size=25).map(b"".join), min_size=1, max_size=6
)


def brute_force(texts, length):
    """Return the removed byte spans and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[n : n + length] for data in encoded for n in range(len(data) - length + 1)
    )
    results = []
    for data in encoded:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if counts[data[start : start + length]] > 1:
                duplicate_mask[start : start + length] = b"x" * length
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            ([match.span() for match in re.finditer(b"x+", duplicate_mask)], kept_bytes)
        )
    return results


@settings(max_examples=300, deadline=None, database=None)
@given(texts=REPETITIVE_TEXTS, gap=st.integers(1, 12))
def test_suffix_array_matches_sorted_suffixes(texts, gap):
    data = b"".join(texts)
    offsets = counts_to_offsets(list(map(len, texts)))
    suffixes = [
        data[start:text_end]
        for text_start, text_end in pairwise(offsets)
        for start in range(text_start, text_end)
    ]
    assert suffix_array(data, offsets, gap).tolist() == sorted(
        range(len(data)), key=suffixes.__getitem__
    )
    phrases = parse(rolling_hashes(data), offsets, gap)
    assert (phrases.ends - phrases.starts).max() <= 2 * gap + NGRAM_BYTES


@pytest.mark.parametrize(("length", "shard_contexts"), [(200, 7), (23, 1000)])
def test_deduplication_matches_brute_force(
    spark, as_if_large, monkeypatch, length, shard_contexts
):
    monkeypatch.setattr(passage_dedup, "CHUNK_BYTES", 3000)
    rng = random.Random(0)
    passage = generate_text(70, 2)
    template = generate_text(200, 3)
    source_text = generate_text(400, 4)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            generate_text(n % 9, n)
            + passage[rng.randrange(60) : -rng.randrange(1, 60)]
            + str(n)
            for n in range(60)
        ),
        *(replace_random_words(template, seed % 7, seed) for seed in range(60)),
        *[generate_text(50, 5)] * 40,
        # Duplicates at the minimum length, one byte shorter, spanning two texts, and ending inside a multibyte character.
        *(
            source_text,
            f"<{source_text[:length]}>",
            f"<{source_text[500 : 499 + length]}>",
        ),
        *(source_text[1000 : 999 + length], source_text[999 + length : 1009 + length]),
        *(f"{generate_text(50, 6)}{char}" for char in "äö"),
        f"{generate_text(50, 7)} twice {generate_text(50, 7)}",
    ]
    rows = [(None if n % 11 == 0 else n // 3, text) for n, text in enumerate(texts)]
    docs_df = add_conflicting_columns(
        table(spark, "documents", rows), "removed_spans", "kept_text", "data", "start"
    )
    result_rows = collect_records(
        remove_repeated_passages(docs_df, length, shard_contexts)
    )
    spans = [
        [(span["start"], span["end"]) for span in row["removed_spans"]]
        for row in result_rows
    ]
    actual = [
        (row["text"], row_spans, row["kept_bytes"])
        for row, row_spans in zip(result_rows, spans)
    ]
    assert_same_rows(
        actual,
        [(text, *result) for text, result in zip(texts, brute_force(texts, length))],
    )
    assert all(
        (row["kept_text"] is None) == (row["text"] is None) for row in result_rows
    )
    assert [row["kept_text"] for row in result_rows].count(
        "\N{REPLACEMENT CHARACTER}"
    ) == 2
    assert_extra_columns_preserved(result_rows)


def test_handles_empty_input_and_rejects_invalid_min_bytes(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="at least 10"):
        remove_repeated_passages(documents(spark, []), min_bytes=9)


def test_query_matches_brute_force_on_sample_data(spark):
    docs = pq.read_table(f"{data_dir('sf0.01')}/documents.parquet").to_pydict()
    expected = [
        (
            doc_id,
            len(text.encode()),
            int(np.diff(spans).sum()),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, text, (spans, kept_bytes) in zip(
            docs["doc_id"], docs["text"], brute_force(docs["text"], 200)
        )
    ]
    assert_same_rows(tuples(repeated_passages(spark, data_dir("sf0.01"))), expected)


def test_counts_match_sql(spark, tmp_path):
    texts = [
        None,
        "",
        "é" * 101,
        *(replace_random_words(generate_text(120, 0), 2, seed) for seed in range(4)),
        generate_text(80, 1),
    ]
    input_dir = write_tables(tmp_path, documents=enumerate(texts))
    assert_matches_sql(
        repeated_passages(spark, input_dir).drop("kept_sha256"),
        REPEATED_BYTES,
        input_dir,
    )
