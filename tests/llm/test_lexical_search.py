"""Test ranked search against brute-force scoring of every item-document pair."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from hoopframe.llm import lexical_search, maxima_tree
from hoopframe.llm.flat import counts_to_offsets
from hoopframe.llm.lexical_search import search_documents
from hoopframe.llm.maxima_tree import DocumentTree, ItemTree, SparseRows, traverse
from hoopframe.llm.queries import benchmark_search
from hoopframe.llm.queries_sql import BENCHMARK_SEARCH
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    add_conflicting_columns,
    documents,
    generate_text,
    table,
)
from tests.support import assert_same_rows, data_dir, tuples


def tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force(docs, items, limit, k1_tenths=20, b_percent=50):
    doc_term_freqs = [
        (doc_id, Counter(terms)) for doc_id, text in docs if (terms := tokenize(text))
    ]
    doc_freqs = Counter(term for _, tf in doc_term_freqs for term in tf)
    total_tokens = sum(tf.total() for _, tf in doc_term_freqs)
    idf = {
        term: math.floor(1000 * math.log((2 * len(doc_term_freqs) + 2) / (2 * n + 1)))
        for term, n in doc_freqs.items()
    }

    def compute_bm25(query_terms, tf):
        length_norm = k1_tenths * (
            100
            - b_percent
            + b_percent * tf.total() * len(doc_term_freqs) // total_tokens
        )
        return sum(
            idf[term] * (10**9 * tf[term] // (1000 * tf[term] + length_norm))
            for term in query_terms & set(tf)
        )

    expected = []
    for item_id in dict(items):
        query_terms = {
            term
            for other_id, text in items
            if other_id == item_id
            for term in tokenize(text)
        }
        top_k = sorted(
            (-compute_bm25(query_terms, tf), doc_id is None, doc_id or 0)
            for doc_id, tf in doc_term_freqs
        )[:limit]
        expected += [
            (item_id, rank, None if is_null else hit_id, -neg_score)
            for rank, (neg_score, is_null, hit_id) in enumerate(top_k, 1)
            if neg_score
        ]
    return expected


def to_sparse_rows(matrix):
    return SparseRows(
        np.nonzero(matrix)[1],
        matrix[matrix > 0],
        counts_to_offsets((matrix > 0).sum(axis=1)),
    )


def test_traversal_finds_all_matches_and_prunes_most_pairs(monkeypatch):
    rng = np.random.default_rng(0)

    def generate_topic_vectors(count):
        topic_mask = rng.integers(8, size=(count, 1)) == np.arange(320) // 40
        term_mask = (rng.random((count, 320)) < 0.2) | (np.arange(320) % 40 == 0)
        return topic_mask * term_mask * rng.integers(1, 99, 320)

    items = generate_topic_vectors(70)
    docs = generate_topic_vectors(1001)
    frequencies = (np.arange(320) % 40 == 0) * np.arange(1, 321)
    scores = items @ docs.T
    comparison_counts = Counter()
    original_bounds = maxima_tree._bounds
    thresholds = np.sort(scores)[:, -5]

    def bounds_spy(item_level, node, block, level, nodes):
        comparison_counts[level] += len(nodes)
        return original_bounds(item_level, node, block, level, nodes)

    monkeypatch.setattr(maxima_tree, "_bounds", bounds_spy)
    actual = np.zeros_like(scores)
    trees = ItemTree(to_sparse_rows(items), frequencies), DocumentTree(
        to_sparse_rows(docs), frequencies
    )
    for item_index, doc_indices, pair_scores in traverse(*trees, thresholds):
        actual[item_index, doc_indices] = pair_scores
    assert (actual == scores * (scores >= thresholds[:, None])).all()
    assert comparison_counts.total() < 0.2 * scores.size


def test_ranking_matches_brute_force_across_rounds_blocks_batches_and_edge_cases(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(lexical_search, "BLOCK_CELLS", 500)
    monkeypatch.setattr(lexical_search, "WAVE_GROWTH", 2)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(generate_text(5 + seed % 60, seed) for seed in range(400)),
        *[generate_text(12, seed=500)] * 200,
    ]
    docs = [
        (None if n % 37 == 0 else 1000 - n // 2, text) for n, text in enumerate(texts)
    ]
    items = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS[:-1],
                generate_text(900, 1),
                "unheard",
                generate_text(12, 500),
                *(generate_text(8, n) for n in range(20)),
            ]
        )
    ]
    items += [(None, "TWO la"), (3, "words"), (3, "words")]
    input_dfs = (
        add_conflicting_columns(table(spark, "documents", docs), "terms", "score"),
        add_conflicting_columns(table(spark, "benchmark", items)),
    )
    assert_same_rows(
        tuples(search_documents(*input_dfs, limit=6, batch_bytes=75_000)),
        brute_force(docs, items, 6),
    )


def test_applies_custom_bm25_parameters_and_rejects_zero_limit(spark):
    docs = [(n, generate_text(5 + n, n)) for n in range(40)]
    items = [(1, generate_text(30, 0))]
    result_df = search_documents(
        table(spark, "documents", docs),
        table(spark, "benchmark", items),
        2000,
        k1=1.2,
        b=0.75,
    )
    assert_same_rows(tuples(result_df), brute_force(docs, items, 2000, 12, 75))
    with pytest.raises(ValueError, match="limit"):
        search_documents(
            table(spark, "documents", docs), table(spark, "benchmark", items), limit=0
        )


@pytest.mark.parametrize(("texts", "items"), [([], [(1, "word")]), (["word"], [])])
def test_empty_input_returns_no_rows(spark, texts, items):
    result_df = search_documents(
        documents(spark, texts), table(spark, "benchmark", items)
    )
    assert (
        result_df.columns == ["item_id", "rank", "doc_id", "score"]
        and result_df.isEmpty()
    )


def test_query_matches_sql_on_sample_data(spark):
    assert_matches_sql(
        benchmark_search(spark, data_dir("sf0.01")),
        BENCHMARK_SEARCH,
        data_dir("sf0.01"),
    )
