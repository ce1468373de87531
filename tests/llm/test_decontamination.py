"""Tests for benchmark decontamination against a brute-force sliding-window reference."""

from __future__ import annotations

import math
import random
import re

import pytest

from hoopframe.llm.decontamination import find_contamination
from hoopframe.llm.queries import benchmark_contamination
from hoopframe.llm.queries_sql import BENCHMARK_CONTAMINATION
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    assert_matches_sql,
    add_conflicting_columns,
    documents,
    replace_random_words,
    generate_text,
    collect_asserting_no_python_udfs,
    table,
)
from tests.support import data_dir, tuples


def split(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force(text, items, containment):
    doc_words = split(text)
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item in items:
        window_size = min(len(split(item)), 10)
        ngram_size = min(window_size, 3)
        for window in (
            split(item)[item_start : item_start + window_size]
            for item_start in range(window_size and len(split(item)) - window_size + 1)
        ):
            offsets = range(window_size - ngram_size + 1)
            for start in range(len(doc_words) - window_size + 1):
                num_matches = sum(
                    doc_words[start + offset : start + offset + ngram_size]
                    == window[offset : offset + ngram_size]
                    for offset in offsets
                )
                if num_matches >= math.ceil(containment * len(offsets)):
                    hit_positions.update(range(start, start + window_size))
                    matched_item_ids.add(item_id)
    return len(doc_words), sorted(hit_positions), sorted(matched_item_ids - {None})


@pytest.mark.parametrize("containment", [1.0, 0.5])
def test_matches_brute_force_without_python_udfs(spark, as_if_large, containment):
    rng = random.Random(0)
    question = generate_text(25, seed=20)
    small_vocab_texts = [
        " ".join(rng.choices("AaB", k=length)) for length in (12, 11, 4, *[25] * 30)
    ]
    items = [
        (1, question),
        (1, question),
        (10, question[:90]),
        (2, "Two, words!"),
        (3, "ΣΑΣ"),
        (4, None),
        (5, "?!"),
    ]
    items += [
        (None, "12 34"),
        (6, "la " * 12),
        *enumerate(small_vocab_texts[:3], start=7),
    ]
    texts = [
        *EDGE_CASE_TEXTS[:-2],
        "la " * 30,
        *small_vocab_texts[3:],
        "σασ",
        question.upper().replace(" ", "_\n"),
        question[9:],
    ]
    texts += [
        f"{generate_text(5, seed)} {replace_random_words(question, seed % 4, seed)} {generate_text(seed % 3, seed)}"
        for seed in range(12)
    ]
    docs_df = table(
        spark, "documents", [(n % 5 or None, text) for n, text in enumerate(texts)] * 2
    )
    benchmark_df = add_conflicting_columns(table(spark, "benchmark", items), "window")

    rows = collect_asserting_no_python_udfs(
        lambda: find_contamination(
            add_conflicting_columns(docs_df, "n_hit"), benchmark_df, 10, containment
        )
    )
    assert len(rows) == 2 * len(texts)
    for row in rows:
        hit_positions = [
            position
            for span in row["hit_spans"]
            for position in range(span["start"], span["end"])
        ]
        assert (row["n_words"], hit_positions, row["item_ids"]) == brute_force(
            row["text"], items, containment
        ), row["text"]
        assert (row["n_hit"], row["contaminated"]) == (
            len(hit_positions),
            bool(hit_positions),
        )
    assert_extra_columns_preserved(rows)


def test_detects_passage_at_end_of_long_text(spark):
    benchmark_df = table(
        spark,
        "benchmark",
        [(1, " ".join(EDGE_CASE_TEXTS[-1].split()[-12:])), (2, "la " * 10)],
    )
    result_df = find_contamination(documents(spark, EDGE_CASE_TEXTS[-2:]), benchmark_df)
    assert tuples(result_df, "hit_spans.start", "hit_spans.end") == [
        ([0], [3000]),
        ([29_988], [30_000]),
    ]


def test_empty_benchmark_produces_no_matches(spark):
    result_df = find_contamination(
        documents(spark, ["some text"]), table(spark, "benchmark", [])
    )
    assert tuples(
        result_df, "n_words", "n_hit", "hit_spans", "item_ids", "contaminated"
    ) == [(2, 0, [], [], False)]


def test_sample_documents_match_reference_sql(spark):
    assert_matches_sql(
        benchmark_contamination(spark, data_dir("sf0.01")),
        BENCHMARK_CONTAMINATION,
        data_dir("sf0.01"),
    )


def test_empty_corpus_returns_empty_result(spark):
    assert find_contamination(
        table(spark, "documents", []), table(spark, "benchmark", [(1, "some item")])
    ).isEmpty()
