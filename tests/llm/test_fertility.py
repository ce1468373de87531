"""Tests for text statistics and tokenizer fertility bands. The low-quality examples defined here are synthetic."""

from __future__ import annotations

import base64
import math
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
import tiktoken

from hoopframe.llm.fertility import (
    PRETOKENIZE_PATTERN,
    RULES,
    FertilityMeter,
    apply_bands,
    fit_bands,
    measure_texts,
)
from hoopframe.llm.queries import fertility_verdicts, read_labels
from hoopframe.llm.queries_sql import TEXT_STATISTICS
from hoopframe.sources.workspace import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    assert_matches_sql,
    add_conflicting_columns,
    documents,
    generate_text,
    table,
    vocabulary_file,
    write_tables,
)
from tests.support import data_dir, collect_records, tuples

FILES = ("byte_bpe_multi_50k.tiktoken", "piece_bpe_32k.model")
BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
CYRILLIC = str.maketrans("abdefiklmnoprstuv", "абдефиклмнопрстув")


@pytest.fixture(scope="module")
def meter():
    return FertilityMeter.from_files(*map(vocabulary_file, FILES))


def compute_reference_counts(text):
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    base_counts = (
        len(words),
        len("".join(words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
    )
    return (
        *base_counts,
        num_repeated_words,
        len(words) < 10 or 5 * num_repeated_words > len(words),
    )


def test_edge_case_text_counts_match_reference(spark, meter, tmp_path):
    boundary_texts = [
        f"a b c d e {generate_text(count, 0)} a b c d e" for count in (39, 40)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        "x\n \nx\n \nx \nX\nx",
        "a b c",
        "d e a b c",
        "d e",
        "<#*$%&|>é",
    ]
    input_dir = write_tables(tmp_path, documents=enumerate(texts * 2))
    metrics_df = measure_texts(
        spark.read.parquet(f"{input_dir}/documents.parquet"), meter
    )
    assert_matches_sql(metrics_df.select(*BASE_COLUMNS), TEXT_STATISTICS, input_dir)
    assert tuples(metrics_df, *BASE_COLUMNS) == [
        (n, *compute_reference_counts(text or "")) for n, text in enumerate(texts * 2)
    ]


def test_fits_bands_from_quartiles_without_language_column(spark, meter):
    texts = [
        generate_text(20 + seed, seed) + " q7^z~j" * (seed % 9) for seed in range(70)
    ]
    texts += [text.translate(CYRILLIC) for text in texts[:19]]
    metrics_df = materialize(
        measure_texts(
            documents(spark, texts).select("doc_id", "text").coalesce(1), meter
        )
    )
    valid_rows = collect_records(metrics_df.filter("NOT base_failed"))
    bands_df = fit_bands(metrics_df)
    rows_by_band = {
        "script:Latin": [row for row in valid_rows if row["script"] == "Latin"],
        "all": valid_rows,
    }
    assert {
        band for (band,) in tuples(apply_bands(metrics_df, bands_df), "band")
    } == set(rows_by_band)
    for band in collect_records(bands_df):
        for metric in ("chars_per_token", "byte_fallback_share"):
            q1, q3 = np.percentile(
                [np.round(row[metric], 3) for row in rows_by_band[band["band"]]],
                [25, 75],
            )
            half_width = (
                3.5
                * max(q3 - q1, RULES[metric].least_spread)
                * (2 if band["band"] == "all" else 1)
            )
            assert band[metric] == pytest.approx(
                {"centre": (q1 + q3) / 2, "reach": half_width}
            )


def test_metrics_match_per_word_reference_tokenization(spark, meter):
    lines = Path(vocabulary_file(FILES[0])).read_bytes().splitlines()
    ranks = {base64.b64decode(line.split()[0]): int(line.split()[1]) for line in lines}
    encoding = tiktoken.Encoding(
        "test", pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    sp_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=vocabulary_file(FILES[1])
    )
    scripts_by_text = {
        "The cat saw  the\ncat.": "Latin",
        "Это кот, ok": "Cyrillic",
        "東京 𓀀 🏀": "Han",
        "12 ??": "Other",
    }
    for row in collect_records(
        measure_texts(documents(spark, scripts_by_text).coalesce(1), meter)
    ):
        words = row["text"].split()
        ids = [
            token for word in words for token in encoding.encode_ordinary(" " + word)
        ]
        fallback_flags = [
            sp_tokenizer.is_byte(piece_id)
            for word in words
            for piece_id in sp_tokenizer.encode(word)
        ]
        entropy = -sum(
            count / len(ids) * math.log2(count / len(ids))
            for count in Counter(ids).values()
        )
        assert (row["n_tokens"], row["script"]) == (
            len(ids),
            scripts_by_text[row["text"]],
        )
        assert row["chars_per_token"] == pytest.approx(
            sum(len(word) + 1 for word in words) / len(ids)
        )
        assert row["byte_fallback_share"] == pytest.approx(
            sum(fallback_flags) / len(fallback_flags)
        )
        assert row["token_entropy"] == pytest.approx(entropy)


def test_applies_bands_per_language_or_script(spark, meter):
    rng = random.Random(0)

    def generate_gibberish(alphabet, word_length):
        return " ".join(
            "".join(rng.choices(alphabet, k=word_length)) for _ in range(300)
        )

    baseline_rows = [(None, generate_text(200, seed), "xx") for seed in range(60)]
    baseline_rows += [
        (None, generate_text(200, seed).translate(CYRILLIC), None) for seed in range(30)
    ]
    low_entropy_text = " ".join(
        "la" * 60 + word for word in generate_text(300, 72).split()
    )
    cases = [
        ("xx", generate_text(12, 70), "lang:xx", None, True),
        ("xx", generate_text(20_000, 71), "lang:xx", None, True),
        (
            "xx",
            generate_gibberish("q7^z~j@", 8),
            "lang:xx",
            "min_chars_per_token",
            False,
        ),
        (
            "xx",
            generate_gibberish("𓀀𓀁𓀂𓀃", 4),
            "lang:xx",
            "max_byte_fallback_share",
            False,
        ),
        ("xx", low_entropy_text, "lang:xx", "min_relative_entropy", False),
        ("rare", generate_text(200, 73), "script:Latin", None, True),
        (
            None,
            generate_text(200, 74).translate(CYRILLIC),
            "script:Cyrillic",
            None,
            True,
        ),
        (None, generate_gibberish("αβγδεζηθ", 5), "all", None, True),
        (None, generate_gibberish("𓀀𓀁𓀂𓀃", 4), "all", "max_byte_fallback_share", False),
        ("xx", "too short", "lang:xx", None, False),
        (None, None, None, None, False),
    ]
    docs_df = table(
        spark,
        "documents",
        [
            *baseline_rows,
            *((n, text, lang) for n, (lang, text, *_) in enumerate(cases)),
        ],
    )
    metrics_df = materialize(
        measure_texts(
            add_conflicting_columns(
                docs_df, "kept", "band", "n_words", "rule"
            ).coalesce(2),
            meter,
        )
    )
    rows = collect_records(apply_bands(metrics_df, fit_bands(metrics_df)))
    assert len(rows) == len(baseline_rows) + len(cases)
    for row in rows:
        expected_band, violated_rule, should_keep = (
            (row["band"], None, True)
            if row["doc_id"] is None
            else cases[row["doc_id"]][2:]
        )
        assert (row["band"], row["kept"]) == (expected_band, should_keep), row["doc_id"]
        assert violated_rule is None or (
            violated_rule in row["broken_rules"] and not row["base_failed"]
        )
    assert_extra_columns_preserved(rows)


def test_statistics_and_retention_rates_on_sample_documents(spark):
    result_df = fertility_verdicts(spark, data_dir("sf0.01"))
    assert_matches_sql(
        result_df.select(*BASE_COLUMNS), TEXT_STATISTICS, data_dir("sf0.01")
    )
    labelled_df = result_df.filter("NOT base_failed").join(
        read_labels(spark, data_dir("sf0.01"), "quality"), "doc_id"
    )
    (_, low_quality_retention), (_, high_quality_retention) = tuples(
        labelled_df.selectExpr("label", "int(kept)").groupBy("label").avg("kept")
    )
    assert high_quality_retention >= 0.99 and low_quality_retention <= 0.5


def test_empty_table_returns_empty_result(spark, tmp_path):
    assert fertility_verdicts(spark, write_tables(tmp_path)).isEmpty()
