"""Tests for the quality and toxicity classifiers. The low-quality and toxic examples defined here are synthetic."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hoopframe.llm import queries
from hoopframe.llm.quality_classifier import (
    CHUNK_BYTES,
    CHUNK_STRIDE,
    FILTER_WIDTH,
    PADDING,
    ByteConvNet,
    chunk_texts,
    score_quality,
    train_quality_model,
)
from hoopframe.llm.toxicity import (
    fit_ftrl,
    hashed_features,
    score_toxicity,
    train_toxicity_model,
)
from hoopframe.llm.training import labelled_sample
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    add_conflicting_columns,
    documents,
    generate_text,
    table,
    write_tables,
)
from tests.support import data_dir, collect_records, tuples


def labels(spark, label_rows):
    return table(spark, "labels", label_rows).selectExpr("doc_id", "quality AS label")


def get_held_out_predictions(rows, scale, label_column):
    labels_by_id = {
        row["doc_id"]: row[label_column]
        for row in pq.read_table(f"{data_dir(scale)}/labels.parquet").to_pylist()
    }
    return np.array(
        [
            (labels_by_id[r["doc_id"]], r["predicted"])
            for r in rows
            if r["held_out"] and r["doc_id"] in labels_by_id
        ]
    ).T


def make_random_network():
    rng = np.random.default_rng(0)
    return ByteConvNet(
        *(
            rng.normal(0, 0.3, shape)
            for shape in ((FILTER_WIDTH, PADDING + 1, 3), 3, 6, 1)
        )
    )


def test_sample_respects_per_class_limits_without_truncating_texts(spark):
    texts = [
        *(generate_text(20, seed) for seed in range(40)),
        *["copy"] * 30,
        "far too long " * 500,
        None,
    ]
    label_rows = [
        *((n, int(n % 10 == 0)) for n in range(len(texts))),
        (3, None),
        (None, 1),
        (999, 1),
        (5, 7),
    ]
    sampled_texts, targets = labelled_sample(
        documents(spark, texts), labels(spark, label_rows), max_rows=20, max_bytes=2000
    )
    for label in (0, 1):
        class_texts = sampled_texts.filter(targets == label).to_pylist()
        assert (
            0 < len(set(class_texts)) == len(class_texts) <= 10
            and len("".join(class_texts)) <= 1000
        )
        assert set(class_texts) <= {
            texts[n] or ""
            for n, doc_label in label_rows[: len(texts)]
            if doc_label == label
        }


@pytest.mark.parametrize("length", [0, 3, CHUNK_BYTES, CHUNK_BYTES + 1, 2000])
def test_chunks_cover_every_byte_window(length):
    text = generate_text(500, seed=0)[:length].encode()
    chunks, offsets = chunk_texts(pa.array(["before", text.decode(), "after"]))
    text_chunks = [
        bytes(chunk[chunk != PADDING].tolist())
        for chunk in chunks[offsets[1] : offsets[2]]
    ]
    assert text_chunks and all(chunk in text for chunk in text_chunks)
    assert all(
        any(text[start : start + 16] in chunk for chunk in text_chunks)
        for start in range(length)
    )


@pytest.mark.parametrize(
    "text", ["", "ab", "Größe 🏀 " * 9, generate_text(250, seed=3)]
)
def test_forward_pass_matches_naive_implementation(text):
    model = make_random_network()
    padded_bytes = [*text.encode(), *[PADDING] * (CHUNK_BYTES - len(text.encode()))]

    def compute_max_activation(start, feature):
        positions = range(start, start + CHUNK_BYTES - FILTER_WIDTH + 1)
        conv_outputs = (
            sum(
                model.filters[tap, padded_bytes[pos + tap], feature]
                for tap in range(FILTER_WIDTH)
            )
            for pos in positions
        )
        return max(0, max(conv_outputs) + model.filter_bias[feature])

    last_start = len(padded_bytes) - CHUNK_BYTES
    activations = [
        [
            compute_max_activation(start, feature)
            for start in (*range(0, last_start, CHUNK_STRIDE), last_start)
        ]
        for feature in range(3)
    ]
    logit = (
        math.sumprod([*map(np.mean, activations), *map(max, activations)], model.head)
        + model.head_bias[0]
    )
    assert model.probabilities(pa.array(["before", text, "after"]))[1] == pytest.approx(
        1 / (1 + math.exp(-logit))
    )


def test_hashed_features_represent_words_stems_bigrams_and_skip_grams():
    def extract_reference_features(text):
        words = [word.encode() for word in re.findall(r"[^\W_]+", text.lower())]
        stems = [
            ("stem", word[:size])
            for word in words
            for size in range(4, 9)
            if len(word) >= size
        ]
        return [
            *words,
            *stems,
            *(
                (gap > 1, *pair)
                for gap in (1, 2, 3)
                for pair in zip(words, words[gap:])
            ),
        ]

    def build_posting_lists(pairs):
        """Return each feature's text indices, one per occurrence, in a form independent of the feature IDs."""
        postings = defaultdict(list)
        for text_index, feature in pairs:
            postings[feature].append(text_index)
        return sorted(map(sorted, postings.values()))

    texts = [
        "",
        "One",
        "one, two; ONE «two» three_four",
        "two one Größenwahn größer",
        generate_text(12, 0),
        generate_text(14, 0),
    ]
    expected = [
        (text_index, feature)
        for text_index, text in enumerate(texts)
        for feature in extract_reference_features(text)
    ]
    assert build_posting_lists(
        zip(*hashed_features(pa.array(texts)))
    ) == build_posting_lists(expected)


def test_fit_ftrl_matches_per_coordinate_reference():
    rng, (epochs, alpha, beta, l1, l2) = random.Random(0), (3, 0.5, 1.0, 0.2, 0.1)
    targets = [int(n % 3 == 0) for n in range(90)]
    examples = [rng.sample(range(10 * label, 30 + 10 * label), 8) for label in targets]
    counts_by_class = [
        Counter(
            f
            for features, label in zip(examples, targets)
            if label == class_label
            for f in features
        )
        for class_label in (0, 1)
    ]
    smoothed_total = sum(counts.total() + 1 for counts in counts_by_class)
    x = [
        abs(
            math.log(
                np.divide(
                    *(
                        counts[f] * smoothed_total / (counts.total() + 1) + 10
                        for counts in counts_by_class
                    )
                )
            )
        )
        for f in range(40)
    ]
    z = [0.0] * 40
    n = [0.0] * 40
    bias = 0.0
    bias_n = 0.0
    shuffle_rng = np.random.default_rng(0)

    def compute_weight(f, epoch):
        thresholded_z = max(abs(z[f]) - l1 * epoch, 0)
        return -math.copysign(thresholded_z, z[f]) / (
            (beta + math.sqrt(n[f])) / alpha + l2 * epoch
        )

    for epoch in range(1, epochs + 1):
        for i in shuffle_rng.permutation(len(examples)):
            w = {f: compute_weight(f, epoch) for f in examples[i]}
            error = 1 / (1 + math.exp(-bias - sum(w[f] * x[f] for f in w))) - targets[i]
            for f in w:
                gradient = error * x[f]
                z[f] += (
                    gradient
                    - (math.sqrt(n[f] + gradient**2) - math.sqrt(n[f])) / alpha * w[f]
                )
                n[f] += gradient**2
            bias_n += error**2
            bias -= alpha * error / (beta + math.sqrt(bias_n))
    model = fit_ftrl(
        list(map(np.array, examples)), np.array(targets), epochs, alpha, beta, l1, l2
    )
    expected = {
        f: compute_weight(f, epochs) * x[f]
        for f in range(40)
        if compute_weight(f, epochs)
    }
    assert 0 < len(expected) < 40 and dict(
        zip(model.features, model.weights)
    ) == pytest.approx(expected, abs=1e-4)
    assert model.bias == pytest.approx(bias, abs=1e-4)


def test_gradients_match_finite_differences():
    model = make_random_network()
    texts = pa.array(["", "short", generate_text(150, seed=2)])
    targets = np.array([0, 1, 1])

    def compute_loss():
        probabilities = model.probabilities(texts)
        return -np.log(np.where(targets, probabilities, 1 - probabilities)).mean()

    for param, gradient in zip(model, model.gradients(texts, targets)):
        for index in np.argsort(-np.abs(gradient), axis=None)[:12]:
            base_loss = compute_loss()
            param.flat[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient.flat[index], abs=1e-5
            )


def test_quality_on_held_out_documents(spark):
    rows = collect_records(queries.quality_scores(spark, data_dir("sf0.01")))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2) for row in rows
    )
    assert len(rows) == 1000 and all(
        row["predicted"] == (row["score"] >= 0.7) for row in rows
    )
    y_true, y_pred = get_held_out_predictions(rows, "sf0.01", "quality")
    assert y_pred[y_true == 1].mean() >= 0.97 and y_pred[y_true == 0].mean() <= 0.1


def test_toxicity_on_held_out_documents(spark):
    rows = collect_records(queries.toxicity_scores(spark, data_dir("sf0.1")))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1) for row in rows
    )
    y_true, y_pred = get_held_out_predictions(rows, "sf0.1", "toxic")
    assert y_pred[y_true == 1].mean() >= 0.8 and y_pred[y_true == 0].mean() <= 0.01


def test_held_out_labels_do_not_leak_into_toxicity_scores(spark, tmp_path):
    docs = [(n, generate_text(12, n) + " nitwit" * (n % 2)) for n in range(90)]
    scores = []
    for flip in (0, 1):
        label_rows = [
            (n, None, n % 2 ^ (flip and zlib.crc32(b"%d" % n) % 3 == 1))
            for n in range(90)
        ]
        scores.append(
            tuples(
                queries.toxicity_scores(
                    spark, write_tables(tmp_path, documents=docs, labels=label_rows)
                )
            )
        )
    assert scores[0] == scores[1] and all(
        predicted == doc_id % 2 for doc_id, _, _, predicted in scores[0]
    )


def test_held_out_labels_do_not_leak_into_quality_scores(spark, tmp_path):
    docs = [(n, generate_text(12, n) + " $$$" * (1 - n % 2)) for n in range(60)]
    scores = []
    for flip in (0, 1):
        label_rows = [
            (n, n % 2 ^ (flip and zlib.crc32(b"%d" % n) % 4 == 2)) for n in range(60)
        ]
        scores.append(
            tuples(
                queries.quality_scores(
                    spark, write_tables(tmp_path, documents=docs, labels=label_rows)
                )
            )
        )
    assert scores[0] == scores[1] and all(
        predicted == doc_id % 2 for doc_id, _, _, predicted in scores[0]
    )


def test_skip_grams_detect_phrase_at_any_position_with_sparse_weights(spark):
    def make_text(seed, is_toxic):
        first, second = ("utter", "turnip") if is_toxic else ("turnip", "utter")
        return f"{generate_text(20, seed)} {first} {generate_text(1 + seed // 2 % 2, -seed)} {second} {generate_text(20, seed + 1000)}"

    docs_df = documents(spark, [make_text(n, n % 2) for n in range(400)])
    model = train_toxicity_model(
        docs_df, labels(spark, [(n, n % 2) for n in range(400)])
    )
    unseen_texts = [
        make_text(5000, True),
        generate_text(20_000, 7) + " «UTTER» big TURNIP!",
        make_text(5001, False),
        "utter",
        "turnip",
    ]
    assert (model.probabilities(pa.array(unseen_texts)) >= 0.7).tolist() == [
        True,
        True,
        False,
        False,
        False,
    ]
    assert len(model.features) < 50


def test_stem_features_detect_unseen_variant_of_toxic_word(spark):
    texts = [generate_text(40, n) + f" nitwit{n}" * (n % 2) for n in range(200)]
    model = train_toxicity_model(
        documents(spark, texts), labels(spark, [(n, n % 2) for n in range(200)])
    )
    unseen_texts = [
        f"{generate_text(40, 5000)} {word}"
        for word in ("Nitwittery", "nitrogen", "nit", "")
    ]
    assert (model.probabilities(pa.array(unseen_texts)) >= 0.7).tolist() == [
        True,
        False,
        False,
        False,
    ]


@pytest.mark.parametrize(
    ("train", "score", "column", "options"),
    [
        (train_quality_model, score_quality, "quality_score", {"steps": 3}),
        (train_toxicity_model, score_toxicity, "toxicity_score", {}),
    ],
)
class TestOnOddTables:
    def test_score_depends_only_on_text(self, spark, train, score, column, options):
        docs_df = table(
            spark,
            "documents",
            [
                *enumerate(EDGE_CASE_TEXTS),
                *((None, text, "de") for text in EDGE_CASE_TEXTS * 2),
            ],
        )
        docs_df = add_conflicting_columns(docs_df, column, "label", "draw")
        model = train(
            docs_df,
            labels(spark, [(n, n % 2) for n in range(12)] * 2 + [(0, 1), (1, None)]),
            **options,
        )
        rows = collect_records(score(docs_df, model))
        scores = {(row["text"] or "", row[column]) for row in rows}
        assert (
            len(rows) == 3 * len(EDGE_CASE_TEXTS)
            and len(scores) == len(EDGE_CASE_TEXTS) - 1
        )
        assert all(0 <= value <= 1 for _, value in scores)
        assert_extra_columns_preserved(rows)

    def test_empty_training_set_yields_neutral_scores(
        self, spark, train, score, column, options
    ):
        model = train(documents(spark, []), labels(spark, []), **options)
        assert tuples(score(documents(spark, [None, "some text"]), model), column) == [
            (0.5,),
            (0.5,),
        ]
        assert score(documents(spark, []), model).isEmpty()

    @pytest.mark.parametrize("label", [0, 1])
    def test_single_class_training_set_yields_neutral_scores(
        self, spark, train, score, column, options, label
    ):
        docs_df = documents(spark, ["labelled", "other"])
        assert tuples(
            score(docs_df, train(docs_df, labels(spark, [(0, label)]), **options)),
            column,
        ) == [(0.5,), (0.5,)]
