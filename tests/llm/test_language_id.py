from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hoopframe.llm.language_id import (
    N_SYMBOLS,
    ORDER,
    character_grams,
    identify_languages,
    table_keys,
    train_language_identifier,
)
from hoopframe.llm.queries import document_languages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    add_conflicting_columns,
    documents,
    generate_text,
    table,
)
from tests.support import data_dir, collect_records, tuples

# Three synthetic languages; the last two have identical training texts.
TEXTS = {"soft": [generate_text(60, seed) for seed in range(200)]}
TEXTS["harsh"] = TEXTS["harsh too"] = [
    text.translate(str.maketrans("aeio", "zxßř")) for text in TEXTS["soft"]
]


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(None, text, lang) for lang, texts in TEXTS.items() for text in texts]
    rows += [(1, "unlabelled"), (2, None, "soft"), (3, "", "mute")]
    return add_conflicting_columns(table(spark, "documents", rows), "held_back")


@pytest.fixture(scope="module")
def identifier(labelled):
    return train_language_identifier(labelled, slots=10**9)


def reference_cross_entropy(training_texts, text):
    def extract_ngrams(sample):
        return [
            ("\0" * (ORDER - 1) + sample)[start : start + ORDER]
            for start in range(len(sample))
        ]

    counts_by_order = {
        ORDER: Counter(
            ngram for sample in training_texts for ngram in extract_ngrams(sample)
        )
    }
    for order in range(ORDER - 1, 0, -1):
        counts_by_order[order] = Counter(
            ngram[1:] for ngram in counts_by_order[order + 1]
        )

    def estimate_probability(ngram):
        if not ngram:
            return 1 / N_SYMBOLS
        counts = counts_by_order[len(ngram)]
        counts_of_counts = Counter(counts_by_order[len(ngram)].values())
        successor_counts = [
            count for other, count in counts.items() if other[:-1] == ngram[:-1]
        ]
        if not successor_counts:
            return estimate_probability(ngram[1:])
        discount = (counts_of_counts[1] + 6) / (
            counts_of_counts[1] + 2 * counts_of_counts[2] + 8
        )
        return (
            max(counts[ngram] - discount, 0)
            + discount * len(successor_counts) * estimate_probability(ngram[1:])
        ) / sum(successor_counts)

    return -sum(
        math.log2(estimate_probability(ngram)) for ngram in extract_ngrams(text)
    ) / len(text)


def test_cross_entropies_match_kneser_ney_reference(identifier):
    texts = ["bada kilo", "q", "bzdz kßlř 東 bada"]
    entropies, _ = identifier.cross_entropies(
        pa.array([text.replace("b", "B") for text in texts])
    )
    expected = [
        [reference_cross_entropy(TEXTS[lang], text) for text in texts]
        for lang in identifier.models
    ]
    assert entropies == pytest.approx(np.array(expected), rel=1e-5)


def test_unseen_ngrams_have_no_hash_collisions_with_100_languages(spark):
    # Use random letters so the synthetic texts contain many distinct n-grams.
    rng = random.Random(0)
    training_text, unseen_text = (
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=size))
        for size in (60_000, 30)
    )
    rows = [
        (0, training_text, "varied"),
        *((n, "bada", f"other {n}") for n in range(1, 100)),
    ]
    model = train_language_identifier(table(spark, "documents", rows)).models["varied"]
    ngrams, ngram_indices, _ = character_grams(pa.array([unseen_text]))
    actual = model.surprisals(table_keys(ngrams, model.buckets))[ngram_indices].mean()
    assert actual == pytest.approx(
        reference_cross_entropy([training_text], unseen_text), rel=1e-5
    )


def test_conditional_probabilities_sum_to_one(labelled):
    model = train_language_identifier(labelled).models["soft"]
    ngrams = np.tile(character_grams(pa.array(["bada"]))[0][-1], (N_SYMBOLS, 1))
    ngrams[:, -1] = np.arange(1, N_SYMBOLS + 1)
    assert np.exp2(
        -model.surprisals(table_keys(ngrams, model.buckets))
    ).sum() == pytest.approx(1, abs=1e-3)


def test_unseen_scripts_do_not_collide_with_known_characters(identifier):
    texts = [
        "".join(chr(ord(char) + shift) for char in "bada kilo")
        for shift in (32_767, 32_768, 65_536)
    ]
    entropies, _ = identifier.cross_entropies(pa.array(texts))
    assert entropies.min() > math.log2(N_SYMBOLS)


def test_model_size_is_bounded_and_all_rows_are_scored(spark):
    # Synthetic texts drawn from 5,000 Han characters, so nearly every n-gram is unique.
    rng = random.Random(0)
    alphabet = [chr(0x4E00 + n) for n in range(5000)]
    model_sizes = []
    for num_docs in (200, 800):
        docs_df = table(
            spark,
            "documents",
            [(n, "".join(rng.choices(alphabet, k=300)), "xx") for n in range(num_docs)],
        )
        classifier = train_language_identifier(docs_df, max_bytes=100_000)
        model_sizes.append(len(classifier.models["xx"].keys))
    assert (
        model_sizes[1] == pytest.approx(model_sizes[0], rel=0.01)
        and model_sizes[1] < 2 * 100_000
    )
    assert tuples(identify_languages(docs_df, classifier), "doc_id", "language") == [
        (n, "xx") for n in range(800)
    ]


def test_low_resource_language_models_reject_random_text(spark):
    def transliterate(text, script_start):
        return "".join(
            chr(script_start + ord(char) - ord("a")) if char.isalpha() else char
            for char in text
        )

    scripts = {"few": (0x430, 3), "single": (0x561, 1)}
    rows = [(0, text, "soft") for text in TEXTS["soft"]]
    rows += [
        (0, transliterate(generate_text(400, n), start), lang)
        for lang, (start, count) in scripts.items()
        for n in range(count)
    ]
    classifier = train_language_identifier(table(spark, "documents", rows))
    random_text = "".join(random.Random(0).choices("abdefiklmnoprstuv", k=300))
    for lang, (script_start, _) in scripts.items():
        languages, _, _, rejected = classifier.predict(
            pa.array(
                [
                    transliterate(text, script_start)
                    for text in (generate_text(60, 77), random_text)
                ]
            )
        )
        assert list(languages) == [lang] * 2 and list(rejected) == [False, True]


def test_rejects_unknown_and_accepts_known_languages(identifier):
    known_texts = [
        generate_text(length, seed)
        for seed, length in enumerate([3, 10, 60, 2000] * 25, start=1000)
    ]
    unknown_texts = [
        "".join(random.Random(0).choices("abdefiklmnoprstuv ", k=300)),
        "Это совсем другой язык.",
    ]
    languages, _, _, rejected = identifier.predict(
        pa.array(known_texts + unknown_texts)
    )
    assert (
        set(languages[:100]) == {"soft"}
        and rejected[:100].mean() <= 0.02
        and rejected[100:].all()
    )


def test_small_key_space_bounds_model_size_and_distinguishes_languages(labelled):
    classifier = train_language_identifier(labelled, slots=24_000)
    assert sum(len(model.keys) for model in classifier.models.values()) <= 24_000
    assert list(
        classifier.predict(pa.array([generate_text(30, 999), TEXTS["harsh"][0]]))[0]
    ) == ["soft", "harsh"]


def test_handles_edge_case_rows_and_ties(spark, identifier):
    docs_df = add_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, *[TEXTS["harsh"][0]] * 2]),
        "language",
        "rejected",
    )
    rows = sorted(
        collect_records(identify_languages(docs_df, identifier)),
        key=lambda row: row["doc_id"],
    )
    for row in rows:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert (
            (row["language"] != "und")
            == (row["confidence"] > 0)
            == (row["cross_entropy"] is not None)
            == has_letter
        )
    assert [(row["language"], row["confidence"]) for row in rows[-2:]] == [
        ("harsh", pytest.approx(0.5))
    ] * 2
    assert_extra_columns_preserved(rows)


def test_language_is_undetermined_without_training_data(spark):
    classifier = train_language_identifier(documents(spark, []))
    assert tuples(
        identify_languages(documents(spark, ["text"]), classifier),
        "language",
        "rejected",
    ) == [("und", True)]
    assert identify_languages(documents(spark, []), classifier).isEmpty()


def test_accuracy_on_held_out_documents(spark):
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in pq.read_table(f"{data_dir('sf0.01')}/documents.parquet").to_pylist()
    }
    rows = collect_records(document_languages(spark, data_dir("sf0.01")))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    assert (
        np.mean(
            [
                row["lang_pred"] == true_labels[row["doc_id"]]
                for row in rows
                if row["held_out"]
            ]
        )
        >= 0.98
    )
