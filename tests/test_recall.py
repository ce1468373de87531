"""Tests for message retrieval against a brute-force baseline. All chat messages are synthetic."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from hoopframe.operators import vector_index, word_index
from hoopframe.operators.recall import STOP_WORDS, recall_by_embedding, recall_messages
from hoopframe.sources.tables import read_table, read_tables
from tests.support import assert_same_rows, at, data_dir, collect_records, table, tuples


def brute_force_nearest(messages):
    ordered = sorted(
        (m for m in messages if m["content"] is not None),
        key=lambda m: (m["sent_at"], m["message_id"]),
    )
    token_sets = [
        set(re.findall(r"[^\W_]+", message["content"].lower())) - set(STOP_WORDS)
        for message in ordered
    ]
    doc_freq = Counter(token for tokens in token_sets for token in tokens)

    def norm_sq(terms):
        return sum(math.log(1 + len(ordered) / doc_freq[term]) ** 2 for term in terms)

    history, expected = defaultdict(list), []
    for i, (query, tokens) in enumerate(zip(ordered, token_sets)):
        matches = [
            (
                round(
                    norm_sq(tokens & token_sets[j])
                    / math.sqrt(norm_sq(tokens) * norm_sq(token_sets[j])),
                    12,
                ),
                j,
            )
            for j in history[query["conv_id"]]
            if query["role"] == "user" and tokens & token_sets[j]
        ]
        top_matches = enumerate(sorted(matches, reverse=True)[:3], start=1)
        expected += [
            (query["message_id"], rank, ordered[j]["message_id"], score)
            for rank, (score, j) in top_matches
        ]
        history[query["conv_id"]].append(i)
    return expected


def test_lexical_search_sums_weights_of_shared_terms(spark):
    texts = ["Ash playoffs: rebounds average, 2015", "my cat is named Biscuit honestly"]
    texts += [
        "Ash: playoffs average rebounds 2015, honestly?",
        *["2015 rebounds playoffs Ash average"] * 5,
    ]
    turns = [
        {"conv_id": n // 3, "sent_at": at(n), "role": "user", "content": text}
        for n, text in enumerate(texts)
    ]
    recalled = recall_messages(table(spark, "chat_messages", turns)).filter(
        "message_id = 3"
    )
    assert tuples(recalled, "rank", "recalled_id") == [(1, 1), (2, 2)]


def test_lexical_search_has_high_recall_on_sample_conversations(spark):
    messages = read_table(spark, data_dir("sf0.01"), "chat_messages")
    expected = {
        row[::2] for row in brute_force_nearest(collect_records(messages.distinct()))
    }
    assert len(
        expected & set(tuples(recall_messages(messages), "message_id", "recalled_id"))
    ) >= 0.98 * len(expected)


def test_lexical_search_matches_brute_force(spark, as_if_large):
    rng = random.Random(0)
    vocabulary = [
        "Ann",
        "ann",
        "Ash",
        "points",
        "the",
        "of",
        "Größe",
        "🏀",
        "2015",
        "rare",
        "Bo,",
        "Strong?",
    ]
    messages = [
        {
            "message_id": message_id,
            "conv_id": rng.choice([1, 1, 1, 2, 3 + message_id % 9]),
            "sent_at": at(rng.randrange(30)),
            "role": rng.choice(["user", "assistant", None]),
            "content": (
                " ".join(rng.choices(vocabulary, k=rng.randrange(6)))
                if message_id % 20
                else None
            ),
        }
        for message_id in range(150)
    ]
    recalled = recall_messages(table(spark, "chat_messages", messages + messages[:30]))
    assert_same_rows(
        tuples(recalled, "message_id", "rank", "recalled_id", "score"),
        brute_force_nearest(messages),
    )


def test_lexical_search_ranks_exact_match_above_many_newer_partial_matches(spark):
    texts = [
        "Ann Ash rebounds",
        *(f"Ann Ash rebounds in game {n}" for n in range(40)),
        "Ann Ash rebounds",
    ]
    turns = [
        {"conv_id": 1, "sent_at": at(n), "role": "user", "content": text}
        for n, text in enumerate(texts)
    ]
    recalled = recall_messages(table(spark, "chat_messages", turns)).filter(
        "message_id = 42 AND rank = 1"
    )
    assert tuples(recalled, "recalled_id", "recalled_at", "score") == [(1, at(0), 1.0)]


def test_lexical_search_is_exact_in_long_conversation(spark):
    rng = random.Random(1)
    vocabulary = [f"word{n}" for n in range(300)]
    weights = [1 / (n + 1) for n in range(300)]
    messages = [
        {
            "message_id": message_id,
            "conv_id": 1,
            "sent_at": at(rng.randrange(3000)),
            "role": "assistant" if message_id % 30 else "user",
            "content": " ".join(
                rng.choices(vocabulary, weights, k=rng.randrange(1, 6))
            ),
        }
        for message_id in range(9000)
    ]
    recalled = recall_messages(table(spark, "chat_messages", messages))
    assert_same_rows(
        tuples(recalled, "message_id", "rank", "recalled_id", "score"),
        brute_force_nearest(messages),
    )


def test_vector_search_has_exact_scores_and_high_recall_in_long_conversations(spark):
    messages, embeddings = read_tables(
        spark, data_dir("sf0.01"), "chat_messages", "message_embeddings"
    )
    vectors = {
        key: np.array(vector)
        for key, vector in tuples(embeddings)
        if len(vector or []) == 32 and any(vector)
    }
    unit = {key: vector / np.linalg.norm(vector) for key, vector in vectors.items()}
    actual = {
        (row["message_id"], row["rank"]): row
        for row in collect_records(recall_by_embedding(messages, embeddings))
    }
    history, hits = defaultdict(list), []
    for _, key, conv_id, role in tuples(
        messages.distinct(), "sent_at", "message_id", "conv_id", "role"
    ):
        prior_ids = history[conv_id] if key in unit else []
        top_scores = sorted(
            (unit[key] @ unit[prior_id] for prior_id in prior_ids if role == "user"),
            reverse=True,
        )[:3]
        for rank in range(1, len(top_scores) + 1):
            row = actual.pop((key, rank))
            assert row["recalled_id"] in prior_ids and row["score"] == pytest.approx(
                unit[key] @ unit[row["recalled_id"]]
            )
            hits.append((len(prior_ids), row["score"] >= top_scores[-1] - 1e-6))
        prior_ids.append(key)
    assert not actual and all(hit for length, hit in hits if length <= 16)
    assert np.mean([hit for length, hit in hits if length > 50]) >= 0.9


def test_exact_and_approximate_vector_search_in_20k_message_conversation(spark):
    rng, count = np.random.default_rng(0), 20_000
    # Many vectors are duplicated, and 10% of the messages share a single vector.
    indices = rng.integers(count, size=count) * (rng.random(count) > 0.1)
    vectors = rng.normal(size=(count, 32)).astype(np.float32).astype(float)[indices]
    roles = ["assistant" if n % 10 else "user" for n in range(count)]
    turns = [
        {"message_id": n, "conv_id": 1, "sent_at": at(n // 2), "role": role}
        for n, role in enumerate(roles)
    ]
    embedding_rows = [
        {"message_id": n, "embedding": vector}
        for n, vector in enumerate(vectors.tolist())
    ]
    unit, expected = vectors / np.linalg.norm(vectors, axis=1, keepdims=True), []
    for query_id in range(0, count, 10):
        scores = np.round(unit[:query_id] @ unit[query_id], 12)
        top_ids = np.argsort(scores, kind="stable")[::-1][:3].tolist()
        expected += [
            (query_id, rank, j, float(scores[j]))
            for rank, j in enumerate(top_ids, start=1)
        ]
    messages = table(spark, "chat_messages", turns)
    embeddings = table(spark, "message_embeddings", embedding_rows)
    recalled = recall_by_embedding(messages, embeddings, recall=1)
    assert_same_rows(
        tuples(recalled, "message_id", "rank", "recalled_id", "score"), expected
    )

    # Vectors with no cluster structure are the worst case for the index.
    approximate = tuples(
        recall_by_embedding(messages, embeddings), "message_id", "recalled_id", "score"
    )
    assert len(approximate) == len(expected)
    assert all(
        j < i and score == pytest.approx(unit[i] @ unit[j])
        for i, j, score in approximate
    )
    assert len(
        {row[:2] for row in approximate} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)


def make_single_conversation(spark, count):
    messages = (
        read_table(spark, data_dir("sf0.1"), "chat_messages").distinct().drop("conv_id")
    )
    return (
        messages.orderBy("sent_at", "message_id")
        .limit(count)
        .selectExpr("*", "1L AS conv_id")
    )


def test_lexical_search_candidate_pairs_grow_subquadratically(spark, monkeypatch):
    def candidates_spy(*args, original=word_index.candidates):
        pairs = original(*args)
        pair_counts[-1] += pairs.count()
        return pairs

    monkeypatch.setattr(word_index, "candidates", candidates_spy)
    pair_counts = []
    for count in (20_000, 40_000):
        pair_counts.append(0)
        recall_messages(make_single_conversation(spark, count))
    assert pair_counts[1] < 3 * pair_counts[0]


def test_vector_search_candidate_pairs_grow_subquadratically(spark, monkeypatch):
    def score_clusters_spy(
        queries, entries, limit, original=vector_index.score_clusters
    ):
        pair_counts[-1] += (
            queries.join(entries.groupBy("cluster").count(), "cluster")
            .selectExpr("sum(count)")
            .first()[0]
        )
        return original(queries, entries, limit)

    monkeypatch.setattr(vector_index, "score_clusters", score_clusters_spy)
    pair_counts = []
    embeddings = read_table(spark, data_dir("sf0.1"), "message_embeddings")

    def find_matches(count, **options):
        pair_counts.append(0)
        recalled = recall_by_embedding(
            make_single_conversation(spark, count), embeddings, **options
        )
        return set(tuples(recalled, "message_id", "recalled_id"))

    _ = find_matches(20_000)
    approximate = find_matches(40_000)
    exact = find_matches(40_000, recall=1)
    assert pair_counts[1] < 3 * pair_counts[0] and len(
        approximate & exact
    ) >= 0.9 * len(exact)
