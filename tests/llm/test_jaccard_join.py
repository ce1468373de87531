"""Test the Jaccard join and its two candidate filters against brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from hoopframe.llm import crowds, signature_tree
from hoopframe.llm.jaccard_join import drop_near_duplicates, jaccard_components
from hoopframe.llm.queries import near_duplicate_components
from hoopframe.llm.queries_sql import NEAR_DUPLICATE_COMPONENTS
from hoopframe.llm.shingle_sets import LEVELS, min_shared_keys, pigeonhole_keys
from hoopframe.llm.signature_tree import SignatureSets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    assert_matches_sql,
    add_conflicting_columns,
    find_connected_components,
    documents,
    replace_random_words,
    generate_text,
    table,
)
from tests.support import assert_same_rows, data_dir, collect_records, tuples


def is_similar(left, right, threshold):
    return bool(left) and len(left & right) >= threshold * (
        len(left) + len(right) - len(left & right)
    )


def generate_similar_sets(num_clusters, cluster_size, seed):
    """Generate clusters of random token sets, each set differing from its cluster's base set by a few tokens."""
    rng, sets = random.Random(seed), []
    for _ in range(num_clusters):
        base_tokens = [rng.getrandbits(64) for _ in range(rng.randint(1, 60))]
        for _ in range(cluster_size):
            sampled_tokens = rng.sample(
                base_tokens, max(1, len(base_tokens) - rng.randrange(4))
            )
            sets.append(
                {
                    *sampled_tokens,
                    *(rng.getrandbits(64) for _ in range(rng.randrange(4))),
                }
            )
    return rng.sample(sets, len(sets))


def as_array(tokens):
    return np.array(sorted(tokens), np.uint64)


@pytest.mark.parametrize(
    "ratio", [Fraction(1, 2), Fraction(4, 5), Fraction(9, 10), Fraction(1)]
)
def test_sets_at_threshold_have_min_shared_keys(ratio):
    rng = random.Random(0)
    for num_shared in [*range(1, 200), 1151, 1152, 5000]:
        num_different = int(num_shared / ratio) - num_shared
        for num_left_only in {0, num_different // 2, num_different}:
            tokens = [rng.getrandbits(64) for _ in range(num_shared + num_different)]
            pair = (tokens[: num_shared + num_left_only], tokens[num_left_only:])
            keys = [
                set(pigeonhole_keys(as_array(side), ratio).tolist()) for side in pair
            ]
            counts_by_level = Counter(key % LEVELS for key in keys[0] & keys[1])
            assert any(
                count >= min_shared_keys(level)
                for level, count in counts_by_level.items()
            )


@pytest.mark.parametrize(
    ("count", "members"), [(1, 1), (3, 40), (80, 4)], ids=["one", "unfolded", "folded"]
)
@pytest.mark.parametrize("two_trees", [False, True])
def test_similar_pairs_match_brute_force(monkeypatch, count, members, two_trees):
    monkeypatch.setattr(signature_tree, "WORDS_AT_ONCE", 500)
    sets = generate_similar_sets(count, members, seed=1)
    threshold = Fraction(4, 5)
    left_mask = np.array(
        [not two_trees or index % 7 == 0 for index in range(len(sets))]
    )
    batches = SignatureSets(list(map(as_array, sets))).similar_pairs(
        left_mask, threshold
    )
    actual = [tuple(sorted(pair)) for batch in batches for pair in zip(*batch)]
    pairs = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if not two_trees or left_mask[a] != left_mask[b]
    ]
    assert sorted(actual) == [
        (a, b) for a, b in pairs if is_similar(sets[a], sets[b], threshold)
    ]


def test_internal_nodes_prune_most_comparisons(monkeypatch):
    comparison_counts = []
    original_filter = signature_tree._may_be_similar

    def filter_spy(left, right, ratio):
        comparison_counts.append(len(left.bitmaps))
        return original_filter(left, right, ratio)

    monkeypatch.setattr(signature_tree, "_may_be_similar", filter_spy)
    sets = generate_similar_sets(12, 50, seed=2)
    list(
        SignatureSets(list(map(as_array, sets))).similar_pairs(
            np.ones(len(sets), bool), Fraction(9, 10)
        )
    )
    assert sum(comparison_counts) < 0.3 * len(sets) ** 2 / 2


def test_join_matches_brute_force_across_blocks_cores_and_edge_cases(
    spark, as_if_large
):
    template = generate_text(400, seed=2)
    passage = generate_text(60, seed=3)
    chain_words = generate_text(140, seed=4).split()
    texts = [
        *EDGE_CASE_TEXTS * 2,
        replace_random_words(EDGE_CASE_TEXTS[-1], 200, seed=0),
        *(replace_random_words(template, seed % 9, seed) for seed in range(120)),
        *(f"{passage} {generate_text(seed % 12, seed)}" for seed in range(100, 140)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 40, 4)),
        *(" ".join(f"w{n}" for n in range(length)) for length in (10, 11, 12)),
        *[generate_text(30, seed=5)] * 90,
    ]
    rows = [
        (None if n % 31 == 0 else 1000 - n // 2 * 2, text)
        for n, text in enumerate(texts)
    ]
    tokenized = [(text or "").encode().lower().split() for text in texts]
    sets = [
        {tuple(tokens[n : n + 3]) for n in range(max(len(tokens) - 2, bool(tokens)))}
        for tokens in tokenized
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if is_similar(sets[a], sets[b], Fraction(9, 10))
    ]
    labels = find_connected_components(len(rows), edges)
    degrees = Counter(node for edge in edges for node in edge)
    ids_by_label = {
        label: [
            row[0]
            for row, row_label in zip(rows, labels)
            if row_label == label and row[0] is not None
        ]
        for label in labels
    }
    expected = [
        (row[0], len(sets[n]), min(ids_by_label[labels[n]], default=None), degrees[n])
        for n, row in enumerate(rows)
    ]

    docs_df = add_conflicting_columns(
        table(spark, "documents", rows), "node", "n_shingles"
    )
    assert_same_rows(
        tuples(jaccard_components(docs_df, 3, 0.9, block_shingles=25_000)), expected
    )


def test_templated_texts_match_brute_force_with_few_cross_block_traversals(
    spark, monkeypatch
):
    def visits_spy(blocks_df, original_visits=crowds.visits):
        visit_counts.extend(
            [
                blocks_df.count() * blocks_df.select("block").distinct().count() / 2,
                original_visits(blocks_df).count(),
            ]
        )
        return original_visits(blocks_df)

    # Each variant appears three times, each with one more word replaced. Most pairs of variants are below the threshold.
    visit_counts = []
    variants = [
        replace_random_words(generate_text(300, seed=8), 4, seed) for seed in range(200)
    ]
    texts = [
        replace_random_words(text, 1, 1000 + seed)
        for seed, text in enumerate(variants * 3)
    ]
    sets = [set(zip(*(text.split()[n:] for n in range(3)))) for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(600), 2)
        if is_similar(sets[a], sets[b], Fraction(9, 10))
    ]
    labels = find_connected_components(600, edges)
    degrees = Counter(node for edge in edges for node in edge)
    monkeypatch.setattr(crowds, "visits", visits_spy)
    result_df = jaccard_components(
        documents(spark, texts), 3, 0.9, block_shingles=10_000
    )
    assert tuples(result_df, "doc_id", "component_id", "n_links") == [
        (n, labels[n], degrees[n]) for n in range(600)
    ]
    assert visit_counts[1] < visit_counts[0] / 2


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(documents(spark, [])).isEmpty()


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    text = generate_text(200, seed=6)
    other_text = generate_text(200, seed=7)
    rows = [
        (9, text),
        (None, text),
        (4, replace_random_words(text, 2, 0)),
        (5, replace_random_words(text, 30, 1)),
    ]
    rows += [(7, other_text), (7, other_text), (8, other_text)]
    docs_df = add_conflicting_columns(
        table(spark, "documents", [*rows, (1, None), (1, None), (2, "")])
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and tuples(deduped_df, "doc_id") == [
        (1,),
        (1,),
        (2,),
        (4,),
        (5,),
        (7,),
    ]
    assert_extra_columns_preserved(collect_records(deduped_df))


def test_rejects_invalid_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_components(documents(spark, []), threshold=0)


def test_query_matches_sql_on_sample_data(spark):
    input_dir = data_dir("sf0.01")
    assert_matches_sql(
        near_duplicate_components(spark, input_dir),
        NEAR_DUPLICATE_COMPONENTS,
        input_dir,
    )
