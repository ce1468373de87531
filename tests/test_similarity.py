"""Tests for nearest-neighbour search and connected components against brute-force results."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from hoopframe.functions.distance import CAREER_DISTANCE, DistanceTerm, Distance
from hoopframe.operators.components import connected_components
from hoopframe.operators.similarity import (
    DEFAULT_NUM_PROBES,
    CareerSpace,
    similar_players,
)
from hoopframe.plans.similarity import similar_players_calls
from hoopframe.plans.similarity_sql import SIMILAR_PLAYERS_CALLS
from hoopframe.session import GROUP_ROWS
from hoopframe.sources.tables import read_tables
from tests.support import assert_matches_sql, settings, tuples

SPACE = Distance(
    (
        DistanceTerm("x", 1.0),
        DistanceTerm("y", 0.5, scale=100.0),
        DistanceTerm("z", 3.0),
    )
)


def generate_skewed_points(count, seed):
    """Generate equal numbers of Gaussian, coarse-grid (many ties) and origin points, plus one outlier."""
    rng = np.random.default_rng(seed)
    gaussian = rng.normal(size=(count // 3, 3)) * [50, 0.3, 5]
    grid = rng.integers(-3, 4, size=(count // 3, 3)) * [1, 0.125, 1]
    return rng.permutation(
        np.concatenate([gaussian, grid, np.zeros((count // 3, 3)), [[1e6, 0, 0]]])
    )


def test_filtering_by_name_list_or_dataframe_is_consistent_with_full_results(
    spark, odd_folder
):
    stats, bios = read_tables(spark, odd_folder, "season_stats", "player_bios")
    all_results = tuples(similar_players(stats, bios))
    names = ["Ed O'Hara", "Twin 13"]
    names_df = spark.createDataFrame([(name,) for name in names * 2], "player string")
    for players, expected_names in (
        (names[1], names[1:]),
        (names, names),
        (names_df, names),
    ):
        expected = [row for row in all_results if row[0] in expected_names]
        assert expected and tuples(similar_players(stats, bios, players)) == expected


def test_doubling_weights_doubles_scores_and_preserves_ranking(spark, odd_folder):
    stats, bios = read_tables(spark, odd_folder, "season_stats", "player_bios")
    doubled = Distance(
        tuple(
            DistanceTerm(term.column, 2 * term.weight, term.scale)
            for term in CAREER_DISTANCE.axes
        )
    )
    baseline, scaled = (
        tuples(similar_players(stats, bios, "Bo Ash", distance=d))
        for d in (CAREER_DISTANCE, doubled)
    )
    assert baseline and [row[:3] for row in baseline] == [row[:3] for row in scaled]
    assert [row[3] for row in scaled] == pytest.approx(
        [2 * row[3] for row in baseline], abs=0.02
    )


@pytest.mark.parametrize("group_rows", [40, 100_000])
def test_connected_components_of_long_chain_star_and_pairs(spark, group_rows):
    nodes = [f"n{i}" for i in random.Random(0).sample(range(700), 700)]
    chain = nodes[:500]
    star = nodes[500:650]
    rest = nodes[650:]
    pairs = list(zip(rest[::2], rest[1::2]))
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *pairs,
        *pairs,
    ]
    components = defaultdict(list)
    with settings(spark, {GROUP_ROWS.key: group_rows}):
        for node, component in tuples(
            connected_components(spark.createDataFrame(edges, "a string, b string"))
        ):
            components[component].append(node)
    assert sorted(components.values()) == sorted(map(sorted, [chain, star, *pairs]))


def test_requests_can_be_joined_to_their_own_checkpoint_without_adaptive_execution(
    spark, odd_folder
):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert_matches_sql(
            similar_players_calls(spark, odd_folder), SIMILAR_PLAYERS_CALLS, odd_folder
        )
