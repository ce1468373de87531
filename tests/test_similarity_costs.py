"""Tests for similarity search shuffle volume and the correctness of neighbour lists finalized early."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hoopframe.functions.distance import FEATURES, DistanceTerm, Distance
from hoopframe.operators.similarity import similar_players
from tests.costs import NO_AUTOMATIC_BROADCAST, shuffled_rows
from tests.support import settings, table, tuples

SEASONS = (2001, 2002, 2003)


def test_neighbour_lists_resolved_within_one_cell_are_not_shuffled(spark):
    rng = random.Random(0)
    names = [f"Ash{i:03}" for i in range(200)]
    rows = [
        {"player": name, "season": s} | {col: rng.random() for col in FEATURES}
        for name in names
        for s in SEASONS
    ]
    stats = table(spark, "season_stats", rows)
    bios = table(
        spark, "player_bios", [{"player": name, "position": "G"} for name in names]
    )
    with settings(spark, NO_AUTOMATIC_BROADCAST), shuffled_rows(
        spark
    ) as shuffle_counts:
        actual = tuples(similar_players(stats, bios, limit=50), "target", "rank")
    assert actual == [(name, rank) for name in names for rank in range(1, 51)]
    assert sum(shuffle_counts) < len(actual) / 2


@pytest.mark.parametrize("players", [None, "Ann"])
def test_averages_of_non_distance_columns_handle_nulls_and_duplicates(spark, players):
    careers = {
        "Ann": (1.0, 10.25),
        "Bo": (2.0, None),
        "Cy": (2.0, 0.75),
        "Di": (4.0, 8.0),
        "Ed": (None, 1.0),
    }
    careers |= {"Flo": (7.0, 2.0), None: (1.0, 1.0)}
    rows = [
        {
            "stat_id": 1,
            "player": name,
            "season": season,
            "per": per,
            "pts": pts,
            "ast": 3.0,
        }
        for name, (per, pts) in careers.items()
        for season in (*SEASONS, *SEASONS, None)
    ]
    positions = [
        ("Ann", "G"),
        ("Bo", "G-F"),
        ("Bo", "G-F"),
        ("Cy", "G"),
        ("Di", None),
        ("Ed", "G"),
        (None, "G"),
    ]
    bios = table(
        spark,
        "player_bios",
        [{"bio_id": 1, "player": name, "position": code} for name, code in positions],
    )
    rating_distance = Distance((DistanceTerm("per", 1.0),))
    expected = [
        ("Ann", 1, "Bo", 1.0, None, None, 3.0),
        ("Ann", 2, "Cy", 1.0, 0.8, None, 3.0),
        ("Cy", 1, "Bo", 0.0, None, None, 3.0),
        ("Cy", 2, "Ann", 1.0, 10.2, None, 3.0),
        ("Flo", 1, "Di", 9.0, 8.0, None, 3.0),
        ("Flo", 2, "Bo", 25.0, None, None, 3.0),
    ]
    actual = tuples(
        similar_players(
            table(spark, "season_stats", rows), bios, players, 2, rating_distance
        )
    )
    assert actual == [row for row in expected if players in (None, row[0])]
