"""Shuffle volume tests for the backtest of imputed steals and blocks."""

from __future__ import annotations

import random

from hoopframe.functions.distance import FEATURES
from hoopframe.models.defense import backtest_similarity
from tests.costs import NO_AUTOMATIC_BROADCAST, shuffled_rows
from tests.support import settings, table, tuples


def test_backtest_shuffles_career_aggregates_not_raw_rows(spark):
    rng = random.Random(0)
    names = [f"Ash{i:02}" for i in range(40)]
    rows = [
        {
            "player": name,
            "season": (1980 if n < 10 else 1990) + j % 10,
            **{col: rng.random() for col in FEATURES},
        }
        for n, name in enumerate(names)
        for j in range(200)
    ]
    stats = table(spark, "season_stats", rows)
    bios = table(
        spark, "player_bios", [{"player": name, "position": "G"} for name in names]
    )
    with settings(spark, NO_AUTOMATIC_BROADCAST), shuffled_rows(
        spark
    ) as shuffle_counts:
        actual = tuples(
            backtest_similarity(stats, bios),
            "player",
            "size(known_nearest)",
            "size(estimated_nearest)",
        )
    assert actual == [(name, 5, 5) for name in names[:10]]
    assert sum(shuffle_counts) < len(rows) / 2
