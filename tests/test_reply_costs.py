"""Tests for the cost of answering requests in bulk. All players and requests are synthetic."""

from __future__ import annotations

import random
from hoopframe.operators.joins import prefilter_by_keys
from hoopframe.session import BROADCAST_BYTES, GROUP_ROWS
from tests.costs import NO_AUTOMATIC_BROADCAST, shuffled_rows
from tests.support import (
    QUERIES,
    REFERENCE_SQL,
    assert_matches_sql,
    settings,
    table,
    tuples,
    write_tables,
)


def test_rows_below_every_leaderboard_cutoff_are_not_shuffled(spark, tmp_path):
    rng = random.Random(0)
    names = [f"Ash{i}" for i in range(800)]
    stats = [
        {
            "player": name,
            "season": season,
            "games": rng.choice([None, 9, 80]),
            "pts": rng.randrange(400),
        }
        for name in names
        for season in [2000, 2002, *[2001] * 23]
    ]
    bios = [
        {"player": name, "position": "C" if n < 2 else "GF"[n % 2]}
        for n, name in enumerate(names + names[:50])
    ]
    leaderboards = [(2001, "G", 0, "pts"), (2001, "", 50, "pts")]
    # Edge cases: too few players, no player meeting min_games, and an all-null sort column.
    leaderboards += [(2000, "C", 0, "pts"), (2001, "", 99, "pts"), (2002, "", 0, "ws")]
    arg_names = ("season", "position", "min_games", "sort_by")
    calls = [
        dict(zip(arg_names, args), tool="efficiency_leaders", row_limit=5)
        for args in leaderboards
    ]
    input_dir = write_tables(
        tmp_path, season_stats=stats, player_bios=bios, tool_calls=calls
    )
    with settings(
        spark, NO_AUTOMATIC_BROADCAST | {GROUP_ROWS.key: 1000}
    ), shuffled_rows(spark) as shuffle_counts:
        assert_matches_sql(
            QUERIES["efficiency_leaders"](spark, input_dir),
            REFERENCE_SQL["efficiency_leaders"],
            input_dir,
        )
    assert sum(shuffle_counts) < len(stats)


def test_prefilter_above_broadcast_limit_has_no_false_negatives_and_few_false_positives(
    spark,
):
    df = spark.range(20_000).selectExpr("id", "md5(string(id)) AS name")
    with settings(spark, {BROADCAST_BYTES.key: 8_000}):
        filtered_rows = tuples(
            prefilter_by_keys(df, df.filter("id < 1000").select("name")), "id"
        )
    assert (
        filtered_rows[:1000] == [(i,) for i in range(1000)]
        and len(filtered_rows) < 1200
    )
