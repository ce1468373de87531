"""Tests for Analyst, using six fictional players and hand-computed expected results."""

from __future__ import annotations

import json

import pytest
from pyspark.sql.functions import struct, to_json

from hoopframe import Analyst
from hoopframe.jobs.loading import publish_tables
from hoopframe.operators.careers import career_stats, season_progression
from hoopframe.sources.catalog import Namespace
from hoopframe.sources.tables import JSON_OPTIONS
from tests.support import collect_records, table, tuples

GUARD = {
    "pts": 20.0,
    "trb": 4.0,
    "ast": 8.0,
    "stl": 2.0,
    "blk": 1.0,
    "ts_pct": 0.625,
    "per": 20.0,
    "ws": 8.0,
}
WING = {
    "pts": 10.0,
    "trb": 8.0,
    "ast": 2.0,
    "stl": 1.0,
    "blk": 1.0,
    "ts_pct": 0.5,
    "per": 10.0,
    "ws": 2.0,
}
CENTER = {"pts": 12.0, "trb": 12.0, "ast": 1.0, "ts_pct": 0.5, "per": 15.0, "ws": 4.0}
SEASONS = [
    *(
        ("Ann", season, "X", GUARD | {"pts": pts})
        for season, pts in ((2001, 18.0), (2002, 20.0), (2003, 22.0))
    ),
    *(
        ("Bo", season, team, WING)
        for season, team in ((2001, "X"), (2002, "X"), (2002, "Y"), (2003, "Y"))
    ),
    *(("Cy", season, "Y", GUARD) for season in (2001, 2002)),
    *(("Di", season, "Y", CENTER) for season in (2001, 2002, 2003)),
    ("Flo", 2003, "X", WING),
]
POSITIONS = [
    ("Ann", "G"),
    ("Bo", "G-F"),
    ("Cy", "G"),
    ("Di", "C"),
    ("Ed O'Hara", "F"),
    ("Bo", "G"),
]


@pytest.fixture(scope="module")
def analyst(spark):
    stats = [
        {"player": name, "season": season, "team": team, "games": 80, **row}
        for name, season, team, row in SEASONS
    ]
    bios = [
        {"player": name, "position": position, "year_start": 2001, "weight": 200}
        for name, position in POSITIONS
    ]
    return Analyst(
        table(spark, "season_stats", stats), table(spark, "player_bios", bios)
    )


def test_profiles(analyst):
    assert tuples(analyst.profile("Ed O'Hara", "Flo"), "found", "answer") == [
        (False, "No profile found for Flo."),
        (
            True,
            "Ed O'Hara played from 2001 to None, stood None, weighed 200 lbs, and went to None.",
        ),
    ]


def test_career_counts_distinct_seasons_and_averages_stats(analyst):
    assert tuples(
        analyst.career("Bo", "Ed O'Hara"),
        "player",
        "seasons",
        "ppg",
        "win_shares",
        "fg_pct",
        "error",
    ) == [
        ("Bo", 3, 10.0, 2.0, None, None),
        ("Ed O'Hara", None, None, None, None, "No stats found for Ed O'Hara."),
    ]


def test_progression_keeps_multiple_teams_per_season(analyst):
    rows = [
        (row["step"], row["season"], row["team"], row["error"])
        for row in collect_records(analyst.progression("Bo", "Zed"))
    ]
    assert rows == [
        (1, 2001, "X", None),
        (2, 2002, "X", None),
        (3, 2002, "Y", None),
        (4, 2003, "Y", None),
        (0, None, None, "No season stats found for Zed."),
    ]


def test_similar_players(analyst):
    similar_df = analyst.similar("Ann", "Bo", "Di", "Flo", "Zed")
    assert tuples(
        similar_df, "target", "rank", "player", "similarity_score", "error"
    ) == [
        ("Ann", 1, "Bo", 558.12, None),
        ("Flo", 1, "Bo", 0.0, None),
        ("Flo", 2, "Ann", 558.12, None),
        ("Zed", 0, None, None, "No stats found for Zed."),
    ]


@pytest.mark.parametrize(("limit", "expected"), [(0, []), (1, [("Bo",)])])
def test_similar_players_respects_limit(analyst, limit, expected):
    assert tuples(analyst.similar("Flo", limit=limit), "player") == expected


def test_strengths_count_player_once_per_matching_position(analyst):
    answers = {
        row["player"]: row
        for row in collect_records(analyst.strengths("Ann", "Flo", "Ed O'Hara"))
    }
    assert answers["Ann"]["strengths"] == [
        "scoring",
        "playmaking",
        "defense",
        "overall impact",
    ]
    assert answers["Ann"]["weaknesses"] == ["rebounding"]
    assert answers["Ann"]["stats_vs_position"]["ppg"] == {
        "player": 20.0,
        "position_avg": 13.8,
        "pct_difference": 44.4,
    }
    assert answers["Flo"]["error"] == "No position data found for Flo."
    assert answers["Ed O'Hara"]["error"] == "No stats found for Ed O'Hara."


def test_comparison_scales_after_subtracting(analyst):
    (answer,) = collect_records(analyst.compare("Ann", "Flo"))
    assert answer["players"]["player2"] == {"name": "Flo", "position": "Unknown"}
    differences = {
        name: stat["difference"] for name, stat in answer["career_stats"].items()
    }
    assert (
        differences["ppg"],
        differences["ts_pct"],
        differences["seasons_played"],
    ) == (10.0, 12.5, 2)


def test_comparison_uses_last_bio_and_preserves_nulls_in_json(analyst):
    answer = json.loads(
        analyst.compare("Bo", "Di")
        .select(to_json(struct("*"), JSON_OPTIONS))
        .first()[0]
    )
    assert answer["players"]["player1"]["position"] == "G"
    assert answer["career_stats"]["spg"] == {
        "player1": 1.0,
        "player2": None,
        "difference": None,
    }


def test_comparison_with_unknown_player(analyst):
    answer = tuples(
        analyst.compare("Ann", "Zed"),
        "players.player1.*",
        "career_stats.ppg.player1",
        "error",
    )
    assert answer == [("Ann", None, None, "Could not find stats for both Ann and Zed.")]


def test_search_templates(analyst):
    assert analyst.template("season_search", fragment="B_").count() == 8
    matches_df = analyst.template("career_search", fragment="o")
    assert tuples(matches_df, "player", "position", "avg_points") == [
        ("Bo", "G", 10.0),
        ("Bo", "G-F", 10.0),
    ]
    assert analyst.template("career_search", fragment="' OR 1=1 --").isEmpty()


def test_leaders_break_ties_by_name(analyst):
    args = {"position": "G", "season": 2002, "sort_by": "PTS", "row_limit": 3}
    assert tuples(analyst.template("position_leaders", **args), "rank", "player") == [
        (1, "Ann"),
        (2, "Cy"),
        (3, "Bo"),
    ]
    assert (
        analyst.template("efficiency_leaders", min_games=80, **args).first()[
            "ws_div_48"
        ]
        == 8 / 48
    )
    assert analyst.template("efficiency_leaders", min_games=81, **args).isEmpty()


@pytest.mark.parametrize(
    ("name", "arguments", "message"),
    [
        ("team_summary", {}, "Unknown template"),
        ("career_search", {"fragment": None}, "takes fragment"),
        (
            "position_leaders",
            {"position": "", "season": 2002, "sort_by": "pts; --", "row_limit": 3},
            "Cannot sort",
        ),
        (
            "position_leaders",
            {"position": "", "season": 2002, "sort_by": "pts", "row_limit": -1},
            "negative",
        ),
    ],
)
def test_rejects_invalid_template_calls(analyst, name, arguments, message):
    with pytest.raises(ValueError, match=message):
        analyst.template(name, **arguments)


def test_from_raw_tables_accepts_source_column_names(spark):
    stats = spark.createDataFrame(
        [("Ann", "2001.0", 20, 0.5), ("Ann", "n/a", 10, float("nan"))],
        "Player string, Year string, PTS int, `FG%` double",
    )
    bios = spark.createDataFrame(
        [("Ann", "First"), ("Ann", "Second")], "name string, college string"
    )
    raw_analyst = Analyst.from_raw_tables(stats, bios)
    assert tuples(raw_analyst.career("Ann"), "seasons", "ppg", "fg_pct", "rpg") == [
        (1, 15.0, 50.0, None)
    ]
    assert raw_analyst.profile("Ann").first()["answer"].endswith("went to First.")


def test_from_namespace_reads_published_tables(spark, analyst):
    for _ in range(2):
        publish_tables(
            {"season_stats": analyst.stats, "player_bios": analyst.bios},
            Namespace(spark, "little_league"),
        )
    catalog_analyst = Analyst.from_namespace(spark, "little_league")
    assert tuples(catalog_analyst.stats) == tuples(analyst.stats)
    assert tuples(catalog_analyst.career("Bo")) == tuples(analyst.career("Bo"))
