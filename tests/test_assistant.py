"""Tests for question parsing, question answering and live evaluation runs.

All players, questions and chat turns defined here are synthetic test data.
"""

from __future__ import annotations

import re
import time
from collections import Counter

import pytest

from hoopframe import Analyst
from hoopframe.assistant.live_runs import run_against_endpoint
from hoopframe.operators.evaluation import score_runs, summarise_runs
from hoopframe.sources.schemas import MEASURES
from tests.support import collect_records, table, tuples

PLAYERS = {
    "Ann Ash": ("G", 30.0),
    "Ann Ash Jr.": ("G", 10.0),
    "Bo Strong": ("G-F", 20.0),
    "Ed O'Hara": ("C", 5.0),
}
# Maps each question to (tool or field needing clarification, players, season, statistic, limit).
EXPECTED_PARSES = {
    "Who led 2015 in Win Shares?": ("position_leaders", [], 2015, "ws", 5),
    "Top Scorers of 2015?": ("position_leaders", [], 2015, "pts", 5),
    "Who had the best free throw percentage in 2015?": (
        "position_leaders",
        [],
        2015,
        "ft_pct",
        5,
    ),
    "Who were the top ten scorers in 2015?": ("position_leaders", [], 2015, "pts", 10),
    "top 1000 scorers in 2015": ("position_leaders", [], 2015, "pts", 1000),
    "Top 2000 by VORP in 1999": ("position_leaders", [], 1999, "vorp", 2000),
    "top 99999999999 passers of 1999": ("position_leaders", [], 1999, "ast", 2**31 - 1),
    "The two hundred twenty-five best three-point shooters of 1999": (
        "position_leaders",
        [],
        1999,
        "fg3_pct",
        225,
    ),
    "Best guards of 1999": ("position_leaders", [], 1999, "pts", 5),
    "Who had the most turnovers in 2015?": ("statistic", [], None, None, None),
    "Best guards by wingspan in 2015": ("statistic", [], None, None, None),
    "Who leads in assists?": ("season", [], None, None, None),
    "Career Stats for Ann Ash": ("career_stats", ["Ann Ash"], None, None, None),
    "Which 12 players resemble Bo Strong most?": (
        "similar_players",
        ["Bo Strong"],
        None,
        None,
        12,
    ),
    "Weaknesses of Ann Ash and Zed Zane": (
        "player_strengths",
        ["Ann Ash", "Zed Zane"],
        None,
        None,
        None,
    ),
}


@pytest.fixture(scope="module")
def analyst(spark):
    stats = [
        {
            "player": name,
            "season": season,
            "games": 80,
            **dict.fromkeys(MEASURES, stat_value),
        }
        for name, (_, stat_value) in PLAYERS.items()
        for season in (2001, 2002, 2003)
    ]
    years = {"year_start": 2001, "year_end": 2003}
    bios = [
        {"player": name, "position": position, **years}
        for name, (position, _) in PLAYERS.items()
    ]
    return Analyst(
        table(spark, "season_stats", stats), table(spark, "player_bios", bios)
    )


def test_live_run_retry_replaces_previous_scores(spark, tmp_path):
    cases = table(
        spark,
        "test_cases",
        [{"suite_id": 1, "name": "a", "query": "Who?", "success_criteria": ["ann"]}],
    )
    initial_df, retry_df = (
        run_against_endpoint(
            cases, lambda text=text: lambda *_: text, 7, str(tmp_path), concurrency=1
        )
        for text in ("Bo", "Ann")
    )
    assert tuples(
        summarise_runs(score_runs(cases, retry_df.union(initial_df))),
        "overall_success_rate",
    ) == [(1.0,)]


def test_run_against_endpoint_records_failures_and_timeouts(spark, tmp_path):
    def create_client():
        def send_request(question, timeout):
            time.sleep(timeout + 0.1 if question == "slow" else 0.02)
            return {"slow": "too late", "fine": "an answer"}[question]

        return send_request

    questions = ["slow", "broken", None, *["fine"] * 12]
    cases = table(
        spark,
        "test_cases",
        [{"suite_id": 1, "name": text, "query": text} for text in questions],
    )
    responses = collect_records(
        run_against_endpoint(
            cases, create_client, 7, str(tmp_path), concurrency=2, timeout=1
        )
    )
    assert Counter(
        (row["name"], row["response"], row["error"]) for row in responses
    ) == {
        ("slow", None, "timed out"): 1,
        ("broken", None, "KeyError('broken')"): 1,
        (None, None, "no question"): 1,
        ("fine", "an answer", None): 12,
    }
    assert len({row["response_id"] for row in responses}) == len(questions)
    responses = [row for row in responses if row["name"]]
    assert all(
        (row["end_time"] - row["start_time"] >= 1) == (row["name"] == "slow")
        for row in responses
    )
    for row in responses:
        assert (
            sum(
                other["start_time"] <= row["start_time"] < other["end_time"]
                for other in responses
            )
            <= 2
        )
