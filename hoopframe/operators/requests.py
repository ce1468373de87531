"""Select the players to analyse, either by name or from the requests in the assistant's call log."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from hoopframe.functions.text import format_template
from hoopframe.operators.joins import join_skewed

# One name, several names, a DataFrame with a ``player`` column, or None for all players.
PlayerSelection = str | Iterable[str] | DataFrame | None

# Error message templates for names that cannot be found.
NO_PROFILE_MESSAGE = "No profile found for {player}."
NO_STATS_MESSAGE = "No stats found for {player}."
NO_SEASON_STATS_MESSAGE = "No season stats found for {player}."
NO_POSITION_MESSAGE = "No position data found for {player}."
NO_PAIR_STATS_MESSAGE = "Could not find stats for both {player1} and {player2}."


def select_players(df: DataFrame, players: PlayerSelection = None) -> DataFrame:
    """Filter to the selected players by exact name. Rows with a null ``player`` are always dropped."""
    if players is None:
        return df.filter("player IS NOT NULL")
    if isinstance(players, DataFrame):
        return join_skewed(
            df, players.select("player").distinct(), "player", "left_semi"
        ).selectExpr(*df.columns)
    return df.filter(
        col("player").isin([players] if isinstance(players, str) else list(players))
    )


def get_logged_calls(calls: DataFrame, tool: str, *argument_exprs: str) -> DataFrame:
    """Return the deduplicated ``call_id`` and arguments of each call to ``tool``."""
    return (
        calls.filter(col("tool") == tool)
        .selectExpr("call_id", *argument_exprs)
        .distinct()
    )


def get_logged_comparisons(calls: DataFrame) -> DataFrame:
    """Return the ``call_id``, ``player1`` and ``player2`` of each logged comparison."""
    return get_logged_calls(calls, "compare_players", "player AS player1", "player2")


def mentions(calls: DataFrame) -> DataFrame:
    """Return one (``call_id``, ``player``) row for each name passed as a call's first or second player."""
    call_players = calls.select("call_id", "player", "player2").distinct()
    return select_players(
        call_players.selectExpr("call_id", "explode(array(player, player2)) AS player")
    )


def join_answers(
    requests: DataFrame, answers: DataFrame, error_template: str
) -> DataFrame:
    """Left join requests to answers on ``player``. An unmatched request yields one row with an ``error``."""
    joined = join_skewed(
        requests, answers.selectExpr("*", "true AS _found"), "player", "left"
    )
    answer_cols = [column for column in answers.columns if column != "player"]
    with_errors = joined.withColumn(
        "error", when(isnull("_found"), format_template(error_template))
    )
    return with_errors.selectExpr(*requests.columns, *answer_cols, "error")
