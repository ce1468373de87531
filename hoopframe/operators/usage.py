"""Usage metrics from the assistant's tool call log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hoopframe.functions.times import utc_day
from hoopframe.operators.joins import join_skewed
from hoopframe.operators.ranking import top_n_overall
from hoopframe.operators.requests import mentions

NO_TOOL_LABEL = "(none)"
MOST_ASKED_LIMIT = 20


def summarise_daily_tool_usage(
    calls: DataFrame, stats: DataFrame, bios: DataFrame
) -> DataFrame:
    """Count calls, conversations and player names per UTC day and tool.

    Also report the count and rate of calls that name a player missing from both ``stats`` and ``bios``.
    """
    day = utc_day("unix_seconds(called_at)").alias("day")
    tool = expr(f"coalesce(tool, '{NO_TOOL_LABEL}') AS tool")
    distinct_calls = calls.select(
        "call_id", "conv_id", day, tool, "player", "player2"
    ).distinct()
    known_players = stats.select("player").union(bios.select("player")).distinct()
    for column in ("player", "player2"):
        distinct_calls = join_skewed(
            distinct_calls,
            known_players.selectExpr(f"player AS {column}", f"true AS {column}_known"),
            column,
            "left",
        )
    has_unknown_player = "(player IS NOT NULL AND player_known IS NULL) OR (player2 IS NOT NULL AND player2_known IS NULL)"
    # Each call explodes into two rows, one per player column; count only side 0 to avoid double-counting calls.
    exploded = distinct_calls.selectExpr(
        "*",
        f"{has_unknown_player} AS unknown",
        "posexplode(array(player, player2)) AS (side, name)",
    )
    usage = exploded.groupBy("day", "tool").agg(
        expr("count_if(side = 0) AS calls"),
        expr("count(DISTINCT conv_id) AS conversations"),
        expr("count(DISTINCT name) AS names_asked"),
        expr("count_if(side = 0 AND unknown) AS unknown_calls"),
    )
    return usage.selectExpr("*", "unknown_calls / calls AS unknown_rate")


def get_most_asked_players(
    calls: DataFrame, limit: int = MOST_ASKED_LIMIT
) -> DataFrame:
    """Return the top ``limit`` player names by mention count.

    The counts are exact. Deduplicating calls already shuffles the log, and after that a partially aggregated
    count per name and a top-k cost about as little as a sketch would.
    """
    counts = mentions(calls).groupBy("player").agg(expr("count(*) AS mentions"))
    return top_n_overall(counts, ["mentions DESC", "player"], limit).select(
        "rank", "player", "mentions"
    )
