"""Queries for name searches, leaderboards and tool usage metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hoopframe.jobs import templates
from hoopframe.operators import leaders, search, spelling, usage
from hoopframe.operators.requests import get_logged_calls
from hoopframe.sources.tables import read_table, read_tables
from hoopframe.sources.workspace import make_temp_path


def _read_template_inputs(
    spark: SparkSession, data_dir: str, name: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    calls, stats, bios = read_tables(
        spark, data_dir, "tool_calls", "season_stats", "player_bios"
    )
    return (
        get_logged_calls(calls, name, *templates.TEMPLATES[name].arguments),
        stats,
        bios,
    )


def career_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return biographies and career averages matching each searched name fragment."""
    return search.career_search(
        *_read_template_inputs(spark, data_dir, "career_search")
    )


def season_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw stats rows matching each searched name fragment, ordered by season."""
    return search.season_search(
        *_read_template_inputs(spark, data_dir, "season_search")
    )


def position_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leaders for the season and position requested in each logged call."""
    return leaders.answer_position_leaders(
        *_read_template_inputs(spark, data_dir, "position_leaders")
    )


def efficiency_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the advanced stats leaderboard for each logged call, applying its minimum games filter."""
    return leaders.answer_efficiency_leaders(
        *_read_template_inputs(spark, data_dir, "efficiency_leaders")
    )


def named_query(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate and run logged calls to the four query templates, write the results and return row counts."""
    calls, stats, bios = read_tables(
        spark, data_dir, "tool_calls", "season_stats", "player_bios"
    )
    template_calls = calls.filter(col("tool").isin(*templates.TEMPLATES))
    return templates.run_logged_calls(
        template_calls, stats, bios, output or make_temp_path(spark, "templates")
    )


def top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five scorers per season."""
    return leaders.season_leaders(
        *read_tables(spark, data_dir, "season_stats", "player_bios")
    )


def season_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten players per season, basic position and main metric."""
    return leaders.season_leaderboards(
        *read_tables(spark, data_dir, "season_stats", "player_bios")
    )


def name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest spelling corrections for requested names with no matching stats."""
    return spelling.suggest_names(
        *read_tables(spark, data_dir, "tool_calls", "season_stats")
    )


def tool_usage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise daily usage per tool, including the rate of calls for unknown players."""
    return usage.summarise_daily_tool_usage(
        *read_tables(spark, data_dir, "tool_calls", "season_stats", "player_bios")
    )


def approx_most_asked_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most frequently requested players."""
    return usage.get_most_asked_players(read_table(spark, data_dir, "tool_calls"))
