"""Queries for profiles, career stats, strengths and comparisons, per player and per logged call."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopframe.jobs.analyses import answer_calls
from hoopframe.jobs.loading import publish_tables
from hoopframe.operators import careers, comparison, strengths
from hoopframe.operators.bios import answer_profile_requests, build_player_profiles
from hoopframe.operators.requests import get_logged_calls, get_logged_comparisons
from hoopframe.sources.catalog import Namespace
from hoopframe.sources.tables import (
    CATALOG_PREFIX,
    read_table,
    read_tables,
    write_table,
)
from hoopframe.sources.workspace import make_temp_path


def player_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each player's biography as a one-sentence profile."""
    return build_player_profiles(read_table(spark, data_dir, "player_bios"))


def player_profile_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each logged ``player_profile`` call."""
    calls, bios = read_tables(spark, data_dir, "tool_calls", "player_bios")
    return answer_profile_requests(
        get_logged_calls(calls, "player_profile", "player"), bios
    )


def career_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's season count and career averages."""
    return careers.career_stats(read_table(spark, data_dir, "season_stats"))


def career_stats_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each logged ``career_stats`` call."""
    calls, stats = read_tables(spark, data_dir, "tool_calls", "season_stats")
    return careers.answer_career_stats(
        get_logged_calls(calls, "career_stats", "player"), stats
    )


def season_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's stats rows, numbered in season order."""
    return careers.season_progression(read_table(spark, data_dir, "season_stats"))


def season_progression_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each logged ``season_progression`` call."""
    calls, stats = read_tables(spark, data_dir, "tool_calls", "season_stats")
    answers = careers.answer_season_progression(
        get_logged_calls(calls, "season_progression", "player"), stats
    )
    return answers.select("call_id", "step", *answers.drop("call_id", "step").columns)


def position_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average stats per position, used as baselines for evaluating players."""
    return strengths.position_baselines(
        *read_tables(spark, data_dir, "season_stats", "player_bios")
    )


def player_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's strengths and weaknesses relative to their position baseline."""
    return strengths.player_strengths(
        *read_tables(spark, data_dir, "season_stats", "player_bios")
    )


def player_strengths_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each logged ``player_strengths`` call."""
    calls, stats, bios = read_tables(
        spark, data_dir, "tool_calls", "season_stats", "player_bios"
    )
    answers = strengths.answer_strengths(
        get_logged_calls(calls, "player_strengths", "player"), stats, bios
    )
    return answers.select(
        "call_id", "player", "position", "strengths", "weaknesses", "error"
    )


def compare_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both players' career stats for each logged comparison."""
    calls, stats, bios = read_tables(
        spark, data_dir, "tool_calls", "season_stats", "player_bios"
    )
    return comparison.compare_players(get_logged_comparisons(calls), stats, bios)


def compare_common_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each requested player pair in every season that both played."""
    calls, stats = read_tables(spark, data_dir, "tool_calls", "season_stats")
    return comparison.compare_common_seasons(get_logged_comparisons(calls), stats)


def catalog_call_answers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Write results for logged calls to the six analyses, publishing the catalog inputs if no namespace is given."""
    output = output or make_temp_path(spark, "answers")
    table_names = ("season_stats", "player_bios")
    if namespace is None:
        namespace = "hoopframe_calls"
        publish_tables(
            dict(zip(table_names, read_tables(spark, data_dir, *table_names))),
            Namespace(spark, namespace, output),
        )
    stats, bios = read_tables(spark, CATALOG_PREFIX + namespace, *table_names)
    return write_table(
        answer_calls(read_table(spark, data_dir, "tool_calls"), stats, bios),
        output,
        "call_answers",
    )
