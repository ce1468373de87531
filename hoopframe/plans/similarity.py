"""Player similarity queries and the groups, shortlists and reports derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopframe.jobs import derived
from hoopframe.models.defense import backtest_similarity, impute_defense
from hoopframe.operators import similarity
from hoopframe.operators.requests import get_logged_calls
from hoopframe.sources.tables import read_tables
from hoopframe.sources.workspace import make_temp_path


def career_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each player's feature vector (seven career means) and neighbour eligibility flag."""
    stats, bios = read_tables(spark, data_dir, "season_stats", "player_bios")
    return derived.write_career_vectors(
        stats, bios, output or make_temp_path(spark, "vectors")
    ).drop("has_bio")


def similar_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each player's five nearest neighbours at their position."""
    return similarity.similar_players(
        *read_tables(spark, data_dir, "season_stats", "player_bios")
    )


def similar_players_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each logged ``similar_players`` call, applying its row limit."""
    calls, stats, bios = read_tables(
        spark, data_dir, "tool_calls", "season_stats", "player_bios"
    )
    return similarity.answer_similar_players(
        get_logged_calls(calls, "similar_players", "player", "row_limit"), stats, bios
    )


def approx_similar_players(
    spark: SparkSession, data_dir: str, probes: int = similarity.DEFAULT_NUM_PROBES
) -> DataFrame:
    """Find each player's five approximate nearest neighbours in one pass, probing a few cells per player."""
    stats, bios = read_tables(spark, data_dir, "season_stats", "player_bios")
    return similarity.approximate_similar_players(stats, bios, probes=probes)


def similar_players_all_eras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each player's five nearest neighbours, imputing missing defensive stats to include early-era players."""
    stats, bios = read_tables(spark, data_dir, "season_stats", "player_bios")
    return similarity.similar_players(impute_defense(stats), bios)


def all_eras_similarity_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how early-era players' neighbours change when their known steals and blocks are masked and imputed."""
    return backtest_similarity(
        *read_tables(spark, data_dir, "season_stats", "player_bios")
    )


def similar_player_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find substitute groups as connected components of the mutual nearest-neighbour graph."""
    return similarity.find_substitute_groups(
        *read_tables(spark, data_dir, "season_stats", "player_bios")
    )


def similar_player_shortlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all players within three hops of each requested player in the nearest-neighbour graph."""
    calls, stats, bios = read_tables(
        spark, data_dir, "tool_calls", "season_stats", "player_bios"
    )
    return similarity.build_shortlists(
        get_logged_calls(calls, "similar_players", "player"), stats, bios
    )


def scouting_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one JSON document per player with career stats, season progression and nearest neighbours."""
    stats, bios = read_tables(spark, data_dir, "season_stats", "player_bios")
    return derived.write_scouting_reports(
        stats, bios, output or make_temp_path(spark, "scouting")
    )
