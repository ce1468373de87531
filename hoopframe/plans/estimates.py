"""Model-based estimates from player statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopframe.jobs.derived import write_archetypes
from hoopframe.models import defense, outlook, positions, ratings
from hoopframe.sources.tables import read_table, read_tables
from hoopframe.sources.workspace import make_temp_path


def era_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's efficiency rating, adjusted for season effects."""
    return ratings.compute_era_adjusted_ratings(
        read_table(spark, data_dir, "season_stats")
    )


def player_archetypes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster established players into eight statistical archetypes and write the centroids."""
    return write_archetypes(
        read_table(spark, data_dir, "season_stats"),
        output or make_temp_path(spark, "archetypes"),
    )


def position_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each player as a guard, forward or center using only their statistics."""
    return positions.classify_positions(
        *read_tables(spark, data_dir, "season_stats", "player_bios")
    )


def next_season_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a prediction interval for each player's efficiency in the next season."""
    return outlook.predict_next_season(read_table(spark, data_dir, "season_stats"))


def estimate_missing_defense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate steals and blocks for every row, so that players from early seasons can be compared on defense."""
    return defense.estimate_defense(read_table(spark, data_dir, "season_stats"))
