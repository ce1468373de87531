"""Data quality checks to run on the source tables before an analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopframe.jobs.loading import write_validated_stats
from hoopframe.operators import quality
from hoopframe.sources.schemas import PLAYER_TABLES
from hoopframe.sources.tables import read_table, read_tables
from hoopframe.sources.workspace import make_temp_path


def data_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report source table coverage and missing stats for each player name."""
    return quality.summarise_data_availability(
        *read_tables(spark, data_dir, *PLAYER_TABLES)
    )


def stat_row_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine incomplete, out-of-range and duplicate rows, and return their validation errors."""
    stats = read_table(spark, data_dir, "season_stats")
    rejected = write_validated_stats(
        stats, output or make_temp_path(spark, "validation")
    ).rejected
    return rejected.selectExpr("stat_id", "explode(problems) AS problem")


def combined_row_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each traded player's combined row against the sum of their team rows."""
    return quality.reconcile_combined_rows(read_table(spark, data_dir, "season_stats"))


def namesake_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stats for players who share a name, disambiguated by career year range."""
    return quality.disambiguate_namesake_careers(
        *read_tables(spark, data_dir, "player_bios", "season_stats")
    )
