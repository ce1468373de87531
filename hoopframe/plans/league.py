"""Aggregate queries by league, position, team and birthplace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopframe.operators import correlations, league, teams
from hoopframe.sources.tables import read_table, read_tables


def league_season_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the league average and non-null count for each metric and season."""
    return league.compute_season_averages(read_table(spark, data_dir, "season_stats"))


def season_position_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's percentile ranks within their season and position."""
    return league.compute_position_percentiles(
        *read_tables(spark, data_dir, "season_stats", "player_bios")
    )


def approx_position_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles representing a poor, typical and elite season at each position."""
    return league.estimate_position_quantiles(
        *read_tables(spark, data_dir, "season_stats", "player_bios")
    )


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct player counts by decade and position, with subtotals."""
    return league.estimate_distinct_players(
        *read_tables(spark, data_dir, "season_stats", "player_bios")
    )


def metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each pair of metrics."""
    return correlations.metric_correlations(read_table(spark, data_dir, "season_stats"))


def birthplace_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise player counts and career scoring by birth state."""
    return league.summarise_birthplaces(
        *read_tables(spark, data_dir, "player_origins", "player_bios", "season_stats")
    )


def team_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's season totals, top scorer and rank by win shares."""
    return teams.summarise_team_seasons(read_table(spark, data_dir, "season_stats"))


def player_team_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's share of their team's season totals, and the team's rank by win shares."""
    return teams.compute_team_context(read_table(spark, data_dir, "season_stats"))


def team_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best five-player lineup by win shares for each team and season."""
    return teams.select_best_lineups(
        *read_tables(spark, data_dir, "season_stats", "player_bios")
    )
