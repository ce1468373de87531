"""Data quality checks on the source tables: completeness, validity, and names shared by multiple players."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hoopframe.functions.distance import FEATURES
from hoopframe.operators.careers import build_pooled_mean_aggs, build_sum_count_aggs
from hoopframe.operators.joins import join_skewed
from hoopframe.operators.ranking import dispatch_by_group_size
from hoopframe.operators.requests import select_players
from hoopframe.sources.schemas import COMBINED_TEAM, COUNTS, SHOOTING, STAT_FIELDS

# Row-level rules, each mapped to the SQL condition that flags a violation. Null numeric values are valid.
ROW_RULES = {
    "missing_key": "player IS NULL OR season IS NULL OR team IS NULL",
    "bad_games": "games < 1",
    "negative_count": " OR ".join(f"{name} < 0" for name in COUNTS),
    "bad_fraction": " OR ".join(f"{name} NOT BETWEEN 0 AND 1" for name in SHOOTING),
}
NAMESAKE_MEASURES = ("pts", "trb", "ast")


def _matching_labels_sql(conditions: Mapping[str, str]) -> str:
    cases = ", ".join(
        f"if({condition}, '{label}', NULL)" for label, condition in conditions.items()
    )
    return f"array_compact(array({cases}))"


def summarise_data_availability(
    stats: DataFrame, bios: DataFrame, origins: DataFrame
) -> DataFrame:
    """Return the row count per source, season range and missing features for every name in any source."""
    stats_summary = (
        select_players(stats)
        .groupBy("player")
        .agg(
            expr("count(*) AS stat_rows"),
            expr("min(season) AS first_season"),
            expr("max(season) AS last_season"),
            *(expr(f"max({name}) AS {name}") for name in FEATURES),
        )
    )
    bios_summary = (
        select_players(bios)
        .groupBy("player")
        .agg(
            expr("count(*) AS bio_rows"), expr("count(DISTINCT position) AS positions")
        )
    )
    origins_summary = (
        select_players(origins).groupBy("player").agg(expr("count(*) AS origin_rows"))
    )
    count_cols = ["stat_rows", "bio_rows", "origin_rows"]
    summaries = stats_summary.unionByName(
        bios_summary, allowMissingColumns=True
    ).unionByName(origins_summary, allowMissingColumns=True)
    return summaries.groupBy("player").agg(
        *(expr(f"coalesce(max({column}), 0) AS {column}") for column in count_cols),
        expr("max(first_season) AS first_season"),
        expr("max(last_season) AS last_season"),
        expr("coalesce(max(positions), 0) AS positions"),
        expr(
            _matching_labels_sql({name: f"count({name}) = 0" for name in FEATURES})
        ).alias("missing_features"),
    )


def with_rule_violations(stats: DataFrame) -> DataFrame:
    """Add a ``problems`` column listing the rules each row violates, plus ``repeat`` if it duplicates an earlier row."""
    content_cols_sql = ", ".join(STAT_FIELDS)

    def with_first_id_by_window(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "*",
            f"min(stat_id) OVER (PARTITION BY hash, {content_cols_sql}) AS original",
        )

    def with_first_id_by_join(df: DataFrame) -> DataFrame:
        keyed = df.selectExpr("*", f"struct({content_cols_sql}) AS content")
        first_ids = keyed.groupBy("content").agg(expr("min(stat_id) AS original"))
        return join_skewed(keyed, first_ids, "content").drop("content")

    with_first_id = dispatch_by_group_size(
        stats.selectExpr("*", f"xxhash64({content_cols_sql}) AS hash"),
        ["hash"],
        with_first_id_by_window,
        with_first_id_by_join,
    )
    return with_first_id.selectExpr(
        *stats.columns,
        f"{_matching_labels_sql({**ROW_RULES, 'repeat': 'stat_id > original'})} AS problems",
    )


def reconcile_combined_rows(stats: DataFrame) -> DataFrame:
    """Check whether each traded player's combined season row equals the sum of the latest per-team rows."""
    keys = ["player", "season", "team"]
    latest = (
        stats.dropna(subset=keys)
        .groupBy(*keys)
        .agg(
            expr("max_by(games, stat_id) AS games"), expr("max_by(pts, stat_id) AS pts")
        )
    )
    season_totals = (
        latest.selectExpr("*", f"team = '{COMBINED_TEAM}' AS combined")
        .groupBy("player", "season")
        .agg(
            expr("count_if(NOT combined) AS teams"),
            expr("sum(games) FILTER (WHERE NOT combined) AS team_games"),
            expr("sum(pts) FILTER (WHERE NOT combined) AS team_pts"),
            expr("max(games) FILTER (WHERE combined) AS total_games"),
            expr("max(pts) FILTER (WHERE combined) AS total_pts"),
            expr("max(combined) AS has_total"),
        )
    )
    status_sql = """CASE WHEN NOT has_total THEN 'no_total'
                     WHEN teams = 0 THEN 'no_teams'
                     WHEN team_games IS NULL OR team_pts IS NULL OR total_games IS NULL OR total_pts IS NULL
                          THEN 'unknown'
                     WHEN team_games = total_games AND team_pts = total_pts THEN 'ok'
                     ELSE 'mismatch' END AS status"""
    return (
        season_totals.filter("has_total OR teams > 1")
        .selectExpr("*", status_sql)
        .drop("has_total")
    )


def disambiguate_namesake_careers(bios: DataFrame, stats: DataFrame) -> DataFrame:
    """For each biography with a shared name, aggregate the statistics within its own career years.

    Both sides of the join are pre-aggregated, to one row per season and one per distinct year range, so
    the work per name is bounded by the number of years rather than the number of rows.
    """
    bio_spans = select_players(bios).selectExpr(
        "bio_id", "player", "struct(year_start, year_end) AS span"
    )
    spans = bio_spans.groupBy("player", "span").agg(expr("count(*) AS holders"))
    spans = spans.selectExpr(
        "*", "sum(holders) OVER (PARTITION BY player) AS namesakes"
    ).filter("namesakes > 1")
    season_totals = stats.groupBy("player", "season").agg(
        *build_sum_count_aggs(NAMESAKE_MEASURES)
    )
    in_span = expr("player = name AND season BETWEEN span.year_start AND span.year_end")
    span_seasons = spans.join(
        season_totals.withColumnRenamed("player", "name"), in_span, "left"
    )
    span_seasons = span_seasons.selectExpr(
        "*", "sum(holders) OVER (PARTITION BY player, season) > 1 AS contested"
    )
    careers = span_seasons.groupBy("player", "span").agg(
        expr("coalesce(sum(stat_rows), 0) AS stat_rows"),
        expr("count(season) AS seasons"),
        expr("coalesce(sum(stat_rows) FILTER (WHERE contested), 0) AS shared_rows"),
        *build_pooled_mean_aggs(NAMESAKE_MEASURES),
    )
    return join_skewed(bio_spans, careers, ["player", "span"]).select(
        "bio_id", "player", *careers.columns[2:]
    )
