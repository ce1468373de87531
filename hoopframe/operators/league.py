"""League-wide aggregates: averages, percentiles and player counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, struct

from hoopframe.functions.distance import FEATURES
from hoopframe.functions.numbers import quantile_fields, approx_quantiles
from hoopframe.operators.bios import with_known_position, with_position
from hoopframe.operators.careers import compute_career_means
from hoopframe.operators.joins import broadcast_if_small, join_skewed
from hoopframe.operators.ranking import (
    dispatch_by_group_size,
    compute_cumulative_counts,
)
from hoopframe.operators.seasons import season_rows
from hoopframe.sources.schemas import COMBINED_TEAM, METRICS
from hoopframe.sources.workspace import materialize

PEER_GROUP_KEYS = ("season", "position")
PERCENTILE_MEASURES = ("pts", "trb", "ast", "per")
QUALITY_PERCENTILES = (10, 50, 90, 99)
SUBTOTAL_LABEL = "(all)"
# 2**14 registers give a relative standard error of about 0.8%.
DISTINCT_SKETCH_BITS = 14


def compute_season_averages(stats: DataFrame) -> DataFrame:
    """Compute the count, mean, standard deviation and range per season and metric, excluding combined-team rows."""
    team_stats = stats.filter(
        f"season IS NOT NULL AND team IS DISTINCT FROM '{COMBINED_TEAM}'"
    )
    return (
        team_stats.unpivot("season", list(METRICS), "metric", "value")
        .groupBy("season", "metric")
        .agg(
            expr("count(*) AS stat_rows"),
            expr("count(value) AS filled"),
            expr("avg(value) AS mean"),
            expr("stddev_pop(value) AS stddev"),
            expr("min(value) AS lowest"),
            expr("max(value) AS highest"),
        )
    )


def compute_position_percentiles(stats: DataFrame, bios: DataFrame) -> DataFrame:
    """Compute each player's percentiles by season and position: the percentage of peers at or below their value."""
    placed = materialize(
        with_known_position(season_rows(stats, *PERCENTILE_MEASURES), bios)
    )
    return dispatch_by_group_size(
        placed,
        PEER_GROUP_KEYS,
        small=_percentiles_by_window,
        large=_percentiles_by_counts,
    )


def _percentiles_by_window(placed: DataFrame) -> DataFrame:
    partition_clause = f"PARTITION BY {', '.join(PEER_GROUP_KEYS)}"
    percentiles = [
        f"""if({name} IS NULL, NULL, 100 * count({name}) OVER ({partition_clause} ORDER BY {name})
                                     / count({name}) OVER ({partition_clause})) AS {name}_percentile"""
        for name in PERCENTILE_MEASURES
    ]
    return placed.selectExpr(
        "player",
        *PEER_GROUP_KEYS,
        f"count(*) OVER ({partition_clause}) AS peers",
        *percentiles,
    )


def _percentiles_by_counts(placed: DataFrame) -> DataFrame:
    values = placed.unpivot(
        ["player", *PEER_GROUP_KEYS], list(PERCENTILE_MEASURES), "metric", "value"
    )
    group_keys = [*PEER_GROUP_KEYS, "metric"]
    ranked = join_skewed(
        values,
        compute_cumulative_counts(values, group_keys, "value"),
        [*group_keys, "value"],
        "left",
    )
    percentiles = [
        expr(
            f"max(100 * at_most / filled) FILTER (WHERE metric = '{name}') AS {name}_percentile"
        )
        for name in PERCENTILE_MEASURES
    ]
    group_sizes = placed.groupBy(*PEER_GROUP_KEYS).agg(expr("count(*) AS peers"))
    return join_skewed(
        ranked.groupBy("player", *PEER_GROUP_KEYS).agg(*percentiles),
        broadcast_if_small(group_sizes),
        PEER_GROUP_KEYS,
    )


def estimate_position_quantiles(stats: DataFrame, bios: DataFrame) -> DataFrame:
    """Estimate the ``QUALITY_PERCENTILES`` of each main statistic by position."""

    def build_summary(name: str) -> Column:
        return struct(
            count(name).alias("filled"),
            approx_quantiles(name, QUALITY_PERCENTILES).alias("estimates"),
        )

    summaries = [build_summary(name).alias(name) for name in FEATURES]
    by_position = with_known_position(stats, bios).groupBy("position").agg(*summaries)
    by_metric = by_position.unpivot(
        "position", list(FEATURES), "metric", "summary"
    ).filter("summary.filled > 0")
    estimates = quantile_fields("summary.estimates", QUALITY_PERCENTILES)
    return by_metric.select("position", "metric", "summary.filled", *estimates)


def estimate_distinct_players(stats: DataFrame, bios: DataFrame) -> DataFrame:
    """Estimate distinct player counts by decade and position. Subtotals merge the HyperLogLog sketches."""
    decade_expr = "string(floor(season / 10) * 10) AS decade"
    player_decades = with_position(
        stats.dropna(subset=["player", "season"]).selectExpr("player", decade_expr),
        bios,
    )
    sketches = player_decades.groupBy("decade", "position").agg(
        expr("count(*) AS stat_rows"),
        expr(f"hll_sketch_agg(xxhash64(player), {DISTINCT_SKETCH_BITS}) AS names"),
    )
    totals = sketches.cube("decade", "position").agg(
        expr("sum(stat_rows) AS stat_rows"),
        expr("hll_sketch_estimate(hll_union_agg(names)) AS players"),
    )
    return totals.fillna(SUBTOTAL_LABEL)


def summarise_birthplaces(
    origins: DataFrame, bios: DataFrame, stats: DataFrame
) -> DataFrame:
    """Return the player count, college count, mean points and top scorer for each birth state."""
    player_states = origins.select("birth_state", "player").dropna().distinct()
    scoring = compute_career_means(stats, ["pts"]).selectExpr("*", "true AS has_stats")
    by_state = (
        join_skewed(player_states, scoring, "player", "left")
        .groupBy("birth_state")
        .agg(
            expr("count(*) AS players"),
            expr("count(has_stats) AS with_stats"),
            expr("avg(pts) AS mean_pts"),
            expr(
                "min_by(player, struct(-pts, player)) FILTER (WHERE pts IS NOT NULL) AS top_scorer"
            ),
        )
    )
    player_colleges = join_skewed(
        player_states, bios.select("player", "college").dropna().distinct(), "player"
    )
    college_counts = player_colleges.groupBy("birth_state").agg(
        expr("count(DISTINCT college) AS colleges")
    )
    return by_state.join(college_counts, "birth_state", "left").selectExpr(
        "birth_state",
        "players",
        "with_stats",
        "coalesce(colleges, 0) AS colleges",
        "mean_pts",
        "top_scorer",
    )
