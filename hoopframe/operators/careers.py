"""Career averages and season-by-season statistics.

Means ignore nulls and weight every statistics row equally, including duplicate and combined rows. ``ppg``,
``rpg`` and similar columns are the stored values under their display names and are not divided by games; see
``seasons.career_totals`` for true per-game rates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopframe.functions.numbers import percent, rounded
from hoopframe.operators.ranking import number_rows
from hoopframe.operators.requests import (
    NO_SEASON_STATS_MESSAGE,
    NO_STATS_MESSAGE,
    PlayerSelection,
    join_answers,
    select_players,
)
from hoopframe.sources.schemas import COUNTS, SHOOTING

# Output column names, where they differ from the stored names.
DISPLAY_NAMES = {
    "pts": "ppg",
    "trb": "rpg",
    "ast": "apg",
    "stl": "spg",
    "blk": "bpg",
    "ws": "win_shares",
}
# Stored as fractions, reported as percentages.
FRACTION_MEASURES = (*SHOOTING, "ts_pct")

CAREER_MEASURES = ("pts", "trb", "ast", *SHOOTING, "ws")
SEASON_MEASURES = (*COUNTS, *SHOOTING, "per", "ws")
SEASON_ORDER = ("season NULLS LAST", "team NULLS LAST", "stat_id")


def get_display_name(measure: str) -> str:
    return DISPLAY_NAMES.get(measure, measure)


def displayed(measure: str, value: str | None = None, suffix: str = "") -> Column:
    """Scale, round and alias a measure, or another ``value`` in the same unit, for display."""
    formatter = percent if measure in FRACTION_MEASURES else rounded
    return formatter(value or measure).alias(get_display_name(measure) + suffix)


def build_sum_count_aggs(measures: Sequence[str]) -> list[Column]:
    """Build the ``stat_rows``, ``<measure>_sum`` and ``<measure>_count`` aggregates used for pooled means."""
    agg_exprs = [
        f"{agg_name}({measure}) AS {measure}_{agg_name}"
        for measure in measures
        for agg_name in ("sum", "count")
    ]
    return [F.expr(expr) for expr in ("count(*) AS stat_rows", *agg_exprs)]


def build_pooled_mean_aggs(measures: Sequence[str]) -> list[Column]:
    """Build aggregates that combine ``build_sum_count_aggs`` results into means over the underlying rows."""
    return [
        F.expr(f"try_divide(sum({name}_sum), sum({name}_count)) AS {name}")
        for name in measures
    ]


def compute_career_means(stats: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return one row per player name with the unrounded mean of each measure."""
    return (
        select_players(stats)
        .groupBy("player")
        .agg(*(F.expr(f"avg({name}) AS {name}") for name in measures))
    )


def summarise_careers(stats: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return the ``compute_career_means`` columns plus ``stat_rows`` and an exact count of distinct ``seasons``.

    Seasons are counted with bitmaps, one per 64-year bucket. Unlike a distinct count, this lets partial
    aggregation reduce a whole career to one or two rows before the shuffle.
    """
    season_count = F.expr("bit_count(bit_or(shiftleft(1L, season & 63))) AS seasons")
    by_bucket = (
        select_players(stats)
        .groupBy("player", F.expr("season >> 6"))
        .agg(season_count, *build_sum_count_aggs(measures))
    )
    return by_bucket.groupBy("player").agg(
        F.expr("sum(stat_rows) AS stat_rows"),
        F.expr("coalesce(sum(seasons), 0) AS seasons"),
        *build_pooled_mean_aggs(measures),
    )


def career_stats(stats: DataFrame, players: PlayerSelection = None) -> DataFrame:
    """Return each player's season count and career averages, rounded to one decimal place."""
    careers = summarise_careers(select_players(stats, players), CAREER_MEASURES)
    return careers.select("player", "seasons", *map(displayed, CAREER_MEASURES))


def answer_career_stats(requests: DataFrame, stats: DataFrame) -> DataFrame:
    """Add the career averages, or an ``error``, to each ``player`` request."""
    return join_answers(requests, career_stats(stats), NO_STATS_MESSAGE)


def with_season_step(stats: DataFrame) -> DataFrame:
    """Add ``step``, a 1-based row number per player name, ordered by season, team and row id."""
    return number_rows(stats, ["player"], SEASON_ORDER, "step")


def season_progression(stats: DataFrame, players: PlayerSelection = None) -> DataFrame:
    """Return each player's statistics rows, numbered in season order and rounded to one decimal place.

    Playing for two teams in one season produces two rows.
    """
    season_stats = stats.selectExpr(
        "stat_id", "player", "season", "team", "games", *SEASON_MEASURES
    )
    return with_season_step(select_players(season_stats, players)).select(
        "stat_id",
        "player",
        "step",
        "season",
        "team",
        "games",
        *map(displayed, SEASON_MEASURES),
    )


def answer_season_progression(requests: DataFrame, stats: DataFrame) -> DataFrame:
    """Return the season progression for each ``player`` request, or one row with step 0 and an ``error``."""
    progressions = season_progression(stats, requests).drop("stat_id")
    return join_answers(requests, progressions, NO_SEASON_STATS_MESSAGE).fillna(
        {"step": 0}
    )
