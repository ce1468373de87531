"""Team-level aggregates derived from player statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from hoopframe.operators.bios import with_known_position
from hoopframe.operators.joins import join_skewed
from hoopframe.operators.ranking import (
    dispatch_by_group_size,
    top_n_per_group,
    compute_cumulative_counts,
)
from hoopframe.sources.schemas import COMBINED_TEAM
from hoopframe.sources.workspace import materialize

TEAM_MEASURES = ("pts", "trb", "ast", "ws")
# Number of lineup slots for guards, forwards and centers.
LINEUP_SLOTS = {"G": 2, "F": 2, "C": 1}


def filter_team_rows(stats: DataFrame) -> DataFrame:
    """Return single-team rows, excluding multi-team totals and rows with a null team."""
    return stats.filter(f"team <> '{COMBINED_TEAM}'")


def _aggregate_rosters(stats: DataFrame, *measures: str) -> DataFrame:
    """Sum ``measures`` by season, team and player."""
    group_keys = ["season", "team", "player"]
    return (
        filter_team_rows(stats)
        .dropna(subset=group_keys)
        .groupBy(*group_keys)
        .agg(*(F.sum(name).alias(name) for name in measures))
    )


def summarise_team_seasons(stats: DataFrame) -> DataFrame:
    """Return each team's season totals, top scorer and rank by win shares within the season."""
    teams = (
        _aggregate_rosters(stats, *TEAM_MEASURES)
        .groupBy("season", "team")
        .agg(
            expr("count(*) AS players"),
            *(expr(f"sum({name}) AS {name}") for name in TEAM_MEASURES),
            expr(
                "min_by(player, struct(-pts, player)) FILTER (WHERE pts IS NOT NULL) AS top_scorer"
            ),
            expr("try_divide(max(pts), sum(pts)) AS top_scorer_share"),
        )
    )
    return dispatch_by_group_size(
        materialize(teams), ["season"], small=_rank_by_window, large=_rank_by_counts
    )


def _rank_by_window(teams: DataFrame) -> DataFrame:
    return teams.selectExpr(
        "*",
        "if(ws IS NULL, NULL, rank() OVER (PARTITION BY season ORDER BY ws DESC)) AS ws_rank",
    )


def _rank_by_counts(teams: DataFrame) -> DataFrame:
    with_counts = join_skewed(
        teams,
        compute_cumulative_counts(teams, ["season"], "ws"),
        ["season", "ws"],
        "left",
    )
    return with_counts.selectExpr(
        *teams.columns, "int(filled - at_most + 1) AS ws_rank"
    )


def compute_team_context(stats: DataFrame) -> DataFrame:
    """Return each player's share of their team's season totals, and the team's rank, as context for raw statistics."""
    team_columns = [f"{name} AS team_{name}" for name in (*TEAM_MEASURES, "ws_rank")]
    teams = summarise_team_seasons(stats).selectExpr("season", "team", *team_columns)
    share_columns = [
        f"if(team_{name} > 0, {name} / team_{name}, NULL) AS {name}_share"
        for name in TEAM_MEASURES
    ]
    with_team_totals = join_skewed(
        _aggregate_rosters(stats, *TEAM_MEASURES), teams, ["season", "team"]
    )
    return with_team_totals.selectExpr(
        "player", "season", "team", *share_columns, "team_ws_rank"
    )


def select_best_lineups(stats: DataFrame, bios: DataFrame) -> DataFrame:
    """Select the top two guards, two forwards and one center by win shares for each team and season."""
    players = with_known_position(
        _aggregate_rosters(stats, "ws").filter("ws IS NOT NULL"), bios
    )
    slot_limit_clauses = " ".join(
        f"WHEN '{role}' THEN {count}" for role, count in LINEUP_SLOTS.items()
    )
    with_roles = players.selectExpr("*", "substr(position, 1, 1) AS role")
    ranked = top_n_per_group(
        with_roles,
        ["season", "team", "role"],
        ["ws DESC", "player"],
        max(LINEUP_SLOTS.values()),
        "slot",
    )
    return ranked.filter(f"slot <= CASE role {slot_limit_clauses} END").select(
        "season", "team", "role", "slot", "player", "ws"
    )
