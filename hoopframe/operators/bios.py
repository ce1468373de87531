"""Player biographies: deduplication by name, profiles, and joins with statistics.

The player name is the only join key between the tables, so players with the same name share their statistics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from hoopframe.functions.text import format_template
from hoopframe.operators.joins import join_skewed
from hoopframe.operators.requests import (
    NO_PROFILE_MESSAGE,
    PlayerSelection,
    join_answers,
    select_players,
)
from hoopframe.sources.schemas import BIO_FIELDS, STAT_FIELDS

# The profile sentence template, and the default position for players without a biography.
PROFILE_TEMPLATE = (
    "{player} played from {year_start} to {year_end}, stood {height}, weighed {weight} lbs, "
    "and went to {college}."
)
UNKNOWN_POSITION = "Unknown"


def get_first_bios(bios: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate biographies by name, keeping ``columns`` from the row with the lowest ``bio_id``."""
    first_bio = expr(f"min_by(struct({', '.join(columns)}), bio_id) AS bio")
    return (
        select_players(bios).groupBy("player").agg(first_bio).select("player", "bio.*")
    )


def get_bio_positions(bios: DataFrame) -> DataFrame:
    """Return one row per name with its first biography's ``position`` and all its distinct ``positions``, sorted."""
    first_position = expr("min_by(position, bio_id) AS position")
    all_positions = expr("sort_array(collect_set(position)) AS positions")
    return select_players(bios).groupBy("player").agg(first_position, all_positions)


def with_known_position(df: DataFrame, bios: DataFrame) -> DataFrame:
    """Add the position from each name's first biography, dropping rows without one."""
    return join_skewed(
        df, get_first_bios(bios, "position").filter("position IS NOT NULL"), "player"
    )


def with_position(df: DataFrame, bios: DataFrame) -> DataFrame:
    """Add the position from each name's first biography, or ``Unknown`` if it is null or missing."""
    joined = join_skewed(df, get_first_bios(bios, "position"), "player", "left")
    return joined.fillna({"position": UNKNOWN_POSITION})


def with_latest_position(careers: DataFrame, bios: DataFrame) -> DataFrame:
    """Add the position from each name's latest biography, using ``Unknown`` only if there is no biography."""
    latest_bios = (
        select_players(bios)
        .groupBy("player")
        .agg(expr("max_by(struct(position), bio_id) AS bio"))
    )
    position_sql = f"if(bio IS NULL, '{UNKNOWN_POSITION}', bio.position) AS position"
    return careers.join(latest_bios, "player", "left").selectExpr(
        *careers.columns, position_sql
    )


def join_with_bios(stats: DataFrame, bios: DataFrame) -> DataFrame:
    """Join each statistics row to every biography with the same player name."""
    return join_skewed(stats, bios, "player").selectExpr(
        "stat_id", "bio_id", *{**STAT_FIELDS, **BIO_FIELDS}
    )


def profile_sentence() -> Column:
    """Format the biography columns as a single sentence."""
    return format_template(PROFILE_TEMPLATE)


def build_player_profiles(
    bios: DataFrame, players: PlayerSelection = None
) -> DataFrame:
    """Return each player's career span and biography, as columns and as a ``profile`` sentence."""
    first_bios = get_first_bios(
        select_players(bios, players),
        "year_start",
        "year_end",
        "height",
        "weight",
        "college",
    )
    return first_bios.withColumn("profile", profile_sentence())


def answer_profile_requests(requests: DataFrame, bios: DataFrame) -> DataFrame:
    """Add ``found`` and ``answer`` (the profile or a not-found message) to each ``player`` request."""
    responses = join_answers(
        requests,
        build_player_profiles(bios).select("player", "profile"),
        NO_PROFILE_MESSAGE,
    )
    return responses.selectExpr(
        *requests.columns,
        "error IS NULL AS found",
        "coalesce(error, profile) AS answer",
    )
