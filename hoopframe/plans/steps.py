"""Queries exposing the intermediate results of the main analyses over full tables.

Use these to trace a reported metric back to its source rows, or as a starting point for a custom analysis.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from hoopframe.functions.distance import CAREER_DISTANCE, FEATURES
from hoopframe.operators import bios as biographies
from hoopframe.operators import (
    careers,
    comparison,
    leaders,
    requests,
    search,
    similarity,
    strengths,
    teams,
)
from hoopframe.operators.joins import join_skewed
from hoopframe.sources.schemas import BIO_FIELDS, COMBINED_TEAM, MEASURES
from hoopframe.sources.tables import read_table, read_tables


def _read_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "season_stats")


def _read_stats_and_bios(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "season_stats", "player_bios")


def _load_compared_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    calls, stats = read_tables(spark, data_dir, "tool_calls", "season_stats")
    return comparison.look_up_both(
        requests.get_logged_comparisons(calls),
        careers.compute_career_means(stats, FEATURES),
    )


def scan_table(
    spark: SparkSession, data_dir: str, table: str = "season_stats"
) -> DataFrame:
    """Read an input table with its declared schema."""
    return read_table(spark, data_dir, table)


def project_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alias stats columns to their display names, without scaling or rounding."""
    alias_exprs = [
        f"{measure} AS {careers.get_display_name(measure)}"
        for measure in careers.SEASON_MEASURES
    ]
    return _read_stats(spark, data_dir).selectExpr(
        "stat_id", "player", "season", *alias_exprs
    )


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traded players' combined rows, which career means include alongside the per-team rows."""
    return _read_stats(spark, data_dir).filter(col("team") == COMBINED_TEAM)


def filter_not_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-team stats rows, excluding traded players' combined rows."""
    return teams.filter_team_rows(_read_stats(spark, data_dir))


def filter_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the player names matching each logged search fragment."""
    return search.match_fragments(
        *read_tables(spark, data_dir, "tool_calls", "player_bios")
    )


def filter_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter stats rows to players mentioned in the call log."""
    calls, stats = read_tables(spark, data_dir, "tool_calls", "season_stats")
    return requests.select_players(stats, requests.mentions(calls))


def filter_qualified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the qualifying candidates for each logged ``efficiency_leaders`` call."""
    calls, stats, bios = read_tables(
        spark, data_dir, "tool_calls", "season_stats", "player_bios"
    )
    return leaders.field_sizes(calls.filter("tool = 'efficiency_leaders'"), stats, bios)


def filter_optional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's candidate pool: their position, or all positions if they have no biography."""
    return similarity.CareerSpace(
        similarity.career_vectors(*_read_stats_and_bios(spark, data_dir))
    ).targets()


def join_stats_bio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stats row to every biography with the same player name."""
    return biographies.join_with_bios(*_read_stats_and_bios(spark, data_dir))


def join_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player name's contribution to the baseline of each of its listed positions."""
    return strengths.cohort_members(*_read_stats_and_bios(spark, data_dir))


def join_target_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nearest-neighbour candidates for each player, excluding self-matches."""
    space = similarity.CareerSpace.build(*_read_stats_and_bios(spark, data_dir))
    pool_sizes = space.candidates(space.targets()).groupBy("pool").count()
    targets = space.targets().join(space.vectors.select("player", "eligible"), "player")
    candidate_count_expr = "coalesce(count, 0) - int(eligible) AS candidates"
    return join_skewed(targets, pool_sizes, "pool", "left").selectExpr(
        "player AS target", candidate_count_expr
    )


def join_player_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both players' career means for each logged comparison where both have stats."""
    return _load_compared_careers(spark, data_dir).select(
        "call_id", "player1", "player2", "career1", "career2"
    )


def join_lookup_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the position displayed for each player in comparisons."""
    stats, bios = _read_stats_and_bios(spark, data_dir)
    return biographies.with_latest_position(
        requests.select_players(stats).select("player").distinct(), bios
    )


def agg_career_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unrounded mean of every measure per player."""
    return careers.compute_career_means(_read_stats(spark, data_dir), MEASURES)


def agg_multi_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute career averages per distinct biography, covering all possible career search results."""
    stats, bios = _read_stats_and_bios(spark, data_dir)
    return search.with_career_averages(
        bios.select(*search.BIO_COLUMNS).distinct(), stats
    )


def agg_distinct_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stats rows and distinct seasons per player."""
    return careers.summarise_careers(_read_stats(spark, data_dir), [])


def agg_min_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return careers that meet the minimum season count to be considered established."""
    return similarity.get_established_careers(_read_stats(spark, data_dir))


def agg_distinct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (player, position) pairs in the biographies."""
    return strengths.listed_positions(read_table(spark, data_dir, "player_bios"))


def agg_position_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position baseline for each player."""
    gaps = strengths.position_gaps(*_read_stats_and_bios(spark, data_dir))
    return gaps.select(
        "player", "position", *(f"{feature}_baseline" for feature in FEATURES)
    )


def sort_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each player's stats rows in season order."""
    stats = requests.select_players(_read_stats(spark, data_dir)).select(
        "stat_id", "player", "season", "team"
    )
    return careers.with_season_step(stats)


def first_row_per_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate biographies by player name, keeping the first."""
    detail_columns = [column for column in BIO_FIELDS if column != "player"]
    return biographies.get_first_bios(
        read_table(spark, data_dir, "player_bios"), "bio_id", *detail_columns
    )


def topk_nearest(spark: SparkSession, data_dir: str, limit: int = 3) -> DataFrame:
    """Return each player's nearest neighbours with the unrounded scores used to rank them."""
    return similarity.CareerSpace.build(*_read_stats_and_bios(spark, data_dir)).nearest(
        limit=limit
    )


def topk_by_column(
    spark: SparkSession, data_dir: str, sort_by: str = "ws", limit: int = 10
) -> DataFrame:
    """Return each season's leaders ranked by ``sort_by``, which defaults to win shares."""
    return leaders.season_leaders(
        *_read_stats_and_bios(spark, data_dir), sort_by, limit
    )


def weighted_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the similarity score between the two players in each logged comparison."""
    score = CAREER_DISTANCE.between("career1", "career2").alias("score")
    return _load_compared_careers(spark, data_dir).select(
        "call_id", "player1", "player2", score
    )


def pct_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's unrounded percentage differences from their position baseline."""
    gaps = strengths.position_gaps(*_read_stats_and_bios(spark, data_dir))
    return gaps.select("player", *(f"{feature}_gap" for feature in FEATURES))


def defense_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline gaps for steals and blocks, and the composite defense gap derived from them."""
    defense_gap_expr = f"{strengths.CATEGORIES['defense']} AS defense_gap"
    return pct_vs_baseline(spark, data_dir).selectExpr(
        "player", "stl_gap", "blk_gap", defense_gap_expr
    )


def threshold_labels(
    spark: SparkSession, data_dir: str, threshold: float = strengths.THRESHOLD
) -> DataFrame:
    """Label each player's strengths and weaknesses by comparing their baseline gaps to ``threshold``."""
    return pct_vs_baseline(spark, data_dir).select(
        "player", *strengths.category_labels(threshold)
    )


def metric_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unrounded feature differences for each logged comparison."""
    diff_exprs = [
        f"career1.{feature} - career2.{feature} AS {feature}_diff"
        for feature in FEATURES
    ]
    return _load_compared_careers(spark, data_dir).selectExpr("call_id", *diff_exprs)


def round_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round the ratings in each stats row to the precision used in reports."""
    return _read_stats(spark, data_dir).select(
        "stat_id", *map(careers.displayed, ("per", "ws", "bpm", "vorp"))
    )


def scale_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert shooting fractions to percentages and divide win shares by 48 for each stats row."""
    percentages = map(careers.displayed, careers.FRACTION_MEASURES)
    return _read_stats(spark, data_dir).select(
        "stat_id", *percentages, expr(leaders.WIN_SHARES_OVER_48)
    )


def format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every biography as a profile sentence, without deduplicating by player name."""
    bios = read_table(spark, data_dir, "player_bios")
    return bios.select("bio_id", biographies.profile_sentence().alias("profile"))


def nest_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's strengths with the metrics nested under ``stats_vs_position``."""
    return strengths.nest_strengths(
        strengths.player_strengths(*_read_stats_and_bios(spark, data_dir))
    )


def missing_key_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the not-found error for each logged single-player call whose lookup fails."""
    calls, stats, bios = read_tables(
        spark, data_dir, "tool_calls", "season_stats", "player_bios"
    )
    stats_players, bio_players = (
        df.select("player").distinct() for df in (stats, bios)
    )
    checks_by_tool = {
        "player_profile": [(bio_players, requests.NO_PROFILE_MESSAGE)],
        "career_stats": [(stats_players, requests.NO_STATS_MESSAGE)],
        "similar_players": [(stats_players, requests.NO_STATS_MESSAGE)],
        "season_progression": [(stats_players, requests.NO_SEASON_STATS_MESSAGE)],
        "player_strengths": [
            (bio_players, requests.NO_POSITION_MESSAGE),
            (stats_players, requests.NO_STATS_MESSAGE),
        ],
    }
    failures = []
    for tool, checks in checks_by_tool.items():
        remaining_calls = requests.get_logged_calls(calls, tool, "tool", "player")
        for known_players, message in checks:
            checked_calls = requests.join_answers(
                remaining_calls, known_players, message
            )
            failures.append(checked_calls.filter("error IS NOT NULL"))
            remaining_calls = checked_calls.filter("error IS NULL").drop("error")
    return reduce(DataFrame.union, failures)
