"""Imputation of steals and blocks for seasons in which they were not recorded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col

from hoopframe.models.linear import fit_linear
from hoopframe.operators.careers import compute_career_means
from hoopframe.operators.joins import broadcast_if_small, join_skewed, prefilter_by_keys
from hoopframe.operators.requests import select_players
from hoopframe.operators.similarity import CareerSpace, has_required_features_sql
from hoopframe.sources.workspace import materialize

FIRST_TRAINING_SEASON = 1985
TARGET_COLUMNS = ("stl", "blk")
# Only statistics that were recorded in every era. Like steals and blocks, these are season totals.
PREDICTORS = ("games", "pts", "trb", "ast", "ws")


def with_estimates(
    stats: DataFrame,
    first_training_season: int = FIRST_TRAINING_SEASON,
    training_stats: DataFrame | None = None,
) -> DataFrame:
    """Add non-negative ``stl_estimate`` and ``blk_estimate``. Null predictors are imputed with their training mean.

    The models are trained on ``training_stats`` (default: ``stats``) from ``first_training_season`` onwards.
    """
    training = (stats if training_stats is None else training_stats).filter(
        f"season >= {int(first_training_season)}"
    )
    means = training.selectExpr(
        *(f"coalesce(avg({name}), 0D)" for name in PREDICTORS)
    ).first()
    features = [f"coalesce({name}, {mean!r}D)" for name, mean in zip(PREDICTORS, means)]
    prediction_exprs = {
        name: fit_linear(training, features, name) or "0D" for name in TARGET_COLUMNS
    }
    return stats.selectExpr(
        "*",
        *(
            f"greatest({expr}, 0D) AS {name}_estimate"
            for name, expr in prediction_exprs.items()
        ),
    )


def estimate_defense(
    stats: DataFrame, first_training_season: int = FIRST_TRAINING_SEASON
) -> DataFrame:
    """Estimate steals and blocks for every row.

    Rows before ``first_training_season`` that have both actual values are flagged ``held_out`` for evaluation.
    """
    held_out_sql = f"(stl IS NOT NULL AND blk IS NOT NULL AND season < {int(first_training_season)}) IS TRUE AS held_out"
    estimated = with_estimates(stats, first_training_season)
    return estimated.selectExpr(
        "stat_id",
        held_out_sql,
        *TARGET_COLUMNS,
        *(f"{name}_estimate" for name in TARGET_COLUMNS),
    )


def impute_defense(stats: DataFrame) -> DataFrame:
    """Fill missing steals and blocks with estimates. Rows with null ``games`` are left unchanged."""
    imputed_cols = {
        name: F.expr(f"coalesce({name}, if(games IS NULL, NULL, {name}_estimate))")
        for name in TARGET_COLUMNS
    }
    return with_estimates(stats).withColumns(imputed_cols).selectExpr(*stats.columns)


def backtest_similarity(
    stats: DataFrame,
    bios: DataFrame,
    first_training_season: int = FIRST_TRAINING_SEASON,
) -> DataFrame:
    """Measure how nearest-neighbour lists change when actual steals and blocks are replaced with estimates.

    Careers with complete features that began before ``first_training_season`` are held out of training. Each is
    returned with its actual and estimated means, its ``known_nearest`` and ``estimated_nearest`` players, and the
    overlap count ``shared``. The second search uses estimates for all held-out careers, as targets and as candidates.
    """
    baseline_space = CareerSpace.build(stats, bios)
    is_early = col("season") < int(first_training_season)
    early_players = materialize(
        select_players(stats.filter(is_early)).select("player").distinct()
    )
    later_stats = stats.filter(~is_early)
    # Few early careers overlap the training seasons. Fitting scans its input repeatedly, so filter and materialize once.
    overlapping_players = materialize(
        prefilter_by_keys(later_stats, early_players)
        .select("player")
        .distinct()
        .join(early_players, "player", "left_semi")
    )
    training_stats = join_skewed(
        later_stats, broadcast_if_small(overlapping_players), "player", "anti"
    )
    training = materialize(
        training_stats.select("season", *PREDICTORS, *TARGET_COLUMNS)
    )
    estimated_stats = with_estimates(
        prefilter_by_keys(stats, early_players), first_training_season, training
    )
    estimates = compute_career_means(
        estimated_stats.filter("pts IS NOT NULL"),
        [f"{name}_estimate" for name in TARGET_COLUMNS],
    )
    estimates = estimates.join(early_players, "player", "left_semi")
    held_out = materialize(
        baseline_space.vectors.filter(has_required_features_sql())
        .select("player", *TARGET_COLUMNS)
        .join(estimates, "player")
    )

    joined = baseline_space.vectors.join(
        held_out.drop(*TARGET_COLUMNS), "player", "left"
    )
    imputed_vectors = joined.withColumns(
        {name: coalesce(f"{name}_estimate", name) for name in TARGET_COLUMNS}
    )
    comparison = held_out
    for name, space in {
        "known_nearest": baseline_space,
        "estimated_nearest": CareerSpace(materialize(imputed_vectors)),
    }.items():
        ranked_players = F.expr("sort_array(collect_list(struct(rank, player))).player")
        neighbours = (
            space.nearest(held_out)
            .groupBy("target")
            .agg(ranked_players)
            .toDF("player", name)
        )
        comparison = comparison.join(neighbours, "player", "left").withColumn(
            name, coalesce(name, array())
        )
    return comparison.selectExpr(
        "*", "size(array_intersect(known_nearest, estimated_nearest)) AS shared"
    )
