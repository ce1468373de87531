"""Forecasts of next season's player efficiency rating (PER), with prediction intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hoopframe.models.linear import fit_linear
from hoopframe.operators.seasons import CAREER, rated_seasons
from hoopframe.sources.workspace import materialize

LAST_TRAINING_SEASON = 2014
COVERAGE = 0.8
# PER is scaled so that the league average is 15.
AVERAGE_PER = 15
# The number of games at which a player's rating gets the same weight as the league average.
FULL_RELIABILITY_GAMES = 20

FEATURES = (
    "per",
    "trust",
    f"trust * (per - {AVERAGE_PER})",
    "previous_per",
    "career_per",
    "weighted_per",
    "least(career_year, 15)",
    "1 / career_year",
)


def _build_history_features(stats: DataFrame) -> DataFrame:
    """Build point-in-time features as of the end of each rated season, with next year's rating as ``actual``."""
    seasons = rated_seasons(stats, "games").selectExpr(
        "player", "season", "per", "greatest(games, 0D) AS games"
    )
    weighted_sum_sql = (
        f"sum(games * per) OVER {CAREER} + {FULL_RELIABILITY_GAMES * AVERAGE_PER}"
    )
    return seasons.selectExpr(
        "*",
        f"games / (games + {FULL_RELIABILITY_GAMES}) AS trust",
        f"coalesce(lag(per) OVER {CAREER}, per) AS previous_per",
        f"avg(per) OVER {CAREER} AS career_per",
        f"({weighted_sum_sql}) / (sum(games) OVER {CAREER} + {FULL_RELIABILITY_GAMES}) AS weighted_per",
        f"row_number() OVER {CAREER} AS career_year",
        f"if(lead(season) OVER {CAREER} = season + 1L, lead(per) OVER {CAREER}, NULL) AS actual",
    )


def predict_next_season(
    stats: DataFrame, last_training_season: int = LAST_TRAINING_SEASON
) -> DataFrame:
    """Predict next season's PER with an 80% interval for every rated season from ``last_training_season`` onwards.

    Interval widths come from the training residuals, computed separately for short and full seasons.
    """
    histories = materialize(_build_history_features(stats))
    training = histories.filter(
        f"season < {int(last_training_season)} AND actual IS NOT NULL"
    )
    prediction_sql = fit_linear(training, FEATURES, "actual") or "per"

    # Round residuals up to multiples of 0.01 to keep the exact percentile memory-efficient and reproducible.
    percentile_sql = (
        f"percentile(ceil(abs(actual - {prediction_sql}) * 100) / 100, {COVERAGE})"
    )
    is_short_season = f"games < {FULL_RELIABILITY_GAMES}"
    margins = training.selectExpr(
        *(
            f"coalesce({percentile_sql} FILTER (WHERE {condition}), {percentile_sql}, 0D)"
            for condition in (is_short_season, f"NOT {is_short_season}")
        )
    ).first()
    margin_sql = f"if({is_short_season}, {margins[0]!r}D, {margins[1]!r}D)"
    predictions = histories.filter(f"season >= {int(last_training_season)}").selectExpr(
        "*", f"{prediction_sql} AS predicted"
    )
    bounds = (f"predicted - {margin_sql} AS low", f"predicted + {margin_sql} AS high")
    return predictions.selectExpr(
        "player", "season", "per", "actual", "predicted", *bounds
    )
