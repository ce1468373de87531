"""Efficiency ratings adjusted for season effects.

The model is ``per = mean + player effect + season effect``, with a unit ridge penalty on both effects.
Given the season effects, each player's effect has a closed form. Substituting it leaves one linear
equation per season. The conjugate gradient method solves this system with one pass over the careers per
iteration, using vectors of only one value per season. The block for the most frequent seasons is the
preconditioner, so a typical number of seasons converges in one iteration and larger inputs take a few more.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, expr

from hoopframe.operators.seasons import rated_seasons
from hoopframe.session import register_pickle_by_value
from hoopframe.sources.workspace import materialize

register_pickle_by_value(__name__)

COMMON_SEASONS = 256
TOLERANCE = 1e-12

# Takes the career index, season index and ``per`` of each row in a flattened batch of careers.
CareerTermsFn = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def compute_era_adjusted_ratings(stats: DataFrame) -> DataFrame:
    """Return each player's rated ``seasons``, unadjusted ``mean_per`` and ``rating`` (global mean + player effect)."""
    by_player = rated_seasons(stats).groupBy("player")
    careers = materialize(
        by_player.agg(
            expr("collect_list(struct(season, per)) AS years"),
            expr("sum(per) AS total"),
        )
    )
    seasons, mean, effects = _fit_season_effects(careers)

    @arrow_udf("double")
    def sum_season_effects(career_seasons: pa.Array) -> pa.Array:
        row_effects = effects[np.searchsorted(seasons, career_seasons.flatten())]
        return pa.array(
            np.bincount(
                career_seasons.value_parent_indices(), row_effects, len(career_seasons)
            ),
            pa.float64(),
        )

    return careers.withColumn("era", sum_season_effects("years.season")).selectExpr(
        "player",
        "bigint(size(years)) AS seasons",
        "total / seasons AS mean_per",
        f"{mean!r}D + (total - seasons * {mean!r}D - era) / (seasons + 1) AS rating",
    )


def _fit_season_effects(careers: DataFrame) -> tuple[np.ndarray, float, np.ndarray]:
    """Return the seasons, the global mean rating, and the season effects that minimise the ridge loss."""
    by_season = (
        careers.selectExpr("inline(years)")
        .groupBy("season")
        .agg(count("*"), F.sum("per"))
    )
    seasons, counts, sums = (
        column.to_numpy() for column in by_season.toArrow().sort_by("season").columns
    )
    if not len(seasons):
        return seasons, 0.0, sums
    mean = float(sums.sum() / counts.sum())
    common_idx = np.sort(np.argsort(-counts)[:COMMON_SEASONS])

    def sum_player_effects(
        career_idx: np.ndarray, season_idx: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        """Sum the player effects implied by ``values`` per season, to subtract from that season's equation."""
        return np.bincount(
            season_idx,
            (np.bincount(career_idx, values) / (np.bincount(career_idx) + 1))[
                career_idx
            ],
            len(seasons),
        )

    def compute_initial_terms(
        career_idx: np.ndarray, season_idx: np.ndarray, per: np.ndarray
    ) -> np.ndarray:
        incidence = np.zeros((career_idx[-1] + 1, len(common_idx)))
        is_common = np.isin(season_idx, common_idx)
        incidence[
            career_idx[is_common], np.searchsorted(common_idx, season_idx[is_common])
        ] = 1
        return np.append(
            sum_player_effects(career_idx, season_idx, per - mean),
            incidence.T / (np.bincount(career_idx) + 1) @ incidence,
        )

    rhs_correction, block_correction = np.split(
        _sum_career_terms(careers, seasons, compute_initial_terms), [len(seasons)]
    )
    preconditioner_block = np.diag(counts[common_idx] + 1.0) - block_correction.reshape(
        len(common_idx), -1
    )

    def matvec(effects: np.ndarray) -> np.ndarray:
        correction = _sum_career_terms(
            careers,
            seasons,
            lambda career_idx, season_idx, _: sum_player_effects(
                career_idx, season_idx, effects[season_idx]
            ),
        )
        return (counts + 1) * effects - correction

    def apply_preconditioner(residual: np.ndarray) -> np.ndarray:
        effects = residual / (counts + 1)
        effects[common_idx] = np.linalg.solve(
            preconditioner_block, residual[common_idx]
        )
        return effects

    return (
        seasons,
        mean,
        _solve_conjugate_gradient(
            matvec, apply_preconditioner, sums - counts * mean - rhs_correction
        ),
    )


def _sum_career_terms(
    careers: DataFrame, seasons: np.ndarray, terms_fn: CareerTermsFn
) -> np.ndarray:
    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            career_idx = batch["years"].value_parent_indices().to_numpy()
            years = batch["years"].flatten()
            values = terms_fn(
                career_idx,
                np.searchsorted(seasons, years.field("season")),
                years.field("per").to_numpy(),
            )
            yield pa.record_batch({"cell": np.arange(len(values)), "value": values})

    partial_sums = careers.select("years").mapInArrow(
        compute_partial_sums, "cell long, value double"
    )
    return (
        partial_sums.groupBy("cell")
        .sum("value")
        .toArrow()
        .sort_by("cell")[1]
        .to_numpy()
    )


def _solve_conjugate_gradient(
    matvec: Callable, apply_preconditioner: Callable, rhs: np.ndarray
) -> np.ndarray:
    solution, residual = np.zeros(len(rhs)), rhs
    direction = apply_preconditioner(residual)
    error = initial_error = residual @ direction
    while error > TOLERANCE**2 * initial_error:
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        preconditioned = apply_preconditioner(residual)
        direction = preconditioned + residual @ preconditioned / error * direction
        error = residual @ preconditioned
    return solution
