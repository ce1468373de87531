"""Correlations between all metrics, using pairwise-complete observations."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hoopframe.session import register_pickle_by_value
from hoopframe.sources.schemas import METRICS

register_pickle_by_value(__name__)

SUM_COLUMNS = ("n", "x", "y", "xx", "yy", "xy")


def metric_correlations(
    stats: DataFrame, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Compute the Pearson correlation of each metric pair; null if either is constant over their common rows.

    Each task computes the sums for all pairs with a few matrix products, which is several times faster than
    one aggregate per pair. Values are mean-centred first for numerical stability.
    """
    means = np.array(
        stats.selectExpr(*(f"coalesce(avg({name}), 0)" for name in metrics)).first()
    )
    # Append an all-null row so that every pair gets a result, even for an empty table.
    null_row = stats.sparkSession.sql(f"SELECT {', '.join('NULL' for _ in metrics)}")
    values = stats.selectExpr(*(f"double({name})" for name in metrics)).union(null_row)
    agg_schema = ", ".join(
        f"{name} double"
        for name in (*SUM_COLUMNS, "x_low", "x_high", "y_low", "y_high")
    )
    partial_aggs = values.mapInArrow(
        partial(_compute_pairwise_sums, list(metrics), means),
        f"metric_a string, metric_b string, {agg_schema}",
    )
    totals = partial_aggs.groupBy("metric_a", "metric_b").agg(
        *(expr(f"sum({name}) AS {name}") for name in SUM_COLUMNS),
        expr("min(x_low) < max(x_high) AND min(y_low) < max(y_high) AS both_vary"),
    )
    coefficient = "try_divide(xy - x * y / n, sqrt(abs(xx - x * x / n)) * sqrt(abs(yy - y * y / n)))"
    return totals.selectExpr(
        "metric_a",
        "metric_b",
        "bigint(n) AS stat_rows",
        f"if(both_vary, {coefficient}, NULL) AS correlation",
    )


def _compute_pairwise_sums(
    metrics: list[str], means: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition into one row per pair. Cell (i, j) covers metric i where metric j is also non-null."""
    shape = (len(metrics), len(metrics))
    counts, sums, squares, products = (np.zeros(shape) for _ in range(4))
    mins = np.full(shape, np.inf)
    maxs = np.full(shape, -np.inf)
    for batch in batches:
        values = np.array(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        not_null = ~np.isnan(values)
        centred = np.where(not_null, values - means[:, None], 0)
        weights = not_null.astype(float)
        counts += weights @ weights.T
        sums += centred @ weights.T
        squares += centred**2 @ weights.T
        products += centred @ centred.T
        for j, row_mask in enumerate(not_null):
            paired_values = values.compress(row_mask, axis=1)
            mins[:, j] = np.fmin(
                mins[:, j], np.fmin.reduce(paired_values, axis=1, initial=np.inf)
            )
            maxs[:, j] = np.fmax(
                maxs[:, j], np.fmax.reduce(paired_values, axis=1, initial=-np.inf)
            )

    a, b = np.triu_indices(len(metrics), 1)
    pairs = {
        "metric_a": np.take(metrics, a),
        "metric_b": np.take(metrics, b),
        "n": counts[a, b],
    }
    pairs |= {
        "x": sums[a, b],
        "y": sums[b, a],
        "xx": squares[a, b],
        "yy": squares[b, a],
        "xy": products[a, b],
    }
    pairs |= {
        "x_low": mins[a, b],
        "x_high": maxs[a, b],
        "y_low": mins[b, a],
        "y_high": maxs[b, a],
    }
    yield pa.record_batch(pairs)
