"""PCA whitening of embeddings, based on the weighted covariance of their distinct vectors.

Duplicate vectors are combined before the fit's only shuffle, so a vector that makes up a third of the table costs
no more than any other. Each task centres its vectors and computes a partial scatter matrix, and Spark sums those
row by row. Only the resulting matrix is decomposed on the driver. Each distinct vector is whitened once, and the
results are joined back to the input rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    expr,
    forall,
    lit,
    size,
    struct,
    xxhash64,
)

from hoopframe.llm.columns import materialize_and_cleanup, enrich_by_key, with_kernel
from hoopframe.llm.flat import unflatten_lists

ELEMENTS_PER_SLICE = 1 << 20
# Eigenvalues below this fraction of the largest are rounding noise, which whitening would amplify.
MIN_VARIANCE = 1e-11
ROW_TOTALS_SCHEMA = "row long, total array<double>"


class Whitening(NamedTuple):
    """Fitted transform: the ``mean``, unit eigenvectors (columns of ``axes``), eigenvalues and covariance trace."""

    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, vectors: pa.Array) -> pa.Array:
        whitened = (
            (_as_matrix(vectors) - self.mean) @ self.axes / np.sqrt(self.variances)
        )
        return unflatten_lists(
            whitened.ravel(), np.arange(len(vectors) + 1) * len(self.variances)
        )


def whiten_embeddings(
    df: DataFrame,
    column: str = "embedding",
    components: int | None = None,
    count_copies: bool = False,
) -> DataFrame:
    """Add ``whitened``: the vector in ``column``, centred, rotated and scaled to an identity covariance.

    The fit weights distinct vectors equally or, with ``count_copies``, by frequency. It keeps the top ``components``
    (all by default), capped at the rank of the covariance, so none are kept if all vectors are equal.

    All rows are preserved, including duplicates, regardless of their other columns. Vectors that
    ``distinct_vectors`` filters out yield null. Empty input gives empty output. A d x d matrix, where d is the
    vector dimension, must fit in a task's memory.
    """
    distinct_df = distinct_vectors(df, column)
    whitened_df = whiten_distinct(
        distinct_df, fit_whitening(distinct_df, components, count_copies)
    )
    return join_vector_results(df, column, whitened_df.select("vector", "whitened"))


def is_finite(column: str) -> Column:
    """Return whether an array is non-null and contains only finite numbers."""
    return forall(column, lambda x: F.abs(x.cast("double")) < np.inf).eqNullSafe(True)


def distinct_vectors(df: DataFrame, column: str = "embedding") -> DataFrame:
    """Return each distinct finite ``vector`` of the most common non-zero dimension, with its count in ``copies``."""
    vector_counts = (
        df.select(col(column).alias("vector"))
        .groupBy("vector")
        .agg(expr("count(*) AS copies"))
    )
    distinct_df = materialize_and_cleanup(
        vector_counts.filter(is_finite("vector") & (size("vector") > 0))
    )
    dimension = distinct_df.selectExpr("nvl(mode(size(vector), true), 0)").first()[0]
    return distinct_df.filter(size("vector") == dimension)


def fit_whitening(
    distinct_df: DataFrame, components: int | None = None, count_copies: bool = False
) -> Whitening:
    """Fit a whitening transform to the output of ``distinct_vectors``.

    Components are sorted by descending eigenvalue and signed so that their largest-magnitude entry is positive.
    """
    mean, covariance = weighted_covariance(
        distinct_df, "vector", col("copies") if count_copies else lit(1)
    )
    variances, axes = (array[..., ::-1] for array in np.linalg.eigh(covariance))
    top_indices = np.flatnonzero(variances > MIN_VARIANCE * variances.max(initial=0))[
        :components
    ]
    signs = [np.sign(axis[np.abs(axis).argmax()]) for axis in axes.T[top_indices]]
    return Whitening(
        mean, axes[:, top_indices] * signs, variances[top_indices], np.trace(covariance)
    )


def whiten_distinct(distinct_df: DataFrame, whitening: Whitening) -> DataFrame:
    """Add a ``whitened`` column by applying the transform to each ``vector``."""
    schema = "whitened array<double>"
    return with_kernel(
        distinct_df,
        col("vector"),
        lambda vectors: [whitening.apply(vectors)],
        schema,
        ELEMENTS_PER_SLICE,
    )


def join_vector_results(df: DataFrame, column: str, results: DataFrame) -> DataFrame:
    """Join the non-vector columns of ``results`` to ``df``, matching ``column`` to ``vector`` by 128-bit hash."""

    def build_join_key(vector_col: str) -> Column:
        return struct(
            xxhash64(vector_col).alias("low"),
            xxhash64(array_size(vector_col), vector_col).alias("high"),
        )

    return enrich_by_key(
        df,
        build_join_key(column),
        results.select(
            build_join_key("vector").alias("key"), *results.drop("vector").columns
        ),
    )


def identity_error(whitened_df: DataFrame, count_copies: bool = False) -> float:
    """Return the maximum absolute difference between the covariance of ``whiten_distinct`` output and the identity."""
    _, covariance = weighted_covariance(
        whitened_df, "whitened", col("copies") if count_copies else lit(1)
    )
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def weighted_covariance(
    df: DataFrame, column: str, weight: Column
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weighted mean and population covariance. Centring first avoids precision loss from large offsets."""
    weighted_df = df.select(
        col(column).alias("vector"), weight.cast("double").alias("weight")
    )
    first_row = weighted_df.first()
    if not first_row or not first_row.vector:
        return np.zeros(0), np.zeros((0, 0))
    origin = np.array(first_row.vector, float)
    (sums,) = _sum_matrices(
        weighted_df,
        lambda vectors, weights: [
            np.append(weights @ (vectors - origin), weights.sum())
        ],
    )
    mean = origin + sums[:-1] / sums[-1]

    def compute_scatter_matrix(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
        centred = vectors - mean
        return (centred.T * weights) @ centred

    return mean, _sum_matrices(weighted_df, compute_scatter_matrix) / sums[-1]


def _sum_matrices(
    weighted_df: DataFrame,
    matrix_fn: Callable[[np.ndarray, np.ndarray], Iterable[np.ndarray]],
) -> np.ndarray:
    """Apply ``matrix_fn`` to each slice of vectors and weights, and sum the resulting matrices."""

    def iter_matrix_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            chunk_size = ELEMENTS_PER_SLICE // len(batch["vector"][0]) + 1
            for chunk in (
                batch.slice(offset, chunk_size)
                for offset in range(0, len(batch), chunk_size)
            ):
                yield from enumerate(
                    matrix_fn(_as_matrix(chunk["vector"]), chunk["weight"].to_numpy())
                )

    def iter_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        return (
            pair
            for batch in batches
            for pair in zip(batch["row"].to_pylist(), _as_matrix(batch["total"]))
        )

    partial_sums = weighted_df.mapInArrow(
        lambda batches: _row_totals(iter_matrix_rows(batches)), ROW_TOTALS_SCHEMA
    )
    totals = partial_sums.repartition("row").mapInArrow(
        lambda batches: _row_totals(iter_partial_sums(batches)), ROW_TOTALS_SCHEMA
    )
    return _as_matrix(totals.toArrow().sort_by("row")["total"].combine_chunks())


def _row_totals(rows: Iterator[tuple[int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    totals = {}
    for row_idx, values in rows:
        totals[row_idx] = totals.get(row_idx, 0) + values
    if totals:
        yield pa.record_batch({"row": list(totals), "total": list(totals.values())})


def _as_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(float).reshape(len(vectors), -1)
