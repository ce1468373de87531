"""Test embedding whitening against an in-memory singular value decomposition (SVD) of the full matrix."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hoopframe.llm.queries import whitened_embeddings
from hoopframe.llm.queries_sql import EMBEDDING_DEVIATIONS
from hoopframe.llm.whitening import whiten_embeddings
from tests.llm.support import (
    assert_extra_columns_preserved,
    assert_matches_sql,
    add_conflicting_columns,
)
from tests.support import data_dir, collect_records, tuples

INVALID_VECTORS = [
    None,
    [1.0, None, 0.0, 2.0],
    [math.nan] * 4,
    [0.0, 0.0, 0.0, -math.inf],
    [],
    [1.0, 2.0],
]


def make_embeddings_table(vectors):
    return pa.table(
        {
            "vec_id": pa.arange(0, len(vectors)),
            "embedding": pa.array(vectors, pa.list_(pa.float64())),
        }
    )


def run_whitening_query(spark, input_dir, vectors):
    pq.write_table(make_embeddings_table(vectors), input_dir / "embeddings.parquet")
    return collect_records(
        whitened_embeddings(spark, str(input_dir)).orderBy("vec_id", "component")
    )


def whiten_by_decomposition(vectors, training_vectors):
    """Return the whitened vectors and the explained variance ratio of each component."""
    _, singular_values, axes = np.linalg.svd(
        training_vectors - training_vectors.mean(axis=0), full_matrices=False
    )
    whitened = (
        (vectors - training_vectors.mean(axis=0))
        @ axes.T
        / singular_values
        * math.sqrt(len(training_vectors))
    )
    return whitened, singular_values**2 / (singular_values**2).sum()


def assert_equal_up_to_sign(actual, expected):
    assert actual * np.sign((actual * expected).sum(axis=0)) == pytest.approx(
        expected, abs=1e-6
    )


@pytest.mark.parametrize("count_copies", [False, True])
def test_respects_duplicate_weighting_and_is_stable_with_large_offset(
    spark, as_if_large, count_copies
):
    rng = np.random.default_rng(0)
    unique_vectors = rng.normal(size=(60, 4)) @ rng.normal(size=(4, 4)) + 1e7
    vectors = np.concatenate([unique_vectors, unique_vectors[[0] * 40 + [1, 2]]])
    embeddings_df = add_conflicting_columns(
        spark.createDataFrame(
            make_embeddings_table([*vectors.tolist(), *INVALID_VECTORS])
        ),
        "whitened",
        "vector",
        "copies",
    )
    result_rows = collect_records(
        whiten_embeddings(
            embeddings_df, components=3, count_copies=count_copies
        ).orderBy("vec_id")
    )
    expected, _ = whiten_by_decomposition(
        vectors, vectors if count_copies else unique_vectors
    )
    assert_equal_up_to_sign(
        np.array([row["whitened"] for row in result_rows[: len(vectors)]]),
        expected[:, :3],
    )
    assert [row["whitened"] for row in result_rows[len(vectors) :]] == [None] * len(
        INVALID_VECTORS
    )
    assert all(
        (row["vector"], row["copies"]) == ("vector", "copies") for row in result_rows
    )
    assert_extra_columns_preserved(result_rows)


def test_query_matches_svd_and_sql_on_sample_data(spark):
    input_dir = data_dir("sf0.01")
    embeddings = (
        pq.read_table(f"{input_dir}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    vectors = np.floor(64 * np.array(embeddings)) + 1e6
    expected, variance_ratios = whiten_by_decomposition(
        vectors, np.unique(vectors, axis=0)
    )
    result_df = whitened_embeddings(spark, input_dir)
    rows = np.array(
        tuples(
            result_df, "vec_id", "component", "whitened", "explained", "identity_error"
        )
    ).reshape(-1, 16, 5)
    assert_equal_up_to_sign(rows[:, :, 2], expected[:, :16])
    assert (
        np.allclose(rows[:, :, 3], variance_ratios[:16], rtol=1e-9)
        and (rows[:, :, 1] == np.arange(1, 17)).all()
    )
    assert 0 < rows[:, :, 4].min() == rows[:, :, 4].max() < 1e-9
    assert_matches_sql(
        result_df.select("vec_id", "n", "deviation").distinct(),
        EMBEDDING_DEVIATIONS,
        input_dir,
    )


def test_handles_tied_eigenvalues_rank_deficiency_and_quantized_duplicates(
    spark, tmp_path
):
    square_vertices = [
        [1.0, 0.0, 5.0, 0.0],
        [-1.0, 0.0, 5.0, 0.0],
        [0.0, 1.0, 5.0, 0.0],
        [0.0, -1.0, 5.0, 0.0],
    ]
    rows = run_whitening_query(
        spark, tmp_path, [*square_vertices, [1.001, 0.0, 5.0, 0.0], *INVALID_VECTORS]
    )
    assert [(row["vec_id"], row["component"]) for row in rows] == [
        (n, component) for n in range(5) for component in (1, 2)
    ]
    assert {(row["n"], row["deviation"], row["explained"]) for row in rows} == {
        (4, 256**2, 0.5)
    }
    whitened = np.array([row["whitened"] for row in rows]).reshape(5, 2)
    assert (
        whitened[:4].T @ whitened[:4] / 4 == pytest.approx(np.eye(2))
        and (whitened[4] == whitened[0]).all()
    )


@pytest.mark.parametrize(
    "vectors",
    [[], INVALID_VECTORS[:4], [[0.1, 0.7]] * 3],
    ids=["empty", "unusable", "equal"],
)
def test_zero_variance_returns_no_components(spark, tmp_path, vectors):
    assert run_whitening_query(spark, tmp_path, vectors) == []
    actual = tuples(
        whiten_embeddings(
            spark.createDataFrame(make_embeddings_table(vectors)), count_copies=True
        ),
        "whitened",
    )
    assert len(actual) == len(vectors) and not any(whitened for (whitened,) in actual)
