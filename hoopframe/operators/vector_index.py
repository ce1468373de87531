"""Approximate nearest-neighbour search over older messages, using an inverted file (IVF) index.

Embeddings have too many dimensions for pruning by cluster radius to be effective, so each question probes only the
clusters with the nearest centroids. The probe count is calibrated on every run: a brute-force search finds the true
matches for a sample of the questions, and the count is set to reach the target recall on that sample.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import arrow_udf, col, explode, expr, lit, xxhash64

from hoopframe.operators.earlier_matches import SCORE_ROUNDING_SCALE, CrossBlockSearch
from hoopframe.operators.joins import join_skewed, spread
from hoopframe.operators.ranking import top_n_per_group
from hoopframe.session import GROUP_ROWS, register_pickle_by_value
from hoopframe.sources.workspace import materialize

register_pickle_by_value(__name__)

# Maximum size (vectors * dimensions) of the sample used to fit the centroids. All vectors are still indexed.
SAMPLE_NUMBERS = 1 << 22
LLOYD_STEPS = 6
# Conversations of about n = 2 ** level entries share an index with 8 * sqrt(n) clusters, up to this level.
MAX_LEVEL = 24
# Number of questions per level that are searched by brute force to calibrate the probe count.
TRIAL_QUESTIONS = 500
# Approximate maximum number of rows per side (questions and entries) in one scoring task.
TASK_SIDE = 2048
SCORES_AT_ONCE = 1 << 21


def search_by_vectors(
    older: CrossBlockSearch, found: DataFrame, recall: float
) -> DataFrame:
    """Update ``found`` with better matches at roughly the target ``recall``. A recall of 1 runs an exact search."""
    questions = older.open_questions(found)
    if recall >= 1:
        return older.improve(found, _score_brute_force(materialize(questions), older))
    level = expr(f"int(least(round(log2(count(*))), {MAX_LEVEL})) AS level")
    levels = older.entries.groupBy("conv_id").agg(level)
    questions = materialize(join_skewed(questions, levels, "conv_id"))
    entries = join_skewed(older.entries.drop("copies"), levels, "conv_id")
    scored = [
        _probe_clusters(
            questions.filter(f"{level = }"),
            entries.filter(f"{level = }"),
            int(8 * 2 ** (level / 2)),
            older,
            recall,
        )
        for (level,) in questions.select("level").distinct().collect()
    ]
    return older.improve(found, reduce(DataFrame.union, scored)) if scored else found


def _probe_clusters(
    questions: DataFrame,
    entries: DataFrame,
    n_clusters: int,
    older: CrossBlockSearch,
    recall: float,
) -> DataFrame:
    centroids = _fit_centroids(entries, n_clusters)
    entries = materialize(
        _with_nearest_clusters(entries, centroids, 1).withColumn(
            "cluster", col("nearest")[0]
        )
    )

    sample = materialize(
        questions.orderBy(xxhash64("message_id")).limit(TRIAL_QUESTIONS)
    )
    ground_truth = top_n_per_group(
        _score_brute_force(sample, older),
        ["message_id"],
        ["score DESC", "first DESC"],
        older.limit,
    )
    match_clusters = ground_truth.join(
        entries.select("conv_id", "first", "cluster"), ["conv_id", "first"]
    )
    match_clusters = match_clusters.join(
        _with_nearest_clusters(sample, centroids, len(centroids)).select(
            "message_id", "nearest"
        ),
        "message_id",
    )
    n_probes_expr = (
        f"ceil(nvl(percentile(array_position(nearest, cluster), {float(recall)}), 1))"
    )
    with_probes = _with_nearest_clusters(
        questions, centroids, match_clusters.selectExpr(n_probes_expr).first()[0]
    )
    return score_clusters(
        materialize(with_probes).withColumn("cluster", explode("nearest")),
        entries,
        older.limit,
    )


def _fit_centroids(entries: DataFrame, n_clusters: int) -> np.ndarray:
    """Fit centroids with spherical k-means on a bounded sample."""
    sample_size = max(
        SAMPLE_NUMBERS // entries.selectExpr("size(vector)").first()[0], 1
    )
    sample_df = (
        entries.select("vector")
        .distinct()
        .orderBy(xxhash64("vector"))
        .limit(sample_size)
    )
    sample = as_matrix(sample_df.toArrow()["vector"].combine_chunks())
    centroids = sample[:n_clusters]
    for _ in range(LLOYD_STEPS):
        # Give the previous centroid a small weight so that an empty cluster keeps its position.
        sums = 0.01 * centroids
        np.add.at(sums, _find_nearest_centroids(sample, centroids, 1)[:, 0], sample)
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centroids


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length vectors to a matrix with one row per vector."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    def top_k_indices(scores: np.ndarray) -> np.ndarray:
        return (
            scores.argmax(axis=1, keepdims=True)
            if k == 1
            else np.argsort(-scores)[:, :k]
        ).astype(np.int32)

    batches = np.array_split(
        vectors, len(vectors) * len(centroids) // SCORES_AT_ONCE + 1
    )
    return np.concatenate([top_k_indices(batch @ centroids.T) for batch in batches])


def _with_nearest_clusters(df: DataFrame, centroids: np.ndarray, k: int) -> DataFrame:
    """Add a ``nearest`` column listing the ``k`` clusters closest to each ``vector``, closest first."""

    @arrow_udf("array<int>")
    def nearest(vectors: pa.Array) -> pa.Array:
        clusters = _find_nearest_centroids(as_matrix(vectors), centroids, k)
        return pa.FixedSizeListArray.from_arrays(clusters.ravel(), k).cast(
            pa.list_(pa.int32())
        )

    return df.withColumn("nearest", nearest("vector"))


def _score_brute_force(questions: DataFrame, older: CrossBlockSearch) -> DataFrame:
    return score_clusters(
        *(df.withColumn("cluster", lit(0)) for df in (questions, older.entries)),
        older.limit,
    )


def score_clusters(questions: DataFrame, entries: DataFrame, limit: int) -> DataFrame:
    """Return the top entries in each question's ``cluster`` that score above its ``floor`` threshold.

    Large clusters are salted on both the question and entry sides to bound task size.
    """
    join_keys = ["conv_id", "cluster"]
    rows_per_side = min(TASK_SIDE, GROUP_ROWS.value(entries.sparkSession))
    questions = questions.select(*join_keys, "message_id", "start", "floor", "vector")
    entries = entries.select(*join_keys, "first", "vector")
    n_buckets = expr(f"ceil(count(*) / {rows_per_side})")
    bucket_counts = questions.groupBy(*join_keys).agg(n_buckets.alias("bundles"))
    bucket_counts = materialize(
        bucket_counts.join(
            entries.groupBy(*join_keys).agg(n_buckets.alias("shards")), join_keys
        )
    )

    def salt_and_group(df: DataFrame, bundle_expr: str, shard_expr: str) -> GroupedData:
        salted = join_skewed(df, bucket_counts, join_keys).selectExpr(
            *df.columns, f"{bundle_expr} AS bundle", f"{shard_expr} AS shard"
        )
        return spread(salted, *join_keys, "bundle", "shard").groupBy(
            *join_keys, "bundle", "shard"
        )

    question_groups = salt_and_group(
        questions,
        "pmod(hash(message_id), bundles)",
        "explode(sequence(0L, shards - 1))",
    )
    entry_groups = salt_and_group(
        entries, "explode(sequence(0L, bundles - 1))", "pmod(hash(first), shards)"
    )
    schema = questions.selectExpr(
        "conv_id", "message_id", "start", "0 AS first", "0D AS score"
    ).schema.toNullable()
    return question_groups.cogroup(entry_groups).applyInArrow(
        lambda left, right: _top_k_pairs(left, right, limit), schema
    )


def _top_k_pairs(questions: pa.Table, entries: pa.Table, limit: int) -> pa.Table:
    first_positions = entries["first"].to_numpy()
    scores = np.zeros((len(questions), len(entries)))
    if scores.size:
        question_vectors, entry_vectors = (
            as_matrix(table["vector"].combine_chunks())
            for table in (questions, entries)
        )
        scores = (
            np.rint(question_vectors @ entry_vectors.T * SCORE_ROUNDING_SCALE)
            / SCORE_ROUNDING_SCALE
        )
        scores[first_positions >= questions["start"].to_numpy()[:, None]] = -np.inf
        k = min(limit, len(entries))
        scores[scores < np.partition(scores, -k)[:, [-k]]] = -np.inf
    question_idx, entry_idx = np.nonzero(
        scores > questions["floor"].to_numpy()[:, None]
    )
    pairs = questions.select(["conv_id", "message_id", "start"]).take(question_idx)
    return pairs.append_column("first", [first_positions[entry_idx]]).append_column(
        "score", [scores[question_idx, entry_idx]]
    )
