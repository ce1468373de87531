"""Shared utilities for the two text classifiers: bounded training sampling and the sigmoid function."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, xxhash64

from hoopframe.llm.columns import sanitize_text
from hoopframe.operators.joins import join_skewed


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> tuple[pa.Array, np.ndarray]:
    """Sample untruncated texts and their labels, limiting each class to half of ``max_rows`` and ``max_bytes``.

    ``labels`` has columns ``doc_id`` and ``label``. Rows with a null id, no matching document, or a label other
    than 0 or 1 are skipped, and texts are deduplicated within each class. Texts are sampled in hash order, so
    the result is independent of ids and partitioning. Only the sampled texts are shuffled and collected.
    Returns an empty sample unless both classes are present, since a classifier cannot be trained on one class.
    """
    texts = docs.select("doc_id", sanitize_text().alias("text")).withColumn(
        "draw", xxhash64("text")
    )
    sizes = texts.selectExpr("doc_id", "draw", "octet_length(text) AS size")
    distinct_labels = labels.select(
        col("doc_id").cast(sizes.schema["doc_id"].dataType), "label"
    ).distinct()
    candidates = (
        join_skewed(sizes, distinct_labels, "doc_id")
        .groupBy("draw")
        .agg(F.max("size").alias("size"), *_label_presence_aggregates())
    )
    negatives, positives = (
        candidates.filter(f"has_{label}")
        .orderBy("draw")
        .limit(max_rows // 2)
        .selectExpr("draw", "size", f"{label}")
        for label in (0, 1)
    )
    sampled_rows, remaining_bytes = [], [max_bytes // 2] * 2
    for text_hash, size, label in sorted(negatives.union(positives).collect()):
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            sampled_rows.append({"draw": text_hash, "label": label})
    sampled_rows = (
        sampled_rows if {row["label"] for row in sampled_rows} == {0, 1} else []
    )
    sample_keys = pa.Table.from_pylist(
        sampled_rows, pa.schema({"draw": pa.int64(), "label": pa.int32()})
    )
    sample_df = (
        texts.join(broadcast(docs.sparkSession.createDataFrame(sample_keys)), "draw")
        .drop("doc_id")
        .distinct()
    )
    sample = sample_df.toArrow().sort_by(
        [("draw", "ascending"), ("label", "ascending")]
    )
    return sample["text"].combine_chunks(), sample["label"].to_numpy()


def _label_presence_aggregates() -> list:
    return [
        bool_or(col("label").cast("double") == label).alias(f"has_{label}")
        for label in (0, 1)
    ]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
