"""Pipeline that converts raw documents into the token ids of a training corpus.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the
full output of the previous stage. All stages except the last return the ``documents`` columns and pass any
extra columns through unchanged, regardless of their names.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length

from hoopframe.llm.bpe import encode_and_decode
from hoopframe.llm.columns import transform_preserving_columns
from hoopframe.llm.decontamination import find_contamination
from hoopframe.llm.jaccard_join import drop_near_duplicates
from hoopframe.llm.line_dedup import deduplicate_lines
from hoopframe.llm.quality_classifier import score_quality, train_quality_model
from hoopframe.llm.queries import (
    DECISION_THRESHOLD,
    read_corpus_table,
    read_labels,
    load_default_codec,
)
from hoopframe.sources.tables import write_table
from hoopframe.sources.workspace import make_temp_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labelled input documents.

    Null text is scored as an empty string. Training requires both labels; otherwise all documents are kept.
    Duplicate rows are either all kept or all dropped.
    Empty input yields empty output. Each text is loaded in full and must fit in a task's memory.
    """
    model = train_quality_model(
        read_corpus_table(spark, sf_dir, "documents"),
        read_labels(spark, sf_dir, "quality"),
    )
    if not model.is_trained:
        return docs
    return transform_preserving_columns(
        docs,
        lambda df: score_quality(df, model).filter(
            col("quality_score") >= DECISION_THRESHOLD
        ),
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, recompute ``n_chars``, and drop documents that become blank.

    Text that was already null or blank is unchanged. Rows with the same id and text count as one document and get the
    same result. Empty input yields empty output. Each text is loaded in full and must fit in a task's memory.
    """
    became_blank = expr(r"size(removed_lines) > 0 AND text NOT RLIKE r'\S'")
    deduplicated = transform_preserving_columns(
        docs, lambda df: deduplicate_lines(df).filter(~became_blank)
    )
    return (
        deduplicated.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduplicated
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group, ordering null ids last.

    Text that is null or has no words is never a duplicate. Other rows with the same id and text are reduced to one.
    Empty input yields empty output. Each text is loaded in full and must fit in a task's memory.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Null texts and null benchmark items never match. Duplicate rows are either all kept or all dropped.
    Empty input yields empty output. Each text is loaded in full and must fit in a task's memory.
    """
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return transform_preserving_columns(
        docs, lambda df: find_contamination(df, benchmark).filter("NOT contaminated")
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids and whether they decode back to the original text.

    Null text produces no tokens, and duplicate rows are preserved.
    Empty input yields empty output. Each text is loaded in full and must fit in a task's memory.
    """

    def build_output_columns(token_ids: pa.Array, decoded_texts: list[str]) -> list:
        return [
            token_ids,
            [hashlib.sha256(text.encode()).hexdigest() for text in decoded_texts],
        ]

    schema = "token_ids array<int>, digest string"
    encoded = encode_and_decode(
        docs.select("doc_id", "text"),
        load_default_codec(),
        build_output_columns,
        schema,
    )
    derived_columns = (
        "bigint(size(token_ids)) AS n_tokens",
        "digest = sha2(coalesce(text, ''), 256) AS round_trips",
    )
    return encoded.selectExpr("doc_id", "token_ids", *derived_columns)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("bpe_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet under ``output`` for the next stage to read.

    ``output`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    output = output or make_temp_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), output, name)
    return docs
