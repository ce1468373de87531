"""Predefined corpus queries. Each takes a SparkSession and the directory containing the Parquet tables.

Queries that need a vocabulary load it from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR``
environment variable.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    crc32,
    expr,
    lit,
    posexplode,
    try_add,
    try_multiply,
    try_subtract,
    try_sum,
    zip_with,
)

from hoopframe.llm import whitening
from hoopframe.llm.bpe import BytePairCodec, encode_and_decode
from hoopframe.llm.chat_packing import pack_conversations, unpack_conversations
from hoopframe.llm.columns import map_rows
from hoopframe.llm.decontamination import find_contamination
from hoopframe.llm.fertility import (
    FertilityMeter,
    apply_bands,
    fit_bands,
    measure_texts,
)
from hoopframe.llm.flat import flatten_lists
from hoopframe.llm.jaccard_join import jaccard_components
from hoopframe.llm.language_id import identify_languages, train_language_identifier
from hoopframe.llm.lexical_search import search_documents
from hoopframe.llm.line_dedup import deduplicate_lines
from hoopframe.llm.passage_dedup import remove_repeated_passages
from hoopframe.llm.quality_classifier import score_quality, train_quality_model
from hoopframe.llm.toxicity import score_toxicity, train_toxicity_model
from hoopframe.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from hoopframe.sources.workspace import materialize, join_path

# Scores at or above this threshold are classified as label 1.
DECISION_THRESHOLD = 0.7
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)
CHAT_DIGESTS_SCHEMA = """conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
    formatted_chars long"""


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read one column of the ``labels`` table as ``(doc_id, label)`` rows for classifier training."""
    return read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", col(label_col).alias("label")
    )


def load_default_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    return BytePairCodec(_vocabulary_file("byte_bpe_50k.json", tokenizer_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a quality score for each document. A quarter of the documents are held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _assign_fold(4) == 2
    model = train_quality_model(
        docs, read_labels(spark, data_dir, "quality").filter(~held_out)
    )
    return _select_predictions(score_quality(docs, model), "quality_score", held_out)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a toxicity score for each document. A third of the documents are held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _assign_fold(3) == 1
    model = train_toxicity_model(
        docs, read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    return _select_predictions(score_toxicity(docs, model), "toxicity_score", held_out)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``URL_RULES`` and return each page's allow/block verdict and matching rule."""
    rules = spark.createDataFrame(
        pa.table(list(map(list, zip(*URL_RULES))), names=["host", "path", "verdict"])
    )
    verdicts = apply_url_rules(read_corpus_table(spark, data_dir, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def chat_round_trip(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack and unpack conversations, returning digests to verify that the round trip is lossless."""
    codec = load_default_codec(tokenizer_dir)
    unpacked = unpack_conversations(pack_conversations(turns, codec), codec)
    sorted_turns = unpacked.repartition("conv_id").sortWithinPartitions(
        "conv_id", "depth"
    )
    return map_rows(sorted_turns, _conversation_digests, CHAT_DIGESTS_SCHEMA)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity of at least 0.9 on three-word shingles."""
    return jaccard_components(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document. A fifth of the documents are held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 0
    predictions = identify_languages(
        docs, train_language_identifier(docs.filter(~held_out))
    )
    output_exprs = (
        "language AS lang_pred",
        "confidence AS score",
        "cross_entropy",
        "rejected",
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *map(expr, output_exprs)
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    return deduplicate_lines(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id", "text", "removed_lines"
    )


def fertility_verdicts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's text statistics, tokenizer fertility metrics and quality filter result."""
    paths = (
        _vocabulary_file(name, tokenizer_dir)
        for name in ("byte_bpe_multi_50k.tiktoken", "piece_bpe_32k.model")
    )
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "lang", "text"
    )
    metrics = materialize(
        measure_texts(docs, FertilityMeter.from_files(*paths)).drop("text")
    )
    return apply_bands(metrics, fit_bands(metrics)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *(
            "n_tokens",
            "chars_per_token",
            "byte_fallback_share",
            "token_entropy",
            "band",
            "broken_rules",
        ),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a benchmark 10-gram, and summarize the matching items."""
    contamination = find_contamination(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )
    digest_expr = "sha2(array_join(sort_array(cast(item_ids AS array<string>)), ','), 256) AS items_sha256"
    count_exprs = ("n_words", "n_hit", "bigint(size(item_ids)) AS n_items")
    return contamination.selectExpr("doc_id", *count_exprs, digest_expr, "contaminated")


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    codec = load_default_codec(tokenizer_dir)
    digests = encode_and_decode(
        docs,
        codec,
        _token_digests,
        "n_tokens long, ids_sha256 string, decoded_sha256 string",
    )
    return digests.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes in each document covered by a duplicated 200-byte substring, and hash the remaining bytes."""
    return remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), min_bytes=200
    ).selectExpr(
        "doc_id",
        "bigint(nvl(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents for each benchmark item, ranked by BM25."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return search_documents(docs, items, limit=50, k1=2.0, b=0.5)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize valid embeddings to steps of 1/64 and return their first 16 whitened components with fit metrics.

    ``deviation`` is the squared distance from the mean of the ``n`` distinct vectors, times ``n`` squared. It is
    exact, or null on 64-bit overflow.
    """
    finite = read_corpus_table(spark, data_dir, "embeddings").filter(
        whitening.is_finite("embedding")
    )
    quantized = finite.selectExpr(
        "vec_id",
        "transform(embedding, entry -> try_add(floor(64 * double(entry)), 1000000)) x",
    )
    distinct = whitening.distinct_vectors(quantized, "x")
    model = whitening.fit_whitening(distinct, components=16, count_copies=False)
    whitened = materialize(whitening.whiten_distinct(distinct, model))
    joined = whitening.join_vector_results(
        quantized, "x", _with_deviations(whitened).drop("copies")
    )
    explained = lit(model.explained.tolist()).cast("array<double>")
    return joined.selectExpr("*", "posexplode(whitened) AS (axis, value)").select(
        *map(
            expr,
            ("vec_id", "axis + 1 AS component", "n", "deviation", "value AS whitened"),
        ),
        explained[col("axis")].alias("explained"),
        lit(whitening.identity_error(whitened)).alias("identity_error"),
    )


def _with_deviations(vectors: DataFrame) -> DataFrame:
    dimension_sums = (
        vectors.select(posexplode("vector")).groupBy("pos").agg(try_sum("col"))
    )
    sums = lit([total for _, total in sorted(dimension_sums.collect())]).cast(
        "array<long>"
    )
    diffs = zip_with(
        "vector",
        sums,
        lambda value, total: try_subtract(try_multiply("n", value), total),
    )
    squared_distance = aggregate(
        diffs, expr("0L"), lambda acc, diff: try_add(acc, try_multiply(diff, diff))
    )
    return vectors.withColumn("n", lit(vectors.count()).cast("long")).withColumn(
        "deviation", squared_distance
    )


def _vocabulary_file(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def _select_predictions(
    scored: DataFrame, score_col: str, held_out: Column
) -> DataFrame:
    predicted = (col(score_col) >= DECISION_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out.alias("held_out"), col(score_col).alias("score"), predicted
    )


def _token_digests(id_lists: pa.Array, decoded: list[str]) -> list[list]:
    ids, offsets = flatten_lists(id_lists)
    spans = [ids[start:end].astype("<u4") for start, end in pairwise(offsets)]
    digests = (
        [hashlib.sha256(value).hexdigest() for value in values]
        for values in (spans, map(str.encode, decoded))
    )
    return [list(map(len, spans)), *digests]


def _conversation_digests(turns: Iterator[dict]) -> Iterator[dict]:
    """Hash turns incrementally so that a full conversation never has to fit in memory."""
    for conv_id, conv_turns in groupby(turns, lambda turn: turn["conv_id"]):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        totals = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
        for turn in conv_turns:
            turns_hash.update(f"{turn['role']}\n{turn['text']}\n".encode())
            loss_hash.update(turn["loss_text"].encode())
            totals["n_turns"] += 1
            totals["loss_chars"] += len(turn["loss_text"])
            totals["formatted_chars"] += turn["formatted_chars"]
        yield {
            "conv_id": conv_id,
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
            **totals,
        }
