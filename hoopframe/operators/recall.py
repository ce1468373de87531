"""Long-term memory for the assistant: retrieve the most similar earlier messages in each question's conversation.

Messages are scored by cosine similarity of TF-IDF vectors or stored embeddings. There is no age cutoff.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from hoopframe.functions.text import words
from hoopframe.operators.earlier_matches import rank_earlier_matches
from hoopframe.operators.joins import broadcast_if_small, join_skewed, spread
from hoopframe.operators.vector_index import as_matrix, search_by_vectors
from hoopframe.operators.word_index import search_by_words
from hoopframe.session import register_pickle_by_value
from hoopframe.sources.tables import ValidationResult
from hoopframe.sources.workspace import materialize

register_pickle_by_value(__name__)

DEFAULT_RECALL_LIMIT = 3
TARGET_VECTOR_RECALL = 0.95
QUESTION_BATCH_SIZE = 64
MESSAGE_COLUMNS = ("conv_id", "message_id", "sent_at", "is_question")

# English function words and chat fillers, which carry no information about a message's topic.
STOP_WORDS = """a about again an and any anything are as at be by can could did do does for from had has have hello
    here hi how i in is it me no of ok okay on one or other our please quick same thanks that the their there
    this to was we were what when where which who will with would yes you your""".split()


def recall_messages(
    messages: DataFrame, limit: int = DEFAULT_RECALL_LIMIT
) -> DataFrame:
    """For each user message, return the earlier messages in its conversation with the highest TF-IDF cosine ``score``.

    Each message is a set of terms, excluding stop words, weighted by ``ln(1 + message count / document frequency)``.
    Ties go to the more recent message, and messages that share no term with the question are never returned.
    Results match an exhaustive comparison, regardless of conversation length.
    """
    corpus = messages.filter("content IS NOT NULL").selectExpr(
        "*", "role <=> 'user' AS is_question"
    )
    corpus = spread(
        corpus.select(*MESSAGE_COLUMNS, "content").distinct(), "message_id"
    ).withColumn("words", words("content"))
    corpus = materialize(
        corpus.selectExpr(
            *MESSAGE_COLUMNS,
            f"filter(words, word -> word NOT IN {tuple(STOP_WORDS)}) AS words",
        )
    )
    corpus = (
        corpus.select(*MESSAGE_COLUMNS)
        .distinct()
        .join(_build_tfidf_vectors(corpus), "message_id")
    )
    return rank_earlier_matches(
        corpus, _tfidf_cosines, search_by_words, limit, above=0.0
    )


def validate_embeddings(
    embeddings: DataFrame, dimensions: int | None = None
) -> ValidationResult:
    """Split embeddings into accepted rows with their L2 norm (``length``) and rejected rows with a ``reason``.

    A valid embedding has ``dimensions`` elements (by default the most common size) and a finite, non-zero norm.
    """
    if dimensions is None:
        dimensions = embeddings.selectExpr(
            "nvl(mode(nullif(array_size(embedding), 0), true), 0)"
        ).first()[0]
    norm_sql = (
        "sqrt(aggregate(embedding, 0D, (total, x) -> total + double(x) * x)) AS length"
    )
    reason_sql = f"""CASE WHEN embedding IS NULL THEN 'missing' WHEN size(embedding) <> {int(dimensions)} THEN 'other_size'
                      WHEN length = 0 THEN 'all_zeros'
                      WHEN (length < double('inf')) IS NOT TRUE THEN 'not_finite' END AS reason"""
    checked = embeddings.selectExpr("message_id", "embedding", norm_sql, reason_sql)
    return ValidationResult(
        checked.filter("reason IS NULL").drop("reason"),
        checked.filter("reason IS NOT NULL").drop("length"),
    )


def recall_by_embedding(
    messages: DataFrame,
    embeddings: DataFrame,
    limit: int = DEFAULT_RECALL_LIMIT,
    dimensions: int | None = None,
    recall: float = TARGET_VECTOR_RECALL,
) -> DataFrame:
    """Like ``recall_messages``, but score by embedding cosine similarity, which also matches related words.

    Only messages whose embedding passes ``validate_embeddings`` are included. Conversations of up to 4,096
    messages are searched exactly. Longer ones use an approximate index that finds older matches at roughly the
    target ``recall``, as measured in each run; scores are always exact. With ``recall=1`` every pair is scored
    instead, which is exact but quadratic in conversation length.
    """
    corpus = (
        messages.selectExpr("*", "role <=> 'user' AS is_question")
        .select(*MESSAGE_COLUMNS)
        .distinct()
    )
    corpus = spread(
        corpus.join(validate_embeddings(embeddings, dimensions).accepted, "message_id"),
        "message_id",
    )
    corpus = corpus.selectExpr(
        *MESSAGE_COLUMNS, "transform(embedding, x -> x / length) AS vector"
    )
    return rank_earlier_matches(
        corpus,
        _vector_cosines,
        partial(search_by_vectors, recall=recall),
        limit,
        above=-np.inf,
    )


def _vector_cosines(questions: pa.Array, messages: pa.Array) -> Iterator[np.ndarray]:
    for offset in range(0, len(questions), QUESTION_BATCH_SIZE):
        yield from as_matrix(questions.slice(offset, QUESTION_BATCH_SIZE)) @ as_matrix(
            messages
        ).T


def _build_tfidf_vectors(corpus: DataFrame) -> DataFrame:
    """Build a unit ``vector`` per message: hashed terms, most frequent first, with their weights and prefix norms."""
    message_terms = corpus.selectExpr(
        "message_id",
        "explode(array_distinct(transform(words, word -> xxhash64(word)))) AS word",
    )
    idf_weights = materialize(
        message_terms.groupBy("word").agg(
            expr(f"ln(1 + {corpus.count()}L / count(*)) AS weight")
        )
    )
    sum_squares_sql = "sum(weight * weight) OVER (PARTITION BY message_id ORDER BY weight, word ROWS UNBOUNDED PRECEDING)"
    weighted_terms = join_skewed(
        message_terms, broadcast_if_small(idf_weights), "word"
    ).selectExpr("*", f"sqrt({sum_squares_sql}) AS length")
    vectors = weighted_terms.groupBy("message_id").agg(
        expr("sort_array(collect_list(struct(weight, word, length))) AS terms"),
        F.max("length").alias("whole"),
    )
    unit_vector_sql = "transform(terms, t -> struct(t.word AS word, t.weight / whole AS weight, t.length / whole AS length))"
    return vectors.selectExpr("message_id", f"{unit_vector_sql} AS vector")


def _tfidf_cosines(questions: pa.Array, messages: pa.Array) -> Iterator[np.ndarray]:
    """Yield each question's cosine scores, accumulating dot products over an inverted index of the messages."""
    message_terms, message_weights, _ = (
        field.to_numpy() for field in messages.flatten().flatten()
    )
    sort_order = np.argsort(message_terms, kind="stable")
    message_indices = np.repeat(
        np.arange(len(messages)), messages.value_lengths().to_numpy()
    )[sort_order]
    message_terms = message_terms[sort_order]
    message_weights = message_weights[sort_order]
    query_terms, query_weights, _ = (
        field.to_numpy() for field in questions.flatten().flatten()
    )
    posting_ranges = zip(
        np.searchsorted(message_terms, query_terms),
        np.searchsorted(message_terms, query_terms, "right"),
        query_weights,
    )
    for num_terms in questions.value_lengths().to_pylist():
        scores = np.zeros(len(messages))
        for start, end, query_weight in islice(posting_ranges, num_terms):
            scores[message_indices[start:end]] += (
                query_weight * message_weights[start:end]
            )
        yield scores
