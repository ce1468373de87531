"""Find the most similar earlier messages for each question, using tasks of bounded size.

Each conversation is partitioned into blocks of consecutive messages. A question is first scored within its own
block, which fully handles short conversations and sets its ``floor``: the score an older message has to beat. In
long conversations, older messages with identical vectors are then grouped and searched through a content-based
index that does not depend on message age.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, unix_micros, xxhash64

from hoopframe.operators.joins import join_skewed, spread
from hoopframe.operators.ranking import number_rows, top_n_per_group
from hoopframe.session import GROUP_ROWS, register_pickle_by_value
from hoopframe.sources.workspace import materialize

register_pickle_by_value(__name__)

# Takes question vectors and message vectors, and yields each question's cosine similarity to every message.
CosineFn = Callable[[pa.Array, pa.Array], Iterator[np.ndarray]]

MESSAGES_PER_BLOCK = 4096
# Maximum number of messages with the same vector that one index entry represents.
MAX_COPIES_PER_ENTRY = 256
# Scores are rounded to the nearest 1 / scale, so that those differing only due to summation order can tie.
SCORE_ROUNDING_SCALE = 1e12
MATCH_ORDER = ("score DESC", "recalled DESC")
MATCH_SCHEMA_TEMPLATE = """conv_id {conv_id}, message_id {message_id}, score double,
    recalled struct<place: int, message_id: {message_id}, sent_at: long>"""


@dataclass(frozen=True)
class CrossBlockSearch:
    """Inputs for searching across blocks in long conversations.

    ``questions`` has ``conv_id``, ``message_id``, ``vector`` and ``start``, the first position in its block. Each row
    of ``entries`` has a ``vector`` and its ``copies``, and is keyed by ``conv_id`` and its ``first`` position.
    """

    questions: DataFrame
    entries: DataFrame
    limit: int
    above: float

    def open_questions(self, matches_df: DataFrame) -> DataFrame:
        """Return the questions whose matches can still improve, with the ``floor`` and ``floor_place`` to beat."""
        cutoffs_df = matches_df.filter(col("rank") == self.limit)
        cutoffs_df = cutoffs_df.selectExpr(
            "message_id", "score AS floor", "recalled.place AS floor_place"
        )
        defaults = {
            "floor": coalesce("floor", lit(self.above)),
            "floor_place": coalesce("floor_place", "start"),
        }
        questions_df = self.questions.join(
            cutoffs_df, "message_id", "left"
        ).withColumns(defaults)
        return questions_df.filter("floor < 1 OR floor_place < start")

    def improve(self, matches_df: DataFrame, scored_pairs_df: DataFrame) -> DataFrame:
        """Merge scored question-entry pairs into ``matches_df`` and return the top matches for each question."""
        latest_copies_sql = f"slice(reverse(filter(copies, copy -> copy.place < start)), 1, {int(self.limit)})"
        joined_df = join_skewed(
            scored_pairs_df, self.entries.drop("vector"), ["conv_id", "first"]
        )
        new_matches_df = joined_df.selectExpr(
            "conv_id",
            "message_id",
            "score",
            f"explode({latest_copies_sql}) AS recalled",
        )
        candidates_df = (
            top_n_per_group(new_matches_df, ["message_id"], MATCH_ORDER, self.limit)
            .unionByName(matches_df)
            .drop("rank")
            .distinct()
        )
        return materialize(
            top_n_per_group(candidates_df, ["message_id"], MATCH_ORDER, self.limit)
        )


def rank_earlier_matches(
    messages_df: DataFrame,
    cosine_fn: CosineFn,
    search_fn: Callable[[CrossBlockSearch, DataFrame], DataFrame],
    limit: int,
    above: float,
) -> DataFrame:
    """Rank each question's top ``limit`` earlier messages that score over ``above``. Ties go to the later message.

    ``messages_df`` has the columns ``conv_id``, ``message_id``, ``sent_at``, ``is_question`` and ``vector``.
    ``search_fn`` refines the matches from a question's own block with matches from earlier blocks.
    """
    block_size = min(MESSAGES_PER_BLOCK, GROUP_ROWS.value(messages_df.sparkSession))
    messages_df = materialize(
        messages_df.filter("conv_id IS NOT NULL").withColumn(
            "sent_at", unix_micros("sent_at")
        )
    )
    messages_df = number_rows(
        messages_df, ["conv_id"], ["sent_at", "message_id"], "place"
    )
    messages_df = materialize(
        messages_df.selectExpr("*", f"place - (place - 1) % {block_size} AS start")
    )
    matches_df = top_n_per_group(
        _score_blocks(messages_df, cosine_fn, limit, above),
        ["message_id"],
        MATCH_ORDER,
        limit,
    )
    questions_df = messages_df.filter("is_question AND start > 1").select(
        "conv_id", "message_id", "vector", "start"
    )
    if limit > 0 and not questions_df.isEmpty():
        matches_df = search_fn(
            CrossBlockSearch(
                questions_df,
                _build_index_entries(messages_df, questions_df),
                limit,
                above,
            ),
            materialize(matches_df),
        )
    recalled_exprs = (
        "recalled.message_id AS recalled_id",
        "timestamp_micros(recalled.sent_at) AS recalled_at",
    )
    return matches_df.selectExpr(
        "conv_id", "message_id", "rank", *recalled_exprs, "score"
    )


def _build_index_entries(messages_df: DataFrame, questions_df: DataFrame) -> DataFrame:
    upper_bounds_df = questions_df.groupBy("conv_id").agg(F.max("start").alias("end"))
    earlier_df = (
        join_skewed(messages_df, upper_bounds_df, "conv_id")
        .filter("place < end")
        .withColumn("content", xxhash64("vector"))
    )
    numbered_df = number_rows(
        materialize(earlier_df), ["conv_id", "content"], ["place"], "nth"
    )
    copies_agg = expr(
        "sort_array(collect_list(struct(place, message_id, sent_at))) AS copies"
    )
    entries_df = numbered_df.groupBy(
        "conv_id", "vector", expr(f"(nth - 1) DIV {MAX_COPIES_PER_ENTRY}")
    ).agg(copies_agg)
    return materialize(
        entries_df.selectExpr("conv_id", "copies[0].place AS first", "vector", "copies")
    )


def _score_blocks(
    messages_df: DataFrame, cosine_fn: CosineFn, limit: int, above: float
) -> DataFrame:
    """Return each question's top matches among the earlier messages in its own block."""

    def score_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        questions = block.filter(block["is_question"])
        earlier_counts = np.searchsorted(
            block["place"].to_numpy(), questions["place"].to_numpy()
        )
        similarities = cosine_fn(
            questions["vector"].combine_chunks(), block["vector"].combine_chunks()
        )
        question_rows = []
        match_rows = []
        match_scores = []
        for question_idx, (earlier_count, scores) in enumerate(
            zip(earlier_counts, similarities)
        ):
            scores = (
                np.rint(scores[:earlier_count] * SCORE_ROUNDING_SCALE)
                / SCORE_ROUNDING_SCALE
            )
            top_indices = _top_k_indices(scores, above, limit)
            question_rows += [question_idx] * len(top_indices)
            match_rows += top_indices.tolist()
            match_scores += scores[top_indices].tolist()
        question_rows = questions.select(["conv_id", "message_id"]).take(
            np.array(question_rows, np.int64)
        )
        match_rows = (
            block.select(["place", "message_id", "sent_at"])
            .to_struct_array()
            .take(np.array(match_rows, np.int64))
        )
        return question_rows.append_column(
            "score", pa.array(match_scores, pa.float64())
        ).append_column("recalled", match_rows)

    block_keys = ("conv_id", "start")
    return (
        spread(messages_df, *block_keys)
        .groupBy(*block_keys)
        .applyInArrow(
            score_block, MATCH_SCHEMA_TEMPLATE.format(**dict(messages_df.dtypes))
        )
    )


def _top_k_indices(scores: np.ndarray, threshold: float, limit: int) -> np.ndarray:
    """Return the indices of the ``limit`` highest scores over ``threshold``. Ties go to the higher index."""
    indices = np.flatnonzero(scores > threshold)
    if len(indices) > limit > 0:
        indices = indices[
            scores[indices] >= np.partition(scores[indices], -limit)[-limit]
        ]
    return indices[np.argsort(scores[indices], kind="stable")[::-1][:limit]]
