"""Exact search over older messages, using an inverted index with upper-bound pruning.

Each vector lists its terms from most to least frequent, and ``length`` is the prefix norm up to each term. Cosine
similarity is at most the product of the two prefix norms at the rarest word that the messages share. Each posting
list is sorted by descending prefix norm and split into tiers that double in size. Questions scan the top tiers
first, which raises their score thresholds (``floor``), and skip later tiers whose upper bound is too low.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopframe.operators.earlier_matches import SCORE_ROUNDING_SCALE, CrossBlockSearch
from hoopframe.operators.joins import join_skewed
from hoopframe.operators.ranking import number_rows
from hoopframe.sources.workspace import materialize

FIRST_TIER_ENTRIES = 4
# Number of tiers scanned between score threshold updates.
TIERS_AT_ONCE = 3
# True if the upper bound exceeds the score threshold, or allows a tie that a more recent message would win.
MAY_IMPROVE = f"""length * longest > floor + {0.1 / SCORE_ROUNDING_SCALE}
    OR length * longest > floor - {1 / SCORE_ROUNDING_SCALE} AND floor_place < least(last, start)"""


def search_by_words(older: CrossBlockSearch, found: DataFrame) -> DataFrame:
    """Refine ``found`` into the exact top matches across all older messages."""
    terms = older.entries.selectExpr(
        "conv_id", "first", "element_at(copies, -1).place AS last", "inline(vector)"
    )
    ranked_terms = number_rows(
        terms, ["conv_id", "word"], ["length DESC", "first"], "nth"
    )
    tier_expr = f"length(bin(1 + (nth - 1) DIV {FIRST_TIER_ENTRIES})) - 1 AS tier"
    postings = materialize(
        ranked_terms.selectExpr(
            "conv_id", "word", tier_expr, "first", "last", "length AS longest"
        )
    )
    for batch in range(
        postings.selectExpr("nvl(max(tier), -1)").first()[0] // TIERS_AT_ONCE + 1
    ):
        pairs = candidates(
            older.open_questions(found),
            postings.filter(f"tier DIV {TIERS_AT_ONCE} = {batch}"),
        )
        found = older.improve(found, _score_pairs(pairs, older))
    return found


def candidates(questions: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the distinct question-entry pairs that remain after upper-bound pruning."""
    tier_keys = ["conv_id", "word", "tier"]
    tier_bounds = postings.groupBy(*tier_keys).agg(
        F.max("longest").alias("longest"), F.max("last").alias("last")
    )
    question_terms = questions.selectExpr("*", "inline(vector)").drop(
        "vector", "weight"
    )
    candidate_tiers = (
        join_skewed(question_terms, tier_bounds, ["conv_id", "word"])
        .filter(MAY_IMPROVE)
        .drop("longest", "last")
    )
    candidate_postings = (
        join_skewed(candidate_tiers, postings, tier_keys)
        .filter("first < start")
        .filter(MAY_IMPROVE)
    )
    return candidate_postings.select("conv_id", "message_id", "first").distinct()


def _score_pairs(pairs: DataFrame, older: CrossBlockSearch) -> DataFrame:
    entry_weights = older.entries.selectExpr(
        "conv_id", "first", "map_from_arrays(vector.word, vector.weight) AS weights"
    )
    joined = join_skewed(
        join_skewed(pairs, entry_weights, ["conv_id", "first"]),
        older.questions,
        ["conv_id", "message_id"],
    )
    cosine_expr = "aggregate(vector, 0D, (total, term) -> total + term.weight * nvl(weights[term.word], 0))"
    score_expr = f"rint({cosine_expr} * {SCORE_ROUNDING_SCALE}D) / {SCORE_ROUNDING_SCALE}D AS score"
    return joined.selectExpr("conv_id", "message_id", "start", "first", score_expr)
