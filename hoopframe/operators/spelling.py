"""Spelling suggestions for player names, using a fuzzy join that finds every match within an edit distance of two."""

from __future__ import annotations

from itertools import combinations, product

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lower, pandas_udf, regexp_replace, trim

from hoopframe.operators.joins import broadcast_if_small, join_skewed, spread
from hoopframe.operators.requests import mentions, select_players
from hoopframe.session import register_pickle_by_value
from hoopframe.sources.workspace import materialize

register_pickle_by_value(__name__)

MAX_EDIT_DISTANCE = 2
NUM_SEGMENTS = 5
# Up to this many stored names per segment key are compared directly with every query name that shares the key.
HOT_KEY_THRESHOLD = 64


def suggest_names(calls: DataFrame, stats: DataFrame) -> DataFrame:
    """Suggest the closest stored name, if any is close enough, for each name in the call log that has no statistics.

    Distances are computed on normalised names. Ties are broken by highest row count, then by name.
    """
    call_counts = (
        mentions(calls).distinct().groupBy("player").agg(expr("count(*) AS calls"))
    )
    stat_counts = (
        select_players(stats).groupBy("player").agg(expr("count(*) AS stat_rows"))
    )
    names = materialize(
        with_normalised_name(stat_counts.join(call_counts, "player", "full"))
    )

    unknown = names.where("stat_rows IS NULL")
    known = names.where("stat_rows IS NOT NULL").groupBy(expr("folded AS stored"))
    known = known.agg(expr("min(struct(-stat_rows, player)) AS spelling"))
    matches = find_fuzzy_matches(
        unknown.select("folded").distinct(), known.select("stored")
    )
    best_matches = join_skewed(matches, known, "stored").groupBy("folded")
    best_matches = best_matches.agg(expr("min(struct(distance, spelling)) AS best"))
    return join_skewed(unknown, best_matches, "folded", "left").selectExpr(
        "player AS asked",
        "calls",
        "best.spelling.player AS suggestion",
        "best.distance",
    )


def with_normalised_name(names: DataFrame) -> DataFrame:
    """Add ``folded``: the lowercased ``player`` with accents, asterisks and extra spaces removed."""
    stripped = regexp_replace(
        pandas_udf(_normalise_nfd, "string")("player"), r"[\p{M}*]", ""
    )
    return names.withColumn("folded", trim(regexp_replace(lower(stripped), " +", " ")))


def _normalise_nfd(names: pd.Series) -> pd.Series:
    return names.str.normalize("NFD")


def find_fuzzy_matches(queries: DataFrame, stored: DataFrame) -> DataFrame:
    """Return every (``folded``, ``stored``) pair within two edits, with its ``distance``. May contain duplicates.

    Each stored string is split into five segments. Two edits affect at most two of them, so masking those two
    gives a blocking key that can also be derived from the query. Only strings that share a key are compared.
    Hot keys fall back to symmetric delete matching, which deletes up to two characters on both sides. This
    generates more keys but distinguishes strings that differ at any position.
    """
    unedited_patterns = [
        (first, second, 0, 0) for first, second in combinations(range(NUM_SEGMENTS), 2)
    ]
    stored_keys = _generate_segment_keys(stored, "stored", unedited_patterns)
    query_keys = _generate_segment_keys(queries, "folded", _generate_edit_patterns())

    hot_keys = materialize(
        stored_keys.groupBy("key")
        .count()
        .where(f"count > {HOT_KEY_THRESHOLD}")
        .select("key")
    )
    if hot_keys.isEmpty():
        pairs = _join_on_blocking_key(query_keys, stored_keys)
    else:
        hot_keys = broadcast_if_small(hot_keys)
        segment_key_pairs = _join_on_blocking_key(
            query_keys, join_skewed(stored_keys, hot_keys, "key", "left_anti")
        )
        query_deletion_keys = _generate_deletion_keys(
            join_skewed(query_keys, hot_keys, "key", "left_semi"), "folded"
        )
        stored_deletion_keys = _generate_deletion_keys(
            join_skewed(stored_keys, hot_keys, "key", "left_semi"), "stored"
        )
        pairs = segment_key_pairs.unionByName(
            _join_on_blocking_key(query_deletion_keys, stored_deletion_keys)
        )
    distance_sql = f"levenshtein(folded, stored, {MAX_EDIT_DISTANCE}) AS distance"
    return pairs.selectExpr("folded", "stored", distance_sql).where("distance >= 0")


def _join_on_blocking_key(query_keys: DataFrame, stored_keys: DataFrame) -> DataFrame:
    # Spark's size estimates ignore how many keys each string explodes into, so hint a sort-merge join to prevent a broadcast.
    return join_skewed(query_keys, stored_keys.hint("merge"), "key")


def _generate_edit_patterns() -> list[tuple[int, int, int, int]]:
    """List the pairs of segments that the edits may affect, with each segment's change in length."""
    across_segments = [
        (*pair, *deltas)
        for pair in combinations(range(NUM_SEGMENTS), 2)
        for deltas in product((-1, 0, 1), repeat=2)
    ]
    in_first_segment = [(0, 1, delta, 0) for delta in (-2, 2)]
    in_later_segment = [
        (0, segment, 0, delta)
        for segment in range(1, NUM_SEGMENTS)
        for delta in (-2, 2)
    ]
    return across_segments + in_first_segment + in_later_segment


def _generate_segment_keys(
    df: DataFrame, text_col: str, patterns: list[tuple[int, int, int, int]]
) -> DataFrame:
    """Generate a blocking ``key`` per pattern by hashing the original length, masked segment indices and unmasked text."""
    patterns_sql = ", ".join(
        f"struct({a} AS one, {b} AS two, {x} AS grown_one, {y} AS grown_two)"
        for a, b, x, y in patterns
    )

    def offset_sql(segment: str) -> str:
        return f"int(size * ({segment}) DIV {NUM_SEGMENTS})"

    prefix_sql = f"substr({text_col}, 1, {offset_sql('one')})"
    middle_sql = f"substr({text_col}, {offset_sql('one + 1')} + grown_one + 1, {offset_sql('two')} - {offset_sql('one + 1')})"
    suffix_sql = (
        f"substr({text_col}, {offset_sql('two + 1')} + grown_one + grown_two + 1)"
    )
    return (
        spread(df)
        .selectExpr(text_col, f"length({text_col}) AS length")
        .selectExpr("*", f"inline(array({patterns_sql}))")
        .selectExpr("*", "length - grown_one - grown_two AS size")
        .where("size >= 0")
        .selectExpr(
            text_col,
            f"xxhash64(size, one, two, {prefix_sql}, {middle_sql}, {suffix_sql}) AS key",
        )
    )


def _generate_deletion_keys(df: DataFrame, text_col: str) -> DataFrame:
    """Generate a blocking ``key`` for each distinct variant with at most two characters deleted."""
    variants = (
        spread(df, text_col)
        .selectExpr(text_col, f"{text_col} AS rest", "1 AS cut")
        .distinct()
    )
    for _ in range(MAX_EDIT_DISTANCE):
        # Deletions are applied left to right; the position just past the end is a no-op.
        variants = variants.selectExpr(
            text_col, "rest", "explode(sequence(cut, length(rest) + 1)) AS cut"
        )
        variants = variants.withColumn(
            "rest", expr("concat(substr(rest, 1, cut - 1), substr(rest, cut + 1))")
        )
    return variants.selectExpr(text_col, "xxhash64(rest) AS key").distinct()
