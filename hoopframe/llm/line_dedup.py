"""Exact and near-duplicate line removal across a corpus, using only DataFrame operations.

MinHash LSH generates candidate pairs, exact Jaccard similarity verifies them, and union-find groups the matches
into connected components, keeping one line per component. To avoid an all-pairs comparison, the lines in a bucket
are verified against a single pivot, which resolves most of them. Lines still in different components are then
matched on their shingle differences from the pivot, so no match within a bucket is missed.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    coalesce,
    explode_outer,
    expr,
    lit,
    ltrim,
    posexplode,
    split,
    xxhash64,
)

from hoopframe.llm.columns import (
    as_fraction,
    document_key,
    materialize_and_cleanup,
    enrich_by_key,
)
from hoopframe.llm.minhash import band_buckets, shingle_lists
from hoopframe.llm.rival_search import find_candidate_pairs
from hoopframe.llm.union_find import add_links, find_roots, with_root
from hoopframe.operators.joins import broadcast_if_small, join_skewed, spread

INLINE_WHITESPACE = " \t\v\f\r"


def deduplicate_lines(
    docs: DataFrame, threshold: float = 0.8, shingle_size: int = 9, bands: int = 8
) -> DataFrame:
    """Remove duplicate lines from ``text`` and add their zero-based positions as ``removed_lines``.

    Two lines match if their sets of ``shingle_size``-character shingles have a Jaccard similarity of at least
    ``threshold``. With the default bands, recall is about 98% at similarity 0.8, over 99.9% at 0.9, and 100% for
    exact duplicates. Each connected component keeps its first line in the document with the lowest id; null ids
    sort last. Lines and shingles are identified by 64-bit hashes.

    Lines are split on ``\\n``, and blank lines are never removed. A null text stays null, and a text with all its
    lines removed becomes empty. Rows with the same id and text count as one document and all get the same
    result. Empty input produces empty output. Each text is loaded in full and must fit in a task's memory.
    """
    ratio = as_fraction(threshold)
    keyed_docs = docs.select(document_key(), "text")
    lines = keyed_docs.select(
        "document", posexplode(split("text", "\n")).alias("position", "line")
    )
    lines = lines.withColumn("line_id", xxhash64("line"))
    signatures = materialize_and_cleanup(
        band_buckets(
            lines.filter(ltrim("line", lit(INLINE_WHITESPACE)) != ""),
            shingle_size,
            bands,
        )
    )
    pivot_pairs = materialize_and_cleanup(_assign_bucket_pivots(signatures))

    candidate_lines = lines.join(
        broadcast_if_small(
            materialize_and_cleanup(_find_candidate_lines(signatures, pivot_pairs))
        ),
        "line_id",
    )
    occurrences = materialize_and_cleanup(
        candidate_lines.selectExpr(
            "document", "position", "line_id", "if(compared, line, NULL) AS line"
        )
    )
    line_texts = (
        occurrences.dropna(subset="line")
        .groupBy("line_id")
        .agg(any_value("line").alias("line"))
    )

    differences = materialize_and_cleanup(
        _with_shingle_differences(pivot_pairs, line_texts, shingle_size)
    )
    roots = find_roots(_verify_pivot_pairs(differences, ratio))
    line_changes = materialize_and_cleanup(
        _compute_changes_and_margins(with_root(differences, roots, "line_id"), ratio)
    )
    weight = sum(ratio.as_integer_ratio())
    roots = add_links(
        roots,
        _verify_candidate_pairs(
            find_candidate_pairs(line_changes, weight), line_changes, weight
        ),
    )

    duplicate_positions = _find_duplicate_positions(
        with_root(occurrences.drop("line"), roots, "line_id")
    )
    return _remove_lines(enrich_by_key(docs, document_key(), duplicate_positions))


def _assign_bucket_pivots(signatures: DataFrame) -> DataFrame:
    """Pair each line with the ``pivot`` of each of its buckets: the member with the largest total shared-bucket size."""
    members = signatures.select("line_id", explode_outer("buckets").alias("bucket"))
    shared_buckets = materialize_and_cleanup(
        members.groupBy("bucket").agg(expr("count(*) AS size")).filter("size > 1")
    )
    members = members.join(broadcast_if_small(shared_buckets), "bucket")
    members = materialize_and_cleanup(
        members.selectExpr(
            "bucket", "line_id", "sum(size) OVER (PARTITION BY line_id) AS company"
        )
    )
    pivots = members.groupBy("bucket").agg(
        expr("max(struct(company, line_id)).line_id AS pivot")
    )
    return (
        join_skewed(members, pivots, "bucket")
        .filter("line_id <> pivot")
        .select("pivot", "line_id")
        .distinct()
    )


def _find_candidate_lines(signatures: DataFrame, pivot_pairs: DataFrame) -> DataFrame:
    """Return the removal candidates: exact duplicates, and lines that need a similarity check (flagged ``compared``)."""
    candidates = pivot_pairs.selectExpr(
        "explode(array(pivot, line_id)) AS line_id", "true AS compared"
    )
    exact_duplicates = signatures.filter("copies > 1").selectExpr("line_id", "false")
    return (
        candidates.union(exact_duplicates)
        .groupBy("line_id")
        .agg(F.max("compared").alias("compared"))
    )


def _with_shingle_differences(
    pairs: DataFrame, line_texts: DataFrame, shingle_size: int
) -> DataFrame:
    """Add ``pivot_size`` and the shingles found only in the pivot (``missing``) or only in the line (``extra``)."""
    pairs_with_text = join_skewed(
        join_skewed(pairs, line_texts, "line_id"),
        line_texts.toDF("pivot", "pivot_line"),
        "pivot",
    )
    key_columns = ("pivot", "line_id")
    shingles = shingle_lists(
        spread(pairs_with_text, *key_columns),
        key_columns,
        ["line", "pivot_line"],
        shingle_size,
    )
    return shingles.selectExpr(
        *key_columns, "line AS own", "array_distinct(pivot_line) AS base"
    ).selectExpr(
        *key_columns,
        "size(base) AS pivot_size",
        "array_except(base, own) AS missing",
        "array_except(own, base) AS extra",
    )


def _verify_pivot_pairs(differences: DataFrame, ratio: Fraction) -> DataFrame:
    meets_threshold = f"{ratio.denominator}L * (pivot_size - size(missing)) >= {ratio.numerator}L * (pivot_size + size(extra))"
    return differences.filter(meets_threshold).selectExpr("pivot AS a", "line_id AS b")


def _compute_changes_and_margins(differences: DataFrame, ratio: Fraction) -> DataFrame:
    """Compute ``changes`` (the symmetric difference of the shingle sets) and ``margin`` for each pivot-line pair.

    At a threshold of ``p / q``, two lines may differ by ``(q - p) / (q + p)`` of their combined size. A line's margin
    is its share of that allowance minus its number of changes, scaled by ``q + p``.
    """
    numerator, denominator = ratio.as_integer_ratio()
    line_size = "pivot_size - size(missing) + size(extra)"
    n_changes = "size(missing) + size(extra)"
    margin = f"{denominator - numerator}L * ({line_size}) - {denominator + numerator}L * ({n_changes}) AS margin"
    return differences.selectExpr(
        "pivot", "line_id", "root", margin, "concat(missing, extra) AS changes"
    )


def _verify_candidate_pairs(
    pairs: DataFrame, line_changes: DataFrame, weight: int
) -> DataFrame:
    pairs = materialize_and_cleanup(pairs)
    line_changes = line_changes.join(
        broadcast_if_small(pairs.selectExpr("explode(array(a, b)) line_id")),
        "line_id",
        "semi",
    )
    for side in ("a", "b"):
        side_changes = line_changes.selectExpr(
            "pivot", f"line_id AS {side}", f"struct(margin, changes) AS of_{side}"
        )
        pairs = join_skewed(pairs, side_changes, ["pivot", side])
    overlap_correction = (
        f"{2 * weight}L * size(array_intersect(of_a.changes, of_b.changes))"
    )
    return pairs.filter(
        f"of_a.margin + of_b.margin + {overlap_correction} >= 0"
    ).select("a", "b")


def _find_duplicate_positions(occurrences: DataFrame) -> DataFrame:
    """Return the line positions to remove from each document: all but the first occurrence of each ``root``."""
    locations = occurrences.selectExpr(
        "root",
        "struct(document.doc_id IS NULL AS unnamed, document, position) AS place",
    )
    first_occurrences = (
        locations.groupBy("root")
        .agg(F.min("place").alias("first"), expr("count(*) AS n"))
        .filter("n > 1")
    )
    duplicates = (
        join_skewed(locations, first_occurrences, "root")
        .filter("place <> first")
        .select("place.*")
    )
    return duplicates.groupBy("document").agg(
        expr("sort_array(collect_set(position)) AS removed_lines")
    )


def _remove_lines(docs: DataFrame) -> DataFrame:
    remaining_lines = "transform(array_except(sequence(0, size(lines) - 1), removed_lines), position -> lines[position])"
    deduplicated_text = f"transform(array(split(text, '\\n')), lines -> array_join({remaining_lines}, '\\n'))[0]"
    text = expr(f"if(removed_lines IS NULL, text, {deduplicated_text})")
    return docs.withColumns(
        {"text": text, "removed_lines": coalesce("removed_lines", array())}
    )
