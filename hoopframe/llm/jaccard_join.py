"""Exact Jaccard similarity self-join of documents on word shingles, using signature trees.

1. Identical shingle sets are deduplicated, so exact duplicates add no further work.
2. A single tree over the corpus would have saturated bitmaps in its upper nodes, so sets are first partitioned
   into neighbourhoods by blocking keys that similar sets are guaranteed to share. Most sets have no neighbours.
3. A task builds a neighbourhood's signature tree and traverses it against itself. It emits one link
   per set and only counts the rest, so the full list of pairs is never materialised.
4. An oversized neighbourhood's tree is distributed across tasks, and Spark prunes its top nodes; see ``crowds``.
"""

from __future__ import annotations

import hashlib
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, monotonically_increasing_id

from hoopframe.llm.columns import (
    as_fraction,
    document_key,
    materialize_and_cleanup,
    unique_column_name,
    sanitize_text,
    enrich_by_key,
    with_kernel,
)
from hoopframe.llm.crowds import find_neighbourhood_links
from hoopframe.llm.flat import unflatten_lists, counts_to_offsets
from hoopframe.llm.shingle_sets import (
    LEVELS,
    iter_shingle_sets,
    min_shared_keys,
    pigeonhole_keys,
    shingle_sets,
)
from hoopframe.llm.signature_tree import (
    LINKS,
    SET_WEIGHT,
    SignatureSets,
    reduce_pairs_to_links,
)
from hoopframe.llm.union_find import find_roots, with_root
from hoopframe.operators.joins import broadcast_if_small, join_skewed, spread

BLOCK_SHINGLES = 1_000_000


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and number of other linked rows, ``n_links``.

    Words are split on ASCII whitespace, with A-Z lower-cased. A document's shingles are its distinct n-grams of
    ``shingle_words`` words; a shorter document forms a single shingle. Two documents are linked if their Jaccard
    similarity is at least ``threshold``. ``component_id`` is the lowest id in the connected component.
    Shingles are compared by 64-bit hash. ``block_shingles`` controls task size and does not affect the result.

    Null or blank texts are never linked. Rows with a null or duplicate id are processed like any other,
    and a component with only null ids gets a null ``component_id``. Empty input gives empty output.
    Each text is loaded in full and must fit in task memory.
    """
    components = _components(
        docs, shingle_words, as_fraction(threshold), block_shingles
    )
    return components.selectExpr(
        "document.doc_id", "n_shingles", "first.doc_id AS component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Keep the row with the lowest id in each component of ``jaccard_components``, preserving all columns.

    Null ids sort last. Rows with the same id and text are deduplicated. Rows without words are always kept.
    """
    linked = _components(
        docs, shingle_words, as_fraction(threshold), block_shingles
    ).filter("n_links > 0")
    decisions = linked.groupBy("document", expr("document = first AS stays")).agg(
        expr("count(*) AS n")
    )
    decisions, join_key = materialize_and_cleanup(
        decisions.filter("NOT stays OR n > 1")
    ), unique_column_name(docs, "_document")
    affected_keys, dedup_keys = (
        df.select(col("document").alias(join_key))
        for df in (decisions, decisions.filter("stays"))
    )
    keyed_docs = docs.withColumn(join_key, document_key())
    deduplicated = keyed_docs.join(
        broadcast_if_small(affected_keys), join_key, "left_anti"
    )
    if not dedup_keys.isEmpty():
        deduplicated = deduplicated.union(
            keyed_docs.join(
                broadcast_if_small(dedup_keys), join_key, "left_semi"
            ).dropDuplicates([join_key])
        )
    return deduplicated.drop(join_key)


def _components(
    docs: DataFrame, shingle_words: int, threshold: Fraction, block_shingles: int
) -> DataFrame:
    """Return each row's ``document`` key, ``n_shingles``, ``n_links`` and its component's ``first`` document."""
    signatures = materialize_and_cleanup(
        _compute_signatures(docs, shingle_words, threshold)
    )
    distinct_sets = signatures.filter("n_shingles > 0").groupBy("digest", "n_shingles")
    canonical_doc = expr(
        "min(struct(document.doc_id IS NULL AS unnamed, document)) AS earliest"
    )
    distinct_sets = materialize_and_cleanup(
        distinct_sets.agg(
            F.min("node").alias("node"), expr("count(*) AS copies"), canonical_doc
        )
    )

    neighbourhoods = find_roots(
        _find_candidate_links(signatures, distinct_sets)
    ).withColumnRenamed("root", "neighbourhood")
    candidates = distinct_sets.select(
        "earliest.document", "node", "n_shingles", "copies"
    )
    candidates = candidates.join(neighbourhoods, "node").select(
        *candidates.columns, "neighbourhood"
    )
    members = enrich_by_key(
        docs.select("doc_id", "text"), document_key(), candidates
    ).filter("node IS NOT NULL")
    members = materialize_and_cleanup(
        members.withColumn("text", sanitize_text()).drop("doc_id").distinct()
    )
    links = materialize_and_cleanup(
        _link_within_neighbourhoods(members, shingle_words, threshold, block_shingles)
    )

    sets_with_root = with_root(
        distinct_sets, find_roots(links.selectExpr("node AS a", "partner AS b")), "node"
    )
    sets_with_counts = materialize_and_cleanup(
        sets_with_root.join(
            links.groupBy("node").agg(F.sum("n_linked").alias("n_linked")),
            "node",
            "left",
        )
    )
    representatives = sets_with_counts.groupBy("root").agg(
        expr("min(earliest).document AS first")
    )
    set_results = join_skewed(sets_with_counts, representatives, "root").selectExpr(
        "digest", "first", "copies - 1 + nvl(n_linked, 0) AS n"
    )
    doc_results = join_skewed(signatures.drop("keys"), set_results, "digest", "left")
    return doc_results.selectExpr(
        "document",
        "n_shingles",
        "nvl(n, 0) AS n_links",
        "nvl(first, document) AS first",
    )


def _compute_signatures(
    docs: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    def compute_batch_signatures(texts: pa.Array) -> list:
        sets = shingle_sets(texts, shingle_words)
        keys = [pigeonhole_keys(shingles, threshold) for shingles in sets]
        digests = [hashlib.sha256(shingles).digest()[:16] for shingles in sets]
        return [
            map(len, sets),
            digests,
            unflatten_lists(
                np.concatenate(keys), counts_to_offsets(list(map(len, keys)))
            ),
        ]

    keyed_docs = docs.select(document_key(), "text")
    signatures = with_kernel(
        keyed_docs,
        sanitize_text(),
        compute_batch_signatures,
        "n_shingles long, digest binary, keys array<long>",
    )
    return signatures.drop("text").withColumn("node", monotonically_increasing_id())


def _find_candidate_links(signatures: DataFrame, distinct_sets: DataFrame) -> DataFrame:
    """Link each set to the lowest node per blocking key, connecting all similar sets at least transitively.

    Similar sets share several keys but only need to match on one, so each set drops its most frequent keys.
    This avoids linking documents that only share boilerplate.
    """
    duplicate_nodes = signatures.select("node").join(
        distinct_sets.select("node"), "node", "left_anti"
    )
    node_keys = signatures.join(
        broadcast_if_small(materialize_and_cleanup(duplicate_nodes)),
        "node",
        "left_anti",
    )
    node_keys = node_keys.select("node", explode("keys").alias("key"))
    shared_keys = materialize_and_cleanup(
        node_keys.groupBy("key").agg(expr("count(*) AS holders")).filter("holders > 1")
    )
    level = col("key").bitwiseAND(LEVELS - 1).cast("int")
    frequency_rank = expr(
        "row_number() OVER (PARTITION BY node, level ORDER BY holders DESC, key)"
    )
    ranked = (
        node_keys.join(broadcast_if_small(shared_keys), "key")
        .withColumn("level", level)
        .withColumn("place", frequency_rank)
    )
    min_rank = lit([min_shared_keys(level) for level in range(LEVELS)])[col("level")]
    blocking_keys = materialize_and_cleanup(
        ranked.filter(col("place") >= min_rank).selectExpr("key", "node AS a")
    )
    return (
        join_skewed(
            blocking_keys,
            blocking_keys.groupBy("key").agg(F.min("a").alias("b")),
            "key",
        )
        .select("a", "b")
        .distinct()
    )


def _link_within_neighbourhoods(
    members: DataFrame, shingle_words: int, threshold: Fraction, block_shingles: int
) -> DataFrame:
    """Return the links between similar sets within each neighbourhood, with the ``LINKS`` schema."""

    def find_links(group: pa.Table) -> pa.Table:
        sets = SignatureSets(
            list(iter_shingle_sets(group["text"].combine_chunks(), shingle_words))
        )
        return reduce_pairs_to_links(
            sets.similar_pairs(np.ones(len(group), bool), threshold), group
        )

    sizes = members.groupBy("neighbourhood").agg(
        expr(f"sum(n_shingles + {SET_WEIGHT}) AS weight")
    )
    oversized = broadcast_if_small(
        materialize_and_cleanup(sizes.filter(col("weight") > block_shingles))
    )
    small_groups, large_groups = (
        members.join(oversized, "neighbourhood", how)
        for how in ("left_anti", "left_semi")
    )
    links = (
        spread(small_groups, "neighbourhood")
        .groupBy("neighbourhood")
        .applyInArrow(find_links, LINKS)
    )
    return (
        links
        if oversized.isEmpty()
        else links.union(
            find_neighbourhood_links(
                large_groups, shingle_words, threshold, block_shingles
            )
        )
    )
