"""Find similarity links in neighbourhoods that are too large for a single task's signature tree.

A set's signature is its ``changes``: the symmetric difference between its shingles and the neighbourhood's centroid.
Together with its ``margin``, this fully determines its similarity to the other sets, so texts are shingled once and
only short signatures are shuffled. The choice of centroid affects performance, not results.

Sets with similar signatures are grouped into blocks, the top-level nodes of the tree. A block's bitmap is far too
wide to store densely, so it is a table with one row per set bit. A set probes a block only if the upper bound on
overlap meets the threshold at some shared bit. Tasks then traverse each block's subtree.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, expr, xxhash64

from hoopframe.llm.columns import materialize_and_cleanup, with_kernel
from hoopframe.llm.flat import unflatten_lists, flatten_lists, counts_to_offsets
from hoopframe.llm.shingle_sets import iter_shingle_sets
from hoopframe.llm.signature_tree import (
    LINKS,
    SET_WEIGHT,
    SignatureSets,
    reduce_pairs_to_links,
)
from hoopframe.operators.joins import broadcast_if_small, join_skewed, spread
from hoopframe.operators.ranking import with_running_total, top_n_per_group

# Number of members sampled per neighbourhood to compute its centroid by majority vote.
VOTERS = 9
SIGNED_SET = ("node", "copies", "margin", "tokens")


def find_neighbourhood_links(
    members: DataFrame, width: int, threshold: Fraction, block_size: int
) -> DataFrame:
    """Find the ``LINKS`` among rows of ``node``, ``neighbourhood``, ``n_shingles``, ``copies`` and ``text``."""
    signatures = materialize_and_cleanup(_compute_signatures(members, width, threshold))
    blocks = materialize_and_cleanup(
        _split_into_blocks(
            materialize_and_cleanup(_shared_changes(signatures, threshold)), block_size
        )
    )
    return _links_by_margin(signatures).union(
        _traverse_blocks(
            blocks, materialize_and_cleanup(visits(blocks)), threshold, block_size
        )
    )


def _compute_signatures(
    members: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Compute each set's ``changes`` and ``margin`` relative to its neighbourhood's centroid.

    At threshold ``p / q``, two sets are similar if their margins plus ``2 * (p + q)`` per shared change
    sum to at least 0.
    """
    numerator, denominator = threshold.as_integer_ratio()

    def compute_centroid(texts: pa.Array) -> bytes:
        shingles, counts = np.unique(
            np.concatenate(list(iter_shingle_sets(texts, width))), return_counts=True
        )
        return shingles[2 * counts > len(texts)].tobytes()

    @arrow_udf("array<long>")
    def compute_changes(texts: pa.Array, centroids: pa.Array) -> pa.Array:
        centroid_sets = (
            np.frombuffer(centroid.as_py(), np.uint64) for centroid in centroids
        )
        diffs = [
            np.setxor1d(*pair, assume_unique=True)
            for pair in zip(iter_shingle_sets(texts, width), centroid_sets)
        ]
        return unflatten_lists(
            np.concatenate(diffs).view(np.int64),
            counts_to_offsets(list(map(len, diffs))),
        )

    sample = top_n_per_group(
        members.withColumn("draw", xxhash64("text")),
        ["neighbourhood"],
        ["draw"],
        VOTERS,
    )
    sample_texts = sample.groupBy("neighbourhood").agg(
        collect_list("text").alias("texts")
    )
    centroids = with_kernel(
        sample_texts,
        col("texts"),
        lambda text_lists: [[compute_centroid(x.values) for x in text_lists]],
        "centre binary",
    )
    with_centroids = members.join(
        broadcast_if_small(materialize_and_cleanup(centroids.drop("texts"))),
        "neighbourhood",
    )
    margin = f"{denominator - numerator}L * n_shingles - {denominator + numerator}L * size(changes) AS margin"
    signatures = with_centroids.withColumn("changes", compute_changes("text", "centre"))
    return signatures.selectExpr("neighbourhood", "node", "copies", "changes", margin)


def _links_by_margin(signatures: DataFrame) -> DataFrame:
    """Link sets that are similar on their margins alone. Pairs are counted from a histogram, never enumerated."""
    keys = ["neighbourhood", "margin"]
    histogram = signatures.groupBy(*keys).agg(
        F.sum("copies").alias("n"), F.min("node").alias("example")
    )
    # Emit two rows per margin: one with its set count, and one at the minimum margin that a partner needs.
    entries = histogram.selectExpr(
        *keys, "stack(2, margin, n, example, -margin, 0L, NULL) AS (level, n, example)"
    )
    window = "OVER (PARTITION BY neighbourhood ORDER BY level DESC)"
    totals = entries.selectExpr(
        *keys,
        "n",
        f"sum(n) {window} AS total",
        f"first(example) IGNORE NULLS {window} AS partner",
    )
    linked = join_skewed(
        signatures.drop("changes"), totals.filter("n = 0 AND total > 0"), keys
    )
    return linked.selectExpr(
        "node", "partner", "total - if(margin >= 0, copies, 0) AS n_linked"
    )


def _shared_changes(signatures: DataFrame, threshold: Fraction) -> DataFrame:
    """Collect each set's shared changes as ``tokens``, and those that can be a pair's rarest as ``bits``.

    A bit's ``slack`` is an upper bound on the set's contribution to a pair that shares none of its rarer changes.
    """
    weight = threshold.numerator + threshold.denominator
    set_cols = ("neighbourhood", "node", "copies", "margin")
    changes = signatures.selectExpr(
        *set_cols,
        f"margin + {weight}L * size(changes) AS most",
        "explode(changes) AS change",
    )
    changes = changes.withColumn("token", xxhash64("neighbourhood", "change"))
    shared_tokens = (
        changes.groupBy("token")
        .agg(expr("count(*) AS holders"), F.max("most").alias("most"))
        .filter("holders > 1")
    )
    slack = f"margin + {weight}L * row_number() OVER (PARTITION BY node ORDER BY holders DESC, token DESC) AS slack"
    sets = (
        join_skewed(changes.drop("most"), shared_tokens, "token")
        .selectExpr("*", slack)
        .groupBy(*set_cols)
        .agg(
            expr("sort_array(collect_list(struct(holders, token))).token AS tokens"),
            expr(
                "collect_list(struct(token, slack)) FILTER (WHERE slack + most >= 0) AS bits"
            ),
            expr("min(struct(holders, token)) AS rarest"),
        )
    )
    return sets.filter("size(bits) > 0").withColumn("is_close", col("margin") >= 0)


def _split_into_blocks(sets: DataFrame, block_size: int) -> DataFrame:
    """Partition the sets into blocks by weight, using a distributed sort. Sets close to their centroid come last."""
    weight = f"(size(tokens) + {SET_WEIGHT})"
    totals = with_running_total(
        sets, [], ["neighbourhood", "is_close", "rarest", "node"], weight, "total"
    )
    return totals.selectExpr(
        *SIGNED_SET, "bits", f"(total - {weight}) DIV {int(block_size)} AS block"
    )


def visits(blocks: DataFrame) -> DataFrame:
    """Pair each set with every later ``block`` that bitmap pruning cannot rule out.

    Two sets close to the centroid are already linked by their margins, so neither needs to probe for the other.
    """
    bits = blocks.selectExpr("node", "margin", "block", "inline(bits)")
    bitmaps = bits.groupBy("token", "block").agg(
        F.max("slack").alias("most"), F.min("margin").alias("narrowest")
    )
    joined = join_skewed(
        bits.filter("margin < 0").withColumnRenamed("block", "home"), bitmaps, "token"
    )
    candidates = joined.filter(
        "block > home AND slack + most >= 0 AND margin + narrowest < 0"
    ).select("node", "block")
    return candidates.distinct().join(blocks.select(*SIGNED_SET), "node")


def _traverse_blocks(
    blocks: DataFrame, probes: DataFrame, threshold: Fraction, block_size: int
) -> DataFrame:
    """Compare each block with itself (bundle -1) and with each size-bounded bundle of the sets that probe it."""

    def traverse(table: pa.Table) -> pa.Table:
        tokens, offsets = flatten_lists(table["tokens"].combine_chunks())
        sets = SignatureSets(
            np.split(tokens, offsets[1:-1]), needs=-table["margin"].to_numpy()
        )
        return reduce_pairs_to_links(
            sets.similar_pairs(table["at_home"].to_numpy(), threshold), table
        )

    bundle_counts = probes.groupBy("block").agg(
        expr(f"ceil(sum(size(tokens) + {SET_WEIGHT}) / {block_size}) AS bundles")
    )
    probe_side = join_skewed(probes, bundle_counts, "block").selectExpr(
        "*", "pmod(hash(node), bundles) bundle", "false at_home"
    )
    build_side = join_skewed(blocks.drop("bits"), bundle_counts, "block", "left")
    build_side = build_side.selectExpr(
        "*", "explode(sequence(-1L, nvl(bundles, 0) - 1)) AS bundle", "true AS at_home"
    )
    return (
        spread(build_side.unionByName(probe_side), "block", "bundle")
        .groupBy("block", "bundle")
        .applyInArrow(traverse, LINKS)
    )
