"""Find similar lines that share a pivot but belong to different components, using only DataFrame operations.

Each line has a ``margin`` and a list of ``changes``, the shingles in which it differs from the pivot. Two lines are
similar if and only if their margins plus twice the ``weight`` of their shared changes sum to at least 0. If only a
few lines in a pivot group are disconnected from the rest, they are joined directly to the others.

Templated lines produce large groups, which are split into subgroups. Changes that occur in exactly the same lines,
such as the shingles of one word, are merged, and each pair is searched for in the subgroup of its rarest shared
change. Within that subgroup, only more frequent changes can add to its ``gain``. Large subgroups are split
recursively as long as this reduces the number of pairs.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, xxhash64

from hoopframe.llm.columns import HASH_ENTRY_BYTES, join_lookup, materialize_and_cleanup
from hoopframe.operators.joins import join_skewed

# A subgroup is large if its probe side (the lines that must be joined to all its members) exceeds this size.
LARGE_GROUP_LINES = 6
# Each level costs several shuffles, so split again only if large subgroups exceed this many pairs per input line.
PAIRS_PER_LINE = 64
# Pair budget multiplier used when the previous level failed to halve the pairs, since many more levels may follow.
SLOW_PROGRESS_FACTOR = 128
# Split only if the probe side has shrunk to this fraction, or so few changes remain that splitting will end soon.
SHRINK_RATIO = 0.75
FEW_CHANGES = 8
# Number of next-rarer changes tracked per line. A pair that shares one is found in that change's subgroup instead.
RARER_CHANGES = 6
UNLIMITED_GROUP_SIZE = "double('inf')"
LINE_COLUMNS = ("pivot", "line_id", "root")


def find_candidate_pairs(lines: DataFrame, weight: int) -> DataFrame:
    """Return candidate pairs ``(a, b)`` with the same ``pivot`` and different roots, with no false negatives."""
    candidates = lines.selectExpr(
        *(
            "pivot AS subgroup",
            *LINE_COLUMNS,
            "margin",
            "0L AS weight",
            f"{weight}L * size(changes) AS gain",
        ),
        *(
            "size(changes) AS further",
            "cast(array() AS array<long>) AS rarer",
            f"{UNLIMITED_GROUP_SIZE} AS crowd",
        ),
    )
    pair_dfs = []
    get_changes = partial(_build_initial_groups, lines, weight)
    base_budget = PAIRS_PER_LINE * lines.count()
    prev_n_pairs = 0
    while True:
        subgroups = materialize_and_cleanup(_find_candidate_subgroups(candidates))
        n_subgroups, n_pairs = subgroups.selectExpr(
            "count(*)", "nvl(sum(pairs) FILTER (WHERE split), 0)"
        ).first()
        members = join_lookup(
            candidates.drop("crowd"),
            subgroups,
            "subgroup",
            2 * HASH_ENTRY_BYTES * n_subgroups,
        )
        members = members.filter("margin + gain + best_slack >= 0")
        pair_budget = (
            base_budget * (1 if 2 * n_pairs <= prev_n_pairs else SLOW_PROGRESS_FACTOR)
            if pair_dfs
            else 0
        )
        if n_pairs <= pair_budget:
            return reduce(
                DataFrame.union, pair_dfs, _generate_subgroup_pairs(members)
            ).distinct()
        pair_dfs.append(_generate_subgroup_pairs(members.filter("NOT split")))
        # Two lines that need no further shared changes are both similar to the line with the largest margin.
        members_to_split = members.filter("split")
        prev_n_pairs = n_pairs
        pair_dfs.append(
            members_to_split.filter("margin + hub_margin + 2 * weight >= 0").select(
                "pivot", "line_id", "hub"
            )
        )
        ranked = materialize_and_cleanup(
            _compute_cumulative_gains(get_changes(members_to_split))
        )
        candidates = ranked.filter("margin + gain + most_slack >= 0")
        get_changes = partial(_split_large_subgroups, ranked)


def _compute_cumulative_gains(changes: DataFrame) -> DataFrame:
    """Return one row per line and ``subgroup``, with ``gain`` summed over that change and all more frequent ones.

    Only changes that occur in more than one component are counted.
    """
    changes = changes.withColumn("change", xxhash64("group", "change"))
    change_stats = changes.groupBy("change").agg(
        *map(
            expr,
            (
                "count(*) AS holders",
                "max(slack) AS most_slack",
                "min(root) < max(root) AS contested",
            ),
        ),
        expr("bit_xor(xxhash64(group, line_id)) AS subgroup"),
    )
    shared_changes = materialize_and_cleanup(
        change_stats.filter("contested").drop("contested")
    )
    joined = join_lookup(
        changes, shared_changes, "change", HASH_ENTRY_BYTES * shared_changes.count()
    ).repartition("group", "line_id")
    grouped = joined.groupBy(
        "group", *LINE_COLUMNS, "margin", "crowd", "subgroup", "holders", "most_slack"
    )
    window_spec = "PARTITION BY group, line_id ORDER BY holders DESC, subgroup"
    rarer_sql = ", ".join(
        f"lead(subgroup, {offset + 1}) OVER ({window_spec})"
        for offset in range(RARER_CHANGES)
    )
    return grouped.agg(F.sum("weight").alias("weight")).selectExpr(
        "*",
        f"sum(weight) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS gain",
        f"row_number() OVER ({window_spec}) - 1 AS further",
        f"array({rarer_sql}) AS rarer",
    )


def _find_candidate_subgroups(candidates: DataFrame) -> DataFrame:
    """Return the subgroups that may contain a new edge, each with a ``split`` flag.

    Every such edge has an endpoint outside the ``largest`` component and an endpoint with ``margin + gain >= 0``.
    The smaller of these two sets of lines is the probe side of the join, and ``crowd`` is its size.
    """
    component_stats = candidates.groupBy("subgroup", "root").agg(
        *map(
            expr,
            (
                "count(*) AS n",
                "count_if(margin + gain >= 0) AS covered",
                "max(margin + gain) AS slack",
            ),
        ),
        *map(expr, ("max(margin) AS margin", "max_by(line_id, margin) AS hub")),
        *map(expr, ("max(crowd) AS before", "max(further) AS further")),
    )
    subgroup_stats = component_stats.groupBy("subgroup").agg(
        expr("least(sum(n) - max(n), sum(covered)) AS crowd"),
        expr("if(sum(n) - max(n) <= sum(covered), max_by(root, n), NULL) AS largest"),
        *map(
            expr,
            (
                "max(slack) AS best_slack",
                "max(margin) AS hub_margin",
                "max_by(hub, margin) AS hub",
            ),
        ),
        *map(
            expr, ("max(before) AS before", "max(further) AS further", "sum(n) AS size")
        ),
    )
    split_expr = f"crowd > {LARGE_GROUP_LINES} AND (crowd <= {SHRINK_RATIO} * before OR further <= {FEW_CHANGES}) AS split"
    return (
        subgroup_stats.filter("crowd > 0")
        .selectExpr("*", split_expr, "double(crowd) * size AS pairs")
        .drop("further")
    )


def _generate_subgroup_pairs(members: DataFrame) -> DataFrame:
    is_probe = "nvl(root <> largest, margin + gain >= 0) AS in_crowd"
    endpoints = members.selectExpr(
        "subgroup",
        f"struct({', '.join(LINE_COLUMNS)}, margin, gain, rarer, {is_probe}) AS a",
    )
    pairs = join_skewed(
        endpoints.filter("a.in_crowd"),
        endpoints.withColumnRenamed("a", "b"),
        "subgroup",
    ).filter(
        """a.root <> b.root AND (NOT b.in_crowd OR a.line_id < b.line_id)
           AND a.margin + b.margin + 2 * least(a.gain, b.gain) >= 0 AND arrays_overlap(a.rarer, b.rarer) IS NOT TRUE"""
    )
    return pairs.selectExpr(
        "a.pivot",
        "least(a.line_id, b.line_id) AS a",
        "greatest(a.line_id, b.line_id) AS b",
    )


def _build_initial_groups(
    lines: DataFrame, weight: int, crowded: DataFrame
) -> DataFrame:
    """Explode the lines of large pivot groups to one row per change, using the pivot as the ``group`` key."""
    return materialize_and_cleanup(
        lines.join(crowded, ["pivot", "line_id"], "left_semi")
    ).selectExpr(
        *(
            "pivot AS group",
            *LINE_COLUMNS,
            "margin",
            f"margin + {weight}L * size(changes) AS slack",
            f"{UNLIMITED_GROUP_SIZE} AS crowd",
        ),
        *("explode(changes) AS change", f"{weight}L AS weight"),
    )


def _split_large_subgroups(ranked: DataFrame, crowded: DataFrame) -> DataFrame:
    """Promote each large subgroup to its own group, keeping only each line's more frequent changes."""
    other_changes = ranked.selectExpr(
        "group", "line_id", "struct(subgroup, weight, gain) AS other"
    )
    remaining_changes = (
        crowded.join(other_changes, ["group", "line_id"])
        .filter("other.gain < gain")
        .selectExpr(
            *(
                "subgroup AS group",
                *LINE_COLUMNS,
                "margin + weight AS margin",
                "margin + gain AS slack",
                "crowd",
            ),
            *("other.subgroup AS change", "other.weight"),
        )
    )
    return materialize_and_cleanup(remaining_changes)
