"""Distributed union-find using only DataFrame operations.

Each iteration hooks every set to its minimum neighbour, applies path compression, and contracts the edges
between the merged sets, until no edges remain. A set is hooked even if it sorts before all its neighbours, so a
star graph converges in one iteration regardless of where its hub sorts. The first iteration orders nodes by id.
Later iterations order them by a reseeded hash, so that even a long chain shrinks by a constant fraction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from hoopframe.llm.columns import HASH_ENTRY_BYTES, join_lookup, materialize_and_cleanup
from hoopframe.session import GROUP_ROWS

# Path compression steps per iteration. Longer paths carry over to the next iteration.
COMPRESSION_STEPS = 3


def find_roots(links: DataFrame) -> DataFrame:
    """Map each ``node`` that is linked to another node to the ``root`` of its connected component.

    ``links`` has integer columns ``a`` and ``b``. Edge direction, duplicates, self-loops and edges with a null
    endpoint are ignored.
    """
    links = materialize_and_cleanup(
        links.selectExpr("bigint(a) AS a", "bigint(b) AS b").filter("a <> b")
    )
    forest = []
    while n_links := links.count():
        # Once the edges fit in one task, an iteration needs no shuffle. Each edge adds at most two nodes.
        links = (
            links.coalesce(1)
            if n_links <= GROUP_ROWS.value(links.sparkSession)
            else links
        )
        size = 2 * HASH_ENTRY_BYTES * n_links
        parents = materialize_and_cleanup(_hook(links, size, seed=len(forest)))
        links = materialize_and_cleanup(_contract_links(links, parents, size))
        forest.append((parents, size))
    if not forest:
        return links.toDF("node", "root").limit(0)
    roots = _resolve_ancestors(forest[0][0], forest[1:]).toDF("node", "root")
    return materialize_and_cleanup(roots) if forest[1:] else roots


def with_root(df: DataFrame, roots: DataFrame, node: str) -> DataFrame:
    """Add ``root`` by looking up column ``node`` in a ``find_roots`` result. Isolated nodes are their own root."""
    joined = join_lookup(
        df,
        roots.withColumnRenamed("node", node),
        node,
        HASH_ENTRY_BYTES * roots.count(),
        "left",
    )
    return joined.withColumn("root", coalesce("root", node))


def add_links(roots: DataFrame, links: DataFrame) -> DataFrame:
    """Incrementally update a ``find_roots`` result with new ``links``, recomputing only the affected components."""
    merged_roots = find_roots(
        _contract_links(links, roots, HASH_ENTRY_BYTES * roots.count())
    )
    updated_roots = with_root(
        roots.withColumnRenamed("root", "former"), merged_roots, "former"
    ).drop("former")
    return materialize_and_cleanup(updated_roots.unionByName(merged_roots).distinct())


def _hook(links: DataFrame, size: int, seed: int) -> DataFrame:
    """Follow minimum-neighbour pointers from each node and set ``parent`` to the lower of the last two visited.

    Two hops never lead to a higher-ordered node, so every path ends in a 2-cycle of mutual minimum neighbours.
    """
    sort_key = f"xxhash64({{}}, {seed})".format if seed else str
    adjacency = links.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    min_neighbours = adjacency.groupBy("node").agg(
        expr(f"min_by(neighbour, {sort_key('neighbour')}) AS parent")
    )
    ancestors = _resolve_ancestors(
        min_neighbours, [(min_neighbours, size)] * (COMPRESSION_STEPS - 1)
    ).withColumn("previous", col("parent"))
    parent_sql = (
        f"if({sort_key('previous')} < {sort_key('parent')}, previous, parent) AS parent"
    )
    return _replace_with_parent(ancestors, "parent", min_neighbours, size).selectExpr(
        "node", parent_sql
    )


def _resolve_ancestors(
    nodes: DataFrame, steps: list[tuple[DataFrame, int]]
) -> DataFrame:
    """Replace ``parent`` with its own parent once for each (parent table, size in bytes) pair in ``steps``."""
    for parents, size in steps:
        nodes = _replace_with_parent(nodes, "parent", parents, size).select(
            "node", "parent"
        )
    return nodes


def _contract_links(links: DataFrame, parents: DataFrame, size: int) -> DataFrame:
    links = _replace_with_parent(
        _replace_with_parent(links, "a", parents, size), "b", parents, size
    )
    return (
        links.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _replace_with_parent(
    df: DataFrame, node: str, parents: DataFrame, size: int
) -> DataFrame:
    joined = join_lookup(df, parents.toDF(node, "above"), node, size, "left")
    return joined.withColumn(node, coalesce("above", node)).drop("above")
