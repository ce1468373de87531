from __future__ import annotations

import random
from collections import defaultdict
from unittest.mock import patch

import pytest

from hoopframe.llm import union_find
from hoopframe.llm.union_find import add_links, find_roots
from tests.llm.support import find_connected_components
from tests.support import tuples


def test_finds_components_for_ascending_chain_star_and_edge_cases(spark, as_if_large):
    chain = list(range(120))
    star = list(range(500, 700))
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, 650) for leaf in star),
        (-1, -2),
        (-2, -1),
        (900, 900),
        (901, None),
    ]
    components = defaultdict(list)
    for node, root in tuples(find_roots(spark.createDataFrame(edges, "a int, b int"))):
        components[root].append(node)
    assert sorted(components.values()) == [[-2, -1], chain, star]
    assert all(root in members for root, members in components.items())


@pytest.mark.parametrize("hub", [0, 500, 999])
def test_star_graph_converges_in_one_pass_for_any_hub_id(spark, hub):
    with patch.object(union_find, "_hook", wraps=union_find._hook) as hook_spy:
        roots = tuples(
            find_roots(spark.range(1000).selectExpr("id AS a", f"{hub} AS b")), "root"
        )
    assert len(roots) == 1000 and len(set(roots)) == 1
    assert hook_spy.call_count == 1


def test_incremental_edge_batches_match_full_graph_components(spark):
    rng = random.Random(0)
    edges = [tuple(rng.sample(range(600), 2)) for _ in range(500)]
    initial_df, incremental_df = (
        spark.createDataFrame(batch, "a int, b int")
        for batch in (edges[:300], edges[300:])
    )
    actual = tuples(add_links(find_roots(initial_df), incremental_df), "node", "root")
    min_node_by_root = {root: node for node, root in reversed(actual)}
    labels = find_connected_components(600, edges)
    connected_nodes = sorted({node for edge in edges for node in edge})
    assert [(node, min_node_by_root[root]) for node, root in actual] == [
        (node, labels[node]) for node in connected_nodes
    ]
