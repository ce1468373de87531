"""Connected components by randomised contraction.

Each iteration merges every node into the neighbour with the lowest hash, which removes a constant fraction of
the nodes regardless of graph topology (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020). Long chains therefore take a logarithmic number of iterations.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hoopframe.operators.joins import join_skewed
from hoopframe.session import GROUP_ROWS, register_pickle_by_value
from hoopframe.sources.workspace import materialize

register_pickle_by_value(__name__)


def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, given undirected edges in the string columns ``a`` and ``b``."""
    links, mappings = materialize(links), []
    while not mappings or links.count() > GROUP_ROWS.value(links.sparkSession):
        mappings.append(materialize(_merge_with_neighbours(links, seed=len(mappings))))
        links = materialize(_contract_edges(links, mappings[-1]))
    labels = links.groupBy().applyInPandas(
        _label_components_locally, "node string, component string"
    )
    for mapping in reversed(mappings):
        final_labels = labels.selectExpr("node AS component", "component AS final")
        labels = join_skewed(mapping, final_labels, "component", "left")
        labels = labels.selectExpr("node", "coalesce(final, component) AS component")
    return labels


def _merge_with_neighbours(links: DataFrame, seed: int) -> DataFrame:
    min_hash_endpoint = f"if(xxhash64({seed}, a) <= xxhash64({seed}, b), a, b) AS offer"
    candidates = links.selectExpr("explode(array(a, b)) AS node", min_hash_endpoint)
    return candidates.groupBy("node").agg(
        expr(f"min_by(offer, xxhash64({seed}, offer)) AS component")
    )


def _contract_edges(links: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        links = join_skewed(
            links, mapping.withColumnRenamed("node", endpoint), endpoint
        )
        links = links.drop(endpoint).withColumnRenamed("component", endpoint)
    return (
        links.where("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _label_components_locally(links: pd.DataFrame) -> pd.DataFrame:
    """Run union-find on the edges left after contraction. The caller has checked that they fit in one task."""
    nodes, endpoints = np.unique(links[["a", "b"]].to_numpy(), return_inverse=True)
    endpoints = endpoints.reshape(-1, 2)
    roots = np.arange(len(nodes))
    while (roots[endpoints[:, 0]] != roots[endpoints[:, 1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=1), roots[endpoints].min(axis=1))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return pd.DataFrame({"node": nodes, "component": nodes[roots]})
