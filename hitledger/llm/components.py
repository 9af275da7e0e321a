"""Connected components, contracted locally within each task and then merged across the cluster."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitledger.llm.keys import explode_salts, salt, salt_bitmap
from hitledger.operators.graphs import connected_components
from hitledger.sources.scratch import materialize


class UnionFind:
    """Disjoint sets over the nodes of one task. Stores one parent per node, regardless of the number of edges."""

    def __init__(self, size: int):
        self._parents = np.arange(size)

    def roots(self, nodes: np.ndarray) -> np.ndarray:
        """Return each node's root, which is the smallest index in its set."""
        ancestors = self._parents[nodes]
        while not np.array_equal(ancestors, next_ancestors := self._parents[ancestors]):
            self._parents[nodes] = ancestors = next_ancestors
        return ancestors

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union the sets of each pair of nodes."""
        while len(left):
            left, right = self.roots(left), self.roots(right)
            is_disjoint = left != right
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(
                self._parents, np.maximum(left, right), np.minimum(left, right)
            )


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component_id` to materialized `nodes`: the minimum `first_id` in each `node`'s connected component.

    `edges` has the columns `source` and `target`. Isolated nodes skip the search and use their own `first_id`.
    """
    connected_nodes = materialize(
        connected_components(edges)
        .join(nodes, "node")
        .select("node", "component", "first_id", salt("node"))
    )
    component_ids = connected_nodes.groupBy("component").agg(
        F.min("first_id").alias("component_id"), salt_bitmap()
    )
    labels = connected_nodes.join(
        explode_salts(component_ids), ["component", "salt"]
    ).select("node", "component_id")
    return nodes.join(labels, "node", "left").withColumn(
        "component_id", F.coalesce("component_id", "first_id")
    )
