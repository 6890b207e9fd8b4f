"""Connected components of a graph given as edges from a ``node`` to a ``peer`` with a smaller id."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesml.storage import materialize


def build_star_forest(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a batch of edges to at most one per node, pointing to the smallest node reachable within the batch."""
    nodes, endpoint_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = np.split(endpoint_indices, 2)
    parent = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[src] != parent[dst]
        src = parent[src[roots_differ]]
        dst = parent[dst[roots_differ]]
    is_child = parent != np.arange(len(nodes))
    return nodes[is_child], nodes[parent[is_child]]


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map every non-root ``node`` in the edge list to its ``root``, the smallest node in its component.

    Large-star and small-star steps alternate (Kiveris et al., 2014), so a chain takes a roughly logarithmic number of
    steps and the edge count never grows. A high-degree node's neighbors are never collected: they are aggregated to a
    minimum, which is materialized before the join so that adaptive query execution can split the skewed side.
    """
    edges = materialize(edges.distinct())
    while True:
        min_neighbors = _find_min_neighbors(edges)
        peer_min_neighbors = min_neighbors.withColumnRenamed("node", "peer")
        if (
            edges.count() == min_neighbors.count()
            and edges.join(peer_min_neighbors, "peer", "left_semi").isEmpty()
        ):
            return min_neighbors.withColumnRenamed("least", "root")
        large_star_edges = edges.join(peer_min_neighbors, "peer", "left").select(
            "node", F.coalesce("least", "peer").alias("peer")
        )
        source_node = F.when(F.col("peer") == F.col("least"), F.col("node")).otherwise(
            F.col("peer")
        )
        small_star_edges = large_star_edges.join(
            _find_min_neighbors(large_star_edges), "node"
        ).select(source_node.alias("node"), F.col("least").alias("peer"))
        edges = materialize(small_star_edges.distinct())


def _find_min_neighbors(edges: DataFrame) -> DataFrame:
    return materialize(edges.groupBy("node").agg(F.min("peer").alias("least")))
