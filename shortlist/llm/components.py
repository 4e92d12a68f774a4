"""Connected components for graphs of any size, using hooking and pointer jumping."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortlist.operators.joins import salted_join
from shortlist.session import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its component, returned as ``root``.

    Input edges must point from a ``node`` to a smaller ``root``. The smallest node of a component has no output row.
    In each iteration, a node picks its smallest neighbour as its parent, moves its other edges to that parent, and
    jumps to its grandparent. This never increases the edge count and roughly halves long paths.
    """
    while True:
        parents = stage(
            edges.groupBy("node").agg(
                F.min("root").alias("parent"), F.count("*").alias("n")
            )
        )
        grandparents = parents.select(
            F.col("node").alias("parent"), F.col("parent").alias("grandparent")
        )
        shortcut_edges = salted_join(
            parents.drop("n"), grandparents, "parent", "left"
        ).select(
            "node",
            F.coalesce("grandparent", "parent").alias("root"),
            F.col("grandparent").isNotNull().alias("changed"),
        )
        branch_nodes = parents.filter(F.col("n") > 1)
        other_edges = salted_join(
            edges.select("node", "root"), branch_nodes, "node", sizes=branch_nodes
        ).filter("root != parent")
        rewired_edges = other_edges.select(
            F.col("root").alias("node"),
            F.col("parent").alias("root"),
            F.lit(True).alias("changed"),
        )
        edges = stage(shortcut_edges.unionByName(rewired_edges))
        if edges.filter("changed").isEmpty():
            return edges.drop("changed")


def local_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, for an in-memory graph within a single task."""
    roots = np.arange(n_nodes)
    while (is_unmerged := roots[src] != roots[dst]).any():
        endpoint_roots = roots[src[is_unmerged]], roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
