"""Distributed connected components for an undirected graph stored as an edge DataFrame."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reticent.operators.execution import measure

_EDGES_PER_TASK = 200_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` and its `component` (minimum reachable node) for a two-column edge list.

    The minimum node of each component has no row. Each iteration rewires a node's edges to its
    minimum neighbour's minimum neighbour, as in the star algorithms of Kiveris et al. (2014).
    This halves long paths, never adds edges, and converges when only stars remain. Edges are
    grouped by their larger endpoint, so the centre of a large star does not become a hot key.
    """
    oriented_df = (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS component")
    )
    graph = measure(oriented_df.distinct())
    n_partitions = graph.count // _EDGES_PER_TASK + 1
    for step in count(1):
        if not graph.count:
            return graph.rows.select("node", "component")
        min_neighbours_df = graph.rows.groupBy("node").agg(
            F.min("component").alias("parent")
        )
        parents_df = measure(min_neighbours_df.coalesce(n_partitions)).lookup
        rewired_df = (
            graph.rows.join(parents_df, "node")
            .join(parents_df.toDF("parent", "grandparent"), "parent", "left")
            .selectExpr(
                "if(component = parent, node, component) AS node",
                "coalesce(grandparent, parent) AS component",
                "component != parent OR grandparent IS NOT NULL AS moved",
            )
            .groupBy("node", "component")
            .agg(F.bool_or("moved").alias("moved"))
        )
        graph = measure(rewired_df.coalesce(n_partitions), "moved", step)
