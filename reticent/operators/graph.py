"""Reachability algorithms for directed graphs represented as edge lists (`src`, `dst`)."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reticent.operators.execution import SizedCheckpoint, checkpoint, measure
from reticent.operators.joins import fan_out_join, union_by_name
from reticent.operators.ordering import first_row_per_group


def shortest_paths(
    edges: DataFrame, labels: Mapping[str, str] | None = None
) -> DataFrame:
    """Return the minimum `depth` of every (`src`, `dst`) pair connected by one or more edges.

    `edges` must be distinct. A node on a cycle is paired with itself. `labels` maps edge columns
    propagated along paths to SQL expressions that combine their values when a `head` path is
    extended by a `tail` path. The result has one row per pair and combination of labels.

    Each iteration extends only the frontier (the longest paths found so far). While the frontier
    is no larger than the edge list, it is extended by all known paths, so a chain of n edges takes
    log n iterations. That would be quadratic around high-degree nodes, so a larger frontier
    advances one edge at a time.
    """
    labels = labels or {}
    path_keys = ["src", "dst", *labels]
    path_exprs = ["head.src", "tail.dst", "head.depth + tail.depth AS depth"]
    path_exprs += [f"{expr} AS {label}" for label, expr in labels.items()]

    paths = measure(edges.selectExpr(*path_keys, "1 AS depth"))
    n_edges, depth, step = paths.count, 1, 0
    while paths.count:
        step += 1
        stride = depth if paths.count <= n_edges else 1
        depth += stride
        tails = paths.rows.filter(f"depth <= {stride}").alias("tail")
        extended = tails.join(paths.lookup.alias("head"), F.expr("head.dst = tail.src"))
        shortest = first_row_per_group(
            union_by_name(paths.rows, extended.selectExpr(*path_exprs)),
            path_keys,
            ["depth"],
        )
        paths = measure(shortest, f"depth = {depth}", step)
    return paths.rows


def _with_shortcut_edges(edges: DataFrame) -> SizedCheckpoint:
    """Drop self-loops and add shortcut edges of `length` 2, 4, 8 and so on.

    Shortcuts use pointer jumping along one outgoing edge per node, giving log n per node. They let
    a search traverse a chain or cycle in log n iterations without a transitive closure.
    """
    direct_edges = measure(
        edges.filter("src <> dst").selectExpr("src", "dst", "1L AS length")
    )
    jumps = measure(first_row_per_group(direct_edges.rows, ["src"], ["dst"]))
    edge_dfs = [direct_edges.rows]
    n_nodes = jumps.count
    for step in range(1, n_nodes.bit_length()):
        next_jumps = jumps.lookup.selectExpr("src AS dst", "dst AS beyond")
        doubled = jumps.rows.join(next_jumps, "dst").selectExpr(
            "src", "beyond", "2 * length"
        )
        jumps = measure(
            doubled.toDF("src", "dst", "length").filter("src <> dst"), step=step
        )
        if not jumps.count:
            break
        edge_dfs.append(jumps.rows)
    return measure(
        first_row_per_group(union_by_name(*edge_dfs), ["src", "dst"], ["length"])
    )


def _min_reachable_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Label each `node` with the minimum node reachable forward (`ahead`) and backward (`behind`).

    Nodes are compared in a pseudorandom order determined by `seed`.
    """
    bidirectional_edges = measure(
        union_by_name(
            edges.selectExpr("true AS forward", "src AS node", "dst AS other"),
            edges.selectExpr("false AS forward", "dst AS node", "src AS other"),
        )
    )
    nodes = bidirectional_edges.rows.select("node").distinct()
    labels = measure(
        nodes.selectExpr(
            "explode(array(true, false)) AS forward",
            "node",
            f"struct(xxhash64({seed}, node), node) AS label",
        )
    )
    for step in count(1):
        updated_labels = labels.lookup.selectExpr("forward", "node AS other", "label")
        candidates = union_by_name(
            labels.rows.selectExpr("forward", "node", "label", "label AS before"),
            bidirectional_edges.rows.join(updated_labels, ["forward", "other"]),
        )
        min_labels = candidates.groupBy("forward", "node").agg(
            F.expr("min(label) AS label"), F.expr("min(label) < min(before) AS is_new")
        )
        labels = measure(min_labels, "is_new", step)
        if not labels.count:
            return labels.rows.groupBy("node").agg(
                F.expr("min(if(forward, label.node, NULL)) AS ahead"),
                F.expr("min(if(forward, NULL, label.node)) AS behind"),
            )


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its strongly connected `component`, identified by a representative node.

    Nodes missing from the result are singleton components. A node whose forward and backward
    labels match belongs to that label's component. Two nodes with different labels cannot share a
    component, so edges between them are dropped and the remainder is relabelled with a new seed.
    """
    remaining_edges = _with_shortcut_edges(edges)
    components = []
    for seed in count(1):
        labels = checkpoint(_min_reachable_labels(remaining_edges.rows, seed))
        components.append(
            labels.filter("ahead = behind").selectExpr("node", "ahead AS component")
        )
        unassigned = labels.filter("ahead <> behind")
        same_label_edges = remaining_edges.rows.join(
            unassigned.withColumnRenamed("node", "src"), "src"
        ).join(
            unassigned.withColumnRenamed("node", "dst"),
            ["dst", "ahead", "behind"],
            "left_semi",
        )
        remaining_edges = measure(same_label_edges.select("src", "dst"), step=0)
        if not remaining_edges.count:
            return union_by_name(*components)


def _depths_from(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the minimum `depth` of each `node` reachable from each `start`, including itself."""
    augmented_edges = _with_shortcut_edges(edges)
    visited = measure(start_nodes.selectExpr("start", "start AS node", "0L AS depth"))
    for step in count(1):
        if not visited.count:
            return visited.rows.select("start", "node", "depth")
        frontier = visited.rows.filter(visited.condition).withColumnRenamed(
            "node", "src"
        )
        candidates = union_by_name(
            visited.rows.selectExpr("start", "node", "depth", "depth AS before"),
            fan_out_join(frontier, augmented_edges, ["src"]).selectExpr(
                "start", "dst AS node", "depth + length AS depth"
            ),
        )
        min_depths = candidates.groupBy("start", "node").agg(
            F.expr("min(depth) AS depth"),
            F.expr("NOT min(depth) <=> min(before) AS is_new"),
        )
        visited = measure(min_depths, "is_new", step)


def _find_ancestors(trees: DataFrame) -> DataFrame:
    """Pair each `node` with itself and its ancestors (`above`) per `start`, by pointer jumping."""
    ancestors = trees.selectExpr("start", "node", "node AS above", "depth")
    jumps = measure(
        trees.filter("parent IS NOT NULL").selectExpr("start", "node", "parent AS via")
    )
    for step in count(1):
        if not jumps.count:
            return ancestors
        descendants = jumps.lookup.withColumnsRenamed({"node": "lower", "via": "node"})
        new_ancestors = ancestors.join(descendants, ["start", "node"]).withColumn(
            "node", F.col("lower")
        )
        ancestors = measure(
            union_by_name(ancestors, new_ancestors.drop("lower")), step=step
        ).rows
        doubled = jumps.rows.join(descendants, ["start", "node"])
        jumps = measure(doubled.selectExpr("start", "lower AS node", "via"), step=step)


def find_reachable_and_bridges(
    start_nodes: DataFrame, edges: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes reachable from each distinct `start`, and the bridges leading to them.

    A bridge is an `edge` that lies on every path from `start` to `node`.

    Each (`start`, `node`) pair has one `parent`, initially its predecessor on a shortest path.
    Each iteration moves the parent up to the lowest common ancestor of the node's predecessors,
    converging to the dominator trees (Cooper, Harvey and Kennedy 2001). An edge is a bridge if it
    is the only edge into its destination from a node that the destination does not dominate.
    """
    reachable = _depths_from(start_nodes, edges)
    direct_edges = measure(edges.filter("src <> dst").selectExpr("src AS node", "dst"))
    incoming_edges = checkpoint(
        fan_out_join(reachable, direct_edges, ["node"]).filter("dst <> start")
    )
    tree_edges = first_row_per_group(incoming_edges, ["start", "dst"], ["depth"])
    parents = tree_edges.selectExpr("start", "dst AS node", "node AS parent")
    while True:
        ancestors = _find_ancestors(
            checkpoint(reachable.join(parents, ["start", "node"], "left"))
        )
        predecessors = union_by_name(
            incoming_edges.drop("depth"),
            parents.selectExpr(
                "start", "parent AS node", "node AS dst", "parent AS before"
            ),
        )
        predecessor_counts = predecessors.groupBy("start", "dst").agg(
            F.expr("count(1) AS count"), F.expr("max(before) AS before")
        )
        by_ancestor = predecessors.join(ancestors, ["start", "node"]).groupBy(
            "start", "dst", "above", "depth"
        )
        common_ancestors = by_ancestor.count().join(
            predecessor_counts, ["start", "dst", "count"]
        )
        lowest_common_ancestors = common_ancestors.groupBy(
            "start", F.expr("dst AS node"), "before"
        ).agg(F.expr("max_by(above, depth) AS parent"))
        updated_parents = measure(lowest_common_ancestors, "parent <> before", step=0)
        if not updated_parents.count:
            break
        parents = updated_parents.rows.drop("before")

    dominated = ancestors.selectExpr("start", "node", "above AS dst")
    bridges = (
        incoming_edges.join(dominated, ["start", "node", "dst"], "left_anti")
        .groupBy("start", "dst")
        .agg(
            F.expr("struct(min(node) AS src, dst) AS edge"),
            F.expr("count(1) AS n_ways"),
        )
        .filter("n_ways = 1")
    )
    node_bridges = dominated.join(bridges, ["start", "dst"])
    return reachable.drop("depth"), node_bridges.select("start", "node", "edge")
