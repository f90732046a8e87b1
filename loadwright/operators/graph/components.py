"""Weakly and strongly connected components of a graph with bigint node IDs.

Both algorithms order nodes by `xxhash64`, which is a permutation on a single bigint. This randomizes the order
without hash collisions, so no particular ID ordering triggers worst-case behavior.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, expr, get, xxhash64

from loadwright.operators.graph.model import (
    label_endpoints,
    reverse_edges,
    drop_self_loops,
)
from loadwright.operators.graph.traversal import PropagationRule
from loadwright.operators.skew import lookup_join, allow_skew_split
from loadwright.scratch import snapshot

CONTRACTION_RADIUS = 3
TRIM_DEPTH = 6
NODE_ORDERS = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and its weakly connected component `label` for each node with an edge to or from another.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): each iteration merges every node into the
    minimum node in its neighborhood. The graph shrinks geometrically, so even a long chain converges in a
    logarithmic number of iterations.
    """
    current_edges, merges = drop_self_loops(edges), []
    while True:
        merges.append(snapshot(_min_neighborhood_labels(current_edges)).rows)
        cut_edges = label_endpoints(current_edges, merges[-1]).where(
            "src_label != dst_label"
        )
        contracted = snapshot(
            cut_edges.selectExpr(
                "least(src_label, dst_label) AS src",
                "greatest(src_label, dst_label) AS dst",
            ).distinct()
        )
        if not contracted.count:
            return _compose_merges(merges)
        current_edges = contracted.rows


def strong_components(edges: DataFrame) -> DataFrame:
    """Return `node` and its strongly connected component `label` for each node on a cycle with another node.

    Computes each node's minimum ancestor and minimum descendant under several node orderings at once. When the
    two are equal, the node's component is resolved. All nodes in a component have identical labels, so an edge
    whose endpoint labels differ cannot be on a cycle. Those edges are dropped and the process repeats on the
    unresolved remainder.
    """
    is_resolved = expr(
        "array_contains(zip_with(src_label.up, src_label.down, (up, down) -> up = down), true)"
    )
    candidates = snapshot(_trim_edges(drop_self_loops(edges)))
    components = []
    while candidates.count:
        labeled = label_endpoints(
            candidates.rows,
            allow_skew_split(_propagate_min_labels(candidates.rows), ["node"]),
        )
        matched = snapshot(
            labeled.where("src_label = dst_label").drop("dst_label"),
            counting=~is_resolved,
        )
        components.append(
            matched.rows.where(is_resolved).selectExpr(
                "src AS node", "src_label AS label"
            )
        )
        candidates = replace(
            matched, rows=matched.rows.where(~is_resolved).select("src", "dst")
        )
    return (
        reduce(DataFrame.union, components).distinct()
        if components
        else candidates.rows.toDF("node", "label")
    )


def _min_neighborhood_labels(edges: DataFrame) -> DataFrame:
    undirected = edges.union(reverse_edges(edges))
    labels = undirected.groupBy("src").agg(
        expr("min(least(xxhash64(src), xxhash64(dst))) AS label")
    )
    for _ in range(CONTRACTION_RADIUS - 1):
        messages = lookup_join(undirected, labels, ["src"]).selectExpr(
            "explode(array(src, dst)) AS src", "label"
        )
        labels = messages.groupBy("src").agg(F.min("label").alias("label"))
    return labels.withColumnRenamed("src", "node")


def _compose_merges(merges: list[DataFrame]) -> DataFrame:
    """Compose the per-iteration label mappings into final labels, starting from the last and smallest mapping."""
    labels = merges[-1]
    rehashed_label = col("label")
    for mapping in reversed(merges[:-1]):
        # Rehash components that converged early once per later iteration, so labels stay unique.
        rehashed_label = xxhash64(rehashed_label)
        joined = mapping.join(
            labels.selectExpr("node AS label", "label AS final"), "label", "left"
        )
        labels = joined.select("node", coalesce("final", rehashed_label).alias("label"))
    return labels if len(merges) == 1 else snapshot(labels).rows


def _add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, with `forward` true for the original direction."""
    return edges.selectExpr("src", "dst", "true AS forward").union(
        edges.selectExpr("dst", "src", "false")
    )


def _propagate_min_labels(edges: DataFrame) -> DataFrame:
    def elementwise_min(ranks: Column) -> Column:
        return array(*(F.min(get(ranks, order)) for order in range(NODE_ORDERS)))

    ranks_sql = ", ".join(f"xxhash64({order}, node)" for order in range(NODE_ORDERS))
    nodes = allow_skew_split(
        edges.selectExpr("explode(array(src, dst)) AS node").distinct(), ["node"]
    )
    seeds = nodes.selectExpr(
        "explode(array(true, false)) AS forward", "node", f"array({ranks_sql}) AS value"
    )
    converged = PropagationRule(
        _add_reverse_edges(edges), col("value"), elementwise_min, ["forward"]
    ).settle(seeds)
    label_sql = "struct(min(if(forward, value, NULL)) AS up, min(if(forward, NULL, value)) AS down) AS label"
    return converged.groupBy("node").agg(expr(label_sql))


def _trim_edges(edges: DataFrame) -> DataFrame:
    """Keep the edges between nodes that have both an incoming and an outgoing walk of `TRIM_DEPTH` hops.

    This preserves every node on a cycle and prunes most nodes of a lineage graph.
    """
    rule = PropagationRule(_add_reverse_edges(edges), col("value"), keys=["forward"])
    frontier = allow_skew_split(
        rule.edges.selectExpr("forward", "dst AS node", "0 AS value").distinct(),
        ["node"],
    )
    for _ in range(TRIM_DEPTH - 1):
        frontier = rule.hop(frontier)
    interior_nodes = (
        frontier.groupBy("node").agg(count("*").alias("label")).where("label = 2")
    )
    return label_endpoints(edges, allow_skew_split(interior_nodes, ["node"])).select(
        "src", "dst"
    )
