"""A graph with compact numeric node IDs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from loadwright.operators.skew import lookup_join
from loadwright.scratch import snapshot


@dataclass(frozen=True)
class Graph:
    """A graph whose `nodes` have the caller's columns plus a unique bigint `node` ID that `edges` references.

    Iterative algorithms shuffle node IDs repeatedly, so long string keys are replaced with numeric IDs up front.
    """

    nodes: DataFrame
    edges: DataFrame

    @classmethod
    def build(cls, nodes: DataFrame, key: str, edges: DataFrame) -> Graph:
        """Assign IDs to `nodes`, which must be unique by `key`. Edges with an unmatched `src` or `dst` are dropped."""
        indexed_nodes = snapshot(
            nodes.withColumn("node", monotonically_increasing_id())
        ).rows
        for endpoint in ("src", "dst"):
            node_ids = indexed_nodes.select(col(key).alias(endpoint), "node")
            edges = (
                edges.join(node_ids, endpoint)
                .drop(endpoint)
                .withColumnRenamed("node", endpoint)
            )
        return cls(indexed_nodes, snapshot(edges.select("src", "dst")).rows)

    def describe_groups(self, labels: DataFrame, *agg_exprs: Column) -> DataFrame:
        """Return each `node` in `labels` with `agg_exprs` computed over all nodes that share its `label`."""
        group_stats = self.nodes.join(labels, "node").groupBy("label").agg(*agg_exprs)
        return lookup_join(labels, group_stats, ["label"]).drop("label")


def reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("dst AS src", "src AS dst")


def drop_self_loops(edges: DataFrame) -> DataFrame:
    return edges.where("src != dst")


def label_endpoints(
    edges: DataFrame, labels: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join `labels` to both endpoints of `edges`, adding `src_label` and `dst_label`."""
    for endpoint in ("src", "dst"):
        edges = edges.join(
            labels.selectExpr(f"node AS {endpoint}", f"label AS {endpoint}_label"),
            endpoint,
            how,
        )
    return edges
