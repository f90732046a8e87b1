"""Lineage graph structure: connected components, cycles, build order and asset criticality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from loadwright.jobs.lineage.catalog import build_lineage_graph, read_catalog
from loadwright.operators.graph.components import (
    connected_components,
    strong_components,
)
from loadwright.operators.graph.model import (
    label_endpoints,
    reverse_edges,
    drop_self_loops,
)
from loadwright.operators.graph.ranking import page_rank
from loadwright.operators.graph.traversal import compute_longest_paths
from loadwright.scratch import snapshot

CRITICALITY_ITERATIONS = 20
CRITICALITY_DAMPING = 0.85


def find_connected_components(assets: DataFrame) -> DataFrame:
    """Return each asset's connected component, identified by its minimum asset ID, with asset and job counts."""
    graph = build_lineage_graph(assets, "is_job")
    components = graph.describe_groups(
        connected_components(graph.edges),
        F.min("asset_id").alias("least_id"),
        count("*").alias("size"),
        count_if("is_job").alias("jobs"),
    )
    return graph.nodes.join(components, "node", "left").selectExpr(
        "asset_id",
        "coalesce(least_id, asset_id) AS component_id",
        "coalesce(size, 1) AS component_size",
        "coalesce(jobs, if(is_job, 1, 0)) AS job_count",
    )


def find_cycles(assets: DataFrame) -> DataFrame:
    """Return the assets in cycles, including self-loops, grouped by strongly connected component."""
    graph = build_lineage_graph(assets)
    components = graph.describe_groups(
        strong_components(graph.edges),
        F.min("asset_id").alias("least_id"),
        count("*").alias("size"),
    )
    self_loops = graph.edges.where("src = dst").selectExpr(
        "src AS node", "true AS loops"
    )
    return graph.nodes.join(
        components.join(self_loops, "node", "full"), "node"
    ).selectExpr(
        "asset_id",
        "coalesce(least_id, asset_id) AS cycle_id",
        "coalesce(size, 1) AS cycle_size",
        "loops IS NOT NULL AS has_self_loop",
    )


def compute_rebuild_waves(assets: DataFrame) -> DataFrame:
    """Compute each asset's earliest rebuild wave (topological level). Assets in a cycle are rebuilt as one group."""
    graph = build_lineage_graph(assets)
    components = graph.describe_groups(
        strong_components(graph.edges),
        F.min("asset_id").alias("least_id"),
        F.min("node").alias("leader"),
    )
    components = snapshot(components).rows
    condensed_edges = label_endpoints(
        graph.edges, components.withColumnRenamed("leader", "label"), "left"
    ).selectExpr("coalesce(src_label, src) AS src", "coalesce(dst_label, dst) AS dst")
    waves = compute_longest_paths(snapshot(drop_self_loops(condensed_edges)).rows)
    asset_groups = graph.nodes.join(components, "node", "left").selectExpr(
        "asset_id",
        "coalesce(least_id, asset_id) AS group_id",
        "coalesce(leader, node) AS node",
    )
    return asset_groups.join(waves, "node", "left").selectExpr(
        "asset_id", "group_id", "coalesce(length, 0) AS wave"
    )


def compute_criticality(assets: DataFrame) -> DataFrame:
    """Run PageRank on the reversed lineage graph, so that scores propagate to upstream assets."""
    graph = build_lineage_graph(assets)
    upstream_edges = reverse_edges(drop_self_loops(graph.edges))
    scores = page_rank(
        graph.nodes, upstream_edges, CRITICALITY_ITERATIONS, CRITICALITY_DAMPING
    )
    return graph.nodes.join(scores, "node").select("asset_id", "score")


def lineage_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split the catalog into connected components that can be migrated or released independently."""
    return find_connected_components(read_catalog(spark, source_dir))


def lineage_cycles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find circular dependencies in the lineage, which prevent a topological run order."""
    return find_cycles(read_catalog(spark, source_dir))


def lineage_rebuild_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign every asset to the earliest wave in which it can be rebuilt, after all its upstream dependencies."""
    return compute_rebuild_waves(read_catalog(spark, source_dir))


def asset_criticality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score assets by how much of the catalog depends on them, to show where quality gates matter most."""
    return compute_criticality(read_catalog(spark, source_dir))
