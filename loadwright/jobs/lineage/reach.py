"""Lineage reachability: downstream impact, failure propagation and root source tracing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, max_by, when

from loadwright.jobs.lineage.catalog import (
    build_lineage_graph,
    extract_lineage_edges,
    read_catalog,
)
from loadwright.jobs.quality.job_gates import compute_run_decisions
from loadwright.operators.graph.model import reverse_edges, drop_self_loops
from loadwright.operators.graph.reach import MultiSourceBFS, group_by_successors
from loadwright.operators.graph.traversal import (
    compute_shortest_distances,
    find_nearest_seed,
)
from loadwright.operators.skew import lookup_join
from loadwright.scratch import snapshot

IMPACT_DEPTH = 3
REPORT_GROUP = "report"


def find_downstream_assets(
    jobs: DataFrame, assets: DataFrame, max_depth: int = IMPACT_DEPTH
) -> DataFrame:
    """Join each job to every other asset within `max_depth` hops downstream, adding `depth` and `kind`.

    All jobs are traversed together, with one join per hop. Unknown IDs have no outgoing edges, so it is enough
    to filter them out at the end.
    """
    distances = compute_shortest_distances(
        jobs.withColumn("node", col("job_id")), extract_lineage_edges(assets), max_depth
    )
    return (
        distances.withColumnsRenamed({"node": "asset_id", "distance": "depth"})
        .withColumn("kind", expr("if(depth = 1, 'direct', 'indirect')"))
        .join(assets, "asset_id")
    )


def compute_blast_radius(assets: DataFrame) -> DataFrame:
    """Count each job's reachable assets, assets beyond `IMPACT_DEPTH` and reports, and find its maximum depth.

    Jobs with the same successors share one search. A job that is part of a cycle is excluded from its own totals.
    """
    graph = build_lineage_graph(assets, "is_job", "asset_group")
    nodes = graph.nodes.withColumn(
        "is_report", col("asset_group").eqNullSafe(REPORT_GROUP)
    )
    jobs = nodes.where("is_job")
    job_groups = snapshot(group_by_successors(jobs, graph.edges)).rows
    bfs = MultiSourceBFS.search(
        job_groups.where("node = leader"), graph.edges, round_trips=True
    )
    group_totals = lookup_join(
        job_groups, _aggregate_by_leader(bfs, nodes.where("is_report")), ["leader"]
    )
    cycle_lengths = bfs.distances_of(job_groups, "leader").selectExpr(
        "node", "distance AS round_trip"
    )

    def exclude_self(metric: str, includes_self: str) -> Column:
        return expr(f"coalesce({metric}, 0) - if({includes_self}, 1, 0)").alias(metric)

    return (
        jobs.join(group_totals, "node", "left")
        .join(cycle_lengths, "node", "left")
        .select(
            col("asset_id").alias("job_id"),
            exclude_self("reach_count", "round_trip > 0"),
            exclude_self("beyond_three", f"round_trip > {IMPACT_DEPTH}"),
            exclude_self("report_count", "round_trip > 0 AND is_report"),
            exclude_self("max_depth", "round_trip = max_depth AND deepest_assets = 1"),
        )
    )


def find_root_sources(assets: DataFrame) -> DataFrame:
    """Return each report's upstream roots (assets with no inputs) and the shortest distance from each."""
    graph = build_lineage_graph(assets, "asset_group", "item_name")
    edges = drop_self_loops(graph.edges)
    reports = graph.nodes.where(col("asset_group") == REPORT_GROUP)
    roots = graph.nodes.join(
        edges.selectExpr("dst AS node").distinct(), "node", "left_anti"
    )
    bfs = MultiSourceBFS.search(
        reports.selectExpr("node", "asset_id AS report_id"), reverse_edges(edges)
    )
    reached_roots = lookup_join(bfs.arrivals, roots, ["node"])
    return bfs.per_origin(
        reached_roots, ["asset_id", "distance", "item_name"]
    ).selectExpr(
        "report_id", "asset_id AS root_id", "distance", "item_name AS root_name"
    )


def find_blocked_assets(assets: DataFrame) -> DataFrame:
    """Return jobs blocked by quality gates and all their downstream assets, each with its nearest blocked job."""
    graph = build_lineage_graph(assets)
    blocked_jobs = (
        compute_run_decisions(assets)
        .where("NOT may_run")
        .selectExpr("job_id AS asset_id", "job_id AS blocked_by")
    )
    blocked_nodes = find_nearest_seed(
        graph.nodes.join(blocked_jobs, "asset_id"), "blocked_by", graph.edges
    )
    return blocked_nodes.join(graph.nodes, "node").select(
        "asset_id", "blocked_by", "distance"
    )


def lineage_downstream(
    spark: SparkSession, source_dir: str, *, max_depth: int = IMPACT_DEPTH
) -> DataFrame:
    """List the assets within `max_depth` hops downstream of each job, marked as direct or indirect."""
    assets = read_catalog(spark, source_dir)
    jobs = assets.where("is_job").selectExpr("asset_id AS job_id")
    return find_downstream_assets(jobs, assets, max_depth).select(
        "job_id", "asset_id", "depth", "kind"
    )


def lineage_blast_radius(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure every job's full downstream impact, and how much of it a three-hop impact report misses."""
    return compute_blast_radius(read_catalog(spark, source_dir))


def lineage_root_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trace each report upstream to its original sources, for root cause analysis of incorrect data."""
    return find_root_sources(read_catalog(spark, source_dir))


def gate_failure_propagation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Propagate quality gate failures downstream and identify the job that blocks each affected asset."""
    return find_blocked_assets(read_catalog(spark, source_dir))


def _aggregate_by_leader(bfs: MultiSourceBFS, reports: DataFrame) -> DataFrame:
    # Pre-aggregate assets reached by the same leaders at the same distance before expanding to per-leader rows.
    partial_counts = (
        bfs.arrivals.join(reports.select("node", "is_report"), "node", "left")
        .groupBy("block", "value", "distance")
        .agg(count("*").alias("assets"), count("is_report").alias("reports"))
    )
    return (
        bfs.per_origin(partial_counts, ["distance", "assets", "reports"])
        .groupBy("leader", "distance")
        .agg(F.sum("assets").alias("assets"), F.sum("reports").alias("reports"))
        .groupBy("leader")
        .agg(
            F.sum("assets").alias("reach_count"),
            F.sum(when(col("distance") > IMPACT_DEPTH, col("assets"))).alias(
                "beyond_three"
            ),
            F.sum("reports").alias("report_count"),
            F.max("distance").alias("max_depth"),
            max_by("assets", "distance").alias("deepest_assets"),
        )
    )
