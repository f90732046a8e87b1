"""Build the lineage graph from the asset catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadwright.operators.graph.model import Graph
from loadwright.sources.tables import read_table


def read_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the catalog's assets. An unreadable catalog raises an error instead of producing an empty lineage."""
    return read_table(spark, source_dir, "catalog_assets")


def extract_lineage_edges(assets: DataFrame) -> DataFrame:
    """Return distinct edges from upstream `src` to downstream `dst`. A `dst` may be missing from the catalog."""
    edges = assets.selectExpr(
        "asset_id AS src", "explode(array_distinct(downstream_ids)) AS dst"
    )
    return edges.where("dst IS NOT NULL")


def build_lineage_graph(assets: DataFrame, *columns: str) -> Graph:
    """Build a graph of the edges between known assets. Nodes have `asset_id` and the given `columns`."""
    return Graph.build(
        assets.select("asset_id", *columns), "asset_id", extract_lineage_edges(assets)
    )
