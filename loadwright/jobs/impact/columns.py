"""Detect schema changes in table definitions and trace their impact through column-level lineage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    bool_or,
    col,
    isnull,
    lower,
    max_by,
    posexplode,
    struct,
    when,
)

from loadwright.functions.definitions import parse_declared_columns
from loadwright.operators.graph.traversal import compute_shortest_distances
from loadwright.operators.partitioning import repartition_small_scan
from loadwright.operators.skew import lookup_join, salted_multiway_join
from loadwright.scratch import snapshot
from loadwright.sources.tables import read_table

EDIT_COLUMNS = ("edit_id", "event_id", "file_path", "asset_id")


def detect_column_changes(edits: DataFrame) -> DataFrame:
    """Return the columns that each edit `added`, `dropped` or `retyped`, with their old and new types.

    `edits` has `edit_id`, `event_id`, `file_path`, the `asset_id` that the file defines, and `text_before` and
    `text_after`, which are blank for new and deleted files respectively. If either version's columns cannot be
    fully resolved (e.g. `SELECT *`), the edit yields a single `unparsed` row for manual review.
    """
    changed = repartition_small_scan(edits).where(
        "text_before IS DISTINCT FROM text_after"
    )
    declarations = changed.unpivot(
        list(EDIT_COLUMNS), ["text_before", "text_after"], "side", "text"
    ).select(
        *EDIT_COLUMNS,
        "side",
        posexplode(parse_declared_columns(col("file_path"), col("text"))).alias(
            "position", "column"
        ),
    )
    old, new = (
        max_by("column", when(col("side") == side, col("position")))
        for side in ("text_before", "text_after")
    )
    exists_before = old["is_present"].eqNullSafe(True)
    exists_after = new["is_present"].eqNullSafe(True)
    change_type = (
        when(bool_or(isnull("column.name")), "unparsed")
        .when(exists_after & ~exists_before, "added")
        .when(exists_before & ~exists_after, "dropped")
        .when(~old["type"].eqNullSafe(new["type"]), "retyped")
    )
    column_diffs = declarations.groupBy(
        *EDIT_COLUMNS, col("column.name").alias("column_name")
    ).agg(
        old["type"].alias("old_type"),
        new["type"].alias("new_type"),
        change_type.alias("change_type"),
    )
    is_unparsed = bool_or(isnull("column_name")).over(Window.partitionBy(*EDIT_COLUMNS))
    flagged_changes = column_diffs.where("change_type IS NOT NULL").withColumn(
        "is_unparsed", is_unparsed
    )
    return flagged_changes.where("column_name IS NULL OR NOT is_unparsed").drop(
        "is_unparsed"
    )


def trace_column_impacts(edits: DataFrame, column_links: DataFrame) -> DataFrame:
    """Join each changed column to its downstream columns at any `depth`, filling with nulls if it has none.

    `column_links` holds lineage edges from (`src_asset_id`, `src_column`) to (`dst_asset_id`, `dst_column`).
    Each column is traced once, regardless of how many edits change it.
    """

    def build_node_key(asset_id_col: str, name_col: str) -> Column:
        return struct(
            col(asset_id_col).alias("asset_id"), lower(name_col).alias("name")
        )

    changes = snapshot(
        detect_column_changes(edits).withColumn(
            "origin", build_node_key("asset_id", "column_name")
        )
    ).rows
    endpoints = [
        build_node_key(f"{prefix}_asset_id", f"{prefix}_column").alias(prefix)
        for prefix in ("src", "dst")
    ]
    edges = column_links.dropna().select(endpoints)
    downstream = compute_shortest_distances(
        changes.selectExpr("origin", "origin AS node").distinct(), edges
    ).selectExpr(
        "origin",
        "node.asset_id AS affected_asset_id",
        "node.name AS affected_column",
        "distance AS depth",
    )
    unmatched = lookup_join(
        changes, downstream.select("origin").distinct(), ["origin"], "left_anti"
    )
    return (
        salted_multiway_join([changes, downstream], "origin")
        .unionByName(unmatched, allowMissingColumns=True)
        .drop("origin")
    )


def column_change_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detect column changes in edited SQL or model files and list the affected downstream columns.

    Reads the `definition_edits` and `column_links` tables; see `trace_column_impacts` for details.
    """
    edits = read_table(spark, source_dir, "definition_edits")
    return trace_column_impacts(edits, read_table(spark, source_dir, "column_links"))
