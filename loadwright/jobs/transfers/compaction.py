"""Small-file compaction for warehouse tables that recurring loads and streams append to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from loadwright.errors import SpecError
from loadwright.functions.amounts import total
from loadwright.session import scoped_settings
from loadwright.sinks.folder import FolderTable
from loadwright.sources.tables import create_literal_df
from loadwright.warehouse import Warehouse

REPORT_SCHEMA = """
    table_name string, rows_before bigint, rows_after bigint, files_before bigint, files_after bigint,
    bytes_before bigint, bytes_after bigint, superseded array<string>
"""


def table_compaction(
    spark: SparkSession,
    warehouse_dir: str,
    *,
    table: str,
    file_bytes: int = 128 * 1024 * 1024,
) -> DataFrame:
    """Compact a table's small files and report its row, file and byte counts before and after.

    The scan packs files into partitions of `file_bytes`, avoiding a shuffle. The result is committed atomically as a
    new version that retains all earlier load ids but no longer stores their rows separately. Use it on a job's target
    between completed runs, not on its ledgers. Nothing is deleted: `superseded` lists the folders that can be removed.
    """
    target = Warehouse(spark, warehouse_dir).table(table)
    if file_bytes < 1:
        raise SpecError("the wanted file size must be positive")
    if target.is_partitioned():
        raise SpecError(
            f"{table} is partitioned, and every write already leaves its partitions in full files"
        )

    stats_before = _collect_table_stats(target, "before")
    if target.files().where(col("size_bytes") < file_bytes / 2).count() > 1:
        scan_settings = {
            "maxPartitionBytes": file_bytes,
            "openCostInBytes": 0,
            "minPartitionNum": 1,
        }
        with scoped_settings(
            spark,
            {f"spark.sql.files.{key}": value for key, value in scan_settings.items()},
        ):
            target.rewrite(target.read())
    report = (
        {"table_name": table, "superseded": target.superseded()}
        | stats_before
        | _collect_table_stats(target, "after")
    )
    return create_literal_df(spark, [report], REPORT_SCHEMA)


def _collect_table_stats(target: FolderTable, suffix: str) -> dict[str, int]:
    file_count, total_bytes = (
        target.files().agg(count("*"), total("size_bytes", "bigint")).first()
    )
    return {
        f"rows_{suffix}": target.count(),
        f"files_{suffix}": file_count,
        f"bytes_{suffix}": total_bytes,
    }
