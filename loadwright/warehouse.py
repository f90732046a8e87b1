"""Directory layout for job tables, stages, models and streaming checkpoints."""

from __future__ import annotations

from pyspark.sql import SparkSession

from loadwright.files import Location
from loadwright.scratch import create_scratch_folder
from loadwright.sinks.base import Target
from loadwright.sinks.catalog import CatalogTable
from loadwright.sinks.folder import FolderTable, KeyedTable, PartitionedTable
from loadwright.sinks.jdbc import JdbcTable
from loadwright.sinks.stage import Stage
from loadwright.sources.jdbc import Database


class Warehouse:
    """Resolves a job's output tables and locations by name.

    If `root` is omitted, the warehouse uses a new, empty directory under `spark.checkpoint.dir`, making
    the job an isolated trial run.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = Location(
            spark, root or create_scratch_folder(spark, "warehouse").path
        )

    def table(self, name: str) -> FolderTable:
        return FolderTable(self.root / "tables" / name)

    def partitioned_table(self, name: str, partition_column: str) -> PartitionedTable:
        return PartitionedTable(self.root / "tables" / name, partition_column)

    def keyed_table(self, name: str, *keys: str) -> KeyedTable:
        return KeyedTable(self.root / "tables" / name, keys)

    def target(self, name: str, destination: Database | str | None) -> Target:
        """Return the table `name` in the given JDBC database or catalog schema, defaulting to this warehouse."""
        if isinstance(destination, Database):
            return JdbcTable(self.spark, destination, name)
        return (
            CatalogTable(self.spark, f"{destination}.{name}")
            if destination
            else self.table(name)
        )

    def quarantine(self, name: str) -> FolderTable:
        return FolderTable(self.root / "quarantine" / name)

    def stage(self, name: str) -> Stage:
        return Stage(self.root / "stages" / name)

    def model(self, name: str) -> Location:
        return self.root / "models" / name

    def stream(self, name: str) -> Location:
        return self.root / "streams" / name
