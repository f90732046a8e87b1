"""Intermediate results, stored in the cluster's shared checkpoint directory to survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from loadwright.errors import SpecError
from loadwright.files import Location, ManagedDirectory
from loadwright.operators.counting import RowCounter

CHECKPOINT_DIR = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[ManagedDirectory]] = ContextVar("scratch folders")


def create_scratch_folder(spark: SparkSession, label: str) -> ManagedDirectory:
    """Create a folder under `spark.checkpoint.dir`. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise SpecError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="loadwright-"))
        checkpoint_dir = sc.getCheckpointDir()
    folder = ManagedDirectory(Location(spark, checkpoint_dir), f"loadwright-{label}")
    _scoped_folders.get([]).append(folder)
    return folder


@contextmanager
def temporary_scratch() -> Iterator[None]:
    """On exit, delete the scratch folders created in the block, invalidating any DataFrames that read them."""
    created_folders: list[ManagedDirectory] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.discard()


@dataclass(frozen=True)
class Snapshot:
    """A DataFrame materialized to a scratch folder and read back from it."""

    rows: DataFrame
    count: int
    folder: ManagedDirectory

    def discard(self) -> None:
        """Delete the snapshot's files. No query that depends on `rows` may run afterwards."""
        self.folder.discard()


def snapshot(
    df: DataFrame, counting: Column | None = None, spark: SparkSession | None = None
) -> Snapshot:
    """Materialize `df` and truncate its lineage, counting rows that match `counting` during the write.

    This uses Parquet rather than `DataFrame.checkpoint` so that later stages can prune columns, and
    the optimizer sees the actual size instead of an estimate that grows with every join in a loop.
    `spark` is the session used to read the snapshot and defaults to the session of `df`.
    """
    return _write_snapshot(
        df, create_scratch_folder(spark or df.sparkSession, "snapshot"), counting
    )


def settle(
    spark: SparkSession,
    build_df: Callable[[], DataFrame],
    counting: Column | None = None,
) -> Snapshot:
    """Snapshot the result of `build_df`, then delete the intermediate scratch folders it created."""
    folder = create_scratch_folder(spark, "snapshot")
    with temporary_scratch():
        return _write_snapshot(build_df(), folder, counting)


def _write_snapshot(
    df: DataFrame, folder: ManagedDirectory, counting: Column | None
) -> Snapshot:
    counter = RowCounter(counting)
    counter.watch(df).write.parquet(folder.path)
    return Snapshot(
        folder.spark.read.schema(df.schema).parquet(folder.path), counter.count, folder
    )
