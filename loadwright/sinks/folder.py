"""Tables stored as plain Parquet folders, written to a temporary location and committed by rename.

Nothing is overwritten in place: a replacement creates a new `version=N` folder, and an append creates a new
`load=ID` folder within the latest version. A failed job therefore leaves the table unchanged, and a job can
read the table that it replaces. A single writer is assumed. Superseded versions are not deleted
automatically.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import collect_set, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from loadwright.errors import MissingInputError
from loadwright.files import VERSION_PREFIX, Location
from loadwright.operators.counting import RowCounter
from loadwright.operators.versions import latest_per_key
from loadwright.scratch import snapshot, temporary_scratch
from loadwright.session import run_concurrently, get_shuffle_partitions
from loadwright.sinks.base import Target, align_to_schema, to_nullable_schema
from loadwright.sources.csv_files import list_files

SCHEMA_FILE = "_schema.json"
LOAD_PREFIX = "load="
FULL_LOAD = "full"
SUPERSEDED_LOADS_FILE = "_absorbed_loads.json"
BUCKET_COLUMN = "key_bucket"


class FolderTable(Target):
    """A versioned Parquet table that supports appends and full overwrites."""

    def __init__(self, folder: Location) -> None:
        self.folder = folder

    def __str__(self) -> str:
        return self.folder.path

    def exists(self) -> bool:
        return self.folder.latest_version() is not None

    def schema(self) -> StructType:
        return _read_schema(self._current())

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        current_version = self._current()
        return _read_parquet(current_version, _read_schema(current_version))

    def count(self) -> int:
        return self.read().count() if self.load_ids() else 0

    def files(self) -> DataFrame:
        """List the current version's data files. See `list_files` for the output columns."""
        return list_files(self.folder.spark, self._current().path)

    def is_partitioned(self) -> bool:
        """Return whether the folder holds a `PartitionedTable`, whose latest version may not contain all rows."""
        return any(
            not child.name.startswith(LOAD_PREFIX)
            for child in self.folder.glob(f"{VERSION_PREFIX}*/*=*")
        )

    def load_ids(self) -> list[str]:
        """Return the load IDs in the current version, or an empty list if the table does not exist."""
        current_version = self.folder.latest_version()
        load_folders = (
            current_version.glob(f"{LOAD_PREFIX}*") if current_version else []
        )
        return [
            unquote(load_folder.name.removeprefix(LOAD_PREFIX))
            for load_folder in load_folders
        ]

    def read_load(self, load_id: str) -> DataFrame:
        """Read the rows added by the given load."""
        current_version = self._current()
        return _read_parquet(
            _get_load_folder(current_version, load_id), _read_schema(current_version)
        )

    def rows_of_load(self, load_id: str) -> int | None:
        if _get_load_folder(self._current(), load_id).exists():
            return self.read_load(load_id).count()
        return self._absorbed_loads().get(load_id)

    def append_missing(self, rows: DataFrame) -> int:
        """Append rows not already in the table, respecting duplicate counts (EXCEPT ALL). No load ID is needed."""
        return self.append(rows.exceptAll(self.read()) if self.load_ids() else rows)

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the table's data and schema with `rows` and return the number of rows written."""
        with self.folder.next_version().publishing() as temp_dir:
            _write_schema(temp_dir, rows.schema)
            return _write_and_count(rows, _get_load_folder(temp_dir, FULL_LOAD))

    def rewrite(self, rows: DataFrame) -> int:
        """Like `replace`, but `rows` represents all previous loads, so retrying any of them remains a no-op."""
        load_ids = self.load_ids()
        counts = run_concurrently(
            self.folder.spark, [self.read_load(load_id).count for load_id in load_ids]
        )
        superseded_loads = self._absorbed_loads() | dict(
            zip(load_ids, counts, strict=True)
        )
        with self.folder.next_version().publishing() as temp_dir:
            _write_schema(temp_dir, rows.schema)
            (temp_dir / SUPERSEDED_LOADS_FILE).write_text(json.dumps(superseded_loads))
            return _write_and_count(rows, _get_load_folder(temp_dir, FULL_LOAD))

    def superseded(self) -> list[Location]:
        """Return the superseded version folders, which a retention job can delete."""
        return self.folder.glob(f"{VERSION_PREFIX}*")[:-1]

    def _create(self, schema: StructType) -> None:
        with self.folder.next_version().publishing() as temp_dir:
            _write_schema(temp_dir, schema)

    def _write(self, rows: DataFrame, load_id: str) -> int:
        with _get_load_folder(self._current(), load_id).publishing() as temp_dir:
            return _write_and_count(align_to_schema(rows, self.schema()), temp_dir)

    def _absorbed_loads(self) -> dict[str, int]:
        loads_file = self._current() / SUPERSEDED_LOADS_FILE
        return json.loads(loads_file.read_text()) if loads_file.exists() else {}

    def _current(self) -> Location:
        return _require_current_version(self.folder)


class PartitionedTable:
    """A table with partition-level overwrites. Each partition is read from the latest version that contains it."""

    def __init__(self, folder: Location, partition_column: str) -> None:
        self.folder = folder
        self.partition_column = partition_column

    def read(self) -> DataFrame:
        """Read the current snapshot. Filtering on the partition column enables partition pruning."""
        schema = _read_schema(_require_current_version(self.folder))
        reader = self.folder.spark.read.schema(schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*self.current_paths().values()).select(
            schema.fieldNames()
        )

    def current_paths(self) -> dict[str, str]:
        """Map each partition name to its current path."""
        return {partition.name: partition.path for partition in self._oldest_first()}

    def replace_partitions(
        self, rows: DataFrame, also_empty: Iterable[str] = ()
    ) -> None:
        """Atomically overwrite the partitions present in `rows` and truncate any others listed in `also_empty`."""
        with self.folder.next_version().publishing() as temp_dir:
            # Rebalance to avoid small files while still splitting skewed partitions.
            rows.hint("rebalance", self.partition_column).write.partitionBy(
                self.partition_column
            ).parquet(temp_dir.path)
            _write_schema(temp_dir, rows.schema)
            for value in also_empty:
                (
                    temp_dir / f"{self.partition_column}={quote(value, safe=' ')}"
                ).make_folder()

    def superseded(self) -> list[Location]:
        """Return the superseded partition folders, which a retention job can delete."""
        partitions = self._oldest_first()
        latest_by_name = {partition.name: partition for partition in partitions}
        return [
            partition
            for partition in partitions
            if latest_by_name[partition.name] is not partition
        ]

    def _oldest_first(self) -> list[Location]:
        return self.folder.glob(f"{VERSION_PREFIX}*/{self.partition_column}=*")


class KeyedTable:
    """A merge target that is hash-partitioned by `keys`. Each batch rewrites only the affected buckets.

    The bucket count is fixed at table creation and defaults to the session's shuffle partition count.
    """

    def __init__(self, folder: Location, keys: Sequence[str]) -> None:
        self.folder = folder
        self.keys = keys
        self.partitions = PartitionedTable(folder, BUCKET_COLUMN)

    def exists(self) -> bool:
        return self.folder.latest_version() is not None

    def create_if_missing(
        self, schema: StructType, bucket_count: int | None = None
    ) -> None:
        if not (self.folder / "_layout").exists():
            with (self.folder / "_layout").publishing() as temp_dir:
                (temp_dir / "buckets").write_text(
                    str(bucket_count or get_shuffle_partitions(self.folder.spark))
                )
        if not self.exists():
            with self.folder.next_version().publishing() as temp_dir:
                _write_schema(
                    temp_dir, to_nullable_schema(schema).add(BUCKET_COLUMN, "integer")
                )
        elif (
            BUCKET_COLUMN not in _read_schema(self.folder.latest_version()).fieldNames()
        ):
            self.replace_buckets(FolderTable(self.folder).read())

    @property
    def bucket_count(self) -> int:
        return int((self.folder / "_layout" / "buckets").read_text())

    def read(self, buckets: Sequence[int] | None = None) -> DataFrame:
        """Read the current snapshot of the given buckets, or of all buckets by default."""
        schema = _read_schema(_require_current_version(self.folder))
        paths = self.partitions.current_paths()
        selected = (
            paths.keys()
            if buckets is None
            else paths.keys() & {f"{BUCKET_COLUMN}={b}" for b in buckets}
        )
        reader = self.folder.spark.read.schema(schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*(paths[name] for name in selected)).drop(BUCKET_COLUMN)

    def merge(
        self, batch_df: DataFrame, resolve: Callable[[DataFrame], DataFrame]
    ) -> list[int]:
        """Merge `batch_df` by applying `resolve` to the existing and incoming rows; return the affected bucket IDs.

        `resolve` must be idempotent and handle each key independently. An unbucketed table is bucketed
        first. A new table is initialized with the resolved batch.
        """
        is_new = not self.exists()
        self.create_if_missing(batch_df.schema)
        if is_new:
            self.replace_buckets(resolve(batch_df))
            return sorted(
                int(name.removeprefix(f"{BUCKET_COLUMN}="))
                for name in self.partitions.current_paths()
            )
        with temporary_scratch():
            observation = Observation()
            resolved_df = resolve(batch_df).observe(
                observation, collect_set(self._bucket()).alias("buckets")
            )
            changes_df = snapshot(resolved_df, spark=self.folder.spark).rows
            affected_buckets = sorted(observation.get["buckets"])
            if affected_buckets:
                self.replace_buckets(
                    resolve(self.read(affected_buckets).unionByName(changes_df))
                )
        return affected_buckets

    def upsert(self, batch_df: DataFrame, order: Sequence[str]) -> list[int]:
        """Upsert `batch_df`, keeping the latest row per key by `order`. Out-of-order and replayed batches are safe."""
        return self.merge(batch_df, lambda rows: latest_per_key(rows, self.keys, order))

    def replace_buckets(self, rows: DataFrame) -> None:
        """Overwrite the buckets that the keys in `rows` hash to."""
        self.partitions.replace_partitions(
            rows.withColumn(BUCKET_COLUMN, self._bucket())
        )

    def _bucket(self) -> Column:
        return pmod(xxhash64(*self.keys), lit(self.bucket_count)).cast("int")


def _require_current_version(folder: Location) -> Location:
    current_version = folder.latest_version()
    if current_version is None:
        raise MissingInputError(f"the table {folder} does not exist")
    return current_version


def _get_load_folder(version: Location, load_id: str) -> Location:
    return version / f"{LOAD_PREFIX}{quote(load_id, safe='')}"


def _read_parquet(folder: Location, schema: StructType) -> DataFrame:
    return (
        folder.spark.read.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(folder.path)
    )


def _write_and_count(rows: DataFrame, folder: Location) -> int:
    counter = RowCounter()
    counter.watch(rows).write.parquet(folder.path)
    return counter.count


def _read_schema(version: Location) -> StructType:
    return StructType.fromJson(json.loads((version / SCHEMA_FILE).read_text()))


def _write_schema(version: Location, schema: StructType) -> None:
    (version / SCHEMA_FILE).write_text(to_nullable_schema(schema).json())
