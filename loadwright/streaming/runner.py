"""Shared infrastructure for Structured Streaming jobs."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from loadwright.errors import LoadError
from loadwright.files import Location
from loadwright.scratch import snapshot, temporary_scratch
from loadwright.session import scoped_settings, get_shuffle_partitions
from loadwright.sinks.base import Target
from loadwright.sinks.folder import KeyedTable
from loadwright.sources.tables import get_table_path
from loadwright.warehouse import Warehouse

# Split a backlog into at least this many micro-batches so an interruption does not lose all progress.
BACKLOG_BATCHES = 3
BYTES_PER_TASK_AND_BATCH = 256 * 1024 * 1024

STATE_STORE = "spark.sql.streaming.stateStore"
# Jobs must not drop late rows, so state never expires and is stored on disk rather than on the heap.
ROCKSDB_STATE_STORE_CONF = {
    f"{STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}

BatchWriter = Callable[[DataFrame, str], object]


@dataclass(frozen=True)
class Flow:
    """A streaming DataFrame and the writer for its micro-batches.

    `write` receives the batch and a load ID that is stable when the batch is replayed after a restart.
    In `update` mode, a batch contains only the aggregate groups that changed.
    """

    name: str
    stream: DataFrame
    write: BatchWriter
    mode: str = "append"


class StreamJob:
    """A streaming job that checkpoints to the warehouse so it can resume after a restart.

    If `every` sets a trigger interval, such as "10 minutes", the job runs until stopped. Otherwise it
    processes all available data in size-limited micro-batches and returns.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, every: str | None = None
    ) -> None:
        self.spark = warehouse.spark
        self.folder = warehouse.stream(name)
        self.every = every

    def read_table(self, source_dir: str, name: str, schema: str) -> DataFrame:
        """Read a source table as a stream, watching a directory for new files or replaying a single file once.

        Raises `LoadError` if a single file has changed since it was streamed, as new rows cannot be identified.
        """
        source = Location(self.spark, get_table_path(source_dir, name))
        if not source.is_file():
            return self._watching(source).schema(schema).parquet(source.path)
        replay_dir = self.folder / "replay" / name
        version = f"{source.size_bytes()} bytes at {source.modified_at()}"
        if not replay_dir.exists():
            df = self.spark.read.schema(schema).parquet(source.path)
            with replay_dir.publishing() as staging_dir:
                df.write.option(
                    "maxRecordsPerFile", math.ceil(df.count() / BACKLOG_BATCHES)
                ).parquet(staging_dir.path)
                (staging_dir / "_source").write_text(version)
        if (
            not (replay_dir / "_source").exists()
            or (replay_dir / "_source").read_text() != version
        ):
            raise LoadError(
                f"{source} has changed since it was streamed; deliver new rows as new files in a folder"
            )
        max_files = math.ceil(len(replay_dir.glob("*.parquet")) / BACKLOG_BATCHES)
        return (
            self.spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", max_files)
            .parquet(replay_dir.path)
        )

    def watch_files(self, folder: str, pattern: str) -> DataStreamReader:
        """Return a stream reader for files anywhere under `folder` whose names match the glob `pattern`."""
        return self._watching(Location(self.spark, folder)).options(
            pathGlobFilter=pattern, recursiveFileLookup=True
        )

    def appending(self, name: str, stream_df: DataFrame, target: Target) -> Flow:
        """Build a flow that appends each row of `stream_df` to `target` exactly once."""
        target.create_if_missing(stream_df.schema)
        return Flow(name, stream_df, target.insert)

    def updating(
        self, name: str, aggregate_df: DataFrame, target: KeyedTable, growing: str
    ) -> Flow:
        """Build a flow that upserts the changed groups of a streaming aggregation into `target`.

        `growing` names a column that increases with every update, such as a row count. It serves as the
        row version, which makes batch replays idempotent.
        """
        target.create_if_missing(aggregate_df.schema)
        return Flow(
            name,
            aggregate_df,
            lambda updates_df, _: target.upsert(updates_df, [growing]),
            "update",
        )

    def rereading(self, writer: BatchWriter) -> BatchWriter:
        """Wrap a writer that scans its batch more than once or uses it in a join.

        The batch is materialized first so stateful operators run only once. It is read back in the
        job's own session because the stream's cloned session has adaptive query execution disabled.
        """

        def write_snapshot(batch_df: DataFrame, load_id: str) -> None:
            batch_snapshot = snapshot(batch_df, spark=self.spark)
            if batch_snapshot.count:
                writer(batch_snapshot.rows, load_id)

        return write_snapshot

    def run(self, *flows: Flow) -> None:
        """Run the flows concurrently. If one fails, stop them all and raise its error."""
        queries: list[StreamingQuery] = []
        try:
            # A streaming query copies the session configuration when it starts.
            with scoped_settings(self.spark, self._state_settings()):
                queries.extend(self._start(flow) for flow in flows)
            active_queries = queries
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in queries:
                query.stop()

    def _watching(self, folder: Location) -> DataStreamReader:
        max_bytes = BYTES_PER_TASK_AND_BATCH * get_shuffle_partitions(self.spark)
        if not self.every:
            max_bytes = min(max_bytes, folder.size_bytes() // BACKLOG_BATCHES + 1)
        # By default, Spark ignores new files with a timestamp more than a week older than the latest file's.
        return self.spark.readStream.options(
            maxBytesPerTrigger=max_bytes, maxFileAge="36500d"
        )

    def _state_settings(self) -> dict[str, object]:
        """Return defaults for unset state store options. Checkpoints pin them, so they do not vary with input size."""
        return {
            key: value
            for key, value in ROCKSDB_STATE_STORE_CONF.items()
            if self.spark.conf.get(key, None) is None
        }

    def _start(self, flow: Flow) -> StreamingQuery:
        checkpoint = self.folder / "checkpoints" / flow.name
        # Batch IDs reset with a new checkpoint, so load IDs also include a unique checkpoint ID.
        if not (checkpoint / "identity").exists():
            with (checkpoint / "identity").publishing() as staging_dir:
                (staging_dir / "id").write_text(uuid.uuid4().hex[:12])
        checkpoint_id = (checkpoint / "identity" / "id").read_text()
        started_batch_ids = {entry.name for entry in checkpoint.glob("offsets/*")}

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_scratch():
                # Materialize replays: targets skip committed loads, but state is only saved if the batch is consumed.
                if str(batch_id) in started_batch_ids:
                    batch_df = snapshot(batch_df).rows
                flow.write(batch_df, f"{checkpoint_id}-{batch_id:010d}")

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            flow.stream.writeStream.outputMode(flow.mode)
            .foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint.path)
            .trigger(**trigger)
            .start()
        )
