"""Size-based heuristics for repartitioning and broadcasting small inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

MIN_BYTES_PER_TASK = 256 * 1024
# Spark's minimum file split size.
MIN_SPLIT_BYTES = 4 * 1024 * 1024


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a file scan is the total file size."""
    return int(str(rows._jdf.queryExecution().analyzed().stats().sizeInBytes()))


def choose_partition_count(*dfs: DataFrame) -> int | None:
    """Return a partition count for small scans, or None if they are tiny or large enough for Spark to split."""
    parallelism = dfs[0].sparkSession.sparkContext.defaultParallelism
    total_bytes = sum(map(estimated_bytes, dfs))
    num_partitions = min(parallelism, total_bytes // MIN_BYTES_PER_TASK)
    return (
        num_partitions
        if num_partitions > 1 and total_bytes < parallelism * MIN_SPLIT_BYTES
        else None
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan to parallelize expensive per-row work. Large scans are never shuffled."""
    num_partitions = choose_partition_count(df)
    return df.repartition(num_partitions) if num_partitions else df


def is_broadcastable(*dfs: DataFrame) -> bool:
    """Return whether broadcast joins are enabled and the combined input is smaller than one file split."""
    broadcast_enabled = (
        dfs[0].sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"
    )
    return broadcast_enabled and sum(map(estimated_bytes, dfs)) < MIN_SPLIT_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a small table that one plan joins repeatedly. Spark would otherwise broadcast each smaller side."""
    return broadcast(df) if is_broadcastable(df) else df
