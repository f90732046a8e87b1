"""Skew-resistant joins for data with hot keys.

Adaptive query execution (AQE) splits oversized join partitions automatically, but has limitations. It
measures input bytes, so it misses keys whose m and n rows fan out to m x n, and keys whose narrow rows are
expensive to write. It also only applies to joins that read two shuffles directly, which excludes the second
of two joins on the same key and joins to an aggregate. Three joins cover these cases:

- `salted_multiway_join` for many-to-many joins of any number of tables,
- `salted_join` for many-to-one joins from a large table,
- `lookup_join` for joins to an aggregate, where counting keys first would require too much recomputation.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from loadwright.operators.partitioning import (
    estimated_bytes,
    is_broadcastable,
    choose_partition_count,
)
from loadwright.session import get_rows_per_task, get_shuffle_partitions

SALT_COLUMN = "lane"
# Minimum on-disk size of a distinct row, used to skip hot group detection on small inputs.
MIN_BYTES_PER_ROW = 2
# Salt buckets are hash-partitioned, so each task needs several to balance the load.
SALT_BUCKETS_PER_TASK = 4
# Hot groups are detected by sampling. This is the expected sample count for a group at the threshold.
SAMPLED_ROWS = 64
MIN_SKEW_THRESHOLD = 256


@dataclass(frozen=True)
class _HotKeys:
    """Row counts per join side, indexed by key hash, for keys that produce more than `limit` rows."""

    side_rows: Mapping[int, Sequence[int]]
    limit: float

    @classmethod
    def among(cls, counts_df: DataFrame, min_rows: int) -> _HotKeys | None:
        """Select hot keys from per-key counts. The threshold scales with the total, which bounds their number."""
        num_buckets = SALT_BUCKETS_PER_TASK * get_shuffle_partitions(
            counts_df.sparkSession
        )
        observation = Observation()
        candidates_df = counts_df.observe(
            observation, F.sum("joined_rows").alias("total")
        ).where(col("joined_rows") > min_rows)
        top_keys = (
            candidates_df.orderBy(desc("joined_rows")).limit(num_buckets).collect()
        )
        threshold = (
            max(min_rows, observation.get["total"] / num_buckets)
            if top_keys
            else min_rows
        )
        hot_key_counts = {
            row.fingerprint: row.side_rows
            for row in top_keys
            if row.joined_rows > threshold
        }
        return cls(hot_key_counts, threshold) if hot_key_counts else None

    def spread(self, dfs: Sequence[DataFrame], key: str) -> list[DataFrame]:
        """Add the salt column to each join side. Sides beyond those that were counted are only replicated."""
        grids = {
            key_hash: self._grid(row_counts)
            for key_hash, row_counts in self.side_rows.items()
        }
        bucket_counts = [
            _salt_bucket_count(key, dict(zip(grids, counts)))
            for counts in zip(*grids.values())
        ]
        return [
            _salt_and_replicate(df, bucket_counts, side_index)
            for side_index, df in enumerate(dfs)
        ]

    def _grid(self, row_counts: Sequence[int]) -> list[int]:
        """Return salt bucket counts per side, halving the largest buckets until each cell's output fits `limit`."""
        grid = [1] * len(row_counts)
        while math.prod(row_counts) > self.limit * math.prod(grid):
            grid[max(range(len(grid)), key=lambda i: row_counts[i] / grid[i])] *= 2
        return grid


def compute_key_fanout(dfs: Sequence[DataFrame], key: str) -> DataFrame:
    """Return each non-null key's hash (`fingerprint`), per-side counts (`side_rows`) and their product (`joined_rows`).

    Only an 8-byte hash of the key and its counts are shuffled, and the join itself is never run.
    """
    tagged_dfs = [
        df.where(col(key).isNotNull()).select(
            xxhash64(key).alias("fingerprint"), lit(i).alias("side")
        )
        for i, df in enumerate(dfs)
    ]
    counts = [f"count_if(side = {i})" for i in range(len(dfs))]
    return (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("fingerprint")
        .agg(
            expr(f"array({', '.join(counts)}) AS side_rows"),
            expr(f"1D * {' * '.join(counts)} AS joined_rows"),
        )
    )


def get_skew_threshold(spark: SparkSession, row_count: int) -> int:
    """Return the size at which a group is considered skewed in a shuffle of `row_count` rows."""
    return min(get_rows_per_task(spark), MIN_SKEW_THRESHOLD) + row_count // (
        SALT_BUCKETS_PER_TASK * get_shuffle_partitions(spark)
    )


def build_hot_group_predicate(
    df: DataFrame, keys: Sequence[str], min_rows: int | None = None
) -> Column | None:
    """Build a predicate matching the largest groups, of about `min_rows` rows or more. Return None if none exist."""
    hot_keys = _find_hot_groups(df, keys, min_rows)
    return xxhash64(*keys).isin(list(hot_keys.side_rows)) if hot_keys else None


def add_salt(
    dfs: Sequence[DataFrame], key: str, fanout_df: DataFrame | None = None
) -> list[DataFrame]:
    """Add a salt column to each side so that an inner join on `key` and the salt equals one on `key` alone.

    Each hot key is split into a grid of salt buckets with one axis per join side. A row gets one bucket on
    its own side's axis and is replicated along the others, so each combination of rows joins in exactly one
    cell. All other keys get salt 0 and are not replicated.
    """
    spark = dfs[0].sparkSession
    hot_keys = (
        _find_high_fanout_keys(dfs, key)
        if fanout_df is None
        else _HotKeys.among(fanout_df, get_rows_per_task(spark))
    )
    if hot_keys:
        # An explicit partition count stops AQE from coalescing the salted partitions, whose input is small.
        return [
            df.repartition(get_shuffle_partitions(spark), key, SALT_COLUMN)
            for df in hot_keys.spread(dfs, key)
        ]
    return [
        df.withColumn(SALT_COLUMN, lit(0)) for df in _repartition_small_sides(dfs, key)
    ]


def run_salted_query(
    dfs: Sequence[DataFrame],
    key: str,
    query: Callable[[Sequence[DataFrame]], DataFrame],
) -> DataFrame:
    """Run `query(dfs)` with hot keys salted. It must inner-join all inputs on `key` and otherwise only select it.

    The salt is packed into a struct with the join key, so it is transparent to the query.
    """
    hot_keys = _find_high_fanout_keys(dfs, key)
    if not hot_keys:
        return query(_repartition_small_sides(dfs, key))
    salted_key = when(isnotnull(key), struct(col(key).alias("_key"), SALT_COLUMN))
    salted_dfs = [
        df.withColumn(key, salted_key).drop(SALT_COLUMN).dropna(subset=key)
        for df in hot_keys.spread(dfs, key)
    ]
    result_df = query(
        [
            df.repartition(get_shuffle_partitions(df.sparkSession), key)
            for df in salted_dfs
        ]
    )
    positional_df = result_df.toDF(*(f"c{i}" for i in range(len(result_df.columns))))
    unsalted_columns = [
        f"{name}._key" if dtype.startswith("struct<_key:") else name
        for name, dtype in positional_df.dtypes
    ]
    return positional_df.select(unsalted_columns).toDF(*result_df.columns)


def salted_multiway_join(
    dfs: Sequence[DataFrame], key: str, fanout_df: DataFrame | None = None
) -> DataFrame:
    """Inner-join all `dfs` on `key` (many-to-many), salting hot keys to distribute them across tasks.

    Pass an existing `compute_key_fanout` result as `fanout_df` to save a pass over each input.
    """
    return reduce(
        lambda left, right: left.join(right, [key, SALT_COLUMN]),
        add_salt(dfs, key, fanout_df),
    ).drop(SALT_COLUMN)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    lookup_scans: Sequence[DataFrame] = (),
) -> DataFrame:
    """Perform an inner or left many-to-one join, salting hot keys (including null) to distribute them across tasks.

    The keys of `df` are counted first, so it should be cheap to read twice. A small `lookup_df` is broadcast
    instead. If it is itself a join, pass the tables that bound its size as `lookup_scans`.
    """
    if is_broadcastable(*lookup_scans or [lookup_df]):
        return df.join(broadcast(lookup_df), key, how)
    hot_keys = (
        _find_hot_groups(df, [key]) if _key_types_match([df, lookup_df], key) else None
    )
    if not hot_keys:
        return df.join(lookup_df, key, how)
    salted_df, replicated_df = hot_keys.spread([df, lookup_df], key)
    return salted_df.join(replicated_df, [key, SALT_COLUMN], how).drop(SALT_COLUMN)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to an aggregate on `keys` in a way that lets AQE split skewed partitions."""
    return df.join(allow_skew_split(lookup_df, keys), list(keys), how)


def allow_skew_split(aggregated_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the same rows with a plan that allows AQE skew handling in a later join on `keys`.

    `greatest(key, key)` equals the key but hides the aggregate's existing partitioning from the optimizer.
    Unless it is broadcast, this side then gets its own shuffle, which the skew join rule requires.
    """
    return aggregated_df.withColumns({key: greatest(key, key) for key in keys})


def _find_high_fanout_keys(dfs: Sequence[DataFrame], key: str) -> _HotKeys | None:
    min_rows = get_rows_per_task(dfs[0].sparkSession)
    return (
        _HotKeys.among(compute_key_fanout(dfs, key), min_rows)
        if _key_types_match(dfs, key)
        else None
    )


def _repartition_small_sides(dfs: Sequence[DataFrame], key: str) -> list[DataFrame]:
    num_partitions = choose_partition_count(*dfs)
    return [df.repartition(num_partitions, key) if num_partitions else df for df in dfs]


def _key_types_match(dfs: Sequence[DataFrame], key: str) -> bool:
    """Return whether `key` has the same type in all inputs, which equal keys need in order to hash equally."""
    return len({df.select(key).schema[0].dataType for df in dfs}) == 1


def _find_hot_groups(
    df: DataFrame, keys: Sequence[str], min_rows: int | None = None
) -> _HotKeys | None:
    min_rows = min_rows or get_rows_per_task(df.sparkSession)
    if estimated_bytes(df) < MIN_BYTES_PER_ROW * min_rows:
        return None
    fraction = min(1.0, SAMPLED_ROWS / min_rows)
    sample_df = df.select(xxhash64(*keys).alias("fingerprint")).sample(fraction, seed=0)
    group_sizes_df = sample_df.groupBy("fingerprint").agg(
        (count("*") / fraction).alias("joined_rows")
    )
    return _HotKeys.among(
        group_sizes_df.withColumn("side_rows", array("joined_rows")), min_rows
    )


def _salt_bucket_count(key: str, bucket_counts: Mapping[int, int]) -> Column:
    entries = ", ".join(
        f"{key_hash}L, {num_buckets}" for key_hash, num_buckets in bucket_counts.items()
    )
    bucket_count_map = expr(f"map({entries})")
    key_hash = xxhash64(key)
    return when(
        key_hash.isin(list(bucket_counts)), bucket_count_map[key_hash]
    ).otherwise(1)


def _salt_and_replicate(
    df: DataFrame, bucket_counts: Sequence[Column], side_index: int
) -> DataFrame:
    # The salt is deterministic across task retries. Including the partition ID also spreads exact duplicates.
    hashable_columns = [
        df[name]
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    salted_df = df.withColumns(
        {
            "_salt": xxhash64(*hashable_columns, spark_partition_id()),
            SALT_COLUMN: lit(0),
        }
    )
    for i, num_buckets in enumerate(bucket_counts):
        bucket = (
            pmod("_salt", num_buckets).cast("int")
            if i == side_index
            else explode(sequence(lit(0), num_buckets - 1))
        )
        salted_df = salted_df.withColumn("_position", bucket).withColumn(
            SALT_COLUMN, col(SALT_COLUMN) * num_buckets + col("_position")
        )
    return salted_df.drop("_salt", "_position")
