"""Reproducible random sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    isnull,
    lit,
    log,
    when,
    xxhash64,
)

from loadwright.functions.draws import Draws
from loadwright.operators.ordering import top_n_per_group


def sample_per_group(df: DataFrame, key: str, sample_size: int, seed: int) -> DataFrame:
    """Sample `sample_size` rows per group without replacement, adding `pick_no` and the group size `group_rows`.

    Each row gets a random arrival time derived from its content hash, and the earliest are selected, so the
    result is independent of input order and partitioning. Exact duplicates share a hash but each needs its
    own chance of selection. They are counted, and their earliest arrival times are drawn directly: with n
    duplicates remaining, the time to the next arrival is exponential with rate n.
    """
    sampler = Draws(f"sample/{seed}", ("_content",))
    arrival_time, arrival_times = lit(0.0), []
    for i in range(sample_size):
        remaining = col("_copies") - i
        arrival_time = arrival_time - when(
            remaining > 0, log(sampler.fraction(f"wait {i}")) / remaining
        )
        arrival_times.append(arrival_time)
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = xxhash64(*df.columns, *(isnull(name) for name in df.columns))
    candidates_df = (
        df.groupBy(df.columns)
        .agg(count("*").alias("_copies"), row_hash.alias("_content"))
        .select(*df.columns, explode(array(*arrival_times)).alias("_arrival"))
        .where("_arrival IS NOT NULL")
    )
    sample_df = top_n_per_group(
        candidates_df, [key], ["_arrival", *df.columns], sample_size, "pick_no"
    ).drop("_arrival")
    group_sizes_df = df.groupBy(col(key).alias("_key")).agg(
        count("*").alias("group_rows")
    )
    return sample_df.join(group_sizes_df, col(key).eqNullSafe(col("_key"))).drop("_key")
