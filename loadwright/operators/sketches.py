"""Approximate statistics from fixed-size sketches. Input rows are scanned but never shuffled."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    shiftrightunsigned,
    struct,
)
from pyspark.sql.types import StructField

from loadwright.functions.sql_text import identifier
from loadwright.operators.profiling import profile_columns, union_all
from loadwright.scratch import snapshot
from loadwright.sources.tables import create_literal_df

# 2^14 registers give HyperLogLog a standard error of 0.8%.
HLL_PRECISION = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# This many counters keep the frequency error below 0.1% of the row count.
FREQUENCY_COUNTERS = 2000
# A proportion estimated from this many values has a standard error below 0.8%.
OVERLAP_SAMPLE_SIZE = 4096


def distinct_counts(rows: DataFrame) -> DataFrame:
    """Return each column's exact `non_null_count` and approximate distinct count."""

    def build_metrics(_: int, field: StructField) -> dict[str, str]:
        name = identifier(field.name)
        # Hash first so the sketch accepts any type and counts empty strings, which it would otherwise skip.
        sketch = f"hll_sketch_agg(if({name} IS NULL, NULL, xxhash64({name})), {HLL_PRECISION})"
        return {
            "non_null_count": f"count({name})",
            "approx_distinct": f"hll_sketch_estimate({sketch})",
        }

    return profile_columns(rows, build_metrics)


def estimate_quantiles(
    rows: DataFrame, keys: Sequence[str], column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate each `percentile` of `column` per group, with the exact `value_count`. Nulls are ignored."""
    estimates = percentile_approx(
        column, [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        rows.where(col(column).isNotNull())
        .groupBy(*keys)
        .agg(
            count("*").alias("value_count"),
            estimates.alias(column),
            lit(list(percentiles)).alias("percentile"),
        )
        .select(*keys, "value_count", inline(arrays_zip("percentile", column)))
        .select(*keys, "percentile", "value_count", column)
    )


def find_frequent_values(
    rows: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return, as strings, each column's non-null values estimated to occur in at least `min_share` of the rows."""
    k = math.ceil(1 / min_share) + 1
    top_k_structs = [
        struct(
            lit(name).alias("column_name"),
            expr(
                f"approx_top_k(string({identifier(name)}), {k}, {max(FREQUENCY_COUNTERS, 20 * k)}) AS top"
            ),
        )
        for name in columns
    ]
    return (
        rows.agg(array(*top_k_structs).alias("tops"), count("*").alias("table_rows"))
        .selectExpr("inline(tops)", "table_rows")
        .selectExpr(
            "column_name", "inline(top) AS (key_value, approx_rows)", "table_rows"
        )
        .where(
            col("key_value").isNotNull()
            & (col("approx_rows") >= min_share * col("table_rows"))
        )
    )


def estimate_containment(columns: Mapping[str, DataFrame]) -> DataFrame:
    """For each ordered pair of one-column tables, estimate the fraction of the first's distinct values in the second.

    A fixed-size sample of each column's distinct values is matched against every full column. Unlike a
    sketch intersection, this stays accurate when one column is much larger than the other.
    """
    spark = next(iter(columns.values())).sparkSession
    hashes_df = union_all(
        df.toDF("value")
        .dropna()
        .select(lit(name).alias("name"), expr("xxhash64(string(value)) AS hash"))
        for name, df in columns.items()
    )
    # Safe to broadcast: one row per column.
    cardinality_df = broadcast(
        hashes_df.groupBy("name").agg(
            hll_sketch_estimate(hll_sketch_agg("hash")).alias("size")
        )
    )
    is_sampled = shiftrightunsigned("hash", 1) / 2.0**63 <= OVERLAP_SAMPLE_SIZE / col(
        "size"
    )
    sample_df = snapshot(
        hashes_df.join(cardinality_df, "name")
        .where(is_sampled)
        .select("name", "hash")
        .distinct()
    ).rows
    # Safe to broadcast: about `OVERLAP_SAMPLE_SIZE` hashes per column.
    matched_df = (
        hashes_df.join(broadcast(sample_df), "hash", "left_semi")
        .select("name", "hash")
        .distinct()
    )

    overlap_df = (
        sample_df.toDF("from_column", "hash")
        .join(matched_df.toDF("to_column", "hash"), "hash")
        .groupBy("from_column", "to_column")
        .agg(count("*").alias("shared"))
    )
    sample_sizes_df = sample_df.groupBy(col("name").alias("from_column")).agg(
        count("*").alias("sampled")
    )
    pairs = [
        {"from_column": left, "to_column": right}
        for left in columns
        for right in columns
        if left != right
    ]
    return (
        create_literal_df(spark, pairs, "from_column string, to_column string")
        .join(sample_sizes_df, "from_column", "left")
        .join(overlap_df, ["from_column", "to_column"], "left")
        .selectExpr(
            "from_column", "to_column", "coalesce(shared, 0) / sampled AS containment"
        )
    )
