"""Deduplication by key and SCD Type 2 version history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from loadwright.operators.ordering import OrderedGroups


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order`, breaking ties on the remaining columns. Nulls sort lowest.

    This uses an aggregate rather than a window, so map-side aggregation reduces a hot key to one row per
    task. All columns are compared, so the result never depends on input order.
    """
    return _deduplicate_by_key(df, keys, F.max(_ordering_struct(df, keys, order)))


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key, using the same ordering as `latest_per_key`."""
    return _deduplicate_by_key(df, keys, F.min(_ordering_struct(df, keys, order)))


def build_version_history(df: DataFrame, key: str, timestamp_column: str) -> DataFrame:
    """Build an SCD Type 2 history with numbered versions and contiguous validity periods for each key.

    Records with the same key and timestamp are deduplicated by keeping the greatest. An unchanged record
    does not start a new version, but reverting to earlier values does. `valid_to` is exclusive.
    """
    attributes = [name for name in df.columns if name not in (key, timestamp_column)]
    state = struct(*attributes)
    versions = (
        OrderedGroups.of(
            latest_per_key(df, [key, timestamp_column], attributes),
            [key],
            [timestamp_column],
        )
        .with_previous("_before", state)
        .where(~state.eqNullSafe(col("_before")))
        .with_running_total("version_no", lit(1))
        .with_next("valid_to", col(timestamp_column))
    )
    return versions.rows.select(
        key,
        col("version_no").cast("int"),
        *attributes,
        col(timestamp_column).alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


def _ordering_struct(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> Column:
    return struct(*order, *(name for name in df.columns if name not in (*keys, *order)))


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], agg_expr: Column
) -> DataFrame:
    return (
        df.groupBy(*keys)
        .agg(agg_expr.alias("_winner"))
        .select(*keys, "_winner.*")
        .select(df.columns)
    )
