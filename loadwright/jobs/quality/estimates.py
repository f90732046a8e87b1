"""Low-cost estimates and samples for detecting data problems before running a load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from loadwright.functions.amounts import total
from loadwright.jobs.retail.schema import raw_sales, typed_sales
from loadwright.operators.profiling import per_table, union_all
from loadwright.operators.sampling import sample_per_group
from loadwright.operators.sketches import (
    estimate_containment,
    distinct_counts,
    find_frequent_values,
    estimate_quantiles,
)
from loadwright.operators.skew import compute_key_fanout
from loadwright.sources.tables import read_tables

LARGE_EXTRACTS = ("crm_customers", "raw_retail_sales", "customer_rcp")
PERCENTILES = (1, 25, 50, 75, 99)
PREVIEW_COLUMNS = ("record_id", "sale_date", "product_name", "quantity", "total_amount")

SKEW_CANDIDATES = (
    "raw_retail_sales.store_id",
    "raw_retail_sales.product_name",
    "customer_orders.customer_id",
    "support_tickets.customer_id",
    "truck_tickets.site_cd",
)
# Midway between a share of 2%, which must be reported, and one of 1%, which must not.
HOT_KEY_THRESHOLD = 0.015

ID_COLUMNS = (
    "crm_customers.customer_id",
    "customer_addresses.customer_id",
    "customer_orders.customer_id",
    "support_tickets.customer_id",
    "raw_retail_sales.customer_id",
    "customer_orders.order_id",
    "order_items.order_id",
    "customer_payments.order_id",
)

# Maps each transfer to its join key and input tables.
JOINING_TRANSFERS = {
    "customer_full": ("customer_id", ("crm_customers", "customer_addresses")),
    "customer_tickets": ("customer_id", ("support_tickets", "crm_customers")),
    "order_payments": (
        "order_id",
        ("order_items", "customer_orders", "customer_payments"),
    ),
    "customer_truck": ("site_cd", ("truck_tickets", "customer_rcp")),
}


def approx_column_cardinality(
    spark: SparkSession, source_dir: str, *, tables: Sequence[str] = LARGE_EXTRACTS
) -> DataFrame:
    """Estimate the number of distinct values in every column of the large extracts."""
    return per_table(read_tables(spark, source_dir, tables), distinct_counts)


def approx_amount_quantiles(
    spark: SparkSession, source_dir: str, *, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of retail amounts per category, to help set outlier thresholds."""
    amounts_df = typed_sales(spark, source_dir).withColumnRenamed(
        "total_amount", "amount"
    )
    return estimate_quantiles(amounts_df, ["category"], "amount", percentiles)


def approx_hot_keys(
    spark: SparkSession,
    source_dir: str,
    *,
    columns: Sequence[str] = SKEW_CANDIDATES,
    min_share: float = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Find the values in each `table.column` that are frequent enough to cause data skew in a transfer."""
    columns_by_table = _group_columns_by_table(columns)
    tables = read_tables(spark, source_dir, columns_by_table)
    hot_keys_df = per_table(
        {
            name: find_frequent_values(df, columns_by_table[name], min_share)
            for name, df in tables.items()
        }
    )
    key_column = concat_ws(".", "table_name", "column_name").alias("key_column")
    return hot_keys_df.select(key_column, "key_value", "approx_rows", "table_rows")


def approx_join_size(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the output row count of each transfer's join, to detect excessive fan-out before it runs.

    Rows are counted per hashed key rather than sampled, because a sample misses the few high-fan-out keys.
    """
    tables = read_tables(
        spark,
        source_dir,
        (name for _, table_names in JOINING_TRANSFERS.values() for name in table_names),
    )
    return union_all(
        compute_key_fanout([tables[name] for name in table_names], join_key).agg(
            lit(transfer).alias("transfer"),
            total("joined_rows", "bigint").alias("approx_rows"),
        )
        for transfer, (join_key, table_names) in JOINING_TRANSFERS.items()
    )


def approx_key_overlap(
    spark: SparkSession, source_dir: str, *, columns: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Estimate pairwise containment between ID columns to discover undeclared foreign keys."""
    columns_by_table = _group_columns_by_table(columns)
    tables = read_tables(spark, source_dir, columns_by_table)
    return estimate_containment(
        {
            f"{table}.{column}": tables[table].select(column)
            for table in columns_by_table
            for column in columns_by_table[table]
        }
    )


def stratified_preview_sample(
    spark: SparkSession, source_dir: str, *, size: int = 5, seed: int = 0
) -> DataFrame:
    """Draw a reproducible sample of up to `size` raw rows per store, so that small stores are represented."""
    sales_df = raw_sales(spark, source_dir).select("store_id", *PREVIEW_COLUMNS)
    sample_df = sample_per_group(sales_df, "store_id", size, seed)
    return sample_df.select(
        "store_id", "pick_no", col("group_rows").alias("store_rows"), *PREVIEW_COLUMNS
    )


def _group_columns_by_table(qualified_columns: Sequence[str]) -> dict[str, list[str]]:
    columns_by_table: dict[str, list[str]] = {}
    for qualified_column in qualified_columns:
        table, _, column = qualified_column.partition(".")
        columns_by_table.setdefault(table, []).append(column)
    return columns_by_table
