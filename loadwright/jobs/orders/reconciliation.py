"""Order-level reconciliation. Items and payments are aggregated before joining to avoid fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from loadwright.functions.amounts import MONEY_TOTAL_TYPE, coalesce_to_zero, total
from loadwright.jobs.orders.combinations import ORDER_TABLES
from loadwright.sources.tables import read_tables


def aggregate_payments_per_order(payments_df: DataFrame) -> DataFrame:
    """Return per-order `payment_rows` and `stored_amount` (including duplicates) and `paid_amount` (deduplicated)."""
    return (
        payments_df.groupBy("order_id", "payment_id")
        .agg(
            count("*").alias("copies"),
            F.max("payment_amount").alias("once"),
            F.sum("payment_amount").alias("all"),
        )
        .groupBy("order_id")
        .agg(
            F.sum("copies").alias("payment_rows"),
            total("all").alias("stored_amount"),
            total("once").alias("paid_amount"),
        )
    )


def compute_fanout_per_order(
    items_df: DataFrame, orders_df: DataFrame, payments_df: DataFrame
) -> DataFrame:
    """Compute each order's row count and payment total in the denormalized join without running that join."""
    joined_paid_amount = (col("item_rows") * col("stored_amount")).cast(
        MONEY_TOTAL_TYPE
    )
    return (
        orders_df.select("order_id")
        .join(
            items_df.groupBy("order_id").agg(count("*").alias("item_rows")), "order_id"
        )
        .join(aggregate_payments_per_order(payments_df), "order_id")
        .select(
            "order_id",
            "item_rows",
            "payment_rows",
            (col("item_rows") * col("payment_rows")).alias("joined_rows"),
            "paid_amount",
            joined_paid_amount.alias("joined_paid_amount"),
            (joined_paid_amount - col("paid_amount"))
            .cast(MONEY_TOTAL_TYPE)
            .alias("overstated_amount"),
        )
    )


def reconcile_orders(
    items_df: DataFrame, orders_df: DataFrame, payments_df: DataFrame
) -> DataFrame:
    """Compare order totals with deduplicated item and payment sums, and derive the balance and payment state."""
    item_totals_df = (
        items_df.select("order_item_id", "order_id", "quantity", "price_per_item")
        .distinct()
        .groupBy("order_id")
        .agg(F.sum(col("quantity") * col("price_per_item")).alias("items_amount"))
    )
    payment_state = expr("""
        CASE WHEN total_amount IS NULL THEN 'unknown'
             WHEN balance = 0 THEN 'settled'
             WHEN paid_amount = 0 THEN 'unpaid'
             WHEN balance > 0 THEN 'underpaid'
             ELSE 'overpaid' END
    """)
    return (
        orders_df.join(item_totals_df, "order_id", "left")
        .join(aggregate_payments_per_order(payments_df), "order_id", "left")
        .select(
            "order_id",
            "total_amount",
            coalesce_to_zero("items_amount", "decimal(32,2)").alias("items_amount"),
            coalesce_to_zero("paid_amount").alias("paid_amount"),
        )
        .withColumn(
            "balance", (col("total_amount") - col("paid_amount")).cast(MONEY_TOTAL_TYPE)
        )
        .withColumns(
            {
                "items_match": col("items_amount") == col("total_amount"),
                "payment_state": payment_state,
            }
        )
    )


def join_fanout_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the per-order row fan-out and payment overstatement caused by joining items to payments."""
    return compute_fanout_per_order(
        *read_tables(spark, source_dir, ORDER_TABLES).values()
    )


def order_payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile each order's total with its items and its payments."""
    return reconcile_orders(*read_tables(spark, source_dir, ORDER_TABLES).values())
