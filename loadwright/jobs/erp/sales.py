"""Build product sales totals, the denormalized sales table and the per-partner summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, year

from loadwright.functions.amounts import total
from loadwright.jobs.erp.extracts import (
    business_partners,
    read_native_erp_tables,
    sales_order_items,
    sales_orders,
)
from loadwright.operators.conform import DeclaredSchema
from loadwright.operators.skew import salted_join
from loadwright.plans.loads import staged_append
from loadwright.sources.jdbc import Database
from loadwright.warehouse import Warehouse

ERP_TOTAL_TYPE = "decimal(25,2)"

# Wide-table aliases for column names that occur in more than one ERP table.
PRICE_COLUMNS = ("currency", "grossamount", "netamount", "taxamount")
ORDER_ALIASES = {name: f"order_{name}" for name in PRICE_COLUMNS}
ITEM_ALIASES = {name: f"item_{name}" for name in PRICE_COLUMNS}
PARTNER_ALIASES = {
    "partnerid": "businesspartner_id",
    "createdby": "bp_createdby",
    "createdat": "bp_createdat",
    "changedby": "bp_changedby",
    "changedat": "bp_changedat",
    "currency": "businesspartner_currency",
}


def aggregate_product_sales(items: DataFrame) -> DataFrame:
    """Sum gross, net and tax amounts per product, ignoring currency. A total is null if all its inputs are null."""
    return items.groupBy("productid").agg(
        F.sum("grossamount").alias("total_amount"),
        F.sum("netamount").alias("total_net_amount"),
        F.sum("taxamount").alias("total_tax"),
    )


def join_sales_with_partners(
    orders: DataFrame, items: DataFrame, partners: DataFrame
) -> DataFrame:
    """Inner join items to orders and left join partners, returning one row per matched item with all columns.

    Partners are joined to the orders first, so that the items, by far the largest table, are shuffled once.
    """
    orders = orders.withColumnsRenamed(ORDER_ALIASES)
    items = items.withColumnsRenamed(ITEM_ALIASES)
    partners = partners.withColumnsRenamed(PARTNER_ALIASES)
    headers = salted_join(
        orders,
        partners.withColumn("partnerid", col("businesspartner_id")),
        "partnerid",
        "left",
    )
    wide_sales = salted_join(
        items, headers, "salesorderid", lookup_scans=[orders, partners]
    )
    return wide_sales.select(
        *orders.columns, *items.drop("salesorderid").columns, *partners.columns
    )


def aggregate_by_partner_year(
    orders: DataFrame, items: DataFrame, partners: DataFrame
) -> DataFrame:
    """Count orders, items and products and sum amounts per partner and year, excluding orders without items.

    Order amounts are summed from `orders`, because the wide table repeats them on every item.
    Empty company names become null, as in the wide table.
    """
    group_keys = ["partnerid", "order_year"]
    orders_with_year = orders.withColumn("order_year", year("createdat"))
    order_metrics = (
        orders_with_year.join(items.select("salesorderid").distinct(), "salesorderid")
        .groupBy(*group_keys)
        .agg(
            count("*").alias("order_count"),
            total("grossamount", ERP_TOTAL_TYPE).alias("order_gross"),
        )
    )
    item_amounts = items.select("salesorderid", "productid", "grossamount")
    item_metrics = (
        salted_join(
            item_amounts,
            orders_with_year.select("salesorderid", *group_keys),
            "salesorderid",
        )
        .groupBy(*group_keys)
        .agg(
            count("*").alias("item_count"),
            count_distinct("productid").alias("product_count"),
            total("grossamount", ERP_TOTAL_TYPE).alias("item_gross"),
        )
    )
    metric_columns = [
        "order_count",
        "item_count",
        "product_count",
        "order_gross",
        "item_gross",
    ]
    return (
        order_metrics.unionByName(item_metrics, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(*(F.max(name).alias(name) for name in metric_columns))
        .join(
            partners.selectExpr("partnerid", "nullif(companyname, '') AS companyname"),
            "partnerid",
            "left",
        )
        .select(*group_keys, "companyname", *metric_columns)
    )


def product_sales_load(
    spark: SparkSession,
    source_dir: Database | str,
    warehouse_dir: str | None = None,
    *,
    destination: Database | str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Aggregate order items per product and append the totals to the warehouse through staged CSV."""
    totals = aggregate_product_sales(sales_order_items(spark, source_dir))
    return _load(
        Warehouse(spark, warehouse_dir), destination, "product_sales", totals, run_id
    )


def sales_business_load(
    spark: SparkSession,
    source_dir: Database | str,
    warehouse_dir: str | None = None,
    *,
    destination: Database | str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Denormalize orders, items and business partners and append them to the warehouse through staged CSV."""
    wide_sales = join_sales_with_partners(*_read_erp_tables(spark, source_dir))
    return _load(
        Warehouse(spark, warehouse_dir),
        destination,
        "sales_business",
        wide_sales,
        run_id,
    )


def erp_sales_wide_load(
    spark: SparkSession,
    source_dir: Database | str,
    warehouse_dir: str | None = None,
    *,
    destination: Database | str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Denormalize native ERP orders, items and partners and load the full 42-column table through staged CSV."""
    wide_sales = join_sales_with_partners(*read_native_erp_tables(spark, source_dir))
    return _load(
        Warehouse(spark, warehouse_dir),
        destination,
        "erp_sales_wide",
        wide_sales,
        run_id,
    )


def partner_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize sales per business partner and year, counting each order's amount once."""
    return aggregate_by_partner_year(*_read_erp_tables(spark, source_dir))


def _read_erp_tables(spark: SparkSession, source_dir: str) -> list[DataFrame]:
    return [
        extract(spark, source_dir)
        for extract in (sales_orders, sales_order_items, business_partners)
    ]


def _load(
    warehouse: Warehouse,
    destination: Database | str | None,
    table_name: str,
    df: DataFrame,
    run_id: str | None,
) -> DataFrame:
    """Append to the target by column position, validating rows against the target's schema."""
    target = warehouse.target(table_name, destination)
    target.create_if_missing(df.schema)
    staged_append(
        df, DeclaredSchema(target.schema()), warehouse.stage(table_name), target, run_id
    )
    return target.read()
