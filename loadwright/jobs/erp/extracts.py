"""Read ERP sales tables in their native schema or from an `orders`, `lineitem` and `customer` export.

The export stores amounts as doubles, which are cast to decimals, rounding half away from zero. Non-finite
or overflowing amounts become null, and the null propagates to any derived amount.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DecimalType

from loadwright.operators.columns import project_columns
from loadwright.operators.partitioning import repartition_small_scan
from loadwright.sources.jdbc import Database
from loadwright.sources.tables import read_table

AMOUNT_TYPE = DecimalType(15, 2)

# Native ERP columns for orders, order items and business partners.
ORDER_COLUMNS = """
    salesorderid createdby createdat changedby changedat fiscvariant fiscalyearperiod noteid partnerid salesorg
    currency grossamount netamount taxamount lifecyclestatus billingstatus deliverystatus
""".split()
ITEM_COLUMNS = """
    salesorderid salesorderitem productid currency grossamount netamount taxamount itematpstatus opitempos quantity
    quantityunit deliverydate
""".split()
PARTNER_COLUMNS = """
    partnerid partnerrole emailaddress phonenumber faxnumber webaddress addressid companyname legalform createdby
    createdat changedby changedat currency
""".split()


def read_native_erp_tables(
    spark: SparkSession, source: Database | str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read orders, items and partners with all native columns. Orders and partners share one header table."""
    headers = read_table(spark, source, "erp_headers")
    header_type = col("header_type")
    return (
        project_columns(headers.where(header_type == "order"), ORDER_COLUMNS),
        project_columns(
            repartition_small_scan(read_table(spark, source, "erp_sales_order_items")),
            ITEM_COLUMNS,
        ),
        project_columns(headers.where(header_type == "partner"), PARTNER_COLUMNS),
    )


def sales_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "orders").select(
        col("o_orderkey").alias("salesorderid"),
        col("o_orderdate").cast("date").alias("createdat"),
        col("o_custkey").alias("partnerid"),
        col("o_totalprice").try_cast(AMOUNT_TYPE).alias("grossamount"),
        col("o_orderstatus").alias("lifecyclestatus"),
    )


def sales_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    items_with_amounts = (
        repartition_small_scan(read_table(spark, source_dir, "lineitem"))
        .withColumn("netamount", col("l_extendedprice").try_cast(AMOUNT_TYPE))
        .withColumn(
            "taxamount",
            (col("netamount") * col("l_tax").try_cast(AMOUNT_TYPE)).try_cast(
                AMOUNT_TYPE
            ),
        )
    )
    return items_with_amounts.select(
        col("l_orderkey").alias("salesorderid"),
        col("l_linenumber").alias("salesorderitem"),
        col("l_partkey").alias("productid"),
        (col("netamount") + col("taxamount"))
        .try_cast(AMOUNT_TYPE)
        .alias("grossamount"),
        "netamount",
        "taxamount",
        col("l_linestatus").alias("itematpstatus"),
        col("l_quantity").try_cast("decimal(10,0)").try_cast("int").alias("quantity"),
        col("l_shipdate").cast("date").alias("deliverydate"),
    )


def business_partners(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "customer").select(
        col("c_custkey").alias("partnerid"),
        col("c_mktsegment").alias("partnerrole"),
        col("c_name").alias("companyname"),
    )
