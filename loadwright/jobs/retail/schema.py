"""The declared sales record schema that every retail job validates its input against."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DateType, DecimalType, IntegerType, VarcharType

from loadwright.functions.conversions import NULL_TOKENS
from loadwright.functions.text import format_month
from loadwright.operators.conform import DeclaredSchema, get_conforming_rows
from loadwright.sources.tables import read_table

RETAIL_SALES = DeclaredSchema.of(
    {
        "record_id": VarcharType(50),
        "sale_date": DateType(),
        "store_id": VarcharType(20),
        "product_name": VarcharType(200),
        "category": VarcharType(100),
        "quantity": IntegerType(),
        "unit_price": DecimalType(10, 2),
        "total_amount": DecimalType(12, 2),
        "customer_id": VarcharType(50),
        "sales_rep": VarcharType(100),
        "sales_region": VarcharType(50),
    },
    NULL_TOKENS,
)

RAW_TABLE = "raw_retail_sales"
RAW_COLUMNS = ", ".join(
    [*(f"{name} string" for name in RETAIL_SALES.names), "inserted_at timestamp_ntz"]
)


def raw_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, RAW_TABLE)


def typed_sales(
    spark: SparkSession, source_dir: str, months: Sequence[str] = ()
) -> DataFrame:
    """Return valid, typed sales records with `inserted_at` and `sale_month`, optionally filtered to `months`."""
    raw_df = raw_sales(spark, source_dir)
    if months:
        # Filter on the raw string for predicate pushdown; a filter on the parsed date would not be pushed down.
        raw_df = raw_df.where(
            reduce(
                operator.or_, (col("sale_date").startswith(month) for month in months)
            )
        )
    typed_df = get_conforming_rows(raw_df, RETAIL_SALES)
    return typed_df.withColumn("sale_month", format_month(col("sale_date")))
