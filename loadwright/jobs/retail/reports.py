"""Reports on the typed sales records. Product returns are included, and all sums are exact."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    expr,
    grouping,
    lit,
    rank,
    struct,
    try_divide,
)

from loadwright.functions.amounts import total
from loadwright.jobs.retail.schema import typed_sales
from loadwright.operators.ordering import top_n_per_group
from loadwright.operators.skew import lookup_join
from loadwright.scratch import snapshot
from loadwright.warehouse import Warehouse

log = logging.getLogger(__name__)

ROLLUP_LEVELS = ("sales_region", "store_id", "sale_month")
MEASURES = ("row_count", "units", "revenue")


def build_sales_measures() -> list[Column]:
    """Return the `row_count`, `units` and `revenue` aggregate expressions for sales records."""
    return [
        F.count("*").alias("row_count"),
        total("quantity", "bigint").alias("units"),
        total("total_amount").alias("revenue"),
    ]


def build_summed_measures() -> list[Column]:
    """Return expressions that sum `row_count`, `units` and `revenue` over pre-aggregated rows."""
    return [
        total("row_count", "bigint").alias("row_count"),
        total("units", "bigint").alias("units"),
        total("revenue").alias("revenue"),
    ]


def build_sales_rollup(sales_df: DataFrame) -> DataFrame:
    """Compute totals and distinct customer counts per store and month, per store, per region and overall."""
    grain = expr(
        "CASE grouping_id() WHEN 0 THEN 'month' WHEN 1 THEN 'store' WHEN 3 THEN 'region' ELSE 'total' END"
    )
    rollup_df = sales_df.rollup(*ROLLUP_LEVELS).agg(
        grain.alias("grain"),
        *build_sales_measures(),
        count_distinct("customer_id").alias("customers"),
    )
    # A rollup of empty input has no grand total row, so add a placeholder.
    empty_total_df = sales_df.sparkSession.range(1, numPartitions=1).select(
        lit("total").alias("grain")
    )
    return (
        rollup_df.unionByName(empty_total_df, allowMissingColumns=True)
        .groupBy("grain", *ROLLUP_LEVELS)
        .agg(*build_summed_measures(), total("customers", "bigint").alias("customers"))
    )


def rank_sales_reps(sales_df: DataFrame) -> DataFrame:
    """Compute each sales rep's revenue, rank and revenue share per store and month. Ties share a rank.

    The window runs after aggregation, so each partition has one row per rep regardless of sales volume.
    """
    group_keys = ["store_id", "sale_month", "sales_rep"]
    store_month_window = Window.partitionBy("store_id", "sale_month")
    return (
        sales_df.dropna(subset=group_keys)
        .groupBy(*group_keys)
        .agg(*build_sales_measures())
        .drop("units")
        .withColumn(
            "revenue_rank", rank().over(store_month_window.orderBy(desc("revenue")))
        )
        .withColumn(
            "revenue_share",
            _safe_divide(col("revenue"), F.sum("revenue").over(store_month_window)),
        )
    )


def get_top_products(sales_df: DataFrame, count: int) -> DataFrame:
    """Return the top `count` products by revenue per region and month, breaking ties by product name."""
    group_keys = ["sales_region", "sale_month"]
    totals_df = (
        sales_df.dropna(subset=[*group_keys, "product_name"])
        .groupBy(*group_keys, "product_name")
        .agg(*build_sales_measures())
    )
    top_df = top_n_per_group(
        totals_df, group_keys, [desc("revenue"), "product_name"], count, "product_rank"
    )
    return top_df.select(
        *group_keys, "product_rank", "product_name", "revenue", "units"
    )


def product_models(product_sales_df: DataFrame) -> DataFrame:
    """Compute selling months, totals, mean unit price and category revenue share per category and product."""
    products_df = product_sales_df.groupBy("category", "product_name").agg(
        F.min("sale_month").alias("first_month"),
        F.max("sale_month").alias("last_month"),
        F.count("sale_month").alias("selling_months"),
        *build_summed_measures(),
    )
    # Wrap the category in a struct to make the join key null-safe.
    keyed_df = products_df.withColumn("_category", struct("category"))
    category_totals_df = keyed_df.groupBy("_category").agg(
        F.sum("revenue").alias("_revenue")
    )
    return lookup_join(keyed_df, category_totals_df, ["_category"]).select(
        *products_df.columns,
        _safe_divide(col("revenue"), col("units")).alias("mean_unit_price"),
        _safe_divide(col("revenue"), col("_revenue")).alias("category_share"),
    )


def retail_sales_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate sales by region, store and month, with subtotals and a grand total."""
    return build_sales_rollup(typed_sales(spark, source_dir))


def sales_rep_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank the sales representatives of each store by their monthly revenue."""
    return rank_sales_reps(typed_sales(spark, source_dir))


def top_products_by_region(
    spark: SparkSession, source_dir: str, *, count: int = 10
) -> DataFrame:
    """List the top products by revenue in each region and month (ten by default)."""
    return get_top_products(typed_sales(spark, source_dir), count)


def warehouse_model_build(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the four reporting models in dependency order and return their row counts and control totals.

    Sales by employee and by product are aggregated from the sales records. Total sales and the product models
    are then built from those two stored tables. All four must have the same control totals.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    sales_df = typed_sales(spark, source_dir)
    control_total_dfs = []

    def build_model(name: str, df: DataFrame) -> DataFrame:
        table = warehouse.table(name)
        row_count = table.replace(df)
        log.info("built %s with %d rows", table, row_count)
        model_df = table.read()
        labels = [
            lit(len(control_total_dfs) + 1).alias("build_order"),
            lit(name).alias("model"),
        ]
        control_total_dfs.append(
            model_df.agg(
                *labels, F.count("*").alias("model_rows"), *build_summed_measures()
            )
        )
        return model_df

    # Use grouping sets to compute both models in a single scan of the sales records.
    employee_keys = [*ROLLUP_LEVELS, "sales_rep"]
    product_keys = ["category", "product_name", "sale_month"]
    grouped = sales_df.groupingSets(
        [employee_keys, product_keys], *dict.fromkeys(employee_keys + product_keys)
    )
    totals_snapshot = snapshot(
        grouped.agg(grouping("sales_rep").alias("of_product"), *build_sales_measures())
    )
    employee_sales_df = build_model(
        "employee_sales",
        totals_snapshot.rows.where("of_product = 0").select(*employee_keys, *MEASURES),
    )
    product_sales_df = build_model(
        "product_month_sales",
        totals_snapshot.rows.where("of_product = 1").select(*product_keys, *MEASURES),
    )
    totals_snapshot.discard()
    build_model(
        "total_sales",
        employee_sales_df.groupBy("sales_region", "sale_month").agg(
            *build_summed_measures()
        ),
    )
    build_model("product_models", product_models(product_sales_df))
    return reduce(DataFrame.union, control_total_dfs)


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return try_divide(numerator.cast("double"), denominator.cast("double"))
