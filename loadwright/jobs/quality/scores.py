"""Data quality metrics for the retail feed over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    struct,
    window,
)

from loadwright.jobs.retail.schema import (
    RAW_COLUMNS,
    RAW_TABLE,
    RETAIL_SALES,
    raw_sales,
)
from loadwright.operators.columns import normalize_nulls
from loadwright.operators.conform import DeclaredSchema
from loadwright.streaming.runner import StreamJob
from loadwright.warehouse import Warehouse

LOAD_PERIOD = "12 hours"


def compute_column_scores(raw_df: DataFrame, schema: DeclaredSchema) -> DataFrame:
    """Compute the null count, invalid count and percentage of valid values per load date and declared column."""
    count_structs = [
        struct(
            lit(name).alias("column_name"),
            count_if(isnull(name)).alias("null_count"),
            count(conversion.violation()).alias("bad_count"),
        )
        for name, conversion in DeclaredSchema(schema.columns)
        .conversions(raw_df)
        .items()
    ]
    return (
        normalize_nulls(raw_df, schema.null_tokens)
        .groupBy(col("inserted_at").cast("date").alias("load_date"))
        .agg(count("*").alias("row_count"), array(*count_structs).alias("counts"))
        .selectExpr("load_date", "row_count", "inline(counts)")
        .select("load_date", "column_name", "row_count", "null_count", "bad_count")
        .withColumn(
            "score", expr("100D * (row_count - null_count - bad_count) / row_count")
        )
    )


def evaluate_period_completeness(
    raw_df: DataFrame, schema: DeclaredSchema, threshold: float
) -> DataFrame:
    """Compute the non-null percentage across declared columns per load period, and whether it exceeds `threshold`."""
    non_null_count_sql = " + ".join(f"int({name} IS NOT NULL)" for name in schema.names)
    return (
        normalize_nulls(raw_df, schema.null_tokens)
        .groupBy(window("inserted_at", LOAD_PERIOD))
        .agg(
            count("*").alias("row_count"),
            F.sum(expr(non_null_count_sql)).alias("filled_cells"),
        )
        .selectExpr("window.start AS period_start", "row_count", "filled_cells")
        .withColumn(
            "metric", expr(f"100D * filled_cells / ({len(schema.names)} * row_count)")
        )
        .withColumn("passed", col("metric") > threshold)
    )


def daily_quality_scores(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Score each retail column per load date and store the metric history for quality gates and trend reports."""
    scores_table = Warehouse(spark, warehouse_dir).table("quality_scores")
    scores_table.replace(
        compute_column_scores(raw_sales(spark, source_dir), RETAIL_SALES)
    )
    return scores_table.read()


def stream_quality_gate(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    threshold: float = 50.0,
    every: str | None = None,
) -> DataFrame:
    """Monitor the retail stream's completeness in 12-hour windows, failing those at or below `threshold`.

    No watermark is set, so a late row updates its window's result. State grows by two rows per day.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    job = StreamJob(warehouse, "period_verdicts", every)
    target = warehouse.keyed_table("period_verdicts", "period_start")
    results_df = evaluate_period_completeness(
        job.read_table(source_dir, RAW_TABLE, RAW_COLUMNS), RETAIL_SALES, threshold
    )
    job.run(job.updating("verdicts", results_df, target, growing="row_count"))
    return target.read()
