"""Streaming aggregation of retail sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadwright.jobs.retail.reports import build_sales_measures
from loadwright.jobs.retail.schema import RAW_COLUMNS, RAW_TABLE, RETAIL_SALES
from loadwright.operators.conform import get_conforming_rows, get_rejected_rows
from loadwright.streaming.runner import StreamJob
from loadwright.warehouse import Warehouse


def stream_retail_daily_totals(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Maintain daily totals per store from streaming sales records, and quarantine invalid records.

    There is no watermark, so late data always updates its day's totals. The state is one row per store and day.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    job = StreamJob(warehouse, "retail_daily_totals", every)
    raw_df = job.read_table(source_dir, RAW_TABLE, RAW_COLUMNS)
    group_keys = ["sale_date", "store_id"]
    target = warehouse.keyed_table("retail_daily_totals", *group_keys)
    totals_df = (
        get_conforming_rows(raw_df, RETAIL_SALES)
        .groupBy(*group_keys)
        .agg(*build_sales_measures())
    )
    job.run(
        job.updating("totals", totals_df, target, growing="row_count"),
        job.appending(
            "rejects",
            get_rejected_rows(raw_df, RETAIL_SALES),
            warehouse.quarantine("retail_daily_totals"),
        ),
    )
    return target.read()
