"""Retail sales loads: full refresh, monthly backfill, correction upserts, reject export and reconciliation."""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from loadwright.errors import SpecError
from loadwright.functions.amounts import MONEY_TOTAL_TYPE, total
from loadwright.jobs.retail.schema import RETAIL_SALES, raw_sales, typed_sales
from loadwright.jobs.staging.landings import read_retail_records
from loadwright.operators.conform import (
    get_conforming_rows,
    conforms,
    get_rejected_rows,
)
from loadwright.operators.csv_records import validate_records
from loadwright.operators.partitioning import repartition_small_scan
from loadwright.plans.loads import staged_refresh
from loadwright.scratch import snapshot, temporary_scratch
from loadwright.session import run_concurrently
from loadwright.sources.jdbc import Database
from loadwright.warehouse import Warehouse

log = logging.getLogger(__name__)

SALES_TABLE = "retail_sales"
MONTHLY_TABLE = "retail_sales_by_month"
MERGED_TABLE = "retail_records"

# Keep the latest version by arrival time. On a tie, corrections take precedence: "stage" sorts after "source".
ARRIVAL_ORDER = ("arrived_at", "origin")
ARRIVAL_COLUMNS = {"source": "inserted_at", "stage": "landed_at"}


def reconcile_by_store(raw_df: DataFrame, loaded_df: DataFrame) -> DataFrame:
    """Compare row counts and amounts per store between the raw source and the loaded table.

    A valid source amount is included even if its row was rejected because of another column.
    """
    conversions = RETAIL_SALES.conversions(raw_df)
    source_df = raw_df.select(
        conversions["store_id"].unchecked(),
        conversions["total_amount"].or_null(),
        lit(False).alias("loaded"),
    )
    target_df = loaded_df.select("store_id", "total_amount", lit(True).alias("loaded"))
    is_loaded = col("loaded")
    amount = col("total_amount")
    source_rows = count_if(~is_loaded)
    target_rows = count_if(is_loaded)
    source_amount = total(when(~is_loaded, amount))
    target_amount = total(when(is_loaded, amount))
    return (
        source_df.union(target_df)
        .groupBy("store_id")
        .agg(
            source_rows.alias("source_rows"),
            target_rows.alias("target_rows"),
            (source_rows - target_rows).alias("missing_rows"),
            source_amount.alias("source_amount"),
            target_amount.alias("target_amount"),
            (source_amount - target_amount)
            .cast(MONEY_TOTAL_TYPE)
            .alias("missing_amount"),
        )
    )


def get_unmergeable_rows(raw_df: DataFrame) -> DataFrame:
    """Return the unmodified raw rows that cannot be merged because they fail validation or have no record ID."""
    record_id = RETAIL_SALES.conversions(raw_df)["record_id"].unchecked()
    return raw_df.where(record_id.isNull() | ~conforms(raw_df, RETAIL_SALES))


def retail_sales_refresh(
    spark: SparkSession,
    source_dir: Database | str,
    warehouse_dir: str | None = None,
    *,
    destination: Database | str | None = None,
) -> DataFrame:
    """Fully refresh the typed sales table from the raw source via staged CSV, skipping invalid rows."""
    warehouse = Warehouse(spark, warehouse_dir)
    target = warehouse.target(SALES_TABLE, destination)
    staged_refresh(
        repartition_small_scan(raw_sales(spark, source_dir)),
        RETAIL_SALES,
        warehouse.stage(SALES_TABLE),
        target,
    )
    return target.read()


def retail_rejects_export(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export the raw rows the refresh skips with all their rejection reasons, overwriting the previous export."""
    quarantine = Warehouse(spark, warehouse_dir).quarantine(SALES_TABLE)
    exported_count = quarantine.replace(
        get_rejected_rows(raw_sales(spark, source_dir), RETAIL_SALES)
    )
    log.info("exported %d rejected rows to %s", exported_count, quarantine)
    return quarantine.read()


def retail_load_reconciliation(
    spark: SparkSession,
    source_dir: Database | str,
    warehouse_dir: str,
    *,
    destination: Database | str | None = None,
) -> DataFrame:
    """Reconcile the loaded table against the source, reporting missing row counts and amounts per store."""
    loaded_df = Warehouse(spark, warehouse_dir).target(SALES_TABLE, destination).read()
    return reconcile_by_store(raw_sales(spark, source_dir), loaded_df)


def retail_month_backfill(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    months: Sequence[str] = (),
) -> DataFrame:
    """Backfill the given sale months (yyyy-MM, all by default) and return the table's monthly totals.

    The selected partitions are replaced together. Files in all other partitions are left untouched.
    """
    invalid_months = [
        month
        for month in months
        if not re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", month)
    ]
    if invalid_months:
        raise SpecError(f"months must be written yyyy-MM: {', '.join(invalid_months)}")
    is_backfilled = (
        coalesce(col("sale_month").isin(list(months)), lit(False))
        if months
        else lit(True)
    )
    target = Warehouse(spark, warehouse_dir).partitioned_table(
        MONTHLY_TABLE, "sale_month"
    )
    target.replace_partitions(typed_sales(spark, source_dir, months), also_empty=months)
    return (
        target.read()
        .groupBy("sale_month")
        .agg(count("*").alias("row_count"), total("total_amount").alias("total_amount"))
        .withColumn("backfilled", is_backfilled)
    )


def retail_sales_merge(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    files: Sequence[str] = (),
) -> DataFrame:
    """Upsert the latest valid version of each sales record from the source and from staged corrections.

    The source is loaded first, then the landed files are merged in. If `files` is given, only those
    files are merged into the existing table.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if not files:
        raw_df = raw_sales(spark, source_dir)
        _upsert_records(warehouse, "source", get_conforming_rows(raw_df, RETAIL_SALES))
        with temporary_scratch():
            unmergeable_df = snapshot(get_unmergeable_rows(raw_df)).rows
            _quarantine_records(
                warehouse,
                "source",
                get_conforming_rows(unmergeable_df, RETAIL_SALES),
                get_rejected_rows(unmergeable_df, RETAIL_SALES),
            )
    with validate_records(
        read_retail_records(spark, source_dir, files), RETAIL_SALES
    ).cached() as records:
        # Run the upsert first to populate the cache. Writes running concurrently with it would each reparse the files.
        _upsert_records(warehouse, "stage", records.good("landed_at"))
        _quarantine_records(
            warehouse, "stage", records.good("landed_at"), records.bad()
        )
    return warehouse.keyed_table(MERGED_TABLE, "record_id").read()


def _upsert_records(warehouse: Warehouse, origin: str, valid_df: DataFrame) -> None:
    keyed_df = _build_record_versions(valid_df, origin).where("record_id IS NOT NULL")
    warehouse.keyed_table(MERGED_TABLE, "record_id").upsert(keyed_df, ARRIVAL_ORDER)


def _quarantine_records(
    warehouse: Warehouse, origin: str, valid_df: DataFrame, rejected_df: DataFrame
) -> None:
    """Quarantine rejected records and any otherwise valid records that have no record ID."""
    missing_id_df = _build_record_versions(valid_df, origin).where("record_id IS NULL")
    writes = [
        lambda: warehouse.quarantine(f"{MERGED_TABLE}_without_id").append_missing(
            missing_id_df
        ),
        lambda: warehouse.quarantine(f"{MERGED_TABLE}_from_{origin}").append_missing(
            rejected_df
        ),
    ]
    run_concurrently(warehouse.spark, writes)


def _build_record_versions(valid_df: DataFrame, origin: str) -> DataFrame:
    arrival_column = ARRIVAL_COLUMNS[origin]
    return valid_df.select(
        *RETAIL_SALES.names,
        lit(origin).alias("origin"),
        col(arrival_column).alias("arrived_at"),
    )
