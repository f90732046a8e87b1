"""Load staged retail files, either skipping invalid records or rejecting the files that contain them.

Each job reads the landed files table or, if `files` is given, those CSV files in `source_dir`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from loadwright.jobs.retail.schema import RETAIL_SALES
from loadwright.jobs.staging.landings import (
    LANDING_ORDER,
    LANDINGS_COLUMNS,
    LANDINGS_TABLE,
    filter_by_feed,
    read_retail_records,
)
from loadwright.operators.csv_records import validate_records, split_files
from loadwright.operators.ordering import OrderedGroups
from loadwright.operators.versions import first_per_key
from loadwright.plans.file_loads import load_skipping_errors, load_valid_files
from loadwright.sources.csv_files import add_record_numbers, read_raw_records
from loadwright.streaming.runner import Flow, StreamJob
from loadwright.warehouse import Warehouse


def build_load_audit(records_df: DataFrame) -> DataFrame:
    """Return record counts per landed file and the target row count before and after it, assuming arrival order."""
    counts_df = validate_records(records_df.drop("file_path"), RETAIL_SALES).counts()
    running_totals = OrderedGroups.of(counts_df, [], LANDING_ORDER).with_running_total(
        "rows_after", col("loaded_rows")
    )
    return running_totals.rows.select(
        *counts_df.drop("landed_at").columns,
        (col("rows_after") - col("loaded_rows")).alias("rows_before"),
        "rows_after",
    )


def staged_load_skip_errors(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    files: Sequence[str] = (),
    run_id: str | None = None,
) -> DataFrame:
    """Append valid records from the staged retail files, and quarantine invalid ones with their rejection reasons."""
    warehouse = Warehouse(spark, warehouse_dir)
    target = warehouse.table("staged_sales")
    records = validate_records(
        read_retail_records(spark, source_dir, files), RETAIL_SALES
    )
    load_skipping_errors(
        records, "file_id", target, warehouse.quarantine("staged_sales"), run_id
    )
    return target.read()


def staged_load_strict(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    files: Sequence[str] = (),
    run_id: str | None = None,
) -> DataFrame:
    """Append only the staged retail files whose records are all valid, and report the rejected files."""
    warehouse = Warehouse(spark, warehouse_dir)
    target = warehouse.table("staged_sales_strict")
    records = validate_records(
        read_retail_records(spark, source_dir, files), RETAIL_SALES
    )
    load_valid_files(
        records, "file_id", target, warehouse.quarantine("aborted_files"), run_id
    )
    return target.read()


def staged_load_audit(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    files: Sequence[str] = (),
) -> DataFrame:
    """Write each file's staged, loaded and rejected record counts, with the target row count before and after it."""
    audit_table = Warehouse(spark, warehouse_dir).table("staged_load_audit")
    audit_table.replace(build_load_audit(read_retail_records(spark, source_dir, files)))
    return audit_table.read()


def stream_ingest_new_files(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    pattern: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest retail files as they land, deduplicating by path, and quarantine invalid records.

    Given a `pattern` such as `*.csv.gz`, treat `source_dir` as the staging directory and watch it for matching files.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    job = StreamJob(warehouse, "ingested_sales", every)
    target = warehouse.table("ingested_sales")
    ingested_paths = warehouse.table("ingested_paths")
    quarantine = warehouse.quarantine("ingested_sales")

    def load_records(records_df: DataFrame, load_id: str) -> None:
        load_skipping_errors(
            validate_records(records_df, RETAIL_SALES),
            "file_path",
            target,
            quarantine,
            load_id,
        )

    def load_new_paths(landings_df: DataFrame, load_id: str) -> None:
        earliest_df = first_per_key(
            landings_df.select("file_path", *LANDING_ORDER),
            ["file_path"],
            LANDING_ORDER,
        )
        ingested_paths.append(
            (
                earliest_df.join(ingested_paths.read(), "file_path", "left_anti")
                if ingested_paths.exists()
                else earliest_df
            ),
            load_id,
        )
        load_records(
            split_files(
                landings_df.join(
                    ingested_paths.read_load(load_id), "file_id", "left_semi"
                )
            ),
            load_id,
        )

    target.create_if_missing(
        StructType([StructField("file_path", StringType()), *RETAIL_SALES.storage])
    )
    if pattern:
        raw_df = read_raw_records(job.watch_files(source_dir, pattern), source_dir)
        job.run(
            Flow(
                "files",
                raw_df,
                lambda batch_df, load_id: load_records(
                    add_record_numbers(batch_df, spark), load_id
                ),
            )
        )
    else:
        retail_landings_df = filter_by_feed(
            job.read_table(source_dir, LANDINGS_TABLE, LANDINGS_COLUMNS), "retail"
        )
        job.run(Flow("files", retail_landings_df, load_new_paths))
    return target.read()
