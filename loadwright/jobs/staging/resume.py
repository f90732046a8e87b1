"""Incrementally load new staged files in runs that can resume after an interruption at any point."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from loadwright.jobs.retail.schema import RETAIL_SALES
from loadwright.jobs.staging.landings import LANDING_ORDER, read_retail_landings
from loadwright.operators.csv_records import validate_records, split_files
from loadwright.operators.versions import first_per_key
from loadwright.plans.file_loads import load_skipping_errors
from loadwright.scratch import snapshot
from loadwright.warehouse import Warehouse

log = logging.getLogger(__name__)

CLAIM_COLUMNS = "file_path string, file_id bigint, run_no int"


class ResumableLoad:
    """Incremental load in which each run claims files, writes their rows, then records the files in a ledger.

    Each step is an idempotent append keyed by the run number. Because files are claimed first, a resumed
    run loads exactly the same files as the interrupted attempt, even if more have landed since.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.claims = warehouse.table("claimed_files")
        self.ledger = warehouse.table("loaded_files")
        self.target = warehouse.table("landed_sales")
        self.quarantine = warehouse.quarantine("landed_sales")
        claim_schema = StructType.fromDDL(CLAIM_COLUMNS)
        self.claims.create_if_missing(claim_schema)
        self.ledger.create_if_missing(claim_schema)
        self.target.create_if_missing(
            StructType([claim_schema["file_path"], *RETAIL_SALES.storage])
        )

    def run(self, landings_df: DataFrame, run_no: int | None = None) -> None:
        """Load unclaimed paths and complete any interrupted runs."""
        self.claim(
            landings_df, run_no or max(map(int, self.claims.load_ids()), default=0) + 1
        )
        for pending_run_no in sorted(
            map(int, set(self.claims.load_ids()) - set(self.ledger.load_ids()))
        ):
            self.write_rows(landings_df, pending_run_no)
            self.ledger.insert(
                self.claims.read_load(str(pending_run_no)), str(pending_run_no)
            )

    def claim(self, landings_df: DataFrame, run_no: int) -> None:
        """Claim the earliest version of each new path for this run. Write nothing if there are no new paths."""
        if str(run_no) in self.claims.load_ids():
            return
        earliest_df = first_per_key(
            landings_df.select("file_path", *LANDING_ORDER),
            ["file_path"],
            LANDING_ORDER,
        )
        new_files = snapshot(
            earliest_df.join(self.claims.read(), "file_path", "left_anti")
        )
        log.info("run %d found %d new files", run_no, new_files.count)
        if new_files.count:
            self.claims.insert(
                new_files.rows.select(
                    "file_path", "file_id", lit(run_no).alias("run_no")
                ),
                str(run_no),
            )
        new_files.discard()

    def write_rows(self, landings_df: DataFrame, run_no: int) -> None:
        """Load records from the files claimed by this run, if any."""
        if str(run_no) in self.claims.load_ids():
            claimed_df = landings_df.join(
                self.claims.read_load(str(run_no)), "file_id", "left_semi"
            )
            records = validate_records(split_files(claimed_df), RETAIL_SALES)
            load_skipping_errors(
                records, "file_path", self.target, self.quarantine, str(run_no)
            )

    def loaded_files(self) -> DataFrame:
        """Return the ledger with each file's actual row count in the target table."""
        target_counts_df = (
            self.target.read().groupBy("file_path").agg(count("*").alias("target_rows"))
        )
        return (
            self.ledger.read()
            .join(target_counts_df, "file_path", "left")
            .fillna(0, ["target_rows"])
        )


def staged_load_resume(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load new retail files, resume any interrupted runs, and return all loaded files."""
    loader = ResumableLoad(Warehouse(spark, warehouse_dir))
    loader.run(read_retail_landings(spark, source_dir))
    return loader.loaded_files()
