"""Incremental loading of the denormalized order payments table, and deduplication after repeated full appends."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from loadwright.functions.sql_text import identifier
from loadwright.jobs.orders.combinations import ORDER_TABLES, build_new_combinations
from loadwright.operators.batches import timestamp_ntz_literal
from loadwright.operators.profiling import per_table
from loadwright.sources.tables import read_tables
from loadwright.warehouse import Warehouse

log = logging.getLogger(__name__)

HALF_YEAR_ENDS = (datetime(2025, 1, 1), datetime(2025, 7, 1))


class IncrementalLoad:
    """Appends the item/order/payment combinations completed by source rows inserted since the last run.

    Each run first records a high-water mark per source, then appends with its run number as the load ID.
    If a run fails between these steps, the next run completes it over exactly the recorded range. Sources
    must not insert rows with an `inserted_at` at or before an already recorded high-water mark.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.progress = warehouse.table("order_payments_progress")
        self.target = warehouse.table("order_payments_incremental")

    def run(
        self, sources: Mapping[str, DataFrame], cutoff: datetime | None = None
    ) -> None:
        """Load new source rows inserted before `cutoff`, or all new rows if it is None."""
        last_run_no = max(map(int, self.progress.load_ids()), default=0)
        if last_run_no and str(last_run_no) not in self.target.load_ids():
            self._append(sources, last_run_no)

        inserted_at = col("inserted_at")
        eligible_ts = (
            inserted_at
            if cutoff is None
            else when(inserted_at < timestamp_ntz_literal(cutoff), inserted_at)
        )
        timestamps_df = per_table(
            sources, lambda df: df.select(eligible_ts.alias("loaded_through"))
        )
        if last_run_no:
            timestamps_df = timestamps_df.unionByName(
                self.progress.read_load(str(last_run_no)).drop("run_no")
            )
        high_water_marks_df = timestamps_df.groupBy("table_name").agg(
            F.max("loaded_through").alias("loaded_through")
        )
        self.progress.append(
            high_water_marks_df.withColumn("run_no", lit(last_run_no + 1)),
            str(last_run_no + 1),
        )
        self._append(sources, last_run_no + 1)

    def _append(self, sources: Mapping[str, DataFrame], run_no: int) -> None:
        progress_rows = (
            self.progress.read()
            .where(col("run_no").between(run_no - 1, run_no))
            .collect()
        )
        high_water_marks = {
            (row.table_name, row.run_no): row.loaded_through for row in progress_rows
        }

        def is_within_high_water_mark(table: str, run: int) -> Column:
            high_water_mark = high_water_marks.get((table, run))
            return (
                lit(False)
                if high_water_mark is None
                else col("inserted_at") <= timestamp_ntz_literal(high_water_mark)
            )

        flagged_sources = {
            table: df.where(is_within_high_water_mark(table, run_no)).withColumn(
                "is_new", ~is_within_high_water_mark(table, run_no - 1)
            )
            for table, df in sources.items()
        }
        appended_count = self.target.append(
            build_new_combinations(flagged_sources).withColumn("run_no", lit(run_no)),
            str(run_no),
        )
        log.info(
            "run %d appended %d combinations to %s", run_no, appended_count, self.target
        )


def order_payments_incremental_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    cutoffs: Sequence[datetime] = HALF_YEAR_ENDS,
) -> DataFrame:
    """Append only new item/order/payment combinations, even when their source rows arrive in different runs.

    The initial load backfills history with one run per cutoff, followed by one run for the remaining rows.
    """
    loader = IncrementalLoad(Warehouse(spark, warehouse_dir))
    sources = read_tables(spark, source_dir, ORDER_TABLES)
    for cutoff in [*sorted(cutoffs)[len(loader.progress.load_ids()) :], None]:
        loader.run(sources, cutoff)
    return loader.target.read()


def append_duplicates_cleanup(
    spark: SparkSession, warehouse_dir: str, *, table: str = "order_payments"
) -> DataFrame:
    """Rewrite a table to remove the exact duplicates left by repeated appends.

    Returns the deduplicated rows with a `copies_removed` count. The table's load history is preserved, so
    retrying an earlier load is still a no-op.
    """
    target = Warehouse(spark, warehouse_dir).table(table)
    existing_df = target.read()
    count_before = target.count()
    deduplicated_df = existing_df.groupBy(*map(identifier, existing_df.columns)).agg(
        (count("*") - 1).alias("copies_removed")
    )
    count_after = target.rewrite(deduplicated_df.drop("copies_removed"))
    log.info("cleaned %s: %d rows before, %d after", target, count_before, count_after)
    return deduplicated_df
