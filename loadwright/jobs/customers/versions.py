"""Customer upsert, SCD Type 2 history and snapshot diff jobs for a source that appends a row on every change."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, struct, when

from loadwright.jobs.customers.domain import ATTRIBUTES
from loadwright.operators.batches import split_by_time, timestamp_ntz_literal
from loadwright.operators.columns import project_columns
from loadwright.operators.versions import latest_per_key, build_version_history
from loadwright.scratch import temporary_scratch
from loadwright.sources.tables import read_table
from loadwright.warehouse import Warehouse

log = logging.getLogger(__name__)

# Keep the latest row, breaking timestamp ties by the greatest attribute values.
VERSION_ORDER = ("inserted_at", *ATTRIBUTES)
YEAR_ENDS = (datetime(2025, 1, 1),)
LAST_FULL_EXTRACT = datetime(2025, 7, 1)


def read_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return project_columns(
        read_table(spark, source_dir, "crm_customers"),
        ["customer_id", *ATTRIBUTES, "inserted_at"],
    )


def get_current_customers(customers_df: DataFrame) -> DataFrame:
    """Return the latest record for each customer, excluding rows with a null ID."""
    return latest_per_key(
        customers_df.where("customer_id IS NOT NULL"), ["customer_id"], VERSION_ORDER
    )


def get_changes_since(customers_df: DataFrame, since: datetime) -> DataFrame:
    """Return customers whose current record is new or differs from their latest record before `since`.

    One aggregation computes both snapshots, so this takes one scan, one shuffle and no joins.
    """
    version = struct(*VERSION_ORDER)
    snapshots_df = (
        customers_df.where("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            F.max(
                when(col("inserted_at") < timestamp_ntz_literal(since), version)
            ).alias("old"),
            F.max(version).alias("new"),
        )
    )
    changed_columns = concat_ws(
        ",",
        *(
            expr(f"if(old.{name} <=> new.{name}, NULL, '{name}')")
            for name in ATTRIBUTES
        ),
    )
    is_added = col("old").isNull()
    return snapshots_df.where(is_added | (changed_columns != "")).select(
        "customer_id",
        when(is_added, "added").otherwise("changed").alias("change_type"),
        when(~is_added, changed_columns).alias("changed_columns"),
        *(f"new.{name}" for name in ATTRIBUTES),
    )


def merge_customers(batch_df: DataFrame, warehouse: Warehouse) -> None:
    """Upsert one extract into the current customers table and quarantine rows with a null ID."""
    quarantined_count = warehouse.quarantine("customers").append_missing(
        batch_df.where("customer_id IS NULL")
    )
    customers_table = warehouse.keyed_table("customers", "customer_id")
    affected_buckets = customers_table.upsert(
        batch_df.where("customer_id IS NOT NULL"), VERSION_ORDER
    )
    log.info(
        "rewrote %d buckets of customers; %d more rows without an id were set aside",
        len(affected_buckets),
        quarantined_count,
    )


def merge_history(batch_df: DataFrame, warehouse: Warehouse) -> None:
    """Merge one extract into the history table, recomputing only the affected buckets.

    The history omits unchanged rows, but a late-arriving earlier row can turn one into a new version.
    All distinct source rows are therefore retained in a separate table, so extracts can arrive out of order.
    """
    observations_table = warehouse.keyed_table("customer_sightings", "customer_id")
    history_table = warehouse.keyed_table("customer_history", "customer_id")
    affected_buckets = observations_table.merge(
        batch_df.where("customer_id IS NOT NULL"), lambda df: df.distinct()
    )
    with temporary_scratch():
        history_df = build_version_history(
            observations_table.read(affected_buckets), "customer_id", "inserted_at"
        )
        history_table.create_if_missing(
            history_df.schema, observations_table.bucket_count
        )
        history_table.replace_buckets(history_df)


def customer_upsert(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    since: datetime | None = None,
    cutoffs: Sequence[datetime] = YEAR_ENDS,
) -> DataFrame:
    """Upsert extracts into the target table, keeping one current record per customer.

    Rows inserted at or after `since` are merged in batches split at `cutoffs`. Batch boundaries do not
    affect the result.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    for batch_df in split_by_time(
        read_customers(spark, source_dir), "inserted_at", cutoffs, since
    ):
        merge_customers(batch_df, warehouse)
    return warehouse.keyed_table("customers", "customer_id").read()


def customer_history(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    since: datetime | None = None,
    cutoffs: Sequence[datetime] = YEAR_ENDS,
) -> DataFrame:
    """Maintain SCD Type 2 customer history, preserving each version with its validity period."""
    warehouse = Warehouse(spark, warehouse_dir)
    for batch_df in split_by_time(
        read_customers(spark, source_dir), "inserted_at", cutoffs, since
    ):
        merge_history(batch_df, warehouse)
    return warehouse.keyed_table("customer_history", "customer_id").read()


def customer_snapshot_diff(
    spark: SparkSession, source_dir: str, *, since: datetime = LAST_FULL_EXTRACT
) -> DataFrame:
    """List the customers added or changed since an earlier extract, for incremental export."""
    return get_changes_since(read_customers(spark, source_dir), since)
