"""Derive current route and vehicle state from records that may be late, duplicated or out of order."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    try_divide,
    when,
)

from loadwright.operators.batches import split_by_time
from loadwright.operators.ordering import OrderedGroups
from loadwright.operators.versions import latest_per_key
from loadwright.sources.tables import read_table
from loadwright.streaming.runner import Flow, StreamJob
from loadwright.warehouse import Warehouse

# Order versions by event time, not ingestion time.
VERSION_ORDER = ("updated_timestamp", "audit_id")
DOWN = "DOWN"

TRANSACTION_SUMMARY = """
    transaction_id audit_id site_cd route_id vehicle_id driver_id vehicle_status maintenance_status
    updated_by_event updated_timestamp audit_load_dtm
""".split()
VEHICLE_STATUS_COLUMNS = """
    vehicle_id bigint, audit_id bigint, site_cd string, route_id string, vehicle_status string,
    maintenance_status string, return_service_date date, updated_timestamp timestamp_ntz
"""


def summarize_sites(tickets: DataFrame, routes: DataFrame) -> DataFrame:
    """Compute incident and route metrics per site. Each side is aggregated to one row per site before the join."""
    ticket_metrics = (
        tickets.select("ticket_no", "site_cd", "customer_name")
        .distinct()
        .groupBy("site_cd")
        .agg(
            count("*").alias("ticket_count"),
            count_distinct("customer_name").alias("ticket_customers"),
        )
    )
    efficiency = "route_efficiency_at_route_start"
    versions = routes.select(
        "transaction_id",
        *VERSION_ORDER,
        "site_cd",
        "vehicle_id",
        "vehicle_status",
        efficiency,
    )
    route_metrics = (
        latest_per_key(versions, ["transaction_id"], VERSION_ORDER)
        .groupBy("site_cd")
        .agg(
            count("*").alias("route_count"),
            count_distinct("vehicle_id").alias("vehicle_count"),
            count_if(col("vehicle_status") == DOWN).alias("down_routes"),
            try_divide(F.sum(efficiency).cast("double"), count(efficiency)).alias(
                "avg_efficiency"
            ),
        )
    )
    joined = ticket_metrics.where("site_cd IS NOT NULL").join(
        route_metrics.where("site_cd IS NOT NULL"), "site_cd", "full"
    )
    return joined.fillna(
        0,
        [
            "ticket_count",
            "ticket_customers",
            "route_count",
            "vehicle_count",
            "down_routes",
        ],
    )


def find_downtime_periods(routes: DataFrame) -> DataFrame:
    """Group each vehicle's consecutive DOWN reports into periods that end at the next non-DOWN report."""
    reports = (
        routes.where(
            "vehicle_id IS NOT NULL AND updated_timestamp IS NOT NULL AND vehicle_status IS NOT NULL"
        )
        .select(
            "vehicle_id",
            *VERSION_ORDER,
            (col("vehicle_status") == DOWN).alias("is_down"),
        )
        .distinct()
    )
    is_down = col("is_down")
    was_down = coalesce("was_down", lit(False))
    reports_with_period = (
        OrderedGroups.of(reports, ["vehicle_id"], VERSION_ORDER)
        .with_previous("was_down", is_down)
        .with_running_total("spell_no", (is_down & ~was_down).cast("int"))
    )
    return (
        reports_with_period.rows.where(is_down | was_down)
        .groupBy("vehicle_id", "spell_no")
        .agg(
            F.min("updated_timestamp").alias("down_from"),
            F.max(when(~is_down, col("updated_timestamp"))).alias("back_at"),
            count_if(is_down).alias("report_count"),
        )
        .withColumn("spell_no", col("spell_no").cast("int"))
    )


def rcp_transaction_upsert(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    since: datetime | None = None,
    cutoffs: Sequence[datetime] = (datetime(2025, 12, 1),),
) -> DataFrame:
    """Upsert route records, keeping the latest version of each transaction.

    Records ingested from `since` onward are upserted in batches split at `cutoffs`; batch boundaries do not
    affect the result. The table stores all source columns, but only the summary columns are returned.
    """
    target = Warehouse(spark, warehouse_dir).keyed_table(
        "route_transactions", "transaction_id"
    )
    for batch in split_by_time(
        read_table(spark, source_dir, "customer_rcp"), "audit_load_dtm", cutoffs, since
    ):
        target.upsert(batch, VERSION_ORDER)
    return target.read().select(TRANSACTION_SUMMARY)


def fleet_site_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize truck incidents, routes, vehicles and efficiency for every site in either source."""
    return summarize_sites(
        read_table(spark, source_dir, "truck_tickets"),
        read_table(spark, source_dir, "customer_rcp"),
    )


def vehicle_down_spells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Derive the start and end of each truck's downtime periods from its status reports."""
    return find_downtime_periods(read_table(spark, source_dir, "customer_rcp"))


def stream_vehicle_status(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Maintain a table of each truck's latest status from a stream of possibly out-of-order route updates.

    The target table is the only state, because version-based upserts are idempotent and order-independent.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    job = StreamJob(warehouse, "vehicle_status", every)
    target = warehouse.keyed_table("vehicle_status", "vehicle_id")
    updates = job.read_table(source_dir, "customer_rcp", VEHICLE_STATUS_COLUMNS).where(
        "vehicle_id IS NOT NULL"
    )
    target.create_if_missing(updates.schema)
    job.run(
        Flow("status", updates, lambda batch, _: target.upsert(batch, VERSION_ORDER))
    )
    return target.read()
