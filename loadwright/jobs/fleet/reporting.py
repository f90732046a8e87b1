"""Replicate the fleet tables to a reporting database with all columns converted to strings."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from loadwright.operators.columns import project_columns, stringify_columns
from loadwright.operators.ordering import top_n_per_group
from loadwright.operators.skew import salted_multiway_join
from loadwright.sinks.base import Target
from loadwright.sources.jdbc import Database
from loadwright.sources.tables import read_table
from loadwright.warehouse import Warehouse

log = logging.getLogger(__name__)

# Reporting table columns, in table order. `trasmit_status` is misspelled in the source.
REPLICA_COLUMNS = """
    waste_type disposal_name carryallow cust_srvc_site site_cd site_name mkt_stat_area_name mkt_area_cd
    mkt_area_name org_grp_name dim_org_site_key created_by created_timestamp driver_id maintenance_status
    return_service_date route_efficiency_at_route_start route_id route_id_at_vehicle_down
    route_order_stats_at_route_start route_start_lock site_id starting_rail_status sub_lob_id transaction_id
    trasmit_status updated_by updated_by_event updated_by_user updated_timestamp vehicle_id
    vehicle_id_at_vehicle_down vehicle_status audit_id audit_load_dtm dim_site_cd dim_mkt_area_cd
""".split()
PAIR_TICKET_COLUMNS = "org_grp_cd org_grp_nm site_cd event_name customer_name".split()
PAIR_ROUTE_COLUMNS = """
    waste_type disposal_name cust_srvc_site mkt_area_name vehicle_id updated_timestamp created_timestamp
""".split()


def join_tickets_to_routes(
    tickets: DataFrame, routes: DataFrame, limit: int | None = None
) -> DataFrame:
    """Join tickets to routes by site, returning string columns. If set, `limit` selects an arbitrary subset.

    Each side is stringified before the join fans out. Null join keys are dropped first, as they would match as strings.
    """
    join_inputs = [
        stringify_columns(project_columns(df, columns).where("site_cd IS NOT NULL"))
        for df, columns in (
            (tickets, PAIR_TICKET_COLUMNS),
            (routes, ["site_cd", *PAIR_ROUTE_COLUMNS]),
        )
    ]
    joined = (
        salted_multiway_join(join_inputs, "site_cd")
        if limit is None
        else _join_with_limit(*join_inputs, limit)
    )
    return joined.select(*PAIR_TICKET_COLUMNS, *PAIR_ROUTE_COLUMNS)


def customer_rcp_replica(
    spark: SparkSession,
    source_dir: Database | str,
    warehouse_dir: str | None = None,
    *,
    destination: Database | str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Atomically append 37 columns of the route table to a reporting table as strings."""
    routes = project_columns(
        read_table(spark, source_dir, "customer_rcp"), REPLICA_COLUMNS
    )
    target = Warehouse(spark, warehouse_dir).target("customer_rcp", destination)
    return _append(target, stringify_columns(routes), run_id)


def customer_truck_load(
    spark: SparkSession,
    source_dir: Database | str,
    warehouse_dir: str | None = None,
    *,
    limit: int = 1000,
    destination: Database | str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Join truck tickets to routes by site and append up to `limit` arbitrary rows to a reporting table."""
    joined = join_tickets_to_routes(*_read_tickets_and_routes(spark, source_dir), limit)
    return _append(
        Warehouse(spark, warehouse_dir).target("customer_truck", destination),
        joined,
        run_id,
    )


def customer_truck_full_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join truck tickets to routes by site and return all matches with string columns."""
    return join_tickets_to_routes(*_read_tickets_and_routes(spark, source_dir))


def _join_with_limit(tickets: DataFrame, routes: DataFrame, limit: int) -> DataFrame:
    """Return up to `limit` joined rows. Tasks prune each side to `limit` rows per site before the shuffle."""
    tickets, routes = (
        top_n_per_group(df, ["site_cd"], [xxhash64(*df.columns)], limit, "rank").drop(
            "rank"
        )
        for df in (tickets, routes)
    )
    return tickets.join(routes, "site_cd").limit(limit)


def _read_tickets_and_routes(
    spark: SparkSession, source_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, source_dir, "truck_tickets"), read_table(
        spark, source_dir, "customer_rcp"
    )


def _append(target: Target, df: DataFrame, run_id: str | None) -> DataFrame:
    row_count = target.append(df, run_id)
    log.info("appended %d rows to %s", row_count, target)
    return target.read()
