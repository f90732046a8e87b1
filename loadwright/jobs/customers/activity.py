"""Join customers with their addresses, orders, payments and support tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from loadwright.functions.amounts import total
from loadwright.functions.conversions import parse_strict_date
from loadwright.jobs.customers.domain import ATTRIBUTES, UNRESOLVED_STATUSES
from loadwright.jobs.customers.versions import get_current_customers, read_customers
from loadwright.operators.key_filter import KeyFilter
from loadwright.scratch import snapshot
from loadwright.sources.tables import read_tables
from loadwright.streaming.dedup import deduplicate_stream
from loadwright.streaming.runner import Flow, StreamJob
from loadwright.warehouse import Warehouse

RELATED_TABLES = (
    "customer_addresses",
    "customer_orders",
    "customer_payments",
    "support_tickets",
)
TICKET_COLUMNS = """
    ticket_id string, customer_id string, issue_type string, description string, ticket_date string,
    resolution_status string
"""


def build_customer_overview(
    customers_df: DataFrame,
    addresses_df: DataFrame,
    orders_df: DataFrame,
    payments_df: DataFrame,
    tickets_df: DataFrame,
) -> DataFrame:
    """Build one summary row per customer. Each table is aggregated before joining, so all joins are one-to-one."""
    payment_totals_df = (
        payments_df.select("payment_id", "order_id", "payment_amount")
        .distinct()
        .groupBy("order_id")
        .agg(F.sum("payment_amount").alias("paid"))
    )
    order_totals_df = (
        orders_df.join(payment_totals_df, "order_id", "left")
        .withColumn("order_date", parse_strict_date("order_date"))
        .groupBy("customer_id")
        .agg(
            count("*").alias("order_count"),
            total("total_amount").alias("ordered_amount"),
            total("paid").alias("paid_amount"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    ticket_counts_df = (
        tickets_df.select(
            "ticket_id",
            "customer_id",
            col("resolution_status").isin(*UNRESOLVED_STATUSES).alias("open"),
        )
        .distinct()
        .groupBy("customer_id")
        .agg(count("*").alias("ticket_count"), count_if("open").alias("open_tickets"))
    )
    return (
        get_current_customers(customers_df)
        .select("customer_id", "customer_status", "loyalty_points")
        .join(
            addresses_df.groupBy("customer_id").agg(count("*").alias("address_count")),
            "customer_id",
            "left",
        )
        .join(order_totals_df, "customer_id", "left")
        .join(ticket_counts_df, "customer_id", "left")
        .fillna(
            0,
            [
                "address_count",
                "order_count",
                "ordered_amount",
                "paid_amount",
                "ticket_count",
                "open_tickets",
            ],
        )
    )


def enrich_tickets(tickets_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Add customer attributes to tickets, dropping tickets with no matching customer."""
    return tickets_df.join(customers_df, "customer_id").select(
        *tickets_df.columns, *ATTRIBUTES
    )


def customer_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate addresses, orders, payments and tickets into one row per customer, without join fan-out."""
    related_tables = read_tables(spark, source_dir, RELATED_TABLES)
    return build_customer_overview(
        read_customers(spark, source_dir), *related_tables.values()
    )


def stream_customer_tickets(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate and enrich streaming support tickets, quarantining those with no matching customer.

    Customer attributes come from a snapshot taken when the job starts.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    job = StreamJob(warehouse, "enriched_tickets", every)
    target = warehouse.table("enriched_tickets")
    quarantine = warehouse.quarantine("tickets_without_customer")
    tickets_df = deduplicate_stream(
        job.read_table(source_dir, "support_tickets", TICKET_COLUMNS), ["ticket_id"]
    )
    customer_snapshot = snapshot(
        get_current_customers(read_customers(spark, source_dir))
    )

    def enrich_batch(batch_df: DataFrame, load_id: str) -> None:
        key_filter = KeyFilter.of(batch_df, ["customer_id"], customer_snapshot.rows)
        target.insert(
            enrich_tickets(
                batch_df,
                (
                    key_filter.touched(customer_snapshot.rows)
                    if key_filter
                    else customer_snapshot.rows
                ),
            ),
            load_id,
        )
        # Anti-join against the rows just written to avoid a second scan of the customers.
        quarantine.append(
            batch_df.join(target.read_load(load_id), "ticket_id", "left_anti"), load_id
        )

    target.create_if_missing(enrich_tickets(tickets_df, customer_snapshot.rows).schema)
    job.run(Flow("tickets", tickets_df, job.rereading(enrich_batch)))
    customer_snapshot.discard()
    return target.read()
