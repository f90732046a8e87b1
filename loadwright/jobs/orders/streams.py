"""Streaming jobs for orders, items and payments. No watermark is set because late rows must never be dropped."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from loadwright.jobs.orders.combinations import (
    ORDER_TABLES,
    get_combination_schema,
    get_source_schema,
    build_new_combinations,
)
from loadwright.operators.key_sieve import KeyBloomFilter
from loadwright.scratch import snapshot
from loadwright.streaming.dedup import deduplicate_stream
from loadwright.streaming.runner import Flow, StreamJob
from loadwright.warehouse import Warehouse


def stream_payment_dedup(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Replicate payments continuously, deduplicating on `payment_id` no matter how late a duplicate arrives."""
    warehouse = Warehouse(spark, warehouse_dir)
    job = StreamJob(warehouse, "payments", every)
    target = warehouse.table("payments")
    schema = f"{get_source_schema('customer_payments')}, inserted_at timestamp_ntz"
    payments_df = job.read_table(source_dir, "customer_payments", schema)
    job.run(
        job.appending(
            "payments", deduplicate_stream(payments_df, ["payment_id"]), target
        )
    )
    return target.read()


def stream_order_payments(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Join the item, order and payment streams, appending each combination once all three rows have arrived.

    A stream-stream join would keep every row in the state store indefinitely and send all rows of a bulk order
    to one task. Instead, the state store holds only IDs for deduplication. Rows are buffered in a staging table,
    which each micro-batch filters to its own orders in one scan, without a shuffle. Hot order keys are spread
    across many tasks.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    job = StreamJob(warehouse, "order_payments", every)
    staging = warehouse.table("order_pieces")
    target = warehouse.table("order_payments_live")
    streams = [
        job.read_table(source_dir, table, get_source_schema(table)).withColumns(
            {"source_table": lit(table), "source_id": col(columns[0])}
        )
        for table, columns in ORDER_TABLES.items()
    ]
    unioned_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), streams
    )

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        row_count = staging.append(
            batch_df.drop("source_id").withColumn("load_id", lit(load_id)), load_id
        )
        key_hash = xxhash64("order_id")
        bloom_filter = KeyBloomFilter.of(
            staging.read_load(load_id).where("order_id IS NOT NULL"),
            key_hash,
            row_count,
        )
        candidates_df = snapshot(bloom_filter.candidates(staging.read(), key_hash)).rows
        flagged_df = candidates_df.withColumn("is_new", col("load_id") == load_id)
        sources = {
            table: flagged_df.where(col("source_table") == table)
            for table in ORDER_TABLES
        }
        target.insert(build_new_combinations(sources, sieved_for=row_count), load_id)

    target.create_if_missing(get_combination_schema())
    job.run(
        Flow(
            "pieces",
            deduplicate_stream(unioned_df, ["source_table", "source_id"]),
            process_batch,
        )
    )
    return target.read()
