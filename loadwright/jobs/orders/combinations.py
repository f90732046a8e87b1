"""Incrementally maintain the denormalized table of order items, orders and payments."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, struct, when, xxhash64
from pyspark.sql.types import StructType

from loadwright.operators.key_sieve import KeyBloomFilter
from loadwright.operators.profiling import union_all
from loadwright.operators.skew import compute_key_fanout, salted_multiway_join
from loadwright.scratch import snapshot

COMBINATION_COLUMNS = {
    "order_item_id": "string",
    "order_id": "string",
    "product_name": "string",
    "quantity": "int",
    "price_per_item": "decimal(12,2)",
    "customer_id": "string",
    "order_date": "string",
    "order_status": "string",
    "total_amount": "decimal(12,2)",
    "payment_id": "string",
    "payment_date": "string",
    "payment_amount": "decimal(12,2)",
    "payment_method": "string",
}
# The columns that each source contributes. The first is the source's ID column.
ORDER_TABLES = {
    "order_items": (
        "order_item_id",
        "order_id",
        "product_name",
        "quantity",
        "price_per_item",
    ),
    "customer_orders": (
        "order_id",
        "customer_id",
        "order_date",
        "order_status",
        "total_amount",
    ),
    "customer_payments": (
        "payment_id",
        "order_id",
        "payment_date",
        "payment_amount",
        "payment_method",
    ),
}


def get_source_schema(table: str) -> str:
    """Return the DDL schema string for reading a source table."""
    return ", ".join(
        f"{name} {COMBINATION_COLUMNS[name]}" for name in ORDER_TABLES[table]
    )


def get_combination_schema() -> StructType:
    return StructType.fromDDL(
        ", ".join(
            f"{name} {data_type}" for name, data_type in COMBINATION_COLUMNS.items()
        )
    )


def build_new_combinations(
    sources: Mapping[str, DataFrame], sieved_for: int | None = None
) -> DataFrame:
    """Return the item, order and payment combinations in which at least one row has `is_new` set.

    A combination is completed by its last-arriving row, so it is emitted exactly once. It is attributed to the first
    source whose row is new, so combinations of only old rows are never recomputed, regardless of batch size.

    The orders that gain combinations, and the sources those are attributed to, are determined from hashes alone. Rows
    are then pruned with Bloom filters during the scan, and shuffled only for the single exact join.

    Pass `sieved_for`, the approximate number of new rows, if the sources are already filtered to the affected orders.
    This skips the initial filtering pass. The value only sizes a Bloom filter and never changes the result.
    """
    new_keys = union_all(
        df.where("is_new AND order_id IS NOT NULL").select("order_id")
        for df in sources.values()
    )
    order_id = col("order_id").cast(new_keys.schema["order_id"].dataType)
    new_row_count = sieved_for
    if new_row_count is None:
        new_row_count = new_keys.count()
        order_filter = KeyBloomFilter.of(new_keys, xxhash64(order_id), new_row_count)
        sources = {
            table: order_filter.candidates(df, xxhash64(order_id))
            for table, df in sources.items()
        }

    join_inputs = []
    for source_index, (table, df) in enumerate(sources.items()):
        indices_if_new = list(range(source_index + 1))
        indices_if_old = [i for i in range(len(sources)) if i != source_index]
        first_new = explode(
            when(col("is_new"), lit(indices_if_new)).otherwise(lit(indices_if_old))
        )
        keyed_df = df.where("order_id IS NOT NULL")
        join_key = struct(order_id.alias("order_id"), "first_new").alias("change")
        join_inputs.append(
            keyed_df.withColumn("first_new", first_new)
            .select(*ORDER_TABLES[table], join_key)
            .drop("order_id")
        )

    fanout = snapshot(
        compute_key_fanout(join_inputs, "change").where("joined_rows > 0")
    ).rows
    join_key_filter = KeyBloomFilter.of(fanout, col("fingerprint"), new_row_count)
    # Force a sort-merge join: Spark's size estimates ignore the explode and the Bloom filters, so a broadcast is unsafe.
    filtered_inputs = [
        join_key_filter.candidates(side, xxhash64("change")).hint("merge")
        for side in join_inputs
    ]
    joined = salted_multiway_join(filtered_inputs, "change", fanout)
    return joined.withColumn("order_id", col("change.order_id")).select(
        *COMBINATION_COLUMNS
    )
