"""File-source streaming tests, including duplicates across micro-batches and mid-batch interruption."""

import gzip
import os
import time
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from loadwright.errors import LoadError
from loadwright.jobs.registry import JOBS
from loadwright.jobs.retail.equivalent_sql import REJECTED_SALES
from loadwright.jobs.staging.equivalent_sql import VALID_RECORDS
from loadwright.jobs.staging.loads import stream_ingest_new_files
from loadwright.operators.key_sieve import KeyBloomFilter
from loadwright.scratch import snapshot
from loadwright.session import scoped_settings
from loadwright.sinks.folder import FolderTable, KeyedTable
from loadwright.streaming.dedup import deduplicate_stream
from tests.odd_rows import VALID_CSV_RECORD, HEADER
from tests.support import (
    add_source_file,
    query,
    collect_sorted_rows,
    count_shuffled_rows,
    write_source,
)

UNMATCHED_TICKETS_SQL = """
SELECT DISTINCT * EXCLUDE (inserted_at) FROM support_tickets ANTI JOIN crm_customers USING (customer_id)
"""

APPEND = (FolderTable, "_write")
MERGE = (KeyedTable, "merge")
# Job name -> (streaming tables, static tables, write operation after which the job is interrupted).
STREAMS = {
    "stream_payment_dedup": (["customer_payments"], [], APPEND),
    "stream_order_payments": (
        ["order_items", "customer_orders", "customer_payments"],
        [],
        APPEND,
    ),
    "stream_customer_tickets": (["support_tickets"], ["crm_customers"], APPEND),
    "stream_change_impacts": (["change_events"], ["catalog_assets"], APPEND),
    "stream_retail_daily_totals": (["raw_retail_sales"], [], MERGE),
    "stream_quality_gate": (["raw_retail_sales"], [], MERGE),
    "stream_vehicle_status": (["customer_rcp"], [], MERGE),
}
QUARANTINES = {
    "stream_customer_tickets": ("tickets_without_customer", UNMATCHED_TICKETS_SQL),
    "stream_retail_daily_totals": ("retail_daily_totals", REJECTED_SALES),
}


def test_long_running_stream_processes_new_files_until_stopped(
    spark, warehouse, tmp_path
):
    def wait_for_payment_count(expected_count):
        deadline = time.monotonic() + 60
        while warehouse.table("payments").count() != expected_count:
            assert time.monotonic() < deadline and not job_future.done()
            time.sleep(0.2)

    source = add_source_file(
        tmp_path / "source", "customer_payments", [dict(payment_id="a")]
    )
    with ThreadPoolExecutor(1) as pool:
        job_future = pool.submit(
            JOBS["stream_payment_dedup"],
            spark,
            source,
            warehouse.root.path,
            every="1 second",
        )
        try:
            wait_for_payment_count(1)
            add_source_file(
                tmp_path / "source",
                "customer_payments",
                [dict(payment_id="a"), dict(payment_id="b")],
            )
            wait_for_payment_count(2)
            (streaming_query,) = spark.streams.active
            streaming_query.processAllAvailable()
            assert (
                "rocksdbSstFileSize"
                in streaming_query.recentProgress[0].stateOperators[0].customMetrics
            )
        finally:
            for streaming_query in spark.streams.active:
                streaming_query.stop()
    assert collect_sorted_rows(job_future.result(), "payment_id") == [("a",), ("b",)]


def test_file_backlog_is_processed_in_multiple_batches(spark, warehouse, tmp_path):
    for i in range(6):
        source = add_source_file(
            tmp_path / "source", "customer_payments", [dict(payment_id=f"p{i % 4}")]
        )
    assert JOBS["stream_payment_dedup"](spark, source, warehouse.root.path).count() == 4
    assert len(warehouse.table("payments").load_ids()) >= 3


def test_redelivered_rows_are_partially_deduplicated_before_shuffle(spark, tmp_path):
    input_df = spark.range(60_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    input_df.write.parquet(f"{tmp_path}/rows")
    stream_df = deduplicate_stream(
        spark.readStream.schema(input_df.schema).parquet(f"{tmp_path}/rows"), ["key"]
    )
    streaming_query = stream_df.writeStream.trigger(availableNow=True).start(
        f"{tmp_path}/out", checkpointLocation=f"{tmp_path}/c"
    )
    streaming_query.awaitTermination()
    assert spark.read.parquet(f"{tmp_path}/out").count() == 20_002
    assert (
        streaming_query.recentProgress[0]
        .stateOperators[0]
        .customMetrics["numDroppedDuplicateRows"]
        < 50
    )


def test_batch_selects_buffered_join_rows_without_shuffle(
    spark, warehouse, tmp_path, tiny_tasks, monkeypatch
):
    source = tmp_path / "source"
    shuffled_row_counts = []

    def snapshot_spy(df):
        shuffled_row_counts.append(count_shuffled_rows(df))
        return snapshot(df)

    monkeypatch.setattr("loadwright.jobs.orders.streams.snapshot", snapshot_spy)
    add_source_file(
        source, "customer_orders", [dict(order_id=f"o{n}") for n in range(500)]
    )
    add_source_file(
        source,
        "order_items",
        [dict(order_item_id=f"i{n}", order_id=f"o{n}") for n in range(500)],
    )
    for n in (1, 2):
        add_source_file(
            source, "customer_payments", [dict(payment_id=f"p{n}", order_id=f"o{n}")]
        )
        result_df = JOBS["stream_order_payments"](
            spark, str(source), warehouse.root.path
        )
    assert collect_sorted_rows(result_df, "order_item_id", "payment_id") == [
        ("i1", "p1"),
        ("i2", "p2"),
    ]
    assert set(shuffled_row_counts) == {0}


def test_batch_looks_up_orders_once_even_with_null_or_empty_ids(
    spark, warehouse, tmp_path, monkeypatch
):
    source = tmp_path / "source"
    bloom_filter_spy = Mock(wraps=KeyBloomFilter.of)

    def ingest_and_collect(table, records):
        add_source_file(source, table, records)
        with scoped_settings(spark, {"spark.sql.shuffle.partitions": 2}):
            result_df = JOBS["stream_order_payments"](
                spark, str(source), warehouse.root.path
            )
        return collect_sorted_rows(result_df, "order_item_id", "payment_id")

    def make_duplicated_records(id_column, prefix):
        return [
            {id_column: f"{prefix}{n}", "order_id": order_id}
            for n, order_id in enumerate(["o", "", None])
        ] * 2

    monkeypatch.setattr(KeyBloomFilter, "of", bloom_filter_spy)
    add_source_file(
        source,
        "customer_orders",
        [dict(order_id=order_id) for order_id in ("o", "", None)],
    )
    add_source_file(
        source, "order_items", make_duplicated_records("order_item_id", "i")
    )
    payments = make_duplicated_records("payment_id", "p")
    late_payment = dict(payment_id="q", order_id="o")
    assert ingest_and_collect("customer_payments", payments) == [
        ("i0", "p0"),
        ("i1", "p1"),
    ]
    assert ingest_and_collect("customer_payments", payments) == [
        ("i0", "p0"),
        ("i1", "p1"),
    ]
    assert ingest_and_collect("customer_payments", [late_payment]) == [
        ("i0", "p0"),
        ("i0", "q"),
        ("i1", "p1"),
    ]
    # Each of the three batches builds one Bloom filter for its orders and one for the orders with new join matches.
    assert bloom_filter_spy.call_count == 3 * 2


def test_ingests_exactly_one_delivery_per_file_path(spark, any_source, warehouse):
    expected_by_file_id = defaultdict(Counter)
    loaded_by_path = defaultdict(Counter)
    for file_id, *values in query(any_source, VALID_RECORDS):
        expected_by_file_id[file_id][tuple(values)] += 1
    for _ in range(2):
        result_df = stream_ingest_new_files(spark, any_source, warehouse.root.path)
    for path, *values in result_df.collect():
        loaded_by_path[path][tuple(values)] += 1

    file_ids_sql = "SELECT file_path, list(file_id) FROM landed_files WHERE feed = 'retail' GROUP BY 1"
    file_ids_by_path = dict(query(any_source, file_ids_sql))
    assert loaded_by_path.keys() <= file_ids_by_path.keys()
    assert all(
        loaded_by_path[path] in [expected_by_file_id[file_id] for file_id in ids]
        for path, ids in file_ids_by_path.items()
    )
    assert len(warehouse.table("ingested_sales").load_ids()) == (
        3 if file_ids_by_path else 1
    )


def test_ingests_new_staged_files_regardless_of_modification_time(
    spark, warehouse, tmp_path
):
    stage = tmp_path / "stage" / "today"
    stage.mkdir(parents=True)

    def write_and_ingest(name, modified_at, *records):
        (stage / name).write_bytes(
            gzip.compress("\n".join([HEADER, *records]).encode())
        )
        os.utime(stage / name, (modified_at, modified_at))
        return stream_ingest_new_files(
            spark, str(stage.parent), warehouse.root.path, pattern="*.csv.gz"
        ).count()

    assert write_and_ingest("a.csv.gz", 1.7e9, VALID_CSV_RECORD, "bad") == 1
    assert write_and_ingest("other.txt.gz", 1.7e9, VALID_CSV_RECORD) == 1
    assert write_and_ingest("b.csv.gz", 1e9, VALID_CSV_RECORD, VALID_CSV_RECORD) == 3
    assert collect_sorted_rows(
        warehouse.quarantine("ingested_sales").read(), "record_text"
    ) == [("bad",)]


def test_rejects_modified_single_file_source(spark, warehouse, tmp_path):
    source = write_source(tmp_path / "source", customer_payments=[dict(payment_id="a")])
    JOBS["stream_payment_dedup"](spark, source, warehouse.root.path)
    write_source(
        tmp_path / "source",
        customer_payments=[dict(payment_id="a"), dict(payment_id="b")],
    )
    with pytest.raises(LoadError, match="has changed"):
        JOBS["stream_payment_dedup"](spark, source, warehouse.root.path)
