"""Batch jobs that keep state: repeated, reordered and interrupted runs. The till records are made up."""

import gzip
from datetime import datetime
from pathlib import Path

import pytest

from loadwright.errors import LoadError, MissingInputError, SpecError
from loadwright.jobs.customers import equivalent_sql as customers_sql
from loadwright.jobs.customers.versions import (
    read_customers,
    merge_customers,
    merge_history,
)
from loadwright.jobs.orders import equivalent_sql as orders_sql
from loadwright.jobs.orders.combinations import ORDER_TABLES, build_new_combinations
from loadwright.jobs.orders.maintenance import (
    IncrementalLoad,
    append_duplicates_cleanup,
    order_payments_incremental_load,
)
from loadwright.jobs.quality.audits import value_domain_checks
from loadwright.jobs.quality.publishing import quality_gated_publish
from loadwright.jobs.retail import loads as retail
from loadwright.jobs.staging.declared import declared_table_load
from loadwright.jobs.staging.landings import find_compressed_file, stage_manifest
from loadwright.jobs.staging.loads import staged_load_skip_errors, staged_load_strict
from loadwright.jobs.staging.resume import staged_load_resume
from loadwright.operators.batches import split_by_time
from loadwright.operators.csv_records import split_files
from loadwright.session import ROWS_PER_TASK, scoped_settings
from loadwright.sinks.folder import FolderTable
from loadwright.sources.csv_files import list_files, read_records
from tests.odd_rows import EDGE_CASE_TEXTS, EARLY, VALID_CSV_RECORD, HEADER, LATE
from tests.support import (
    SimulatedCrash,
    assert_same_as_sql,
    get_executed_plan,
    make_df,
    get_partition_sizes,
    query,
    collect_sorted_rows,
    count_shuffled_rows,
    stopping,
    with_read_counter,
    write_source,
)


def make_sale(day, amount, **more):
    return (
        dict(
            record_id="R1",
            sale_date=day,
            store_id="S1",
            total_amount=amount,
            inserted_at=EARLY,
        )
        | more
    )


def make_landed_file(file_id, path, *records):
    return dict(
        file_id=file_id,
        feed="retail",
        file_path=path,
        landed_at=LATE,
        file_text="\n".join([HEADER, *records]),
    )


def list_warehouse_files(warehouse):
    return sorted(Path(warehouse.root.path).rglob("*"))


def test_customer_extracts_may_come_in_any_order_and_twice(
    spark, odd_source, warehouse, tiny_tasks
):
    cutoffs = [datetime(2024, 9, 1), datetime(2025, 1, 1)]
    first, second, third = split_by_time(
        read_customers(spark, odd_source), "inserted_at", cutoffs
    )
    for batch in (third, first, second, third):
        merge_customers(batch, warehouse)
        merge_history(batch, warehouse)
    current, history = (
        warehouse.keyed_table(name, "customer_id")
        for name in ("customers", "customer_history")
    )
    assert_same_as_sql(current.read(), odd_source, customers_sql.CURRENT_CUSTOMERS)
    assert_same_as_sql(history.read(), odd_source, customers_sql.CUSTOMER_VERSIONS)
    without_id = "SELECT * FROM crm_customers WHERE customer_id IS NULL"
    assert_same_as_sql(warehouse.quarantine("customers").read(), odd_source, without_id)


def test_a_stopped_incremental_load_is_completed_and_a_repeat_adds_nothing(
    spark, odd_source, warehouse
):
    with pytest.raises(SimulatedCrash), stopping(IncrementalLoad, "_append", at_call=2):
        order_payments_incremental_load(spark, odd_source, warehouse.root.path)
    for _ in range(2):
        loaded = order_payments_incremental_load(spark, odd_source, warehouse.root.path)
    assert_same_as_sql(loaded, odd_source, orders_sql.COMBINATIONS_BY_RUN)


def test_only_orders_with_a_new_piece_are_combined_again(spark, request):
    newest = {"order_items": 7, "customer_orders": 8, "customer_payments": 7}
    sources = {
        table: spark.range(100_000).selectExpr(
            *(f"id AS {name}" for name in names), f"id = {newest[table]} AS is_new"
        )
        for table, names in ORDER_TABLES.items()
    }
    combined = build_new_combinations(sources)
    assert collect_sorted_rows(combined, "order_id") == [(7,), (8,)]
    assert "LeftSemi" in get_executed_plan(combined)

    request.getfixturevalue("tiny_tasks")
    without_broadcast = build_new_combinations(sources)
    assert collect_sorted_rows(without_broadcast) == collect_sorted_rows(combined)
    assert "LeftSemi" in get_executed_plan(without_broadcast)


def test_the_pieces_of_new_orders_are_shuffled_once_and_older_ones_are_not(
    spark, tiny_tasks
):
    sources = {
        table: spark.range(5_000).selectExpr(
            *(f"id AS {name}" for name in names), "id >= 4000 AS is_new"
        )
        for table, names in ORDER_TABLES.items()
    }
    orders = sources["customer_orders"]
    combined = build_new_combinations(
        sources
        | {"customer_orders": orders.withColumn("order_id", orders[0].cast("int"))}
    )
    assert count_shuffled_rows(combined) < 3_300
    assert collect_sorted_rows(combined, "order_id") == [
        (number,) for number in range(4_000, 5_000)
    ]


@pytest.mark.parametrize(
    ("options", "passes"),
    [({}, 4), ({"sieved_for": 601}, 2)],
    ids=["all pieces", "sieved"],
)
def test_one_count_of_the_pieces_both_sieves_them_and_spreads_a_bulk_order(
    spark, options, passes
):
    sizes = {"order_items": 300, "customer_orders": 1, "customer_payments": 300}
    sources = {}
    reads = {}
    for table, names in ORDER_TABLES.items():
        values = [
            "0 AS order_id" if name == "order_id" else f"id AS {name}" for name in names
        ]
        sources[table], reads[table] = with_read_counter(
            spark.range(sizes[table]).selectExpr(*values, "true AS is_new")
        )
    with scoped_settings(spark, {ROWS_PER_TASK: 1000}):
        per_task = get_partition_sizes(build_new_combinations(sources, **options))
    assert sum(per_task) == 300 * 300 and max(per_task) < sum(per_task) / 3
    assert [reads[table].value for table in sizes] == [
        passes * size for size in sizes.values()
    ]


def test_cleanup_keeps_each_distinct_row_once(spark, warehouse):
    table = warehouse.table("order_payments")
    rows = make_df(spark, "a string", [("x",), ("x",), ("X",), (None,)])
    table.append(rows)
    table.append(rows)
    assert collect_sorted_rows(
        append_duplicates_cleanup(spark, warehouse.root.path)
    ) == [(None, 1), ("X", 1), ("x", 3)]
    assert collect_sorted_rows(
        append_duplicates_cleanup(spark, warehouse.root.path)
    ) == [(None, 0), ("X", 0), ("x", 0)]
    assert collect_sorted_rows(table.read()) == [(None,), ("X",), ("x",)]


def test_a_refresh_replaces_the_table_and_its_rejects(spark, warehouse, tmp_path):
    old = write_source(
        tmp_path / "old",
        raw_retail_sales=[make_sale("2025-01-01", "1"), make_sale("never", "2")],
    )
    new = write_source(
        tmp_path / "new",
        raw_retail_sales=[make_sale("2025-01-01", "10"), make_sale("soon", "20")],
    )
    for source in (old, new):
        loaded = retail.retail_sales_refresh(spark, source, warehouse.root.path)
        rejects = retail.retail_rejects_export(spark, source, warehouse.root.path)
    assert collect_sorted_rows(loaded, "total_amount") == [(10,)]
    assert collect_sorted_rows(rejects, "sale_date", "reasons") == [
        ("soon", "sale_date:bad_date")
    ]
    assert collect_sorted_rows(
        retail.retail_load_reconciliation(spark, old, warehouse.root.path)
    ) == [("S1", 2, 1, 1, 3, 10, -7)]


def test_a_backfill_reloads_only_its_months(spark, warehouse, tmp_path):
    days = ["2025-05-31", "2025-06-01", "2025-07-01", None]
    old = write_source(
        tmp_path / "old", raw_retail_sales=[make_sale(day, "1") for day in days]
    )
    new = write_source(
        tmp_path / "new", raw_retail_sales=[make_sale(day, "5") for day in days[1:]] * 2
    )
    retail.retail_month_backfill(spark, old, warehouse.root.path)
    for _ in range(2):
        totals = retail.retail_month_backfill(
            spark, new, warehouse.root.path, months=["2025-05", "2025-06"]
        )
        assert collect_sorted_rows(totals) == [
            (None, 1, 1, False),
            ("2025-06", 2, 10, True),
            ("2025-07", 1, 1, False),
        ]
    with pytest.raises(SpecError, match="2025-6"):
        retail.retail_month_backfill(spark, new, warehouse.root.path, months=["2025-6"])


def test_merging_again_changes_neither_the_table_nor_its_quarantines(
    spark, warehouse, tmp_path
):
    source = write_source(
        tmp_path,
        raw_retail_sales=[
            make_sale("2024-01-02", "9"),
            make_sale("2024-01-02", "9", record_id="NULL"),
            make_sale("never", "9"),
        ],
        landed_files=[
            make_landed_file(
                1, "a", VALID_CSV_RECORD, VALID_CSV_RECORD.replace("2.50", "dear")
            )
        ],
    )
    for _ in range(2):
        merged = retail.retail_sales_merge(spark, source, warehouse.root.path)
    assert collect_sorted_rows(merged, "record_id", "total_amount", "origin") == [
        ("R1", 2.5, "stage")
    ]
    quarantines = [
        f"{retail.MERGED_TABLE}_{kind}"
        for kind in ("without_id", "from_source", "from_stage")
    ]
    assert [warehouse.quarantine(name).count() for name in quarantines] == [1, 1, 1]


def test_both_quarantines_of_a_merge_share_one_pass_over_the_source(
    spark, warehouse, tmp_path, monkeypatch
):
    without_id = [
        make_sale("2025-01-01", "3", record_id=missing)
        for missing in (None, None, "", "NULL", "null")
    ]
    bad = [
        make_sale("never", "4"),
        make_sale("never", "4"),
        make_sale(None, "x", record_id=None),
        make_sale(None, "5", record_id="R" * 51),
    ]
    sales = [
        make_sale("2025-01-01", "1"),
        make_sale("2025-01-01", "2"),
        make_sale(None, None, record_id=" "),
        *without_id,
        *bad,
    ]
    source = write_source(tmp_path / "source", raw_retail_sales=sales, landed_files=[])
    raw, read = with_read_counter(retail.raw_sales(spark, source))
    monkeypatch.setattr(retail, "raw_sales", lambda *_: raw)

    for run in (1, 2):
        merged = retail.retail_sales_merge(spark, source, warehouse.root.path)
        assert collect_sorted_rows(merged, "record_id", "total_amount") == [
            (" ", None),
            ("R1", 2),
        ]
        set_aside = warehouse.quarantine(f"{retail.MERGED_TABLE}_without_id").read()
        assert (
            collect_sorted_rows(set_aside, "record_id", "total_amount", "origin")
            == [(None, 3, "source")] * 5
        )
        assert collect_sorted_rows(
            warehouse.quarantine(f"{retail.MERGED_TABLE}_from_source").read(),
            "record_id",
            "reasons",
        ) == [
            (None, "total_amount:bad_number"),
            ("R1", "sale_date:bad_date"),
            ("R1", "sale_date:bad_date"),
            ("R" * 51, "record_id:too_long"),
        ]
        assert read.value == run * 2 * len(sales)


@pytest.mark.parametrize(
    "write", [1, 2, 3, 4], ids=["claim", "rows", "rejects", "ledger"]
)
def test_a_file_load_can_stop_at_any_write(spark, warehouse, tmp_path, write):
    first = [
        make_landed_file(1, "a", VALID_CSV_RECORD, VALID_CSV_RECORD, "bad"),
        make_landed_file(2, "empty"),
    ]
    with pytest.raises(SimulatedCrash), stopping(FolderTable, "_write", at_call=write):
        staged_load_resume(
            spark,
            write_source(tmp_path / "before", landed_files=first),
            warehouse.root.path,
        )
    grown = write_source(
        tmp_path / "after",
        landed_files=[
            *first,
            make_landed_file(3, "a", VALID_CSV_RECORD),
            make_landed_file(4, "b", VALID_CSV_RECORD),
        ],
    )
    loaded = staged_load_resume(spark, grown, warehouse.root.path)
    assert collect_sorted_rows(loaded, "file_path", "file_id", "target_rows") == [
        ("a", 1, 2),
        ("b", 4, 1),
        ("empty", 2, 0),
    ]
    assert warehouse.quarantine("landed_sales").count() == 1

    before = list_warehouse_files(warehouse)
    staged_load_resume(spark, grown, warehouse.root.path)
    assert list_warehouse_files(warehouse) == before


def test_named_gzipped_files_load_like_landed_ones(spark, warehouse, tmp_path):
    stage = tmp_path / "stage"
    stage.mkdir()
    for name, records in {
        "clean": [VALID_CSV_RECORD],
        "dirty": [VALID_CSV_RECORD, "bad", "worse"],
        "not_named": [VALID_CSV_RECORD],
    }.items():
        (stage / f"{name}.csv.gz").write_bytes(
            gzip.compress("\r\n".join([HEADER, *records]).encode())
        )
    assert find_compressed_file(list_files(spark, str(stage)), "dirty.csv").endswith(
        "/stage/dirty.csv.gz"
    )

    named = dict(files=["clean.csv.gz", "dirty.csv.gz"])
    loaded = staged_load_skip_errors(spark, stage, warehouse.root.path, **named)
    assert collect_sorted_rows(loaded, "sales_region") == [("West",)] * 2
    assert collect_sorted_rows(
        warehouse.quarantine("staged_sales").read(), "record_text"
    ) == [("bad",), ("worse",)]
    assert staged_load_strict(spark, stage, warehouse.root.path, **named).count() == 1
    (aborted,) = warehouse.quarantine("aborted_files").read().collect()
    assert aborted.file_path.endswith("/dirty.csv.gz")
    assert (aborted.record_no, aborted.reasons) == (2, "record:field_count")


def test_a_named_correction_file_is_merged_into_the_stored_table(
    spark, warehouse, tmp_path
):
    sales = [make_sale("2024-01-02", "9"), make_sale("2024-01-02", "7", record_id="R2")]
    source = write_source(tmp_path / "source", raw_retail_sales=sales, landed_files=[])
    retail.retail_sales_merge(spark, source, warehouse.root.path)
    (tmp_path / "fix.csv").write_text(f"{HEADER}\n{VALID_CSV_RECORD}\n")
    merged = retail.retail_sales_merge(
        spark, str(tmp_path), warehouse.root.path, files=["fix.csv"]
    )
    assert collect_sorted_rows(merged, "record_id", "total_amount", "origin") == [
        ("R1", 2.5, "stage"),
        ("R2", 7, "source"),
    ]


def test_a_load_finds_its_own_compressed_file_or_fails(spark, tmp_path):
    source = write_source(
        tmp_path,
        landed_files=[
            make_landed_file(1, "x/a.csv.gz"),
            make_landed_file(2, "x/b.csv"),
        ],
    )
    assert collect_sorted_rows(
        stage_manifest(spark, source, name="a.csv"), "file_id"
    ) == [(1,)]
    with pytest.raises(MissingInputError, match="b.csv.gz"):
        stage_manifest(spark, source, name="b.csv")


def test_a_blocked_flow_keeps_what_it_published_before(
    spark, odd_source, empty_source, warehouse
):
    quality_gated_publish(spark, odd_source, warehouse.root.path)
    blocked = quality_gated_publish(spark, empty_source, warehouse.root.path).where(
        "flow = 'orders'"
    )
    ((orders,),) = query(odd_source, "SELECT count(*) FROM customer_orders")
    assert (
        collect_sorted_rows(blocked, "metric", "passed", "published_rows")
        == [(None, False, orders)] * 2
    )
    assert warehouse.table("gate_verdicts").count() == 10


def test_every_counted_domain_failure_is_exported(spark, odd_source, warehouse):
    counts = value_domain_checks(spark, odd_source, warehouse.root.path).where(
        "failed_rows > 0"
    )
    exported = warehouse.table("failed_rows").read()
    per_column = exported.groupBy("table_name", "column_name").count()
    assert collect_sorted_rows(per_column) == collect_sorted_rows(
        counts.drop("row_count", "null_rows")
    )
    assert ("customer_orders", "o5", "total_amount", "1000.01") in collect_sorted_rows(
        exported
    )


def test_a_retry_after_cleanups_does_not_bring_the_copies_back(spark, warehouse):
    table = warehouse.table("order_payments")
    rows = make_df(spark, "a string", [("x",), ("x",)])
    table.append(rows, "run a")
    for _ in range(2):
        append_duplicates_cleanup(spark, warehouse.root.path)
    assert (table.append(rows, "run a"), table.count()) == (2, 1)


def test_a_streamed_file_has_the_records_of_its_text_and_many_tasks_share_a_large_text(
    spark, tmp_path
):
    quoted = ['"' + text.replace('"', '""') + '"' for text in EDGE_CASE_TEXTS]
    awkward = "".join(
        f"{field},plain,{field}{ending}"
        for field in quoted
        for ending in ("\n", "\r\n", "\n\n\r\n")
    )
    text = f"{HEADER}\n{awkward * 10}lone\r\n" + "\n".join([VALID_CSV_RECORD] * 20_000)
    (tmp_path / "large.csv.gz").write_bytes(gzip.compress(text.encode()))
    landed = split_files(
        make_df(spark, "file_id bigint, file_text string", [(1, text)])
    )
    streamed = read_records(spark, str(tmp_path), ["large.csv.gz"])
    assert collect_sorted_rows(
        streamed, "record_no", "record_text"
    ) == collect_sorted_rows(landed, "record_no", "record_text")
    assert max(get_partition_sizes(landed)) < 10_000


def test_named_files_load_into_any_declared_table_under_either_policy(
    spark, warehouse, database, tmp_path
):
    (tmp_path / "a.csv").write_text('id,day\n"x\ny",1970-01-11\nz,never\n')

    def load(**options):
        declared = dict(
            table="days",
            columns="id VARCHAR(3), day DATE",
            destination=database,
            run_id="today",
        )
        return declared_table_load(
            spark, str(tmp_path), warehouse.root.path, **declared, **options
        )

    with pytest.raises(MissingInputError, match="b.csv"):
        load(files=["a.csv", "b.csv"])
    assert not warehouse.root.exists()
    with pytest.raises(LoadError, match="1 bad records"):
        load(files=["a.csv"])
    assert collect_sorted_rows(
        warehouse.quarantine("days").read(), "record_no", "reasons"
    ) == [(2, "day:bad_date")]
    assert collect_sorted_rows(load(files=["a.csv"], on_error="continue")) == [
        ("day", 2, 1, 1, 1, 10),
        ("id", 2, 0, 1, 1, 3),
    ]
