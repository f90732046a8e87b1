"""Tests for the write guarantees of folder, catalog and database targets."""

import uuid
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException

from loadwright.errors import LoadError, MissingInputError, SchemaError, SpecError
from loadwright.scratch import snapshot, temporary_scratch
from loadwright.sinks.catalog import CatalogTable
from loadwright.sinks.jdbc import JdbcTable
from loadwright.sources.jdbc import Database, build_upper_bounds_sql
from tests.support import SimulatedCrash, make_df, collect_sorted_rows, stopping


@pytest.fixture(params=["folder", "catalog", "database"])
def target(request, warehouse, database):
    destination = {"folder": None, "catalog": "default", "database": database}[
        request.param
    ]
    return warehouse.target(f"t_{uuid.uuid4().hex[:8]}", destination)


def make_df_failing_on_last_row(spark):
    return spark.range(100, numPartitions=4).selectExpr(
        "if(id = 99, raise_error('last row'), id) AS id"
    )


def test_append_is_idempotent_per_load_id(spark, target):
    assert not target.exists()
    assert [
        target.append(spark.range(3), load_id)
        for load_id in ("a/1", "b's", "a/1", None)
    ] == [3, 3, 3, 3]
    assert (target.count(), target.rows_of_load("b's"), target.rows_of_load("c")) == (
        9,
        3,
        None,
    )


def test_failed_append_commits_nothing_and_can_be_retried(spark, target):
    target.append(spark.range(2))
    with pytest.raises(PySparkException, match="last row"):
        target.append(make_df_failing_on_last_row(spark), "run")
    assert collect_sorted_rows(target.read()) == [(0,), (1,)]
    assert (target.append(spark.range(5), "run"), target.count()) == (5, 7)


def test_task_retry_does_not_duplicate_or_double_count_rows(spark, target):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    df = spark.range(100, numPartitions=2).mapInArrow(fail_first_attempt, "id bigint")
    assert (target.append(df), target.count()) == (100, 100)


def test_insert_matches_by_name_and_requires_existing_table_and_columns(spark, target):
    values = (
        Decimal("-0.50"),
        "00501 ",
        "",
        date(2024, 2, 29),
        datetime(2025, 1, 1, 2, 3, 4, 567891),
    )
    df = make_df(
        spark,
        "a decimal(12,2), b string, c string, d date, E timestamp_ntz",
        [values, (None,) * 5],
    )
    with pytest.raises(MissingInputError):
        target.insert(df)
    target.create_if_missing(
        df.selectExpr("e", "d", "c", "b", "a", "1 AS extra").schema
    )
    with pytest.raises(SchemaError, match="unknown"):
        target.insert(df.selectExpr("*", "1 AS unknown"))
    target.insert(df)
    assert collect_sorted_rows(target.read(), *"abcde", "extra") == [
        (None,) * 6,
        (*values, None),
    ]


def test_replace_can_read_existing_rows_and_preserves_them_on_failure(spark, target):
    target.replace(spark.range(2))
    with pytest.raises(PySparkException, match="last row"):
        target.replace(make_df_failing_on_last_row(spark))
    assert target.replace(target.read().selectExpr("id + 10 AS id")) == 2
    target.append(spark.range(1))
    assert collect_sorted_rows(target.read()) == [(0,), (10,), (11,)]


def test_folder_table_replace_overwrites_schema(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(2))
    table.replace(table.read().selectExpr("string(id + 10) AS text"))
    assert collect_sorted_rows(table.read(), "text") == [("10",), ("11",)]
    assert [version.name for version in table.superseded()] == ["version=00000001"]


def test_folder_table_ignores_uncommitted_files_from_killed_run(spark, warehouse):
    table = warehouse.table("numbers")
    table.append(spark.range(2))
    for parent in (table.folder, table.folder.latest_version()):
        spark.range(50).write.parquet((parent / "_draft-killed").path)
    assert table.count() == 2


@pytest.mark.parametrize("stored_keys", [3, 50_000], ids=["large batch", "small batch"])
def test_upsert_keeps_highest_version_per_key(
    spark, warehouse, tiny_tasks, stored_keys
):
    table = warehouse.keyed_table("versions", "key")
    table.upsert(
        spark.range(stored_keys).selectExpr("nullif(id, 0) AS key", "5 AS version"),
        ["version"],
    )
    for _ in range(2):
        table.upsert(
            make_df(
                spark,
                "key bigint, version int",
                [(None, 6), (1, 4), (2, 7), (2, 8), (-1, 1)],
            ),
            ["version"],
        )
        assert table.read().count() == stored_keys + 1
    assert collect_sorted_rows(table.read().where("version != 5 OR key = 1")) == [
        (None, 6),
        (-1, 1),
        (1, 5),
        (2, 8),
    ]


@pytest.mark.parametrize(
    "keys", [[], [None, None, 1, 2, 2]], ids=["no rows", "nulls and repeats"]
)
def test_initial_merge_calls_resolver_once(spark, warehouse, keys):
    table = warehouse.keyed_table("keys", "key")
    resolver_calls = []
    batch_df = make_df(spark, "key bigint", [(key,) for key in keys])

    def resolve(df):
        resolver_calls.append(df)
        return df.distinct()

    affected_buckets = table.merge(batch_df, resolve)
    assert collect_sorted_rows(table.read(affected_buckets)) == collect_sorted_rows(
        batch_df.distinct()
    )
    assert len(resolver_calls) == 1
    assert table.merge(batch_df, resolve) == affected_buckets
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(batch_df.distinct())


def test_single_key_upsert_rewrites_one_bucket_after_conversion_to_keyed_table(
    spark, warehouse
):
    warehouse.table("versions").append(
        spark.range(1000).selectExpr("id AS key", "1 AS version")
    )
    table = warehouse.keyed_table("versions", "key")
    table.upsert(make_df(spark, "key bigint, version int", []), ["version"])
    files_before = set(table.read().inputFiles())
    table.upsert(make_df(spark, "key bigint, version int", [(7, 2)]), ["version"])
    assert (len(files_before), len(files_before - set(table.read().inputFiles()))) == (
        table.bucket_count,
        1,
    )
    assert collect_sorted_rows(table.read().groupBy("version").count()) == [
        (1, 999),
        (2, 1),
    ]


@pytest.mark.parametrize(
    ("at_call", "after"),
    [(1, True), (2, False)],
    ids=["before its commit", "after its commit"],
)
def test_interrupted_catalog_load_retries_idempotently_after_another_load(
    spark, at_call, after
):
    table = CatalogTable(spark, f"t_{uuid.uuid4().hex[:8]}")
    with pytest.raises(SimulatedCrash), stopping(
        CatalogTable, "_set_properties", at_call, after
    ):
        table.append(spark.range(3), "run a")
    table.append(spark.range(2), "run b")
    assert (table.append(spark.range(3), "run a"), table.count()) == (3, 5)


def test_single_query_returns_all_partition_upper_bounds():
    table = "(SELECT nullif(range, 0) AS id FROM range(101)) numbers"
    assert duckdb.sql(build_upper_bounds_sql(table, "id", 4)).fetchall() == [
        (25,),
        (50,),
        (75,),
        (100,),
    ]


def test_replace_partitions_leaves_other_partitions_unchanged(spark, warehouse):
    table = warehouse.partitioned_table("monthly", "month")
    schema = "month string, value int"
    table.replace_partitions(make_df(spark, schema, []))
    assert table.read().count() == 0
    table.replace_partitions(
        make_df(spark, schema, [("01", 1), ("02", 2), ("03", 3), (None, 4)])
    )
    mtimes_before = {
        path: path.stat().st_mtime_ns
        for path in Path(table.folder.path).rglob("*.parquet")
    }
    table.replace_partitions(
        make_df(spark, schema, [("02", 20), ("04", 40)]), also_empty=["02", "03"]
    )
    assert collect_sorted_rows(table.read()) == [
        (None, 4),
        ("01", 1),
        ("02", 20),
        ("04", 40),
    ]
    assert {path: path.stat().st_mtime_ns for path in mtimes_before} == mtimes_before
    assert [partition.name for partition in table.superseded()] == [
        "month=02",
        "month=03",
    ]


def test_publish_does_not_overwrite_concurrently_created_folder(warehouse):
    target_dir = warehouse.root / "taken"
    with pytest.raises(
        LoadError, match="another run"
    ), target_dir.publishing() as staging_dir:
        (staging_dir / "mine").write_text("late")
        (target_dir / "theirs").write_text("first")
    assert [entry.name for entry in warehouse.root.glob("*/*")] == ["theirs"]


def test_temporary_scratch_removes_only_snapshots_created_in_scope(spark):
    outer_snapshot = snapshot(spark.range(1))
    with temporary_scratch():
        inner_snapshot = snapshot(spark.range(1))
    assert (outer_snapshot.folder.exists(), inner_snapshot.folder.exists()) == (
        True,
        False,
    )


def test_checkpoint_dir_falls_back_to_temp_dir_only_in_local_mode(
    spark, monkeypatch, tmp_path
):
    context = spark.sparkContext
    checkpoint_dirs = [None]
    monkeypatch.setattr("loadwright.scratch.CHECKPOINT_DIR", "spark.some.unset.key")
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    monkeypatch.setattr(context, "getCheckpointDir", lambda: checkpoint_dirs[-1])
    monkeypatch.setattr(context, "setCheckpointDir", checkpoint_dirs.append)
    with monkeypatch.context() as cluster_patch, pytest.raises(
        SpecError, match="all executors share"
    ):
        cluster_patch.setattr(context, "master", "yarn")
        snapshot(spark.range(1))
    assert snapshot(spark.range(1)).folder.path.startswith(str(tmp_path))


def test_duplicates_from_task_retry_are_not_committed_to_jdbc_table(
    spark, database, monkeypatch
):
    table = JdbcTable(spark, database, "numbers")
    original_fill = JdbcTable._fill
    staging_tables = []

    def inject_duplicate_on_first_fill(self, staging_table, df):
        staging_tables.append(staging_table)
        original_fill(
            self,
            staging_table,
            df.union(df.limit(1)) if len(staging_tables) == 1 else df,
        )

    monkeypatch.setattr(JdbcTable, "_fill", inject_duplicate_on_first_fill)
    assert table.append(spark.range(3)) == 3
    assert collect_sorted_rows(table.read()) == [(0,), (1,), (2,)]
    assert [JdbcTable(spark, database, name).exists() for name in staging_tables] == [
        False,
        False,
    ]


def test_load_rolls_back_when_database_rejects_row(spark, database):
    with database.transaction(spark) as transaction:
        transaction.execute("CREATE TABLE codes (code VARCHAR(3))")
    table = JdbcTable(spark, database, "codes")
    with pytest.raises(Exception, match="truncation"):
        table.insert(make_df(spark, "code string", [("ok",), ("too long",)]), "run")
    assert (table.count(), table.rows_of_load("run")) == (0, None)
    assert table.insert(make_df(spark, "code string", [("ok",), (None,)]), "run") == 2


def test_catalog_table_uses_configured_file_format(spark):
    table = CatalogTable(spark, f"t_{uuid.uuid4().hex[:8]}", "orc")
    table.append(spark.range(3))
    assert all(path.endswith(".orc") for path in table.read().inputFiles())


@pytest.fixture
def orders(spark, database):
    with database.transaction(spark) as transaction:
        transaction.execute(
            "CREATE TABLE orders (id VARCHAR(9), amount DECIMAL(12,2), placed DATE)"
        )
        for n, amount in enumerate(
            ["NULL", "NULL", "9999999999.99", "-9999999999.99", *range(76)]
        ):
            transaction.execute(
                f"INSERT INTO orders VALUES (?, {amount}, '{1900 + n}-01-01')", f"o'{n}"
            )
    return database


def test_credentials_are_read_from_environment_and_omitted_from_repr(monkeypatch):
    # Dummy URL and password.
    monkeypatch.setenv("CRM_URL", "jdbc:none://host.example")
    monkeypatch.setenv("CRM_PASSWORD", "not-a-password")
    monkeypatch.setenv("CRM_BATCH_SIZE", "100")
    database = Database.from_environment("CRM")
    assert JdbcTable(None, database, "any")._write_options["batchsize"] == "100"
    assert database.properties == {"password": "not-a-password"}
    assert repr(database) == "Database()"
