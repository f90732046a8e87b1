"""Test helpers for comparing results with DuckDB and building small source directories."""

from __future__ import annotations

import itertools
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DUCKDB_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def get_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def connect_duckdb(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in `source_dir`."""
    connection = duckdb.connect()
    for path in Path(source_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def query(source_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(source_dir) as connection:
        return connection.sql(sql).fetchall()


def sort_rows(rows) -> list[tuple]:
    """Return rows as sorted tuples, nulls first. The sort key rounds floats to tolerate floating-point error."""

    def sort_key(row):
        return [
            (value is not None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows((df.select(*columns) if columns else df).collect())


def assert_same_as_sql(df: DataFrame, source_dir: str, sql: str) -> None:
    """Assert that `df` has the same columns, types and rows as the DuckDB result of `sql`, ignoring row order."""
    with connect_duckdb(source_dir) as connection:
        relation = connection.sql(sql)
        expected_types = [
            DUCKDB_TYPES.get(str(dtype).lower(), str(dtype).lower())
            for dtype in relation.types
        ]
        assert df.dtypes == list(zip(relation.columns, expected_types, strict=True))
        expected = sort_rows(relation.fetchall())
    actual = collect_sorted_rows(df)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        if actual_row != expected_row:
            approx_row = tuple(
                pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
                for value in expected_row
            )
            assert actual_row == approx_row, f"{actual_row} instead of {expected_row}"


def make_source_table(name: str, records: list[dict]) -> pa.Table:
    """Build an Arrow table from `records` using the schema of source table `name`. Omitted columns are null."""
    return pa.Table.from_pylist(
        records, pq.read_schema(f"{get_data_dir('sf0.001')}/{name}.parquet")
    )


def write_source(folder: Path, **tables: list[dict]) -> str:
    """Write one Parquet file per table to `folder` and return the directory path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, records in tables.items():
        pq.write_table(make_source_table(name, records), folder / f"{name}.parquet")
    return str(folder)


def add_source_file(folder: Path, name: str, records: list[dict]) -> str:
    """Append a Parquet part file to a source table stored as a directory."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and rename it so that a running stream never reads a partial file.
    pq.write_table(make_source_table(name, records), table_dir / ".arriving")
    (table_dir / ".arriving").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )
    return str(folder)


def get_executed_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute `df` and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return records_written + sum(
            sum_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a DataFrame with the same rows and an accumulator that is incremented each time a row is read."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def make_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def get_partition_sizes(df: DataFrame) -> list[int]:
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping(
    owner: type, method: str, at_call: int = 1, after: bool = False
) -> Iterator[None]:
    """Patch a method to raise `SimulatedCrash` before call number `at_call`, or after it if `after` is true."""
    original = getattr(owner, method)
    call_counter = itertools.count(1)

    def inject_crash(*args, **kwargs):
        if next(call_counter) != at_call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, inject_crash)
        yield
