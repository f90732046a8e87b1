"""Readers for Parquet, catalog and JDBC source tables.

A source is a folder of `<table>.parquet`, `catalog:SCHEMA` for a schema in the session catalog, or a relational
database, given as a `Database` or as `env:NAME` to read its JDBC URL from the `NAME_URL` environment variable.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from loadwright.session import run_concurrently
from loadwright.sources.jdbc import (
    DATABASE_PREFIX,
    Database,
    scan_table_auto_partitioned,
)

CATALOG_PREFIX = "catalog:"


def resolve_database(source: Database | str) -> Database | None:
    """Resolve `source` to a `Database`, or return None if it is not a database source."""
    if isinstance(source, str) and source.startswith(DATABASE_PREFIX):
        return Database.from_environment(source.removeprefix(DATABASE_PREFIX))
    return source if isinstance(source, Database) else None


def get_table_path(source_dir: str, name: str) -> str:
    """Return the Parquet path of table `name`, which may be a single file or a folder."""
    return f"{str(source_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source: Database | str, name: str) -> DataFrame:
    """Read table `name` with its stored schema. Raise if the table cannot be read."""
    if database := resolve_database(source):
        df = scan_table_auto_partitioned(spark, database, name)
        return df.toDF(*map(str.lower, df.columns))
    if str(source).startswith(CATALOG_PREFIX):
        return spark.table(f"{source.removeprefix(CATALOG_PREFIX)}.{name}")
    return spark.read.parquet(get_table_path(source, name))


def read_tables(
    spark: SparkSession, source: Database | str, table_names: Iterable[str]
) -> dict[str, DataFrame]:
    """Open each distinct table once and return the DataFrames keyed by table name."""
    readers = {name: partial(read_table, spark, source, name) for name in table_names}
    return dict(zip(readers, run_concurrently(spark, readers.values()), strict=True))


def create_literal_df(
    spark: SparkSession, records: Iterable[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a small DataFrame of config or audit records from a JSON literal, without starting Python workers."""
    records_json = json.dumps(list(records), default=str)
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(records_json), f"array<struct<{schema}>>"))
    )
