"""Atomic appends to a relational database table over JDBC."""

from __future__ import annotations

import logging
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from loadwright.errors import LoadError
from loadwright.scratch import Snapshot, snapshot, temporary_scratch
from loadwright.sinks.base import Target
from loadwright.sources.jdbc import Database, scan_table_auto_partitioned

log = logging.getLogger(__name__)

LEDGER_SUFFIX = "_loads"
MAX_STAGING_ATTEMPTS = 3


class JdbcTable(Target):
    """A table in an external database.

    Spark's JDBC writer commits per task, so a task retried after committing inserts duplicates. To avoid
    this, executors write to a staging table whose row count is validated. A single transaction then copies
    the rows to the target and records the load in the ledger table `<name>_loads`.
    """

    def __init__(self, spark: SparkSession, database: Database, name: str) -> None:
        self.spark = spark
        self.database = database
        self.name = name
        self._ledger = name + LEDGER_SUFFIX
        self._write_options = database.options | {
            "batchsize": str(database.batch_size),
            "numPartitions": str(database.connections),
        }

    def __str__(self) -> str:
        return self.name

    def exists(self) -> bool:
        return self._has_table(self.name)

    def read(self) -> DataFrame:
        return scan_table_auto_partitioned(self.spark, self.database, self.name)

    def count(self) -> int:
        return self._count(self.name)

    def rows_of_load(self, load_id: str) -> int | None:
        if not self._has_table(self._ledger):
            return None
        with self.database.transaction(self.spark) as transaction:
            row_count = transaction.first_value(
                f"SELECT row_count FROM {self._ledger} WHERE load_id = ?", load_id
            )
        return None if row_count is None else int(row_count)

    def replace(self, rows: DataFrame) -> int:
        """Replace all rows in one transaction, preserving the table's schema, indexes and grants."""
        self.create_if_missing(rows.schema)
        return self._write(self._by_name(rows), uuid.uuid4().hex, replacing=True)

    def _create(self, schema: StructType) -> None:
        empty_df = self.spark.range(0).select(
            [lit(None).cast(c.dataType).alias(c.name) for c in schema]
        )
        empty_df.write.jdbc(
            self.database.url, self.name, properties=self.database.options
        )

    def _write(self, rows: DataFrame, load_id: str, replacing: bool = False) -> int:
        # Materialize the input first so that every attempt writes the same rows and the connection
        # limit does not reduce the parallelism of upstream stages.
        with temporary_scratch():
            materialized = snapshot(rows)
            for _ in range(MAX_STAGING_ATTEMPTS):
                if self._load_through_staging(materialized, load_id, replacing):
                    return materialized.count
                log.warning(
                    "a retried task repeated rows on their way to %s; staging them again",
                    self,
                )
        raise LoadError(f"could not stage exactly {materialized.count} rows for {self}")

    def _load_through_staging(
        self, materialized: Snapshot, load_id: str, replacing: bool
    ) -> bool:
        staging_table = f"{self.name}_{uuid.uuid4().hex[:12]}"
        try:
            self._fill(staging_table, materialized.rows)
            if self._count(staging_table) != materialized.count:
                return False
            if not self._has_table(self._ledger):
                self._execute(
                    f"CREATE TABLE {self._ledger} (load_id VARCHAR(250) NOT NULL PRIMARY KEY, row_count DECIMAL(19))"
                )
            with self.database.transaction(self.spark) as transaction:
                columns = ", ".join(map(transaction.quote, materialized.rows.columns))
                transaction.execute(
                    f"INSERT INTO {self._ledger} VALUES (?, ?)",
                    load_id,
                    materialized.count,
                )
                if replacing:
                    transaction.execute(f"DELETE FROM {self.name}")
                transaction.execute(
                    f"INSERT INTO {self.name} ({columns}) SELECT {columns} FROM {staging_table}"
                )
            return True
        finally:
            if self._has_table(staging_table):
                self._execute(f"DROP TABLE {staging_table}")

    def _fill(self, staging_table: str, rows: DataFrame) -> None:
        rows.write.jdbc(
            self.database.url, staging_table, properties=self._write_options
        )

    def _execute(self, sql: str) -> None:
        with self.database.transaction(self.spark) as transaction:
            transaction.execute(sql)

    def _count(self, table: str) -> int:
        with self.database.transaction(self.spark) as transaction:
            return int(transaction.first_value(f"SELECT COUNT(*) FROM {table}"))

    def _has_table(self, table: str) -> bool:
        with self.database.transaction(self.spark) as transaction:
            try:
                transaction.first_value(f"SELECT 1 FROM {table} WHERE 1 = 0")
            except Py4JJavaError:
                return False
        return True
