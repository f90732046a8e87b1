"""Parallel JDBC reads from a relational database. Queries are sent as written, in the database's SQL dialect."""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from loadwright.errors import SpecError, get_error_message

DATABASE_PREFIX = "env:"
FETCH_SIZE = 10_000
# The java.sql.Types codes for BIGINT, CHAR, NUMERIC, DECIMAL, INTEGER, SMALLINT, VARCHAR and NVARCHAR.
SPLITTABLE_JDBC_TYPES = (-5, 1, 2, 3, 4, 5, 12, -9)


@dataclass(frozen=True)
class Database:
    """A JDBC URL and its connection properties. Both are excluded from the repr because they may contain secrets.

    `batch_size` is the number of rows per insert batch; `connections` limits concurrent read or write tasks per table.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    batch_size: int = field(default=1000, repr=False)
    connections: int = field(default=8, repr=False)

    @classmethod
    def from_environment(cls, prefix: str) -> Database:
        """Read `<prefix>_URL` and the optional `_USER`, `_PASSWORD`, `_BATCH_SIZE` and `_CONNECTIONS` variables."""
        if f"{prefix}_URL" not in os.environ:
            raise SpecError(f"the environment variable {prefix}_URL is not set")

        def read_env_vars(*keys: str) -> dict[str, str]:
            return {
                key: value
                for key in keys
                if (value := os.environ.get(f"{prefix}_{key.upper()}"))
            }

        int_options = {
            key: int(value)
            for key, value in read_env_vars("batch_size", "connections").items()
        }
        return cls(
            os.environ[f"{prefix}_URL"],
            read_env_vars("user", "password"),
            **int_options,
        )

    @property
    def options(self) -> dict[str, str]:
        """Options for Spark's JDBC reader and writer. Timestamps without a time zone are read as TIMESTAMP_NTZ."""
        return {
            "fetchsize": str(FETCH_SIZE),
            "preferTimestampNTZ": "true",
            **self.properties,
        }

    @contextmanager
    def transaction(self, spark: SparkSession) -> Iterator[Transaction]:
        """Open a transaction for control statements, not bulk data. Commit on success and roll back on error."""
        jdbc_options_cls = getattr(
            spark._jvm, "org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions"
        )
        options = jdbc_options_cls(
            self.url, "none", spark._jvm.PythonUtils.toScalaMap(self.options)
        )
        dialect = getattr(spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
            self.url
        )
        with closing(dialect.createConnectionFactory(options).apply(-1)) as connection:
            connection.setAutoCommit(False)
            try:
                yield Transaction(connection, dialect)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise


class Transaction:
    """Executes SQL statements within a single JDBC transaction."""

    def __init__(self, connection, dialect) -> None:
        self._connection = connection
        self._dialect = dialect

    def quote(self, name: str) -> str:
        return self._dialect.quoteIdentifier(name)

    def execute(self, sql: str, *parameters: object) -> int:
        """Execute a statement and return the number of affected rows."""
        with closing(self._prepare(sql, parameters)) as statement:
            return statement.executeLargeUpdate()

    def first_value(self, sql: str, *parameters: object) -> str | None:
        """Return the first column of the first row as a string, or None if the result is empty."""
        with closing(self._prepare(sql, parameters)) as statement:
            statement.setMaxRows(1)
            result_set = statement.executeQuery()
            return result_set.getString(1) if result_set.next() else None

    def values(self, sql: str) -> list[str]:
        """Return the first column as a list of strings. Intended for small result sets."""
        with closing(self._prepare(sql, ())) as statement:
            result_set = statement.executeQuery()
            return [result_set.getString(1) for _ in iter(result_set.next, False)]

    def column_types(self, table: str) -> dict[str, int]:
        with closing(
            self._prepare(f"SELECT * FROM {table} WHERE 1 = 0", ())
        ) as statement:
            meta = statement.executeQuery().getMetaData()
            return {
                meta.getColumnLabel(i + 1): meta.getColumnType(i + 1)
                for i in range(meta.getColumnCount())
            }

    def _prepare(self, sql: str, parameters: Sequence[object]):
        statement = self._connection.prepareStatement(sql)
        for position, value in enumerate(parameters, start=1):
            statement.setObject(position, value)
        return statement


def validate_query(spark: SparkSession, database: Database, query: str) -> None:
    """Fetch one row of `query` to fail fast if it is invalid. An empty result is not an error."""
    with database.transaction(spark) as transaction:
        try:
            transaction.first_value(f"SELECT * FROM ({query}) checked_query")
        except (Py4JJavaError, PySparkException) as error:
            raise SpecError(
                f"the source database rejects the query: {get_error_message(error)}"
            ) from None


def scan_query(
    spark: SparkSession,
    database: Database,
    query: str,
    split_column: str | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """Validate `query`, push it down to the database and read the result with `scan_table`."""
    validate_query(spark, database, query)
    return scan_table(
        spark, database, f"({query}) source_query", split_column, num_partitions
    )


def scan_table_auto_partitioned(
    spark: SparkSession, database: Database, table: str
) -> DataFrame:
    """Read `table` with `scan_table`, partitioned on its first sortable column, which is usually the primary key."""
    with database.transaction(spark) as transaction:
        types = transaction.column_types(table)
    split_column = next(
        (
            name
            for name, jdbc_type in types.items()
            if jdbc_type in SPLITTABLE_JDBC_TYPES
        ),
        None,
    )
    return scan_table(spark, database, table, split_column, database.connections)


def scan_table(
    spark: SparkSession,
    database: Database,
    table: str,
    split_column: str | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """Read `table` in up to `num_partitions` range partitions of `split_column`, plus one for nulls.

    Ranges have equal row counts, so outliers do not cause skew and string columns are supported. The
    column should be indexed and nearly unique. Without a split column, a single task reads the table.
    """
    unpartitioned_df = spark.read.jdbc(database.url, table, properties=database.options)
    if split_column is None or num_partitions < 2:
        return unpartitioned_df
    split_field = next(
        (f for f in unpartitioned_df.schema if f.name.lower() == split_column.lower()),
        None,
    )
    if split_field is None:
        raise SpecError(f"the source has no column {split_column} to split on")
    try:
        with database.transaction(spark) as transaction:
            column = transaction.quote(split_field.name)
            values = transaction.values(
                build_upper_bounds_sql(table, column, num_partitions)
            )[:-1]
    except (Py4JJavaError, PySparkException):
        with database.transaction(spark) as transaction:
            values = _fetch_upper_bounds_by_paging(
                transaction, table, column, num_partitions
            )
    is_numeric = isinstance(split_field.dataType, NumericType)
    bounds = [
        value if is_numeric else "'" + value.replace("'", "''") + "'"
        for value in dict.fromkeys(values)
    ]
    if not bounds:
        return unpartitioned_df
    inner_predicates = [
        f"{column} > {low} AND {column} <= {high}"
        for low, high in zip(bounds, bounds[1:])
    ]
    predicates = [
        f"{column} <= {bounds[0]}",
        *inner_predicates,
        f"{column} > {bounds[-1]}",
        f"{column} IS NULL",
    ]
    return spark.read.jdbc(
        database.url, table, predicates=predicates, properties=database.options
    )


def build_upper_bounds_sql(table: str, column: str, num_ranges: int) -> str:
    """Build a query for the upper bounds of `num_ranges` ranges of equal row count, in the database's sort order."""
    ntile_sql = f"SELECT {column}, NTILE({num_ranges}) OVER (ORDER BY {column}) AS range_no FROM {table}"
    return f"SELECT MAX({column}) FROM ({ntile_sql} WHERE {column} IS NOT NULL) n GROUP BY range_no ORDER BY range_no"


def _fetch_upper_bounds_by_paging(
    transaction: Transaction, table: str, column: str, num_ranges: int
) -> list[str]:
    """Fetch all but the last upper bound with one OFFSET query each, for databases without window functions."""
    step = (
        int(transaction.first_value(f"SELECT COUNT({column}) FROM {table}"))
        // num_ranges
    )
    ordered_sql = (
        f"SELECT {column} FROM {table} WHERE {column} IS NOT NULL ORDER BY {column}"
    )
    queries = (
        f"{ordered_sql} OFFSET {i * step - 1} ROWS FETCH NEXT 1 ROWS ONLY"
        for i in range(1, num_ranges)
        if step
    )
    return [value for query in queries for value in transaction.values(query)]
