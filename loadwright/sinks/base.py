"""Base class and schema helpers for target tables."""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructField, StructType

from loadwright.errors import MissingInputError, SchemaError
from loadwright.functions.conversions import ColumnConversion


class Target(ABC):
    """A table whose appends are atomic and idempotent per `load_id`."""

    @abstractmethod
    def exists(self) -> bool: ...

    @abstractmethod
    def read(self) -> DataFrame: ...

    @abstractmethod
    def rows_of_load(self, load_id: str) -> int | None:
        """Return the number of rows the load added, or None if it has not been committed."""

    @abstractmethod
    def replace(self, rows: DataFrame) -> int:
        """Atomically overwrite the table with `rows` and return the number of rows written."""

    @abstractmethod
    def _create(self, schema: StructType) -> None: ...

    @abstractmethod
    def _write(self, rows: DataFrame, load_id: str) -> int:
        """Append `rows` and return the number of rows written. All input columns must exist in the table."""

    def schema(self) -> StructType:
        return self.read().schema

    def count(self) -> int:
        return self.read().count()

    def create_if_missing(self, schema: StructType) -> None:
        if not self.exists():
            self._create(to_nullable_schema(schema))

    def append(self, rows: DataFrame, load_id: str | None = None) -> int:
        """Like `insert`, but create the table with the schema of `rows` if it does not exist."""
        self.create_if_missing(rows.schema)
        return self.insert(rows, load_id)

    def insert(self, rows: DataFrame, load_id: str | None = None) -> int:
        """Insert `rows` into the existing table by case-insensitive column name and return the number inserted.

        Retries are safe: repeating a `load_id` writes nothing and returns the original load's row count.
        """
        if not self.exists():
            raise MissingInputError(f"the target {self} does not exist")
        if (
            load_id is not None
            and (previous_count := self.rows_of_load(load_id)) is not None
        ):
            return previous_count
        return self._write(self._by_name(rows), load_id or uuid.uuid4().hex)

    def _by_name(self, rows: DataFrame) -> DataFrame:
        """Rename the columns of `rows` to match the table's casing."""
        target_names = {name.lower(): name for name in self.schema().fieldNames()}
        unknown_columns = [
            name for name in rows.columns if name.lower() not in target_names
        ]
        if unknown_columns:
            raise SchemaError(
                f"the target {self} lacks the columns: {', '.join(unknown_columns)}"
            )
        return rows.toDF(*(target_names[name.lower()] for name in rows.columns))


def to_nullable_schema(schema: StructType) -> StructType:
    """Return `schema` with every top-level field nullable and stripped of metadata."""
    return StructType([StructField(field.name, field.dataType) for field in schema])


def align_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match `schema`. Missing columns become null; an invalid cast fails the write."""
    if to_nullable_schema(rows.schema) == to_nullable_schema(schema):
        return rows
    source_types = {field.name: field.dataType for field in rows.schema}
    return rows.select(
        [
            (
                ColumnConversion(
                    field.name, field.dataType, source_types[field.name]
                ).or_fail()
                if field.name in source_types
                else lit(None).cast(field.dataType).alias(field.name)
            )
            for field in schema
        ]
    )
