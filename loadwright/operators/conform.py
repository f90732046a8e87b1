"""Enforce a declared schema, either by failing the job or by rejecting invalid rows."""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, array_join
from pyspark.sql.types import DataType, StructField, StructType

from loadwright.functions.conversions import ColumnConversion, get_storage_type
from loadwright.operators.columns import project_columns, rename_columns

REASONS_COLUMN = "reasons"


@dataclass(frozen=True)
class DeclaredSchema:
    """A target schema: ordered columns with optional VARCHAR limits, and the strings to treat as null."""

    columns: StructType
    null_tokens: tuple[str, ...] = ()

    @classmethod
    def of(
        cls, types: dict[str, DataType], null_tokens: tuple[str, ...] = ()
    ) -> DeclaredSchema:
        return cls(
            StructType([StructField(name, dtype) for name, dtype in types.items()]),
            null_tokens,
        )

    @property
    def names(self) -> list[str]:
        return self.columns.fieldNames()

    @property
    def storage(self) -> StructType:
        """The schema used to store conforming rows."""
        return StructType(
            [
                StructField(column.name, get_storage_type(column.dataType))
                for column in self.columns
            ]
        )

    def conversions(self, df: DataFrame) -> dict[str, ColumnConversion]:
        """Map each declared column to its conversion from the column of the same name in `df`."""
        source_schema = project_columns(df, self.names).schema
        return {
            target.name: ColumnConversion(
                target.name, target.dataType, source.dataType, self.null_tokens
            )
            for target, source in zip(self.columns, source_schema, strict=True)
        }


def reasons(df: DataFrame, schema: DeclaredSchema) -> Column:
    """Return each row's violations as comma-separated `column:reason` pairs, or an empty string if it is valid."""
    violations = array(
        *(
            conversion.violation(f"{name}:")
            for name, conversion in schema.conversions(df).items()
        )
    )
    # Avoid `concat_ws`: codegen would inline it into the scan's generated method and make that method too large.
    return array_join(array_compact(violations), ",")


def conforms(df: DataFrame, schema: DeclaredSchema) -> Column:
    """Return a predicate that is true when all declared columns are valid. Cheaper than `reasons`, and never null."""
    return reduce(
        operator.and_,
        (conversion.fits() for conversion in schema.conversions(df).values()),
    )


def cast_to_schema(df: DataFrame, schema: DeclaredSchema) -> DataFrame:
    """Cast the declared columns of already validated rows. Other columns pass through unchanged."""
    return df.withColumns(
        {
            name: conversion.unchecked()
            for name, conversion in schema.conversions(df).items()
        }
    )


def get_conforming_rows(df: DataFrame, schema: DeclaredSchema) -> DataFrame:
    """Return the rows that conform to `schema`, cast to the declared types."""
    return cast_to_schema(df.where(conforms(df, schema)), schema)


def get_rejected_rows(df: DataFrame, schema: DeclaredSchema) -> DataFrame:
    """Return exactly the rows that `get_conforming_rows` excludes, with their original values and `reasons`."""
    return df.where(~conforms(df, schema)).withColumn(
        REASONS_COLUMN, reasons(df, schema)
    )


def conform_strictly(df: DataFrame, schema: DeclaredSchema) -> DataFrame:
    """Map columns to `schema` by position and cast them. Any invalid value fails the Spark job."""
    renamed_df = rename_columns(df, schema.names)
    return renamed_df.select(
        [conversion.or_fail() for conversion in schema.conversions(renamed_df).values()]
    )
