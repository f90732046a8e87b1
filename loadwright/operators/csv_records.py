"""Schema validation and type inference for CSV records stored as DataFrame rows.

`records` has the columns `record_text` and `record_no` (0 for the header). All other columns identify the file.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    count_if,
    explode,
    floor,
    posexplode,
    posexplode_outer,
    when,
)

from loadwright.functions.conversions import (
    NULL_TOKENS,
    NUMBER_PATTERN,
    parse_strict_date,
)
from loadwright.functions.csv_text import csv_fields, parse_csv_records
from loadwright.functions.sql_text import identifier
from loadwright.operators.conform import (
    REASONS_COLUMN,
    DeclaredSchema,
    cast_to_schema,
    conforms,
    reasons,
)
from loadwright.session import get_shuffle_partitions

RECORD_COLUMNS = ("record_no", "record_text")
RECORDS_PER_CHUNK = 2_000
WRONG_FIELD_COUNT = "record:field_count"
INTEGER_PATTERN = r"^-?[0-9]{1,18}\z"


@dataclass(frozen=True)
class ValidatedRecords:
    """CSV records as strings, each with a 1-based `record_no` and rejection `reasons` (empty if valid).

    Each file also has a placeholder row in which both are null, so files with no records are still reported.
    """

    rows: DataFrame
    file_columns: tuple[str, ...]
    declared: DeclaredSchema

    def good(self, *file_columns: str) -> DataFrame:
        """Return the valid records cast to the declared types, with the given file columns."""
        valid_df = self.rows.where(col(REASONS_COLUMN) == "").select(
            *file_columns, *self.declared.names
        )
        return cast_to_schema(valid_df, self.declared)

    def bad(self) -> DataFrame:
        """Return the file columns, record number, raw text and rejection reasons of each invalid record."""
        return self.rows.where(col(REASONS_COLUMN) != "").select(
            *self.file_columns, "record_no", "record_text", REASONS_COLUMN
        )

    def counts(self) -> DataFrame:
        """Return each file's total, valid and invalid record counts, and the position of its first invalid record."""
        is_invalid = col(REASONS_COLUMN) != ""
        return self.rows.groupBy(*self.file_columns).agg(
            count("record_no").alias("staged_rows"),
            count_if(~is_invalid).alias("loaded_rows"),
            count_if(is_invalid).alias("rejected_rows"),
            F.min(when(is_invalid, col("record_no"))).alias("first_bad_record"),
        )

    @contextmanager
    def cached(self) -> Iterator[ValidatedRecords]:
        """Cache the parsed records for all writes in the block. Partitions lost with an executor are recomputed."""
        self.rows.persist()
        try:
            yield self
        finally:
            self.rows.unpersist()


def split_files(files: DataFrame) -> DataFrame:
    """Explode a table of files (`file_id`, `file_text`) into CSV records and repartition them evenly."""
    records = posexplode_outer(parse_csv_records(col("file_text"))).alias(
        "record_no", "record_text"
    )
    chunk_id = floor(col("record_no") / RECORDS_PER_CHUNK)
    exploded_df = files.select("*", records).drop("file_text")
    return exploded_df.repartition(
        get_shuffle_partitions(files.sparkSession), "file_id", chunk_id
    )


def validate_records(records: DataFrame, schema: DeclaredSchema) -> ValidatedRecords:
    """Validate each non-header record against `schema`, mapping fields to columns by position."""
    file_columns = _file_columns(records)
    data_df = records.withColumns(
        {name: when(col("record_no") > 0, col(name)) for name in RECORD_COLUMNS}
    )
    # Wrapping the parser in a generator stops Catalyst from inlining it into every downstream filter.
    parsed_df = data_df.withColumn(
        "_fields", explode(array(csv_fields(col("record_text"))))
    )
    field_exprs = [
        f"get(_fields, {i}) AS {identifier(name)}"
        for i, name in enumerate(schema.names)
    ]
    fields_df = parsed_df.selectExpr("*", *field_exprs)
    field_count_matches = array_size("_fields") == len(schema.names)
    rejection_reasons = (
        when(field_count_matches & conforms(fields_df, schema), "")
        .when(field_count_matches, reasons(fields_df, schema))
        .when(~field_count_matches, WRONG_FIELD_COUNT)
    )
    validated_df = fields_df.withColumn(REASONS_COLUMN, rejection_reasons).select(
        *file_columns,
        col("record_no").cast("bigint"),
        when(col(REASONS_COLUMN) != "", col("record_text")).alias("record_text"),
        *schema.names,
        REASONS_COLUMN,
    )
    return ValidatedRecords(validated_df, file_columns, schema)


def infer_column_types(records: DataFrame) -> DataFrame:
    """Infer the narrowest type (bigint, double, date or string) for each column of each file.

    Null tokens and records whose field count differs from the header's are ignored.
    """
    file_columns = _file_columns(records)
    cells = (
        records.withColumn("_fields", explode(array(csv_fields(col("record_text")))))
        .withColumn("_width", array_size("_fields"))
        .select(
            *file_columns,
            "record_no",
            "_width",
            posexplode("_fields").alias("_position", "cell"),
        )
    )
    cell = col("cell")
    is_value = (col("record_no") > 0) & ~cell.isin(*NULL_TOKENS)
    value_count = count_if(is_value)
    inferred_type = (
        when(value_count == 0, "empty")
        .when(count_if(is_value & cell.rlike(INTEGER_PATTERN)) == value_count, "bigint")
        .when(count_if(is_value & cell.rlike(NUMBER_PATTERN)) == value_count, "double")
        .when(
            count_if(is_value & parse_strict_date("cell").isNotNull()) == value_count,
            "date",
        )
        .otherwise("string")
    )
    column_stats = cells.groupBy(
        *file_columns, "_width", (col("_position") + 1).alias("column_no")
    ).agg(
        F.max(when(col("record_no") == 0, cell)).alias("column_name"),
        inferred_type.alias("inferred_type"),
        value_count.alias("value_count"),
    )
    return column_stats.where("column_name IS NOT NULL").drop("_width")


def _file_columns(records: DataFrame) -> tuple[str, ...]:
    return tuple(name for name in records.columns if name not in RECORD_COLUMNS)
