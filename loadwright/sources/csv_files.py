"""Readers for staged CSV files: comma-separated with one header line, optionally quoted and gzipped."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    timestamp_add,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from loadwright.errors import MissingInputError
from loadwright.files import Location
from loadwright.scratch import snapshot

# A CSV dialect that round-trips any string: quotes are doubled rather than escaped with
# a backslash, and whitespace is not trimmed.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# An explicit line separator stops the reader from auto-detecting one and normalizing it inside quoted values.
EXPORT_CSV_OPTIONS = {**CSV_OPTIONS, "lineSep": "\n"}

MALFORMED_RECORD_COLUMN = "malformed_record"


def read_staged(
    folder: Location, column_names: Sequence[str], strict: bool
) -> DataFrame:
    """Read an export as strings, mapping fields to `column_names` by position. Empty fields become null.

    If `strict` is True, a record with the wrong number of fields fails the read. Otherwise its raw text
    is returned in the extra `malformed_record` column.
    """
    if not folder.exists():
        raise MissingInputError(f"no staged files at {folder}")
    schema_columns = (
        [*column_names] if strict else [*column_names, MALFORMED_RECORD_COLUMN]
    )
    return (
        folder.spark.read.schema(
            StructType([StructField(name, StringType()) for name in schema_columns])
        )
        .options(**EXPORT_CSV_OPTIONS, multiLine=True, columnPruning=False)
        .options(
            mode="FAILFAST" if strict else "PERMISSIVE",
            columnNameOfCorruptRecord=MALFORMED_RECORD_COLUMN,
        )
        .csv(folder.path)
    )


def read_with_inferred_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files, taking column names from the header and inferring types in an extra pass over all records."""
    return spark.read.options(**CSV_OPTIONS, multiLine=True, inferSchema=True).csv(path)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return `file_path`, `size_bytes` and `landed_at` for every file under `folder`, without reading contents."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    return files_df.select(
        col("path").alias("file_path"),
        col("length").alias("size_bytes"),
        _to_utc_ntz(col("modificationTime")).alias("landed_at"),
    )


def read_records(
    spark: SparkSession, stage_dir: str, file_names: Sequence[str]
) -> DataFrame:
    """Read raw records from the given staged files and apply `add_record_numbers`. Raise if any file is missing."""
    files = [Location(spark, stage_dir) / name for name in dict.fromkeys(file_names)]
    if missing_files := [file.name for file in files if not file.exists()]:
        raise MissingInputError(
            f"not staged in {stage_dir}: {', '.join(missing_files)}"
        )
    return add_record_numbers(
        read_raw_records(spark.read, [file.path for file in files]), spark
    )


def read_raw_records(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str]
) -> DataFrame:
    """Return `file_id`, `file_path`, `landed_at` and `record_text` per record in file order, including headers.

    Spark's CSV reader detects record boundaries while buffering only one record at a time. With a single-field
    schema, it returns the raw text of any multi-field record in the corrupt record column.
    """
    options = EXPORT_CSV_OPTIONS | {
        "header": False,
        "multiLine": True,
        "columnNameOfCorruptRecord": "whole",
    }
    records_df = (
        reader.schema("field string, whole string")
        .options(**options, columnPruning=False)
        .csv(paths)
    )
    field = regexp_replace("field", r"\r\z", "")
    quoted_field = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
    record_text = coalesce(
        regexp_replace("whole", r"^\n+", ""),
        when(field.rlike('[",]'), quoted_field),
        field,
    )
    return records_df.select(
        xxhash64("_metadata.file_path").alias("file_id"),
        col("_metadata.file_path").alias("file_path"),
        _to_utc_ntz(col("_metadata.file_modification_time")).alias("landed_at"),
        record_text.alias("record_text"),
    )


def add_record_numbers(raw_df: DataFrame, spark: SparkSession) -> DataFrame:
    """Add a per-file `record_no` to the output of `read_raw_records`, starting at 0 for the header.

    A gzipped file must be read by a single task, so the records are materialized to parallelize downstream work.
    """
    records = snapshot(
        raw_df.where("record_text != ''").withColumn(
            "_row", monotonically_increasing_id()
        ),
        spark=spark,
    )
    offsets_df = records.rows.groupBy("file_id").agg(F.min("_row").alias("_first_row"))
    df = records.rows.join(snapshot(offsets_df).rows, "file_id").withColumn(
        "record_no", expr("_row - _first_row")
    )
    return df.drop("_row", "_first_row")


def _to_utc_ntz(timestamp: Column) -> Column:
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), expr("TIMESTAMP_NTZ '1970-01-01'")
    )
