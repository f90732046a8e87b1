"""Column expressions for strings, delimited lists and paths."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    expr,
    left,
    length,
    regexp_replace,
    split,
    substring,
    substring_index,
    transform,
    translate,
    when,
)
from pyspark.sql.types import BooleanType, DataType, TimestampNTZType, TimestampType

from loadwright.functions.sql_text import identifier, literal

OUTER_WHITESPACE_PATTERN = (
    r"^\p{IsWhite_Space}++|(?<!\p{IsWhite_Space})\p{IsWhite_Space}++\z"
)
MICROSECOND_TIMESTAMP_LENGTH = len("2000-01-01 00:00:00.000000")


def split_list(text: Column) -> Column:
    """Split a comma-separated list, trimming Unicode whitespace and dropping empty entries."""
    entries = transform(
        split(text, ","),
        lambda entry: regexp_replace(entry, OUTER_WHITESPACE_PATTERN, ""),
    )
    return array_remove(entries, "")


def extract_file_name(path: Column) -> Column:
    """Return the part of the path after the last slash."""
    return substring_index(path, "/", -1)


def extract_path_stem(path: Column, suffix: str) -> Column:
    """Return the file name without `suffix`, or null if the suffix does not match or the stem is empty."""
    file_name = extract_file_name(path)
    stem = left(file_name, length(file_name) - len(suffix))
    return when(file_name.endswith(suffix) & (file_name != suffix), stem)


def default_if_blank(text: Column, default: str) -> Column:
    """Replace null or empty strings with `default`."""
    return when(text != "", text).otherwise(default)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def format_month(date_column: Column) -> Column:
    """Format a date as yyyy-MM, avoiding the session time zone conversion in `date_format`."""
    return substring(date_column.cast("string"), 1, 7)


def format_as_text(
    column_name: str, data_type: DataType, null_text: str | None
) -> Column:
    """Format a column for reports: booleans as `True` or `False`, and any fractional seconds padded to six digits."""
    expression = f"string({identifier(column_name)})"
    if isinstance(data_type, BooleanType):
        expression = f"CASE {identifier(column_name)} WHEN true THEN 'True' WHEN false THEN 'False' END"
    elif isinstance(data_type, TimestampType | TimestampNTZType):
        expression = f"if(contains({expression}, '.'), rpad({expression}, {MICROSECOND_TIMESTAMP_LENGTH}, '0'), {expression})"
    if null_text is not None:
        expression = f"coalesce({expression}, {literal(null_text)})"
    return expr(f"{expression} AS {identifier(column_name)}")
