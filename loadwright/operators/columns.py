"""Select, rename and format columns in bulk."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loadwright.errors import SchemaError
from loadwright.functions.conversions import NULL_TOKENS, ColumnConversion
from loadwright.functions.sql_text import identifier
from loadwright.functions.text import format_as_text


def project_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the given columns in order, ignoring case. Raise `SchemaError` listing any that are missing."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in names if name.lower() not in present]
    if missing:
        raise SchemaError(f"missing columns: {', '.join(missing)}")
    return df.selectExpr(*map(identifier, names))


def rename_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename columns by position."""
    if len(df.columns) != len(names):
        raise SchemaError(
            f"{len(df.columns)} columns cannot fill the {len(names)} that are declared"
        )
    return df.toDF(*names)


def stringify_columns(df: DataFrame, null_text: str | None = "None") -> DataFrame:
    """Convert all columns to strings and replace nulls with `null_text`. Pass None to preserve nulls."""
    return df.select(
        [format_as_text(field.name, field.dataType, null_text) for field in df.schema]
    )


def normalize_nulls(df: DataFrame, tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Replace null placeholders with null: exact matches of `tokens` in strings, and NaN in floating-point columns."""
    float_cols = {name for name, dtype in df.dtypes if dtype in ("float", "double")}
    if float_cols:
        df = df.replace(float("nan"), None, [identifier(name) for name in float_cols])
    return df.select(
        [
            ColumnConversion(
                field.name, field.dataType, field.dataType, tuple(tokens)
            ).unchecked()
            for field in df.schema
        ]
    )
