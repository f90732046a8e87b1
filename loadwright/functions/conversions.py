"""Strict type conversion, with a reason code for each invalid value.

Spark's casts are lenient in ways that hide bad data: they trim, accept `2024` as a date, and ignore a
VARCHAR's length. These conversions do not, and they behave the same with ANSI mode on or off.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    CharType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
    VarcharType,
)

from loadwright.functions.sql_text import identifier, literal

# Strings that represent null in exported data.
NULL_TOKENS = ("NULL", "null", "")

DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
NUMBER_PATTERN = r"^-?[0-9]+(?:\.[0-9]+)?\z"


def get_storage_type(declared_type: DataType) -> DataType:
    """Return the storage type for `declared_type`. CHAR and VARCHAR are stored as plain strings."""
    return (
        StringType()
        if isinstance(declared_type, VarcharType | CharType)
        else declared_type
    )


@dataclass(frozen=True)
class ColumnConversion:
    """Expressions that validate the column `name` and cast it from type `source` to type `declared`.

    The expressions are deliberately short. Spark generates a single method for all of a table's
    columns, and the JVM does not JIT-compile methods larger than 8,000 bytes.
    """

    name: str
    declared: DataType
    source: DataType = StringType()
    null_tokens: tuple[str, ...] = ()

    def fits(self) -> Column:
        """Return whether the value is missing or convertible. The result is never null."""
        return expr(f"NOT ({self._misfit()})")

    def violation(self, prefix: str = "") -> Column:
        """Return `prefix` plus `too_long`, `bad_date`, `bad_number`, `overflow` or `bad_value`; null if valid."""
        reason_sql = None
        for reason, condition in reversed(self._tests().items()):
            reason_sql = (
                f"if({condition}, {literal(prefix + reason)}, {reason_sql})"
                if reason_sql
                else literal(prefix + reason)
            )
        return expr(
            f"if({self._misfit()}, {reason_sql}, NULL)"
            if reason_sql
            else "string(NULL)"
        )

    def unchecked(self) -> Column:
        """Convert the value without validation, for rows already known to be valid."""
        return self._named(self._value())

    def or_null(self) -> Column:
        """Convert the value, returning null if it is invalid."""
        return self._named(f"if({self._misfit()}, NULL, {self._value()})")

    def or_fail(self) -> Column:
        """Convert the value, failing the Spark job if it is invalid. The error message omits the value."""
        message = literal(
            f"a value of {self.name} does not fit {self.declared.simpleString()}"
        )
        return self._named(
            f"if({self._misfit()}, raise_error({message}), {self._value()})"
        )

    def _tests(self) -> dict[str, str]:
        """Map reason codes to SQL failure conditions in precedence order, assuming the value is not missing."""
        column = identifier(self.name)
        is_string_source = isinstance(self.source, StringType)
        if isinstance(self.declared, VarcharType | CharType):
            # Check the byte length first: it needs no string scan and short-circuits nearly every case.
            cast_sql = self._cast()
            max_length = self.declared.length
            return {
                "too_long": f"octet_length({cast_sql}) > {max_length} AND char_length({cast_sql}) > {max_length}"
            }
        if self.declared in (self.source, StringType()):
            return {}
        cast_failed = f"{self._cast()} IS NULL"
        if is_string_source and isinstance(self.declared, DateType):
            return {
                "bad_date": f"{column} NOT RLIKE {literal(DATE_PATTERN)} OR {cast_failed}"
            }
        if is_string_source and isinstance(self.declared, IntegralType | DecimalType):
            return {
                "bad_number": f"{column} NOT RLIKE {literal(NUMBER_PATTERN)}",
                "overflow": f"octet_length({column}) > {_get_max_safe_digits(self.declared)} AND {cast_failed}",
            }
        return {
            (
                "overflow" if isinstance(self.source, NumericType) else "bad_value"
            ): cast_failed
        }

    def _misfit(self) -> str:
        """Build a SQL predicate for values that are present but invalid. It never evaluates to null."""
        if not self._tests():
            return "false"
        is_invalid = f"{identifier(self.name)} IS NOT NULL AND ({' OR '.join(self._tests().values())})"
        max_length = getattr(self.declared, "length", -1)
        token_would_fail = self._is_token() and any(
            len(token) > max_length for token in self.null_tokens
        )
        return (
            f"{is_invalid} AND NOT {self._is_token()}"
            if token_would_fail
            else is_invalid
        )

    def _is_token(self) -> str | None:
        if self.null_tokens and isinstance(self.source, StringType):
            return f"array_contains(array({', '.join(map(literal, self.null_tokens))}), {identifier(self.name)})"
        return None

    def _value(self) -> str:
        return (
            f"if({self._is_token()}, NULL, {self._cast()})"
            if self._is_token()
            else self._cast()
        )

    def _cast(self) -> str:
        value_sql = identifier(self.name)
        storage_type = get_storage_type(self.declared)
        if storage_type == self.source:
            return value_sql
        if isinstance(storage_type, IntegralType) and isinstance(
            self.source, StringType | FractionalType
        ):
            # Cast via decimal so that 3.0 becomes 3 and fractions round half away from zero instead of truncating.
            value_sql = f"try_cast({value_sql} AS decimal({_get_max_safe_digits(storage_type) + 1}, 0))"
        return f"try_cast({value_sql} AS {storage_type.simpleString()})"

    def _named(self, expression: str) -> Column:
        return expr(f"{expression} AS {identifier(self.name)}")


def parse_strict_date(column_name: str) -> Column:
    """Parse a string column as a date, returning null unless it is a valid date in exact yyyy-MM-dd format."""
    return ColumnConversion(column_name, DateType()).or_null()


def _get_max_safe_digits(numeric_type: IntegralType | DecimalType) -> int:
    """Return the maximum number of digits that cannot overflow the type, even after rounding up."""
    if isinstance(numeric_type, DecimalType):
        return numeric_type.precision - numeric_type.scale - 1
    return {"tinyint": 2, "smallint": 4, "int": 9, "bigint": 18}[
        numeric_type.simpleString()
    ]
