"""Tests for enforcing a declared schema on values and CSV records. The invalid values are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    VarcharType,
)

from loadwright.errors import SchemaError
from loadwright.functions.conversions import NULL_TOKENS, ColumnConversion
from loadwright.operators.columns import (
    normalize_nulls,
    project_columns,
    stringify_columns,
)
from loadwright.operators.conform import DeclaredSchema, conform_strictly
from loadwright.operators.csv_records import validate_records, split_files
from loadwright.session import scoped_settings
from tests.support import make_df, collect_sorted_rows

DECLARED_SCHEMA = DeclaredSchema.of(
    {
        "id": VarcharType(3),
        "d": DateType(),
        "q": IntegerType(),
        "p": DecimalType(10, 2),
    },
    NULL_TOKENS,
)
DAY = date(2024, 1, 2)

# For each declared type, map input strings to the expected value or violation reason.
CASES = {
    IntegerType(): {
        **{
            "3.0": 3,
            "2.5": 3,
            "-2.5": -3,
            "007": 7,
            "2147483647.4": 2**31 - 1,
            "NULL": None,
            "": None,
        },
        **{
            "2147483647.5": "overflow",
            "+1": "bad_number",
            " 1": "bad_number",
            "1\n": "bad_number",
        },
    },
    LongType(): {"9223372036854775807": 2**63 - 1, "9223372036854775808": "overflow"},
    DecimalType(4, 2): {
        "9.995": Decimal("10.00"),
        "99.995": "overflow",
        "100": "overflow",
        "1e1": "bad_number",
    },
    DoubleType(): {"1.0E7": 1e7, "many": "bad_value"},
    DateType(): {
        "2024-01-02": DAY,
        **dict.fromkeys(["2024", "2024-1-2", "2024-02-30", "0000-01-01"], "bad_date"),
    },
    VarcharType(3): {
        "😀😀😀": "😀😀😀",
        " a ": " a ",
        "null": None,
        "Null": "too_long",
    },
}


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("declared", CASES, ids=str)
def test_string_conversion_returns_value_or_violation(spark, declared, ansi):
    conversion = ColumnConversion("odd.name", declared, null_tokens=NULL_TOKENS)
    with scoped_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        df = make_df(spark, "`odd.name` string", [(text,) for text in CASES[declared]])
        results = df.select(
            "*", conversion.or_null(), conversion.violation(), conversion.fits()
        ).collect()
    assert {
        text: value if is_valid else reason for text, value, reason, is_valid in results
    } == CASES[declared]
    assert all(
        (reason is None) if is_valid else (value is None)
        for _, value, reason, is_valid in results
    )


def test_invalid_record_does_not_affect_adjacent_records(spark):
    lines = [
        "id,d,q,p",
        "a,2024-01-02,3,9.99",
        "e,2024-02-30,1,1",
        '"b,""",2024-01-02,3,9.995',
        "long,2024-01-02,Null,123456789.1",
        "c,NULL,null,",
        "h,2024-01-02,1",
        '2",2024-01-02,3.0,1',
        "i,2024-01-02,1,1,1",
    ]
    files_df = make_df(spark, "file_id int, file_text string", [(1, "\n".join(lines))])
    records = validate_records(split_files(files_df), DECLARED_SCHEMA)
    assert collect_sorted_rows(records.good()) == [
        ('2"', DAY, 3, Decimal("1.00")),
        ("a", DAY, 3, Decimal("9.99")),
        ('b,"', DAY, 3, Decimal("10.00")),
        ("c", None, None, None),
    ]
    assert collect_sorted_rows(
        records.bad(), "record_no", "record_text", "reasons"
    ) == [
        (2, lines[2], "d:bad_date"),
        (4, lines[4], "id:too_long,q:bad_number,p:overflow"),
        (6, lines[6], "record:field_count"),
        (8, lines[8], "record:field_count"),
    ]
    assert collect_sorted_rows(records.counts()) == [(1, 8, 4, 4, 2)]


def test_conform_strictly_matches_by_position_and_reports_failing_column(spark):
    schema_ddl = "w int, x string, y double, z decimal(12,3)"
    valid_df = make_df(spark, schema_ddl, [(120, "2024-01-02", 2.5, Decimal("-0.005"))])
    assert collect_sorted_rows(
        conform_strictly(valid_df, DECLARED_SCHEMA), "id", "d", "q", "p"
    ) == [("120", DAY, 3, Decimal("-0.01"))]
    with pytest.raises(PySparkException, match="a value of id does not fit varchar"):
        conform_strictly(
            make_df(spark, schema_ddl, [(1200, None, None, None)]), DECLARED_SCHEMA
        ).collect()
    with pytest.raises(SchemaError, match="3 columns"):
        conform_strictly(valid_df.drop("z"), DECLARED_SCHEMA)


def test_projection_reports_all_missing_columns(spark):
    with pytest.raises(SchemaError, match="a, b"):
        project_columns(spark.range(1), ["a", "ID", "b"])


def test_normalize_nulls_replaces_null_tokens_and_nan(spark):
    df = make_df(
        spark,
        "text string, number double",
        [("NULL", float("nan")), ("", None), ("Null", 0.0)],
    )
    assert collect_sorted_rows(normalize_nulls(df)) == [
        (None, None),
        (None, None),
        ("Null", 0.0),
    ]


def test_stringify_columns_formats_booleans_timestamps_and_nulls(spark):
    timestamp = datetime(2025, 3, 9, 2, 30, 0, 120000)
    df = make_df(
        spark, "flag boolean, at timestamp_ntz", [(True, timestamp), (None, None)]
    )
    assert collect_sorted_rows(stringify_columns(df)) == [
        ("None", "None"),
        ("True", "2025-03-09 02:30:00.120000"),
    ]
    assert collect_sorted_rows(stringify_columns(df, null_text=None))[0] == (None, None)
