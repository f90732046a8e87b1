"""Tests comparing CSV and JSON handling with the Python standard library on generated text."""

import csv
import gzip
import io
import json
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import array_size, col, explode, isnull, length, transform

from loadwright.errors import MissingInputError
from loadwright.functions.csv_text import csv_fields, parse_csv_records
from loadwright.functions.json_text import (
    is_strict_json,
    parse_json_objects,
    parse_member_integer,
    parse_member_text,
    extract_object_members,
)
from loadwright.sources.csv_files import (
    MALFORMED_RECORD_COLUMN,
    read_with_inferred_schema,
    read_staged,
)
from tests.support import make_df, sort_rows, collect_sorted_rows

hypothesis_settings = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
tricky_text = st.text(alphabet="a é,\"\\\r\n\t#'\x00😀", max_size=6)


@hypothesis_settings
@given(
    width=st.integers(1, 3),
    cells=st.lists(st.none() | tricky_text, min_size=240, max_size=240),
)
def test_text_round_trips_through_staged_csv(spark, warehouse, width, cells):
    columns = ["a", "b", "c"][:width]
    rows = [tuple(cells[n : n + width]) for n in range(0, len(cells), width)]
    export = warehouse.stage("texts").export(
        make_df(spark, ", ".join(f"{name} string" for name in columns), rows)
    )
    assert export.rows == len(rows)
    assert collect_sorted_rows(
        read_staged(export.folder, columns, strict=True)
    ) == sort_rows([c or None for c in row] for row in rows)


@hypothesis_settings
@given(
    records=st.lists(
        st.lists(tricky_text, min_size=1, max_size=4), min_size=60, max_size=60
    ),
    ending=st.sampled_from(["\n", "\r\n"]),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_parser_round_trips_csv_writer_output(spark, records, ending, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=ending, quoting=quoting).writerows(records)
    text_df = make_df(
        spark,
        "text string",
        [(buffer.getvalue(),), (buffer.getvalue().removesuffix(ending),)],
    )
    parsed_df = text_df.select(transform(parse_csv_records(col("text")), csv_fields))
    assert [row[0] for row in parsed_df.collect()] == [records] * 2


def test_long_fields_and_records_do_not_overflow_the_stack(spark):
    text_df = make_df(
        spark, "text string", [('"' + 'a""\n' * 200_000 + '"' + ",b\r" * 200_000,)]
    )
    fields = csv_fields(parse_csv_records(col("text"))[0])
    assert collect_sorted_rows(
        text_df.select(length(fields[0]), array_size(fields))
    ) == [(600_000, 200_001)]


def _python_accepts(text: str) -> bool:
    try:
        json.loads(text, parse_constant=int)
    except ValueError:
        return False
    return True


@hypothesis_settings
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                [*"[]{},: \n\"'\\", '"a"', '{"a":1}', "[1]", "1", "01", "null", "NaN"]
            ),
            max_size=4,
        ),
        min_size=300,
        max_size=300,
    )
)
def test_is_strict_json_matches_python_parser(spark, token_lists):
    texts = {"".join(tokens) for tokens in token_lists}
    result_df = make_df(spark, "text string", [(text,) for text in texts]).select(
        "text", is_strict_json(col("text"))
    )
    assert dict(result_df.collect()) == {text: _python_accepts(text) for text in texts}


def test_json_member_parsing_distinguishes_strings_from_numbers(spark):
    document = '[{"n": -5}, {"n": "-5"}, {"n": "\\u0037"}, {"n": 7.0}, {"n": 1, "n": 2}, {"N": 1}, "{\\"n\\": 1}"]'
    objects_df = make_df(spark, "text string", [(document,)]).select(
        explode(parse_json_objects(col("text"))).alias("object")
    )
    member = extract_object_members(col("object"), ["n"])["n"]
    actual = [
        tuple(row)
        for row in objects_df.select(
            parse_member_text(member), parse_member_integer(member)
        ).collect()
    ]
    assert actual == [
        ("-5", -5),
        ("-5", None),
        ("7", 7),
        ("7.0", None),
        ("2", 2),
        (None, None),
    ]


def test_empty_export_writes_header_or_raises_when_disallowed(spark, warehouse):
    stage = warehouse.stage("empty")
    empty_df = make_df(spark, "a int, b string", [])
    with pytest.raises(MissingInputError):
        stage.export(empty_df, allow_empty=False)
    assert stage.folder.glob("*") == []
    (csv_file,) = stage.export(empty_df).folder.glob("*.csv.gz")
    assert gzip.decompress(Path(urlsplit(csv_file.path).path).read_bytes()) == b"a,b\n"


def test_new_export_supersedes_previous_export(spark, warehouse):
    stage = warehouse.stage("numbers")
    stage.export(spark.range(5))
    assert stage.export(spark.range(7, 9)).non_null_counts == {"id": 2}
    inferred_df = read_with_inferred_schema(spark, stage.current().path)
    assert (inferred_df.dtypes, collect_sorted_rows(inferred_df)) == (
        [("id", "int")],
        [(7,), (8,)],
    )


def test_read_staged_requires_input_and_validates_column_count(warehouse):
    folder = warehouse.root / "by_hand"
    with pytest.raises(MissingInputError):
        read_staged(folder, ["a", "b"], strict=True)
    (folder / "part.csv").write_text("a,b\n1,2\n3\n4,5,6\n")
    permissive_df = read_staged(folder, ["a", "b"], strict=False)
    assert collect_sorted_rows(
        permissive_df.where(isnull(MALFORMED_RECORD_COLUMN)), "a"
    ) == [("1",)]
    with pytest.raises(Py4JJavaError, match="FAILFAST"):
        read_staged(folder, ["a", "b"], strict=True).select("a").collect()
