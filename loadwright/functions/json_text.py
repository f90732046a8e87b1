"""Strict JSON parsing.

`from_json` is lenient in two ways that matter for untrusted input. It ignores trailing content after the
first value, and it coerces any value into a string field, making `"12"` and `12` indistinguishable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    lit,
    md5,
    regexp_replace,
    substr,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+)"'
# Prepended to every key and string before parsing; no other JSON value type starts with it.
_STRING_MARKER = "s"


def is_strict_json(text: Column) -> Column:
    """Return whether `text` is exactly one JSON value.

    The text is wrapped in an array with its own digest as a trailing sentinel. The digest is the second
    element only if the parser consumed the whole text as the first, and the text cannot contain its own digest.
    """
    digest = md5(text)
    elements = from_json(
        concat(lit("["), text, lit(',"'), digest, lit('"]')),
        "array<string>",
        STRICT_JSON_OPTIONS,
    )
    return coalesce(get(elements, 1) == digest, lit(False))


def parse_json_objects(document: Column) -> Column:
    """Return a JSON array's top-level objects, or a single object, encoded for `extract_object_members`."""
    marked_json = regexp_replace(document, _STRING_TOKEN, f'"{_STRING_MARKER}$1"')
    json_array = when(document.rlike(r"^\s*\["), marked_json).otherwise(
        concat(lit("["), marked_json, lit("]"))
    )
    return F.filter(
        from_json(json_array, "array<string>", STRICT_JSON_OPTIONS),
        lambda element: element.startswith("{"),
    )


def extract_object_members(json_object: Column, keys: Sequence[str]) -> Column:
    """Extract `keys` by exact match into a struct for `parse_member_text` and `parse_member_integer`."""
    marked_schema = StructType(
        [StructField(_STRING_MARKER + key, StringType()) for key in keys]
    )
    return from_json(json_object, marked_schema).cast(
        StructType([StructField(key, StringType()) for key in keys])
    )


def parse_member_text(member: Column) -> Column:
    """Return the decoded content of a string, or the JSON text of any other value."""
    return when(member.startswith(_STRING_MARKER), substr(member, lit(2))).otherwise(
        member
    )


def parse_member_integer(member: Column) -> Column:
    """Parse a JSON integer or a string of ASCII digits as an int. Return null for other values or on overflow."""
    return when(
        member.rlike(rf"^[-{_STRING_MARKER}]?[0-9]+\z"),
        parse_member_text(member).try_cast("int"),
    )
