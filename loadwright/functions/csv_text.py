"""Parse CSV stored in a string column, where Spark's file reader cannot be used.

A double quote opens a quoted field only at the start of a field; inside one, commas, line breaks and
doubled quotes are data. A backslash is not an escape character. The patterns use possessive quantifiers,
so they neither backtrack nor grow the stack on long fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

_QUOTED_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+[^,]*+"
_RECORD_PATTERN = rf'((?:{_QUOTED_PATTERN})?+(?:[^"\r\n]++|(?<=,){_QUOTED_PATTERN}|"|\r(?!\n))*+)(?:\r?\n|\z)'


def parse_csv_records(text: Column) -> Column:
    """Split CSV into records ending in LF, CRLF or end of input. Include the header and skip empty lines."""
    return array_remove(regexp_extract_all(text, lit(_RECORD_PATTERN), 1), "")


def csv_fields(record: Column) -> Column:
    """Split a CSV record into unquoted field values."""
    fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(record.contains('"'), transform(fields, _unquote_field)).otherwise(
        split(record, ",")
    )


def _unquote_field(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    content = substring(field, 2, length(field) - 2)
    return when(is_quoted, replace(content, lit('""'), lit('"'))).otherwise(field)
