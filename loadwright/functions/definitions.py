"""Extract column definitions from SQL and YAML files using regular expressions.

Supports a typed `CREATE TABLE` with subsequent `ALTER TABLE` statements, the select list of a query, view or
`CREATE TABLE AS`, and a model's `columns` list. Unsupported syntax yields a column with a null name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    concat,
    flatten,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    when,
)

MAX_NESTING = 12


def _build_nested_pattern(opening: str, closing: str) -> str:
    pattern = "(?!)"
    for _ in range(MAX_NESTING):
        pattern = rf'[{opening}](?:[^{opening}{closing}"`]++|{QUOTED_IDENTIFIER}|{pattern})*+[{closing}]'
    return pattern


QUOTED_IDENTIFIER = r'"[^"]*+"|`[^`]*+`'
IDENTIFIER = rf"(?:{QUOTED_IDENTIFIER}|\[[^\]]*+\]|[\p{{L}}_][\p{{L}}\w]*+)"
BRACKETED = _build_nested_pattern("(", ")")
GENERIC_TYPE = rf"(?:array|map|struct)\s*+{_build_nested_pattern('<', '>')}"
TYPE = rf"(?:{GENERIC_TYPE}|\w++(?:\s+(?:precision|varying))?(?:\s*{BRACKETED})?(?:\s+with(?:out)? time zone)?)"
# Quoted and bracketed spans match as a single token. Top-level commas and semicolons do not match.
SQL_TOKEN = rf"(?:{QUOTED_IDENTIFIER}|{BRACKETED}|{GENERIC_TYPE}|\w++|[^,;()])"

SQL_COMMENTS_AND_LITERALS = rf"(?s)({QUOTED_IDENTIFIER})|--[^\n]*|/\*.*?\*/|'[^']*+'"
TABLE_BODY = rf"\bcreate\s[\w\s]*?table\s+(?:if not exists\s+)?(?:{IDENTIFIER}\.?)++\s*\(((?:{SQL_TOKEN}|,)*+)\)"
TABLE_CONSTRAINT = (
    r"^\s*(?:constraint\s|(?:primary|foreign)\s+key\b|(?:unique|check)\s*\(|$)"
)
TYPED_COLUMN = rf"^\s*({IDENTIFIER})\s+({TYPE})"
ALTER_COLUMN = rf"^(?:{IDENTIFIER}\.?)++\s+(add|drop|alter)\s+column\s+({IDENTIFIER})\s*(?:(?:set data )?type\s+)?({TYPE})?"
# Require the whole list to match; otherwise columns after unbalanced or too deeply nested brackets are silently lost.
SELECT_LIST = (
    rf"^\s*(?=create\b|with\b|select\b)(?:(?!select\b){SQL_TOKEN}|,)*+select\s*+(?:distinct\b)?"
    rf"((?:(?!(?:from|union)\b){SQL_TOKEN}|,)*+)(?=(?:from|union)\b|;|\z)"
)
OUTPUT_NAME = (
    rf"""(?:^\s*(?:{IDENTIFIER}\.)*|[\w)"`\]]\s+)(?!end\s*$)({IDENTIFIER})\s*$"""
)
CAST_TYPE = rf"^\s*(?:try_)?cast\s*\((?:(?!as\b){SQL_TOKEN})*+as\s+({TYPE})\s*\)\s*(?:as\s+)?{IDENTIFIER}\s*$"

YAML_COMMENTS = r"""(?m)("[^"\n]*+"|'[^'\n]*+')|(?:^| )#[^\n]*|\r"""
YAML_COLUMNS = r"(?m)^( *)columns: *((?:\n(?:\1[ -][^\n]*+| *+$))*+)"
YAML_NAME = r"""(?m)(?:^ *name:|\A(?=[^:\n]*$)) *["']?([^\n]*?)["']? *$"""
YAML_TYPE = r"""(?m)^ *data_type: *["']?([^\n]*?)["']? *$"""


def parse_declared_columns(path: Column, text: Column) -> Column:
    """Return `name`, `type` and `is_present` for each column definition in file order; later ones take precedence.

    Names and types are lowercased. Types have no whitespace and are null if undeclared. A blank file has no columns.
    """
    sql = regexp_replace(lower(text), SQL_COMMENTS_AND_LITERALS, "$1")
    yaml = regexp_replace(lower(text), YAML_COMMENTS, "$1")
    return (
        when(text.isNull() | ~text.rlike(r"\S"), array())
        .when(path.endswith(".sql"), flatten(transform(array(sql), _parse_sql_columns)))
        .when(
            path.rlike(r"\.ya?ml\z") & yaml.rlike(YAML_COLUMNS),
            _parse_yaml_columns(yaml),
        )
        .otherwise(array(_build_column_struct(lit(""), lit(""))))
    )


def _parse_sql_columns(code: Column) -> Column:
    table_body = regexp_extract(code, TABLE_BODY, 1)
    table_columns = transform(
        F.filter(_items(table_body), lambda item: ~item.rlike(TABLE_CONSTRAINT)),
        lambda item: _build_column_struct(
            regexp_extract(item, TYPED_COLUMN, 1), regexp_extract(item, TYPED_COLUMN, 2)
        ),
    )
    select_columns = transform(
        _items(concat(regexp_extract(code, SELECT_LIST, 1), lit(" "))),
        lambda item: _build_column_struct(
            regexp_extract(item, OUTPUT_NAME, 1), regexp_extract(item, CAST_TYPE, 1)
        ),
    )
    alter_statements = regexp_extract_all(code, lit(r"\balter\s+table\s+([^;]*)"), 1)
    return concat(
        when(table_body != "", table_columns).otherwise(select_columns),
        transform(alter_statements, _parse_altered_column),
    )


def _parse_altered_column(statement: Column) -> Column:
    action, name, data_type = (
        regexp_extract(statement, ALTER_COLUMN, group) for group in (1, 2, 3)
    )
    is_supported = (size(_items(statement)) == 1) & (
        (action != "alter") | statement.rlike(r"\stype\s")
    )
    return _build_column_struct(
        when(is_supported, name), when(action != "drop", data_type), action != "drop"
    )


def _parse_yaml_columns(yaml: Column) -> Column:
    block = regexp_extract(yaml, YAML_COLUMNS, 2)
    entries = split(
        block, concat(lit("\n"), regexp_extract(block, r"\n( *)-", 1), lit("-"))
    )
    return transform(
        F.slice(entries, 2, size(entries)),
        lambda entry: _build_column_struct(
            regexp_extract(entry, YAML_NAME, 1), regexp_extract(entry, YAML_TYPE, 1)
        ),
    )


def _items(sql_list: Column) -> Column:
    return regexp_extract_all(sql_list, lit(f"{SQL_TOKEN}++"), 0)


def _build_column_struct(
    name: Column, data_type: Column, is_present: Column | bool = True
) -> Column:
    return struct(
        when(name != "", btrim(name, lit('"`[]'))).alias("name"),
        when(data_type != "", regexp_replace(data_type, r"\s", "")).alias("type"),
        lit(is_present).alias("is_present"),
    )
