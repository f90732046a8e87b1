"""Quoting helpers for building Spark SQL expression strings.

Expressions that repeat for every column of a wide table are built as SQL strings, which costs one JVM
call per expression instead of one per operator.
"""


def identifier(name: str) -> str:
    """Quote `name` as a column identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Quote and escape `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
