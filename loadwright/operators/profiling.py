"""Exact data profiling metrics: completeness, duplicates and referential integrity."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit, when
from pyspark.sql.types import StringType, StructField

from loadwright.functions.amounts import total
from loadwright.functions.conversions import NULL_TOKENS
from loadwright.functions.sql_text import identifier, literal


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def per_table(
    tables: Mapping[str, DataFrame],
    transform: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Apply the optional `transform` to each table and union the results with a `table_name` column."""
    return union_all(
        transform(df).select(lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )


def profile_columns(
    rows: DataFrame, build_metrics: Callable[[int, StructField], Mapping[str, str]]
) -> DataFrame:
    """Compute one row per `column_name` in a single pass. `build_metrics` returns a column's SQL aggregates."""
    structs = []
    for position, field in enumerate(rows.schema, start=1):
        exprs = {"column_name": literal(field.name), **build_metrics(position, field)}
        structs.append(
            f"struct({', '.join(f'{sql} AS {name}' for name, sql in exprs.items())})"
        )
    return rows.selectExpr(f"array({', '.join(structs)}) AS measured").selectExpr(
        "inline(measured)"
    )


def profile_table(rows: DataFrame) -> DataFrame:
    """Return each column's position, type, non-null count and count of null placeholder strings such as `NULL`."""
    null_tokens = ", ".join(map(literal, NULL_TOKENS))

    def build_metrics(position: int, field: StructField) -> dict[str, str]:
        name = identifier(field.name)
        return {
            "column_no": str(position),
            "data_type": literal(field.dataType.simpleString().removesuffix("_ntz")),
            "row_count": "count(*)",
            "non_null_count": f"count({name})",
            "token_count": (
                f"count_if({name} IN ({null_tokens}))"
                if isinstance(field.dataType, StringType)
                else "0L"
            ),
        }

    return profile_columns(rows, build_metrics)


def completeness(rows: DataFrame) -> DataFrame:
    """Return the percentage of non-null cells as `metric`, which is null for an empty table."""
    non_null_count_sql = " + ".join(
        f"count({identifier(name)})" for name in rows.columns
    )
    return rows.selectExpr(
        f"try_divide(100D * ({non_null_count_sql}), {len(rows.columns)} * count(*)) AS metric"
    )


def count_key_duplicates(rows: DataFrame, key: str) -> DataFrame:
    """Count primary key violations for `key`: null keys, exact duplicates and keys with conflicting rows."""
    key_counts_df = (
        rows.groupBy(*map(identifier, rows.columns))
        .agg(count("*").alias("_copies"))
        .groupBy(col(identifier(key)).alias("key"))
        .agg(F.sum("_copies").alias("rows"), count("*").alias("variants"))
    )
    has_key = col("key").isNotNull()
    row_count = col("rows")
    distinct_count = col("variants")
    return key_counts_df.agg(
        total(row_count, "bigint").alias("row_count"),
        total(when(~has_key, row_count), "bigint").alias("null_key_rows"),
        count("key").alias("distinct_keys"),
        total(row_count - distinct_count, "bigint").alias("repeated_rows"),
        count_if(has_key & (distinct_count > 1)).alias("conflicting_keys"),
        coalesce(F.max(when(has_key, row_count)), lit(0)).alias("max_rows_per_key"),
    )


def count_orphans(
    tables: Mapping[str, DataFrame], parent: str, children: Sequence[str], key: str
) -> DataFrame:
    """For each `child_table`, count the child rows and parent keys that an inner join to `parent` would drop.

    All tables are counted per key in one aggregation, avoiding join skew and row explosion on hot keys.
    """
    dfs = [tables[name] for name in (*children, parent)]
    keys_df = union_all(
        df.selectExpr(f"{identifier(key)} AS key", f"{i} AS side")
        for i, df in enumerate(dfs)
    )
    key_counts_df = keys_df.groupBy("key").agg(
        expr(f"bool_or(side = {len(children)}) AS in_parent"),
        *(expr(f"count_if(side = {i}) AS rows_{i}") for i in range(len(children))),
    )
    metric_structs = [f"""struct(
            {literal(name)} AS child_table,
            {literal(parent)} AS parent_table,
            coalesce(sum(rows_{i}), 0) AS child_rows,
            coalesce(sum(rows_{i}) FILTER (WHERE key IS NULL), 0) AS null_key_rows,
            coalesce(sum(rows_{i}) FILTER (WHERE key IS NOT NULL AND NOT in_parent), 0) AS orphan_rows,
            count_if(key IS NOT NULL AND in_parent AND rows_{i} = 0) AS childless_parent_keys
        )""" for i, name in enumerate(children)]
    return key_counts_df.selectExpr(
        f"array({', '.join(metric_structs)}) AS findings"
    ).selectExpr("inline(findings)")
