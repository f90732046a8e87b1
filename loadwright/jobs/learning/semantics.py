"""Infer semantic tags for columns from their names and value shapes.

Columns with recognised names are used to build a value profile for each tag in these sources. The profiles then
confirm or weaken those name-based tags, and tag columns whose names are not recognised. Emails and phone numbers have
unambiguous formats, so a column that mostly contains them is tagged accordingly, regardless of its name.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    get,
    isnotnull,
    least,
    lit,
    lower,
    regexp_replace,
    struct,
    when,
)

from loadwright.functions.text import default_if_blank
from loadwright.operators.columns import normalize_nulls, stringify_columns
from loadwright.operators.ordering import top_n_per_group
from loadwright.operators.partitioning import repartition_small_scan
from loadwright.operators.profiling import per_table
from loadwright.operators.skew import lookup_join
from loadwright.scratch import snapshot
from loadwright.sources.tables import create_literal_df, read_tables
from loadwright.warehouse import Warehouse

TAGGED_TABLES = (
    "crm_customers",
    "customer_addresses",
    "raw_retail_sales",
    "customer_rcp",
)

# Column name suffix patterns for each tag. The first match takes precedence.
NAME_PATTERNS = {
    "email": "email|e_mail|email_address",
    "phone": "phone|phone_number|mobile|fax",
    "postal_code": "postal_code|postcode|zip|zip_code",
    "street_address": "street|address",
    "person_name": "first_name|last_name|surname|full_name|sales_rep",
    "place": "city|country|state|state_code|region|area_name",
    "user_account": "by|user",
    "timestamp": "at|timestamp|dtm",
    "date": "date|day",
    "amount": "amount|price|cost|revenue",
    "measure": "(efficiency|ratio|percent|score)(_.*)?",
    "quantity": "quantity|points|count",
    "identifier": "id|key|no",
    "code": "cd|code",
    "category": "status|type|category|method|event",
    "flag": "flag|lock|enabled",
    "free_text": "note|description|comment",
    "name": "name|nm|title",
}
# Patterns for unambiguous formats, matched against masked values.
VALUE_PATTERNS = {
    "email": r"^\s*[^\s@]++@[^\s@]+\.[Aa]{2,}\s*$",
    "phone": r"^(?:\+9{10,15}|(?:\+?9{1,3}[ .-]?)?(?:\(9{3,4}\) ?|9{3,4}[ .-])9{3,4}[ .-]9{4})(?: ?a{1,3}\.? ?9+)?$",
}
MIN_PATTERN_MATCH_RATIO = 0.5
PII_TAGS = (
    "email",
    "phone",
    "postal_code",
    "street_address",
    "person_name",
    "user_account",
)
UNTAGGED = "unknown"
# Minimum similarity to a tag's profile needed to assign the tag from values alone.
MIN_SIMILARITY = 0.75

COLUMN_KEY = ["table_name", "column_name"]
# Applied in order to a value whose letters and digits are masked as A, a and 9.
SHAPE_REPLACEMENTS = {
    r"\b(?=[Aa]*+9)(?=9*+[Aa])[Aa9]++": "x",
    r"A++": "A",
    r"a++": "a",
    r"( [Aa]++)(?: [Aa]++)++": "$1",
    r"9{7,}+": "999999",
}


def mask_value(text: Column) -> Column:
    """Mask all letters and digits in a value. Booleans become `?` to distinguish them from other words."""
    return when(text.isin("True", "False", "true", "false"), "?").otherwise(
        F.mask(text, *map(lit, "Aa9"))
    )


def get_value_shape(mask: Column) -> Column:
    """Reduce a value's mask to a shape: `Ann Lee` is `Aa Aa`, `2024-01-31` is `9999-99-99`, `b2@c.org` is `email`."""
    pattern_tags = [
        when(mask.rlike(value_pattern), tag)
        for tag, value_pattern in VALUE_PATTERNS.items()
    ]
    for pattern, replacement in SHAPE_REPLACEMENTS.items():
        mask = regexp_replace(mask, pattern, replacement)
    return coalesce(*pattern_tags, mask)


def infer_tag_from_name(name: Column) -> Column:
    """Return the tag matching a column name's suffix, or null if none matches."""
    snake_name = lower(regexp_replace(name, r"(?<=[a-z])(?=[A-Z])|\W+", "_"))
    return coalesce(
        *(
            when(snake_name.rlike(f"(^|_)({suffix})$"), tag)
            for tag, suffix in NAME_PATTERNS.items()
        )
    )


def compute_shape_frequencies(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the relative frequency (`share`) of each `shape` among each column's non-null values."""

    def unpivot_values(df: DataFrame) -> DataFrame:
        string_df = stringify_columns(normalize_nulls(df), null_text=None)
        return string_df.unpivot([], None, "column_name", "value").dropna()

    # Masks are cheap to compute and have low cardinality, so run the regexes once per mask instead of once per value.
    masks = (
        per_table(tables, unpivot_values)
        .groupBy(*COLUMN_KEY, mask_value(col("value")).alias("mask"))
        .count()
    )
    shapes = masks.groupBy(
        *COLUMN_KEY, get_value_shape(col("mask")).alias("shape")
    ).agg(F.sum("count").alias("count"))
    counts = snapshot(shapes).rows
    totals = counts.groupBy(COLUMN_KEY).agg(F.sum("count").alias("total"))
    return lookup_join(counts, totals, COLUMN_KEY).selectExpr(
        *COLUMN_KEY, "shape", "count / total AS share"
    )


def infer_semantic_tags(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's `semantic_tag`, supporting `evidence`, similarity score (`likeness`) and PII flag.

    A tag's profile is the maximum frequency of each shape across the other columns whose names match that tag.
    Similarity is the histogram intersection of a column's shape frequencies with the profile. Columns are compared
    with these few profiles, never pairwise. Similarity alone assigns a tag only if exactly one profile matches.
    """
    spark = next(iter(tables.values())).sparkSession
    column_keys = [
        {"table_name": table, "column_name": name}
        for table, df in tables.items()
        for name in df.columns
    ]
    columns = create_literal_df(
        spark, column_keys, "table_name string, column_name string"
    )
    frequencies = snapshot(compute_shape_frequencies(tables)).rows
    pattern_matches = frequencies.where(
        col("shape").isin(*VALUE_PATTERNS) & (col("share") > MIN_PATTERN_MATCH_RATIO)
    )
    name_tag = infer_tag_from_name(col("column_name"))
    columns = snapshot(
        columns.join(
            pattern_matches.toDF(*COLUMN_KEY, "form", "form_share"), COLUMN_KEY, "left"
        ).withColumn("named", when(coalesce("form", name_tag) == name_tag, name_tag))
    ).rows
    column_shapes = frequencies.join(columns, COLUMN_KEY)

    reference_shapes = column_shapes.dropna(subset="named").select(
        "named", "shape", "share", struct(*COLUMN_KEY)
    )
    # Keep the top two per tag and shape, so that one remains after excluding a column's match with itself.
    profiles = top_n_per_group(
        reference_shapes.toDF("tag", "shape", "taught", "teacher"),
        ["tag", "shape"],
        [desc("taught"), "teacher"],
        2,
        "rank",
    )
    similarities = (
        column_shapes.join(profiles, "shape")
        .where(
            (col("teacher") != struct(*COLUMN_KEY))
            & (coalesce("named", "tag") == col("tag"))
        )
        .groupBy(*COLUMN_KEY, "tag", "shape")
        .agg(F.max(least("share", "taught")).alias("overlap"))
        .groupBy(*COLUMN_KEY, "tag")
        .agg(F.round(F.sum("overlap"), 6).alias("likeness"))
    )
    candidates = collect_list(when(col("likeness") >= MIN_SIMILARITY, col("tag")))
    value_tags = similarities.groupBy(COLUMN_KEY).agg(
        when(array_size(candidates) == 1, get(candidates, 0)).alias("resembled"),
        F.max("likeness").alias("likeness"),
    )
    tag = coalesce("form", "named", "resembled", lit(UNTAGGED))
    has_value_match = coalesce("form", "resembled").isNotNull()
    evidence = concat_ws(
        " and ", when(isnotnull("named"), "name"), when(has_value_match, "values")
    )
    return columns.join(value_tags, COLUMN_KEY, "left").select(
        *COLUMN_KEY,
        tag.alias("semantic_tag"),
        default_if_blank(evidence, "none").alias("evidence"),
        coalesce("form_share", "likeness", lit(0.0)).alias("likeness"),
        tag.isin(*PII_TAGS).alias("is_personal"),
    )


def column_semantic_tagging(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    tables: Sequence[str] = TAGGED_TABLES,
) -> DataFrame:
    """Infer each column's semantic tag, such as email, phone or amount, and write the result to `column_tags`."""
    target = Warehouse(spark, warehouse_dir).table("column_tags")
    sources = {
        name: repartition_small_scan(df)
        for name, df in read_tables(spark, source_dir, tables).items()
    }
    target.replace(infer_semantic_tags(sources))
    return target.read()
