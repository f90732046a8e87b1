"""Row key helpers for a corpus with at least an integer `doc_id` column and a `text` column.

Ids may be null or duplicated, so operator results identify rows by a composite key of the id and a hash of the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_count, struct, xxhash64

from loadwright.llm.text.words import WHITESPACE
from loadwright.operators.partitioning import repartition_small_scan

ROW_KEY = ("doc_id", "text_hash")


def prepare_keyed_texts(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `text_hash` and `text`, repartitioned as needed for expensive per-row processing."""
    texts = repartition_small_scan(docs.select(col("doc_id").cast("long"), "text"))
    return texts.select("doc_id", xxhash64("text").alias("text_hash"), "text")


def join_by_row_key(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join on `ROW_KEY`, nesting each row of `docs` in a `doc` struct to avoid column name collisions."""
    join_condition = col("doc.doc_id").eqNullSafe(col("doc_id")) & (
        xxhash64("doc.text") == col("text_hash")
    )
    return docs.select(struct("*").alias("doc")).join(results, join_condition, how)


def drop_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `ROW_KEY` is not in `rejected`, preserving all columns."""
    return join_by_row_key(docs, rejected.select(*ROW_KEY), "left_anti").select("doc.*")


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(f"[^{WHITESPACE}]+")), lit(0)).cast("long")
