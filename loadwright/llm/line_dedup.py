"""Remove boilerplate lines shared by many documents, using only built-in Spark functions.

Lines are reduced to 128-bit hashes, range-partitioned by hash, and sorted within each partition by hash, document
and position. A single pass then finds the first document for each hash, which keeps its lines. The results are
encoded as one small bitmap per affected document, so finding duplicates never shuffles line text. Applying the
bitmaps shuffles the affected documents once; nearly all other documents bypass the shuffle.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    count_distinct,
    dense_rank,
    desc,
    expr,
    first,
    flatten,
    getbit,
    length,
    lit,
    map_from_entries,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    try_element_at,
    when,
    xxhash64,
)

from loadwright.llm.documents import ROW_KEY, join_by_row_key, prepare_keyed_texts
from loadwright.operators.key_sieve import KeyBloomFilter
from loadwright.operators.skew import get_skew_threshold, build_hot_group_predicate
from loadwright.scratch import Snapshot, settle, snapshot
from loadwright.session import get_shuffle_partitions

HASH_COLUMNS = ("hash_high", "hash_low")
WORD_BITS = 64
KEEP_ALL_MASK = -1


@dataclass(frozen=True)
class LineDeduplicator:
    """Drops lines whose key has at least `min_chars` characters and appears in at least `min_documents` documents.

    Texts are split on line feeds. A line's key is the line trimmed of ASCII whitespace, with A-Z lowercased.
    Documents are ordered by descending id, and the first one containing a key keeps every line with that key.

    A null or empty text is treated as one empty line and left unchanged. Rows with the same id count as one
    document, as do all rows with a null id, which sort last. Every row is returned, even if all its lines are dropped.
    """

    min_chars: int = 40
    min_documents: int = 5

    def keep_bitmaps(self, docs: DataFrame) -> DataFrame:
        """Return `ROW_KEY` and a `keep` bitmap for each document with at least one dropped line.

        `keep` maps the index w of a 64-bit word to its bits; bit b is set if line 64 * w + b is kept. The bitmap is
        sparse: words whose lines are all kept are omitted.
        """

        def build_bitmaps() -> DataFrame:
            dropped_lines = self._dropped(snapshot(self._hashed_lines(docs)))
            word_index = expr(f"cast(line_no DIV {WORD_BITS} AS int) AS word")
            word_masks = dropped_lines.groupBy(*ROW_KEY, word_index).agg(
                expr(f"~bit_or(1L << line_no % {WORD_BITS}) AS bits")
            )
            entries = sort_array(collect_list(struct("word", "bits")))
            return word_masks.groupBy(*ROW_KEY).agg(
                map_from_entries(entries).alias("keep")
            )

        return settle(docs.sparkSession, build_bitmaps).rows

    def kept_lines(self, docs: DataFrame) -> DataFrame:
        """Return each row as a `doc` struct, with its original line count `n_lines` and an array of `kept` lines."""
        split_docs = _with_bitmaps(docs, self.keep_bitmaps(docs)).withColumn(
            "lines", _split_lines("doc.text")
        )
        lines, bitmap = col("lines"), col("keep")

        def apply_word_mask(word_index: Column) -> Column:
            mask = coalesce(
                try_element_at(bitmap, word_index), lit(KEEP_ALL_MASK).cast("long")
            )
            return F.filter(
                F.slice(lines, word_index * WORD_BITS + 1, WORD_BITS),
                lambda _, bit: getbit(mask, bit) == 1,
            )

        word_indices = expr(
            f"sequence(0, cast((size(lines) - 1) DIV {WORD_BITS} AS int))"
        )
        retained_lines = when(bitmap.isNull(), lines).otherwise(
            flatten(transform(word_indices, apply_word_mask))
        )
        return split_docs.select(
            "doc",
            size(lines).cast("long").alias("n_lines"),
            retained_lines.alias("kept"),
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return `docs` with boilerplate lines removed from `text`. All other columns are unchanged."""
        text = when(col("doc.text").isNotNull(), array_join("kept", "\n"))
        return (
            self.kept_lines(docs)
            .select(col("doc").withField("text", text).alias("doc"))
            .select("doc.*")
        )

    def _hashed_lines(self, docs: DataFrame) -> DataFrame:
        lines = prepare_keyed_texts(docs).select(
            *ROW_KEY, posexplode(_split_lines("text")).alias("line_no", "line")
        )
        trimmed_lines = lines.withColumn("line", btrim("line", lit(string.whitespace)))
        keyed_lines = trimmed_lines.where(length("line") >= self.min_chars).withColumn(
            "key", translate("line", string.ascii_uppercase, string.ascii_lowercase)
        )
        hash_halves = (
            xxhash64(lit(seed), "key").alias(name)
            for seed, name in enumerate(HASH_COLUMNS)
        )
        return keyed_lines.select(*hash_halves, *ROW_KEY, "line_no")

    def _dropped(self, lines: Snapshot) -> DataFrame:
        spark = lines.rows.sparkSession
        is_hot = build_hot_group_predicate(
            lines.rows, HASH_COLUMNS, get_skew_threshold(spark, lines.count)
        )
        if is_hot is None:
            line_stats = _line_stats_by_window(lines.rows)
        else:
            line_stats = _line_stats_by_window(lines.rows.where(~is_hot)).unionByName(
                _line_stats_by_aggregate(lines.rows.where(is_hot))
            )
        is_boilerplate = col("documents") >= self.min_documents
        return line_stats.where(
            is_boilerplate & ~col("doc_id").eqNullSafe(col("first_doc"))
        )


def _split_lines(text_column: str) -> Column:
    return split(coalesce(text_column, lit("")), "\n")


def _with_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return each row as a `doc` struct with its `keep` bitmap, which is null for unaffected documents."""
    doc_id_hash = xxhash64(col("doc_id").cast("long"))
    bloom_filter = KeyBloomFilter.of(bitmaps, doc_id_hash, bitmaps.count())
    # Use a shuffle hash join: a sort-merge join would sort the texts, and broadcast bitmaps are far larger than
    # Spark estimates from their file size.
    joined = join_by_row_key(
        bloom_filter.candidates(docs, doc_id_hash), bitmaps.hint("shuffle_hash"), "left"
    )
    return joined.select("doc", "keep").union(
        bloom_filter.others(docs, doc_id_hash).select(struct("*"), lit(None))
    )


def _line_stats_by_window(lines: DataFrame) -> DataFrame:
    """Add `first_doc` and the distinct `documents` count for each line's hash. The windows share a single sort."""
    sort_order = desc("doc_id"), asc("line_no")
    sorted_lines = lines.repartitionByRange(
        get_shuffle_partitions(lines.sparkSession), *HASH_COLUMNS
    ).sortWithinPartitions(*HASH_COLUMNS, *sort_order)
    hash_window = Window.partitionBy(*HASH_COLUMNS).orderBy(sort_order[0])
    ranked = sorted_lines.withColumns(
        {
            "first_doc": first("doc_id").over(hash_window),
            "documents": dense_rank().over(hash_window),
        }
    )
    return ranked.withColumn(
        "documents", F.max("documents").over(Window.partitionBy(*HASH_COLUMNS))
    )


def _line_stats_by_aggregate(hot_lines: DataFrame) -> DataFrame:
    """Add `first_doc` and `documents` for hot hashes, which are too frequent for one range partition.

    There are at most four hot hashes per shuffle partition, so their statistics are small enough to broadcast.
    """
    hash_stats = hot_lines.groupBy(*HASH_COLUMNS).agg(
        F.max("doc_id").alias("first_doc"),
        count_distinct(struct("doc_id")).alias("documents"),
    )
    return hot_lines.join(broadcast(hash_stats), list(HASH_COLUMNS))
