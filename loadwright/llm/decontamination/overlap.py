"""Detect verbatim overlap between a corpus and a benchmark.

Each task splits its documents into shards, builds a suffix array per shard, and binary-searches it for every suffix
of every benchmark item. The corpus is never shuffled, and each suffix array is held in memory only during its
search. The benchmark is broadcast in blocks of bounded size, with one pass over the corpus per block.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_max,
    array_sort,
    coalesce,
    col,
    count,
    expr,
    greatest,
    inline,
    lit,
    min_by,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from loadwright.llm.decontamination.suffix_array import SuffixArray
from loadwright.llm.documents import ROW_KEY, prepare_keyed_texts, drop_rejected
from loadwright.llm.text.batches import rebatch_by_size
from loadwright.llm.text.words import ASCII_NON_ALPHANUMERIC, Tokenizer
from loadwright.scratch import settle, snapshot

MATCH_TYPE = "struct<doc_word: long, length: long, item_id: string, item_word: long, start_byte: long, end_byte: long>"
MATCH_SCHEMA = f"doc_id long, text_hash long, n_words long, matches array<{MATCH_TYPE}>"

# A batch of benchmark items: item ids, word hashes, and the offsets of the item boundaries.
BenchmarkItems = tuple[pa.Array, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Decontaminator:
    """Detects overlap between `docs` (`doc_id`, `text`) and a `benchmark` (`item_id`, `text`).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A match is at least
    `window` consecutive words of an item, or the entire item if it is shorter. A document is contaminated if matches
    cover at least `max_percent` of its words.

    Null texts have no words and never match. Each row of `docs` is evaluated on its own text, including duplicates
    and rows with a null id. Item ids are cast to strings, with null treated as empty, and items that share an id
    count as one item. Other columns are ignored.
    """

    window: int = 13
    max_percent: int = 5
    tokenizer: Tokenizer = Tokenizer(ASCII_NON_ALPHANUMERIC, lower=True)
    shard_bytes: int = 4 * 1024 * 1024
    block_bytes: int = 32 * 1024 * 1024

    def matches(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return each document's `ROW_KEY`, `n_words` and all maximal `matches`, sorted by position.

        Each match contains its `length` in words, its zero-based word offsets in the document and in the item,
        and its UTF-8 byte range in the document.
        """
        return settle(
            docs.sparkSession,
            lambda: self._all_matches(prepare_keyed_texts(docs), benchmark),
        ).rows

    def contamination(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return `matches` plus `n_hit` (matched word count), sorted `item_ids`, `longest_match` and `contaminated`."""
        metrics = self.matches(docs, benchmark).withColumns(
            {
                "n_hit": _count_covered_words(col("matches")),
                "item_ids": array_sort(array_distinct("matches.item_id")),
                "longest_match": coalesce(array_max("matches.length"), lit(0)),
            }
        )
        n_hit = col("n_hit")
        return metrics.withColumn(
            "contaminated",
            (n_hit > 0) & (100 * n_hit >= self.max_percent * col("n_words")),
        )

    def leaked_items(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return each matched item's `n_matches` and the length and position of its longest match (earliest on ties)."""
        matches = self.matches(docs, benchmark).select("doc_id", inline("matches"))
        position_cols = "doc_id", "doc_word", "item_word", "start_byte", "end_byte"
        longest_match = min_by(
            struct("length", *position_cols), struct(-col("length"), *position_cols)
        )
        item_stats = matches.groupBy("item_id").agg(
            count("*").alias("n_matches"), longest_match.alias("longest")
        )
        return item_stats.select("item_id", "n_matches", "longest.*")

    def decontaminate(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the uncontaminated rows of `docs`, unchanged."""

        def find_contaminated_keys() -> DataFrame:
            return (
                self.contamination(docs, benchmark)
                .where("contaminated")
                .select(*ROW_KEY)
                .distinct()
            )

        return drop_rejected(
            docs, settle(docs.sparkSession, find_contaminated_keys).rows
        )

    def _all_matches(self, texts: DataFrame, benchmark: DataFrame) -> DataFrame:
        merged, *remaining_results = (
            self._search(texts, block) for block in self._blocks(benchmark)
        )
        for block_result in remaining_results:
            block_matches = block_result.where(size("matches") > 0).dropDuplicates(
                list(ROW_KEY)
            )
            block_matches = block_matches.select(
                struct(*ROW_KEY).alias("row"), col("matches").alias("more")
            )
            joined = merged.join(block_matches, struct(*ROW_KEY) == col("row"), "left")
            merged = joined.select(
                *ROW_KEY,
                "n_words",
                expr("concat(matches, coalesce(more, array())) AS matches"),
            )
        return merged.withColumn("matches", sort_array("matches"))

    def _blocks(self, benchmark: DataFrame) -> Iterator[list[BenchmarkItems]]:
        """Lazily collect the benchmark in blocks of about `block_bytes`. An empty benchmark yields one block."""
        items = benchmark.selectExpr(
            "coalesce(cast(item_id AS string), '') AS item_id", "text"
        ).distinct()
        n_blocks = math.ceil(
            (items.agg(F.sum(octet_length("text"))).first()[0] or 1) / self.block_bytes
        )
        for block_idx in range(n_blocks):
            block = items.where(
                pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_idx
            ).toArrow()
            yield [self._items(batch) for batch in rebatch_by_size(block.to_batches())]

    def _items(self, batch: pa.RecordBatch) -> BenchmarkItems:
        words = self.tokenizer.split(batch["text"])
        return batch["item_id"], words.hashes, words.bounds

    def _search(self, texts: DataFrame, block: list[BenchmarkItems]) -> DataFrame:
        broadcast_block = texts.sparkSession.sparkContext.broadcast(block)
        tokenizer = self.tokenizer
        window = self.window
        shard_bytes = self.shard_bytes

        def search_shards(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in rebatch_by_size(batches, shard_bytes):
                yield _search_shard(shard, broadcast_block.value, tokenizer, window)

        matches = snapshot(texts.mapInArrow(search_shards, MATCH_SCHEMA)).rows
        broadcast_block.destroy()
        return matches


def _search_shard(
    shard: pa.RecordBatch,
    block: list[BenchmarkItems],
    tokenizer: Tokenizer,
    window: int,
) -> pa.RecordBatch:
    words = tokenizer.split(shard["text"])
    suffix_array = SuffixArray.build(words.hashes, words.bounds)
    match_batches = [np.zeros((5, 0), np.int64)]
    item_ids = [pa.array([], pa.string())]
    for ids, hashes, bounds in block:
        for matches in suffix_array.maximal_matches(hashes, bounds, window):
            match_batches.append(matches)
            item_ids.append(ids.take(matches[0]).cast(pa.string()))

    _, item_word, doc_idx, doc_word, length = np.concatenate(match_batches, axis=1)
    first_word = words.bounds[doc_idx] + doc_word
    fields = {
        "doc_word": doc_word,
        "length": length,
        "item_id": pa.concat_arrays(item_ids),
        "item_word": item_word,
        "start_byte": words.starts[first_word] - words.byte_bounds[doc_idx],
        "end_byte": words.ends[first_word + length - 1] - words.byte_bounds[doc_idx],
    }
    sort_order = np.argsort(doc_idx)
    bounds = np.searchsorted(doc_idx[sort_order], np.arange(len(shard) + 1)).astype(
        np.int32
    )
    matches = pa.ListArray.from_arrays(
        bounds, pa.record_batch(fields).to_struct_array().take(sort_order)
    )
    return pa.record_batch(
        {name: shard[name] for name in ROW_KEY}
        | {"n_words": words.counts, "matches": matches}
    )


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. `matches` must be sorted by start position."""

    def merge_interval(acc: Column, match: Column) -> Column:
        end = greatest(acc["end"], match["doc_word"] + match["length"])
        covered = acc["covered"] + end - greatest(acc["end"], match["doc_word"])
        return struct(covered.alias("covered"), end.alias("end"))

    return aggregate(matches, expr("struct(0L AS covered, 0L AS end)"), merge_interval)[
        "covered"
    ]
