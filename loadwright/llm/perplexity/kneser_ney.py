"""Per-language interpolated modified Kneser-Ney models (Chen and Goodman, 1998), estimated with Spark.

The model is byte-level, so it needs no tokenizer and supports scripts without spaces. It also stays far smaller than
its corpus, so it can be trained on every document without simply memorizing them. No n-grams are pruned.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count_if,
    element_at,
    least,
    lit,
    log,
    monotonically_increasing_id,
    octet_length,
    pmod,
    shiftright,
    try_divide,
    when,
    xxhash64,
)

from loadwright.files import Location
from loadwright.llm.perplexity.ngrams import (
    BATCH_BYTES,
    MAX_ORDER,
    ALPHABET_SIZE,
    count_ngrams,
    hash_entry_keys,
    compute_surprisal,
)
from loadwright.llm.text.batches import ROW_OVERHEAD_BYTES, rebatch_by_size
from loadwright.operators.skew import lookup_join
from loadwright.scratch import settle, snapshot

# Discounts for counts of 1, 2 and 3+, used when there are too few n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Each entry takes 12 bytes.
MAX_BROADCAST_ENTRIES = 6_000_000
BLOCK_BYTES = 16 * 1024 * 1024

# Builds an output batch from a batch of texts and their surprisals (-ln p).
ScoreFormatter = Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch]


@dataclass(frozen=True)
class KneserNeyModel:
    """A byte-level n-gram model, stored in `entries` as `size` rows of `key` and `weight`.

    A weight is either the log probability of an observed n-gram or the log backoff weight of a context (natural logs).
    Inputs must have `text` and a bigint `language`. Unseen languages get a uniform distribution over bytes.
    """

    order: int
    entries: DataFrame
    size: int
    max_broadcast_entries: int = MAX_BROADCAST_ENTRIES

    @classmethod
    def fit(cls, texts: DataFrame, order: int = 4) -> KneserNeyModel:
        if not 1 <= order <= MAX_ORDER:
            raise ValueError(f"the order must be from 1 to {MAX_ORDER}")
        entries = settle(
            texts.sparkSession,
            lambda: _build_model_entries(_compute_adjusted_counts(texts, order), order),
        )
        return cls(order, entries.rows, entries.count)

    def save(self, model_dir: Location) -> None:
        """Save the model to a new directory as Parquet files, range-partitioned and sorted by key."""
        with model_dir.publishing() as staging_dir:
            self.entries.orderBy("key").write.parquet(str(staging_dir / "entries"))
            (staging_dir / "model.json").write_text(
                json.dumps({"order": self.order, "size": self.size})
            )

    @classmethod
    def load(cls, model_dir: Location) -> KneserNeyModel:
        entries = model_dir.spark.read.parquet(str(model_dir / "entries"))
        return cls(
            entries=entries, **json.loads((model_dir / "model.json").read_text())
        )

    def score(
        self, texts: DataFrame, describe: ScoreFormatter, schema: str
    ) -> DataFrame:
        """Compute each text's surprisal and use `describe` to build output batches matching `schema`.

        Tasks binary-search sorted key arrays. A model with at most `max_broadcast_entries` entries is broadcast.
        Otherwise, texts are split into blocks and each block is joined to only the entries it may need. Both
        strategies produce the same scores.
        """
        score_batches = partial(_score_batches, order=self.order, describe=describe)
        if self.size <= self.max_broadcast_entries:
            broadcast_model = texts.sparkSession.sparkContext.broadcast(
                _to_sorted_arrays(self.entries.toArrow())
            )
            return texts.mapInArrow(
                lambda batches: score_batches(batches, *broadcast_model.value), schema
            )

        def score_block(block: pa.Table, entries: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                score_batches(block.to_batches(), *_to_sorted_arrays(entries))
            )

        blocks = _assign_blocks(texts).groupBy("block")
        lookup_keys = blocks.applyInArrow(
            _make_key_extractor(self.order), "for_block long, key long"
        )
        return blocks.cogroup(
            lookup_keys.join(self.entries, "key").groupBy("for_block")
        ).applyInArrow(score_block, schema)


def _compute_adjusted_counts(texts: DataFrame, order: int) -> DataFrame:
    """Return raw counts for the highest order and continuation counts (distinct preceding bytes) for lower orders."""
    partial_counts = texts.select("language", "text").mapInArrow(
        lambda batches: count_ngrams(batches, order),
        "language long, gram long, count long",
    )
    levels = [
        snapshot(
            partial_counts.groupBy("language", "gram").agg(
                F.sum("count").alias("count")
            )
        ).rows
    ]
    for length in range(order - 1, 0, -1):
        levels.insert(
            0, levels[0].groupBy("language", _suffix(length).alias("gram")).count()
        )
    tagged_levels = (
        level.withColumn("length", lit(length))
        for length, level in enumerate(levels, 1)
    )
    return snapshot(reduce(DataFrame.union, tagged_levels)).rows


def _estimate_discounts(counts: DataFrame) -> DataFrame:
    """Estimate the discounts for counts of 1, 2 and 3+, per language and n-gram length."""
    count_of_counts = {count: count_if(col("count") == count) for count in (1, 2, 3, 4)}
    y = try_divide(count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2])

    def estimate_discount(count: int) -> Column:
        estimate = count - (count + 1) * y * try_divide(
            count_of_counts[count + 1], count_of_counts[count]
        )
        return when((estimate > 0) & (estimate < count), estimate).otherwise(
            FALLBACK_DISCOUNTS[count - 1]
        )

    return counts.groupBy("language", "length").agg(
        array(*map(estimate_discount, (1, 2, 3))).alias("discounts")
    )


def _build_model_entries(counts: DataFrame, order: int) -> DataFrame:
    discount = element_at("discounts", least("count", lit(3)).cast("int"))
    # Window partitions stay small: a context has at most one row per byte value.
    context_window = Window.partitionBy("language", "length", shiftright("gram", 8))
    context_total = F.sum("count").over(context_window)
    interpolation_terms = snapshot(
        lookup_join(
            counts, snapshot(_estimate_discounts(counts)).rows, ["language", "length"]
        ).select(
            "language",
            "length",
            "gram",
            ((col("count") - discount) / context_total).alias("own"),
            (F.sum(discount).over(context_window) / context_total).alias("backoff"),
            (col("gram") == F.min("gram").over(context_window)).alias("is_first"),
        )
    ).rows

    levels: list[DataFrame] = []
    for length in range(1, order + 1):
        level = interpolation_terms.where(col("length") == length).withColumn(
            "suffix", _suffix(length - 1)
        )
        if levels:
            lower_order = levels[-1].selectExpr(
                "language", "gram AS suffix", "value AS shorter"
            )
            level = level.join(lower_order, ["language", "suffix"])
        else:
            level = level.withColumn("shorter", lit(1 / ALPHABET_SIZE))
        levels.append(
            level.selectExpr(
                "language", "length", "gram", "own + backoff * shorter AS value"
            )
        )
    backoff_weights = interpolation_terms.where("is_first").selectExpr(
        "language", "-length", "gram >> 8", "backoff"
    )

    @arrow_udf("long")
    def entry_key(languages: pa.Array, lengths: pa.Array, ngrams: pa.Array) -> pa.Array:
        return pa.array(
            hash_entry_keys(languages.to_numpy(), lengths.to_numpy(), ngrams.to_numpy())
        )

    key = entry_key("language", "length", "gram")
    weight = log("value").cast("float")
    return reduce(DataFrame.union, [*levels, backoff_weights]).select(
        key.alias("key"), weight.alias("weight")
    )


def _suffix(length: int) -> Column:
    return col("gram") % ALPHABET_SIZE**length


def _to_sorted_arrays(entries: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys = entries["key"].to_numpy()
    sort_indices = np.argsort(keys)
    return keys[sort_indices], entries["weight"].to_numpy()[sort_indices]


def _score_batches(
    batches: Iterable[pa.RecordBatch],
    keys: np.ndarray,
    weights: np.ndarray,
    order: int,
    describe: ScoreFormatter,
) -> Iterator[pa.RecordBatch]:
    return (
        describe(batch, compute_surprisal(batch, order, keys, weights))
        for batch in rebatch_by_size(batches, BATCH_BYTES)
    )


def _assign_blocks(texts: DataFrame) -> DataFrame:
    """Assign each text a `block` number. The result is materialized because two jobs must see the same assignment."""
    total_bytes = (
        texts.agg(
            F.sum(coalesce(octet_length("text"), lit(0)) + ROW_OVERHEAD_BYTES)
        ).first()[0]
        or 0
    )
    block_id = pmod(
        xxhash64(monotonically_increasing_id()), lit(total_bytes // BLOCK_BYTES + 1)
    )
    return snapshot(texts.withColumn("block", block_id)).rows


def _make_key_extractor(order: int) -> Callable[[pa.Table], pa.Table]:
    def extract_lookup_keys(block: pa.Table) -> pa.Table:
        counts = pa.Table.from_batches(count_ngrams(block.to_batches(), order))
        languages = counts["language"].to_numpy()
        ngrams = counts["gram"].to_numpy()
        keys = []
        for length in range(1, order + 1):
            suffixes = ngrams % ALPHABET_SIZE**length
            context_keys = hash_entry_keys(languages, -length, suffixes >> 8)
            keys.append(
                np.union1d(hash_entry_keys(languages, length, suffixes), context_keys)
            )
        lookup_keys = np.concatenate(keys)
        return pa.table(
            {
                "for_block": pa.repeat(block["block"][0], len(lookup_keys)),
                "key": lookup_keys,
            }
        )

    return extract_lookup_keys
