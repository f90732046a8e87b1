"""Resample a corpus to meet token targets by balancing sampling rates and rounding them to integer copy counts."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    nanvl,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from loadwright.llm.documents import word_count
from loadwright.llm.mixing.balancing import MAX_ITERATIONS, balance_sampling_rates
from loadwright.llm.mixing.rounding import rounding_rules, with_rounded_up
from loadwright.scratch import settle, snapshot

DRAW_BITS = 52


@dataclass(frozen=True)
class CorpusMixer:
    """Samples each document between 0 and `max_copies` times.

    `targets` maps document columns, such as `source` and `lang`, to DataFrames of `group` and `target`. All targets
    are met in expectation, and those of the first column to within one document. `size` is a document's token count,
    and `prior` is its sampling weight relative to the other documents in its groups.

    Null is treated as its own group. Documents without a positive size and prior are never sampled. The random draw
    depends only on `doc_id`, size and `seed`, so reruns are deterministic and duplicate rows get the same result.
    """

    size: Column = field(default_factory=lambda: word_count("text"))
    prior: Column = field(default_factory=lambda: lit(1.0))
    max_copies: int = 3
    seed: int = 0
    max_iterations: int = MAX_ITERATIONS

    def copies(self, docs: DataFrame, targets: Mapping[str, DataFrame]) -> DataFrame:
        """Return each row as a `doc` struct, with its `size`, balanced sampling `rate` and number of `copies`."""
        margins = {f"margin_{index}": name for index, name in enumerate(targets)}
        annotated_docs = docs.select(
            struct("*").alias("doc"),
            *(_null_safe_key(name).alias(margin) for margin, name in margins.items()),
            coalesce(self.size, lit(0)).cast("long").alias("size"),
            nanvl(self.prior.cast("double"), lit(0.0)).alias("prior"),
        )
        random_bits = shiftrightunsigned(
            xxhash64("doc.doc_id", "size", lit(self.seed)), 64 - DRAW_BITS
        )
        annotated_docs = annotated_docs.withColumn(
            "draw", (random_bits + 0.5) / 2**DRAW_BITS
        )
        eligible_docs = snapshot(annotated_docs.drop("doc")).rows.where(
            "size > 0 AND prior > 0"
        )

        cell_keys = [*margins, "prior"]
        cells = eligible_docs.groupBy(cell_keys).agg(F.sum("size").alias("size"))
        targets_by_margin = {
            margin: targets[name].select(
                _null_safe_key("group").alias(margin), "target"
            )
            for margin, name in margins.items()
        }
        rates = balance_sampling_rates(
            cells, targets_by_margin, self.max_copies, self.max_iterations
        ).drop("size")
        rules = settle(
            docs.sparkSession,
            partial(rounding_rules, eligible_docs.join(rates, cell_keys), "margin_0"),
        ).rows

        rated_docs = with_rounded_up(
            annotated_docs.join(rates, cell_keys, "left"), rules, "margin_0"
        )
        extra_copy = col("rounded_up").cast("int")
        rate = when(col("size") > 0, col("rate"))
        result = rated_docs.select(
            "doc",
            "size",
            rate.alias("rate"),
            (floor(rate) + extra_copy).cast("int").alias("copies"),
        )
        return result.fillna(0, ["rate", "copies"])

    def mix(self, docs: DataFrame, targets: Mapping[str, DataFrame]) -> DataFrame:
        """Return one row per sampled copy, with a 1-based `copy_no` that replaces any existing column of that name."""
        sampled_docs = self.copies(docs, targets).where("copies > 0")
        exploded_docs = sampled_docs.select(
            "doc", explode(sequence(lit(1), "copies")).alias("copy_no")
        )
        return exploded_docs.select(
            col("doc").withField("copy_no", col("copy_no")).alias("doc")
        ).select("doc.*")


def _null_safe_key(column_name: str) -> Column:
    """Wrap a column in a struct so that null join keys match each other."""
    return struct(col(column_name).alias("value"))
