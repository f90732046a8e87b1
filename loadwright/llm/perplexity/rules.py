"""Document quality rules: count-based base rules and a per-language band of acceptable perplexity."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    greatest,
    lit,
    log,
    percentile,
    sqrt,
    when,
    xxhash64,
)

from loadwright.llm.documents import ROW_KEY, drop_rejected
from loadwright.llm.perplexity.counts import COUNT_NAMES, compute_text_counts
from loadwright.llm.perplexity.kneser_ney import KneserNeyModel
from loadwright.operators.partitioning import repartition_small_scan
from loadwright.scratch import settle, snapshot

PASSTHROUGH_COLUMNS = (*ROW_KEY, "language")
METRICS_SCHEMA = (
    ", ".join(f"{name} long" for name in (*PASSTHROUGH_COLUMNS, *COUNT_NAMES))
    + ", log_perplexity double"
)
# Rounding scores to this relative step leaves a few thousand distinct values, so exact percentiles need little memory.
RESOLUTION = 0.001


@dataclass(frozen=True)
class QualityRules:
    """Evaluates the quality of `docs` (`doc_id`, `text`, `lang`); other columns are ignored.

    A text fails the base rules if it has fewer than `min_words` words or more than `max_repeat_percent` percent of
    its words are in repeated phrases. The remaining texts define a band for each language, extending `fence`
    interquartile ranges beyond the quartiles of per-word log perplexity (Tukey's fences). Templated text falls below
    the band and noise above it. The band rejects outliers rather than a fixed fraction, so a clean corpus loses very
    few documents. It is wider for texts shorter than `settled_words` words, whose perplexity has higher variance.

    If fewer than `min_band_documents` texts in a language pass the base rules, it uses quartiles pooled across all
    languages. A model trained on few texts partly memorizes them, so the band widens as the text count drops.

    A null text is treated as empty and fails the base rules. A null `lang` is treated as its own language. Every row
    is counted and evaluated, including duplicates and rows with a null id.
    """

    order: int = 4
    min_words: int = 10
    max_repeat_percent: int = 20
    fence: float = 3.0
    settled_words: int = 200
    min_band_documents: int = 20

    def fit(self, docs: DataFrame) -> KneserNeyModel:
        """Fit a model on all `docs`. It can be reused to evaluate other documents."""
        return KneserNeyModel.fit(_prepare_texts(docs), self.order)

    def judge(self, docs: DataFrame, model: KneserNeyModel | None = None) -> DataFrame:
        """Return each row's `ROW_KEY`, counts, `base_failed`, `kept`, `log_perplexity`, `band_low` and `band_high`.

        If no `model` is given, one is fitted on `docs`.
        """
        spark = docs.sparkSession
        metrics = settle(
            spark,
            lambda: (model or self.fit(docs)).score(
                _prepare_texts(docs), _compute_metrics, METRICS_SCHEMA
            ),
        ).rows
        n_words = col("n_words")
        score = col("log_perplexity")
        base_failed = (n_words < self.min_words) | (
            100 * col("n_repeat_words") > self.max_repeat_percent * n_words
        )

        bands = snapshot(self._bands(metrics.where(~base_failed))).rows
        q1 = col("quartiles")[0]
        q3 = col("quartiles")[1]
        length_factor = sqrt(greatest(self.settled_words / (n_words + 1), lit(1)))
        fence_offset = (
            self.fence * (q3 * (1 + RESOLUTION) - q1) * length_factor * col("rarity")
        )
        return metrics.join(bands, "language", "left").select(
            *ROW_KEY,
            *COUNT_NAMES,
            base_failed.alias("base_failed"),
            (~base_failed & score.between(q1 - fence_offset, q3 + fence_offset)).alias(
                "kept"
            ),
            score,
            (q1 - fence_offset).alias("band_low"),
            (q3 + fence_offset).alias("band_high"),
        )

    def filter(self, docs: DataFrame, model: KneserNeyModel | None = None) -> DataFrame:
        """Return the rows that `judge` marks as `kept`, unchanged."""
        return drop_rejected(docs, self.judge(docs, model).where("NOT kept"))

    def _bands(self, passing_docs: DataFrame) -> DataFrame:
        """Return each language's reference `quartiles` and the `rarity` factor that widens its band."""
        rounded_score = exp(F.round(log("log_perplexity") / RESOLUTION) * RESOLUTION)
        quartiles = percentile(rounded_score, [0.25, 0.75])
        language_stats = passing_docs.groupBy("language").agg(
            quartiles.alias("own"), count("*").alias("documents")
        )
        shortfall_ratio = self.min_band_documents / col("documents")
        return language_stats.crossJoin(
            passing_docs.agg(quartiles.alias("pooled"))
        ).select(
            "language",
            when(shortfall_ratio > 1, col("pooled"))
            .otherwise(col("own"))
            .alias("quartiles"),
            sqrt(greatest(shortfall_ratio, lit(1))).alias("rarity"),
        )


def _prepare_texts(docs: DataFrame) -> DataFrame:
    texts = repartition_small_scan(
        docs.select(col("doc_id").cast("long"), "text", "lang")
    )
    return texts.select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        xxhash64("lang").alias("language"),
        "text",
    )


def _compute_metrics(batch: pa.RecordBatch, surprisal: np.ndarray) -> pa.RecordBatch:
    """Compute text counts and per-word log perplexity. For perplexity, the end of a text counts as one extra word."""
    counts = compute_text_counts(batch["text"])
    scores = {"log_perplexity": surprisal / (counts["n_words"] + 1)}
    return pa.record_batch(
        {name: batch[name] for name in PASSTHROUGH_COLUMNS} | counts | scores
    )
