"""Train a subword classifier on a bounded sample, save and load it, and use it to score a corpus."""

from __future__ import annotations

import ctypes
import json
import sys
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    xxhash64,
)

from loadwright.files import Location
from loadwright.llm.classifiers.features import SubwordFeaturizer
from loadwright.llm.classifiers.training import Network, Trainer, probability
from loadwright.llm.text.batches import rebatch_by_size
from loadwright.llm.text.words import Tokenizer
from loadwright.scratch import snapshot, temporary_scratch

# Each distinct word is featurized only once per batch, so larger batches save more work on repeated words.
SCORING_BATCH_BYTES = 1024 * 1024


@dataclass(frozen=True)
class SampleLimits:
    """Per-label limits on the training sample, which bound the memory usage of the training process.

    Documents are sampled by a hash of their id. Those larger than `bytes_per_document` are skipped so that they
    do not use up the byte budget. These limits do not apply to scoring.
    """

    documents_per_label: int = 2_500
    bytes_per_label: int = 6 * 1024 * 1024
    bytes_per_document: int = 32 * 1024

    def draw(self, docs: DataFrame, labels: DataFrame) -> pa.Table:
        """Return the sampled `text` and `label` values in an order that is independent of partitioning."""
        valid_labels = (
            labels.where(col("label").isin(0, 1))
            .groupBy("doc_id")
            .agg(F.max("label").cast("int").alias("label"))
        )
        candidates = valid_labels.join(
            docs.select("doc_id"), "doc_id", "left_semi"
        ).withColumn("draw", xxhash64("doc_id"))
        negatives, positives = (
            candidates.where(col("label") == label)
            .orderBy("draw")
            .limit(self.documents_per_label)
            for label in (0, 1)
        )
        texts = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
        sampled = (
            texts.where(octet_length("text") <= self.bytes_per_document)
            .join(broadcast(negatives.union(positives)), "doc_id")
            .groupBy("draw", "label")
            .agg(F.min("text").alias("text"))
        )
        cumulative_bytes = expr(
            "sum(octet_length(text)) OVER (PARTITION BY label ORDER BY draw)"
        )
        with temporary_scratch():
            materialized = snapshot(sampled).rows
            within_budget = materialized.select(
                "draw", (cumulative_bytes <= self.bytes_per_label).alias("fits")
            ).where("fits")
            return (
                materialized.join(broadcast(within_budget), "draw", "left_semi")
                .toArrow()
                .sort_by("draw")
            )


@dataclass(frozen=True)
class SubwordClassifier:
    """A binary document classifier that uses only text features."""

    features: SubwordFeaturizer
    network: Network

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        featurizer: SubwordFeaturizer,
        trainer: Trainer,
        limits: SampleLimits,
    ) -> SubwordClassifier:
        """Train on `docs` (`doc_id`, `text`) and `labels` (`doc_id`, `label`).

        Labels other than 0 and 1, null ids and labels without a matching document are ignored. Duplicate ids become
        one example with the maximum label and minimum text. With no examples, every text's score is the prior.
        """
        sample = limits.draw(docs, labels)
        network = trainer.fit(
            featurizer, sample["text"].combine_chunks(), sample["label"].to_numpy()
        )
        del sample
        _release_freed_memory()
        return cls(featurizer, network)

    def score(self, spark: SparkSession, text: Column | str) -> Column:
        """Return the probability of label 1 for the full `text`. Null and empty texts are scored by the bias alone.

        Mean pooling and the output layer are both linear, so the output layer is applied first. This broadcasts
        one scalar per bucket to the executors instead of one vector.
        """
        featurizer = self.features
        intercept = self.network.intercept
        weights = spark.sparkContext.broadcast(
            self.network.embeddings @ self.network.direction.astype(np.float32)
        )

        @arrow_udf("double")
        def subword_score(texts: pa.Array) -> pa.Array:
            means = [np.zeros(0)]
            for batch in rebatch_by_size(
                [pa.record_batch({"text": texts})], SCORING_BATCH_BYTES
            ):
                bags = featurizer.bags(batch["text"])
                means.append(bags.total(weights.value) / bags.sizes)
            return pa.array(probability(np.concatenate(means) + intercept))

        return subword_score(text)

    def save(self, model_dir: Location) -> None:
        """Save the model to a new directory, which is published only after the write completes."""
        buckets = np.flatnonzero(self.network.embeddings.any(axis=1))
        vectors = pa.array(
            list(self.network.embeddings[buckets]), pa.list_(pa.float32())
        )
        output_layer = {
            "output": self.network.output.tolist(),
            "bias": self.network.bias.tolist(),
        }
        with model_dir.publishing() as staging_dir:
            embeddings = model_dir.spark.createDataFrame(
                pa.table({"bucket": buckets, "vector": vectors})
            )
            embeddings.write.parquet(str(staging_dir / "embeddings"))
            (staging_dir / "model.json").write_text(
                json.dumps(asdict(self.features) | output_layer)
            )

    @classmethod
    def load(cls, model_dir: Location) -> SubwordClassifier:
        params = json.loads((model_dir / "model.json").read_text())
        tokenizer = Tokenizer(**params["tokenizer"])
        ngram_lengths = tuple(params["ngram_lengths"])
        featurizer = SubwordFeaturizer(
            tokenizer, ngram_lengths, params["word_pairs"], params["buckets"]
        )
        table = model_dir.spark.read.parquet(str(model_dir / "embeddings")).toArrow()
        embeddings = np.zeros((featurizer.buckets, len(params["output"])), np.float32)
        vectors = table["vector"].combine_chunks().flatten().to_numpy()
        embeddings[table["bucket"].to_numpy()] = vectors.reshape(
            -1, embeddings.shape[1]
        )
        return cls(
            featurizer,
            Network(embeddings, np.array(params["output"]), np.array(params["bias"])),
        )


def _release_freed_memory() -> None:
    """Return freed memory to the OS so the JVM can use it. Arrow and glibc would otherwise hold it for the whole job."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))
