"""Quality classifier that separates prose from menus, all-caps text, symbol sequences, keyword stuffing and the like."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loadwright.llm.classifiers.features import SubwordFeaturizer
from loadwright.llm.classifiers.model import SampleLimits, SubwordClassifier
from loadwright.llm.classifiers.training import Trainer
from loadwright.llm.text.words import Tokenizer

QUALITY_THRESHOLD = 0.7
# Case, punctuation and word order are all quality signals, so the featurizer preserves them.
FEATURIZER = SubwordFeaturizer(Tokenizer(), ngram_lengths=(2, 3, 4), word_pairs=True)
TRAINER = Trainer(prior=0.9, excerpts=True)
# Low quality affects most words in a document, so it takes fewer examples to learn than a label based on rare words.
SAMPLE_LIMITS = SampleLimits(documents_per_label=1_500, bytes_per_label=3 * 1024 * 1024)


def fit_quality(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = SAMPLE_LIMITS
) -> SubwordClassifier:
    """Train on `labels.quality` using a sample bounded by `limits`. See `SubwordClassifier.fit` for edge cases."""
    return SubwordClassifier.fit(
        docs,
        labels.selectExpr("doc_id", "quality AS label"),
        FEATURIZER,
        TRAINER,
        limits,
    )


def drop_low_quality(
    docs: DataFrame, model: SubwordClassifier, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return rows scoring at least `threshold`, unchanged. Only the text is scored, with null treated as empty."""
    return docs.where(model.score(docs.sparkSession, "text") >= threshold)
