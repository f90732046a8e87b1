"""Toxicity classifier that detects abusive documents, even when the abusive words are misspelled."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loadwright.llm.classifiers.features import SubwordFeaturizer
from loadwright.llm.classifiers.model import SampleLimits, SubwordClassifier
from loadwright.llm.classifiers.training import Trainer
from loadwright.llm.text.words import ASCII_NON_ALPHANUMERIC, Tokenizer

TOXICITY_THRESHOLD = 0.5
# Case and punctuation carry no signal here. Out-of-vocabulary words still share n-grams with words seen in training.
FEATURIZER = SubwordFeaturizer(
    Tokenizer(ASCII_NON_ALPHANUMERIC, lower=True), ngram_lengths=(3, 4, 5)
)
TRAINER = Trainer(prior=0.1, selective=True, damping=1e-5, epochs=10, min_steps=600)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> SubwordClassifier:
    """Train on `labels.toxic` using a sample bounded by `limits`. See `SubwordClassifier.fit` for edge cases."""
    return SubwordClassifier.fit(
        docs, labels.selectExpr("doc_id", "toxic AS label"), FEATURIZER, TRAINER, limits
    )


def drop_toxic(
    docs: DataFrame, model: SubwordClassifier, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return rows scoring below `threshold`, unchanged. Only the text is scored, with null treated as empty."""
    return docs.where(model.score(docs.sparkSession, "text") < threshold)
