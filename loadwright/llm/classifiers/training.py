"""Joint training of the embedding table and the softmax layer by stochastic gradient descent."""

from __future__ import annotations

import math
import mmap
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from loadwright.llm.classifiers.features import FeatureCounts, SubwordFeaturizer

# Critical value at p = 0.05 for the G-test of independence between a feature and the label.
CHI_SQUARE_CRITICAL_VALUE = 3.84
# Additive smoothing: extra observations per feature, split according to the overall class ratio.
PSEUDO_COUNT = 4
# Texts with fewer features than this are down-weighted because their mean embedding is noisy.
FULL_WEIGHT_FEATURES = 2_000
# About two sentences.
EXCERPT_WORDS = 24

# Feature counts and labels for a minibatch of texts.
Batch = tuple[FeatureCounts, np.ndarray]


@dataclass(frozen=True)
class Network:
    """Parameters of the model softmax(mean(feature `embeddings`) @ `output` + `bias`) over labels 0 and 1."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @property
    def direction(self) -> np.ndarray:
        """The weight vector for the logit difference, which is all that a two-class softmax depends on."""
        return self.output[:, 1] - self.output[:, 0]

    @property
    def intercept(self) -> float:
        return float(self.bias[1] - self.bias[0])


def probability(log_odds: np.ndarray) -> np.ndarray:
    """Return the softmax probability of label 1, given its logit minus the logit of label 0."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


@dataclass(frozen=True)
class Trainer:
    """Minibatch gradient descent with AdaGrad updates. `prior` is the probability of label 1 before training.

    Gradients well below `damping` produce proportionally small updates. When a label depends on only a few words,
    a uniform learning rate would first overfit to the text's other, rare words. With `selective`, each embedding's
    learning rate is therefore scaled by its feature's association with the label, as in Wang and Manning (2012),
    and set to zero if the association is not statistically significant.

    Mean embeddings have much higher variance for short texts than for full documents. For labels that apply
    throughout a text, `excerpts` therefore augments the training data with one short excerpt per text.
    """

    prior: float = 0.5
    selective: bool = False
    excerpts: bool = False
    damping: float = 1e-3
    dimensions: int = 8
    batch_size: int = 32
    epochs: int = 3
    min_steps: int = 120
    embedding_rate: float = 3.0
    output_rate: float = 0.5
    seed: int = 0

    def fit(
        self, featurizer: SubwordFeaturizer, texts: pa.Array, labels: np.ndarray
    ) -> Network:
        rng = np.random.default_rng(self.seed)
        network = Network(
            _mmap_zeros(featurizer.buckets, self.dimensions),
            rng.normal(size=(self.dimensions, 2)),
            np.log([1 - self.prior, self.prior]),
        )
        if self.excerpts:
            excerpts = pa.array(
                [_sample_excerpt(text, rng) for text in texts.to_pylist()], texts.type
            )
            texts, labels = pa.concat_arrays([texts, excerpts]), np.tile(labels, 2)
        if len(labels):
            batch_indices = np.array_split(
                rng.permutation(len(labels)), math.ceil(len(labels) / self.batch_size)
            )
            self._descend(
                network,
                (
                    (featurizer.bags(texts.take(idx)), labels[idx])
                    for idx in batch_indices
                ),
                rng,
            )
        return network

    def _descend(
        self, network: Network, examples: Iterable[Batch], rng: np.random.Generator
    ) -> None:
        n_buckets = len(network.embeddings)
        learning_rates = self.embedding_rate * np.ones(n_buckets)
        if self.selective:
            examples = list(examples)
            learning_rates *= _compute_feature_relevance(examples, n_buckets)
        trainable = learning_rates > 0
        batches = [
            (*bags.restricted(trainable), bags.sizes, labels)
            for bags, labels in examples
        ]
        embedding_sq_grads = np.full(n_buckets, self.damping**2)
        output_sq_grads = np.full(2, self.damping**2)
        class_signs = np.array([-1, 1])

        for _ in range(max(self.epochs, math.ceil(self.min_steps / len(batches)))):
            for batch_idx in rng.permutation(len(batches)):
                bags, bucket_ids, sizes, labels = batches[batch_idx]
                vectors = network.embeddings.take(bucket_ids, axis=0)
                direction = network.direction
                errors = (
                    probability(
                        bags.total(vectors @ direction) / sizes + network.intercept
                    )
                    - labels
                )
                errors *= np.minimum(sizes / FULL_WEIGHT_FEATURES, 1) / len(labels)

                feature_gradients = bags.scatter(errors / sizes, len(bucket_ids))
                embedding_sq_grads[bucket_ids] += feature_gradients**2
                steps = (
                    learning_rates[bucket_ids]
                    * feature_gradients
                    / np.sqrt(embedding_sq_grads[bucket_ids])
                )
                network.embeddings[bucket_ids] = vectors - np.outer(
                    steps, direction / np.linalg.norm(direction)
                )

                output_gradient = feature_gradients @ vectors
                bias_gradient = errors.sum()
                output_sq_grads += output_gradient @ output_gradient, bias_gradient**2
                output_rate, bias_rate = self.output_rate / np.sqrt(output_sq_grads)
                network.output[:] -= output_rate * np.outer(
                    output_gradient, class_signs
                )
                network.bias[:] -= bias_rate * bias_gradient * class_signs


def _mmap_zeros(n_rows: int, n_columns: int) -> np.ndarray:
    """Allocate a zero matrix with mmap so that freeing it returns the memory to the OS, which the heap might not."""
    buffer = mmap.mmap(
        -1, n_rows * n_columns * np.dtype(np.float32).itemsize, access=mmap.ACCESS_COPY
    )
    return np.frombuffer(buffer, np.float32).reshape(n_rows, n_columns)


def _sample_excerpt(text: str, rng: np.random.Generator) -> str:
    words = re.findall(r"\S+\s*", text)
    start = rng.integers(max(len(words) - EXCERPT_WORDS, 0) + 1)
    return "".join(words[start : start + EXCERPT_WORDS])


def _compute_feature_relevance(examples: Sequence[Batch], n_buckets: int) -> np.ndarray:
    """Score each feature from 0 to 1 by the KL divergence of its label distribution from the overall distribution."""
    doc_counts = np.zeros(n_buckets)
    positive_counts = np.zeros(n_buckets)
    all_buckets = np.ones(n_buckets, bool)
    for bags, labels in examples:
        distinct_bags, bucket_ids = bags.without_repeats().restricted(all_buckets)
        doc_counts[bucket_ids] += distinct_bags.scatter(
            np.ones(len(labels)), len(bucket_ids)
        )
        positive_counts[bucket_ids] += distinct_bags.scatter(
            labels.astype(float), len(bucket_ids)
        )
    base_rate = (positive_counts.sum() + 1) / (doc_counts.sum() + 2)
    pos_rate = (positive_counts + PSEUDO_COUNT * base_rate) / (
        doc_counts + PSEUDO_COUNT
    )
    divergence = pos_rate * np.log(pos_rate / base_rate) + (1 - pos_rate) * np.log(
        (1 - pos_rate) / (1 - base_rate)
    )
    return np.where(
        2 * doc_counts * divergence > CHI_SQUARE_CRITICAL_VALUE,
        divergence / -math.log(min(base_rate, 1 - base_rate)),
        0,
    )
