"""Featurize texts as bags of hashed words, character n-grams and word bigrams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from loadwright.llm.text.arrays import GOLDEN_RATIO, lengths_to_offsets, mix, run_starts
from loadwright.llm.text.batches import factorize
from loadwright.llm.text.words import Tokenizer, TokenizedTexts

# Marks both ends of each word, so prefixes and suffixes get distinct n-grams. This byte never occurs in UTF-8.
WORD_BOUNDARY = 0xFF
# All repeated-word bigrams share one term; hashed separately, repetition could only be learned word by word. The term
# gets as many features as a long word has n-grams, so that the n-grams do not outweigh it.
REPETITION_HASH = np.uint64(0)
REPETITION_FEATURES = 32


@dataclass(frozen=True)
class FeatureCounts:
    """Feature counts per text, as the product of sparse text-term (`use_*`) and term-feature (`part_*`) matrices.

    Each text consists of terms (words or word bigrams), and each term of features. A word's n-grams are therefore
    computed once per batch, regardless of how often it occurs.
    """

    text_count: int
    term_count: int
    use_texts: np.ndarray
    use_terms: np.ndarray
    part_terms: np.ndarray
    part_features: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of features in each text, including duplicates; 1 for an empty text."""
        per_term = np.bincount(self.part_terms, minlength=self.term_count)
        return np.maximum(
            np.bincount(self.use_texts, per_term[self.use_terms], self.text_count), 1
        )

    def total(self, feature_values: np.ndarray) -> np.ndarray:
        """Sum the feature values for each text."""
        per_term = np.bincount(
            self.part_terms, feature_values[self.part_features], self.term_count
        )
        return np.bincount(self.use_texts, per_term[self.use_terms], self.text_count)

    def scatter(self, text_values: np.ndarray, feature_count: int) -> np.ndarray:
        """For each feature, sum the values of the texts in which it occurs. This is the transpose of `total`."""
        per_term = np.bincount(
            self.use_terms, text_values[self.use_texts], self.term_count
        )
        return np.bincount(self.part_features, per_term[self.part_terms], feature_count)

    def without_repeats(self) -> FeatureCounts:
        """Return the counts with terms deduplicated within each text."""
        text_term_keys = np.sort(self.use_texts.astype(np.int64) << 32 | self.use_terms)
        text_term_keys = text_term_keys[run_starts(text_term_keys)]
        return replace(
            self, use_texts=text_term_keys >> 32, use_terms=text_term_keys & 0xFFFFFFFF
        )

    def restricted(self, feature_mask: np.ndarray) -> tuple[FeatureCounts, np.ndarray]:
        """Return the counts for the features in `feature_mask`, reindexed from 0, and those features' original ids."""
        term_feature_mask = feature_mask[self.part_features]
        original_ids, new_ids = factorize(self.part_features[term_feature_mask])
        text_term_mask = (
            np.bincount(self.part_terms[term_feature_mask], minlength=self.term_count)[
                self.use_terms
            ]
            > 0
        )
        index_arrays = (
            self.use_texts[text_term_mask],
            self.use_terms[text_term_mask],
            self.part_terms[term_feature_mask],
            new_ids,
        )
        # Training keeps these in memory for its whole sample, and most indexes in a batch fit in one or two bytes.
        downcast_arrays = (
            indexes.astype(np.min_scalar_type(indexes.max(initial=0)))
            for indexes in index_arrays
        )
        return (
            FeatureCounts(self.text_count, self.term_count, *downcast_arrays),
            original_ids,
        )


@dataclass(frozen=True)
class SubwordFeaturizer:
    """Extracts text features and hashes them into the `buckets` rows of a shared embedding table."""

    tokenizer: Tokenizer
    ngram_lengths: tuple[int, ...] = (3, 4, 5)
    word_pairs: bool = False
    buckets: int = 1 << 20

    def bags(self, texts: pa.Array) -> FeatureCounts:
        words = self.tokenizer.split(texts)
        vocabulary, terms = factorize(words.hashes)
        word_indexes = np.empty(len(vocabulary), np.int64)
        word_indexes[terms] = np.arange(len(terms))

        text_terms = [(words.texts, terms)]
        term_features = [(np.arange(len(vocabulary)), vocabulary)]
        term_features.extend(
            _hash_char_ngrams(
                *_encode_characters(words, word_indexes), self.ngram_lengths
            )
        )

        term_count = len(vocabulary)
        if self.word_pairs:
            bigram_texts, bigram_hashes = _hash_word_bigrams(words)
            bigram_hashes, bigram_terms = factorize(bigram_hashes)
            text_terms.append((bigram_texts, term_count + bigram_terms))
            term_features.append(
                (term_count + np.arange(len(bigram_hashes)), bigram_hashes)
            )
            for repetition_term in term_count + np.flatnonzero(
                bigram_hashes == REPETITION_HASH
            ):
                extra_hashes = mix(np.arange(1, REPETITION_FEATURES, dtype=np.uint64))
                term_features.append(
                    (np.full(len(extra_hashes), repetition_term), extra_hashes)
                )
            term_count += len(bigram_hashes)

        use_texts, use_terms = (
            np.concatenate(column, dtype=np.int32)
            for column in zip(*text_terms, strict=True)
        )
        part_terms, hashes = map(np.concatenate, zip(*term_features, strict=True))
        features = ((hashes >> 32) * np.uint64(self.buckets) >> 32).astype(np.int32)
        return FeatureCounts(
            len(texts),
            term_count,
            use_texts,
            use_terms,
            part_terms.astype(np.int32),
            features,
        )


def _encode_characters(
    words: TokenizedTexts, word_indexes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed bytes and word id of each character and boundary marker in the selected words."""
    lengths = words.ends[word_indexes] - words.starts[word_indexes] + 2
    offsets = lengths_to_offsets(lengths)
    byte_indexes = np.arange(offsets[-1]) + np.repeat(
        words.starts[word_indexes] - offsets[:-1] - 1, lengths
    )
    padded_bytes = words.data.take(byte_indexes, mode="clip")
    padded_bytes[offsets[:-1]] = padded_bytes[offsets[1:] - 1] = WORD_BOUNDARY

    char_starts = np.flatnonzero(padded_bytes & 0xC0 != 0x80)
    uint32_view = np.ndarray(
        len(padded_bytes),
        "<u4",
        np.append(padded_bytes, np.zeros(3, np.uint8)),
        strides=(1,),
    )
    char_codes = uint32_view[char_starts] << (
        32 - 8 * np.diff(char_starts, append=len(padded_bytes))
    ).astype(np.uint32)
    word_ids = np.repeat(
        np.arange(len(word_indexes), dtype=np.int32),
        np.diff(np.searchsorted(char_starts, offsets)),
    )
    return char_codes.astype(np.uint64), word_ids


def _hash_char_ngrams(
    char_codes: np.ndarray, word_ids: np.ndarray, lengths: tuple[int, ...]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n in `lengths`, yield the word ids and hashes of all character n-grams within a word."""
    hashes = np.full(len(char_codes) + 1, GOLDEN_RATIO)
    for length in range(1, max(lengths, default=0) + 1):
        hashes = (hashes[:-1] ^ char_codes[length - 1 :]) * GOLDEN_RATIO
        hashes ^= hashes >> 32
        if length in lengths:
            within_word = word_ids[: len(hashes)] == word_ids[length - 1 :]
            yield word_ids[length - 1 :][within_word], hashes[within_word]


def _hash_word_bigrams(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the text id and hash of every word bigram."""
    text_ids = words.texts
    right_indexes = np.flatnonzero(text_ids[1:] == text_ids[:-1]) + 1
    left = words.hashes[right_indexes - 1]
    right = words.hashes[right_indexes]
    return text_ids[right_indexes], np.where(
        left == right, REPETITION_HASH, left ^ (right >> 1)
    )
