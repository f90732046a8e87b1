"""Count-based text quality signals: words, symbols, duplicate lines and repeated phrases."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from loadwright.llm.text.arrays import GOLDEN_RATIO, expand_row_indices, hash_windows
from loadwright.llm.text.batches import factorize
from loadwright.llm.text.words import Tokenizer, TokenizedTexts, char_class_mask

SYMBOL_CHARACTERS = "#*$%&|<>"
REPEAT_WINDOW = 5
COUNT_NAMES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the `COUNT_NAMES` metrics for each text. All counts are 0 for null texts.

    - `n_words`: words, delimited by ASCII whitespace;
    - `word_chars`: characters in words;
    - `n_symbols`: occurrences of `SYMBOL_CHARACTERS`;
    - `n_dup_lines`: non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: words covered by any 5-gram that occurs more than once, including its first occurrence.
    """
    words = Tokenizer().split(texts)

    def count_matching_bytes(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), words.byte_bounds))

    word_bytes = np.bincount(words.texts, words.ends - words.starts, len(texts)).astype(
        np.int64
    )
    return {
        "n_words": words.counts,
        "word_chars": word_bytes - count_matching_bytes(words.data & 0xC0 == 0x80),
        "n_symbols": count_matching_bytes(
            char_class_mask(words.data, SYMBOL_CHARACTERS)
        ),
        "n_dup_lines": _count_duplicate_lines(Tokenizer(r"\n").split(texts), words),
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_duplicate_lines(lines: TokenizedTexts, words: TokenizedTexts) -> np.ndarray:
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    text_indices = lines.texts[has_word]
    line_codes = _factorize_per_text(lines.hashes[has_word], text_indices)
    is_first_occurrence = np.diff(np.maximum.accumulate(line_codes), prepend=-1) > 0
    return np.bincount(text_indices[~is_first_occurrence], minlength=len(lines.counts))


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    window_hashes, bounds = hash_windows(words.hashes, words.bounds, REPEAT_WINDOW)
    text_indices, offsets = expand_row_indices(np.diff(bounds))
    window_codes = _factorize_per_text(window_hashes, text_indices)
    is_repeated = np.bincount(window_codes)[window_codes] > 1
    window_starts = words.bounds[text_indices[is_repeated]] + offsets[is_repeated]
    is_covered = np.zeros(len(words.hashes), bool)
    for word_offset in range(REPEAT_WINDOW):
        is_covered[window_starts + word_offset] = True
    return np.bincount(words.texts[is_covered], minlength=len(words.counts))


def _factorize_per_text(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Encode each (text, hash) pair as an integer code, assigned in order of first appearance."""
    return factorize(hashes + text_indices.astype(np.uint64) * GOLDEN_RATIO)[1]
