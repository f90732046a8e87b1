"""Vectorized tokenization of UTF-8 text batches into hashed tokens, without a Python object per token."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from loadwright.llm.text.arrays import hash_spans
from loadwright.llm.text.batches import raw_bytes

# Regex character classes that are valid in Python, Java and DuckDB.
WHITESPACE = r"\x20\x09-\x0D"
ASCII_NON_ALPHANUMERIC = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


@dataclass(frozen=True)
class TokenizedTexts:
    """A tokenized batch. Token `i` is `data[starts[i]:ends[i]]`; text `t` has tokens `bounds[t]` to `bounds[t + 1]`."""

    data: np.ndarray
    byte_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)

    @property
    def texts(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


@dataclass(frozen=True)
class Tokenizer:
    """Splits text on `separators`, an ASCII character class. If `lower` is set, A-Z is converted to a-z."""

    separators: str = WHITESPACE
    lower: bool = False

    def split(self, texts: pa.Array) -> TokenizedTexts:
        """Tokenize `texts`. Nulls produce no tokens."""
        data, byte_offsets = raw_bytes(texts)
        if self.lower:
            data = np.frombuffer(data.tobytes().lower(), np.uint8)
        in_token = ~char_class_mask(data, self.separators)
        continues_token = np.zeros(len(data) + 1, bool)
        np.logical_and(in_token[:-1], in_token[1:], out=continues_token[1:-1])
        continues_token[byte_offsets] = False
        starts = np.flatnonzero(in_token & ~continues_token[:-1])
        ends = np.flatnonzero(in_token & ~continues_token[1:]) + 1
        hashes = hash_spans(data, starts, ends)
        return TokenizedTexts(
            data,
            byte_offsets,
            starts,
            ends,
            hashes,
            np.searchsorted(starts, byte_offsets),
        )


def char_class_mask(data: np.ndarray, char_class: str) -> np.ndarray:
    """Return a boolean mask of the bytes that match the ASCII character class `char_class`."""
    lookup_table = bytearray(256)
    for match in re.finditer(f"[{char_class}]".encode(), bytes(range(128))):
        lookup_table[match.start()] = True
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)
