"""Tests for tokenization, hashing and rebatching within a task."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from loadwright.llm.text.arrays import hash_windows
from loadwright.llm.text.batches import rebatch_by_size, rebatch_by_key
from loadwright.llm.text.words import ASCII_NON_ALPHANUMERIC, WHITESPACE, Tokenizer

TEXTS = st.lists(
    st.none() | st.text("aAbÉé語😀\0 \n\t,\x1c\xa0", max_size=40), max_size=8
)


def assert_hashes_match_value_equality(hashes, values):
    assert len(hashes) == len(values)
    assert (
        len(set(zip(hashes.tolist(), values, strict=True)))
        == len(set(values))
        == len(set(hashes.tolist()))
    )


@settings(deadline=None)
@given(TEXTS, st.sampled_from([WHITESPACE, ASCII_NON_ALPHANUMERIC]), st.booleans())
def test_word_and_window_hashes_are_equal_iff_values_are_equal(
    texts, separators, lowercase
):
    normalized_texts = [
        (text or "").replace("A", "a") if lowercase else text or "" for text in texts
    ]
    expected = [re.findall(f"[^{separators}]+", text) for text in normalized_texts]

    words = Tokenizer(separators, lowercase).split(
        pa.array(["cut off", *texts], pa.string())[1:]
    )
    assert words.counts.tolist() == list(map(len, expected))
    assert_hashes_match_value_equality(
        words.hashes, [word for tokens in expected for word in tokens]
    )

    windows = [
        tuple(tokens[start : start + 3])
        for tokens in expected
        if tokens
        for start in range(max(len(tokens) - 2, 1))
    ]
    assert_hashes_match_value_equality(
        hash_windows(words.hashes, words.bounds, 3)[0], windows
    )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 3), st.integers(1, 200))
def test_rebatch_by_size_preserves_rows_and_order(texts, rows_per_batch, max_bytes):
    batches = list(
        rebatch_by_size(
            pa.table({"text": pa.array(texts, pa.string())}).to_batches(rows_per_batch),
            max_bytes,
        )
    )
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
    for batch in batches:
        assert (
            len(batch) == 1
            or len("".join(filter(None, batch["text"].to_pylist())).encode())
            <= max_bytes
        )


@settings(deadline=None)
@given(st.lists(st.integers(0, 5), max_size=30).map(sorted), st.integers(1, 7))
def test_rebatch_by_key_never_splits_a_key_across_batches(keys, rows_per_batch):
    batches = rebatch_by_key(
        pa.table({"key": np.array(keys, int)}).to_batches(rows_per_batch), "key"
    )
    keys_by_batch = [batch["key"].to_pylist() for batch in batches]
    assert sum(keys_by_batch, []) == keys
    assert sum(len(set(batch)) for batch in keys_by_batch) == len(set(keys))
