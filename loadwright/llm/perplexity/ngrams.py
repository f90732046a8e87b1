"""Counting and scoring byte n-grams within a task.

An n-gram is packed into one number, its last byte lowest. Every byte of a text ends one, and so does the mark of
the text's end; start marks fill up the first few. UTF-8 uses neither mark.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from loadwright.llm.text.arrays import GOLDEN_RATIO, mix
from loadwright.llm.text.batches import factorize, raw_bytes, rebatch_by_size

START_MARK, END_MARK = 0xFE, 0xFF
ALPHABET_SIZE = 256
MAX_ORDER = 6
# Above an n-gram's bytes is its language's number within the batch.
LANGUAGE_SHIFT = 8 * MAX_ORDER
BATCH_BYTES = 1024 * 1024
MAX_BUFFERED_COUNTS = 1_000_000


def hash_entry_keys(
    languages: np.ndarray, orders: np.ndarray | int, grams: np.ndarray
) -> np.ndarray:
    """The 64-bit hashes under which a model holds n-grams. A negative order names the context of such n-grams."""
    salts = np.atleast_1d(orders).astype(np.int64).view(np.uint64) * GOLDEN_RATIO
    return mix(mix(languages.view(np.uint64) + salts) ^ grams.view(np.uint64)).view(
        np.int64
    )


def count_ngrams(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """`language`, `gram` and `count` over a task's texts, summed as far as bounded memory allows."""
    held: list[pa.Table] = []
    for batch in rebatch_by_size(batches, BATCH_BYTES):
        languages, grams, uses, _ = _extract_ngrams(batch, order)
        held.append(
            pa.table({"language": languages, "gram": grams, "count": np.bincount(uses)})
        )
        if sum(map(len, held)) > MAX_BUFFERED_COUNTS:
            held = [_sum_counts(held)]
            if len(held[0]) > MAX_BUFFERED_COUNTS * 3 // 4:
                yield from held.pop().to_batches()
    if held:
        yield from _sum_counts(held).to_batches()


def compute_surprisal(
    batch: pa.RecordBatch, order: int, keys: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """For each text the sum of -ln p over its bytes and its end, under the model with the sorted `keys`."""
    languages, grams, uses, starts = _extract_ngrams(batch, order)
    log_probabilities = np.zeros(len(grams))
    pending = np.arange(len(grams))
    for length in range(order, 0, -1):
        suffixes = grams[pending] & (ALPHABET_SIZE**length - 1)
        found, log_probability = _lookup_weights(
            keys, weights, hash_entry_keys(languages[pending], length, suffixes)
        )
        log_probabilities[pending] += log_probability
        pending = pending[~found]
        contexts = suffixes[~found] >> 8
        log_probabilities[pending] += _lookup_weights(
            keys, weights, hash_entry_keys(languages[pending], -length, contexts)
        )[1]
    log_probabilities[pending] -= math.log(ALPHABET_SIZE)
    return -np.add.reduceat(log_probabilities[uses], starts)


def _extract_ngrams(
    batch: pa.RecordBatch, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The language and bytes of each distinct n-gram, which of them ends at every position, and each text's start."""
    data, bounds = raw_bytes(batch["text"])
    symbols = np.insert(data, bounds[1:], END_MARK)
    starts = bounds[:-1] + np.arange(len(batch))
    lengths = np.diff(bounds) + 1
    last_eight = np.ndarray(
        len(symbols), ">u8", np.append(np.zeros(7, np.uint8), symbols), strides=(1,)
    )
    grams = last_eight & np.uint64(ALPHABET_SIZE**order - 1)
    for known in range(1, order):
        early = starts[lengths >= known] + known - 1
        marks = int.from_bytes(bytes([START_MARK] * (order - known) + [0] * known))
        grams[early] = grams[early] & np.uint64(ALPHABET_SIZE**known - 1) | np.uint64(
            marks
        )

    languages, numbers = factorize(batch["language"].to_numpy())
    grams |= np.repeat(numbers.astype(np.uint64) << LANGUAGE_SHIFT, lengths)
    distinct, uses = factorize(grams)
    return (
        languages[distinct >> LANGUAGE_SHIFT],
        distinct.view(np.int64) & (ALPHABET_SIZE**order - 1),
        uses,
        starts,
    )


def _sum_counts(counts: list[pa.Table]) -> pa.Table:
    sums = (
        pa.concat_tables(counts)
        .group_by(["language", "gram"], use_threads=False)
        .aggregate([("count", "sum")])
    )
    return sums.rename_columns({"count_sum": "count"})


def _lookup_weights(
    keys: np.ndarray, weights: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Whether each wanted key is there, and its weight or else 0. Searching in key order spares cache misses."""
    if not len(keys):
        return np.zeros(len(wanted), bool), np.zeros(len(wanted))
    by_key = np.argsort(wanted)
    places = np.empty(len(wanted), np.int64)
    places[by_key] = np.searchsorted(keys[:-1], wanted[by_key])
    found = keys[places] == wanted
    return found, weights[places] * found
