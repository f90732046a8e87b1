"""A word-level suffix array over one corpus shard, with vectorized search."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loadwright.llm.text.arrays import expand_row_indices, slice_by_size, run_starts
from loadwright.llm.text.batches import factorize

# Query sentinel for the end of a text or an out-of-vocabulary word. It never matches a shard token.
NO_TOKEN = -1
COMPARISONS_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class SuffixArray:
    """A suffix array over `tokens`, where `order` holds the start positions of the sorted suffixes.

    A token is an index into the `vocabulary` of 64-bit word hashes. Each text begins at its offset in `starts`
    and ends with a unique sentinel token, so matches cannot cross text boundaries.
    """

    vocabulary: np.ndarray
    tokens: np.ndarray
    starts: np.ndarray
    order: np.ndarray

    @classmethod
    def build(cls, hashes: np.ndarray, bounds: np.ndarray) -> SuffixArray:
        vocabulary, token_ids = factorize(hashes)
        text_idx = np.arange(len(bounds) - 1)
        tokens = np.insert(token_ids, bounds[1:], len(vocabulary) + text_idx)
        return cls(vocabulary, tokens, bounds[:-1] + text_idx, sort_suffixes(tokens))

    def maximal_matches(
        self, hashes: np.ndarray, bounds: np.ndarray, window: int
    ) -> Iterator[np.ndarray]:
        """Yield exact matches between query texts and shard texts that cannot be extended in either direction.

        A match must span at least `window` words or an entire query text. Each yielded array has five rows:
        query text index, offset in the query text, shard text index, offset in the shard text, and length.
        """
        token_ids = (
            pc.index_in(pa.array(hashes), pa.array(self.vocabulary))
            .fill_null(NO_TOKEN)
            .to_numpy()
        )
        query = np.insert(token_ids, bounds[1:], NO_TOKEN)
        lengths = np.diff(bounds)
        min_lengths = np.minimum(lengths, window)
        query_idx, offsets = expand_row_indices(
            np.where(lengths > 0, lengths - min_lengths + 1, 0)
        )
        suffixes = bounds[query_idx] + query_idx + offsets
        low, high = self._ranges(query, suffixes, min_lengths[query_idx])

        for batch in slice_by_size(high - low, COMPARISONS_PER_BATCH):
            suffix_idx, range_offsets = expand_row_indices(high[batch] - low[batch])
            suffix_idx += batch.start
            positions = self.order[low[suffix_idx] + range_offsets]
            is_left_maximal = (
                query[suffixes[suffix_idx] - 1] != self.tokens[positions - 1]
            )
            suffix_idx = suffix_idx[is_left_maximal]
            positions = positions[is_left_maximal]
            text_idx = np.searchsorted(self.starts, positions, "right") - 1
            match_lengths = self._common_lengths(query, suffixes[suffix_idx], positions)
            yield np.array(
                [
                    query_idx[suffix_idx],
                    offsets[suffix_idx],
                    text_idx,
                    positions - self.starts[text_idx],
                    match_lengths,
                ]
            )

    def _ranges(
        self, query: np.ndarray, suffixes: np.ndarray, min_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the range of `order` that matches the first `min_lengths` tokens of each query suffix."""
        low = np.zeros(len(suffixes), np.int64)
        high = np.full(len(suffixes), len(self.order))
        for depth in range(min_lengths.max(initial=0)):
            active = np.flatnonzero((low < high) & (min_lengths > depth))
            targets = query[suffixes[active] + depth]
            low[active] = self._bisect(low[active], high[active], depth, targets)
            high[active] = self._bisect(low[active], high[active], depth, targets + 1)
        return low, high

    def _bisect(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> np.ndarray:
        """Binary-search each range for the first suffix whose token at `depth` is at least that range's target."""
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) >> 1
            is_below = self.tokens[self.order[mid] + depth] < targets[active]
            low[active[is_below]], high[active[~is_below]] = (
                mid[is_below] + 1,
                mid[~is_below],
            )
        return low

    def _common_lengths(
        self, query: np.ndarray, suffixes: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the longest common prefix length of each query and shard suffix pair, comparing in growing strides."""
        lengths = np.zeros(len(suffixes), np.int64)
        active = np.arange(len(suffixes))
        stride = 8
        while len(active):
            stride = max(1, min(2 * stride, COMPARISONS_PER_BATCH // len(active)))
            offsets = lengths[active, None] + np.arange(stride)
            query_tokens = query.take(suffixes[active, None] + offsets, mode="clip")
            is_equal = query_tokens == self.tokens.take(
                positions[active, None] + offsets, mode="clip"
            )
            all_equal = is_equal.all(axis=1)
            lengths[active] += np.where(all_equal, stride, is_equal.argmin(axis=1))
            active = active[all_equal]
        return lengths


def sort_suffixes(tokens: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only those that are still tied. The last token must be unique."""
    n_tokens = len(tokens)
    bits_per_token = max(8, int(tokens.max()).bit_length())
    depth = 63 // bits_per_token
    keys = np.zeros(n_tokens, np.int64)
    for offset in range(depth):
        keys <<= bits_per_token
        keys[: max(0, n_tokens - offset)] |= tokens[offset:]

    order = np.empty(n_tokens, np.int64)
    ranks = np.empty(n_tokens, np.int64)
    slots = suffixes = np.arange(n_tokens)
    while len(slots):
        key_order = np.argsort(keys)
        order[slots] = suffixes = suffixes[key_order]
        is_run_start = run_starts(keys[key_order])
        ranks[suffixes] = np.maximum.accumulate(slots * is_run_start)
        is_tied = ~(is_run_start & np.append(is_run_start[1:], True))
        slots = slots[is_tied]
        suffixes = suffixes[is_tied]
        keys = ranks[suffixes] * n_tokens + ranks[suffixes + depth]
        depth *= 2
    return order
