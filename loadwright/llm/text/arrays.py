"""Utilities for hashing and for ragged arrays stored as a flat array plus row offsets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Constants from the SplitMix64 generator.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    mixed = values ^ (values >> 30)
    mixed *= MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def expand_row_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's row index and its position within that row."""
    row_idx = np.repeat(np.arange(len(lengths)), lengths)
    return row_idx, np.arange(len(row_idx)) - lengths_to_offsets(lengths)[row_idx]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    return np.append(np.flatnonzero(run_starts(values)), len(values))


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive rows with a total size of at most `max_size`. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span in `data`, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    chunk_counts = (lengths + 7) >> 3
    span_idx, chunk_idx = expand_row_indices(chunk_counts)
    excess_bits = np.maximum(64 * (chunk_idx + 1) - 8 * lengths[span_idx], 0).astype(
        np.uint64
    )
    chunks = uint64_view[starts[span_idx] + 8 * chunk_idx] << excess_bits
    chunks = mix(chunks + (chunk_idx + 1).astype(np.uint64) * GOLDEN_RATIO)
    return mix(
        np.add.reduceat(chunks, lengths_to_offsets(chunk_counts)[:-1])
        + lengths.astype(np.uint64)
    )


def hash_windows(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and row offsets of all sliding windows of `width` elements. A shorter row is one window."""
    lengths = np.diff(offsets)
    window_counts = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
    # Zero-pad each row so that short rows still fill a window.
    padded = np.zeros(len(hashes) + (len(lengths) + 1) * width, np.uint64)
    pad_offsets = np.arange(len(lengths)) * width
    padded[np.arange(len(hashes)) + np.repeat(pad_offsets, lengths)] = hashes
    windows = padded[:-width].copy()
    for step in range(1, width):
        windows *= GOLDEN_RATIO
        windows += padded[step : step - width]
    window_offsets = lengths_to_offsets(window_counts)
    index_shifts = np.repeat(
        offsets[:-1] + pad_offsets - window_offsets[:-1], window_counts
    )
    return mix(windows[index_shifts + np.arange(len(index_shifts))]), window_offsets
