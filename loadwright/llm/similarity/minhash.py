"""MinHash signatures and Bayesian pruning of candidate pairs (Satuluri and Parthasarathy, 2012)."""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

import numpy as np

from loadwright.llm.text.arrays import GOLDEN_RATIO, mix

SIGNATURE_LENGTH = 160
VALUE_BYTES = 2
VALUES_PER_STEP = 32
MULTIPLIERS = (
    mix(np.arange(1, SIGNATURE_LENGTH + 1, dtype=np.uint64) * GOLDEN_RATIO).astype(
        np.uint32
    )
    | 1
)


def compute_signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one row of 16-bit MinHash values per text. Texts with no shingles get all zeros."""
    non_empty = np.diff(offsets) > 0
    values = shingles.astype(np.uint32)
    starts = offsets[:-1][non_empty]
    permuted = np.empty_like(values)
    min_hashes = np.array(
        [
            np.minimum.reduceat(np.multiply(values, multiplier, out=permuted), starts)
            for multiplier in MULTIPLIERS
        ]
    )
    signatures = np.zeros((len(non_empty), SIGNATURE_LENGTH), np.uint16)
    signatures[non_empty] = (min_hashes ^ (min_hashes >> 16)).astype(np.uint16).T
    return signatures


def choose_band_width(threshold: float, miss_rate: float) -> int:
    """Return the largest LSH band width whose false negative rate at `threshold` is at most `miss_rate`."""
    widths = range(1, SIGNATURE_LENGTH + 1)
    valid_widths = [
        width
        for width in widths
        if (1 - threshold**width) ** (SIGNATURE_LENGTH // width) <= miss_rate
    ]
    if not valid_widths:
        raise ValueError(
            f"{SIGNATURE_LENGTH} MinHash values cannot find pairs as far apart as {threshold}"
        )
    return max(valid_widths)


def posterior(num_matches: int, num_compared: int, threshold: float) -> float:
    """Return the probability that a pair meets `threshold`, given `num_matches` in its first `num_compared` values.

    Under a uniform prior, the similarity follows Beta(matches + 1, mismatches + 1), whose tail is a binomial sum.
    Real candidates are usually less similar than this prior assumes, so the estimate errs towards keeping them.
    """
    trials = num_compared + 1
    return sum(
        math.comb(trials, n) * threshold**n * (1 - threshold) ** (trials - n)
        for n in range(num_matches + 1)
    )


@dataclass(frozen=True)
class CandidatePruner:
    """Compares signatures incrementally, pruning pairs with fewer than `min_matches[step]` cumulative matches."""

    min_matches: tuple[int, ...]

    @classmethod
    def of(cls, threshold: float, tolerance: float) -> CandidatePruner:
        """Create a pruner that drops pairs whose posterior probability of meeting `threshold` is below `tolerance`."""
        steps = range(VALUES_PER_STEP, SIGNATURE_LENGTH + 1, VALUES_PER_STEP)
        return cls(
            tuple(
                next(
                    m
                    for m in itertools.count()
                    if posterior(m, n, threshold) >= tolerance
                )
                for n in steps
            )
        )

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (`left`, `right`) index pairs into `signatures` that pass pruning and need exact verification."""
        matches = np.zeros(len(left), np.uint8)
        for step, required_matches in enumerate(self.min_matches):
            values = signatures[
                :, step * VALUES_PER_STEP : (step + 1) * VALUES_PER_STEP
            ]
            matches += (values.take(left, axis=0) == values.take(right, axis=0)).sum(
                axis=1, dtype=np.uint8
            )
            keep_mask = matches >= required_matches
            left = left[keep_mask]
            right = right[keep_mask]
            matches = matches[keep_mask]
        return left, right
