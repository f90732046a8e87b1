"""Find the target rows that a batch may affect without shuffling the target table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from loadwright.operators.partitioning import is_broadcastable
from loadwright.scratch import snapshot

MAX_BROADCAST_HASHES = 2_000_000


@dataclass(frozen=True)
class KeyFilter:
    """A prefilter built from a batch's key hashes, verified to be small enough to broadcast.

    It matches every row with one of those keys, including null keys. Hash collisions cause rare false positives,
    so use it only to reduce the input to an exact operation, never to determine the result.
    """

    hashes: DataFrame
    keys: Sequence[str]

    @classmethod
    def of(
        cls, batch_df: DataFrame, keys: Sequence[str], *target_dfs: DataFrame
    ) -> KeyFilter | None:
        """Build a filter, or return None if the batch has too many keys or `target_dfs` are too small to benefit."""
        if is_broadcastable(*target_dfs):
            return None
        hashes = snapshot(batch_df.select(xxhash64(*keys).alias("_hash")).distinct())
        return cls(hashes.rows, keys) if hashes.count <= MAX_BROADCAST_HASHES else None

    def touched(self, df: DataFrame) -> DataFrame:
        return self._join(df, "left_semi")

    def untouched(self, df: DataFrame) -> DataFrame:
        return self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(
            broadcast(self.hashes), xxhash64(*self.keys) == col("_hash"), how
        )
