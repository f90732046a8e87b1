"""Prune non-matching rows before a shuffle join, using a broadcast Bloom filter of bounded size."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    lit,
    shiftrightunsigned,
)

from loadwright.scratch import snapshot

# This load factor gives a false positive rate of about 4%.
KEYS_PER_WORD = 8
MAX_WORDS = 1 << 19
# The low bits of a hash select the word. The six bits at each of these offsets select a bit within that word.
HASH_BIT_OFFSETS = (46, 52, 58)


@dataclass(frozen=True)
class KeyBloomFilter:
    """A Bloom filter of 64-bit key hashes, stored as a table of `size` words. Unlike `KeyFilter`, it has no key limit.

    There are no false negatives, but false positives mean an exact join must follow. The false positive rate rises
    once the filter reaches `MAX_WORDS`, at about four million keys. The caller hashes the keys, which must have the
    same data type on both sides.
    """

    words: DataFrame
    size: int

    @classmethod
    def of(
        cls, df: DataFrame, key_hash: Column, estimated_count: int
    ) -> KeyBloomFilter:
        """Build a Bloom filter from the `key_hash` values of `df`. `estimated_count` is only used for sizing."""
        size = min(1 << (estimated_count // KEYS_PER_WORD).bit_length(), MAX_WORDS)
        words = df.groupBy(key_hash.bitwiseAND(size - 1).alias("_word")).agg(
            bit_or(_bit_mask(key_hash)).alias("_bits")
        )
        return cls(snapshot(words).rows, size)

    def candidates(self, df: DataFrame, key_hash: Column) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self._join(df, key_hash, "left_semi")

    def others(self, df: DataFrame, key_hash: Column) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._join(df, key_hash, "left_anti")

    def _join(self, df: DataFrame, key_hash: Column, how: str) -> DataFrame:
        same_word = key_hash.bitwiseAND(self.size - 1) == self.words["_word"]
        all_bits_set = (
            bitwise_not(self.words["_bits"]).bitwiseAND(_bit_mask(key_hash)) == 0
        )
        return df.join(broadcast(self.words), same_word & all_bits_set, how)


def _bit_mask(key_hash: Column) -> Column:
    positions = (
        shiftrightunsigned(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in HASH_BIT_OFFSETS
    )
    return reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", lit(1).cast("long"), pos) for pos in positions),
    )
