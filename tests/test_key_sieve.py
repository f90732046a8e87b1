"""Tests that the key Bloom filter has no false negatives, even when saturated."""

import pytest
from pyspark.sql.functions import xxhash64

from loadwright.operators.key_sieve import MAX_WORDS, KeyBloomFilter
from tests.support import sort_rows, collect_sorted_rows


@pytest.mark.parametrize(
    ("count", "most_passing"), [(1, 5_000), (500, 800), (10**12, 505)]
)
def test_bloom_filter_splits_rows_without_loss_and_has_bounded_size(
    spark, count, most_passing
):
    keys_df, df = (
        spark.range(num_rows).selectExpr("nullif(id, 7) AS key")
        for num_rows in (500, 5_000)
    )
    key_hash = xxhash64("key")
    bloom_filter = KeyBloomFilter.of(keys_df, key_hash, count)
    candidates = collect_sorted_rows(bloom_filter.candidates(df, key_hash))
    non_matches = collect_sorted_rows(bloom_filter.others(df, key_hash))
    assert (
        set(collect_sorted_rows(keys_df)) <= set(candidates)
        and len(candidates) <= most_passing
    )
    assert sort_rows(candidates + non_matches) == collect_sorted_rows(df)
    assert bloom_filter.size <= MAX_WORDS
