"""Tests that estimates stay within their error bounds and that sampling is unbiased."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql.functions import rand

from loadwright.jobs.fleet.equivalent_sql import TICKET_ROUTE_PAIRS
from loadwright.jobs.quality import estimates
from loadwright.jobs.retail.equivalent_sql import TYPED_SALES
from loadwright.jobs.transfers.equivalent_sql import (
    CUSTOMER_FULL,
    CUSTOMER_TICKETS,
    ORDER_PAYMENTS,
)
from loadwright.operators.sampling import sample_per_group
from loadwright.operators.sketches import (
    estimate_containment,
    distinct_counts,
    find_frequent_values,
)
from tests.support import query, collect_sorted_rows


def get_column_values(source_dir, qualified_column):
    table, _, column = qualified_column.partition(".")
    return [value for (value,) in query(source_dir, f"SELECT {column} FROM {table}")]


def test_distinct_counts_are_within_five_percent(spark, any_source):
    results = estimates.approx_column_cardinality(spark, any_source).collect()
    assert len(results) == 9 + 12 + 38
    for table, column, non_null_count, estimate in results:
        values = [
            value
            for value in get_column_values(any_source, f"{table}.{column}")
            if value is not None
        ]
        assert non_null_count == len(values)
        assert estimate == pytest.approx(
            len(set(values)), rel=0.05, abs=2 if values else 0
        )


def test_quantile_rank_error_is_within_half_a_percent(spark, any_source):
    amounts_sql = f"SELECT category, list(total_amount ORDER BY total_amount) FROM ({TYPED_SALES})"
    amounts_by_category = dict(
        query(any_source, f"{amounts_sql} WHERE total_amount IS NOT NULL GROUP BY 1")
    )
    results = estimates.approx_amount_quantiles(spark, any_source).collect()
    assert len(results) == 5 * len(amounts_by_category)
    for category, percentile, row_count, amount in results:
        values = amounts_by_category[category]
        assert row_count == len(values) and amount in values
        assert bisect_left(values, amount) <= (percentile / 100 + 0.005) * row_count + 1
        assert (
            bisect_right(values, amount) >= (percentile / 100 - 0.005) * row_count - 1
        )


def test_reports_hot_keys_and_excludes_infrequent_keys(spark, any_source):
    results = estimates.approx_hot_keys(spark, any_source).collect()
    for column in estimates.SKEW_CANDIDATES:
        values = get_column_values(any_source, column)
        exact_counts, row_count = Counter(
            value for value in values if value is not None
        ), len(values)
        hot_keys = {row.key_value: row for row in results if row.key_column == column}
        assert {
            value for value, count in exact_counts.items() if count >= 0.02 * row_count
        } <= hot_keys.keys()
        for value, row in hot_keys.items():
            assert (
                exact_counts[value] >= 0.01 * row_count and row.table_rows == row_count
            )
            assert abs(row.approx_rows - exact_counts[value]) <= 0.005 * row_count


def test_join_size_estimates_match_exact_row_counts(spark, any_source):
    joins = {
        "customer_full": CUSTOMER_FULL,
        "customer_tickets": CUSTOMER_TICKETS,
        "order_payments": ORDER_PAYMENTS,
        "customer_truck": TICKET_ROUTE_PAIRS,
    }
    exact_counts = {
        name: query(any_source, f"SELECT count(*) FROM ({sql})")[0][0]
        for name, sql in joins.items()
    }
    assert dict(estimates.approx_join_size(spark, any_source).collect()) == exact_counts


def test_key_overlap_is_within_five_percentage_points(spark, any_source):
    values = {
        column: set(get_column_values(any_source, column)) - {None}
        for column in estimates.ID_COLUMNS
    }
    results = estimates.approx_key_overlap(spark, any_source).collect()
    assert len(results) == 56
    for left, right, containment in results:
        expected = (
            len(values[left] & values[right]) / len(values[left])
            if values[left]
            else None
        )
        assert containment == pytest.approx(expected, abs=0.05)


def test_sketches_stay_accurate_at_high_cardinality(spark):
    df = spark.range(600_000).selectExpr("if(id % 50 = 0, -1, id) AS key")
    assert distinct_counts(df).first().approx_distinct == pytest.approx(
        588_001, rel=0.05
    )
    assert collect_sorted_rows(find_frequent_values(df, ["key"], 0.015)) == [
        ("key", "-1", pytest.approx(12_000, abs=3000), 600_000)
    ]

    key_dfs = {
        "large": spark.range(600_000),
        "shifted": spark.range(400_000, 800_000),
        "tiny": spark.range(-1, 3),
    }
    containment = {
        (left, right): ratio
        for left, right, ratio in estimate_containment(key_dfs).collect()
    }
    assert containment["large", "shifted"] == pytest.approx(1 / 3, abs=0.05)
    assert (containment["tiny", "large"], containment["tiny", "shifted"]) == (0.75, 0)


def test_preview_samples_up_to_five_source_rows_per_store(spark, any_source):
    columns = ", ".join(estimates.PREVIEW_COLUMNS)
    source_rows = Counter(
        query(any_source, f"SELECT store_id, {columns} FROM raw_retail_sales")
    )
    rows_per_store = Counter(row[0] for row in source_rows.elements())
    sampled_rows = estimates.stratified_preview_sample(spark, any_source).collect()
    assert Counter((row[0], *row[3:]) for row in sampled_rows) <= source_rows
    expected = [
        (store, i + 1, row_count)
        for store, row_count in rows_per_store.items()
        for i in range(min(5, row_count))
    ]
    assert Counter(row[:3] for row in sampled_rows) == Counter(expected)


def test_sampling_is_unbiased_with_duplicates_and_independent_of_input_order(spark):
    df = spark.range(40_000).selectExpr(
        "id div 10 AS store", "greatest(id % 10, 5) AS value"
    )
    sample_df = sample_per_group(df, "store", 3, seed=1)
    sampled_rows = collect_sorted_rows(sample_df, "store", "pick_no", "value")
    frequency = Counter(value for _, _, value in sampled_rows)
    assert frequency == {
        5: pytest.approx(7200, rel=0.03),
        **dict.fromkeys(range(6, 10), pytest.approx(1200, rel=0.1)),
    }

    shuffled_df = df.orderBy(rand(7)).repartition(7)
    assert (
        collect_sorted_rows(
            sample_per_group(shuffled_df, "store", 3, seed=1),
            "store",
            "pick_no",
            "value",
        )
        == sampled_rows
    )
    assert (
        collect_sorted_rows(
            sample_per_group(df, "store", 3, seed=2), "store", "pick_no", "value"
        )
        != sampled_rows
    )
