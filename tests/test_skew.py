"""Skew handling distributes hot keys across tasks without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lag, lead

from loadwright.operators.graph.traversal import compute_shortest_distances
from loadwright.operators.ordering import (
    OrderedGroups,
    get_sorted_page,
    top_n_per_group,
)
from loadwright.operators.partitioning import repartition_small_scan
from loadwright.operators.skew import lookup_join, salted_join, salted_multiway_join
from loadwright.session import ROWS_PER_TASK, scoped_settings
from tests.support import get_executed_plan, get_partition_sizes, collect_sorted_rows

SMALL_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
}


def make_skewed_df(spark, num_rows, value_column="value"):
    """Build a DataFrame where a third of the rows have key 0 and a few have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 50 != 1 THEN id div 4 END AS key"
    return spark.range(num_rows, numPartitions=8).selectExpr(
        key_expr, f"id AS {value_column}"
    )


def test_salted_multiway_join_matches_plain_join(spark, tiny_tasks):
    a_df = make_skewed_df(spark, 60, "a")
    b_df = make_skewed_df(spark, 30, "b")
    c_df = make_skewed_df(spark, 20, "c")
    b_df = b_df.union(b_df)
    assert collect_sorted_rows(
        salted_multiway_join([a_df, b_df, c_df], "key")
    ) == collect_sorted_rows(a_df.join(b_df, "key").join(c_df, "key"))


@pytest.mark.parametrize(
    "columns", [["key", "value"], ["key"]], ids=["distinct rows", "exact copies"]
)
def test_salted_multiway_join_distributes_hot_key_across_partitions(spark, columns):
    with scoped_settings(spark, {ROWS_PER_TASK: 1000}):
        input_dfs = [
            make_skewed_df(spark, 900).select(columns),
            make_skewed_df(spark, 900).select("key"),
        ]
        partition_sizes = get_partition_sizes(salted_multiway_join(input_dfs, "key"))
    assert sum(partition_sizes) > 300 * 300
    assert max(partition_sizes) < sum(partition_sizes) / 3


@pytest.mark.parametrize(
    ("key", "how"), [("key", "inner"), ("key", "left"), ("nullif(key, 0)", "left")]
)
def test_salted_join_matches_plain_join_and_balances_partitions(spark, key, how):
    skewed_df = make_skewed_df(spark, 30_000).withColumn("key", expr(key))
    lookup_df = spark.range(0, 7000).selectExpr("id AS key", "-id AS found")
    with scoped_settings(
        spark,
        {ROWS_PER_TASK: 200, "spark.sql.adaptive.enabled": False, **SMALL_CLUSTER_CONF},
    ):
        joined_df = salted_join(skewed_df, lookup_df, "key", how)
        assert max(get_partition_sizes(joined_df)) < 7000
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            skewed_df.join(lookup_df, "key", how)
        )


def test_salted_multiway_join_handles_mixed_key_types(spark, tiny_tasks):
    bigint_df = make_skewed_df(spark, 30, "a")
    int_df = make_skewed_df(spark, 30, "b").withColumn("key", col("key").cast("int"))
    assert collect_sorted_rows(
        salted_multiway_join([bigint_df, int_df], "key")
    ) == collect_sorted_rows(bigint_df.join(int_df, "key"))


def test_lookup_join_on_aggregate_triggers_aqe_skew_join_unlike_plain_join(spark):
    with scoped_settings(spark, SMALL_CLUSTER_CONF):
        skewed_df = make_skewed_df(spark, 60_000)
        counts_df = skewed_df.groupBy("key").count()
        assert "skew=true" not in get_executed_plan(skewed_df.join(counts_df, "key"))
        assert "skew=true" in get_executed_plan(
            lookup_join(skewed_df, counts_df, ["key"])
        )


def test_traversal_triggers_aqe_skew_join_for_high_degree_node(spark):
    with scoped_settings(spark, SMALL_CLUSTER_CONF):
        edges_df = (
            make_skewed_df(spark, 60_000)
            .toDF("src", "dst")
            .union(spark.sql("SELECT -1, 0"))
        )
        assert "skew=true" in get_executed_plan(
            compute_shortest_distances(
                spark.range(-5, 0).selectExpr("id", "id AS node"), edges_df, 2
            )
        )


@pytest.mark.parametrize("keys", [["key"], []], ids=["by key", "whole table"])
def test_ordered_groups_match_window_functions(spark, tiny_tasks, keys):
    skewed_df = make_skewed_df(spark, 300, "position").withColumn(
        "value", expr("nullif(position % 7, 0)")
    )
    value = col("value")
    predicate = expr("position NOT BETWEEN 60 AND 200")
    window = Window.partitionBy(*keys).orderBy("position")
    groups = OrderedGroups.of(skewed_df, keys, ["position"])
    assert (
        groups.sliced.groupBy(*keys, "_slice").count().agg(F.max("count")).first()[0]
        < 60
    )

    actual = (
        groups.with_previous("before", value).where(predicate).with_next("after", value)
    )
    actual = actual.with_running_total("total", col("position"))
    expected_df = skewed_df.withColumn("before", lag(value).over(window)).where(
        predicate
    )
    expected_df = expected_df.withColumns(
        {"after": lead(value).over(window), "total": F.sum("position").over(window)}
    )
    assert collect_sorted_rows(actual.rows) == collect_sorted_rows(expected_df)


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    top_df = top_n_per_group(
        make_skewed_df(spark, 300), ["key"], [desc("value")], 2, "rank"
    )
    assert collect_sorted_rows(top_df.where("key = 0"), "rank", "value") == [
        (1, 297),
        (2, 294),
    ]
    assert "row_number(), 2, Partial" in get_executed_plan(top_df)


def test_get_sorted_page_avoids_full_sort(spark):
    page_df = get_sorted_page(
        make_skewed_df(spark, 300), [desc("value")], page=2, size=3
    )
    assert [row.value for row in page_df.collect()] == [293, 292, 291]
    assert "TakeOrderedAndProject" in get_executed_plan(page_df)


@pytest.mark.parametrize(
    ("size", "is_spread"), [(10, False), (10**6, True), (10**12, False)]
)
def test_repartition_small_scan_skips_tiny_and_large_inputs(spark, size, is_spread):
    scan_df = spark.range(size)
    assert (repartition_small_scan(scan_df) is not scan_df) == is_spread
