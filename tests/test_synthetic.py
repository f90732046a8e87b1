"""Tests for synthetic customer generation and LLM response parsing. All responses and contact details are fictitious."""

import re
import uuid
from bisect import bisect_right
from collections import Counter, defaultdict
from datetime import date
from statistics import correlation, mean

import pytest

from loadwright.errors import MissingInputError, SpecError
from loadwright.jobs.customers import domain
from loadwright.jobs.customers.versions import read_customers
from loadwright.jobs.retail.equivalent_sql import strict_date_sql
from loadwright.jobs.synthetic.lookalikes import (
    IDENTIFIER_COLUMNS,
    learned_sample_customers,
    lookalike_customers,
)
from loadwright.jobs.synthetic.population import (
    SUMMARY_EXPRESSIONS,
    GENERATION_STAGES,
    SyntheticDataGenerator,
    source_population,
)
from loadwright.jobs.synthetic.replies import sample_records_load
from loadwright.session import ROWS_PER_TASK, scoped_settings
from loadwright.sources.csv_files import read_with_inferred_schema
from loadwright.sources.tables import read_table
from tests.odd_rows import EARLY
from tests.support import query, collect_sorted_rows, write_source

VALID_CUSTOMERS_SQL = f"""
SELECT customer_status, loyalty_points, join_date FROM crm_customers
WHERE customer_status IN ('Active', 'Inactive', 'Pending') AND loyalty_points BETWEEN 0 AND 5000
  AND {strict_date_sql("join_date")} IS NOT NULL
"""


def compute_ks_statistic(sample_a, sample_b):
    """Return the two-sample Kolmogorov-Smirnov statistic: the maximum distance between the empirical CDFs."""
    sample_a, sample_b = sorted(sample_a), sorted(sample_b)
    return max(
        abs(
            bisect_right(sample_a, x) / len(sample_a)
            - bisect_right(sample_b, x) / len(sample_b)
        )
        for x in sample_a + sample_b
    )


def test_generated_data_is_valid_and_uniform_with_referential_integrity(
    spark, sample_source, warehouse
):
    rows_by_entity = defaultdict(list)
    for row in source_population(spark, sample_source, warehouse.root.path).collect():
        rows_by_entity[row.table_name].append(row)
    ((row_count,),) = query(sample_source, "SELECT count(*) FROM crm_customers")
    assert {
        entity: len(rows) for entity, rows in rows_by_entity.items()
    } == dict.fromkeys(SUMMARY_EXPRESSIONS, row_count)

    def get_values(entity, column):
        return [row[column] for row in rows_by_entity[entity]]

    ids = {
        row_id for entity in rows_by_entity for row_id in get_values(entity, "row_id")
    }
    assert len(ids) == 6 * row_count and all(
        str(uuid.UUID(row_id, version=4)) == row_id for row_id in ids
    )
    for parent, children in {
        "customers": GENERATION_STAGES[1],
        "orders": GENERATION_STAGES[2],
    }.items():
        for child in children:
            parent_ids = set(get_values(child, "parent_id"))
            assert parent_ids <= set(get_values(parent, "row_id"))
            assert len(parent_ids) == pytest.approx(0.632 * row_count, rel=0.07)

    start_months = {
        "customers": (2024, 1),
        "orders": (2025, 1),
        "payments": (2025, 7),
        "tickets": (2025, 7),
    }
    for entity, start_month in start_months.items():
        event_dates = get_values(entity, "event_date")
        assert (min(event_dates).timetuple()[:2], max(event_dates).timetuple()[:2]) == (
            start_month,
            (2025, 12),
        )
    assert Counter(get_values("orders", "label")) == dict.fromkeys(
        domain.ORDER_STATUSES, pytest.approx(row_count / 4, rel=0.2)
    )
    units = get_values("order_items", "units")
    prices = [float(price) for price in get_values("order_items", "amount")]
    assert set(units) == set(range(1, 11)) and 10 <= min(prices) and max(prices) <= 200
    assert (
        mean(prices) == pytest.approx(105, abs=6)
        and abs(correlation(units, prices)) < 0.1
    )

    for table in (table for stage in GENERATION_STAGES for table in stage.values()):
        stored_df = warehouse.table(table).read()
        assert stored_df.dtypes == read_table(spark, sample_source, table).dtypes
        assert stored_df.dropna().count() == row_count
    assert (
        warehouse.table("crm_customers")
        .read()
        .where("phone_number NOT RLIKE 'x[1-9][0-9]{2}$'")
        .isEmpty()
    )


def test_generated_data_depends_on_seed_not_partitioning(spark):
    def generate_orders(seed):
        return collect_sorted_rows(
            SyntheticDataGenerator(
                spark, {"customers": 5, "orders": 40}, seed, date(2025, 1, 31)
            ).orders()
        )

    baseline_rows = generate_orders(1)
    with scoped_settings(spark, {ROWS_PER_TASK: 7}):
        assert generate_orders(1) == baseline_rows != generate_orders(2)
    with pytest.raises(SpecError, match="without any customers"):
        SyntheticDataGenerator(
            spark, {"customers": 0, "orders": 1}, 1, date(2025, 1, 31)
        ).orders()


def test_source_population_appends_once_per_as_of_date(spark, empty_source, warehouse):
    for day in (1, 2, 2):
        options = dict(row_counts={"customers": 3}, as_of=date(2025, 1, day))
        source_population(spark, empty_source, warehouse.root.path, **options)
    ids = collect_sorted_rows(warehouse.table("crm_customers").read(), "customer_id")
    assert len(ids) == len(set(ids)) == 6


def test_synthetic_customers_match_source_distributions_without_leaking_identifiers(
    spark, sample_source, warehouse
):
    synthetic_rows = learned_sample_customers(
        spark, sample_source, warehouse.root.path
    ).collect()
    source_rows = query(sample_source, VALID_CUSTOMERS_SQL)
    assert (
        len({uuid.UUID(row.customer_id) for row in synthetic_rows})
        == len(synthetic_rows)
        == len(source_rows)
    )
    assert read_with_inferred_schema(
        spark, warehouse.stage("lookalike_customers").current().path
    ).count() == len(source_rows)
    for index, column in enumerate(["customer_status", "loyalty_points", "join_date"]):
        assert (
            compute_ks_statistic(
                [row[column] for row in synthetic_rows],
                [row[index] for row in source_rows],
            )
            < 0.06
        )

    identifier_rows = query(
        sample_source, f"SELECT {', '.join(IDENTIFIER_COLUMNS)} FROM crm_customers"
    )
    source_identifiers = {value for row in identifier_rows for value in row}
    for row in synthetic_rows:
        assert (
            None not in row
            and row.first_name
            and row.last_name
            and row.email.count("@") == 1
        )
        assert re.search(r"x[1-9][0-9]{2}$", row.phone_number) and date.fromisoformat(
            row.join_date
        )
        assert 0 <= row.loyalty_points <= 5000 and not source_identifiers & {
            row[column] for column in IDENTIFIER_COLUMNS
        }


def test_synthetic_customer_is_resampled_on_source_phone_number_collision(
    spark, odd_source
):
    customers_df = read_customers(spark, odd_source)
    baseline_rows = collect_sorted_rows(lookalike_customers(customers_df, seed=1))
    colliding_phone = baseline_rows[0][4]
    with_collision_df = customers_df.unionByName(
        spark.sql(f"SELECT '{colliding_phone}' AS phone_number"),
        allowMissingColumns=True,
    )
    resampled_rows = collect_sorted_rows(
        lookalike_customers(with_collision_df.repartition(3), seed=1)
    )
    assert len(resampled_rows) == len(baseline_rows) and set(baseline_rows) - set(
        resampled_rows
    ) == {baseline_rows[0]}
    assert colliding_phone not in {row[4] for row in resampled_rows}


def test_empty_training_data_fails_without_writing(spark, empty_source, warehouse):
    with pytest.raises(MissingInputError):
        learned_sample_customers(spark, empty_source, warehouse.root.path)
    assert not warehouse.root.exists()


def write_llm_responses(folder, *responses):
    file_metadata = dict(feed="sample", file_path="reply.txt", landed_at=EARLY)
    landed_files = [
        file_metadata | dict(file_id=n, file_text=text)
        for n, text in enumerate(responses)
    ]
    return write_source(folder, landed_files=landed_files)


def test_quarantines_invalid_responses_and_preserves_existing_rows(
    spark, warehouse, tmp_path
):
    source = write_llm_responses(
        tmp_path, 'Sure! [{"CustomerID": "a"}]', "No.", "[]", "[oops]"
    )
    for run_id in ("first", "second"):
        loaded_df = sample_records_load(
            spark, source, warehouse.root.path, run_id=run_id
        )
    assert collect_sorted_rows(loaded_df, "customer_id") == [("a",)] * 2
    assert collect_sorted_rows(
        read_with_inferred_schema(
            spark, warehouse.stage("sample_customers").current().path
        ),
        "customer_id",
    ) == [("a",)]
    quarantined_df = warehouse.quarantine("sample_replies").read_load("first")
    reasons = dict(collect_sorted_rows(quarantined_df, "file_text", "reason"))
    assert reasons == {
        "No.": "no_json",
        "[]": "no_records",
        "[oops]": "extraction_failed",
    }


def test_responses_with_no_records_fail_without_writing(spark, warehouse, tmp_path):
    with pytest.raises(MissingInputError):
        sample_records_load(
            spark,
            write_llm_responses(tmp_path / "source", "No.", "[]"),
            warehouse.root.path,
        )
    assert not any(path.is_file() for path in (tmp_path / "warehouse").rglob("*"))
