"""Tests for the ML jobs: holdout accuracy, absence of data leakage, and scoring with saved models."""

from collections import Counter
from datetime import date, datetime, timedelta
from statistics import mean, median

from pyspark.sql.functions import expr, translate

from loadwright.jobs.customers.domain import ISSUE_TYPES
from loadwright.jobs.learning.labels import (
    compute_holdout_accuracy,
    retail_category_imputation,
    ticket_issue_classifier,
)
from loadwright.jobs.learning.semantics import (
    column_semantic_tagging,
    infer_semantic_tags,
)
from loadwright.jobs.learning.volumes import learned_volume_thresholds
from loadwright.jobs.retail.equivalent_sql import TYPED_SALES
from loadwright.jobs.synthetic.lookalikes import lookalike_customers
from loadwright.operators.classification import TextClassifier
from loadwright.sources.tables import read_table, read_tables
from tests.odd_rows import EARLY, LATE
from tests.support import (
    assert_same_as_sql,
    make_df,
    query,
    collect_sorted_rows,
    write_source,
)

KNOWN_CATEGORIES_SQL = f"""
SELECT product_name, first(category ORDER BY category IS NULL, n DESC, category) AS known_category,
       coalesce(sum(n) FILTER (category IS NULL), 0)::BIGINT AS missing_rows,
       CASE WHEN known_category IS NULL THEN 'unlabelled' WHEN length(product_name) % 5 = 0 THEN 'test'
            ELSE 'train' END AS split
FROM (SELECT product_name, category, count(*) AS n FROM ({TYPED_SALES}) GROUP BY ALL)
WHERE product_name IS NOT NULL GROUP BY product_name
"""


def test_issue_classifier_fits_on_training_split_only(
    spark, sample_source, warehouse, tmp_path
):
    predictions_df = ticket_issue_classifier(spark, sample_source, warehouse.root.path)
    assert (
        compute_holdout_accuracy(predictions_df, "known_issue", "predicted_issue")
        >= 0.8
    )
    predictions = collect_sorted_rows(predictions_df, "ticket_id", "predicted_issue")
    ticket_ids = query(
        sample_source, "SELECT DISTINCT ticket_id FROM support_tickets ORDER BY 1"
    )
    assert [row[:1] for row in predictions] == ticket_ids
    assert {issue for _, issue in predictions} == set(ISSUE_TYPES)

    relabelled_issue = expr(
        "if(inserted_at < TIMESTAMP_NTZ '2025-09-01', issue_type, 'Other')"
    )
    tickets_df = read_table(spark, sample_source, "support_tickets")
    mixed_case_description = translate("description", "aeiou", "AEIOU")
    tickets_df = tickets_df.withColumns(
        {"issue_type": relabelled_issue, "description": mixed_case_description}
    )
    tickets_df.write.parquet(f"{tmp_path}/support_tickets.parquet")
    for train in (False, True):
        rerun_df = ticket_issue_classifier(
            spark, str(tmp_path), warehouse.root.path, train=train
        )
        assert (
            collect_sorted_rows(rerun_df, "ticket_id", "predicted_issue") == predictions
        )


def test_issue_classifier_predicts_null_without_training_data_and_fits_one_empty_ticket(
    spark, tmp_path
):
    non_training_tickets = [
        dict(ticket_id="a", issue_type="billing", inserted_at=EARLY),
        dict(ticket_id="b", issue_type="Other", inserted_at=LATE),
    ]
    untrained_df = ticket_issue_classifier(
        spark, write_source(tmp_path / "none", support_tickets=non_training_tickets)
    )
    assert collect_sorted_rows(untrained_df) == [
        ("a", "unlabelled", None, None),
        ("b", "test", "Other", None),
    ]
    training_ticket = dict(ticket_id="c", issue_type="Billing", inserted_at=EARLY)
    trained_df = ticket_issue_classifier(
        spark,
        write_source(
            tmp_path / "one", support_tickets=[*non_training_tickets, training_ticket]
        ),
    )
    assert collect_sorted_rows(trained_df, "predicted_issue") == [("Billing",)] * 3


def test_imputes_categories_from_product_names_without_overwriting_existing_values(
    spark, sample_source, warehouse
):
    products_df = retail_category_imputation(spark, sample_source, warehouse.root.path)
    assert (
        compute_holdout_accuracy(products_df, "known_category", "predicted_category")
        >= 0.8
    )
    known_df = products_df.select(
        "product_name", "known_category", "missing_rows", "split"
    )
    assert_same_as_sql(known_df, sample_source, KNOWN_CATEGORIES_SQL)

    imputed_df = warehouse.table("retail_sales_categorised").read()
    original_df = imputed_df.withColumn(
        "category", expr("if(category_source = 'given', category, NULL)")
    )
    original_sql = f"SELECT * EXCLUDE (sale_month) FROM ({TYPED_SALES})"
    assert_same_as_sql(original_df.drop("category_source"), sample_source, original_sql)
    assert imputed_df.where("category IS NULL AND product_name IS NOT NULL").isEmpty()
    assert {"known", "predicted"} < {
        source for (source,) in collect_sorted_rows(imputed_df, "category_source")
    }


def test_volume_bounds_capture_weekly_seasonality(spark, sample_source, warehouse):
    days = learned_volume_thresholds(
        spark, sample_source, warehouse.root.path
    ).collect()
    days_in_2025 = [day for day in days if day.load_date.year == 2025]
    assert mean(day.passed for day in days_in_2025) >= 0.85
    assert (
        median(
            abs(day.expected_rows - day.actual_rows) / max(day.actual_rows, 1)
            for day in days_in_2025
        )
        <= 0.12
    )
    assert not max(days_in_2025, key=lambda day: day.actual_rows).passed
    rescored_df = learned_volume_thresholds(
        spark, sample_source, warehouse.root.path, train=False
    )
    assert sorted(rescored_df.collect()) == sorted(days)


def test_volume_check_covers_every_day_with_valid_bounds(spark, any_source):
    daily_counts_sql = "SELECT inserted_at::DATE AS day, count(*) FROM raw_retail_sales WHERE day >= '2025-10-01' GROUP BY 1"
    daily_counts = dict(query(any_source, daily_counts_sql))
    quarter_dates = [date(2025, 10, 1) + timedelta(days=n) for n in range(92)]
    days = learned_volume_thresholds(spark, any_source).collect()
    assert sorted(day[:2] for day in days) == sorted(
        (dict.fromkeys(quarter_dates, 0) | daily_counts).items()
    )
    for day in days:
        assert 0 <= day.expected_rows / 2 <= day.lower_bound <= day.expected_rows
        assert day.expected_rows <= day.upper_bound <= 2 * day.expected_rows
        assert day.passed == (day.lower_bound <= day.actual_rows <= day.upper_bound)


def test_volume_spikes_and_drops_fail_without_affecting_bounds(spark, tmp_path):
    history = [
        dict(inserted_at=datetime(2025, 9, 30, 23, 59) - timedelta(days=n))
        for n in range(60)
    ] * 10
    holdout_rows = [
        dict(inserted_at=datetime(2025, 10, day))
        for day in [1] * 500 + [2] * 10 + [3] * 2
    ]
    baseline_df = learned_volume_thresholds(
        spark, write_source(tmp_path / "calm", raw_retail_sales=history)
    )
    anomalous_df = learned_volume_thresholds(
        spark,
        write_source(tmp_path / "eventful", raw_retail_sales=history + holdout_rows),
    )
    assert collect_sorted_rows(anomalous_df.where("passed"), "load_date") == [
        (date(2025, 10, 2),)
    ]
    assert collect_sorted_rows(
        baseline_df.drop("actual_rows", "passed")
    ) == collect_sorted_rows(anomalous_df.drop("actual_rows", "passed"))


def test_every_column_gets_one_tag(spark, any_source):
    tags = column_semantic_tagging(spark, any_source).collect()
    assert Counter(
        Counter((tag.table_name, tag.column_name) for tag in tags).values()
    ) == {1: 9 + 8 + 12 + 38}
    tags_by_column = {
        tag.column_name: (tag.semantic_tag, tag.is_personal) for tag in tags
    }
    assert (tags_by_column["email"], tags_by_column["total_amount"]) == (
        ("email", True),
        ("amount", False),
    )


def test_infers_tags_from_values_when_column_names_are_uninformative(
    spark, sample_source, odd_source
):
    tables = read_tables(
        spark,
        sample_source,
        ["crm_customers", "customer_addresses", "raw_retail_sales"],
    )
    unseen_tables = read_tables(
        spark, odd_source, ["crm_customers", "customer_addresses", "customer_payments"]
    )
    customers_df = unseen_tables["crm_customers"].where("length(customer_id) = 36")
    tables["people"] = customers_df.select("email", "phone_number", "last_name").toDF(
        "a", "b", "c"
    )
    tables["places"] = (
        unseen_tables["customer_addresses"]
        .select("street", "postal_code")
        .toDF("d", "e")
    )
    tables["money"] = (
        unseen_tables["customer_payments"]
        .select("payment_date", "inserted_at")
        .toDF("f", "g")
    )
    tags_df = infer_semantic_tags(tables).where("length(column_name) = 1")
    assert dict(collect_sorted_rows(tags_df, "column_name", "semantic_tag")) == {
        "a": "email",
        "b": "phone",
        # Surnames are indistinguishable from city names by value, so no tag is inferred.
        "c": "unknown",
        "d": "street_address",
        "e": "postal_code",
        "f": "date",
        "g": "timestamp",
    }


def test_volume_bounds_use_history_older_than_one_year(spark, tmp_path):
    history = [
        dict(inserted_at=datetime(2024, 1, 1) + timedelta(days=n)) for n in range(60)
    ] * 10
    thresholds_df = learned_volume_thresholds(
        spark, write_source(tmp_path, raw_retail_sales=history)
    )
    assert {round(day.expected_rows) for day in thresholds_df.collect()} == {10}


def test_text_classifier_does_not_truncate_large_vocabulary(spark):
    training_df = spark.range(200_000).selectExpr(
        "concat('the w', id) AS name", "string(id % 2) AS label"
    )
    predictions_df = TextClassifier.train(training_df, "name", "label").predict(
        training_df, "name", "predicted"
    )
    assert predictions_df.where("label = predicted").count() == 200_000


def test_samples_every_name_shared_by_at_least_three_customers(spark):
    customers_df = spark.range(3 * 1_200 + 2).selectExpr(
        *(f"string(id) AS {name}" for name in ("customer_id", "email", "phone_number")),
        *(
            "'Ann' AS first_name",
            "concat('N', id DIV 3) AS last_name",
            "'2024-01-01' AS join_date",
        ),
        *("'Active' AS customer_status", "5 AS loyalty_points"),
    )
    sampled_names_df = (
        lookalike_customers(customers_df, seed=0, count=30_000)
        .select("last_name")
        .distinct()
    )
    assert {name for (name,) in sampled_names_df.collect()} == {
        f"N{n}" for n in range(1_200)
    }


def test_flags_emails_and_phones_as_pii_regardless_of_column_name(spark):
    # Synthetic contact details.
    rows = [
        (f"user{n}@mail.test", f"a.b{n}@mail.test", f"(555) 010-{n:04}", f"{n}.5")
        for n in range(20)
    ]
    schema = "contact_id string, login_name string, contact_no string, route_efficiency_at_start string"
    assert collect_sorted_rows(
        infer_semantic_tags({"t": make_df(spark, schema, rows)}),
        "column_name",
        "semantic_tag",
        "is_personal",
    ) == [
        ("contact_id", "email", True),
        ("contact_no", "phone", True),
        ("login_name", "email", True),
        ("route_efficiency_at_start", "measure", False),
    ]
