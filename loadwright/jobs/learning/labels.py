"""Impute missing ticket issue types and product categories with text classification."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    isnotnull,
    length,
    lit,
    struct,
    when,
)

from loadwright.jobs.customers.domain import ISSUE_TYPES
from loadwright.jobs.retail.schema import typed_sales
from loadwright.operators.batches import timestamp_ntz_literal
from loadwright.operators.classification import TextClassifier
from loadwright.scratch import snapshot
from loadwright.sources.tables import read_table
from loadwright.warehouse import Warehouse

log = logging.getLogger(__name__)

# Product names whose length is a multiple of this are held out for model evaluation.
HOLDOUT_NAME_LENGTH = 5


def build_ticket_examples(tickets: DataFrame, test_from: datetime) -> DataFrame:
    """Return deduplicated tickets with a validated `known_issue` and a `split`. The test set starts at `test_from`."""
    label = when(col("issue_type").isin(*ISSUE_TYPES), col("issue_type"))
    split = _assign_split(label, col("inserted_at") >= timestamp_ntz_literal(test_from))
    return tickets.select(
        "ticket_id", split, label.alias("known_issue"), "description"
    ).distinct()


def build_product_examples(sales: DataFrame) -> DataFrame:
    """Return each product name with its `split`, most frequent category and count of uncategorised rows."""
    category = col("category")
    most_frequent = F.min(when(category.isNotNull(), struct(-col("count"), category)))[
        "category"
    ]
    products = (
        sales.where("product_name IS NOT NULL")
        .groupBy("product_name", "category")
        .count()
        .groupBy("product_name")
        .agg(
            most_frequent.alias("known_category"),
            expr("sum(if(category IS NULL, count, 0)) AS missing_rows"),
        )
    )
    split = _assign_split(
        col("known_category"), length("product_name") % HOLDOUT_NAME_LENGTH == 0
    )
    return products.select("product_name", split, "known_category", "missing_rows")


def fill_categories(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Fill null categories with the product's known category, else the predicted one, and add `category_source`."""
    source = when(isnotnull("known_category"), "known").when(
        isnotnull("predicted_category"), "predicted"
    )
    imputed_sales = (
        sales.where("category IS NULL")
        .join(
            products.select("product_name", "known_category", "predicted_category"),
            "product_name",
            "left",
        )
        .withColumn("category", coalesce("known_category", "predicted_category"))
        .select(*sales.columns, source)
    )
    return (
        sales.where("category IS NOT NULL")
        .withColumn("category_source", lit("given"))
        .union(imputed_sales)
    )


def compute_holdout_accuracy(
    predictions: DataFrame, label_col: str, prediction_col: str
) -> float | None:
    """Return the accuracy on the `test` split, or None if it is empty."""
    is_correct = (col(label_col) == col(prediction_col)).cast("double")
    return predictions.where("split = 'test'").agg(avg(is_correct)).first()[0]


def ticket_issue_classifier(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    test_from: datetime = datetime(2025, 9, 1),
    train: bool = True,
) -> DataFrame:
    """Train a classifier on ticket descriptions, or load the saved model, and predict every ticket's issue type."""
    examples = build_ticket_examples(
        read_table(spark, source_dir, "support_tickets"), test_from
    )
    warehouse = Warehouse(spark, warehouse_dir)
    return _classify(warehouse, "issue", examples, "description", train).drop(
        "description"
    )


def retail_category_imputation(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    train: bool = True,
) -> DataFrame:
    """Train a classifier on product names, or load the saved model, and impute missing sales categories.

    Returns one row per product. The imputed sales are written to `retail_sales_categorised`.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    sales = typed_sales(spark, source_dir).drop("sale_month")
    products = _classify(
        warehouse, "category", build_product_examples(sales), "product_name", train
    )
    warehouse.table("retail_sales_categorised").replace(
        fill_categories(sales, products)
    )
    return products


def _assign_split(label: Column, is_holdout: Column) -> Column:
    return (
        when(label.isNull(), "unlabelled")
        .when(is_holdout, "test")
        .otherwise("train")
        .alias("split")
    )


def _classify(
    warehouse: Warehouse, label: str, examples: DataFrame, text_col: str, train: bool
) -> DataFrame:
    """Write `examples` with a `predicted_<label>` column and log the holdout accuracy against `known_<label>`."""
    label_col = f"known_{label}"
    prediction_col = f"predicted_{label}"
    examples_snapshot = snapshot(examples)
    if train:
        classifier = TextClassifier.train(
            examples_snapshot.rows.where("split = 'train'"), text_col, label_col
        )
        classifier.save(warehouse.model(label))
    else:
        classifier = TextClassifier.load(warehouse.model(label))
    table = warehouse.table(f"{label}_predictions")
    table.replace(classifier.predict(examples_snapshot.rows, text_col, prediction_col))
    examples_snapshot.discard()
    log.info(
        "accuracy of the %s model on test rows: %s",
        label,
        compute_holdout_accuracy(table.read(), label_col, prediction_col),
    )
    return table.read()
