"""Exact data quality audits for source tables that declare no constraints."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from loadwright.functions.conversions import parse_strict_date
from loadwright.functions.text import format_month
from loadwright.jobs.customers import domain
from loadwright.operators.profiling import (
    count_key_duplicates,
    count_orphans,
    per_table,
    profile_table,
    union_all,
)
from loadwright.sources.tables import read_tables
from loadwright.warehouse import Warehouse

Check = Callable[[str], Column]

PROFILED_TABLES = (
    "crm_customers",
    "customer_orders",
    "support_tickets",
    "raw_retail_sales",
    "customer_rcp",
)
KEYED_TABLES = (
    "crm_customers",
    "order_items",
    "customer_payments",
    "raw_retail_sales",
    "customer_rcp",
)

# Maps each parent table to its join key and the child tables that reference it.
FOREIGN_KEYS = {
    "crm_customers": (
        "customer_id",
        ("customer_addresses", "customer_orders", "support_tickets"),
    ),
    "customer_orders": ("order_id", ("order_items", "customer_payments")),
    "customer_rcp": ("site_cd", ("truck_tickets",)),
}

BUSINESS_DATES = {
    "customer_orders": "order_date",
    "customer_payments": "payment_date",
    "support_tickets": "ticket_date",
    "raw_retail_sales": "sale_date",
}
ON_TIME_DAYS = 1


def one_of(values: Sequence[str]) -> Check:
    return lambda name: col(name).isin(*values)


def within(bounds: tuple[int, int]) -> Check:
    return lambda name: col(name).between(*bounds)


def is_date(name: str) -> Column:
    return parse_strict_date(name).isNotNull()


DOMAIN_CHECKS: Mapping[str, Mapping[str, Check]] = {
    "crm_customers": {
        "customer_status": one_of(domain.CUSTOMER_STATUSES),
        "loyalty_points": within(domain.LOYALTY_POINTS_RANGE),
        "join_date": is_date,
    },
    "customer_orders": {
        "order_status": one_of(domain.ORDER_STATUSES),
        "total_amount": within(domain.ORDER_AMOUNT_RANGE),
        "order_date": is_date,
    },
    "order_items": {
        "quantity": within(domain.ITEM_QUANTITY_RANGE),
        "price_per_item": within(domain.ITEM_PRICE_RANGE),
    },
    "customer_payments": {
        "payment_method": one_of(domain.PAYMENT_METHODS),
        "payment_amount": within(domain.PAYMENT_AMOUNT_RANGE),
    },
    "support_tickets": {
        "issue_type": one_of(domain.ISSUE_TYPES),
        "resolution_status": one_of(domain.RESOLUTION_STATUSES),
    },
}


def domain_failures(rows: DataFrame, checks: Mapping[str, Check]) -> DataFrame:
    """Return the `row_id`, `column_name` and `value` of each non-null value that fails its check.

    The first column is used as the row ID.
    """
    failure_structs = [
        when(
            _fails_check(name, check),
            expr(f"struct('{name}' AS column_name, string({name}) AS value)"),
        )
        for name, check in checks.items()
    ]
    row_id = rows[0].cast("string").alias("row_id")
    return rows.select(row_id, inline(array(*failure_structs))).where(
        "column_name IS NOT NULL"
    )


def domain_counts(rows: DataFrame, checks: Mapping[str, Check]) -> DataFrame:
    """Count total, null and failing rows for each checked column. Nulls do not count as failures."""
    count_structs = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(isnull(name)).alias("null_rows"),
            count_if(_fails_check(name, check)).alias("failed_rows"),
        )
        for name, check in checks.items()
    ]
    return rows.agg(array(*count_structs).alias("counts")).select(inline("counts"))


def compute_arrival_lags(rows: DataFrame) -> DataFrame:
    """Summarize the lag in days from `business_date` to `inserted_at`, per `table_name` and business month.

    The exact 99th percentile is computed from a histogram with one row per distinct lag, regardless of input size.
    """
    group_columns = ["table_name", "business_month"]
    histogram_df = (
        rows.withColumn("business_date", parse_strict_date("business_date"))
        .groupBy(
            "table_name",
            format_month(col("business_date")).alias("business_month"),
            datediff(col("inserted_at").cast("date"), "business_date").alias("lag"),
        )
        .count()
        .dropna()
    )
    month_window = Window.partitionBy(*group_columns)
    lag = col("lag")
    reaches_p99 = 100 * F.sum("count").over(month_window.orderBy("lag")) >= 99 * F.sum(
        "count"
    ).over(month_window)
    return (
        histogram_df.withColumn("covers_99", reaches_p99)
        .groupBy(*group_columns)
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(lag > ON_TIME_DAYS, col("count")).otherwise(0)).alias(
                "late_rows"
            ),
            F.min(when(col("covers_99"), lag)).alias("p99_lag_days"),
            F.max(lag).alias("max_lag_days"),
        )
    )


def profile_tables(
    spark: SparkSession, source_dir: str, *, tables: Sequence[str] = PROFILED_TABLES
) -> DataFrame:
    """Profile extracts before loading: row count, plus each column's type, non-null count and null token count."""
    return per_table(read_tables(spark, source_dir, tables), profile_table)


def duplicate_key_audit(
    spark: SparkSession, source_dir: str, *, tables: Sequence[str] = KEYED_TABLES
) -> DataFrame:
    """Count exact duplicates and keys with conflicting rows, treating each table's first column as its primary key."""
    return per_table(
        read_tables(spark, source_dir, tables),
        lambda rows: count_key_duplicates(rows, rows.columns[0]),
    )


def referential_integrity_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the rows that the transfers' joins drop: null keys, orphans and parents without children."""
    table_names = [
        name
        for parent, (_, children) in FOREIGN_KEYS.items()
        for name in (parent, *children)
    ]
    tables = read_tables(spark, source_dir, table_names)
    return union_all(
        count_orphans(tables, parent, children, key)
        for parent, (key, children) in FOREIGN_KEYS.items()
    )


def value_domain_checks(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate the customer tables against their allowed values and ranges, and write failures to `failed_rows`."""
    tables = read_tables(spark, source_dir, DOMAIN_CHECKS)

    def audit_all_tables(
        audit_fn: Callable[[DataFrame, Mapping[str, Check]], DataFrame],
    ) -> DataFrame:
        return per_table(
            {name: audit_fn(df, DOMAIN_CHECKS[name]) for name, df in tables.items()}
        )

    Warehouse(spark, warehouse_dir).table("failed_rows").replace(
        audit_all_tables(domain_failures)
    )
    return audit_all_tables(domain_counts)


def load_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure arrival lag per source and business month, to help size the lookback window for loads."""
    dates_by_table = {
        name: df.select(col(BUSINESS_DATES[name]).alias("business_date"), "inserted_at")
        for name, df in read_tables(spark, source_dir, BUSINESS_DATES).items()
    }
    return compute_arrival_lags(per_table(dates_by_table))


def _fails_check(name: str, check: Check) -> Column:
    return isnotnull(name) & ~check(name)
