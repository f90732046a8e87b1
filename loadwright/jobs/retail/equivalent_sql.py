"""DuckDB SQL equivalents of the retail jobs."""

TEXT_LIMITS = {
    "record_id": 50,
    "store_id": 20,
    "product_name": 200,
    "category": 100,
    "customer_id": 50,
    "sales_rep": 100,
    "sales_region": 50,
}
NUMBER_TYPES = {
    "quantity": (0, "INTEGER"),
    "unit_price": (2, "DECIMAL(10,2)"),
    "total_amount": (2, "DECIMAL(12,2)"),
}
FIELDS = """
    record_id sale_date store_id product_name category quantity unit_price total_amount customer_id
    sales_rep sales_region
""".split()


def strict_date_sql(column: str) -> str:
    is_iso_date = f"regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {column} >= '0001'"
    return f"CASE WHEN {is_iso_date} THEN TRY_CAST({column} AS DATE) END"


def is_missing_sql(column: str) -> str:
    return f"coalesce({column}, '') IN ('NULL', 'null', '')"


def typed_value_sql(column: str) -> str:
    """Return SQL that casts a column to its type, yielding null for missing values and invalid dates or numbers."""
    if column in TEXT_LIMITS:
        return f"CASE WHEN NOT {is_missing_sql(column)} THEN {column} END"
    if column not in NUMBER_TYPES:
        return strict_date_sql(column)
    scale, sql_type = NUMBER_TYPES[column]
    cast_expr = (
        f"TRY_CAST(round(TRY_CAST({column} AS DECIMAL(38,20)), {scale}) AS {sql_type})"
    )
    return f"CASE WHEN {_is_number_sql(column)} THEN {cast_expr} END"


def rejection_reason_sql(column: str) -> str:
    """Return SQL that yields a column's rejection reason, or null if the value is valid."""
    if column in TEXT_LIMITS:
        when_clauses = f"WHEN length({column}) > {TEXT_LIMITS[column]} THEN 'too_long'"
    elif column in NUMBER_TYPES:
        when_clauses = f"WHEN NOT {_is_number_sql(column)} THEN 'bad_number' WHEN {typed_value_sql(column)} IS NULL THEN 'overflow'"
    else:
        when_clauses = f"WHEN {typed_value_sql(column)} IS NULL THEN 'bad_date'"
    return f"CASE WHEN {is_missing_sql(column)} THEN NULL {when_clauses} END"


def _is_number_sql(column: str) -> str:
    return rf"regexp_full_match({column}, '-?[0-9]+(\.[0-9]+)?')"


TYPED_FIELDS = ", ".join(f"{typed_value_sql(name)} AS {name}" for name in FIELDS)
REJECTION_REASONS = (
    "concat_ws(',', "
    + ", ".join(f"'{name}:' || {rejection_reason_sql(name)}" for name in FIELDS)
    + ")"
)
_TOTALS = """
    coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(total_amount), 0)::DECIMAL(22,2) AS revenue
"""

VALID_SALES = (
    f"SELECT {TYPED_FIELDS} FROM raw_retail_sales WHERE {REJECTION_REASONS} = ''"
)

TYPED_SALES = f"""
SELECT *, strftime(sale_date, '%Y-%m') AS sale_month
FROM (SELECT {TYPED_FIELDS}, inserted_at FROM raw_retail_sales WHERE {REJECTION_REASONS} = '')
"""

REJECTED_SALES = f"SELECT *, {REJECTION_REASONS} AS reasons FROM raw_retail_sales WHERE reasons <> ''"

STORE_RECONCILIATION = f"""
SELECT store_id, count(*) AS source_rows, count(*) FILTER (loaded) AS target_rows,
       count(*) FILTER (NOT loaded) AS missing_rows,
       coalesce(sum(total_amount), 0)::DECIMAL(22,2) AS source_amount,
       coalesce(sum(total_amount) FILTER (loaded), 0)::DECIMAL(22,2) AS target_amount,
       coalesce(sum(total_amount) FILTER (NOT loaded), 0)::DECIMAL(22,2) AS missing_amount
FROM (SELECT {TYPED_FIELDS}, {REJECTION_REASONS} = '' AS loaded FROM raw_retail_sales) GROUP BY store_id
"""

SALES_ROLLUP = f"""
SELECT ['month', 'store', 'region', 'total'][1 + bit_count(grouping(sales_region, store_id, sale_month))] AS grain,
       sales_region, store_id, sale_month, count(*) AS row_count, {_TOTALS},
       count(DISTINCT customer_id) AS customers
FROM ({TYPED_SALES}) GROUP BY ROLLUP (sales_region, store_id, sale_month)
"""

REP_RANKING = f"""
SELECT * EXCLUDE (units),
       (rank() OVER (PARTITION BY store_id, sale_month ORDER BY revenue DESC))::INTEGER AS revenue_rank,
       revenue / nullif(sum(revenue) OVER (PARTITION BY store_id, sale_month), 0) AS revenue_share
FROM (SELECT store_id, sale_month, sales_rep, count(*) AS row_count, {_TOTALS} FROM ({TYPED_SALES}) GROUP BY ALL)
WHERE COLUMNS(*) IS NOT NULL
"""

TOP_PRODUCTS = f"""
SELECT sales_region, sale_month, (row_number() OVER by_revenue)::INTEGER AS product_rank, product_name,
       revenue, units
FROM (SELECT sales_region, sale_month, product_name, {_TOTALS} FROM ({TYPED_SALES}) GROUP BY ALL)
WHERE COLUMNS(*) IS NOT NULL
WINDOW by_revenue AS (PARTITION BY sales_region, sale_month ORDER BY revenue DESC, product_name)
QUALIFY product_rank <= 10
"""

DAILY_TOTALS = f"SELECT sale_date, store_id, count(*) AS row_count, {_TOTALS} FROM ({TYPED_SALES}) GROUP BY ALL"

MODEL_CONTROL_TOTALS = f"""
SELECT unnest([1, 2, 3, 4]) AS build_order,
       unnest(['employee_sales', 'product_month_sales', 'total_sales', 'product_models']) AS model,
       unnest([count(DISTINCT (sales_region, store_id, sale_month, sales_rep)),
               count(DISTINCT (category, product_name, sale_month)),
               count(DISTINCT (sales_region, sale_month)),
               count(DISTINCT (category, product_name))]) AS model_rows,
       count(*) AS row_count, {_TOTALS}
FROM ({TYPED_SALES})
"""
