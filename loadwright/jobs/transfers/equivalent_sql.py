"""DuckDB SQL for the expected output of the transfer jobs."""

CUSTOMER_FULL = """
SELECT c.* EXCLUDE (inserted_at), a.* EXCLUDE (customer_id, inserted_at)
FROM crm_customers c JOIN customer_addresses a ON a.customer_id = c.customer_id
"""

ORDER_PAYMENTS = """
SELECT i.* EXCLUDE (inserted_at), o.* EXCLUDE (order_id, inserted_at), p.* EXCLUDE (order_id, inserted_at)
FROM order_items i
JOIN customer_orders o ON o.order_id = i.order_id
JOIN customer_payments p ON p.order_id = o.order_id
"""

CUSTOMER_TICKETS = """
SELECT t.* EXCLUDE (inserted_at), c.* EXCLUDE (customer_id, inserted_at)
FROM support_tickets t JOIN crm_customers c ON c.customer_id = t.customer_id
"""

EMPTY_TEXT_AS_NULL = (
    "SELECT CASE WHEN COLUMNS(*)::VARCHAR <> '' THEN COLUMNS(*) END FROM ({})"
)

STAGED_CUSTOMER_FULL = EMPTY_TEXT_AS_NULL.format(CUSTOMER_FULL)
STAGED_ORDER_PAYMENTS = EMPTY_TEXT_AS_NULL.format(ORDER_PAYMENTS)
STAGED_CUSTOMER_TICKETS = EMPTY_TEXT_AS_NULL.format(CUSTOMER_TICKETS)

CUSTOMER_FULL_AS_TEXT = f"SELECT * REPLACE (loyalty_points::VARCHAR AS loyalty_points) FROM ({CUSTOMER_FULL})"

ORDER_PAYMENTS_ROUNDED = f"""
SELECT * REPLACE (
    round(price_per_item)::DECIMAL(10,0) AS price_per_item,
    round(total_amount)::DECIMAL(10,0) AS total_amount,
    round(payment_amount)::DECIMAL(10,0) AS payment_amount
) FROM ({ORDER_PAYMENTS})
"""

_NO_LOSS_COUNTS = "0::BIGINT, 0::BIGINT"
_ROUNDING_LOSS_COUNTS = """
    count(*) FILTER (abs(round({0})) >= 1e10), count(*) FILTER (abs(round({0})) < 1e10 AND round({0}) <> {0})
"""
_LAKEHOUSE_TYPES = {
    "quantity": ("int", _NO_LOSS_COUNTS),
    **dict.fromkeys(
        ["price_per_item", "total_amount", "payment_amount"],
        ("decimal(10,0)", _ROUNDING_LOSS_COUNTS),
    ),
    **dict.fromkeys(
        """order_item_id order_id product_name customer_id order_date order_status payment_id payment_date
           payment_method""".split(),
        ("string", _NO_LOSS_COUNTS),
    ),
}
_LOSSES = " UNION ALL ".join(
    f"SELECT '{name}', '{data_type}', count({name}), {loss_counts_sql.format(name)} FROM extracted"
    for name, (data_type, loss_counts_sql) in _LAKEHOUSE_TYPES.items()
)

ROUNDING_LOSSES = f"""
WITH extracted AS MATERIALIZED ({ORDER_PAYMENTS})
SELECT * FROM ({_LOSSES}) losses(column_name, declared_type, value_count, failing_values, altered_values)
"""
