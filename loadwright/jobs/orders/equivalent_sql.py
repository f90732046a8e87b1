"""Equivalent DuckDB SQL for the order jobs."""

from loadwright.jobs.transfers.equivalent_sql import ORDER_PAYMENTS

DISTINCT_PAYMENTS = "SELECT DISTINCT * FROM customer_payments"

DISTINCT_COMBINATIONS = f"SELECT DISTINCT * FROM ({ORDER_PAYMENTS})"

COMBINATIONS_BY_RUN = """
SELECT i.* EXCLUDE (inserted_at), o.* EXCLUDE (order_id, inserted_at), p.* EXCLUDE (order_id, inserted_at),
       CASE WHEN greatest(i.inserted_at, o.inserted_at, p.inserted_at) < TIMESTAMP '2025-01-01' THEN 1
            WHEN greatest(i.inserted_at, o.inserted_at, p.inserted_at) < TIMESTAMP '2025-07-01' THEN 2
            ELSE 3 END AS run_no
FROM order_items i
JOIN customer_orders o ON o.order_id = i.order_id
JOIN customer_payments p ON p.order_id = o.order_id
"""

_PAID_PER_ORDER = f"SELECT order_id, sum(payment_amount) AS paid FROM ({DISTINCT_PAYMENTS}) GROUP BY order_id"

FANOUT_PER_ORDER = f"""
SELECT order_id, item_rows, joined_rows // item_rows AS payment_rows, joined_rows,
       coalesce(paid, 0)::DECIMAL(22,2) AS paid_amount,
       coalesce(joined_paid, 0)::DECIMAL(22,2) AS joined_paid_amount,
       (joined_paid_amount - paid_amount)::DECIMAL(22,2) AS overstated_amount
FROM (
    SELECT order_id, count(*) AS joined_rows, sum(payment_amount) AS joined_paid
    FROM ({ORDER_PAYMENTS}) GROUP BY order_id
)
JOIN (SELECT order_id, count(*) AS item_rows FROM order_items GROUP BY order_id) USING (order_id)
JOIN ({_PAID_PER_ORDER}) USING (order_id)
"""

RECONCILED_ORDERS = f"""
SELECT order_id, total_amount, coalesce(itemised, 0)::DECIMAL(32,2) AS items_amount,
       coalesce(paid, 0)::DECIMAL(22,2) AS paid_amount,
       (total_amount - paid_amount)::DECIMAL(22,2) AS balance, items_amount = total_amount AS items_match,
       CASE WHEN total_amount IS NULL THEN 'unknown' WHEN balance = 0 THEN 'settled'
            WHEN paid_amount = 0 THEN 'unpaid' WHEN balance > 0 THEN 'underpaid'
            ELSE 'overpaid' END AS payment_state
FROM customer_orders
LEFT JOIN (
    SELECT order_id, sum(quantity * price_per_item::DECIMAL(22,2)) AS itemised
    FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id
) USING (order_id)
LEFT JOIN ({_PAID_PER_ORDER}) USING (order_id)
"""
