"""DuckDB reference queries for the customer jobs."""

from loadwright.jobs.customers.domain import ATTRIBUTES
from loadwright.jobs.retail.equivalent_sql import strict_date_sql

_ATTRIBUTES = ", ".join(ATTRIBUTES)
_ATTRIBUTES_DESC = ", ".join(f"{name} DESC NULLS LAST" for name in ATTRIBUTES)
_CURRENT_CUSTOMERS_TEMPLATE = f"""
SELECT * FROM crm_customers WHERE customer_id IS NOT NULL AND {{}}
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY inserted_at DESC, {_ATTRIBUTES_DESC}) = 1
"""

CURRENT_CUSTOMERS = _CURRENT_CUSTOMERS_TEMPLATE.format("true")

CUSTOMER_VERSIONS = f"""
WITH sightings AS (
    SELECT *, to_json(struct_pack({_ATTRIBUTES}))::VARCHAR AS state
    FROM crm_customers WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, inserted_at ORDER BY {_ATTRIBUTES_DESC}) = 1
), changes AS (
    SELECT * FROM sightings
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY inserted_at)
)
SELECT customer_id, (row_number() OVER in_order)::INTEGER AS version_no, {_ATTRIBUTES},
       inserted_at AS valid_from, lead(inserted_at) OVER in_order AS valid_to, valid_to IS NULL AS is_current
FROM changes WINDOW in_order AS (PARTITION BY customer_id ORDER BY inserted_at)
"""

_CHANGED_ATTRIBUTES = ", ".join(
    f"CASE WHEN o.{name} IS DISTINCT FROM n.{name} THEN '{name}' END"
    for name in ATTRIBUTES
)

CHANGED_CUSTOMERS = f"""
SELECT n.customer_id, if(o.customer_id IS NULL, 'added', 'changed') AS change_type,
       if(o.customer_id IS NULL, NULL, concat_ws(',', {_CHANGED_ATTRIBUTES})) AS changed_columns,
       n.* EXCLUDE (customer_id, inserted_at)
FROM ({CURRENT_CUSTOMERS}) n
LEFT JOIN ({_CURRENT_CUSTOMERS_TEMPLATE.format("inserted_at < TIMESTAMP '2025-07-01'")}) o ON o.customer_id = n.customer_id
WHERE changed_columns IS DISTINCT FROM ''
"""

CUSTOMER_OVERVIEW = f"""
SELECT customer_id, customer_status, loyalty_points,
       (SELECT count(*) FROM customer_addresses a WHERE a.customer_id = c.customer_id) AS address_count,
       (SELECT count(*) FROM customer_orders o WHERE o.customer_id = c.customer_id) AS order_count,
       (SELECT coalesce(sum(total_amount), 0) FROM customer_orders o
        WHERE o.customer_id = c.customer_id)::DECIMAL(22,2) AS ordered_amount,
       (SELECT coalesce(sum(payment_amount), 0)
        FROM customer_orders o JOIN (SELECT DISTINCT * FROM customer_payments) USING (order_id)
        WHERE o.customer_id = c.customer_id)::DECIMAL(22,2) AS paid_amount,
       (SELECT max({strict_date_sql("order_date")}) FROM customer_orders o
        WHERE o.customer_id = c.customer_id) AS last_order_date,
       (SELECT count(DISTINCT ticket_id) FROM support_tickets t
        WHERE t.customer_id = c.customer_id) AS ticket_count,
       (SELECT count(DISTINCT ticket_id) FROM support_tickets t
        WHERE t.customer_id = c.customer_id AND resolution_status IN ('Open', 'Pending')) AS open_tickets
FROM ({CURRENT_CUSTOMERS}) c
"""

ENRICHED_TICKETS = f"""
SELECT DISTINCT t.* EXCLUDE (inserted_at), {_ATTRIBUTES}
FROM support_tickets t JOIN ({CURRENT_CUSTOMERS}) c ON c.customer_id = t.customer_id
"""

IDENTITY_CLUSTERS = """
WITH RECURSIVE keyed AS (
    SELECT customer_id,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS mail,
           regexp_replace(regexp_extract(phone_number, '^[^xX]*'), '[^0-9]', '', 'g') AS phone
    FROM crm_customers WHERE customer_id IS NOT NULL
), links(one, other) AS (
    SELECT a.customer_id, b.customer_id FROM keyed a JOIN keyed b USING (mail) WHERE mail LIKE '%@%'
    UNION SELECT a.customer_id, b.customer_id FROM keyed a JOIN keyed b USING (phone) WHERE length(phone) >= 7
), connected(customer_id, member) AS (
    SELECT customer_id, customer_id FROM keyed
    UNION SELECT customer_id, other FROM connected JOIN links ON one = member
)
SELECT customer_id, min(member) AS cluster_id, count(*) AS cluster_size FROM connected GROUP BY customer_id
"""
