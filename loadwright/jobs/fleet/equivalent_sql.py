"""DuckDB SQL equivalents of the fleet jobs."""

from loadwright.jobs.fleet.reporting import REPLICA_COLUMNS

_TIMESTAMP_TEMPLATE = (
    "replace(strftime({0}, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '') AS {0}"
)
_BOOLEAN_TEMPLATE = "CASE {0} WHEN true THEN 'True' WHEN false THEN 'False' END AS {0}"
_FORMATTED_ROUTES = f"""
SELECT * REPLACE (
    {_TIMESTAMP_TEMPLATE.format("created_timestamp")}, {_TIMESTAMP_TEMPLATE.format("updated_timestamp")},
    {_TIMESTAMP_TEMPLATE.format("audit_load_dtm")}, {_BOOLEAN_TEMPLATE.format("carryallow")}, {_BOOLEAN_TEMPLATE.format("route_start_lock")}
) FROM customer_rcp
"""

ROUTES_AS_TEXT = f"""
SELECT coalesce(COLUMNS(*)::VARCHAR, 'None')
FROM (SELECT {", ".join(REPLICA_COLUMNS)} FROM ({_FORMATTED_ROUTES}))
"""

TICKET_ROUTE_PAIRS = f"""
SELECT coalesce(COLUMNS(*)::VARCHAR, 'None') FROM (
    SELECT org_grp_cd, org_grp_nm, site_cd, event_name, customer_name, waste_type, disposal_name,
           cust_srvc_site, mkt_area_name, vehicle_id, updated_timestamp, created_timestamp
    FROM truck_tickets JOIN ({_FORMATTED_ROUTES}) USING (site_cd)
)
"""

_LATEST_PER_KEY_TEMPLATE = """
SELECT * FROM customer_rcp
QUALIFY row_number() OVER (PARTITION BY {} ORDER BY updated_timestamp DESC NULLS LAST, audit_id DESC) = 1
"""

LATEST_TRANSACTIONS = f"""
SELECT transaction_id, audit_id, site_cd, route_id, vehicle_id, driver_id, vehicle_status,
       maintenance_status, updated_by_event, updated_timestamp, audit_load_dtm
FROM ({_LATEST_PER_KEY_TEMPLATE.format("transaction_id")})
"""

VEHICLE_STATUS = f"""
SELECT vehicle_id, audit_id, site_cd, route_id, vehicle_status, maintenance_status, return_service_date,
       updated_timestamp
FROM ({_LATEST_PER_KEY_TEMPLATE.format("vehicle_id")}) WHERE vehicle_id IS NOT NULL
"""

SITE_SUMMARY = f"""
SELECT site_cd, count(ticket_no) AS ticket_count, count(DISTINCT customer_name) AS ticket_customers,
       count(transaction_id) AS route_count, count(DISTINCT vehicle_id) AS vehicle_count,
       count(*) FILTER (vehicle_status = 'DOWN') AS down_routes,
       avg(route_efficiency_at_route_start) AS avg_efficiency
FROM (SELECT DISTINCT * FROM truck_tickets UNION ALL BY NAME ({_LATEST_PER_KEY_TEMPLATE.format("transaction_id")}))
WHERE site_cd IS NOT NULL GROUP BY site_cd
"""

DOWNTIME_PERIODS = """
WITH reports AS (
    SELECT *, lead(updated_timestamp) OVER in_order AS next_at, row_number() OVER in_order AS position,
           count(*) FILTER (vehicle_status <> 'DOWN') OVER in_order AS island
    FROM (SELECT DISTINCT vehicle_id, updated_timestamp, audit_id, vehicle_status FROM customer_rcp)
    WHERE COLUMNS(*) IS NOT NULL
    WINDOW in_order AS (PARTITION BY vehicle_id ORDER BY updated_timestamp, audit_id)
)
SELECT vehicle_id, (row_number() OVER (PARTITION BY vehicle_id ORDER BY island))::INTEGER AS spell_no,
       min(updated_timestamp) AS down_from, last(next_at ORDER BY position) AS back_at,
       count(*) AS report_count
FROM reports WHERE vehicle_status = 'DOWN' GROUP BY vehicle_id, island
"""
