"""DuckDB SQL equivalents of the exact data quality metrics."""

from loadwright.jobs.retail.equivalent_sql import (
    FIELDS,
    is_missing_sql,
    strict_date_sql,
    rejection_reason_sql,
)

TABLE_PROFILES = " UNION ALL ".join(
    f"""
    SELECT table_name, column_name, ordinal_position AS column_no,
           CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END
               AS data_type,
           (SELECT count(*) FROM {table}) AS row_count, count(cell) AS non_null_count,
           count(*) FILTER (cell IN ('NULL', 'null', '')) AS token_count
    FROM information_schema.columns
    LEFT JOIN (
        UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM {table}) ON COLUMNS(*) INTO NAME column_name VALUE cell
    ) USING (column_name)
    WHERE table_name = '{table}' GROUP BY 1, 2, 3, 4
    """
    for table in (
        "crm_customers",
        "customer_orders",
        "support_tickets",
        "raw_retail_sales",
        "customer_rcp",
    )
)

KEY_DUPLICATES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) AS row_count, count(*) - count({key}) AS null_key_rows,
           count(DISTINCT {key}) AS distinct_keys,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows,
           (SELECT count({key}) FROM (
               SELECT {key} FROM (SELECT DISTINCT * FROM {table}) GROUP BY 1 HAVING count(*) > 1
           )) AS conflicting_keys,
           (SELECT coalesce(max(n), 0) FROM (SELECT count({key}) AS n FROM {table} GROUP BY {key}))
               AS max_rows_per_key
    FROM {table}
    """
    for table, key in (
        ("crm_customers", "customer_id"),
        ("order_items", "order_item_id"),
        ("customer_payments", "payment_id"),
        ("raw_retail_sales", "record_id"),
        ("customer_rcp", "transaction_id"),
    )
)

FOREIGN_KEY_VIOLATIONS = " UNION ALL ".join(
    f"""
    SELECT '{child}' AS child_table, '{parent}' AS parent_table, count(*) AS child_rows,
           count(*) - count({key}) AS null_key_rows,
           (SELECT count({key}) FROM {child} ANTI JOIN {parent} USING ({key})) AS orphan_rows,
           (SELECT count(DISTINCT {key}) FROM {parent} ANTI JOIN {child} USING ({key})) AS childless_parent_keys
    FROM {child}
    """
    for child, parent, key in (
        ("customer_addresses", "crm_customers", "customer_id"),
        ("customer_orders", "crm_customers", "customer_id"),
        ("support_tickets", "crm_customers", "customer_id"),
        ("order_items", "customer_orders", "order_id"),
        ("customer_payments", "customer_orders", "order_id"),
        ("truck_tickets", "customer_rcp", "site_cd"),
    )
)

DOMAIN_FAILURE_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_rows, count({column}) FILTER (({column} {predicate}) IS NOT TRUE) AS failed_rows
    FROM {table}
    """
    for table, column, predicate in (
        ("crm_customers", "customer_status", "IN ('Active', 'Inactive', 'Pending')"),
        ("crm_customers", "loyalty_points", "BETWEEN 0 AND 5000"),
        ("crm_customers", "join_date", f"= ({strict_date_sql('join_date')})::VARCHAR"),
        (
            "customer_orders",
            "order_status",
            "IN ('Placed', 'Shipped', 'Delivered', 'Cancelled')",
        ),
        ("customer_orders", "total_amount", "BETWEEN 10 AND 1000"),
        (
            "customer_orders",
            "order_date",
            f"= ({strict_date_sql('order_date')})::VARCHAR",
        ),
        ("order_items", "quantity", "BETWEEN 1 AND 10"),
        ("order_items", "price_per_item", "BETWEEN 10 AND 200"),
        (
            "customer_payments",
            "payment_method",
            "IN ('Credit Card', 'Online Wallet', 'Bank Transfer')",
        ),
        ("customer_payments", "payment_amount", "BETWEEN 10 AND 1000"),
        ("support_tickets", "issue_type", "IN ('Technical', 'Billing', 'Other')"),
        ("support_tickets", "resolution_status", "IN ('Open', 'Closed', 'Pending')"),
    )
)

ARRIVAL_LAGS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, strftime(day, '%Y-%m') AS business_month, count(*) AS row_count,
           count(*) FILTER (lag > 1) AS late_rows,
           list(lag ORDER BY lag)[(99 * count(*) + 99) // 100] AS p99_lag_days, max(lag) AS max_lag_days
    FROM (SELECT {strict_date_sql(date_column)} AS day, (inserted_at::DATE - day)::INTEGER AS lag FROM {table})
    WHERE day IS NOT NULL GROUP BY business_month
    """
    for table, date_column in (
        ("customer_orders", "order_date"),
        ("customer_payments", "payment_date"),
        ("support_tickets", "ticket_date"),
        ("raw_retail_sales", "sale_date"),
    )
)

COLUMN_SCORES = " UNION ALL ".join(f"""
    SELECT inserted_at::DATE AS load_date, '{column}' AS column_name, count(*) AS row_count,
           count(*) FILTER ({is_missing_sql(column)}) AS null_count, count({rejection_reason_sql(column)}) AS bad_count,
           100 * (row_count - null_count - bad_count) / row_count AS score
    FROM raw_retail_sales GROUP BY load_date
    """ for column in FIELDS)

PERIOD_RESULTS = f"""
SELECT time_bucket(INTERVAL 12 HOUR, inserted_at) AS period_start, count(*) AS row_count,
       {" + ".join(f"count(*) FILTER (NOT {is_missing_sql(column)})" for column in FIELDS)} AS filled_cells,
       100 * filled_cells / (11 * row_count) AS metric, metric > 50 AS passed
FROM raw_retail_sales GROUP BY period_start
"""

RULE_RESULTS = """
WITH rules AS (
    SELECT asset_id AS job_id, generate_subscripts(gate_rules, 1)::INTEGER AS rule_no, unnest(gate_rules) AS rule
    FROM catalog_assets WHERE is_job
), named AS (
    SELECT job_id, rule_no, a.asset_id, quality_score
    FROM rules JOIN catalog_assets a ON a.asset_id = rule.asset_id
    UNION ALL
    SELECT job_id, rule_no, a.asset_id, quality_score FROM rules JOIN catalog_assets a
      ON connection_name = rule.table_ref.connection_name AND database_name = rule.table_ref.database_name
     AND schema_name = rule.table_ref.schema_name AND table_name = rule.table_ref.table_name
    WHERE rule.asset_id IS NULL
), resolved AS (
    SELECT job_id, rule_no, rule.comparison, rule.threshold, count(named.asset_id) AS n,
           if(n = 1, min(named.asset_id), NULL) AS target_id,
           if(n = 1, min(quality_score) FILTER (NOT isnan(quality_score)), NULL) AS metric
    FROM rules LEFT JOIN named USING (job_id, rule_no) WHERE rule IS NOT NULL GROUP BY 1, 2, 3, 4
)
SELECT job_id, rule_no, target_id, metric,
       CASE WHEN n = 0 THEN 'unresolved' WHEN n > 1 THEN 'ambiguous' WHEN metric IS NULL THEN 'no_metric'
            WHEN (comparison IN ('<', '>', '=') AND NOT isnan(threshold)) IS NOT TRUE THEN 'bad_rule'
            WHEN comparison = if(metric < threshold, '<', if(metric > threshold, '>', '=')) THEN 'passed'
            ELSE 'failed' END AS outcome
FROM resolved
"""

RUN_DECISIONS = f"""
SELECT asset_id AS job_id, count(outcome) AS rule_count,
       count(*) FILTER (outcome <> 'passed') AS blocking_count,
       min(rule_no) FILTER (outcome <> 'passed') AS first_blocking_rule, blocking_count = 0 AS may_run
FROM catalog_assets LEFT JOIN ({RULE_RESULTS}) v ON v.job_id = asset_id WHERE is_job GROUP BY asset_id
"""

INPUT_COVERAGE = f"""
SELECT input.asset_id, input.item_name, count(DISTINCT reader) AS reading_jobs,
       count(DISTINCT v.job_id) AS gated_jobs, reading_jobs - gated_jobs AS ungated_jobs
FROM (SELECT *, unnest(downstream_ids) AS reader FROM catalog_assets WHERE asset_group = 'data') input
JOIN catalog_assets job ON job.asset_id = reader AND job.is_job
LEFT JOIN ({RULE_RESULTS}) v
  ON v.job_id = reader AND target_id = input.asset_id AND outcome IN ('passed', 'failed')
GROUP BY 1, 2
"""

_COMPLETENESS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) AS size, 100 * avg(list_count(cells) / len(cells)) AS metric
    FROM (SELECT list_value(*COLUMNS(*)) AS cells FROM (SELECT COLUMNS(*)::VARCHAR FROM {table}))
    """
    for table in (
        "crm_customers",
        "customer_orders",
        "customer_payments",
        "support_tickets",
    )
)

PUBLISH_RULE_RESULTS = f"""
WITH measured AS ({_COMPLETENESS}), verdicts AS (
    SELECT rules.*, metric,
           coalesce(CASE comparison WHEN '<' THEN metric < threshold WHEN '>' THEN metric > threshold
                    ELSE metric = threshold END, false) AS passed
    FROM (VALUES ('customer_orders', 'orders', 1, 'customer_orders', '>', 50::DOUBLE),
                 ('customer_orders', 'orders', 2, 'crm_customers', '>', 30),
                 ('customer_payments', 'payments', 1, 'customer_payments', '<', 0),
                 ('customer_payments', 'payments', 2, 'customer_orders', '>', 50),
                 ('support_tickets', 'tickets', 1, 'support_tickets', '=', 99)
         ) rules(publishes, flow, rule_no, table_name, comparison, threshold)
    JOIN measured USING (table_name)
)
SELECT v.* EXCLUDE (publishes), if(bool_and(passed) OVER (PARTITION BY flow), size, 0) AS published_rows
FROM verdicts v JOIN measured m ON m.table_name = publishes
"""
