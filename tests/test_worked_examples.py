"""Tests comparing report output on a small synthetic dataset with hand-calculated results."""

from datetime import date, datetime
from decimal import Decimal as D

import pytest

from loadwright.jobs.registry import JOBS
from tests.support import sort_rows, collect_sorted_rows, write_source

JAN, FEB, MAR, APR = (datetime(2025, month, 1) for month in (1, 2, 3, 4))


def table(column_names, *rows):
    return [dict(zip(column_names.split(), row, strict=True)) for row in rows]


def make_rule(asset_id, comparison, threshold):
    return dict(asset_id=asset_id, comparison=comparison, threshold=threshold)


TABLES = {
    "lineitem": table(
        "l_orderkey l_partkey l_extendedprice l_tax",
        (1, 7, 10.005, 0.045),
        (1, 7, 0.10, 0.05),
        (2, 8, 3.0, None),
    ),
    "orders": table(
        "o_orderkey o_custkey o_totalprice o_orderdate",
        (1, 5, 100, JAN),
        (2, 5, 20, FEB),
        (3, 5, 9, MAR),
    ),
    "customer": table("c_custkey c_name", (5, "Acme")),
    "catalog_assets": table(
        "asset_id item_name is_job connection_type asset_group quality_score downstream_ids gate_rules",
        ("t", "t", False, None, "data", 50, ["j", "k"], None),
        (
            "j",
            "j",
            True,
            "scheduler",
            None,
            None,
            ["r"],
            [make_rule("t", "=", 50), None, make_rule("t", ">", 50)],
        ),
        (
            "k",
            "k",
            True,
            "scheduler",
            None,
            None,
            ["j"],
            [make_rule("t", ">=", 1), make_rule("gone", "<", 1)],
        ),
        ("m", "m", True, None, None, None, None, []),
        ("r", "r", False, None, "report", None, None, None),
    ),
    "change_events": table(
        "event_id received_at changed_list",
        (1, JAN, "j.py,k.py"),
        *[(2, FEB, "k.py")] * 2,
    ),
    "crm_customers": table(
        "customer_id loyalty_points inserted_at",
        *[("c", 1, JAN), ("c", 1, FEB), ("c", 0, MAR), ("c", 2, MAR), ("c", 1, APR)],
    ),
    "customer_addresses": table(
        "address_id customer_id", ("a1", "c"), ("a2", "c"), ("a3", "unknown")
    ),
    "customer_orders": table(
        "order_id customer_id order_date total_amount",
        ("o1", "c", "2025-01-05", D(30)),
        ("o2", "c", "2025-02-30", D(5)),
        ("o3", "c", None, None),
    ),
    "order_items": table(
        "order_item_id order_id quantity price_per_item", *[("i", "o1", 3, D(10))] * 2
    ),
    "customer_payments": table(
        "payment_id order_id payment_amount",
        *[("p", "o1", D(25))] * 2,
        ("q", "o1", D(-5)),
    ),
    "support_tickets": table(
        "ticket_id customer_id resolution_status",
        ("s", "c", "Pending"),
        ("t", "c", "open"),
    ),
    "customer_rcp": table(
        "audit_id vehicle_id vehicle_status updated_timestamp",
        *[
            (1, 9, "DOWN", JAN),
            (1, 9, "DOWN", JAN),
            (2, 9, "DOWN", FEB),
            (3, 9, "down", MAR),
            (4, 9, "DOWN", APR),
        ],
    ),
    "raw_retail_sales": table(
        "sales_region store_id sale_date sales_rep product_name quantity total_amount customer_id",
        ("N", "S", "2025-01-02", "Al", "tea", "2", "10", "x"),
        ("N", "S", "2025-01-03", "Bo", "jam", "1", "10", "x"),
        ("N", "S", "2025-01-04", "Cy", "tea", "-1", "-4", None),
        ("N", "S", "2025-01-32", "Cy", "tea", "9", "99", "y"),
    ),
}
SALES = (3, 2, 16, 1)
EXPECTED = {
    "product_sales_load": [(7, D("10.62"), D("10.11"), D("0.51")), (8, None, 3, None)],
    "partner_sales_summary": [(5, 2025, "Acme", 2, 3, 2, 120, D("10.62"))],
    "quality_gate_verdicts": [
        ("j", 1, "t", 50, "passed"),
        ("j", 3, "t", 50, "failed"),
        ("k", 1, "t", 50, "bad_rule"),
        ("k", 2, None, None, "unresolved"),
    ],
    "gated_job_runs": [
        ("j", 2, 1, 3, False),
        ("k", 2, 2, 1, False),
        ("m", 0, 0, None, True),
    ],
    "gate_coverage": [("t", "t", 2, 1, 1)],
    "asset_criticality": [
        ("j", 0.2775),
        ("k", 0.2679375),
        ("m", 0.15),
        ("r", 0.15),
        ("t", 0.495684375),
    ],
    "asset_change_exposure": [("j", 2, 2, 1, FEB), ("r", 2, 1, 2, FEB)],
    "customer_history": [
        ("c", 1, *[None] * 6, 1, JAN, MAR, False),
        ("c", 2, *[None] * 6, 2, MAR, APR, False),
        ("c", 3, *[None] * 6, 1, APR, None, True),
    ],
    "customer_overview": [("c", None, 1, 2, 3, 35, 20, date(2025, 1, 5), 2, 1)],
    "order_payment_reconciliation": [
        ("o1", 30, 30, 20, 10, True, "underpaid"),
        ("o2", 5, 0, 0, 5, False, "unpaid"),
        ("o3", None, 0, 0, None, None, "unknown"),
    ],
    "vehicle_down_spells": [(9, 1, JAN, MAR, 2), (9, 2, APR, None, 1)],
    "retail_sales_rollup": [
        ("month", "N", "S", "2025-01", *SALES),
        ("store", "N", "S", None, *SALES),
        ("region", "N", None, None, *SALES),
        ("total", None, None, None, *SALES),
    ],
    "sales_rep_ranking": [
        ("S", "2025-01", "Al", 1, 10, 1, 0.625),
        ("S", "2025-01", "Bo", 1, 10, 1, 0.625),
        ("S", "2025-01", "Cy", 1, -4, 3, -0.25),
    ],
    "top_products_by_region": [
        ("N", "2025-01", 1, "jam", 10, 1),
        ("N", "2025-01", 2, "tea", 6, 1),
    ],
    "warehouse_model_build": [
        (1, "employee_sales", 3, 3, 2, 16),
        (2, "product_month_sales", 2, 3, 2, 16),
        (3, "total_sales", 1, 3, 2, 16),
        (4, "product_models", 2, 3, 2, 16),
    ],
}


@pytest.mark.parametrize("job", EXPECTED)
def test_job_output_matches_expected_rows(spark, tmp_path, job):
    result = collect_sorted_rows(JOBS[job](spark, write_source(tmp_path, **TABLES)))
    rounded = [
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in result
    ]
    assert rounded == sort_rows(EXPECTED[job])
