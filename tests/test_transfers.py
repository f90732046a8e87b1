"""Tests for transfer specs, audits, retries and loads that cannot be verified with SQL alone."""

import json
import uuid
from collections import Counter
from datetime import datetime

import pytest

from loadwright.errors import SchemaError
from loadwright.jobs.erp.sales import join_sales_with_partners
from loadwright.jobs.fleet import equivalent_sql as fleet_sql
from loadwright.jobs.fleet.reporting import customer_rcp_replica, customer_truck_load
from loadwright.jobs.retail.equivalent_sql import VALID_SALES
from loadwright.jobs.retail.loads import retail_sales_refresh
from loadwright.jobs.transfers.preflight import csv_type_drift, transfer_preflight
from loadwright.sources.tables import read_table
from tests.support import assert_same_as_sql, query, collect_sorted_rows, write_source

INSERTED_AT = datetime(2025, 1, 1)
POINTS_SPEC = {
    "query": "SELECT customer_id, loyalty_points FROM crm_customers;",
    "tables": ["crm_customers"],
}
SPECS = {
    "points": POINTS_SPEC
    | {"target_schema": {"who": "VARCHAR(5)", "points": "BIGINT"}},
    "direct": POINTS_SPEC
    | {"target_schema": {"who": "STRING", "points": "STRING"}, "staged": False},
    "nobody": {
        "query": "SELECT '{a}' WHERE false -- no rows",
        "target_schema": {"text": "STRING"},
    },
    "bad_row": POINTS_SPEC | {"target_schema": {"who": "VARCHAR(1)", "points": "INT"}},
    "bad_query": POINTS_SPEC
    | {
        "query": "SELECT shoe_size FROM crm_customers",
        "target_schema": {"size": "INT"},
    },
    "a_command": {
        "query": "DROP TABLE IF EXISTS anything",
        "target_schema": {"a": "INT"},
    },
    "bad_type": POINTS_SPEC | {"target_schema": {"who": "TEXTUAL", "points": "INT"}},
    "too_narrow": POINTS_SPEC | {"target_schema": {"who": "STRING"}},
    "no_schema": POINTS_SPEC | {"target_schema": {}},
    "no_query": {"target_schema": {"a": "INT"}},
}


@pytest.fixture
def source(tmp_path):
    customers = [dict(customer_id="a", loyalty_points=1), dict(customer_id="b\nc")]
    return write_source(tmp_path / "source", crm_customers=customers)


@pytest.fixture
def config(tmp_path):
    path = tmp_path / "specs.json"
    path.write_text(json.dumps(SPECS))
    return path


def test_type_drift_detects_leading_zeros_lost_to_schema_inference(spark, tmp_path):
    addresses = [
        dict(address_id=f"a{code}", postal_code=code, inserted_at=INSERTED_AT)
        for code in ("00501", "12345", None)
    ]
    drift_df = csv_type_drift(
        spark, write_source(tmp_path, customer_addresses=addresses)
    )
    assert collect_sorted_rows(
        drift_df.where("altered_values + failing_values > 0")
    ) == [("postal_code", "int", 2, 0, 1)]


def test_route_replica_database_load_is_idempotent(spark, odd_source, database):
    for _ in range(2):
        replica_df = customer_rcp_replica(
            spark, odd_source, destination=database, run_id="today"
        )
    assert_same_as_sql(replica_df, odd_source, fleet_sql.ROUTES_AS_TEXT)


def test_route_replica_fails_on_missing_column(spark, odd_source, warehouse, tmp_path):
    read_table(spark, odd_source, "customer_rcp").drop("route_id").write.parquet(
        f"{tmp_path}/customer_rcp.parquet"
    )
    with pytest.raises(SchemaError, match="route_id"):
        customer_rcp_replica(spark, str(tmp_path), warehouse.root.path)
    assert not warehouse.root.exists()


def test_truck_load_returns_up_to_1000_valid_ticket_route_pairs(spark, any_source):
    all_pairs = Counter(query(any_source, fleet_sql.TICKET_ROUTE_PAIRS))
    loaded_pairs = Counter(collect_sorted_rows(customer_truck_load(spark, any_source)))
    assert loaded_pairs.total() == min(1000, all_pairs.total())
    assert loaded_pairs <= all_pairs


def test_sales_join_disambiguates_duplicate_column_names(spark):
    orders_df = spark.sql(
        "SELECT 1 AS salesorderid, 7 AS partnerid, 'EUR' AS currency, 'o' AS createdby"
    )
    items_df = spark.sql("SELECT 1 AS salesorderid, 'USD' AS currency")
    partners_df = spark.sql(
        "SELECT 7 AS partnerid, 'GBP' AS currency, 'p' AS createdby"
    )
    row = join_sales_with_partners(orders_df, items_df, partners_df).first()
    assert (row.order_currency, row.item_currency, row.businesspartner_currency) == (
        "EUR",
        "USD",
        "GBP",
    )
    assert (row.createdby, row.bp_createdby, row.businesspartner_id) == ("o", "p", 7)
