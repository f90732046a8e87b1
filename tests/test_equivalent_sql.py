"""Tests that each job with a SQL equivalent returns the same rows and column types as DuckDB."""

import pytest
from loadwright.jobs.registry import JOBS
from loadwright.jobs.retail import equivalent_sql as retail_sql
from tests.support import assert_same_as_sql


def test_reconciliation_after_refresh_matches_sql(spark, any_source, warehouse):
    JOBS["retail_sales_refresh"](spark, any_source, warehouse.root.path)
    reconciliation_df = JOBS["retail_load_reconciliation"](
        spark, any_source, warehouse.root.path
    )
    assert_same_as_sql(reconciliation_df, any_source, retail_sql.STORE_RECONCILIATION)
