"""Tests for the physical plan properties that determine how the jobs scale."""

import contextlib
import io
import re

import pytest

from loadwright.jobs.fleet.reporting import join_tickets_to_routes
from loadwright.jobs.learning.labels import fill_categories
from loadwright.jobs.registry import JOBS
from loadwright.jobs.retail.loads import reconcile_by_store, get_unmergeable_rows
from loadwright.jobs.retail.schema import RETAIL_SALES, raw_sales, typed_sales
from loadwright.jobs.staging.landings import read_retail_records
from loadwright.operators.conform import get_rejected_rows
from loadwright.operators.csv_records import validate_records
from loadwright.session import scoped_settings
from loadwright.sources.tables import read_table

# Jobs that perform no writes, so the result's query plan covers all of their work.
READ_ONLY_JOBS = """
    approx_amount_quantiles approx_column_cardinality approx_hot_keys approx_join_size changed_files
    csv_schema_inference customer_overview customer_snapshot_diff duplicate_key_audit fleet_site_summary
    gate_coverage gated_job_runs join_fanout_audit lineage_downstream load_freshness order_payment_reconciliation
    partner_sales_summary profile_tables referential_integrity_audit
    retail_sales_rollup sales_rep_ranking sample_reply_audit stage_manifest stratified_preview_sample
    top_products_by_region vehicle_down_spells
""".split()
# Row-level transformations from the jobs that write output.
LOAD_STEPS = {
    "typed sales": typed_sales,
    "sales of a month": lambda spark, source: typed_sales(spark, source, ["2025-06"]),
    "reconciled sales": lambda spark, source: reconcile_by_store(
        raw_sales(spark, source), typed_sales(spark, source)
    ),
    "some truck pairs": lambda spark, source: join_tickets_to_routes(
        read_table(spark, source, "truck_tickets"),
        read_table(spark, source, "customer_rcp"),
        1000,
    ),
    "filled categories": lambda spark, source: fill_categories(
        raw_sales(spark, source),
        raw_sales(spark, source).selectExpr(
            "product_name", "category known_category", "category predicted_category"
        ),
    ),
    "rejected sales": lambda spark, source: get_rejected_rows(
        raw_sales(spark, source), RETAIL_SALES
    ),
    "unmergeable sales": lambda spark, source: get_unmergeable_rows(
        raw_sales(spark, source)
    ),
    "checked records": lambda spark, source: validate_records(
        read_retail_records(spark, source), RETAIL_SALES
    ).rows,
}
HUGE_METHOD_LIMIT = 8000


@pytest.fixture
def explain(spark, sample_source):
    def get_plans(job: str) -> dict[str, str]:
        plans_by_mode = {}
        with scoped_settings(
            spark,
            {
                "spark.sql.adaptive.enabled": False,
                "spark.sql.autoBroadcastJoinThreshold": -1,
            },
        ):
            result_df = (JOBS | LOAD_STEPS)[job](spark, sample_source)
            for mode in ("formatted", "codegen"):
                with contextlib.redirect_stdout(io.StringIO()) as stdout:
                    result_df.explain(mode)
                plans_by_mode[mode] = stdout.getvalue()
        return plans_by_mode

    return get_plans


@pytest.mark.parametrize("job", [*READ_ONLY_JOBS, *LOAD_STEPS])
def test_plan_uses_only_jit_compilable_jvm_code_and_equi_joins(explain, job):
    plans = explain(job)
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop|BroadcastExchange", plans["formatted"]
    )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plans["codegen"])))
        < HUGE_METHOD_LIMIT
    )


@pytest.mark.parametrize(
    ("job", "pushed_filter", "unread_column"),
    [
        ("sample_reply_audit", "EqualTo(feed,sample)", "file_path"),
        ("lineage_downstream", "EqualTo(is_job,true)", "gate_rules"),
        ("vehicle_down_spells", "IsNotNull(vehicle_id)", "dispatch_note"),
        ("customer_overview", "IsNotNull(customer_id)", "description"),
        ("partner_sales_summary", "IsNotNull(l_orderkey)", "l_shipdate"),
    ],
)
def test_scan_applies_predicate_pushdown_and_column_pruning(
    explain, job, pushed_filter, unread_column
):
    plan = explain(job)["formatted"]
    assert pushed_filter in plan and unread_column not in plan


def test_backfill_pushes_down_month_filter(explain):
    assert (
        "StringStartsWith(sale_date,2025-06)"
        in explain("sales of a month")["formatted"]
    )


def test_truck_load_applies_per_site_limit_before_shuffle(explain):
    assert explain("some truck pairs")["formatted"].count("1000, Partial") == 2


def test_category_imputation_joins_only_sales_with_null_category(explain):
    assert (
        "PushedFilters: [IsNull(category)]" in explain("filled categories")["formatted"]
    )


def test_source_population_result_scans_materialized_rows(explain):
    plan = explain("source_population")["formatted"]
    assert "Scan parquet" in plan and "Range" not in plan
