"""Registry that maps job names to job functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from loadwright.jobs.customers.activity import (
    customer_overview,
    stream_customer_tickets,
)
from loadwright.jobs.customers.identity import customer_identity_clusters
from loadwright.jobs.customers.versions import (
    customer_history,
    customer_snapshot_diff,
    customer_upsert,
)
from loadwright.jobs.erp.sales import (
    erp_sales_wide_load,
    partner_sales_summary,
    product_sales_load,
    sales_business_load,
)
from loadwright.jobs.fleet.operations import (
    fleet_site_summary,
    rcp_transaction_upsert,
    stream_vehicle_status,
    vehicle_down_spells,
)
from loadwright.jobs.fleet.reporting import (
    customer_rcp_replica,
    customer_truck_full_join,
    customer_truck_load,
)
from loadwright.jobs.impact.analysis import (
    asset_change_exposure,
    impact_analysis,
    impact_counts,
    impact_summary,
    stream_change_impacts,
)
from loadwright.jobs.impact.changes import changed_files, changed_job_matches
from loadwright.jobs.impact.columns import column_change_impact
from loadwright.jobs.impact.links import asset_links
from loadwright.jobs.impact.report import impact_report
from loadwright.jobs.learning.labels import (
    retail_category_imputation,
    ticket_issue_classifier,
)
from loadwright.jobs.learning.semantics import column_semantic_tagging
from loadwright.jobs.learning.volumes import learned_volume_thresholds
from loadwright.jobs.lineage.listing import job_listing_page, job_listing_pages
from loadwright.jobs.lineage.reach import (
    gate_failure_propagation,
    lineage_blast_radius,
    lineage_downstream,
    lineage_root_sources,
)
from loadwright.jobs.lineage.structure import (
    asset_criticality,
    lineage_components,
    lineage_cycles,
    lineage_rebuild_order,
)
from loadwright.jobs.orders.maintenance import (
    append_duplicates_cleanup,
    order_payments_incremental_load,
)
from loadwright.jobs.orders.reconciliation import (
    join_fanout_audit,
    order_payment_reconciliation,
)
from loadwright.jobs.orders.streams import stream_order_payments, stream_payment_dedup
from loadwright.jobs.quality.audits import (
    duplicate_key_audit,
    load_freshness,
    profile_tables,
    referential_integrity_audit,
    value_domain_checks,
)
from loadwright.jobs.quality.estimates import (
    approx_amount_quantiles,
    approx_column_cardinality,
    approx_hot_keys,
    approx_join_size,
    approx_key_overlap,
    stratified_preview_sample,
)
from loadwright.jobs.quality.job_gates import (
    gate_coverage,
    gated_job_runs,
    quality_gate_verdicts,
)
from loadwright.jobs.quality.publishing import quality_gated_publish
from loadwright.jobs.quality.scores import daily_quality_scores, stream_quality_gate
from loadwright.jobs.retail.loads import (
    retail_load_reconciliation,
    retail_month_backfill,
    retail_rejects_export,
    retail_sales_merge,
    retail_sales_refresh,
)
from loadwright.jobs.retail.reports import (
    retail_sales_rollup,
    sales_rep_ranking,
    top_products_by_region,
    warehouse_model_build,
)
from loadwright.jobs.retail.streams import stream_retail_daily_totals
from loadwright.jobs.staging.declared import declared_table_load
from loadwright.jobs.staging.landings import csv_schema_inference, stage_manifest
from loadwright.jobs.staging.loads import (
    staged_load_audit,
    staged_load_skip_errors,
    staged_load_strict,
    stream_ingest_new_files,
)
from loadwright.jobs.staging.resume import staged_load_resume
from loadwright.jobs.synthetic.lookalikes import learned_sample_customers
from loadwright.jobs.synthetic.population import source_population
from loadwright.jobs.synthetic.replies import sample_records_load, sample_reply_audit
from loadwright.jobs.transfers.compaction import table_compaction
from loadwright.jobs.transfers.preflight import csv_type_drift, transfer_preflight

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        table_compaction,
        transfer_preflight,
        csv_type_drift,
        product_sales_load,
        sales_business_load,
        erp_sales_wide_load,
        partner_sales_summary,
        customer_rcp_replica,
        customer_truck_load,
        customer_truck_full_join,
        rcp_transaction_upsert,
        fleet_site_summary,
        vehicle_down_spells,
        stream_vehicle_status,
        retail_sales_refresh,
        retail_rejects_export,
        retail_load_reconciliation,
        retail_sales_merge,
        retail_month_backfill,
        retail_sales_rollup,
        sales_rep_ranking,
        top_products_by_region,
        warehouse_model_build,
        stream_retail_daily_totals,
        stage_manifest,
        csv_schema_inference,
        staged_load_skip_errors,
        staged_load_strict,
        staged_load_audit,
        stream_ingest_new_files,
        staged_load_resume,
        declared_table_load,
        customer_upsert,
        customer_history,
        customer_snapshot_diff,
        customer_overview,
        stream_customer_tickets,
        customer_identity_clusters,
        join_fanout_audit,
        order_payment_reconciliation,
        order_payments_incremental_load,
        append_duplicates_cleanup,
        stream_payment_dedup,
        stream_order_payments,
        profile_tables,
        duplicate_key_audit,
        referential_integrity_audit,
        value_domain_checks,
        load_freshness,
        daily_quality_scores,
        stream_quality_gate,
        quality_gate_verdicts,
        gated_job_runs,
        gate_coverage,
        quality_gated_publish,
        approx_column_cardinality,
        approx_amount_quantiles,
        approx_hot_keys,
        approx_join_size,
        approx_key_overlap,
        stratified_preview_sample,
        lineage_downstream,
        lineage_blast_radius,
        lineage_root_sources,
        gate_failure_propagation,
        lineage_components,
        lineage_cycles,
        lineage_rebuild_order,
        asset_criticality,
        job_listing_pages,
        job_listing_page,
        changed_files,
        changed_job_matches,
        asset_links,
        impact_analysis,
        impact_counts,
        impact_summary,
        asset_change_exposure,
        stream_change_impacts,
        impact_report,
        column_change_impact,
        ticket_issue_classifier,
        retail_category_imputation,
        learned_volume_thresholds,
        column_semantic_tagging,
        source_population,
        learned_sample_customers,
        sample_records_load,
        sample_reply_audit,
    )
}
