"""Each job against its DuckDB statement, on the small tables and on the odd ones (nulls, repeats)."""

from __future__ import annotations

import pytest

from freightbook.plans import analytics, audit, duckdb_sql, lookups, report

JOBS = [
    (lookups.shipment_status_filter, "SHIPMENT_STATUS_FILTER"),
    (lookups.shipment_period_filter, "SHIPMENT_PERIOD_FILTER"),
    (lookups.customer_name_search, "CUSTOMER_NAME_SEARCH"),
    (lookups.shipment_orphans, "SHIPMENT_ORPHANS"),
    (lookups.shipment_leg_fanout, "SHIPMENT_LEG_FANOUT"),
    (lookups.leg_vehicle_match, "LEG_VEHICLE_MATCH"),
    (lookups.leg_business_line, "LEG_BUSINESS_LINE"),
    (lookups.shipment_operating_site, "SHIPMENT_OPERATING_SITE"),
    (lookups.shipment_waybill_branch, "SHIPMENT_WAYBILL_BRANCH"),
    (lookups.shipment_latest_invoice, "SHIPMENT_LATEST_INVOICE"),
    (lookups.shipment_customer_label, "SHIPMENT_CUSTOMER_LABEL"),
    (lookups.leg_charge_proration, "LEG_CHARGE_PRORATION"),
    (lookups.money_text_format, "MONEY_TEXT_FORMAT"),
    (lookups.note_trip_extract, "NOTE_TRIP_EXTRACT"),
    (lookups.note_service_day, "NOTE_SERVICE_DAY"),
    (lookups.shipment_date_text, "SHIPMENT_DATE_TEXT"),
    (lookups.plate_normalize, "PLATE_NORMALIZE"),
    (lookups.tracker_trip_key_rows, "TRACKER_TRIP_KEY"),
    (lookups.note_marker_word, "NOTE_MARKER_WORD"),
    (lookups.operation_lookup, "OPERATION_LOOKUP"),
    (lookups.posting_label_rows, "POSTING_LABEL"),
    (lookups.tracker_snapshot_prepare, "TRACKER_SNAPSHOT_PREPARE"),
    (lookups.tracker_trip_lookup, "TRACKER_TRIP_LOOKUP"),
    (lookups.plate_reconciliation, "PLATE_RECONCILIATION"),
    (lookups.unmatched_trips, "UNMATCHED_TRIPS"),
    (lookups.reconciliation_status_counts, "RECONCILIATION_STATUS_COUNTS"),
    (analytics.note_extraction_coverage, "NOTE_EXTRACTION_COVERAGE"),
    (analytics.service_day_divergence, "SERVICE_DAY_DIVERGENCE"),
    (analytics.vehicle_assignment_overlaps, "VEHICLE_ASSIGNMENT_OVERLAPS"),
    (analytics.legs_without_business_line, "LEGS_WITHOUT_BUSINESS_LINE"),
    (analytics.duplicate_fleet_plates, "DUPLICATE_FLEET_PLATES"),
    (analytics.leg_plate_format_misses, "LEG_PLATE_FORMAT_MISSES"),
    (analytics.vehicle_active_days, "VEHICLE_ACTIVE_DAYS"),
    (analytics.duplicate_charge_components, "DUPLICATE_CHARGE_COMPONENTS"),
    (analytics.zero_receivable_conflicts, "ZERO_RECEIVABLE_CONFLICTS"),
    (analytics.proration_residual, "PRORATION_RESIDUAL"),
    (analytics.charge_component_totals, "CHARGE_COMPONENT_TOTALS"),
    (analytics.freight_share_by_truck_month, "FREIGHT_SHARE_BY_TRUCK_MONTH"),
    (analytics.top_customers_by_freight, "TOP_CUSTOMERS_BY_FREIGHT"),
    (analytics.receivable_by_site_month, "RECEIVABLE_BY_SITE_MONTH"),
    (analytics.receivable_by_customer_month, "RECEIVABLE_BY_CUSTOMER_MONTH"),
    (analytics.uninvoiced_receivables, "UNINVOICED_RECEIVABLES"),
    (analytics.invoice_reissues, "INVOICE_REISSUES"),
    (analytics.waybill_number_duplicates, "WAYBILL_NUMBER_DUPLICATES"),
    (analytics.orphan_waybills, "ORPHAN_WAYBILLS"),
    (analytics.waybill_issue_lag, "WAYBILL_ISSUE_LAG"),
    (analytics.customer_label_truncation, "CUSTOMER_LABEL_TRUNCATION"),
    (analytics.branch_operation_matrix, "BRANCH_OPERATION_MATRIX"),
    (analytics.trip_load_summary, "TRIP_LOAD_SUMMARY"),
    (analytics.shared_trips_across_customers, "SHARED_TRIPS_ACROSS_CUSTOMERS"),
    (analytics.tracker_conflicting_trips, "TRACKER_CONFLICTING_TRIPS"),
    (analytics.plate_mismatch_by_truck, "PLATE_MISMATCH_BY_TRUCK"),
    (analytics.backdated_shipments, "BACKDATED_SHIPMENTS"),
    (analytics.tracker_late_rows, "TRACKER_LATE_ROWS"),
    (analytics.leg_share_by_business_line, "LEG_SHARE_BY_BUSINESS_LINE"),
    (analytics.invoice_coverage_by_customer, "INVOICE_COVERAGE_BY_CUSTOMER"),
    (analytics.receivable_aging, "RECEIVABLE_AGING"),
    (analytics.plate_check_by_month, "PLATE_CHECK_BY_MONTH"),
]


@pytest.mark.parametrize("job, sql_name", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_job_matches_duckdb(spark, compare, request, job, sql_name, tables):
    source = request.getfixturevalue(tables)
    compare(job(spark, source), source, getattr(duckdb_sql, sql_name))


# Jobs on the billing report: the statement reads the report's rows from a view.
REPORT_JOBS = [
    (audit.billing_audit, "BILLING_AUDIT"),
    (audit.billing_audit_summary, "BILLING_AUDIT_SUMMARY"),
    (audit.billing_report_coverage, "BILLING_REPORT_COVERAGE"),
    (audit.audit_label_counts, "AUDIT_LABEL_COUNTS"),
    (analytics.report_row_order, "REPORT_ROW_ORDER"),
]


@pytest.mark.parametrize("job, sql_name", REPORT_JOBS, ids=[j.__name__ for j, _ in REPORT_JOBS])
@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_report_job_matches_duckdb(spark, compare, request, job, sql_name, tables):
    source = request.getfixturevalue(tables)
    rows = report.billing_report(spark, source).toArrow()
    compare(job(spark, source), source, getattr(duckdb_sql, sql_name), report=rows)
