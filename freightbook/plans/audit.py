"""The billing audit: operation, posting label and plate check appended to a report.

``audit_report`` takes report rows (from the report plan or read back from
files) and adds three columns without changing the rows or their count.
Running it on its own output gives the same rows: existing audit columns are
replaced.  The rule table is broadcast (its size is the rule list); the
tracker export is reduced to one row per trip key before it is joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightbook.functions import has_service_day
from freightbook.operators.quality import audit_summary, coverage
from freightbook.operators.reconcile import SystemNames, code_of_message, reconcile
from freightbook.operators.rules import classify
from freightbook.plans.lookups import standard_rules
from freightbook.plans.report import ReportParams, build_billing_report, combined_row_count, combined_rows, materialized_shipments
from freightbook.sources.tables import FreightTables

AUDIT_COLUMNS = ["operation", "posting_label", "plate_check"]
REQUIRED_REPORT_COLUMNS = ("branch_tax_id", "customer_label", "note")


class ReportSchemaError(ValueError):
    """A report lacks a column the audit needs."""


def require_columns(df: DataFrame, required: Sequence[str] = REQUIRED_REPORT_COLUMNS) -> None:
    """Reject a report that lacks any required column."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ReportSchemaError(f"report lacks column(s): {', '.join(missing)}")


def audit_report(
    report: DataFrame,
    rules: DataFrame,
    tracker: DataFrame | None,
    names: SystemNames = SystemNames(),
) -> DataFrame:
    """Append operation, posting_label and plate_check to report rows.

    Requires branch_tax_id, customer_label and note.  A missing trip_id column
    counts as all NULL; a missing plate column, or no tracker, leaves every
    check 'not performed'.
    """
    require_columns(report)
    base = report.drop(*[c for c in AUDIT_COLUMNS if c in report.columns])
    cols = base.columns
    work = base if "trip_id" in cols else base.withColumn("trip_id", F.lit(None).cast("long"))
    work = classify(work, rules)
    plate_known = "plate" in cols
    checked = reconcile(
        work if plate_known else work.withColumn("plate", F.lit(None).cast("string")),
        tracker if plate_known else None,
        "trip_id",
        "plate",
        names,
        spread=F.xxhash64(*[F.col(c) for c in cols]),
    )
    return checked.select(*cols, *AUDIT_COLUMNS)


def build_billing_audit(t: FreightTables, params: ReportParams = ReportParams(), with_tracker: bool = True) -> DataFrame:
    report = build_billing_report(t, params)
    return audit_report(report, standard_rules(t), t.tracker_trip if with_tracker else None)


def billing_audit(spark, source_dir) -> DataFrame:
    """The standard billing report with its audit columns."""
    return build_billing_audit(FreightTables(spark, source_dir))


def billing_audit_summary(spark, source_dir) -> DataFrame:
    """One row of outcome counters over the audited standard report."""
    return audit_summary(billing_audit(spark, source_dir))


def report_coverage(report: DataFrame) -> DataFrame:
    """Rows, rows with a trip, rows whose note holds '*DD/MM'; one row, zeros when empty."""
    return report.agg(
        F.count(F.lit(1)).alias("report_rows"),
        F.count(F.col("trip_id")).alias("trips_found"),
        F.count_if(has_service_day("note")).alias("note_dates_found"),
    )


def billing_report_coverage(spark, source_dir) -> DataFrame:
    """Extraction coverage of the standard billing report."""
    t = FreightTables(spark, source_dir)
    return report_coverage(build_billing_report(t))


def report_duplicate_collapse(spark, source_dir) -> DataFrame:
    """Rows before and after the report's duplicate removal (a check on join fan-out)."""
    t = FreightTables(spark, source_dir)
    params = ReportParams()
    base = materialized_shipments(t, params)
    combined = combined_row_count(t, base)
    distinct = combined_rows(t, params, base).distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
    both = combined.select("combined_rows", F.lit(None).cast("long").alias("distinct_rows")).unionByName(
        distinct.select(F.lit(None).cast("long").alias("combined_rows"), "distinct_rows")
    )
    return both.agg(F.max("combined_rows").alias("combined_rows"), F.max("distinct_rows").alias("distinct_rows"))


def audit_label_counts(spark, source_dir) -> DataFrame:
    """Audited rows counted by operation, posting label and plate check outcome."""
    audited = billing_audit(spark, source_dir)
    out = audited.withColumn("outcome", code_of_message(F.col("plate_check")))
    return out.groupBy("operation", "posting_label", "outcome").agg(F.count(F.lit(1)).alias("row_count"))


__all__ = [
    "AUDIT_COLUMNS",
    "ReportSchemaError",
    "audit_label_counts",
    "audit_report",
    "audit_summary",
    "billing_audit",
    "billing_audit_summary",
    "billing_report_coverage",
    "build_billing_audit",
    "coverage",
    "report_coverage",
    "report_duplicate_collapse",
    "require_columns",
]
