"""Report outputs: monthly workbooks, period folders and the full-span Parquet report.

* ``export_report_workbooks`` writes one spreadsheet per month (header row,
  no index) from the tasks and returns the manifest.
* ``write_period`` / ``read_periods`` keep monthly reports in one folder
  partitioned by period.  A period is replaced with dynamic partition
  overwrite: files are staged and only become visible when the job commits,
  so a stopped run leaves no partial rows and a rerun replaces exactly its
  own period.
* ``write_by_month`` is the scalable sink of the large report: Parquet
  partitioned by month of the shipment date.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from freightbook.operators.ordering import report_sort_keys
from freightbook.operators.quality import audit_summary
from freightbook.plans.audit import AUDIT_COLUMNS, audit_report, report_coverage
from freightbook.plans.lookups import standard_rules
from freightbook.plans.report import REPORT_COLUMNS, ReportParams, build_billing_report
from freightbook.session import work_dir
from freightbook.sources.tables import FreightTables
from freightbook.sources.workbooks import write_workbooks

PERIOD_COLUMN = "period"

# Column types of a stored report, stated so that a report without rows reads back too.
REPORT_SCHEMA = ", ".join(
    f"{c} {'long' if c in ('waybill_no', 'invoice_id', 'trip_id') else 'string'}" for c in REPORT_COLUMNS
)


def report_month(col: str = "shipment_date"):
    """First day of the month of a 'dd-MM-yyyy' report date."""
    return F.trunc(F.to_date(F.col(col), "dd-MM-yyyy"), "month")


def export_report_workbooks(report: DataFrame, out_dir: str, prefix: str = "billing_report") -> DataFrame:
    """One workbook per month of the report, rows in report order; returns (month, row_count, file_name)."""
    month_text = F.date_format(report_month(), "yyyy-MM")
    manifest = write_workbooks(
        report,
        out_dir,
        group=F.coalesce(month_text, F.lit("undated")),
        order_by=report_sort_keys(),
        columns=REPORT_COLUMNS,
        name_of=lambda key: f"{prefix}_{key}.xlsx",
    )
    return manifest.select(
        F.try_to_date(F.concat(F.col("group_key"), F.lit("-01")), "yyyy-MM-dd").alias("month"),
        "row_count",
        "file_name",
    )


def report_workbook_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """The standard 2024 report written as one spreadsheet per month, and its manifest."""
    report = build_billing_report(FreightTables(spark, source_dir), ReportParams())
    return export_report_workbooks(report, work_dir(spark, "report_workbooks"))


def month_periods(year: int) -> list[tuple[dt.date, dt.date]]:
    """(first day, last day) of every month of ``year``."""
    out = []
    for m in range(1, 13):
        first = dt.date(year, m, 1)
        nxt = dt.date(year + (m == 12), m % 12 + 1, 1)
        out.append((first, nxt - dt.timedelta(days=1)))
    return out


def replace_partitions(report: DataFrame, root: str, column: str, values: list) -> None:
    """Replace the partitions ``values`` of a report folder partitioned by ``column``; others stay.

    New files are staged and appear when the job commits, so a stopped run leaves the old rows.  A value
    for which the report has no rows gets an empty partition in place of its old rows.
    """
    counts = Observation()
    rows = report.observe(counts, *(F.count_if(F.col(column) == F.lit(v)).alias(str(v)) for v in values))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(root)
    found = counts.get
    for value in values:
        if not found[str(value)]:
            report.drop(column).limit(0).write.mode("overwrite").parquet(f"{root}/{column}={value}")


def write_period(report: DataFrame, root: str, period: dt.date) -> None:
    """Replace the rows of one period, named by its first day, in a period-partitioned report folder."""
    replace_partitions(report.withColumn(PERIOD_COLUMN, F.lit(period)), root, PERIOD_COLUMN, [period])


def run_period(t: FreightTables, root: str, first: dt.date, last: dt.date, customer_text: str) -> None:
    """Compute the report of one period and store it under the period's first day."""
    report = build_billing_report(t, ReportParams(start=first, end=last, customer_text=customer_text))
    write_period(report, root, first)


def run_periods(t: FreightTables, root: str, first: dt.date, last: dt.date, customer_text: str) -> None:
    """Backfill every calendar month from ``first`` to ``last`` in one job.

    One report over the whole span, each row stored under the first day of
    its shipment's month; dynamic partition overwrite replaces exactly those
    months.  Equal to running each month alone: the shipment date is one of
    the values duplicates are removed over, so rows of different months
    never merge.  ``first`` and ``last`` must be the first and last day of
    months.
    """
    if first.day != 1 or (last + dt.timedelta(days=1)).day != 1:
        raise ValueError("a backfill runs whole months: first must be a month's first day and last a month's last day")
    report = build_billing_report(t, ReportParams(start=first, end=last, customer_text=customer_text))
    months = [day for year in range(first.year, last.year + 1) for day, _ in month_periods(year) if first <= day <= last]
    replace_partitions(report.withColumn(PERIOD_COLUMN, report_month()), root, PERIOD_COLUMN, months)


def read_periods(spark: SparkSession, root: str) -> DataFrame:
    """All stored periods, one row per report row with its period."""
    df = spark.read.schema(f"{REPORT_SCHEMA}, {PERIOD_COLUMN} date").parquet(root)
    return df.select(PERIOD_COLUMN, *REPORT_COLUMNS)


REPORT_PERIOD_COLUMN = "report_period"


def period_name(start: dt.date, end: dt.date) -> str:
    """Name of a report period: 'YYYY-MM-DD_YYYY-MM-DD'."""
    return f"{start:%Y-%m-%d}_{end:%Y-%m-%d}"


def save_report(report: DataFrame, root: str, params: ReportParams) -> str:
    """Store a report under the name of its period; saving the same period again replaces it.

    Reports of several periods share ``root`` as partitions of
    ``report_period``; dynamic partition overwrite swaps in only this one.
    Returns the period name.
    """
    start, end = params.period()
    name = period_name(start, end)
    replace_partitions(report.withColumn(REPORT_PERIOD_COLUMN, F.lit(name)), root, REPORT_PERIOD_COLUMN, [name])
    return name


def load_report(spark: SparkSession, root: str, start: dt.date, end: dt.date, audited: bool = False) -> DataFrame:
    """A stored report of one period (partition pruning reads only its files), ``audited`` with its audit columns."""
    more = AUDIT_COLUMNS if audited else []
    schema = ", ".join([REPORT_SCHEMA, *(f"{c} string" for c in more), f"{REPORT_PERIOD_COLUMN} string"])
    df = spark.read.schema(schema).parquet(root)
    df = df.filter(F.col(REPORT_PERIOD_COLUMN) == period_name(start, end))
    return df.select(*REPORT_COLUMNS, *more)


def publish_report(t: FreightTables, root: str, params: ReportParams = ReportParams()) -> DataFrame:
    """Store the report of a period and its counts, and return the stored rows.

    ``reports`` and ``report_counts`` below ``root`` hold one partition for
    each period; publishing a period again replaces it.
    """
    save_report(build_billing_report(t, params), f"{root}/reports", params)
    stored = load_report(t.spark, f"{root}/reports", *params.period())
    save_report(report_coverage(stored), f"{root}/report_counts", params)
    return stored


def publish_audit(t: FreightTables, root: str, params: ReportParams = ReportParams()) -> DataFrame:
    """Publish a report, audit it, store that in ``audited`` and its counters in ``audit_counts``; returns the audit."""
    audited = audit_report(publish_report(t, root, params), standard_rules(t), t.tracker_trip)
    save_report(audited, f"{root}/audited", params)
    stored = load_report(t.spark, f"{root}/audited", *params.period(), audited=True)
    save_report(audit_summary(stored), f"{root}/audit_counts", params)
    return stored


def published_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The standard billing report, stored under the name of its period with its counts."""
    return publish_report(FreightTables(spark, source_dir), work_dir(spark, "published_report"))


def published_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """The standard billing report and its audit, both stored with their counts."""
    return publish_audit(FreightTables(spark, source_dir), work_dir(spark, "published_audit"))


def write_by_month(report: DataFrame, root: str, replace: bool = False) -> None:
    """Write the report as Parquet partitioned by month of its shipment date.

    An existing ``root`` is an error unless ``replace`` is set.
    """
    mode = "overwrite" if replace else "errorifexists"
    # One task, or a few for a large month, writes each month, instead of every task a file of every month.
    report.withColumn("month", report_month()).hint("rebalance", "month").write.mode(mode).partitionBy("month").parquet(root)


# Blanks around values are part of the data (notes, plates), so nothing is trimmed.
CSV_OPTIONS = {
    "sep": ";",
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
}


def write_report_csv(report: DataFrame, root: str, replace: bool = False) -> None:
    """Write the report as semicolon-separated text with a header, partitioned by month.

    For reports larger than a spreadsheet holds; an existing ``root`` is an
    error unless ``replace`` is set.  The money text already uses
    the comma as decimal mark, hence the semicolon; notes with line breaks or
    quotes are quoted, and NULL is written as ``\\N`` so it stays apart from
    empty text.  ``read_report_csv`` gives the rows back exactly, except that
    a text consisting of exactly ``\\N`` would read back as NULL.
    """
    out = report.withColumn("month", report_month())
    out.write.mode("overwrite" if replace else "errorifexists").options(**CSV_OPTIONS).partitionBy("month").csv(root)


def read_report_csv(spark: SparkSession, root: str) -> DataFrame:
    """Read a report written by ``write_report_csv`` with its declared column types."""
    return spark.read.options(**CSV_OPTIONS).schema(REPORT_SCHEMA + ", month date").csv(root).select(*REPORT_COLUMNS)


def billing_report_full_span(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer with a trade name, 2023 to 2025, written by month and read back."""
    params = ReportParams(start="01/01/2023", end="31/12/2025", customer_text="")
    report = build_billing_report(FreightTables(spark, source_dir), params)
    root = os.path.join(work_dir(spark, "billing_report_full_span"), "report")
    write_by_month(report, root)
    return spark.read.schema(f"{REPORT_SCHEMA}, month date").parquet(root).select(*REPORT_COLUMNS)
