"""Command line: ``python -m freightbook <command> ...``, or ``spark-submit freightbook/__main__.py <command> ...``.

Commands
  report        billing report of a period and customer text, saved under the period's name
  audit         audited billing report (operation, posting label, plate check) as Parquet
  workbooks     billing report as one spreadsheet per month, with a manifest
  audit-folder  audit a folder of report spreadsheets against its tracker export
  ingest        land the freight tables as typed Parquet snapshots
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="freightbook", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = p.add_subparsers(dest="command", required=True)

    def report_args(sp):
        sp.add_argument("--source", required=True, help="folder with one <table>.parquet per freight table")
        sp.add_argument("--start", required=True, help="first day, day-first (01/03/2024)")
        sp.add_argument("--end", required=True, help="last day, day-first (31/03/2024)")
        sp.add_argument("--customer", default="", help="text the customer's trade name must contain (any case)")
        sp.add_argument("--on-zero", choices=["zero", "error"], default="error", help="proration with a zero receivable")
        sp.add_argument("--out", required=True, help="output folder")

    report_args(sub.add_parser("report", help="billing report"))
    audit = sub.add_parser("audit", help="audited billing report")
    report_args(audit)
    audit.add_argument("--no-tracker", action="store_true", help="skip the plate check")
    audit.add_argument("--replace", action="store_true", help="replace an existing output folder")
    report_args(sub.add_parser("workbooks", help="monthly report spreadsheets"))
    folder = sub.add_parser("audit-folder", help="audit a folder of report spreadsheets")
    folder.add_argument("--source", required=True, help="freight tables, for the operation rules")
    folder.add_argument("--folder", required=True, help="folder with CONSULTA*.xlsx reports and a Grid*.xlsx tracker export")
    ingest = sub.add_parser("ingest", help="typed Parquet snapshots of the freight tables")
    ingest.add_argument("--source", required=True, help="Parquet folder, or a JDBC URL starting with jdbc:")
    ingest.add_argument("--out", required=True, help="snapshot folder")
    ingest.add_argument("--partitions", type=int, default=16, help="parallel JDBC ranges per table")
    return p


def _print_counts(counts: DataFrame) -> None:
    """Print the counters of a one-row frame, one per line."""
    for name, value in counts.first().asDict().items():
        print(f"{name}\t{value}")


def main(argv: list[str] | None = None) -> int:
    from freightbook.plans.audit import audit_report, audit_summary, report_coverage
    from freightbook.plans.exports import export_report_workbooks, load_report, save_report
    from freightbook.plans.folders import audit_report_folder
    from freightbook.plans.ingest import ingest_tables
    from freightbook.plans.lookups import standard_rules
    from freightbook.plans.report import ReportParams, build_billing_report
    from freightbook.sources.tables import FreightTables, JdbcSource

    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"freightbook-{args.command}").getOrCreate()
    if args.command in ("report", "audit", "workbooks"):
        tables = FreightTables(spark, args.source)
        params = ReportParams(start=args.start, end=args.end, customer_text=args.customer, on_zero=args.on_zero)
        report = build_billing_report(tables, params)
        if args.command == "report":
            print(f"saved period {save_report(report, args.out, params)} under {args.out}")
            _print_counts(report_coverage(load_report(spark, args.out, *params.period())))
        elif args.command == "audit":
            tracker = None if args.no_tracker else tables.tracker_trip
            mode = "overwrite" if args.replace else "errorifexists"
            audit_report(report, standard_rules(tables), tracker).write.mode(mode).parquet(args.out)
            print(f"audited report written to {args.out}")
            _print_counts(audit_summary(spark.read.parquet(args.out)))
        else:
            for row in export_report_workbooks(report, args.out).orderBy("month").collect():
                print(f"{row['file_name']}\t{row['row_count']}")
    elif args.command == "audit-folder":
        tables = FreightTables(spark, args.source)
        for row in audit_report_folder(spark, args.folder, standard_rules(tables)).orderBy("source_file").collect():
            print("\t".join(str(row[c]) for c in ("source_file", "status", "report_rows", "plates_ok", "plate_mismatch", "reason")))
    elif args.command == "ingest":
        source = JdbcSource(args.source, partitions=args.partitions) if args.source.startswith("jdbc:") else args.source
        for row in ingest_tables(spark, source, args.out).collect():
            print(f"{row['table_name']}\t{row['rows_read']}\t{row['rows_written']}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
