"""The command line runs the report and the audit and writes where it is told."""

from __future__ import annotations

import os
import tempfile

from freightbook.__main__ import main
from freightbook.plans.exports import load_report
from freightbook.plans.report import ReportParams, build_billing_report
from freightbook.sources.tables import FreightTables


def test_report_and_audit_commands(spark, small_dir, capsys):
    out = tempfile.mkdtemp(prefix="cli-")
    args = ["--source", small_dir, "--start", "01/01/2024", "--end", "31/12/2024", "--customer", "tupiranga", "--on-zero", "zero"]
    assert main(["report", *args, "--out", os.path.join(out, "reports")]) == 0
    params = ReportParams()
    lo, hi = params.period()
    got = load_report(spark, os.path.join(out, "reports"), lo, hi)
    assert got.count() == build_billing_report(FreightTables(spark, small_dir), params).count()
    assert main(["audit", *args, "--out", os.path.join(out, "audit")]) == 0
    assert spark.read.parquet(os.path.join(out, "audit")).columns[-1] == "plate_check"
    printed = capsys.readouterr().out.splitlines()
    assert any(line.startswith("saved period 2024-01-01_2024-12-31") for line in printed)
    assert printed.count(f"report_rows\t{got.count()}") == 2  # of the report and of the audit
    assert any(line.startswith("note_dates_found\t") for line in printed)
