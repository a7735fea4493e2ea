"""Schema gates: declared table types, report columns the audit needs, tracker columns."""

from __future__ import annotations

import os
import tempfile

import pytest

from freightbook.operators.reconcile import TrackerSchemaError
from freightbook.operators.rules import rules_frame
from freightbook.plans.audit import ReportSchemaError, audit_report
from freightbook.plans.ingest import ingest_tables
from freightbook.sources.schemas import SchemaMismatch
from freightbook.sources.tables import ParquetSource, read_table


def test_wrong_type_or_missing_column_fails(spark):
    root = tempfile.mkdtemp(prefix="gate-")
    spark.createDataFrame([(1, "x")], "id string, name string").write.parquet(os.path.join(root, "business_type.parquet"))
    spark.createDataFrame([(1,)], "id long").write.parquet(os.path.join(root, "branch.parquet"))
    with pytest.raises(SchemaMismatch, match="id is string"):
        read_table(spark, ParquetSource(root), "business_type")
    with pytest.raises(SchemaMismatch, match="missing column tax_id"):
        read_table(spark, ParquetSource(root), "branch")


def test_ingest_keeps_rows_exactly(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="snap-")
    got = {r["table_name"]: r for r in ingest_tables(spark, odd_dir, out, tables=("charge", "branch")).collect()}
    assert got["charge"]["rows_read"] == got["charge"]["rows_written"] == spark.read.parquet(os.path.join(odd_dir, "charge.parquet")).count()
    a = spark.read.parquet(os.path.join(out, "charge.parquet")).exceptAll(spark.read.parquet(os.path.join(odd_dir, "charge.parquet")))
    assert a.count() == 0


def test_audit_gates(spark):
    rules = rules_frame(spark, [("B1", "L1", "OP", "SFX", True)])
    report = spark.createDataFrame([("B1", "L1", "VG - 1", 1, "ABC")], "branch_tax_id string, customer_label string, note string, trip_id long, plate string")
    with pytest.raises(ReportSchemaError, match="note"):
        audit_report(report.drop("note"), rules, None)
    bad_tracker = spark.createDataFrame([(1, "1")], "row_no long, trip_id string")
    with pytest.raises(TrackerSchemaError, match="plate"):
        audit_report(report, rules, bad_tracker)
    no_trip = audit_report(report.drop("trip_id"), rules, spark.createDataFrame([(1, "1", "ABC")], "row_no long, trip_id string, plate string"))
    assert no_trip.first()["plate_check"] == "Viagem não encontrada na observação"
