"""Auditing a report folder again: only new and changed files are decoded."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from freightbook.plans import folders
from freightbook.plans.folders import TrackerExportError, audit_changed_reports, audit_report_folder, read_tracker_export
from freightbook.plans.lookups import standard_rules
from freightbook.sources.tables import FreightTables
from freightbook.sources.workbooks import write_workbooks


def report(spark, folder, name, trips):
    # reports made up for the test
    rows = spark.createDataFrame([(i, "1", "A", f"VG-{t}", t, "AAA1A11") for i, t in enumerate(trips)], "n int, branch_tax_id string, customer_label string, note string, trip_id long, plate string")
    write_workbooks(rows, folder, F.lit("a"), [F.col("n")], rows.columns[1:], lambda k: name)


def tracker(spark, folder, plate):
    rows = spark.createDataFrame([(1, "7", plate)], "n int, Id string, Placa string")
    write_workbooks(rows, folder, F.lit("a"), [F.col("n")], ["Id", "Placa"], lambda k: "Grid_a.xlsx")


def test_only_new_and_changed_files_are_decoded(spark, small_dir, tmp_path, monkeypatch):
    folder, ledger = str(tmp_path / "reports"), str(tmp_path / "ledger")
    rules = standard_rules(FreightTables(spark, small_dir))
    decoded = []
    read = folders.read_workbooks
    monkeypatch.setattr(folders, "read_workbooks", lambda s, files: decoded.extend(r[0].rsplit("/", 1)[-1] for r in files.select("path").collect()) or read(s, files))

    def run() -> dict:
        decoded.clear()
        rows = {r["source_file"]: r for r in audit_changed_reports(spark, folder, rules, ledger).collect()}
        fresh = {r["source_file"]: r for r in audit_report_folder(spark, folder, rules).collect()}
        for name, row in fresh.items():  # what the ledger says of present files is what a first audit says
            assert all(row[c] == rows[name][c] for c in ("status", "reason", "report_rows", "plates_ok", "trip_not_in_tracker", "plate_mismatch"))
        return {name: (r["change"], r["last_run"]) for name, r in rows.items()}

    for name, trips in (("a", [7, 8]), ("b", [7]), ("c", [9])):
        report(spark, folder, f"CONSULTA_{name}.xlsx", trips)
    tracker(spark, folder, "AAA1A11")
    assert run() == {f"CONSULTA_{n}.xlsx": ("new", 1) for n in "abc"}

    with open(f"{folder}/CONSULTA_a.xlsx", "rb") as file:
        content = file.read()
    with open(f"{folder}/CONSULTA_a.xlsx", "wb") as file:
        file.write(content)
    open(f"{folder}/CONSULTA_b.xlsx", "wb").close()
    os.remove(f"{folder}/CONSULTA_c.xlsx")
    report(spark, folder, "CONSULTA_d.xlsx", [7, 7])
    decoded.clear()
    found = {r["source_file"]: (r["change"], r["last_run"]) for r in audit_changed_reports(spark, folder, rules, ledger).collect()}
    assert found == {"CONSULTA_a.xlsx": ("unchanged", 1), "CONSULTA_b.xlsx": ("changed", 2), "CONSULTA_c.xlsx": ("removed", 1), "CONSULTA_d.xlsx": ("new", 2)}
    assert [n for n in decoded if n.startswith("CONSULTA")] == ["CONSULTA_d.xlsx"]
    assert decoded == ["CONSULTA_d.xlsx"]  # nor is the unchanged tracker export

    decoded.clear()
    audit_changed_reports(spark, folder, rules, ledger)
    assert [n for n in decoded if n.startswith("CONSULTA")] == []

    tracker(spark, folder, "BBB1B11")  # other plates, so all are checked again
    found = run()
    assert found["CONSULTA_a.xlsx"] == ("unchanged", 4) and found["CONSULTA_c.xlsx"] == ("removed", 1)


def test_an_empty_first_tracker_export_is_no_reason_to_take_the_next(spark, small_dir, tmp_path):
    folder = str(tmp_path)
    report(spark, folder, "CONSULTA_a.xlsx", [7])
    tracker(spark, folder, "AAA1A11")
    os.rename(f"{folder}/Grid_a.xlsx", f"{folder}/Grid_b.xlsx")
    open(f"{folder}/Grid_a.xlsx", "wb").close()
    with pytest.raises(TrackerExportError, match="empty"):
        read_tracker_export(spark, folder)
    rows = {r["source_file"]: r for r in audit_report_folder(spark, folder, standard_rules(FreightTables(spark, small_dir))).collect()}
    assert rows["Grid_a.xlsx"]["reason"] == "unreadable: empty file" and rows["CONSULTA_a.xlsx"]["plates_ok"] == 0
    with pytest.raises(TrackerExportError):
        audit_changed_reports(spark, folder, standard_rules(FreightTables(spark, small_dir)), f"{folder}/ledger")
