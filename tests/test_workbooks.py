"""Spreadsheet codec and folder jobs: exact round trips, discovery rules, failure isolation."""

from __future__ import annotations

import io
import os
import re
import tempfile
import zipfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from freightbook.sources import xlsx
from freightbook.sources.workbooks import file_status, list_inputs, read_workbooks, sheet_rows, write_workbooks
from freightbook.sources.xlsx import SheetWriter, column_index, column_letters, iter_sheet_rows

text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=30)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), text), st.one_of(st.none(), st.integers(-(2**63), 2**63 - 1))), max_size=20))
def test_sheet_round_trip(rows):
    buf = io.BytesIO()
    w = SheetWriter(buf, ["a", "b"])
    w.write_rows(rows)
    w.close()
    got = list(iter_sheet_rows(buf.getvalue()))
    assert got[0] == (1, ["a", "b"])
    for (n, values), (a, b) in zip(got[1:], rows):
        values = values + [None] * (2 - len(values))
        assert values[0] == a
        assert values[1] == (None if b is None else str(b))
    assert len(got) == len(rows) + 1


def test_odd_text_survives():
    # Made-up cell texts with control characters, escapes and blanks.
    odd = ["\x00\x01tab\tand\r\nreturn", "_x0041_ literal", "  padded  ", "", "ação – VG", "<&>\"'"]
    buf = io.BytesIO()
    w = SheetWriter(buf, ["v"])
    w.write_rows([[v] for v in odd])
    w.close()
    assert [r[1][0] if r[1] else None for r in list(iter_sheet_rows(buf.getvalue()))[1:]] == odd


def test_rows_beyond_a_full_sheet_continue_on_the_next(monkeypatch):
    monkeypatch.setattr(xlsx, "MAX_SHEET_ROWS", 4)
    for n in range(12):
        buf = io.BytesIO()
        w = SheetWriter(buf, ["a", "b"])
        w.write_rows([[str(i), i] for i in range(n)])
        w.close()
        assert w.data_rows == n
        assert list(iter_sheet_rows(buf.getvalue())) == [(1, ["a", "b"]), *((i + 2, [str(i), str(i)]) for i in range(n))]
        assert sum("worksheets" in name for name in zipfile.ZipFile(buf).namelist()) == max(1, -(-n // 3))


def test_folder_audit_and_its_rerun_read_reports_larger_than_a_sheet(spark, small_dir, monkeypatch):
    from freightbook.plans.folders import audit_changed_reports, audit_report_folder
    from freightbook.plans.lookups import standard_rules
    from freightbook.sources.tables import FreightTables

    monkeypatch.setattr(xlsx, "MAX_SHEET_ROWS", 4)
    folder = tempfile.mkdtemp(prefix="wb-large-")
    # A report and a tracker export of ten rows each, made up for the test; only the last trip has the report's plate.
    rows = spark.range(1, 11).selectExpr("id n", "'1' branch_tax_id", "'A' customer_label", "'VG' note", "100000 + id trip_id", "'AAA1A11' plate")
    trips = spark.range(1, 11).selectExpr("id n", "cast(100000 + id as string) trip", "if(id = 10, 'AAA1A11', 'BBB2B22') Placa")
    write_workbooks(rows, folder, F.lit("a"), [F.col("n")], rows.columns[1:], lambda k: "CONSULTA_a.xlsx")
    write_workbooks(trips.withColumnRenamed("trip", "Id"), folder, F.lit("g"), [F.col("n")], ["Id", "Placa"], lambda k: "Grid_a.xlsx")
    rules = standard_rules(FreightTables(spark, small_dir))
    for found in (audit_report_folder(spark, folder, rules), audit_changed_reports(spark, folder, rules, tempfile.mkdtemp(prefix="wb-ledger-"))):
        assert [(r["report_rows"], r["plates_ok"], r["plate_mismatch"]) for r in found.collect()] == [(10, 1, 9)]


def test_column_letters():
    for i in [0, 1, 25, 26, 27, 701, 702, 16383]:
        assert column_index(column_letters(i) + "1") == i


def test_discovery_is_case_sensitive(spark):
    folder = tempfile.mkdtemp(prefix="wb-list-")
    for name in ["CONSULTA_a.xlsx", "consulta_b.xlsx", "CONSULTA.csv", "CONSULTA_c.xls", "xCONSULTA.xlsx"]:
        with open(os.path.join(folder, name), "wb") as f:
            f.write(b"x")
    got = sorted(r["file_name"] for r in list_inputs(spark, folder, "CONSULTA").collect())
    assert got == ["CONSULTA_a.xlsx", "CONSULTA_c.xls"]
    assert list_inputs(spark, os.path.join(folder, "missing"), "CONSULTA").count() == 0


def test_write_and_read_folder(spark):
    folder = tempfile.mkdtemp(prefix="wb-rt-")
    rows = [(g, i, f"t{i}" if i % 3 else None, i * 10) for g in ("x", "y") for i in range(1, 40)]
    df = spark.createDataFrame(rows, "g string, i long, s string, n long")
    manifest = write_workbooks(df, folder, F.col("g"), [F.col("i")], ["i", "s", "n"], lambda k: f"part_{k}.xlsx")
    assert sorted((r["group_key"], r["row_count"]) for r in manifest.collect()) == [("x", 39), ("y", 39)]
    # A corrupt file next to the good ones, made up for the test.
    with open(os.path.join(folder, "part_z.xlsx"), "wb") as f:
        f.write(b"PK\x03\x04 broken")
    decoded = read_workbooks(spark, list_inputs(spark, folder, "part_"))
    status = {r["source_file"]: r["error"] for r in file_status(decoded).collect()}
    assert status["part_x.xlsx"] is None and status["part_y.xlsx"] is None and status["part_z.xlsx"]
    back = sheet_rows(decoded, {"i": "long", "s": "string", "n": "long"}).collect()
    got = sorted((r["source_file"][5], r["i"], r["s"], r["n"]) for r in back)
    assert got == sorted(rows)
    assert all(r["row_no"] == r["i"] for r in back)


def test_report_export_reads_back_exactly(spark, odd_dir):
    from collections import Counter

    from freightbook.plans.exports import export_report_workbooks
    from freightbook.plans.folders import LONG_REPORT_COLUMNS
    from freightbook.plans.report import REPORT_COLUMNS, ReportParams, build_billing_report
    from freightbook.sources.tables import FreightTables

    report = build_billing_report(FreightTables(spark, odd_dir), ReportParams(start="01/01/2023", end="31/12/2025", customer_text=""))
    folder = tempfile.mkdtemp(prefix="wb-report-")
    manifest = export_report_workbooks(report, folder).collect()
    decoded = read_workbooks(spark, list_inputs(spark, folder, "billing_report_"))
    assert all(r["header"] == REPORT_COLUMNS for r in file_status(decoded).collect())
    types = {c: ("long" if c in LONG_REPORT_COLUMNS else "string") for c in REPORT_COLUMNS}
    back = sheet_rows(decoded, types, blank_as_null=False).select(*REPORT_COLUMNS)
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, report.collect()))
    assert sum(r["row_count"] for r in manifest) == report.count()
    # Within each file the rows follow the report order: date text, then waybill number.
    for r in decoded.filter("row_no > 0").groupBy("source_file").agg(F.collect_list(F.struct("row_no", F.col("cells")["shipment_date"].alias("d"), F.col("cells")["waybill_no"].alias("w"))).alias("rows")).collect():
        rows = sorted(r["rows"], key=lambda x: x["row_no"])
        keys = [(x["d"] is None, x["d"] or "", x["w"] is None, int(x["w"]) if x["w"] else 0) for x in rows]
        assert keys == sorted(keys)


def test_tracker_snapshot_uses_first_export(spark):
    from freightbook.plans.folders import TrackerExportError, read_tracker_export, tracker_snapshot_of_folder

    folder = tempfile.mkdtemp(prefix="wb-grid-")
    assert tracker_snapshot_of_folder(spark, folder) is None
    # Two made-up tracker exports; only the first by path counts.
    first = spark.createDataFrame([(1, "10", "abc-1"), (2, "10", "zzz9"), (3, "11.0", " x y ")], "r long, Id string, Placa string")
    later = spark.createDataFrame([(1, "10", "other")], "r long, Id string, Placa string")
    write_workbooks(first, folder, F.lit("a"), [F.col("r")], ["Id", "Placa"], lambda k: "Grid_1.xlsx")
    write_workbooks(later, folder, F.lit("b"), [F.col("r")], ["Id", "Placa"], lambda k: "Grid_2.xlsx")
    snap = {r["trip_key"]: (r["first_row_no"], r["plate"], r["rows_with_key"], r["plates_differ"]) for r in tracker_snapshot_of_folder(spark, folder).collect()}
    assert snap == {"10": (1, "ABC1", 2, True), "11": (3, "XY", 1, False)}
    bad = tempfile.mkdtemp(prefix="wb-grid-bad-")
    write_workbooks(first.withColumnRenamed("Placa", "Plate"), bad, F.lit("a"), [F.col("r")], ["Id", "Plate"], lambda k: "Grid_1.xlsx")
    try:
        read_tracker_export(spark, bad)
        raise AssertionError("a tracker export without Placa must be rejected")
    except TrackerExportError as exc:
        assert "Placa" in str(exc)


def test_export_keeps_undated_rows(spark):
    from freightbook.plans.exports import export_report_workbooks
    from freightbook.plans.report import REPORT_COLUMNS

    row = {c: None for c in REPORT_COLUMNS}
    rows = [dict(row, shipment_date="05-02-2024", note="a"), dict(row, note="no date")]
    schema = ", ".join(f"{c} {'long' if c in ('waybill_no', 'invoice_id', 'trip_id') else 'string'}" for c in REPORT_COLUMNS)
    df = spark.createDataFrame([tuple(r[c] for c in REPORT_COLUMNS) for r in rows], schema)
    manifest = {r["file_name"]: (r["month"], r["row_count"]) for r in export_report_workbooks(df, tempfile.mkdtemp(prefix="wb-undated-")).collect()}
    assert manifest["billing_report_2024-02.xlsx"][1] == 1
    assert manifest["billing_report_undated.xlsx"] == (None, 1)


def test_listing_ignores_audited_subfolder(spark):
    folder = tempfile.mkdtemp(prefix="wb-sub-")
    os.makedirs(os.path.join(folder, "audited"))
    for name in ["CONSULTA_a.xlsx", os.path.join("audited", "CONSULTA_a.xlsx")]:
        with open(os.path.join(folder, name), "wb") as f:
            f.write(b"x")
    paths = [r["path"] for r in list_inputs(spark, folder, "CONSULTA").collect()]
    assert len(paths) == 1 and "/audited/" not in paths[0]


def test_folder_audit_names_what_it_rejects(spark, small_dir):
    from freightbook.plans.folders import audit_report_folder
    from freightbook.plans.lookups import standard_rules
    from freightbook.sources.tables import FreightTables

    folder = tempfile.mkdtemp(prefix="wb-audit-")
    # Reports and a tracker export without plates, made up for the test.
    rows = spark.createDataFrame([(1, "1", "A", "VG 123456"), (2, "1", "A", None)], "n long, branch_tax_id string, customer_label string, note string")
    write_workbooks(rows, folder, F.lit("a"), [F.col("n")], rows.columns[1:], lambda k: "CONSULTA_a.xlsx")
    write_workbooks(rows, folder, F.lit("g"), [F.col("n")], ["n"], lambda k: "Grid_a.xlsx")
    open(os.path.join(folder, "CONSULTA_b.xlsx"), "wb").close()
    rules = standard_rules(FreightTables(spark, small_dir))
    found = {r["source_file"]: r for r in audit_report_folder(spark, folder, rules).collect()}
    assert {k: (r["status"], r["reason"]) for k, r in found.items()} == {
        "CONSULTA_a.xlsx": ("audited", None),
        "CONSULTA_b.xlsx": ("rejected", "unreadable: empty file"),
        "Grid_a.xlsx": ("rejected", "missing columns: Id, Placa"),
    }

    write_workbooks(rows.select("n", F.col("n").alias("Id"), F.lit("AAA1A11").alias("Placa")), folder, F.lit("g"), [F.col("n")], ["Id", "Placa"], lambda k: "Grid_a.xlsx")
    found = {r["source_file"]: r for r in audit_report_folder(spark, folder, rules).collect()}
    assert sorted(found) == ["CONSULTA_a.xlsx", "CONSULTA_b.xlsx"]
    assert found["CONSULTA_a.xlsx"]["report_rows"] == 2 and found["CONSULTA_a.xlsx"]["plate_missing"] == 0
    audited = read_workbooks(spark, list_inputs(spark, os.path.join(folder, "audited"), "CONSULTA"))
    assert {r["plate_check"] for r in sheet_rows(audited, {"plate_check": "string"}).collect()} == {"Validação não realizada"}


def test_audited_files_keep_all_columns_in_order(spark, small_dir):
    from freightbook.plans.folders import audit_report_folder
    from freightbook.plans.lookups import standard_rules
    from freightbook.sources.tables import FreightTables

    folder = os.path.join(tempfile.mkdtemp(prefix="wb-extra-"), "with blank")
    # Two reports with columns of their own, made up for the test.
    rows = spark.createDataFrame([(1, "x", "1", "A", "VG 123456", "7.50"), (2, None, "1", "A", None, "")], "n long, seen string, branch_tax_id string, customer_label string, note string, paid string")
    write_workbooks(rows, folder, F.lit("a"), [F.col("n")], rows.columns, lambda k: "CONSULTA_a.xlsx")
    write_workbooks(rows, f"file:{folder}", F.lit("b"), [F.col("n")], rows.columns[2:5], lambda k: "CONSULTA_b.xlsx")
    found = audit_report_folder(spark, folder, standard_rules(FreightTables(spark, small_dir))).collect()
    assert sorted((r["source_file"], r["report_rows"]) for r in found) == [("CONSULTA_a.xlsx", 2), ("CONSULTA_b.xlsx", 2)]
    decoded = read_workbooks(spark, list_inputs(spark, f"{folder}/audited", "CONSULTA"))
    headers = {r["source_file"]: r["header"] for r in file_status(decoded).collect()}
    added = ["operation", "posting_label", "plate_check"]
    assert headers == {"CONSULTA_a.xlsx": [*rows.columns, *added], "CONSULTA_b.xlsx": [*rows.columns[2:5], *added]}
    cells = decoded.filter("row_no > 0 and source_file = 'CONSULTA_a.xlsx'").orderBy("row_no").select("cells").collect()
    assert [(r["cells"]["n"], r["cells"]["seen"], r["cells"]["paid"]) for r in cells] == [("1", "x", "7.50"), ("2", None, "")]


def test_report_csv_round_trip(spark, odd_dir):
    from collections import Counter

    from freightbook.plans.exports import read_report_csv, write_report_csv
    from freightbook.plans.report import ReportParams, build_billing_report
    from freightbook.sources.tables import FreightTables

    report = build_billing_report(FreightTables(spark, odd_dir), ReportParams(start="01/01/2023", end="31/12/2025", customer_text=""))
    root = os.path.join(tempfile.mkdtemp(prefix="csv-report-"), "report")
    write_report_csv(report, root)
    assert Counter(map(tuple, read_report_csv(spark, root).collect())) == Counter(map(tuple, report.collect()))


def _workbook(sheet: str, strings: str = "") -> bytes:
    """A workbook of one sheet, as other programs write it."""
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f"<workbook {ns}><sheets><sheet name='S' sheetId='1'/></sheets></workbook>")
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        z.writestr("xl/sharedStrings.xml", f"<sst {ns}>{strings}</sst>")
    return buf.getvalue()


@pytest.mark.parametrize("prefix", ["", "x:"])
@pytest.mark.parametrize("hidden", ["", "<!-- </row><row r='9'> -->"])
def test_parts_of_a_sheet_give_the_rows_of_the_whole(monkeypatch, prefix, hidden):
    ns = f'xmlns{":x" if prefix else ""}="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    # Every third row has a number of its own, which leaves a gap; the others follow the row before.
    rows, expected, position = [], [], 0
    for i in range(200):
        position += 2 if i % 3 == 0 else 1
        number = f' r="{position}"' if i % 3 == 0 else ""
        rows.append(f"<row{number}><c t='s'><v>{i % 7}</v></c><c><v>{i}</v></c></row>{hidden if i == 150 else ''}")
        expected.append((position, [f"text {i % 7}", str(i)]))
    sheet = f"<worksheet {ns}><sheetData>{''.join(rows)}</sheetData><rowBreaks/></worksheet>"
    if prefix:
        for tag in ("worksheet", "sheetData", "row", "rowBreaks", "c", "v"):
            sheet = re.sub(rf"<(/?){tag}(?=[ />])", rf"<\1x:{tag}", sheet)
    content = _workbook(sheet, "".join(f"<si><t>text {i}</t></si>" for i in range(7)))
    whole = list(iter_sheet_rows(content))
    monkeypatch.setattr(xlsx, "PART_BYTES", 300)
    parts = list(xlsx.iter_sheet_parts(content))
    assert len(parts) > 10
    assert [row for part in parts for row in xlsx.rows_of_part(part)] == whole == expected


def test_large_workbook_is_decoded_by_many_tasks(spark):
    folder = tempfile.mkdtemp(prefix="wb-large-")
    rows = spark.range(40_000).select("id", F.sha2(F.col("id").cast("string"), 512).alias("text"))
    write_workbooks(rows, folder, F.lit("a"), [F.col("id")], ["id", "text"], lambda k: "large.xlsx")
    decoded = read_workbooks(spark, list_inputs(spark, folder, "large"))
    found = sheet_rows(decoded, {"id": "long", "text": "string"})
    assert found.filter(F.col("row_no") == F.col("id") + 1).join(rows, ["id", "text"]).count() == 40_000
    per_task = found.groupBy(F.spark_partition_id()).count().collect()
    assert len(per_task) > 1 and max(r["count"] for r in per_task) < 30_000


def test_workbook_with_one_unreadable_part_is_rejected_once(spark, monkeypatch):
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rows = "".join(f"<row r='{i}'><c t='inlineStr'><is><t>v{i}</t></is></c></row>" for i in range(1, 100))
    folder = tempfile.mkdtemp(prefix="wb-broken-")
    # A cell with a broken end tag, made up for the test.
    for name, sheet in (("good", rows), ("bad", rows.replace("v60</t>", "v60</u>"))):
        with open(os.path.join(folder, f"part_{name}.xlsx"), "wb") as f:
            f.write(_workbook(f"<worksheet {ns}><sheetData>{sheet}</sheetData></worksheet>"))
    monkeypatch.setattr(xlsx, "PART_BYTES", 500)
    decoded = read_workbooks(spark, list_inputs(spark, folder, "part_"))
    status = {r["source_file"]: r for r in file_status(decoded).collect()}
    assert file_status(decoded).count() == 2
    assert status["part_good.xlsx"]["error"] is None and status["part_good.xlsx"]["header"] == ["v1"]
    assert "ParseError" in status["part_bad.xlsx"]["error"]
    assert {r["source_file"] for r in sheet_rows(decoded, {"v1": "string"}).collect()} == {"part_good.xlsx"}
