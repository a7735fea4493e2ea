"""Auditing folders of report spreadsheets instead of a database.

``audit_report_folder`` discovers report workbooks by name, gates each on
the columns the audit needs, audits the rows of every accepted file in one
job (the audit is row-wise, so this equals auditing each file alone),
writes each audited file under ``audited/`` beside the inputs and returns a
summary per file.  A corrupt file or one lacking a column is rejected with
its reason; the others are still audited.

``read_tracker_export`` reads the tracker's trip grid from the first
``Grid*.xlsx``/``.xls`` file by path, keeping sheet order.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightbook.operators.quality import audit_summary
from freightbook.operators.reconcile import SystemNames, messages, tracker_snapshot
from freightbook.plans.audit import AUDIT_COLUMNS, REQUIRED_REPORT_COLUMNS, audit_report
from freightbook.plans.report import REPORT_COLUMNS
from freightbook.session import finished_folders, reliable_checkpoint
from freightbook.sources.workbooks import empty_inputs, file_status, list_inputs, read_workbooks, sheet_rows, write_workbooks

REPORT_PREFIX = "CONSULTA"
TRACKER_PREFIX = "Grid"
# Header names of the tracker's trip grid.
TRACKER_ID_HEADER = "Id"
TRACKER_PLATE_HEADER = "Placa"
LONG_REPORT_COLUMNS = ("waybill_no", "invoice_id", "trip_id")


class TrackerExportError(ValueError):
    """The tracker export can't be read or lacks the Id or Placa header."""

    def __init__(self, source_file: str, reason: str):
        super().__init__(f"{source_file}: {reason}")
        self.source_file, self.reason = source_file, reason


def first_file(files: DataFrame) -> DataFrame:
    """The listed file with the smallest path (a one-row frame, or empty)."""
    return files.orderBy("path").limit(1)


def read_tracker_export(spark: SparkSession, folder: str, prefix: str = TRACKER_PREFIX) -> DataFrame | None:
    """Tracker rows (source_file, row_no, trip_id, plate) of the first export file, or None.

    No matching file gives None, which disables plate checks.  A first file that is
    empty, or lacks the Id or Placa header, raises ``TrackerExportError``.
    """
    files = first_file(list_inputs(spark, folder, prefix))
    decoded = read_workbooks(spark, files)
    status = file_status(decoded).collect()
    empty = empty_inputs(spark, folder, prefix)
    if empty and (not status or empty[0] < status[0]["source_file"]):
        raise TrackerExportError(empty[0], "unreadable: empty file")
    if not status:
        return None
    st = status[0]
    if st["error"] is not None:
        raise TrackerExportError(st["source_file"], f"unreadable: {st['error']}")
    missing = [h for h in (TRACKER_ID_HEADER, TRACKER_PLATE_HEADER) if h not in (st["header"] or [])]
    if missing:
        raise TrackerExportError(st["source_file"], f"missing columns: {', '.join(missing)}")
    rows = sheet_rows(decoded, {TRACKER_ID_HEADER: "string", TRACKER_PLATE_HEADER: "string"})
    return rows.select(
        "source_file",
        F.col("row_no").cast("long"),
        F.col(TRACKER_ID_HEADER).alias("trip_id"),
        F.col(TRACKER_PLATE_HEADER).alias("plate"),
    )


def tracker_snapshot_of_folder(spark: SparkSession, folder: str, prefix: str = TRACKER_PREFIX) -> DataFrame | None:
    """One row per trip key from the first tracker export of ``folder`` (by path), or None without one."""
    rows = read_tracker_export(spark, folder, prefix)
    return None if rows is None else tracker_snapshot(rows)


def _gate(status: DataFrame) -> DataFrame:
    """Per file: accepted flag and reason (decode error or missing required columns)."""
    required = F.array(*[F.lit(c) for c in REQUIRED_REPORT_COLUMNS])
    missing = F.array_except(required, F.coalesce(F.col("header"), F.array().cast("array<string>")))
    reason = (
        F.when(F.col("error").isNotNull(), F.concat(F.lit("unreadable: "), F.col("error")))
        .when(F.size(missing) > 0, F.concat(F.lit("missing columns: "), F.array_join(missing, ", ")))
    )
    return status.select("source_file", "path", "header", reason.alias("reason"))


def audit_report_folder(
    spark: SparkSession,
    folder: str,
    rules: DataFrame,
    names: SystemNames = SystemNames(),
    out_subdir: str = "audited",
    only: DataFrame | None = None,
    snapshot: DataFrame | None = None,
) -> DataFrame:
    """Audit every report workbook of ``folder``, or those named in ``only`` (``source_file``), and summarise per file.

    With a ``snapshot`` of the tracker export (see ``tracker_snapshot``) the export itself is not read.

    Returns (source_file, status, reason, report_rows, trips_found,
    plates_ok, trip_not_in_tracker, trip_not_in_note, plate_missing,
    plate_mismatch, output_file).  Rejected files have zero counts.  A tracker
    export that can't be used is a rejected file too, and no plate is checked
    then; nor are those of a report without a plate column.  Audited files keep
    all columns of their report in order, further ones as text.
    """
    rejected = [(name, "unreadable: empty file") for name in empty_inputs(spark, folder, REPORT_PREFIX)]
    if snapshot is None:
        try:
            snapshot = tracker_snapshot_of_folder(spark, folder)
        except TrackerExportError as unusable:
            rejected.append((unusable.source_file, unusable.reason))
    reports = list_inputs(spark, folder, REPORT_PREFIX)
    if only is not None:
        reports = reports.join(only.select(F.col("source_file").alias("file_name")), "file_name", "left_semi")
    decoded = read_workbooks(spark, reports)
    gate = _gate(file_status(decoded))
    accepted = gate.filter(F.col("reason").isNull()).select("path")
    types = {c: ("long" if c in LONG_REPORT_COLUMNS else "string") for c in REPORT_COLUMNS}
    # Report text is read back as written: empty text stays empty, missing cells are NULL.
    rows = sheet_rows(decoded.join(F.broadcast(accepted), "path", "left_semi"), types, blank_as_null=False, others="other_cells")
    audited = audit_report(rows.select("source_file", "row_no", *REPORT_COLUMNS, "other_cells"), rules, snapshot, names)
    added = F.array(*(F.lit(c) for c in AUDIT_COLUMNS))
    kept = F.array_except("header", F.concat(added, F.array(F.lit(""))))
    headers = gate.filter(F.col("reason").isNull()).select("source_file", kept.alias("kept_header"))
    unchecked = F.when(~F.array_contains("kept_header", "plate"), messages(names)["not_checked"]).otherwise(F.col("plate_check"))
    # Both the files and the summary are made from the audited rows.
    audited = reliable_checkpoint(audited.join(F.broadcast(headers), "source_file").withColumn("plate_check", unchecked))
    out_dir = os.path.join(folder, out_subdir)
    manifest = write_workbooks(
        audited,
        out_dir,
        group=F.col("source_file"),
        order_by=[F.col("row_no")],
        columns=[*REPORT_COLUMNS, *AUDIT_COLUMNS],
        name_of=lambda key: key if key.endswith(".xlsx") else f"{os.path.splitext(key)[0]}.xlsx",
        header=F.concat("kept_header", added),
        others=F.col("other_cells"),
    )
    summary = audit_summary(audited, by=["source_file"], names=names)
    out = gate.join(summary, "source_file", "left").join(
        manifest.select(F.col("group_key").alias("source_file"), F.col("path").alias("output_file")), "source_file", "left"
    )
    counters = ["report_rows", "trips_found", "plates_ok", "trip_not_in_tracker", "trip_not_in_note", "plate_missing", "plate_mismatch"]
    unread = spark.createDataFrame(rejected, "source_file string, reason string")
    if only is not None:
        wanted = only.select("source_file").union(spark.createDataFrame([(name,) for name, _ in rejected if name.startswith(TRACKER_PREFIX)], "name string"))
        unread = unread.join(wanted, "source_file", "left_semi")
    return out.unionByName(unread, allowMissingColumns=True).select(
        "source_file",
        F.when(F.col("reason").isNull(), F.lit("audited")).otherwise(F.lit("rejected")).alias("status"),
        "reason",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counters],
        "output_file",
    )


def _digests(spark: SparkSession, folder: str, prefix: str) -> DataFrame:
    """(source_file, digest) of the workbooks of a folder, by their bytes."""
    paths = [row["path"] for row in list_inputs(spark, folder, prefix).select("path").collect()]
    empty = spark.createDataFrame([(name,) for name in empty_inputs(spark, folder, prefix)], "source_file string")
    empty = empty.withColumn("digest", F.sha2(F.lit(""), 256))
    if not paths:
        return empty
    files = spark.read.format("binaryFile").load(paths)
    return files.select(F.element_at(F.split("path", "/"), -1).alias("source_file"), F.sha2("content", 256).alias("digest")).union(empty)


def audit_changed_reports(spark: SparkSession, folder: str, rules: DataFrame, ledger: str, names: SystemNames = SystemNames()) -> DataFrame:
    """Audit the report workbooks of ``folder`` that are new or changed since the last run, and return the ledger.

    The ledger below ``ledger`` holds, for each run, every file ever seen: its ``digest``, its ``change``
    (``new``, ``changed``, ``unchanged`` by its bytes, or ``removed``), the ``last_run`` that audited or rejected
    it, and what ``audit_report_folder`` said of its latest content.  Workbooks that need no audit are not
    decoded.  Another tracker export makes every report's audit out of date, so all are audited again; the
    snapshot of each export is kept beside the runs, so an unchanged one is not decoded either.

    A tracker export that can't be used raises ``TrackerExportError``, as the ledger would keep reports
    whose plates were not checked.  A stopped run leaves no entry and is simply run again.
    """
    finished = finished_folders(spark, ledger)
    runs = [int(name.removeprefix("run=")) for name in finished if name.startswith("run=")]
    run = max(runs, default=0) + 1
    tracker = _digests(spark, folder, TRACKER_PREFIX).agg(F.min(F.struct("source_file", "digest")).getField("digest")).first()[0]
    snapshot = None
    if tracker is not None:
        kept_snapshot = f"_tracker-{tracker}"
        if kept_snapshot not in finished:
            tracker_snapshot_of_folder(spark, folder).write.mode("overwrite").parquet(f"{ledger}/{kept_snapshot}")
        snapshot = spark.read.parquet(f"{ledger}/{kept_snapshot}")
    now = _digests(spark, folder, REPORT_PREFIX).withColumnRenamed("digest", "_digest")
    if runs:
        before = spark.read.parquet(f"{ledger}/run={run - 1}")
    else:
        before = spark.createDataFrame([], "source_file string, digest string, tracker string, change string, last_run int")
    known = F.col("digest").isNotNull() & (F.col("change") != "removed")
    change = (
        F.when(F.col("_digest").isNull(), "removed").when(~F.coalesce(known, F.lit(False)), "new")
        .when(F.col("_digest") == F.col("digest"), "unchanged").otherwise("changed")
    )
    files = reliable_checkpoint(before.join(now, "source_file", "full").withColumn("_change", change))
    stale = F.col("_change").isin("new", "changed") | ((F.col("_change") == "unchanged") & ~F.col("tracker").eqNullSafe(F.lit(tracker)))
    audited = audit_report_folder(spark, folder, rules, names, only=files.filter(stale), snapshot=snapshot)
    fresh = files.filter(stale).select("source_file", F.col("_digest").alias("digest"), F.lit(tracker).alias("tracker"), F.col("_change").alias("change"), F.lit(run).alias("last_run"))
    fresh = fresh.join(audited, "source_file")
    kept = files.filter(~stale).withColumn("change", F.col("_change")).drop("_digest", "_change")
    fresh.unionByName(kept, allowMissingColumns=True).write.mode("overwrite").parquet(f"{ledger}/run={run}")
    return spark.read.parquet(f"{ledger}/run={run}")
