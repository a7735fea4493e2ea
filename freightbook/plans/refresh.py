"""Keeping a stored audited report current when a new tracker export arrives.

The audited report is stored once with a stable ``row_id``.  A refresh
recomputes the plate check of every current row against the new export and
writes only the rows whose check changed, as (row_id, plate_check) in a new
``changes/version=<n>`` folder; the stored rows are never rewritten.
Reading overlays the latest change of each row on the stored rows (merge on
read, the changes side is small and broadcast by AQE).  ``compact_audit``
folds the changes into a fresh copy when they have piled up.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightbook.operators.reconcile import SystemNames, reconcile
from freightbook.plans.audit import AUDIT_COLUMNS
from freightbook.plans.report import REPORT_COLUMNS
from freightbook.session import path_exists, reliable_checkpoint

AUDITED_COLUMNS = [*REPORT_COLUMNS, *AUDIT_COLUMNS]
ROW_ID = "row_id"
CHANGE_SCHEMA = "row_id long, plate_check string, version long"


def _base(root: str) -> str:
    return os.path.join(root, "rows")


def _changes(root: str) -> str:
    return os.path.join(root, "changes")


def store_audit(audited: DataFrame, root: str, replace: bool = False) -> None:
    """Store an audited report with a stable row id.

    An existing store at ``root`` is an error unless ``replace`` is set, which
    replaces its rows and its changes.
    """
    mode = "overwrite" if replace else "errorifexists"
    rows = audited.select(*AUDITED_COLUMNS).withColumn(ROW_ID, F.monotonically_increasing_id())
    rows.write.mode(mode).parquet(_base(root))
    empty = audited.sparkSession.createDataFrame([], CHANGE_SCHEMA)
    empty.write.mode(mode).partitionBy("version").parquet(_changes(root))


def current_audit(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows with the latest changed plate check of each row applied (row_id kept)."""
    rows = spark.read.parquet(_base(root))
    if not path_exists(spark, _changes(root)):
        return rows
    changes = spark.read.schema(CHANGE_SCHEMA).parquet(_changes(root))
    latest = changes.groupBy(ROW_ID).agg(F.max_by("plate_check", "version").alias("_latest_check"))
    out = rows.join(latest, ROW_ID, "left")
    return out.withColumn("plate_check", F.coalesce(F.col("_latest_check"), F.col("plate_check"))).drop("_latest_check")


def read_audit(spark: SparkSession, root: str) -> DataFrame:
    """The stored audited report as it stands now."""
    return current_audit(spark, root).select(*AUDITED_COLUMNS)


def refresh_audit(spark: SparkSession, root: str, tracker: DataFrame, names: SystemNames = SystemNames()) -> int:
    """Bring every stored plate check up to date with ``tracker``; returns the number of rows changed.

    Only changed checks are written; rows keep their values and multiplicities.
    """
    old = current_audit(spark, root).withColumnRenamed("plate_check", "_old_check")
    fresh = reconcile(old, tracker, "trip_id", "plate", names, spread=F.col(ROW_ID))
    changed = fresh.filter(~F.col("plate_check").eqNullSafe(F.col("_old_check"))).select(ROW_ID, "plate_check")
    changed = reliable_checkpoint(changed)
    version = time.time_ns()
    changed.write.mode("overwrite").parquet(os.path.join(_changes(root), f"version={version}"))
    return spark.read.parquet(os.path.join(_changes(root), f"version={version}")).count()


def compact_audit(spark: SparkSession, root: str, new_root: str) -> None:
    """Write the current audit as a fresh store at ``new_root`` with no pending changes."""
    store_audit(read_audit(spark, root), new_root)
