"""Plate reconciliation against the tracker's trip export.

The tracker export is reduced once to one row per trip key (the first row in
sheet order), then joined to the rows to check.  This replaces a per-row scan
of the export with one aggregation and one join; AQE picks broadcast or a
shuffled join from the measured size of the reduced export.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightbook.functions.text import MISSING_NOTE, normalize_plate, tracker_trip_key, trip_text
from freightbook.operators.joins import first_per_key


@dataclass(frozen=True)
class SystemNames:
    """Names of the two systems quoted in the check messages."""

    erp: str = "ERP"
    tracker: str = "Tracker"


CHECK_CODES = ("not_checked", "no_trip", "no_plate", "trip_not_found", "ok", "mismatch")


def messages(names: SystemNames = SystemNames()) -> dict[str, str]:
    """Message of each check code; 'mismatch' is a prefix + plate + suffix."""
    return {
        "not_checked": "Validação não realizada",
        "no_trip": "Viagem não encontrada na observação",
        "no_plate": f"Placa não informada no {names.erp}",
        "trip_not_found": f"Viagem não encontrada no {names.tracker}",
        "ok": f"Placa ok no {names.tracker}",
        "mismatch": f"Placa {{}} encontrada no {names.tracker}",
    }


class TrackerSchemaError(ValueError):
    """The tracker export lacks the trip id or the plate column."""


def require_tracker_columns(tracker: DataFrame, trip_col: str = "trip_id", plate_col: str = "plate") -> None:
    missing = [c for c in (trip_col, plate_col) if c not in tracker.columns]
    if missing:
        raise TrackerSchemaError(f"tracker export lacks column(s): {', '.join(missing)}")


def tracker_keys(tracker: DataFrame, trip_col: str = "trip_id") -> DataFrame:
    """Tracker rows with their exact trip key (NULL when the id is not a number)."""
    return tracker.withColumn("trip_key", tracker_trip_key(trip_col))


def tracker_snapshot(tracker: DataFrame, order_col: str = "row_no", trip_col: str = "trip_id", plate_col: str = "plate") -> DataFrame:
    """One row per trip key: the first row in sheet order and its normalised plate.

    Returns (trip_key, first_row_no, plate, rows_with_key, plates_differ).  Rows
    without a key are left out.  ``plates_differ`` compares normalised plates,
    NULL counting as empty.  One aggregation with map-side partial results.
    """
    require_tracker_columns(tracker, trip_col, plate_col)
    keyed = (
        tracker.select(order_col, tracker_trip_key(trip_col).alias("trip_key"), normalize_plate(plate_col).alias("_plate"))
        .filter(F.col("trip_key").isNotNull())
    )
    agg = keyed.groupBy("trip_key").agg(
        F.min(F.struct(F.col(order_col).alias("r"), F.col("_plate").alias("p"))).alias("_first"),
        F.count(F.lit(1)).alias("rows_with_key"),
        F.min("_plate").alias("_pmin"),
        F.max("_plate").alias("_pmax"),
    )
    return agg.select(
        "trip_key",
        F.col("_first.r").alias("first_row_no"),
        F.col("_first.p").alias("plate"),
        "rows_with_key",
        (F.col("_pmin") != F.col("_pmax")).alias("plates_differ"),
    )


def _spread_key(key: Column, spread: Column) -> Column:
    """Join key whose NULLs become distinct non-matching texts.

    Rows without a trip would otherwise all hash to one shuffle partition;
    tracker keys are digit strings, so a key starting with '~' never matches.
    """
    return F.coalesce(key, F.concat(F.lit("~"), F.xxhash64(spread).cast("string")))


def lookup_trip(df: DataFrame, snapshot: DataFrame, trip_col: str = "trip_id", spread: Column | None = None) -> DataFrame:
    """Add ``matched``, ``first_row_no`` and ``tracker_plate`` for each row's trip.

    A left join on the trip's decimal text; the snapshot has one row per key so
    rows never multiply.  ``spread`` (columns hashed for NULL trips) keeps
    trip-less rows from piling up in one partition.
    """
    key = trip_text(F.col(trip_col))
    if spread is not None:
        key = _spread_key(key, spread)
    snap = snapshot.select(
        F.col("trip_key").alias("_snap_key"),
        F.col("first_row_no"),
        F.col("plate").alias("tracker_plate"),
        F.lit(True).alias("matched"),
    )
    out = df.withColumn("_trip_join_key", key).join(snap, F.col("_trip_join_key") == snap["_snap_key"], "left")
    return out.withColumn("matched", F.coalesce(F.col("matched"), F.lit(False))).drop("_trip_join_key", "_snap_key")


def check_code(trip: Column, plate_key: Column, matched: Column, tracker_plate: Column, tracker_given: bool = True) -> Column:
    """Outcome code of the plate check; first rule wins."""
    if not tracker_given:
        return F.lit("not_checked")
    return (
        F.when(trip.isNull(), F.lit("no_trip"))
        .when((plate_key == "") | (plate_key == MISSING_NOTE), F.lit("no_plate"))
        .when(~matched, F.lit("trip_not_found"))
        .when(tracker_plate == plate_key, F.lit("ok"))
        .otherwise(F.lit("mismatch"))
    )


def check_message(code: Column, tracker_plate: Column, names: SystemNames = SystemNames()) -> Column:
    """Message of a check code; a mismatch names the tracker's normalised plate."""
    m = messages(names)
    prefix, suffix = m["mismatch"].split("{}")
    expr = F.when(code == "mismatch", F.concat(F.lit(prefix), F.coalesce(tracker_plate, F.lit("")), F.lit(suffix)))
    for c in CHECK_CODES:
        if c != "mismatch":
            expr = expr.when(code == c, F.lit(m[c]))
    return expr


def reconcile(
    df: DataFrame,
    tracker: DataFrame | None,
    trip_col: str = "trip_id",
    plate_col: str = "plate",
    names: SystemNames = SystemNames(),
    spread: Column | None = None,
    keep_lookup: bool = False,
) -> DataFrame:
    """Add ``check_code`` and ``plate_check`` comparing each row's plate with the tracker's.

    ``tracker`` holds the rows of the tracker's export, or their ``tracker_snapshot``.
    Without a tracker every row is 'not_checked'.  A tracker lacking the trip
    id or plate column raises before any row is checked.
    """
    if tracker is None:
        out = df.withColumn("check_code", F.lit("not_checked"))
        return out.withColumn("plate_check", F.lit(messages(names)["not_checked"]))
    snap = tracker if "first_row_no" in tracker.columns else tracker_snapshot(tracker)
    out = lookup_trip(df, snap, trip_col, spread=spread)
    code = check_code(F.col(trip_col), normalize_plate(plate_col), F.col("matched"), F.col("tracker_plate"))
    out = out.withColumn("check_code", code)
    out = out.withColumn("plate_check", check_message(F.col("check_code"), F.col("tracker_plate"), names))
    if not keep_lookup:
        out = out.drop("matched", "first_row_no", "tracker_plate")
    return out


def code_of_message(plate_check: Column, names: SystemNames = SystemNames()) -> Column:
    """Check code recovered from a stored message (every 'Placa … encontrada' is a mismatch)."""
    m = messages(names)
    prefix, suffix = m["mismatch"].split("{}")
    expr = None
    for c in CHECK_CODES:
        if c == "mismatch":
            continue
        cond = plate_check == m[c]
        expr = F.when(cond, F.lit(c)) if expr is None else expr.when(cond, F.lit(c))
    is_mismatch = plate_check.startswith(prefix) & plate_check.endswith(suffix)
    return expr.when(is_mismatch, F.lit("mismatch"))


__all__ = [
    "CHECK_CODES",
    "SystemNames",
    "TrackerSchemaError",
    "check_code",
    "check_message",
    "code_of_message",
    "first_per_key",
    "lookup_trip",
    "messages",
    "reconcile",
    "require_tracker_columns",
    "tracker_keys",
    "tracker_snapshot",
]
