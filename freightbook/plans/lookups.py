"""Operator-level jobs over the freight tables.

Each public function ``name(spark, source_dir)`` runs one operator of the
billing report or its audit over whole tables and returns a lazy DataFrame,
so every step of the report can be inspected and checked on its own.  The
``*_of`` functions take DataFrames and are what the report and audit reuse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightbook.functions import (
    as_date,
    customer_label,
    extract_trip,
    format_brl,
    format_dmy,
    in_period,
    marker_word,
    normalize_note,
    normalize_plate,
    service_day,
    tracker_trip_key,
    validate_period,
)
from freightbook.operators.joins import KeySet, attach, explode_components, join_effective, latest_invoice, widen_components
from freightbook.operators.proration import prorate
from freightbook.operators.reconcile import SystemNames, reconcile, tracker_snapshot, lookup_trip
from freightbook.operators.rules import STANDARD_RULES, lookup_operation, materialize_rules, posting_label, resolve_rules
from freightbook.plans.report import BILLABLE_STATUSES, COMPONENTS, name_contains, status_in
from freightbook.sources.tables import FreightTables

# Period of the standard monthly jobs, as day-first text.
STANDARD_START = "01/01/2024"
STANDARD_END = "31-12-2024"
STANDARD_CUSTOMER_TEXT = "tupiranga"


def tables_of(spark: SparkSession, source_dir) -> FreightTables:
    return source_dir if isinstance(source_dir, FreightTables) else FreightTables(spark, source_dir)


# --- filters -----------------------------------------------------------------


def shipment_status_filter(spark, source_dir, codes=BILLABLE_STATUSES) -> DataFrame:
    """Shipments whose status is one of the billable codes, compared exactly."""
    t = tables_of(spark, source_dir)
    return t.shipment.filter(status_in("status", codes)).select("id", "status")


def shipment_period_filter(spark, source_dir, start=STANDARD_START, end=STANDARD_END) -> DataFrame:
    """Shipments whose process date lies in [start, end]; bounds are day-first text."""
    lo, hi = validate_period(start, end)
    t = tables_of(spark, source_dir)
    return t.shipment.filter(in_period("ts", lo, hi)).select("id", as_date("ts").alias("shipment_day"))


def customer_name_search(spark, source_dir, text=STANDARD_CUSTOMER_TEXT) -> DataFrame:
    """Parties whose trade name contains ``text``, both lower-cased."""
    t = tables_of(spark, source_dir)
    return t.party.filter(name_contains("trade_name", text)).select("id", "trade_name")


def shipment_orphans(spark, source_dir) -> DataFrame:
    """Shipments with a non-NULL reference to a branch, party, waybill or business type that does not exist."""
    t = tables_of(spark, source_dir)
    s = t.shipment.select("id", "branch_id", "customer_id", "waybill_id", "business_type_id")
    refs = {
        "branch_missing": ("branch_id", t.branch),
        "customer_missing": ("customer_id", t.party),
        "waybill_missing": ("waybill_id", t.waybill),
        "business_type_missing": ("business_type_id", t.business_type),
    }
    for flag, (col, dim) in refs.items():
        found = dim.select(F.col("id").alias(f"_{flag}_k")).withColumn(f"_{flag}_f", F.lit(True))
        s = s.join(found, s[col] == found[f"_{flag}_k"], "left")
        s = s.withColumn(flag, F.col(col).isNotNull() & F.col(f"_{flag}_f").isNull()).drop(f"_{flag}_k", f"_{flag}_f")
    any_missing = F.col("branch_missing") | F.col("customer_missing") | F.col("waybill_missing") | F.col("business_type_missing")
    return s.filter(any_missing).select("id", *refs)


# --- joins -------------------------------------------------------------------


def leg_fanout_of(t: FreightTables) -> DataFrame:
    """Every shipment with each of its legs; a shipment without legs keeps one NULL leg."""
    legs = t.road_leg.select(F.col("id").alias("leg_id"), F.col("shipment_id").alias("_sid"), "plate", "leg_total")
    s = t.shipment.select(F.col("id").alias("shipment_id"), *[c for c in t.shipment.columns if c != "id"])
    return s.join(legs, s["shipment_id"] == legs["_sid"], "left").drop("_sid")


def shipment_leg_fanout(spark, source_dir) -> DataFrame:
    """Shipment-leg pairs, shipments without legs kept once."""
    return leg_fanout_of(tables_of(spark, source_dir)).select("shipment_id", "leg_id", "plate", "leg_total")


def leg_vehicle_match(spark, source_dir) -> DataFrame:
    """Vehicles whose plate equals each leg's raw plate exactly (no normalisation)."""
    t = tables_of(spark, source_dir)
    legs = t.road_leg.select(F.col("id").alias("leg_id"), "plate")
    return attach(legs, t.vehicle, "plate", "plate", {"id": "vehicle_id"}).select("leg_id", "vehicle_id")


def leg_business_line_of(t: FreightTables) -> DataFrame:
    """Legs of existing shipments with their vehicles and the assignments valid on the shipment date."""
    s = t.shipment.select(F.col("id").alias("_sid"), as_date("ts").alias("_day"), "status")
    legs = t.road_leg.select(F.col("id").alias("leg_id"), F.col("shipment_id"), "plate")
    out = legs.join(s, legs["shipment_id"] == s["_sid"], "inner").drop("_sid")
    out = attach(out, t.vehicle, "plate", "plate", {"id": "vehicle_id"}, spread_nulls_by=F.col("leg_id"))
    out = join_effective(
        out, t.vehicle_assignment, "vehicle_id", "vehicle_id", F.col("_day"),
        columns={"business_type_id": "business_type_id", "valid_from": "valid_from"},
        spread_nulls_by=F.col("leg_id"),
    )
    return attach(out, t.business_type, "business_type_id", "id", {"name": "business_line"})


def leg_business_line(spark, source_dir) -> DataFrame:
    """Business line of each leg's vehicle on the shipment date (effective-dated join)."""
    out = leg_business_line_of(tables_of(spark, source_dir))
    return out.select("leg_id", "vehicle_id", "business_type_id", "valid_from", "business_line")


def shipment_operating_site(spark, source_dir) -> DataFrame:
    """Operating site name of each shipment, from its own business type."""
    t = tables_of(spark, source_dir)
    s = t.shipment.select("id", "business_type_id")
    return attach(s, t.business_type, "business_type_id", "id", {"name": "operating_site"}).select("id", "operating_site")


def shipment_charge_pivot(spark, source_dir) -> DataFrame:
    """The six report components per shipment, one row per distinct combination."""
    t = tables_of(spark, source_dir)
    wide = widen_components(t.charge, "shipment_id", "component_id", "amount", COMPONENTS)
    s = t.shipment.select(F.col("id").alias("shipment_id"))
    out = attach(s, wide, "shipment_id", "shipment_id", {n: n for n in COMPONENTS.values()})
    return explode_components(out, list(COMPONENTS.values())).distinct()


def waybill_branch_of(t: FreightTables, s: DataFrame) -> DataFrame:
    """Add waybill_no and the issuing branch's tax id (the waybill's branch)."""
    out = attach(s, t.waybill, "waybill_id", "id", {"waybill_no": "waybill_no", "branch_id": "_wb_branch"})
    return attach(out, t.branch, "_wb_branch", "id", {"tax_id": "branch_tax_id"}).drop("_wb_branch")


def shipment_waybill_branch(spark, source_dir) -> DataFrame:
    """Waybill number and the waybill branch's tax id of each shipment."""
    t = tables_of(spark, source_dir)
    return waybill_branch_of(t, t.shipment.select("id", "waybill_id")).select("id", "waybill_no", "branch_tax_id")


def shipment_latest_invoice(spark, source_dir) -> DataFrame:
    """Highest invoice id billing an instalment of each shipment's receivable."""
    t = tables_of(spark, source_dir)
    inv = latest_invoice(t.installment, t.invoice_installment)
    s = t.shipment.select("id", "receivable_id")
    s = attach(s, inv, "receivable_id", "receivable_id", {"invoice_id": "invoice_id"}, spread_nulls_by=F.col("id"))
    return s.select("id", "invoice_id")


def customer_label_of(t: FreightTables, s: DataFrame) -> DataFrame:
    """Add the customer's report label (NULL for unknown customers or missing parts)."""
    p = t.party.select("id", customer_label("trade_name", "tax_id").alias("customer_label"))
    return attach(s, p, "customer_id", "id", {"customer_label": "customer_label"})


def shipment_customer_label(spark, source_dir) -> DataFrame:
    """Customer label of each shipment: trade name, space, tax id, cut to 100 characters."""
    t = tables_of(spark, source_dir)
    return customer_label_of(t, t.shipment.select("id", "customer_id")).select("id", "customer_label")


def leg_charges_of(t: FreightTables, on_zero: str = "zero", shipments: DataFrame | None = None, components=COMPONENTS) -> DataFrame:
    """Each leg of an existing shipment with each wanted charge row and its share.

    With ``shipments`` (a frame with id and amount_receivable) only those
    shipments' legs and charges are read: both tables are cut by a semi join
    on the counted key set before the leg-by-charge product is formed.
    """
    if shipments is None:
        s = t.shipment.select(F.col("id").alias("_sid"), "amount_receivable")
        legs_src, charge_src = t.road_leg, t.charge
    else:
        s = shipments.select(F.col("id").alias("_sid"), "amount_receivable")
        keys = KeySet(shipments, "id", unique=True)
        legs_src, charge_src = keys.restrict(t.road_leg, "shipment_id"), keys.restrict(t.charge, "shipment_id")
    legs = legs_src.select(F.col("id").alias("leg_id"), "shipment_id", "plate", "leg_total")
    legs = legs.join(s, legs["shipment_id"] == s["_sid"], "inner").drop("_sid")
    ch = charge_src.filter(F.col("component_id").isin(list(components))).select(
        F.col("shipment_id").alias("_csid"), "component_id", "amount"
    )
    out = legs.join(ch, legs["shipment_id"] == ch["_csid"], "inner").drop("_csid")
    return out.withColumn("share", prorate("amount", "leg_total", "amount_receivable", on_zero))


def leg_charge_proration(spark, source_dir, on_zero: str = "zero") -> DataFrame:
    """Share of each charge component carried by each road leg."""
    out = leg_charges_of(tables_of(spark, source_dir), on_zero)
    return out.select("leg_id", "shipment_id", "component_id", "amount", "share")


def money_text_format(spark, source_dir) -> DataFrame:
    """Every charge amount as Brazilian money text."""
    t = tables_of(spark, source_dir)
    return t.charge.select("shipment_id", "component_id", "amount", format_brl("amount").alias("amount_text"))


# --- text --------------------------------------------------------------------


def note_trip_extract(spark, source_dir) -> DataFrame:
    """Trip number written after 'VG' and a hyphen or en dash in each note."""
    t = tables_of(spark, source_dir)
    return t.shipment.select("id", extract_trip("note").alias("trip_id"))


def note_service_day(spark, source_dir) -> DataFrame:
    """Service day: the note's first '*DD/MM', else the shipment's own 'dd/MM'."""
    t = tables_of(spark, source_dir)
    return t.shipment.select("id", service_day("note", "ts").alias("service_day"))


def shipment_date_text(spark, source_dir) -> DataFrame:
    """Process date as 'dd-MM-yyyy'."""
    t = tables_of(spark, source_dir)
    return t.shipment.select("id", format_dmy("ts").alias("shipment_date"))


def plate_normalize(spark, source_dir) -> DataFrame:
    """Each distinct raw plate text of legs, fleet and tracker with its comparable key."""
    t = tables_of(spark, source_dir)
    raw = (
        t.road_leg.select(F.col("plate").alias("raw_plate"))
        .union(t.vehicle.select(F.col("plate").alias("raw_plate")))
        .union(t.tracker_trip.select(F.col("plate").alias("raw_plate")))
        .filter(F.col("raw_plate").isNotNull())
        .distinct()
    )
    return raw.select("raw_plate", normalize_plate("raw_plate").alias("plate_key"))


def tracker_trip_key_rows(spark, source_dir) -> DataFrame:
    """Exact trip key of every tracker row (NULL for ids that are not plain numbers)."""
    t = tables_of(spark, source_dir)
    return t.tracker_trip.select("row_no", tracker_trip_key("trip_id").alias("trip_key"))


def note_marker_word(spark, source_dir) -> DataFrame:
    """Normalised note and the word before its first standalone 'VG' (not the first word)."""
    t = tables_of(spark, source_dir)
    s = t.shipment.select("id", normalize_note("note").alias("note_key"))
    return s.withColumn("marker_word", marker_word("note_key"))


# --- rules -------------------------------------------------------------------


def standard_rules(t: FreightTables) -> DataFrame:
    """Rule table of the standard audit, keyed from the branch and party tables."""
    return materialize_rules(resolve_rules(t.spark, STANDARD_RULES, t.branch, t.party))


def operations_of(t: FreightTables, rules: DataFrame | None = None) -> DataFrame:
    """Shipments with branch_tax_id, customer_label, operation, suffix and trip flag."""
    rules = standard_rules(t) if rules is None else rules
    s = t.shipment.select("id", "customer_id", "waybill_id", "status", "note", "ts")
    s = waybill_branch_of(t, s)
    s = customer_label_of(t, s)
    return lookup_operation(s, rules)


def operation_lookup(spark, source_dir) -> DataFrame:
    """Operation of each shipment from the rule table; 'NÃO DEFINIDO' on a miss."""
    out = operations_of(tables_of(spark, source_dir))
    return out.select("id", "branch_tax_id", "customer_label", "operation")


def posting_label_rows(spark, source_dir) -> DataFrame:
    """Posting label of each shipment from its operation and note."""
    out = operations_of(tables_of(spark, source_dir))
    out = out.withColumn("posting_label", posting_label("operation", "note", "_suffix", "_trip_flag"))
    return out.select("id", "operation", "posting_label")


# --- reconciliation ----------------------------------------------------------


def tracker_snapshot_prepare(spark, source_dir) -> DataFrame:
    """One row per tracker trip key: first row in sheet order and its normalised plate."""
    return tracker_snapshot(tables_of(spark, source_dir).tracker_trip)


def tracker_trip_lookup(spark, source_dir) -> DataFrame:
    """For each shipment with a trip in its note: whether the tracker has it, and its first row."""
    t = tables_of(spark, source_dir)
    s = t.shipment.select("id", extract_trip("note").alias("trip_id")).filter(F.col("trip_id").isNotNull())
    out = lookup_trip(s, tracker_snapshot(t.tracker_trip), "trip_id")
    return out.select("id", "trip_id", "matched", "first_row_no", "tracker_plate")


def reconciliation_of(t: FreightTables, names: SystemNames = SystemNames(), keep_lookup: bool = False) -> DataFrame:
    """Every shipment-leg row with its trip and plate check against the tracker."""
    rows = leg_fanout_of(t).select("shipment_id", "leg_id", "plate", "ts", "customer_id", "status", extract_trip("note").alias("trip_id"))
    spread = F.struct(F.col("shipment_id"), F.col("leg_id"))
    return reconcile(rows, t.tracker_trip, "trip_id", "plate", names, spread=spread, keep_lookup=keep_lookup)


def plate_reconciliation(spark, source_dir) -> DataFrame:
    """Plate check of every shipment leg against the tracker's plate for the note's trip."""
    out = reconciliation_of(tables_of(spark, source_dir))
    return out.select("shipment_id", "leg_id", "trip_id", "check_code", "plate_check")


def unmatched_trips(spark, source_dir) -> DataFrame:
    """Trip numbers written in notes that no tracker row carries."""
    t = tables_of(spark, source_dir)
    s = t.shipment.select(extract_trip("note").alias("trip_id"), "ts").filter(F.col("trip_id").isNotNull())
    per_trip = s.groupBy("trip_id").agg(F.count(F.lit(1)).alias("shipments"), F.min("ts").alias("first_ts"))
    keys = t.tracker_trip.select(tracker_trip_key("trip_id").alias("_key")).filter(F.col("_key").isNotNull()).distinct()
    return per_trip.join(keys, per_trip["trip_id"].cast("string") == keys["_key"], "left_anti")


def reconciliation_status_counts(spark, source_dir) -> DataFrame:
    """Frequency of each plate check message over all shipment legs, largest first."""
    out = reconciliation_of(tables_of(spark, source_dir))
    counts = out.groupBy("plate_check", "check_code").agg(F.count(F.lit(1)).alias("row_count"))
    return counts.orderBy(F.desc("row_count"), "plate_check")

