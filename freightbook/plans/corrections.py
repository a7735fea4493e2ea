"""What the billing team has to correct: shipments, invoices and trips that billing misses or bills twice.

Each ``name(spark, source_dir)`` is one job over the whole freight tables; functions
that take DataFrames serve other sources and stored reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightbook.functions import as_date, extract_trip, month_start, normalize_plate, tracker_trip_key
from freightbook.operators.components import connected_components
from freightbook.operators.joins import attach, flag_missing, latest_invoice, nearest_by_day
from freightbook.operators.rules import UNDEFINED, posting_label
from freightbook.plans.analytics import duplicate_charge_components, legs_without_business_line, zero_receivable_conflicts
from freightbook.plans.lookups import leg_charges_of, operations_of, reconciliation_of, tables_of, waybill_branch_of
from freightbook.plans.report import BILLABLE_STATUSES, COMPONENTS, REPORT_COLUMNS, status_in
from freightbook.session import reliable_checkpoint
from freightbook.sources.tables import FreightTables

MONEY_SUM = "decimal(25,2)"


def _billable(t: FreightTables) -> DataFrame:
    return t.shipment.filter(status_in("status", BILLABLE_STATUSES))


def _dealt_by_shipment(t: FreightTables) -> FreightTables:
    """The tables with shipments in as many partitions as the session shuffles to, which Spark doesn't merge.

    Ids take far less room in a shuffle than in memory, so partitions merged by their shuffled size
    would join and count millions of shipments in one task.
    """
    partitions = int(t.spark.conf.get("spark.sql.shuffle.partitions"))
    return t.with_table("shipment", t.shipment.repartition(partitions, "id"))


def _total(col: str) -> F.Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast(MONEY_SUM)


# --- shipments ---------------------------------------------------------------


def unreported_shipments(spark, source_dir) -> DataFrame:
    """Billable shipments that a report can't list, for want of a date, branch, configuration or named customer."""
    t = tables_of(spark, source_dir)
    configured = t.shipment_config_link.join(t.shipment_config.select(F.col("id").alias("config_id")), "config_id", "left_semi")
    s = _billable(t).select("id", "amount_receivable", "branch_id", "customer_id", F.col("ts").isNull().alias("no_date"))
    s = flag_missing(s, t.branch, "branch_id", "id", "no_branch", "id")
    s = flag_missing(s, configured, "id", "shipment_id", "no_config", "id")
    s = flag_missing(s, t.party.filter("trade_name is not null"), "customer_id", "id", "no_customer", "id")
    reasons = ["no_date", "no_branch", "no_config", "no_customer"]
    return s.filter(" or ".join(reasons)).select("id", "amount_receivable", *reasons)


def double_billed_shipments(spark, source_dir) -> DataFrame:
    """Billable shipments that repeat an earlier one: the same waybill, or the same trip, customer and amount."""
    s = _billable(tables_of(spark, source_dir)).filter("amount_receivable > 0")
    s = s.select("id", "waybill_id", extract_trip("note").alias("trip_id"), "customer_id", "amount_receivable")
    for name, keys in (("same_waybill_as", ["waybill_id"]), ("same_trip_as", ["trip_id", "customer_id", "amount_receivable"])):
        known = s.dropna(subset=keys).groupBy(*keys).agg(F.min("id").alias("_first"), F.count("*").alias("_rows")).filter("_rows > 1")
        s = attach(s, known, keys, keys, {"_first": "_first"}, spread_nulls_by=F.col("id"))
        s = s.withColumn(name, F.when(F.col("_first") < F.col("id"), F.col("_first"))).drop("_first")
    repeats = F.col("same_waybill_as").isNotNull() | F.col("same_trip_as").isNotNull()
    return s.filter(repeats).select("id", "same_waybill_as", "same_trip_as", "amount_receivable")


def posting_totals(spark, source_dir) -> DataFrame:
    """Amounts to post in accounting per month, operation and posting label.

    As in the report, repeated legs (plate and value) and repeated charges (component and amount)
    of a shipment count once.
    """
    t = tables_of(spark, source_dir)
    t = t.with_table("shipment", _billable(t).filter("ts is not null"))
    labels = operations_of(t).select(
        "id", month_start("ts").alias("month"), "operation", posting_label("operation", "note", "_suffix", "_trip_flag").alias("posting_label")
    )
    legs = t.road_leg.groupBy("shipment_id", "plate", "leg_total").agg(F.min("id").alias("id"))
    charges = t.charge.select("shipment_id", "component_id", "amount").distinct()
    shares = leg_charges_of(t.with_table("road_leg", legs).with_table("charge", charges))
    sums = [F.sum(F.when(F.col("component_id") == c, F.col("share"))).alias(name) for c, name in COMPONENTS.items()]
    per_shipment = shares.groupBy("shipment_id").agg(*sums)
    rows = attach(labels, per_shipment, "id", "shipment_id")
    totals = [F.coalesce(F.sum(name), F.lit(0)).cast("decimal(38,9)").alias(name) for name in COMPONENTS.values()]
    return rows.groupBy("month", "operation", "posting_label").agg(F.count("*").alias("shipments"), *totals)


def billing_worklist(spark, source_dir) -> DataFrame:
    """Every billable shipment with something to correct, with all its problems, its amount and its invoice.

    Only rows with a problem are gathered, as pairs of shipment and problem.
    """
    t = tables_of(spark, source_dir)
    s, dealt = _billable(t), _dealt_by_shipment(t)
    checks = reconciliation_of(dealt.with_table("shipment", _billable(dealt))).select("shipment_id", "leg_id", "check_code")
    labels = operations_of(t.with_table("shipment", s)).withColumn("label", posting_label("operation", "note", "_suffix", "_trip_flag"))
    component = F.col("component_id").isin(list(COMPONENTS))
    problems = {
        "unreported": unreported_shipments(spark, dealt).select("id"),
        "no_waybill": waybill_branch_of(t, s.select("id", "waybill_id")).filter("waybill_no is null").select("id"),
        "no_leg": checks.filter("leg_id is null").select("shipment_id"),
        "no_business_line": legs_without_business_line(spark, dealt).select("shipment_id"),
        "repeated_charge": duplicate_charge_components(spark, t).filter(component).select("shipment_id"),
        "zero_receivable": zero_receivable_conflicts(spark, t).select("id"),
        "no_label": labels.filter((F.col("operation") != UNDEFINED) & (F.col("label") == UNDEFINED)).select("id"),
    }
    codes = {"no_trip": "no_trip", "no_plate": "no_plate", "trip_not_found": "trip_not_found", "mismatch": "mismatch"}
    found = checks.filter(F.col("check_code").isin(list(codes))).select(F.col("shipment_id").alias("_sid"), F.col("check_code").alias("problem"))
    for name, rows in problems.items():
        found = found.union(rows.select("*", F.lit(name)))
    per_shipment = found.groupBy("_sid").agg(F.collect_set("problem").alias("_problems"))
    names = [*problems, *codes]
    listed = s.join(per_shipment, s["id"] == per_shipment["_sid"])
    listed = attach(listed, latest_invoice(t.installment, t.invoice_installment), "receivable_id", "receivable_id", {"invoice_id": "invoice_id"}, spread_nulls_by=F.col("id"))
    flags = [F.array_contains("_problems", name).alias(name) for name in names]
    return listed.select("id", "customer_id", "amount_receivable", "invoice_id", *flags)


# --- trips -------------------------------------------------------------------


def missing_trip_suggestions(spark, source_dir) -> DataFrame:
    """For legs without a trip known to the tracker, the same truck's tracked trip nearest in time."""
    t = tables_of(spark, source_dir)
    legs = reconciliation_of(t).filter(F.col("check_code").isin("no_trip", "trip_not_found"))
    legs = legs.select("leg_id", "shipment_id", "check_code", normalize_plate("plate").alias("plate_key"), as_date("ts").alias("day"))
    legs = legs.filter(~F.col("plate_key").isin("", "NAN"))
    trips = t.tracker_trip.select(
        normalize_plate("plate").alias("plate_key"), as_date("started_at").alias("day"), "row_no", tracker_trip_key("trip_id").alias("trip_key")
    ).dropna(subset=["trip_key", "day"])
    nearest = nearest_by_day(legs.dropna(subset=["day"]), trips, "plate_key", "day", "row_no", ["trip_key"])
    legs = attach(legs, nearest, ["plate_key", "day"], ["plate_key", "day"], {"nearest": "nearest"}, spread_nulls_by=F.col("leg_id"))
    return legs.select(
        "leg_id", "shipment_id", "check_code",
        F.col("nearest.row_no").alias("suggested_row_no"), F.col("nearest.trip_key").alias("suggested_trip"),
        F.datediff("nearest.day", "day").alias("days_apart"),
    )


def unbilled_tracker_trips(spark, source_dir) -> DataFrame:
    """Trips of the tracker that no shipment's note names, each as its first row in sheet order."""
    t = tables_of(spark, source_dir)
    rows = t.tracker_trip.withColumn("trip_key", tracker_trip_key("trip_id")).filter("trip_key is not null")
    first = F.min(F.struct("row_no", normalize_plate("plate").alias("plate"), "started_at", "status"))
    trips = rows.groupBy("trip_key").agg(first.alias("first"))
    billed = t.shipment.select(extract_trip("note").cast("string").alias("trip_key")).filter("trip_key is not null")
    return trips.join(billed, "trip_key", "left_anti").select("trip_key", F.col("first.row_no").alias("first_row_no"), "first.plate", "first.started_at", "first.status")


# --- invoices and reports ----------------------------------------------------


def invoice_reconciliation(spark, source_dir) -> DataFrame:
    """Per invoice, the instalments it bills against the billable shipments that the report lists under it."""
    t = tables_of(spark, source_dir)
    billed = attach(t.invoice_installment.distinct(), t.installment, "installment_id", "id", {"id": "_known", "amount": "amount"})
    invoices = billed.groupBy("invoice_id").agg(F.count("_known").alias("installments"), _total("amount").alias("invoiced_amount"))
    latest = latest_invoice(t.installment, t.invoice_installment)
    listed = _billable(t).select("receivable_id", "amount_receivable").join(latest, "receivable_id")
    reported = listed.groupBy("invoice_id").agg(F.count("*").alias("shipments"), _total("amount_receivable").alias("reported_amount"))
    out = attach(invoices, reported, "invoice_id", "invoice_id").fillna(0, ["shipments"])
    out = out.withColumn("reported_amount", F.coalesce("reported_amount", F.lit(0).cast(MONEY_SUM)))
    return out.withColumn("difference", (F.col("invoiced_amount") - F.col("reported_amount")).cast(MONEY_SUM))


def invoice_correction_groups(spark, source_dir) -> DataFrame:
    """Invoices that hang together through shared instalments or receivables, with what each group bills.

    Invoices that share an instalment or a receivable are linked to the smallest of them, not to each
    other, so links never outnumber the billed instalments.
    """
    t = tables_of(spark, source_dir)
    known = t.installment.select(F.col("id").alias("installment_id"), "receivable_id", "amount")
    billed = t.invoice_installment.distinct().join(known, "installment_id")
    shared = ["receivable_id", F.when(F.col("receivable_id").isNull(), F.col("installment_id")).alias("alone")]
    billed = reliable_checkpoint(billed.select("invoice_id", "installment_id", "amount", *shared))
    first = billed.groupBy("receivable_id", "alone").agg(F.min("invoice_id").alias("first")).withColumnRenamed("alone", "_alone")
    same = billed["receivable_id"].eqNullSafe(first["receivable_id"]) & billed["alone"].eqNullSafe(first["_alone"])
    groups = connected_components(billed.join(first, same).select("invoice_id", "first"))
    invoices = attach(t.invoice_installment.select("invoice_id").distinct(), groups, "invoice_id", "node", {"component": "group_id"})
    invoices = invoices.withColumn("group_id", F.coalesce("group_id", "invoice_id"))

    parts = billed.join(invoices, "invoice_id").select("group_id", "installment_id", "receivable_id", "amount").distinct()
    amounts = parts.groupBy("group_id").agg(_total("amount").alias("invoiced_amount"))
    per_receivable = t.shipment.filter("receivable_id is not null").groupBy("receivable_id").agg(F.count("*").alias("_n"))
    shipments = parts.select("group_id", "receivable_id").distinct().join(per_receivable, "receivable_id").groupBy("group_id").agg(F.sum("_n").alias("shipments"))
    totals = invoices.groupBy("group_id").agg(F.count("*").alias("invoices"))
    totals = attach(attach(totals, amounts, "group_id", "group_id"), shipments, "group_id", "group_id").fillna(0, ["shipments"])
    totals = totals.withColumn("invoiced_amount", F.coalesce("invoiced_amount", F.lit(0).cast(MONEY_SUM)))
    return invoices.join(totals, "group_id").select("invoice_id", "group_id", "invoices", "invoiced_amount", "shipments")


def report_changes(delivered: DataFrame, current: DataFrame) -> DataFrame:
    """Rows that a current report has more or less often than a delivered one, as ``change`` and ``row_count``.

    Rows are compared by all report columns, NULL equal to NULL.  The delivered rows, less those
    ``removed`` and plus those ``added``, are the current rows.
    """
    both = delivered.select(*REPORT_COLUMNS, F.lit(-1).alias("_n")).union(current.select(*REPORT_COLUMNS, F.lit(1)))
    moved = both.groupBy(*REPORT_COLUMNS).agg(F.sum("_n").alias("_n")).filter("_n != 0")
    change = F.when(F.col("_n") > 0, F.lit("added")).otherwise(F.lit("removed"))
    return moved.select(*REPORT_COLUMNS, change.alias("change"), F.abs("_n").alias("row_count"))
