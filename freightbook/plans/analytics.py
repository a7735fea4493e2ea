"""Billing analytics and data-quality views built from the report's operators.

Each ``name(spark, source_dir)`` is one aggregated or filtered view over the
whole freight tables.  Group-bys aggregate partially before their shuffle;
running values over a global order use ``prefix_aggregate`` (range
partitions, never a single-task window); top-k per month relies on Spark's
window group limit, which keeps only k rows per month and map task before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightbook.functions import (
    as_date,
    parse_dmy_text,
    customer_label,
    extract_trip,
    full_label,
    has_service_day,
    month_start,
    normalize_plate,
    note_service_day,
    tracker_trip_key,
)
from freightbook.functions.labels import LABEL_WIDTH
from freightbook.operators.joins import attach, latest_invoice
from freightbook.operators.ordering import prefix_aggregate, report_sort_keys
from freightbook.plans.lookups import (
    STANDARD_CUSTOMER_TEXT,
    STANDARD_END,
    STANDARD_START,
    tables_of,
    leg_business_line_of,
    leg_charges_of,
    operations_of,
    reconciliation_of,
)
from freightbook.plans.report import BILLABLE_STATUSES, COMPONENTS, ReportParams, build_billing_report, materialized_shipments, status_in

MONEY_SUM = "decimal(25,2)"


def _money_sum(col: str) -> F.Column:
    return F.sum(F.col(col)).cast(MONEY_SUM)


def _billable(df: DataFrame) -> DataFrame:
    return df.filter(status_in("status", BILLABLE_STATUSES))


# --- report order ------------------------------------------------------------


def report_row_order(spark, source_dir) -> DataFrame:
    """Position of each (date text, waybill) pair of the standard report under its sort.

    Counts per pair, then a running sum over the global order computed per
    range partition (``prefix_aggregate``), so no task sees every pair.
    """
    report = build_billing_report(tables_of(spark, source_dir), ReportParams())
    pairs = report.groupBy("shipment_date", "waybill_no").agg(F.count(F.lit(1)).alias("row_count"))
    ranked = prefix_aggregate(pairs, report_sort_keys(), "row_count", "sum", "_before", inclusive=False)
    return ranked.select(
        "shipment_date",
        "waybill_no",
        (F.coalesce(F.col("_before"), F.lit(0)) + 1).cast("long").alias("first_position"),
        "row_count",
    )


# --- note quality ------------------------------------------------------------


def note_extraction_coverage(spark, source_dir) -> DataFrame:
    """Per month: shipments, those with a trip number, those with a '*DD/MM' day."""
    s = tables_of(spark, source_dir).shipment.filter(F.col("ts").isNotNull())
    return s.groupBy(month_start("ts").alias("month")).agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count(extract_trip("note")).alias("trips_found"),
        F.count_if(has_service_day("note")).alias("note_dates_found"),
    )


def service_day_divergence(spark, source_dir) -> DataFrame:
    """Billable shipments whose note's service day differs from the shipment's own 'dd/MM'."""
    s = _billable(tables_of(spark, source_dir).shipment).filter(F.col("ts").isNotNull())
    out = s.select("id", note_service_day("note").alias("service_day"), F.date_format("ts", "dd/MM").alias("shipment_day"))
    return out.filter(F.col("service_day").isNotNull() & (F.col("service_day") != F.col("shipment_day")))


# --- fleet and assignments ---------------------------------------------------


def vehicle_assignment_overlaps(spark, source_dir) -> DataFrame:
    """Pairs of assignments of one vehicle whose periods share at least one day.

    Output-sensitive: assignments are ranked per vehicle by start; every
    overlapping pair has its later-ranked member start inside the earlier one,
    and those members form a contiguous run of ranks up to ``reach`` (the
    number of assignments starting on or before the earlier one's end).  Each
    row expands only to its real partners, so non-overlapping pairs are never
    formed.
    """
    va = tables_of(spark, source_dir).vehicle_assignment
    valid = va.filter(F.col("valid_from").isNotNull() & (F.col("valid_to").isNull() | (F.col("valid_to") >= F.col("valid_from"))))
    order = [F.col("valid_from").asc(), F.col("valid_to").asc_nulls_last(), F.col("business_type_id").asc_nulls_first()]
    ranked = valid.withColumn("_rank", F.row_number().over(Window.partitionBy("vehicle_id").orderBy(*order)))
    # Starts and ends of one vehicle in one ordered stream; at equal dates the
    # starts come first, so a period ending the day another starts overlaps it.
    events = ranked.select("vehicle_id", F.col("valid_from").alias("_at"), F.lit(0).alias("_kind"), F.lit(None).cast("long").alias("_rank")).unionByName(
        ranked.filter(F.col("valid_to").isNotNull()).select("vehicle_id", F.col("valid_to").alias("_at"), F.lit(1).alias("_kind"), "_rank")
    )
    started = F.sum(1 - F.col("_kind")).over(
        Window.partitionBy("vehicle_id").orderBy("_at", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    reach = events.withColumn("_reach", started).filter(F.col("_kind") == 1).select("vehicle_id", "_rank", "_reach")
    sizes = ranked.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("_n"))
    a = ranked.join(reach, ["vehicle_id", "_rank"], "left").join(sizes, "vehicle_id")
    a = a.withColumn("_reach", F.coalesce(F.col("_reach"), F.col("_n")))
    a = a.filter(F.col("_reach") > F.col("_rank"))
    a = a.withColumn("_partner", F.explode(F.sequence(F.col("_rank") + 1, F.col("_reach"))))
    b = ranked.select(
        "vehicle_id",
        F.col("_rank").alias("_partner"),
        F.col("valid_from").alias("second_from"),
        F.col("valid_to").alias("second_to"),
        F.col("business_type_id").alias("second_business_type_id"),
    )
    pairs = a.join(b, ["vehicle_id", "_partner"])
    last = F.least(F.col("valid_to"), F.col("second_to"))
    first = F.greatest(F.col("valid_from"), F.col("second_from"))
    return pairs.select(
        "vehicle_id",
        F.col("valid_from").alias("first_from"),
        F.col("valid_to").alias("first_to"),
        F.col("business_type_id").alias("first_business_type_id"),
        "second_from",
        "second_to",
        "second_business_type_id",
        F.when(last.isNotNull(), F.datediff(last, first) + 1).cast("int").alias("overlap_days"),
    )


def legs_without_business_line(spark, source_dir) -> DataFrame:
    """Legs of billable shipments whose truck has no business line on the shipment date, and why."""
    t = tables_of(spark, source_dir)
    lines = _billable(leg_business_line_of(t))
    assigned = t.vehicle_assignment.select("vehicle_id").distinct().withColumn("_has_assignment", F.lit(True))
    lines = attach(lines, assigned, "vehicle_id", "vehicle_id", spread_nulls_by=F.col("leg_id"))
    per_leg = lines.groupBy("leg_id", "shipment_id").agg(
        F.first("plate", ignorenulls=True).alias("plate"),
        F.count("vehicle_id").alias("_vehicles"),
        F.count_if(F.coalesce(F.col("_has_assignment"), F.lit(False))).alias("_with_assignment"),
        F.count("valid_from").alias("_matched_periods"),
    )
    # A matched assignment always has a start date, even when its business type is NULL.
    missing = per_leg.filter(F.col("_matched_periods") == 0)
    reason = (
        F.when(F.col("plate").isNull(), F.lit("no_plate"))
        .when(F.col("_vehicles") == 0, F.lit("unknown_plate"))
        .when(F.col("_with_assignment") == 0, F.lit("no_assignment"))
        .otherwise(F.lit("out_of_period"))
    )
    return missing.select("leg_id", "shipment_id", reason.alias("reason"))


def duplicate_fleet_plates(spark, source_dir) -> DataFrame:
    """Normalised plates held by two or more vehicle ids."""
    v = tables_of(spark, source_dir).vehicle.filter(F.col("plate").isNotNull())
    out = v.groupBy(normalize_plate("plate").alias("plate_key")).agg(
        F.countDistinct("id").alias("vehicles"), F.countDistinct("plate").alias("raw_variants")
    )
    return out.filter(F.col("vehicles") >= 2)


def leg_plate_format_misses(spark, source_dir) -> DataFrame:
    """Raw leg plates that match no vehicle as typed but match one once normalised."""
    t = tables_of(spark, source_dir)
    legs = t.road_leg.filter(F.col("plate").isNotNull()).groupBy(F.col("plate").alias("raw_plate")).agg(
        F.count(F.lit(1)).alias("legs")
    )
    exact = t.vehicle.select(F.col("plate").alias("_vp")).filter(F.col("_vp").isNotNull()).distinct()
    legs = legs.join(exact, legs["raw_plate"] == exact["_vp"], "left_anti")
    legs = legs.withColumn("plate_key", normalize_plate("raw_plate"))
    by_key = t.vehicle.filter(F.col("plate").isNotNull()).groupBy(normalize_plate("plate").alias("_vk")).agg(
        F.countDistinct("id").alias("vehicle_ids")
    )
    out = legs.join(by_key, legs["plate_key"] == by_key["_vk"], "inner")
    return out.select("raw_plate", "plate_key", "legs", "vehicle_ids")


def vehicle_active_days(spark, source_dir) -> DataFrame:
    """Per vehicle: days with a leg, distinct legs and summed leg value (exact plate match)."""
    t = tables_of(spark, source_dir)
    s = t.shipment.filter(F.col("ts").isNotNull()).select(F.col("id").alias("_sid"), as_date("ts").alias("_day"))
    legs = t.road_leg.join(s, t.road_leg["shipment_id"] == s["_sid"], "inner")
    matched = attach(legs, t.vehicle, "plate", "plate", {"id": "vehicle_id"}, how="inner")
    # One row per (vehicle, leg) before summing, so a leg counts once per vehicle.
    per_leg = matched.groupBy("vehicle_id", "id").agg(F.first("leg_total").alias("leg_total"), F.first("_day").alias("_day"))
    return per_leg.groupBy("vehicle_id").agg(
        F.countDistinct("_day").alias("active_days"),
        F.count(F.lit(1)).alias("legs"),
        _money_sum("leg_total").alias("leg_value"),
    )


# --- charges and proration ---------------------------------------------------


def duplicate_charge_components(spark, source_dir) -> DataFrame:
    """(shipment, component) pairs with two or more charge rows.

    Nearly every pair is a group of its own, so rows are numbered in sorted order, which spills, instead
    of being gathered in a hash table per task.  The last row of a pair has its counts.
    """
    pair = Window.partitionBy("shipment_id", "component_id").orderBy("amount")
    numbered = tables_of(spark, source_dir).charge.select(
        "shipment_id", "component_id",
        F.row_number().over(pair).cast("long").alias("row_count"), F.dense_rank().over(pair).cast("long").alias("distinct_amounts"),
        F.lead(F.lit(True)).over(pair).isNull().alias("_last"),
    )
    return numbered.filter(F.col("_last") & (F.col("row_count") >= 2)).drop("_last")


def zero_receivable_conflicts(spark, source_dir) -> DataFrame:
    """Shipments whose zero receivable would make proration divide by zero."""
    t = tables_of(spark, source_dir)
    s = t.shipment.filter(F.col("amount_receivable") == 0).select("id", "status", "ts")
    legs = t.road_leg.filter(F.col("leg_total").isNotNull() & (F.col("leg_total") != 0))
    # Only legs of these few shipments are counted, not those of every shipment.
    legs = legs.join(s, legs["shipment_id"] == s["id"], "left_semi").groupBy("shipment_id").agg(F.count(F.lit(1)).alias("legs"))
    charged = t.charge.filter(F.col("component_id").isin(list(COMPONENTS)) & F.col("amount").isNotNull()).select(
        F.col("shipment_id").alias("_csid")
    )
    out = s.join(legs, s["id"] == legs["shipment_id"], "inner").drop("shipment_id")
    return out.join(charged, out["id"] == charged["_csid"], "left_semi")


def proration_residual(spark, source_dir) -> DataFrame:
    """Per shipment and component: component amount minus the legs' prorated shares."""
    t = tables_of(spark, source_dir)
    s = t.shipment.filter(F.col("amount_receivable").isNull() | (F.col("amount_receivable") != 0)).select(
        F.col("id").alias("_sid")
    )
    has_leg = t.road_leg.select(F.col("shipment_id").alias("_lsid"))
    ch = t.charge.filter(F.col("component_id").isin(list(COMPONENTS)))
    ch = ch.join(s, ch["shipment_id"] == s["_sid"], "left_semi").join(has_leg, ch["shipment_id"] == has_leg["_lsid"], "left_semi")
    amounts = ch.groupBy("shipment_id", "component_id").agg(_money_sum("amount").alias("amount_total"))
    shares = leg_charges_of(t).groupBy("shipment_id", "component_id").agg(F.sum("share").cast("decimal(38,9)").alias("share_total"))
    out = amounts.join(shares, ["shipment_id", "component_id"], "left")
    # Narrowed operands keep the difference at decimal(38,9) without losing the ninth decimal.
    residual = (F.col("amount_total").cast("decimal(27,9)") - F.col("share_total").cast("decimal(37,9)")).cast("decimal(38,9)")
    return out.select("shipment_id", "component_id", "amount_total", "share_total", residual.alias("residual"))


def _first_marked(df: DataFrame, mark: str, key: str, part: str) -> DataFrame:
    """``df`` spread by ``key``, with a column that is true for one row of each ``key`` and ``part``."""
    rows = Window.partitionBy(key, part).orderBy(key)
    return df.repartition(key).withColumn(mark, F.row_number().over(rows) == 1)


def charge_component_totals(spark, source_dir) -> DataFrame:
    """Charge rows, shipments and amount per component and month of the shipment.

    A shipment counts where the first of its rows for a component meets the first of its rows for a
    month, so no task has to remember which shipments it has seen.
    """
    t = tables_of(spark, source_dir)
    s = t.shipment.filter(F.col("ts").isNotNull()).select(F.col("id").alias("_sid"), month_start("ts").alias("month"))
    s = _first_marked(s, "_first_of_month", "_sid", "month")
    ch = _first_marked(t.charge.select("shipment_id", "component_id", "amount"), "_first_charge", "shipment_id", "component_id")
    return ch.join(s, ch["shipment_id"] == s["_sid"], "inner").groupBy("component_id", "month").agg(
        F.count(F.lit(1)).alias("charge_rows"),
        F.count_if(F.col("_first_charge") & F.col("_first_of_month")).alias("shipments"),
        _money_sum("amount").alias("amount"),
    )


def freight_share_by_truck_month(spark, source_dir, start=STANDARD_START, end=STANDARD_END, text=STANDARD_CUSTOMER_TEXT) -> DataFrame:
    """Prorated freight per month and normalised truck plate for a customer text and period.

    The qualifying shipments are materialised once; only their legs and
    freight charges are read into the leg-by-charge product.
    """
    t = tables_of(spark, source_dir)
    params = ReportParams(start=start, end=end, customer_text=text)
    s = materialized_shipments(t, params).select("id", "amount_receivable", month_start("ts").alias("month"))
    shares = leg_charges_of(t, shipments=s, components=[1])
    months = s.select(F.col("id").alias("_qid"), "month")
    rows = shares.join(months, shares["shipment_id"] == months["_qid"], "inner")
    return rows.groupBy("month", normalize_plate("plate").alias("plate_key")).agg(
        F.sum("share").cast("decimal(38,9)").alias("freight_share"),
        F.countDistinct("leg_id").alias("legs"),
        F.countDistinct("shipment_id").alias("shipments"),
    )


def top_customers_by_freight(spark, source_dir, k: int = 5) -> DataFrame:
    """The ``k`` customers with the largest freight charges in each month (ties by smaller id)."""
    t = tables_of(spark, source_dir)
    s = _billable(t.shipment).filter(F.col("ts").isNotNull() & F.col("customer_id").isNotNull())
    s = s.select(F.col("id").alias("_sid"), "customer_id", month_start("ts").alias("month"))
    ch = t.charge.filter((F.col("component_id") == 1) & F.col("amount").isNotNull())
    per = ch.join(s, ch["shipment_id"] == s["_sid"], "inner").groupBy("month", "customer_id").agg(
        _money_sum("amount").alias("freight")
    )
    w = Window.partitionBy("month").orderBy(F.desc("freight"), F.asc("customer_id"))
    ranked = per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("month", F.col("rank").cast("int"), "customer_id", "freight")


# --- receivables and invoices ------------------------------------------------


def receivable_by_site_month(spark, source_dir) -> DataFrame:
    """Billable shipments and amount per operating-site name and month."""
    t = tables_of(spark, source_dir)
    s = _billable(t.shipment).filter(F.col("ts").isNotNull())
    s = attach(s, t.business_type, "business_type_id", "id", {"name": "operating_site"})
    return s.groupBy(month_start("ts").alias("month"), "operating_site").agg(
        F.count(F.lit(1)).alias("shipments"), _money_sum("amount_receivable").alias("amount")
    )


def receivable_by_customer_month(spark, source_dir) -> DataFrame:
    """Billable shipments and amount per customer id and month."""
    s = _billable(tables_of(spark, source_dir).shipment).filter(F.col("ts").isNotNull())
    return s.groupBy("customer_id", month_start("ts").alias("month")).agg(
        F.count(F.lit(1)).alias("shipments"), _money_sum("amount_receivable").alias("amount")
    )


def uninvoiced_receivables(spark, source_dir) -> DataFrame:
    """Billable shipments per month whose receivable has no invoice yet."""
    t = tables_of(spark, source_dir)
    s = _billable(t.shipment).filter(F.col("ts").isNotNull() & F.col("receivable_id").isNotNull())
    inv = latest_invoice(t.installment, t.invoice_installment)
    s = attach(s, inv, "receivable_id", "receivable_id", {"invoice_id": "invoice_id"}).filter(F.col("invoice_id").isNull())
    has_inst = t.installment.select(F.col("receivable_id").alias("_ir")).distinct().withColumn("_has", F.lit(True))
    s = s.join(has_inst, s["receivable_id"] == has_inst["_ir"], "left")
    return s.groupBy(month_start("ts").alias("month")).agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count_if(F.col("_has").isNull()).alias("without_installments"),
        _money_sum("amount_receivable").alias("amount"),
    )


def invoice_reissues(spark, source_dir) -> DataFrame:
    """Instalments billed by two or more distinct invoices."""
    t = tables_of(spark, source_dir)
    per = t.invoice_installment.groupBy("installment_id").agg(
        F.countDistinct("invoice_id").alias("invoices"), F.max("invoice_id").alias("latest_invoice")
    ).filter(F.col("invoices") >= 2)
    inst = t.installment.select(F.col("id").alias("_iid"), "receivable_id")
    out = per.join(inst, per["installment_id"] == inst["_iid"], "inner")
    return out.select("installment_id", "receivable_id", "invoices", "latest_invoice")


def approx_receivable_quantiles(spark, source_dir, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of billed amount per operating site.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across tasks; its rank error is at most n / accuracy.
    """
    t = tables_of(spark, source_dir)
    s = _billable(t.shipment).filter(F.col("amount_receivable").isNotNull())
    s = attach(s, t.business_type, "business_type_id", "id", {"name": "operating_site"})
    q = F.percentile_approx("amount_receivable", [0.5, 0.9], accuracy)
    out = s.groupBy("operating_site").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(
        "operating_site", "n", F.col("_q")[0].cast("decimal(15,2)").alias("median"), F.col("_q")[1].cast("decimal(15,2)").alias("p90")
    )


# --- waybills ----------------------------------------------------------------


def waybill_number_duplicates(spark, source_dir) -> DataFrame:
    """Waybill numbers issued more than once by the same branch."""
    w = tables_of(spark, source_dir).waybill.filter(F.col("branch_id").isNotNull() & F.col("waybill_no").isNotNull())
    out = w.groupBy("branch_id", "waybill_no").agg(
        F.countDistinct("id").alias("waybills"), F.min("issued_at").alias("first_issued"), F.max("issued_at").alias("last_issued")
    )
    return out.filter(F.col("waybills") >= 2)


def orphan_waybills(spark, source_dir) -> DataFrame:
    """Waybills no shipment refers to."""
    t = tables_of(spark, source_dir)
    refs = t.shipment.select(F.col("waybill_id").alias("_ref")).filter(F.col("_ref").isNotNull())
    out = t.waybill.join(refs, t.waybill["id"] == refs["_ref"], "left_anti")
    return out.select("id", "waybill_no", "branch_id", "issued_at")


def waybill_issue_lag(spark, source_dir) -> DataFrame:
    """Hours from shipment to waybill issue per issuing branch and month."""
    t = tables_of(spark, source_dir)
    s = t.shipment.filter(F.col("ts").isNotNull() & F.col("waybill_id").isNotNull()).select("ts", "waybill_id")
    w = t.waybill.filter(F.col("issued_at").isNotNull()).select(F.col("id").alias("_wid"), "branch_id", "issued_at")
    pairs = s.join(w, s["waybill_id"] == w["_wid"], "inner")
    micros = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("issued_at"))
    pairs = pairs.withColumn("_lag", micros / F.lit(3600.0 * 1e6))
    return pairs.groupBy("branch_id", month_start("ts").alias("month")).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg("_lag").alias("avg_lag_hours"),
        F.max("_lag").alias("max_lag_hours"),
        F.count_if(F.col("_lag") < 0).alias("issued_before"),
    )


# --- customers ---------------------------------------------------------------


def customer_label_truncation(spark, source_dir) -> DataFrame:
    """Parties whose label is cut at 100 characters or shared with another party."""
    p = tables_of(spark, source_dir).party
    p = p.select("id", customer_label("trade_name", "tax_id").alias("customer_label"), F.length(full_label("trade_name", "tax_id")).alias("full_length"))
    shared = p.filter(F.col("customer_label").isNotNull()).groupBy(F.col("customer_label").alias("_l")).agg(
        F.countDistinct("id").alias("_ids")
    )
    out = p.join(shared, p["customer_label"] == shared["_l"], "left")
    out = out.withColumn("shared_with", F.coalesce(F.col("_ids") - 1, F.lit(0)).cast("long"))
    out = out.withColumn("truncated", F.coalesce(F.col("full_length") > LABEL_WIDTH, F.lit(False)))
    out = out.filter(F.col("truncated") | (F.col("shared_with") > 0))
    return out.select("id", "customer_label", F.col("full_length").cast("int"), "truncated", "shared_with")


def branch_operation_matrix(spark, source_dir) -> DataFrame:
    """Billable shipments counted by issuing branch tax id and resolved operation."""
    ops = _billable(operations_of(tables_of(spark, source_dir)))
    return ops.groupBy("branch_tax_id", "operation").agg(F.count(F.lit(1)).alias("shipments"))


# --- trips -------------------------------------------------------------------


def _trips(t) -> DataFrame:
    return t.shipment.withColumn("trip_id", extract_trip("note")).filter(F.col("trip_id").isNotNull())


def trip_load_summary(spark, source_dir) -> DataFrame:
    """Per trip found in notes: shipments, customers, amount and time spread."""
    s = _trips(tables_of(spark, source_dir))
    return s.groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.countDistinct("customer_id").alias("customers"),
        _money_sum("amount_receivable").alias("amount"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def shared_trips_across_customers(spark, source_dir, hot_customers=(1001, 1002)) -> DataFrame:
    """Trips whose shipments belong to two or more customers, with the share of the main accounts."""
    s = _trips(tables_of(spark, source_dir)).filter(F.col("customer_id").isNotNull())
    out = s.groupBy("trip_id").agg(
        F.countDistinct("customer_id").alias("customers"),
        F.count(F.lit(1)).alias("shipments"),
        F.count_if(F.col("customer_id").isin(list(hot_customers))).alias("_hot"),
    )
    out = out.filter(F.col("customers") >= 2)
    return out.select("trip_id", "customers", "shipments", (F.col("_hot") / F.col("shipments")).cast("double").alias("hot_share"))


def approx_distinct_trips_by_month(spark, source_dir, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct trip numbers per month (HyperLogLog++, relative error ``rsd``)."""
    s = _trips(tables_of(spark, source_dir)).filter(F.col("ts").isNotNull())
    return s.groupBy(month_start("ts").alias("month")).agg(
        F.approx_count_distinct("trip_id", rsd).cast("double").alias("distinct_trips")
    )


def tracker_conflicting_trips(spark, source_dir) -> DataFrame:
    """Trip keys exported on several tracker rows whose normalised plates disagree."""
    tr = tables_of(spark, source_dir).tracker_trip
    k = tr.select("row_no", tracker_trip_key("trip_id").alias("trip_key"), normalize_plate("plate").alias("_p")).filter(
        F.col("trip_key").isNotNull()
    )
    out = k.groupBy("trip_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("_p").alias("plates"),
        F.min(F.struct("row_no", "_p")).getField("_p").alias("first_plate"),
    )
    return out.filter((F.col("rows") >= 2) & (F.col("plates") >= 2))


def plate_mismatch_by_truck(spark, source_dir) -> DataFrame:
    """Per leg plate key: checks, mismatches and the different plates the tracker names."""
    rec = reconciliation_of(tables_of(spark, source_dir), keep_lookup=True)
    rec = rec.withColumn("plate_key", normalize_plate("plate"))
    out = rec.groupBy("plate_key").agg(
        F.count_if(F.col("check_code").isin("ok", "mismatch")).alias("checked"),
        F.count_if(F.col("check_code") == "mismatch").alias("mismatches"),
        F.countDistinct(F.when(F.col("check_code") == "mismatch", F.col("tracker_plate"))).alias("other_plates"),
    )
    return out.filter(F.col("mismatches") > 0)


# --- late rows ---------------------------------------------------------------


def backdated_shipments(spark, source_dir, days: int = 30) -> DataFrame:
    """Shipments whose process time is more than ``days`` before the latest one entered earlier."""
    s = tables_of(spark, source_dir).shipment.select("id", "ts")
    ranked = prefix_aggregate(s, [F.col("id").asc()], "ts", "max", "prior_max_ts", inclusive=False)
    late = ranked.filter(F.col("ts").isNotNull() & (F.col("ts") < F.col("prior_max_ts") - F.expr(f"INTERVAL {days} DAYS")))
    micros = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("prior_max_ts"))
    return late.select("id", "ts", "prior_max_ts", F.floor(micros / F.lit(86400 * 10**6)).cast("int").alias("days_back"))


def tracker_late_rows(spark, source_dir, days: int = 7) -> DataFrame:
    """Tracker rows whose trip started more than ``days`` before a row above them in the sheet."""
    tr = tables_of(spark, source_dir).tracker_trip.select("row_no", "trip_id", "started_at")
    ranked = prefix_aggregate(tr, [F.col("row_no").asc()], "started_at", "max", "prior_max", inclusive=False)
    late = ranked.filter(F.col("started_at").isNotNull() & (F.col("started_at") < F.col("prior_max") - F.expr(f"INTERVAL {days} DAYS")))
    return late.select("row_no", "trip_id", "started_at", "prior_max")




# --- added views ---------------------------------------------------------------


def leg_share_by_business_line(spark, source_dir) -> DataFrame:
    """Prorated freight per business line of the leg's truck and month, over billable shipments.

    A leg whose truck has two valid assignments on the shipment date counts in
    both lines, as the report lists it under both; legs without a line form
    the NULL group.
    """
    t = tables_of(spark, source_dir)
    lines = (
        leg_business_line_of(t)
        .filter(F.col("valid_from").isNotNull())
        .select("leg_id", "business_line")
        .distinct()
    )
    s = _billable(t.shipment).filter(F.col("ts").isNotNull()).select(F.col("id").alias("_sid"), month_start("ts").alias("month"))
    shares = leg_charges_of(t).filter(F.col("component_id") == 1)
    shares = shares.join(s, shares["shipment_id"] == s["_sid"], "inner")
    per_leg = shares.groupBy("leg_id", "month").agg(F.sum("share").cast("decimal(38,9)").alias("_share"))
    rows = per_leg.join(lines, "leg_id", "left")
    return rows.groupBy("month", "business_line").agg(
        F.sum("_share").cast("decimal(38,9)").alias("freight_share"), F.countDistinct("leg_id").alias("legs")
    )


def invoice_coverage_by_customer(spark, source_dir) -> DataFrame:
    """Per customer and month of billable shipments: billed amount, the part already invoiced, and its share."""
    t = tables_of(spark, source_dir)
    s = _billable(t.shipment).filter(F.col("ts").isNotNull())
    inv = latest_invoice(t.installment, t.invoice_installment)
    s = attach(s, inv, "receivable_id", "receivable_id", {"invoice_id": "invoice_id"}, spread_nulls_by=F.col("id"))
    out = s.groupBy("customer_id", month_start("ts").alias("month")).agg(
        F.count(F.lit(1)).alias("shipments"),
        _money_sum("amount_receivable").alias("amount"),
        F.sum(F.when(F.col("invoice_id").isNotNull(), F.col("amount_receivable"))).cast(MONEY_SUM).alias("invoiced_amount"),
    )
    share = (F.coalesce(F.col("invoiced_amount"), F.lit(0)) / F.col("amount")).cast("double")
    return out.withColumn("invoiced_share", F.when(F.col("amount") != 0, share))


# Aging buckets of instalments not yet invoiced: (label, first day past due, last day past due).
AGING_BUCKETS = (("0-30", 0, 30), ("31-60", 31, 60), ("61-90", 61, 90), ("91+", 91, None))


def receivable_aging(spark, source_dir, as_of: str = "31/12/2025") -> DataFrame:
    """Instalments no invoice bills yet, by days past due at ``as_of`` (day-first), with their amounts.

    Buckets: 'not_due' (due after ``as_of``), '0-30', '31-60', '61-90',
    '91+' days past due, and 'no_due_date'.
    """
    day = parse_dmy_text(as_of)
    t = tables_of(spark, source_dir)
    billed = t.invoice_installment.select(F.col("installment_id").alias("_billed"))
    open_inst = t.installment.join(billed, t.installment["id"] == billed["_billed"], "left_anti")
    past_due = F.datediff(F.lit(day), F.col("due_date"))
    bucket = F.when(F.col("due_date").isNull(), F.lit("no_due_date")).when(past_due < 0, F.lit("not_due"))
    for label, lo, hi in AGING_BUCKETS:
        cond = past_due >= lo if hi is None else past_due.between(lo, hi)
        bucket = bucket.when(cond, F.lit(label))
    return open_inst.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("installments"),
        F.countDistinct("receivable_id").alias("receivables"),
        _money_sum("amount").alias("amount"),
    )


def plate_check_by_month(spark, source_dir) -> DataFrame:
    """Plate check outcomes of all shipment legs per month of the shipment (NULL month for no date)."""
    rec = reconciliation_of(tables_of(spark, source_dir))
    return rec.groupBy(month_start("ts").alias("month"), "check_code").agg(F.count(F.lit(1)).alias("legs"))


__all__ = [n for n in dir() if not n.startswith("_") and callable(globals()[n]) and globals()[n].__module__ == __name__]
