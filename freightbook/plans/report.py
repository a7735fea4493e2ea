"""The billing report: one lazy plan from the freight tables to 18 report columns.

For a period and a customer search text it lists every distinct combination
of shipment, road leg, vehicle business line and charge components, with
each component prorated over the legs, money rendered as Brazilian text, and
the trip number and service day read from the note.

Plan shape (see ``explain``): the shipment filters reach the Parquet scan
and the qualifying shipments are written once to the checkpoint folder;
dimension tables (branch, business type, the matched parties) are small and
AQE broadcasts them; charges and instalments are cut to the qualifying
shipments by a semi join, broadcast when the counted key set is small and
shuffled otherwise; charges are widened with one aggregation on shipment
id.  What legs, charges and reference tables add is built from narrow rows
by shipment id; the wide rows, notes included, are shuffled once to meet them
and once, after partial aggregation, to remove duplicates.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightbook.functions import (
    as_date,
    customer_label,
    extract_trip,
    format_brl,
    format_dmy,
    in_period,
    note_service_day,
    validate_period,
)
from freightbook.operators.joins import (
    KeySet,
    attach,
    component_counts,
    explode_components,
    join_effective,
    latest_invoice,
    require_parent,
    widen_components,
)
from freightbook.operators.columns import map_columns
from freightbook.operators.proration import prorate
from freightbook.session import reliable_checkpoint
from freightbook.sources.tables import FreightTables

# Charge components of the report, by component id, in report order.
COMPONENTS: dict[int, str] = {1: "freight", 2: "toll", 3: "tax", 4: "other", 7: "unloading", 22: "overnight"}
BILLABLE_STATUSES: tuple[str, ...] = ("01", "02")

# The 16 values over which duplicates are removed, in report order.
DISTINCT_COLUMNS = [
    "shipment_date",
    "waybill_no",
    "business_line",
    "operating_site",
    "customer_label",
    "plate",
    "leg_total",
    *COMPONENTS.values(),
    "invoice_id",
    "branch_tax_id",
    "note",
]
REPORT_COLUMNS = [*DISTINCT_COLUMNS, "trip_id", "service_day"]
MONEY_COLUMNS = ["leg_total", *COMPONENTS.values()]


@dataclass(frozen=True)
class ReportParams:
    """Period (day-first text or dates, both ends inclusive) and customer search text."""

    start: str | dt.date = "01/01/2024"
    end: str | dt.date = "31/12/2024"
    customer_text: str = "tupiranga"
    on_zero: str = "zero"
    statuses: tuple[str, ...] = BILLABLE_STATUSES

    def period(self) -> tuple[dt.date, dt.date]:
        """Both bounds parsed; an unparsable bound or a start after the end raises ValueError."""
        start, end = validate_period(self.start, self.end)
        if start > end:
            raise ValueError(f"report period starts after it ends: {start} > {end}")
        return start, end


def status_in(col: str, codes: Sequence[str]):
    """Status equal to one of the codes exactly (case and blanks count)."""
    return F.col(col).isin(list(codes))


def name_contains(col: str, text: str):
    """Case-insensitive substring test; '%' and '_' in ``text`` are literal."""
    return F.lower(F.col(col)).contains(F.lower(F.lit(text)))


def qualifying_shipments(t: FreightTables, params: ReportParams) -> DataFrame:
    """Billable shipments of the period whose branch exists and whose customer matches.

    Adds ``customer_label``.  The status and period predicates are pushed to
    the Parquet scan; the customer match is an inner join with the matching
    parties only.
    """
    start, end = params.period()
    s = t.shipment.filter(status_in("status", params.statuses) & in_period("ts", start, end))
    s = require_parent(s, t.branch, "branch_id")
    party = t.party.filter(name_contains("trade_name", params.customer_text)).select(
        F.col("id").alias("_party_id"), customer_label("trade_name", "tax_id").alias("customer_label")
    )
    return s.join(party, s["customer_id"] == party["_party_id"], "inner").drop("_party_id")


def shipment_attributes(t: FreightTables, s: DataFrame) -> DataFrame:
    """Shipment-level report values: date, waybill and its branch, site and latest invoice."""
    receivables = KeySet(s, "receivable_id")
    s = s.withColumn("_day", as_date("ts"))
    s = attach(s, t.business_type, "business_type_id", "id", {"name": "operating_site"})
    s = attach(
        s, t.waybill, "waybill_id", "id", {"waybill_no": "waybill_no", "branch_id": "_wb_branch_id"}, spread_nulls_by=F.col("id")
    )
    s = attach(s, t.branch, "_wb_branch_id", "id", {"tax_id": "branch_tax_id"})
    inst = receivables.restrict(t.installment, "receivable_id")
    invoices = latest_invoice(inst, t.invoice_installment)
    return attach(s, invoices, "receivable_id", "receivable_id", {"invoice_id": "invoice_id"}, spread_nulls_by=F.col("id"))


def legs_with_business_line(t: FreightTables, s: DataFrame) -> DataFrame:
    """Each shipment with its legs (NULL leg when none), vehicles and valid business lines."""
    legs = t.road_leg.select(
        F.col("id").alias("leg_id"), F.col("shipment_id").alias("_leg_sid"), "plate", "leg_total"
    )
    out = s.join(legs, s["id"] == legs["_leg_sid"], "left").drop("_leg_sid")
    # Legs without a plate or a known vehicle are common; their NULL keys are spread.
    row = F.struct(F.col("id"), F.col("leg_id"))
    out = attach(out, t.vehicle, "plate", "plate", {"id": "vehicle_id"}, spread_nulls_by=row)
    out = join_effective(
        out,
        t.vehicle_assignment,
        "vehicle_id",
        "vehicle_id",
        F.col("_day"),
        columns={"business_type_id": "_line_id"},
        spread_nulls_by=row,
    )
    return attach(out, t.business_type, "_line_id", "id", {"name": "business_line"})


def shipment_charges(t: FreightTables, s: DataFrame, components: dict[int, str] = COMPONENTS) -> DataFrame:
    """Charges of the qualifying shipments widened to one array column per component."""
    ch = KeySet(s, "id", unique=True).restrict(t.charge, "shipment_id")
    return widen_components(ch, "shipment_id", "component_id", "amount", components)


def materialized_shipments(t: FreightTables, params: ReportParams) -> DataFrame:
    """Qualifying shipments written once to the checkpoint folder.

    The report reads them three times (rows, charges, instalments); the
    materialised copy is read instead of re-filtering the shipment table, and
    its exact size decides whether its keys are broadcast.
    """
    return reliable_checkpoint(qualifying_shipments(t, params))


def combined_rows(t: FreightTables, params: ReportParams, base: DataFrame | None = None) -> DataFrame:
    """All report rows after every join and fan-out, before duplicate removal (typed values).

    ``base`` is what ``materialized_shipments`` returned for the same tables and parameters, if that is at hand.
    """
    base = materialized_shipments(t, params) if base is None else base
    attributes = shipment_attributes(t, base.select("id", "ts", "business_type_id", "waybill_id", "receivable_id"))
    legs = legs_with_business_line(t, base.select("id", as_date("ts").alias("_day")))
    rows = base.select("id", "ts", "customer_label", "amount_receivable", "note")
    rows = rows.join(attributes.select("id", "waybill_no", "operating_site", "invoice_id", "branch_tax_id"), "id")
    rows = attach(rows, shipment_charges(t, base), "id", "shipment_id", {n: n for n in COMPONENTS.values()})
    rows = rows.join(legs.select("id", "plate", "leg_total", "business_line"), "id")
    rows = explode_components(rows, list(COMPONENTS.values()))
    return rows.select(
        format_dmy("ts").alias("shipment_date"),
        "waybill_no",
        "business_line",
        "operating_site",
        "customer_label",
        "plate",
        "leg_total",
        *[prorate(F.col(n), F.col("leg_total"), F.col("amount_receivable"), params.on_zero).alias(n) for n in COMPONENTS.values()],
        "invoice_id",
        "branch_tax_id",
        "note",
    )


def present(df: DataFrame) -> DataFrame:
    """Money as text, and trip and service day read from the note."""
    out = map_columns(df, MONEY_COLUMNS, format_brl)
    own_day = F.concat(F.substring("shipment_date", 1, 2), F.lit("/"), F.substring("shipment_date", 4, 2))
    out = out.withColumns(
        {
            "trip_id": extract_trip("note"),
            "service_day": F.coalesce(note_service_day("note"), own_day),
        }
    )
    return out.select(*REPORT_COLUMNS)


def build_billing_report(t: FreightTables, params: ReportParams = ReportParams()) -> DataFrame:
    """The 18-column billing report (unordered; see ``order_report``)."""
    return present(combined_rows(t, params).distinct())


def combined_row_count(t: FreightTables, base: DataFrame) -> DataFrame:
    """Number of combined rows, from per-shipment component counts, without expanding them.

    Each leg-level row fans out into the product over components of
    max(1, rows of that component).  ``base`` comes from ``materialized_shipments``.
    Returns one row: combined_rows.
    """
    rows = legs_with_business_line(t, shipment_attributes(t, base))
    ch = KeySet(base, "id", unique=True).restrict(t.charge, "shipment_id")
    counts = component_counts(ch, "shipment_id", "component_id", COMPONENTS)
    rows = attach(rows, counts, "id", "shipment_id", {n: n for n in COMPONENTS.values()})
    fan = F.lit(1).cast("decimal(38,0)")
    for n in COMPONENTS.values():
        fan = fan * F.greatest(F.coalesce(F.col(n), F.lit(0)), F.lit(1))
    return rows.agg(F.coalesce(F.sum(fan), F.lit(0)).cast("long").alias("combined_rows"))


def billing_report(spark, source_dir: str) -> DataFrame:
    """Billing report of the standard job: 2024, customers matching 'tupiranga'."""
    return build_billing_report(FreightTables(spark, source_dir), ReportParams())
