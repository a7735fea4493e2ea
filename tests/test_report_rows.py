"""The billing report over hand-built tables: every expected row is worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from freightbook.plans.report import REPORT_COLUMNS, ReportParams, build_billing_report
from freightbook.sources.schemas import SCHEMAS
from freightbook.sources.tables import FreightTables

DAY = dt.datetime(2024, 3, 5, 14, 30)
D = Decimal

#: One shipment of 1,000.00 on 5 March 2024 with one leg; the cases below change it.
BASE = {
    "shipment": [(1, DAY, "01", 10, 50, 100, 500, 900, D("1000.00"), "VG - 77 *04/03")],
    "road_leg": [(1, 1, "AAA1", D("1000.00"))],
    "charge": [(1, 1, D("800.00")), (1, 2, D("50.00"))],
    "waybill": [(500, 12345, 11, DAY, "k")],
    "installment": [(700, 900, dt.date(2024, 4, 1), D("500.00")), (701, 900, dt.date(2024, 5, 1), D("500.00"))],
    "invoice_installment": [(31, 700)],
    "tracker_trip": [],
    "branch": [(10, "10.000.000/0001-10", "North"), (11, "11.000.000/0001-11", "South")],
    "business_type": [(50, "Site"), (51, "Dry bulk"), (52, "Parcels")],
    "party": [(100, "Acme Foods", "33.000.000/0001-33", "J"), (101, None, "1", "J"), (102, "Other", "2", "J")],
    "vehicle": [(200, "AAA1")],
    "vehicle_assignment": [(200, 51, dt.date(2024, 1, 1), None)],
}
ROW = {
    "shipment_date": "05-03-2024", "waybill_no": 12345, "business_line": "Dry bulk", "operating_site": "Site",
    "customer_label": "Acme Foods 33.000.000/0001-33", "plate": "AAA1", "leg_total": "1.000,00", "freight": "800,00", "toll": "50,00",
    "tax": "0,00", "other": "0,00", "unloading": "0,00", "overnight": "0,00", "invoice_id": 31, "branch_tax_id": "11.000.000/0001-11",
    "note": "VG - 77 *04/03", "trip_id": 77, "service_day": "04/03",
}


def shipment(**values) -> list[tuple]:
    names = SCHEMAS["shipment"].names
    return [tuple({**dict(zip(names, BASE["shipment"][0])), **values}[n] for n in names)]


CASES = {
    "one leg, waybill of another branch": ({}, [{}]),
    "overlapping assignments give one row each, both bounds included": (
        {"vehicle_assignment": [(200, 51, dt.date(2024, 3, 5), dt.date(2024, 3, 5)), (200, 52, dt.date(2024, 1, 1), None), (200, 50, dt.date(2024, 3, 6), None)]},
        [{}, {"business_line": "Parcels"}],
    ),
    "charges repeated with other amounts give every combination, equal ones merge": (
        {"charge": [(1, 1, D("800.00")), (1, 1, D("800.00")), (1, 1, D("10.00")), (1, 2, D("50.00")), (1, 2, None), (1, 99, D("7.00"))]},
        [{"freight": f, "toll": t} for f in ("800,00", "10,00") for t in ("50,00", "0,00")],
    ),
    "the highest invoice of any instalment": ({"invoice_installment": [(31, 700), (40, 701), (99, 999)]}, [{"invoice_id": 40}]),
    "no invoice and no waybill": (
        {"invoice_installment": [], "waybill": []},
        [{"invoice_id": None, "waybill_no": None, "branch_tax_id": None}],
    ),
    "a shipment without legs stays": (
        {"road_leg": [(1, 2, "AAA1", D("9.00"))]},
        [{"plate": None, "leg_total": "0,00", "business_line": None, "freight": "0,00", "toll": "0,00"}],
    ),
    "legs share the charges; equal legs merge; plates match as typed": (
        {"road_leg": [(1, 1, "AAA1", D("250.00")), (2, 1, "AAA1", D("250.00")), (3, 1, "aaa1", D("750.00"))]},
        [{"leg_total": "250,00", "freight": "200,00", "toll": "12,50"}, {"plate": "aaa1", "business_line": None, "leg_total": "750,00", "freight": "600,00", "toll": "37,50"}],
    ),
    "last moment of the period, own day without a note": (
        {"shipment": shipment(ts=dt.datetime(2024, 3, 31, 23, 59, 59), note=None, status="02")},
        [{"shipment_date": "31-03-2024", "note": None, "trip_id": None, "service_day": "31/03"}],
    ),
    "after the period": ({"shipment": shipment(ts=dt.datetime(2024, 4, 1))}, []),
    "status must be exact": ({"shipment": shipment(status="01 ")}, []),
    "unknown branch": ({"shipment": shipment(branch_id=12)}, []),
    "unnamed customer": ({"shipment": shipment(customer_id=101)}, []),
    "another customer": ({"shipment": shipment(customer_id=102)}, []),
    "nothing to receive": ({"shipment": shipment(amount_receivable=D("0.00"))}, [{"freight": "0,00", "toll": "0,00"}]),
}


@pytest.mark.parametrize("case", CASES)
def test_report_rows(spark, case):
    changed, expected = CASES[case]
    frames = {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in {**BASE, **changed}.items()}
    report = build_billing_report(FreightTables(spark, "", frames), ReportParams(start="01/03/2024", end="31/03/2024", customer_text="ACME"))
    assert report.columns == REPORT_COLUMNS
    rows = [{**ROW, **values} for values in expected]
    assert sorted((r.asDict() for r in report.collect()), key=str) == sorted(rows, key=str)


def test_division_by_zero_stops_the_report_if_asked(spark):
    frames = {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in {**BASE, "shipment": shipment(amount_receivable=D("0.00"))}.items()}
    params = ReportParams(start="01/03/2024", end="31/03/2024", customer_text="acme", on_zero="error")
    with pytest.raises(Exception, match="(?i)zero"):
        build_billing_report(FreightTables(spark, "", frames), params).collect()
