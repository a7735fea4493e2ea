"""Golden cases of the column functions, evaluated on small rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from freightbook.functions import (
    customer_label,
    extract_trip,
    format_brl,
    marker_word,
    normalize_note,
    normalize_plate,
    parse_dmy,
    parse_dmy_text,
    service_day,
    tracker_trip_key,
    validate_period,
)


def one_column(spark, values, fn, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {type_}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_parse_dmy_column(spark):
    got = one_column(spark, ["01/02/2025", "1-2-2025", "01/02-2025", "31/02/2025", "2025-02-01", "01-02-25", None], parse_dmy)
    d = dt.date(2025, 2, 1)
    assert got == [d, d, d, None, None, None, None]


def test_parse_dmy_text_rejects():
    assert parse_dmy_text("1/2/2025") == dt.date(2025, 2, 1)
    for bad in ["31/02/2025", "2025-02-01", "01-02-25", "x"]:
        with pytest.raises(ValueError):
            parse_dmy_text(bad)
    lo, hi = validate_period("31/12/2024", "01/01/2024")
    assert lo > hi


def test_format_brl(spark):
    values = ["1234567.891", "-1234.5", "2.675", "0.125", "-0.001", "0E-20", "nan", "abc", "", None, "0"]
    got = one_column(spark, values, format_brl)
    assert got == ["1.234.567,89", "-1.234,50", "2,67", "0,12", "-0,00", "0,00", "0,00", "0,00", "0,00", "0,00", "0,00"]


def test_format_brl_decimal(spark):
    df = spark.createDataFrame([(Decimal("1234567.89"),), (Decimal("-1234.50"),), (None,)], "x decimal(15,2)")
    assert [r[0] for r in df.select(format_brl("x")).collect()] == ["1.234.567,89", "-1.234,50", "0,00"]


def test_extract_trip(spark):
    values = ["VG - 007", "VG–12", "VG - 5", "AVG-9 VG-3", "vg - 1", "VG 12", None, "CARGA EXTRA VG - 00123",
              "VG - 99999999999999999999", "VG\t-\t4", "x VG 1 VG-2"]
    assert one_column(spark, values, extract_trip) == [7, 12, 5, 9, None, None, None, 123, None, 4, 2]


def test_service_day(spark):
    df = spark.createDataFrame(
        [(n, dt.datetime(2025, 2, 1, 13, 5)) for n in ["x *15/03 *16/03", "*99/99", "*5/3", "15/03", None, "*5/3 *07/08"]]
        + [(None, None)],
        "note string, ts timestamp_ntz",
    )
    got = [r[0] for r in df.select(service_day("note", "ts")).collect()]
    assert got == ["15/03", "99/99", "01/02", "01/02", "01/02", "07/08", None]


def test_normalize_plate(spark):
    values = [" abc-1d 23\t", "a.b", None, "", " xyz-9 "]
    assert one_column(spark, values, normalize_plate) == ["ABC1D23", "A.B", "", "", "XYZ9"]


def test_normalize_note(spark):
    assert one_column(spark, ["\tisenção vg\n", None, "  "], normalize_note) == ["ISENÇÃO VG", "NAN", ""]


def test_marker_word(spark):
    values = ["A B VG - 1", "A VG B VG", "VG - 1 X VG - 2", "VG VG 1", "A VG", "VG - 1", "A VG-1", "A AVG B", "XVG VG"]
    got = one_column(spark, values, lambda c: marker_word(normalize_note(c)))
    assert got == ["B", "A", "X", "VG", "A", None, None, None, "XVG"]


def test_tracker_trip_key(spark):
    values = ["123", "120.0", "0", "1.234", " 0123 ", "n/d", "", None, "00", "12.", ".5", "1.2.3", "12a"]
    got = one_column(spark, values, tracker_trip_key)
    assert got == ["123", "120", "0", "1234", "123", None, None, None, "0", "12", "05", None, None]


def test_customer_label(spark):
    long_name = "N" * 95
    df = spark.createDataFrame([(long_name, "12.345"), ("Acme", None), (None, "1"), ("Açaí", "9")], "n string, t string")
    got = [r[0] for r in df.select(customer_label("n", "t")).collect()]
    assert got == [(long_name + " 12.345")[:100], None, None, "Açaí 9"]
    assert len(got[0]) == 100


def test_normalize_id_and_coerce(spark):
    from freightbook.functions import coerce_numeric, normalize_id

    assert one_column(spark, [" 1.234-5 ", "007", "1,5", None], normalize_id) == ["12345", "007", "1,5", ""]
    got = one_column(spark, ["123", " 123.0 ", "12d", "n/d", None], coerce_numeric)
    assert got == [Decimal("123"), Decimal("123"), None, None, None]


def test_derive_and_map_columns(spark):
    from freightbook.operators.columns import derive, is_zero_or_null, map_columns

    df = spark.createDataFrame([(1, 0), (2, None), (3, 5)], "a long, b long")
    once = derive(df, c=F.col("a") * 2, tag="x")
    twice = derive(once, c=F.col("a") * 2, tag="x")
    assert once.columns == twice.columns == ["a", "b", "c", "tag"]
    mapped = map_columns(df, ["b", "missing"], lambda c: F.coalesce(c, F.lit(-1)))
    assert [r["b"] for r in mapped.orderBy("a").collect()] == [0, -1, 5]
    assert [r[0] for r in df.orderBy("a").select(is_zero_or_null("b")).collect()] == [True, True, False]


def test_money_text_of_very_large_amounts(spark):
    values = {"1e18": "1.000.000.000.000.000.000,00", "2e19": "20.000.000.000.000.000.000,00", "-1e30": "-1" + ".000" * 10 + ",00"}
    df = spark.createDataFrame([(float(v),) for v in values], "v double").select(F.format_number("v", 0), format_brl("v"))
    assert [r[1] for r in df.collect()] == list(values.values())


def test_money_text_keeps_the_sign_of_zero(spark):
    from freightbook.functions import format_brl

    rows = spark.createDataFrame([(1, -0.0), (2, 0.0), (3, -0.001)], "n long, x double").orderBy("n")
    assert [r[0] for r in rows.select(format_brl("x")).collect()] == ["-0,00", "0,00", "-0,00"]
