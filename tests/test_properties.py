"""Properties: normalisation laws, audit keeps rows and is idempotent, results do not depend on partitioning."""

from __future__ import annotations

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from freightbook.functions import normalize_plate, strip_blanks, tracker_trip_key
from freightbook.plans.audit import audit_report
from freightbook.plans.lookups import standard_rules
from freightbook.plans.report import ReportParams, build_billing_report
from freightbook.sources.tables import FreightTables

plates = st.text(alphabet=st.sampled_from(list("abcXYZ019 -.\t ç")), max_size=12)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.one_of(st.none(), plates), min_size=1, max_size=30))
def test_plate_key_laws(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "p string")
    rows = df.select(
        normalize_plate("p").alias("k"), normalize_plate(normalize_plate("p")).alias("kk"), strip_blanks(normalize_plate("p")).alias("ks")
    ).collect()
    for r in rows:
        # A second pass can only strip white space that deleting a hyphen or space exposed.
        assert r["kk"] == r["ks"]
        assert " " not in r["k"] and "-" not in r["k"]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.integers(0, 10**12), min_size=1, max_size=20), st.integers(0, 3), st.booleans())
def test_trip_key_matches_its_number(spark, numbers, zeros, fraction):
    texts = [("0" * zeros) + str(n) + (".000" if fraction else "") for n in numbers]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(tracker_trip_key("t")).collect()]
    assert got == [str(n) for n in numbers]


def test_audit_keeps_rows_and_is_idempotent(spark, odd_dir):
    t = FreightTables(spark, odd_dir)
    report = build_billing_report(t, ReportParams())
    once = audit_report(report, standard_rules(t), t.tracker_trip)
    twice = audit_report(once, standard_rules(t), t.tracker_trip)
    assert once.count() == report.count()
    assert once.columns == twice.columns
    assert Counter(map(tuple, once.collect())) == Counter(map(tuple, twice.collect()))


def test_report_does_not_depend_on_partitioning(spark, small_dir):
    t = FreightTables(spark, small_dir)
    base = Counter(map(tuple, build_billing_report(t, ReportParams()).collect()))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            assert Counter(map(tuple, build_billing_report(t, ReportParams()).collect())) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_without_tracker_nothing_is_checked(spark, small_dir):
    t = FreightTables(spark, small_dir)
    out = audit_report(build_billing_report(t, ReportParams()), standard_rules(t), None)
    assert {r[0] for r in out.select("plate_check").distinct().collect()} <= {"Validação não realizada"}
    assert out.filter(F.col("operation").isNull()).count() == 0


def test_audit_outcomes_sum_to_rows(spark, odd_dir):
    from freightbook.operators.quality import audit_summary

    t = FreightTables(spark, odd_dir)
    audited = audit_report(build_billing_report(t, ReportParams(start="01/01/2023", end="31/12/2025", customer_text="")), standard_rules(t), t.tracker_trip)
    r = audit_summary(audited).first()
    outcomes = r["plates_ok"] + r["trip_not_in_tracker"] + r["trip_not_in_note"] + r["plate_missing"] + r["plate_mismatch"]
    assert outcomes == r["report_rows"] > 0
    assert r["trips_found"] == r["report_rows"] - r["trip_not_in_note"]


money = st.decimals(min_value=-10**12, max_value=10**12, places=2, allow_nan=False, allow_infinity=False)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(money, money, money), min_size=1, max_size=40))
def test_prorate_matches_exact_decimal(spark, rows):
    from decimal import ROUND_HALF_UP, Decimal, localcontext

    from freightbook.operators.proration import prorate

    df = spark.createDataFrame(rows, "a decimal(15,2), p decimal(15,2), w decimal(15,2)")
    got = [r[0] for r in df.select(prorate("a", "p", "w", "zero")).collect()]
    with localcontext() as ctx:
        ctx.prec = 80
        for (a, p, w), g in zip(rows, got):
            want = Decimal(0) if p == 0 or w == 0 else (a * p / w).quantize(Decimal("1e-9"), rounding=ROUND_HALF_UP)
            assert g == want, (a, p, w, g, want)


# Whole part and fraction of a double are exact below 2**53, the range the money text is exact in.
@settings(max_examples=40, deadline=None)
@given(st.lists(st.floats(min_value=-(2.0**53), max_value=2.0**53, allow_nan=False, allow_infinity=False), min_size=1, max_size=40))
def test_money_text_matches_python_rounding(spark, values):
    from freightbook.functions import format_brl

    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(format_brl("x")).collect()]
    want = [f"{v:,.2f}".translate(str.maketrans(",.", ".,")) for v in values]
    assert got == want


# Notes made up around a known trip number and a known word, so the expected answers need no search.
fillers = st.lists(st.sampled_from(["CARGA", "x", "12", "ISENÇÃO", "*", "/", "AVGX"]), max_size=4)
trips = st.integers(min_value=0, max_value=2**63 - 1)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(fillers, st.sampled_from(["MANUTENÇÃO", "b", "7"]), st.sampled_from(["-", " - ", "–", "\t–"]), trips), min_size=1, max_size=30))
def test_trip_and_marker_word_of_built_notes(spark, parts):
    from freightbook.functions import extract_trip, marker_word, normalize_note

    notes = [(" ".join([*before, word, "VG", f"VG{dash}{trip}"]),) for before, word, dash, trip in parts]
    df = spark.createDataFrame(notes, "note string")
    got = df.select(extract_trip("note").alias("t"), marker_word(normalize_note("note")).alias("w")).collect()
    assert [(r["t"], r["w"]) for r in got] == [(trip, word.upper()) for _, word, _, trip in parts]
