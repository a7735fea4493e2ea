"""Golden cases of the DataFrame operators on rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from freightbook.operators.joins import attach, explode_components, join_effective, latest_invoice, widen_components
from freightbook.operators.ordering import order_report, prefix_aggregate
from freightbook.operators.proration import prorate
from freightbook.operators.quality import audit_summary
from freightbook.operators.reconcile import reconcile, tracker_snapshot
from freightbook.operators.rules import classify, rules_frame
from freightbook.functions import in_period


def test_prorate_cases(spark):
    rows = [
        (Decimal("100"), Decimal("250"), Decimal("1000"), Decimal("25")),
        (Decimal("100"), Decimal("0"), Decimal("0"), Decimal("0")),
        (Decimal("100"), None, Decimal("1000"), Decimal("0")),
        (None, Decimal("250"), Decimal("0"), Decimal("0")),
        (Decimal("100"), Decimal("250"), None, Decimal("0")),
        (Decimal("1"), Decimal("1"), Decimal("3"), Decimal("0.333333333")),
        (Decimal("-2"), Decimal("1"), Decimal("3"), Decimal("-0.666666667")),
    ]
    df = spark.createDataFrame(rows, "a decimal(15,2), p decimal(15,2), w decimal(15,2), want decimal(38,9)")
    got = df.select(prorate("a", "p", "w", "error").alias("s"), "want").collect()
    assert all(r["s"] == r["want"] for r in got), got


def test_prorate_zero_receivable(spark):
    df = spark.createDataFrame([(Decimal("100"), Decimal("250"), Decimal("0"))], "a decimal(15,2), p decimal(15,2), w decimal(15,2)")
    assert df.select(prorate("a", "p", "w", "zero")).first()[0] == 0
    with pytest.raises(Exception, match="zero amount_receivable"):
        df.select(prorate("a", "p", "w", "error")).collect()


def test_period_bounds(spark):
    df = spark.createDataFrame(
        [(1, dt.datetime(2024, 12, 31, 23, 59)), (2, dt.datetime(2025, 1, 1, 0, 0)), (3, dt.datetime(2024, 1, 1)), (4, None)],
        "id long, ts timestamp_ntz",
    )
    kept = {r[0] for r in df.filter(in_period("ts", dt.date(2024, 1, 1), dt.date(2024, 12, 31))).collect()}
    assert kept == {1, 3}
    assert df.filter(in_period("ts", dt.date(2024, 12, 31), dt.date(2024, 1, 1))).count() == 0


def test_effective_join(spark):
    facts = spark.createDataFrame(
        [(1, 7, dt.date(2024, 1, 1)), (2, 7, dt.date(2024, 1, 31)), (3, 7, dt.date(2024, 2, 10)), (4, 7, dt.date(2024, 3, 5)),
         (5, 7, None), (6, 8, dt.date(2024, 1, 1))],
        "k long, v long, d date",
    )
    dim = spark.createDataFrame(
        [(7, 10, dt.date(2024, 1, 1), dt.date(2024, 1, 31)), (7, 11, dt.date(2024, 3, 1), None),
         (7, 12, dt.date(2024, 3, 5), dt.date(2024, 3, 5)), (8, 13, None, None)],
        "vehicle_id long, line long, valid_from date, valid_to date",
    )
    out = join_effective(facts, dim, "v", "vehicle_id", F.col("d"), columns={"line": "line"})
    got = sorted((r["k"], r["line"]) for r in out.collect())
    assert got == [(1, 10), (2, 10), (3, None), (4, 11), (4, 12), (5, None), (6, None)]


def test_component_widening_keeps_combinations(spark):
    charges = spark.createDataFrame(
        [(1, 1, Decimal("10")), (1, 1, Decimal("20")), (1, 2, Decimal("5")), (1, 2, Decimal("6")), (1, 2, Decimal("6")),
         (1, 3, None), (2, 99, Decimal("1"))],
        "shipment_id long, component_id long, amount decimal(15,2)",
    )
    mapping = {1: "freight", 2: "toll", 3: "tax"}
    wide = widen_components(charges, "shipment_id", "component_id", "amount", mapping)
    s = spark.createDataFrame([(1,), (2,), (3,)], "shipment_id long")
    out = explode_components(attach(s, wide, "shipment_id", "shipment_id", {n: n for n in mapping.values()}), list(mapping.values()))
    got = sorted((r["shipment_id"], r["freight"], r["toll"], r["tax"]) for r in out.distinct().collect())
    assert got == [
        (1, Decimal("10.00"), Decimal("5.00"), None),
        (1, Decimal("10.00"), Decimal("6.00"), None),
        (1, Decimal("20.00"), Decimal("5.00"), None),
        (1, Decimal("20.00"), Decimal("6.00"), None),
        (2, None, None, None),
        (3, None, None, None),
    ]


def test_latest_invoice(spark):
    inst = spark.createDataFrame([(1, 100), (2, 100), (3, 200)], "id long, receivable_id long")
    bridge = spark.createDataFrame([(5, 1), (9, 2), (9, 2), (4, 77)], "invoice_id long, installment_id long")
    got = {r[0]: r[1] for r in latest_invoice(inst, bridge).collect()}
    assert got == {100: 9}


def test_report_order_text_dates(spark):
    df = spark.createDataFrame([("31-01-2025", 1), ("01-02-2025", 2), (None, 3), ("01-02-2025", None)], "shipment_date string, waybill_no long")
    got = [tuple(r) for r in order_report(df).collect()]
    assert got == [("01-02-2025", 2), ("01-02-2025", None), ("31-01-2025", 1), (None, 3)]


def test_prefix_aggregate_matches_brute_force(spark):
    rows = [(i, (i * 37) % 11 if i % 5 else None) for i in range(1, 300)]
    df = spark.createDataFrame(rows, "id long, v long")
    got = {r["id"]: r["run"] for r in prefix_aggregate(df, [F.col("id")], "v", "max", "run", inclusive=False).collect()}
    best = None
    for i, v in rows:
        assert got[i] == best, (i, got[i], best)
        if v is not None:
            best = v if best is None else max(best, v)
    sums = {r["id"]: r["run"] for r in prefix_aggregate(df, [F.col("id")], "v", "sum", "run", inclusive=True).collect()}
    total = None
    for i, v in rows:
        if v is not None:
            total = v if total is None else total + v
        assert sums[i] == total


LABEL_RULES = [
    ("B1", "L1", "CHOCOLATE PO MATRIZ - SP", "MATRIZ SP - CHOCOLATE", True),
    ("B2", "L2", "CACAU PO FILIAL - MG", "CACAU PO FILIAL - MG", False),
]


@pytest.mark.parametrize(
    "note, head_office, branch",
    [
        ("VG - 1", "VIAGEM MATRIZ SP - CHOCOLATE", "NÃO DEFINIDO"),
        ("isenção VG - 1", "VIAGEM MATRIZ SP - CHOCOLATE", "VIAGEM CACAU PO FILIAL - MG"),
        ("ISENCAO VG - 1", "ISENCAO MATRIZ SP - CHOCOLATE", "ISENCAO CACAU PO FILIAL - MG"),
        ("carga extra vg - 1", "EXTRA MATRIZ SP - CHOCOLATE", "EXTRA CACAU PO FILIAL - MG"),
        ("VG - 1 DIARIA VG - 2", "VIAGEM MATRIZ SP - CHOCOLATE", "DIARIA CACAU PO FILIAL - MG"),
        ("RETORNO VG-1", "NÃO DEFINIDO", "NÃO DEFINIDO"),
        (None, "NÃO DEFINIDO", "NÃO DEFINIDO"),
        ("VGA 1", "VIAGEM MATRIZ SP - CHOCOLATE", "NÃO DEFINIDO"),
    ],
)
def test_posting_labels(spark, note, head_office, branch):
    rules = rules_frame(spark, LABEL_RULES)
    df = spark.createDataFrame([("B1", "L1", note), ("B2", "L2", note), ("B9", "L1", note), (None, "L1", note)],
                               "branch_tax_id string, customer_label string, note string")
    got = [r["posting_label"] for r in classify(df, rules).orderBy(F.col("branch_tax_id").asc_nulls_last()).collect()]
    assert got == [head_office, branch, "NÃO DEFINIDO", "NÃO DEFINIDO"]


def test_reconciliation_outcomes(spark):
    tracker = spark.createDataFrame(
        [(1, "1", "abc 1234"), (2, "2", "XYZ-9999"), (3, "2", "DEF5678"), (4, "3", None), (5, "3", "GHI0001"), (6, "n/d", "ZZZ")],
        "row_no long, trip_id string, plate string",
    )
    rows = spark.createDataFrame(
        [(1, None, None), (2, 9, None), (3, 1, "nan"), (4, 9, "ABC1234"), (5, 1, "ABC-1234"), (6, 2, "DEF5678"), (7, 3, "GHI0001")],
        "k long, trip_id long, plate string",
    )
    out = reconcile(rows, tracker).orderBy("k").collect()
    assert [r["check_code"] for r in out] == ["no_trip", "no_plate", "no_plate", "trip_not_found", "ok", "mismatch", "mismatch"]
    assert out[5]["plate_check"] == "Placa XYZ9999 encontrada no Tracker"
    assert out[6]["plate_check"] == "Placa  encontrada no Tracker"
    summary = audit_summary(reconcile(rows, tracker)).first().asDict()
    assert summary == {"report_rows": 7, "trips_found": 6, "plates_ok": 1, "trip_not_in_tracker": 1, "trip_not_in_note": 1,
                       "plate_missing": 2, "plate_mismatch": 2}


def test_no_tracker_and_empty_summary(spark):
    rows = spark.createDataFrame([(1, 5, "ABC")], "k long, trip_id long, plate string")
    out = reconcile(rows, None)
    assert out.first()["plate_check"] == "Validação não realizada"
    assert audit_summary(out).first().asDict() == {"report_rows": 1, "trips_found": 1, "plates_ok": 0, "trip_not_in_tracker": 0,
                                                   "trip_not_in_note": 0, "plate_missing": 0, "plate_mismatch": 0}
    empty = audit_summary(out.limit(0)).collect()
    assert len(empty) == 1 and all(v == 0 for v in empty[0].asDict().values())


def test_tracker_snapshot_requires_columns(spark):
    bad = spark.createDataFrame([(1, "1")], "row_no long, trip_id string")
    with pytest.raises(ValueError, match="plate"):
        tracker_snapshot(bad)


def test_repeated_rule_key_fails(spark):
    from freightbook.operators.rules import unique_rules

    rules = unique_rules(rules_frame(spark, LABEL_RULES + [("B1", "L1", "OTHER", "OTHER", False)]))
    df = spark.createDataFrame([("B9", "L9", "VG - 1")], "branch_tax_id string, customer_label string, note string")
    with pytest.raises(Exception, match="repeat the key"):
        classify(df, rules).collect()
    assert classify(df, unique_rules(rules_frame(spark, LABEL_RULES))).first()["posting_label"] == "NÃO DEFINIDO"


def test_report_period_is_validated(spark, small_dir):
    from freightbook.plans.report import ReportParams, build_billing_report
    from freightbook.sources.tables import FreightTables

    t = FreightTables(spark, small_dir)
    with pytest.raises(ValueError, match="starts after"):
        build_billing_report(t, ReportParams(start="31/12/2024", end="01/01/2024"))
    with pytest.raises(ValueError, match="day-first"):
        build_billing_report(t, ReportParams(start="2024-01-01", end="31/12/2024"))


def test_saved_report_is_replaced_by_rerun(spark, small_dir):
    import tempfile

    from freightbook.plans.exports import load_report, save_report
    from freightbook.plans.report import ReportParams, build_billing_report
    from freightbook.sources.tables import FreightTables

    t = FreightTables(spark, small_dir)
    root = tempfile.mkdtemp(prefix="saved-report-")
    first, second = ReportParams(start="01/01/2024", end="30/06/2024"), ReportParams(start="01/07/2024", end="31/12/2024")
    for p in (first, second, first):
        save_report(build_billing_report(t, p), root, p)
    for p in (first, second):
        lo, hi = p.period()
        got = sorted(map(tuple, load_report(spark, root, lo, hi).collect()), key=str)
        want = sorted(map(tuple, build_billing_report(t, p).collect()), key=str)
        assert got == want


def test_null_spreading_changes_no_match(spark):
    facts = spark.createDataFrame([(i, None if i % 3 == 0 else i % 5) for i in range(60)], "k long, v long")
    dim = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c")], "id long, name string")
    plain = sorted(map(tuple, attach(facts, dim, "v", "id", {"name": "name"}).collect()), key=str)
    spread = sorted(map(tuple, attach(facts, dim, "v", "id", {"name": "name"}, spread_nulls_by=F.col("k")).collect()), key=str)
    assert plain == spread and len(plain) == 60 + 8
    eff = spark.createDataFrame([(2, dt.date(2024, 1, 1), None)], "vehicle_id long, valid_from date, valid_to date")
    f2 = facts.withColumn("d", F.lit(dt.date(2024, 6, 1)))
    a = join_effective(f2, eff, "v", "vehicle_id", F.col("d"), columns={"valid_from": "vf"})
    b = join_effective(f2, eff, "v", "vehicle_id", F.col("d"), columns={"valid_from": "vf"}, spread_nulls_by=F.col("k"))
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def test_key_set_broadcasts_only_below_its_limit(spark):
    from freightbook.operators.joins import KeySet

    keys = spark.createDataFrame([(i,) for i in [1, 2, 2, 3, None]], "k long")
    big = spark.createDataFrame([(i % 7, i) for i in range(50)], "k long, v long")
    small_set, large_set = KeySet(keys, "k"), KeySet(keys, "k", limit=2)
    assert small_set.size == 3 and small_set.broadcast and not large_set.broadcast
    want = sorted(r["v"] for r in big.collect() if r["k"] in (1, 2, 3))
    for ks in (small_set, large_set):
        out = ks.restrict(big, "k")
        assert sorted(r["v"] for r in out.collect()) == want
        hinted = "strategy=broadcast" in out._jdf.queryExecution().analyzed().toString()
        assert hinted == ks.broadcast


def test_materialized_rules_reject_repeated_keys(spark):
    from freightbook.operators.rules import materialize_rules

    ok = materialize_rules(rules_frame(spark, LABEL_RULES))
    assert ok.count() == 2
    with pytest.raises(Exception, match="repeat the key"):
        materialize_rules(rules_frame(spark, LABEL_RULES + [("B2", "L2", "X", "X", True)]))


def test_backfill_equals_monthly_runs(spark, small_dir):
    import tempfile
    from collections import Counter

    from freightbook.plans.exports import month_periods, read_periods, run_period, run_periods
    from freightbook.sources.tables import FreightTables

    t = FreightTables(spark, small_dir)
    one_by_one, at_once = tempfile.mkdtemp(prefix="months-"), tempfile.mkdtemp(prefix="backfill-")
    periods = month_periods(2024)[:4]
    for first, last in periods:
        run_period(t, one_by_one, first, last, "tupiranga")
    run_periods(t, at_once, periods[0][0], periods[-1][1], "tupiranga")
    assert Counter(map(tuple, read_periods(spark, at_once).collect())) == Counter(map(tuple, read_periods(spark, one_by_one).collect()))
    with pytest.raises(ValueError, match="whole months"):
        run_periods(t, at_once, dt.date(2024, 1, 2), dt.date(2024, 1, 31), "x")


def test_rerun_without_rows_removes_the_old_rows_of_its_period_only(spark, small_dir):
    import tempfile

    from freightbook.plans.exports import load_report, read_periods, run_period, run_periods, save_report
    from freightbook.plans.report import ReportParams, build_billing_report
    from freightbook.sources.tables import FreightTables

    t = FreightTables(spark, small_dir)
    january, february = (dt.date(2024, 1, 1), dt.date(2024, 1, 31)), (dt.date(2024, 2, 1), dt.date(2024, 2, 29))
    stored = lambda root: {r["period"]: r["count"] for r in read_periods(spark, root).groupBy("period").count().collect()}
    root = tempfile.mkdtemp(prefix="periods-")
    run_periods(t, root, january[0], february[1], "")
    before = stored(root)
    assert set(before) == {january[0], february[0]}
    run_period(t, root, *january, "no such customer")
    assert stored(root) == {february[0]: before[february[0]]}
    run_periods(t, root, january[0], february[1], "no such customer")
    assert stored(root) == {}

    root = tempfile.mkdtemp(prefix="saved-")
    for text in ("", "no such customer"):
        params = ReportParams(start="01/01/2024", end="31/01/2024", customer_text=text)
        save_report(build_billing_report(t, params), root, params)
    assert load_report(spark, root, *january).count() == 0


def test_landed_tables_are_a_source_of_the_report(spark, small_dir):
    import tempfile

    from freightbook.plans.ingest import ingest_tables
    from freightbook.plans.report import billing_report

    root = tempfile.mkdtemp(prefix="landed-")
    assert all(r["rows_read"] == r["rows_written"] for r in ingest_tables(spark, small_dir, root).collect())
    assert sorted(map(tuple, billing_report(spark, root).collect()), key=str) == sorted(
        map(tuple, billing_report(spark, small_dir).collect()), key=str
    )


def test_few_edges_are_kept_in_few_partitions(spark, monkeypatch):
    from freightbook.operators import components

    stored, store = [], components.reliable_checkpoint

    def counting(df):
        stored.append(store(df))
        return stored[-1]

    monkeypatch.setattr(components, "reliable_checkpoint", counting)
    settings = {"spark.sql.shuffle.partitions": "50", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        chain = spark.createDataFrame([(n, n + 1) for n in range(20)] + [(30, 31)], "a long, b long")
        got = {tuple(r) for r in components.connected_components(chain).collect()}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert got == {(n, 0) for n in range(21)} | {(30, 30), (31, 30)}
    assert len(stored) > 4
    assert max(df.rdd.getNumPartitions() for df in stored[1:]) <= spark.sparkContext.defaultParallelism
