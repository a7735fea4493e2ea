"""What billing has to correct: each job against its DuckDB statement, and hand-built cases."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from freightbook.operators.joins import nearest_by_day
from freightbook.plans import corrections, corrections_sql
from freightbook.plans.report import REPORT_COLUMNS, billing_report

JOBS = [
    "unreported_shipments", "double_billed_shipments", "posting_totals", "missing_trip_suggestions", "unbilled_tracker_trips",
    "invoice_reconciliation", "billing_worklist", "invoice_correction_groups",
]


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_job_matches_duckdb(spark, compare, request, name, tables):
    source = request.getfixturevalue(tables)
    assert compare(getattr(corrections, name)(spark, source), source, getattr(corrections_sql, name.upper())) > 0


def test_nearest_day_is_that_of_all_candidates(spark):
    source, start = random.Random(1), dt.date(2024, 1, 1)
    day = lambda: start + dt.timedelta(source.randrange(60))
    offers = [(source.choice("aab"), day(), i, f"t{i}") for i in range(40)]
    wanted = sorted({(source.choice("aabc"), day()) for _ in range(80)})
    got = nearest_by_day(
        spark.createDataFrame(wanted * 2, "k string, d date"), spark.createDataFrame(offers, "k string, d date, n int, t string"), "k", "d", "n", ["t"]
    )
    got = {(r["k"], r["d"]): (r["nearest"]["n"], r["nearest"]["t"], r["nearest"]["day"]) for r in got.collect()}
    for key, d in wanted:
        best = min(((abs((o[1] - d).days), o[2], o[3], o[1]) for o in offers if o[0] == key), default=None)
        assert got.get((key, d)) == (best and best[1:])


def test_changes_turn_the_delivered_report_into_the_current_one(spark, small_dir):
    current = billing_report(spark, small_dir)
    rows = [tuple(r) for r in current.collect()]
    source = random.Random(2)
    older = source.choices(rows, k=len(rows)) + [(*rows[0][:-1], None)] * 2  # repeats some rows, lacks others
    delivered = spark.createDataFrame(older, current.schema)
    changes = corrections.report_changes(delivered, current)
    assert changes.columns == [*REPORT_COLUMNS, "change", "row_count"]
    result = Counter(older)
    for *row, change, n in map(tuple, changes.collect()):
        assert n > 0
        result[tuple(row)] += n if change == "added" else -n
    assert +result == Counter(rows) and min(result.values()) >= 0
    assert corrections.report_changes(current, current).count() == 0


def test_report_columns_beyond_the_known_ones_are_ignored(spark, small_dir):
    current = billing_report(spark, small_dir)
    assert corrections.report_changes(current.withColumn("file", F.lit("x")), current).count() == 0
