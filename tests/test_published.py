"""Published reports and audits are stored with their counts, and publishing again replaces them."""

from __future__ import annotations

import tempfile
from collections import Counter

from freightbook.functions import has_service_day
from freightbook.plans.audit import build_billing_audit
from freightbook.plans.exports import load_report, publish_audit
from freightbook.plans.report import REPORT_COLUMNS, ReportParams
from freightbook.sources.tables import FreightTables


def test_published_audit_is_stored_with_its_report_and_counts(spark, small_dir):
    t, root, params = FreightTables(spark, small_dir), tempfile.mkdtemp(prefix="published-"), ReportParams()
    publish_audit(t, root, params)
    got = Counter(map(tuple, publish_audit(t, root, params).collect()))
    fresh = build_billing_audit(t, params)
    assert got == Counter(map(tuple, fresh.collect()))
    stored = load_report(spark, f"{root}/reports", *params.period())
    assert Counter(map(tuple, stored.collect())) == Counter(map(tuple, fresh.select(*REPORT_COLUMNS).collect()))
    counts = spark.read.parquet(f"{root}/report_counts").collect()
    dated = fresh.where(has_service_day("note")).count()
    assert [(r["report_rows"], r["trips_found"], r["note_dates_found"], r["report_period"]) for r in counts] == [
        (sum(got.values()), fresh.where("trip_id is not null").count(), dated, "2024-01-01_2024-12-31")
    ]
    assert [r["report_rows"] for r in spark.read.parquet(f"{root}/audit_counts").collect()] == [sum(got.values())]
