"""Refreshing a stored audit: only changed checks are written, the result equals a fresh audit."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from freightbook.plans.audit import audit_report
from freightbook.plans.lookups import standard_rules
from freightbook.plans.refresh import compact_audit, read_audit, refresh_audit, store_audit
from freightbook.plans.report import ReportParams, build_billing_report
from freightbook.sources.tables import FreightTables


def test_refresh_writes_only_changes(spark, odd_dir):
    t = FreightTables(spark, odd_dir)
    report = build_billing_report(t, ReportParams())
    rules = standard_rules(t)
    older = t.tracker_trip.filter(F.col("row_no") % 2 == 0)
    old_audit = audit_report(report, rules, older)
    new_audit = audit_report(report, rules, t.tracker_trip)
    root = tempfile.mkdtemp(prefix="audit-store-")
    store_audit(old_audit, root)
    rows_before = sorted(os.listdir(os.path.join(root, "rows")))
    changed = refresh_audit(spark, root, t.tracker_trip)
    expected = Counter(map(tuple, new_audit.collect())) - Counter(map(tuple, old_audit.collect()))
    assert changed == sum(expected.values())
    assert sorted(os.listdir(os.path.join(root, "rows"))) == rows_before
    assert Counter(map(tuple, read_audit(spark, root).collect())) == Counter(map(tuple, new_audit.collect()))
    assert refresh_audit(spark, root, t.tracker_trip) == 0
    compacted = tempfile.mkdtemp(prefix="audit-compact-")
    compact_audit(spark, root, compacted)
    assert Counter(map(tuple, read_audit(spark, compacted).collect())) == Counter(map(tuple, new_audit.collect()))
