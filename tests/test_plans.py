"""Plan checks: no Python UDF or nested-loop join in the report and audit, filters reach the scan,
and wide rows are seldom shuffled."""

from __future__ import annotations

import re

from freightbook.plans.audit import build_billing_audit
from freightbook.plans.report import ReportParams, build_billing_report
from freightbook.sources.tables import FreightTables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_shape(spark, small_dir):
    t = FreightTables(spark, small_dir)
    for df in (build_billing_report(t, ReportParams()), build_billing_audit(t)):
        text = plan_text(df)
        for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert banned not in text, banned


def test_shipment_filters_are_pushed(spark, small_dir):
    from freightbook.plans.report import qualifying_shipments

    df = qualifying_shipments(FreightTables(spark, small_dir), ReportParams())
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [In(status" in text or "PushedFilters: [IsNotNull(ts)" in text
    assert "GreaterThanOrEqual(ts," in text


def test_notes_are_shuffled_twice_at_most(spark, small_dir):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        report = build_billing_report(FreightTables(spark, small_dir), ReportParams())
        text = report._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    exchanges = re.findall(r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)$", text, re.M)
    assert len(exchanges) > 5
    assert 1 <= sum("note#" in columns for columns in exchanges) <= 2


def test_shipments_of_a_component_are_counted_without_a_hash_table_of_them(spark, small_dir):
    from freightbook.plans.analytics import charge_component_totals

    keys = re.findall(r"HashAggregate\(keys=\[(.*?)\]", plan_text(charge_component_totals(spark, small_dir)))
    assert keys and not any("shipment_id" in columns for columns in keys)


def test_repeated_charges_are_found_without_a_hash_table(spark, small_dir):
    from freightbook.plans.analytics import duplicate_charge_components

    assert "HashAggregate" not in plan_text(duplicate_charge_components(spark, small_dir))


def test_worklist_keeps_all_partitions_where_it_joins_by_shipment(spark, small_dir):
    from freightbook.plans.corrections import billing_worklist

    n = spark.conf.get("spark.sql.shuffle.partitions")
    dealt = re.findall(rf"hashpartitioning\(id#\d+L, {n}\), REPARTITION_BY_NUM", plan_text(billing_worklist(spark, small_dir)))
    assert len(dealt) >= 3  # legs, business lines and what a report can't list


def test_legs_are_counted_for_shipments_without_receivable_only(spark, small_dir):
    from freightbook.plans.analytics import zero_receivable_conflicts

    plan = plan_text(zero_receivable_conflicts(spark, small_dir))
    counted = plan[plan.index("partial_count") :]
    assert "LeftSemi" in counted.split("road_leg")[0]
