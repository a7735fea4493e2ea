"""Approximate jobs against exact answers computed here."""

from __future__ import annotations

from pyspark.sql import functions as F

from freightbook.functions import extract_trip, month_start
from freightbook.plans.analytics import approx_distinct_trips_by_month, approx_receivable_quantiles
from freightbook.sources.tables import FreightTables


def test_distinct_trips_within_five_percent(spark, odd_dir):
    s = FreightTables(spark, odd_dir).shipment.withColumn("trip_id", extract_trip("note"))
    exact = {
        r["month"]: r["n"]
        for r in s.filter(F.col("ts").isNotNull() & F.col("trip_id").isNotNull())
        .groupBy(month_start("ts").alias("month"))
        .agg(F.countDistinct("trip_id").alias("n"))
        .collect()
    }
    got = {r["month"]: r["distinct_trips"] for r in approx_distinct_trips_by_month(spark, odd_dir).collect()}
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert abs(got[m] - n) <= 0.05 * n, (m, got[m], n)


def test_quantiles_rank_within_band(spark, small_dir):
    t = FreightTables(spark, small_dir)
    s = t.shipment.filter(F.col("status").isin("01", "02") & F.col("amount_receivable").isNotNull())
    sites = t.business_type.select(F.col("id").alias("bt"), F.col("name").alias("operating_site"))
    amounts = {}
    for r in s.join(sites, s["business_type_id"] == sites["bt"], "left").select("operating_site", "amount_receivable").collect():
        amounts.setdefault(r[0], []).append(r[1])
    for r in approx_receivable_quantiles(spark, small_dir).collect():
        values = amounts[r["operating_site"]]
        n = len(values)
        assert r["n"] == n
        for q, v in ((0.5, r["median"]), (0.9, r["p90"])):
            below, at_or_below = sum(x < v for x in values), sum(x <= v for x in values)
            # v is a value of the group whose rank interval meets the allowed band.
            assert v in values
            assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n, (r["operating_site"], q, v, below, at_or_below, n)
