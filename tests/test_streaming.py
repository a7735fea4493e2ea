"""Streaming jobs against their batch results, with a stop and restart in between."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from freightbook.functions import extract_trip
from freightbook.plans.lookups import leg_fanout_of, reconciliation_of
from freightbook.sources.schemas import SCHEMAS
from freightbook.sources.tables import FreightTables
from freightbook.streaming.shipments import monthly_totals, read_monthly_totals, start_monthly_totals
from freightbook.streaming.tracker import read_reconciliation, start_tracker_reconciliation


def _halves(df, col, folder):
    lo, hi = df.agg(F.min(col), F.max(col)).first()
    mid = lo + (hi - lo) // 2
    return df.filter(F.col(col) > mid), df.filter(F.col(col) <= mid)


def test_tracker_stream_keeps_first_row(spark, odd_dir):
    t = FreightTables(spark, odd_dir)
    legs = leg_fanout_of(t).select("shipment_id", "leg_id", "plate", extract_trip("note").alias("trip_id"))
    root = tempfile.mkdtemp(prefix="stream-tracker-")
    src, store, ckpt = (os.path.join(root, p) for p in ("src", "store", "ckpt"))
    late, early = _halves(t.tracker_trip, "row_no", src)
    # The later half of the sheet arrives first, so first rows must replace later ones.
    late.repartition(3).write.parquet(src)
    for _ in range(2):
        stream = spark.readStream.schema(SCHEMAS["tracker_trip"]).option("maxFilesPerTrigger", 1).parquet(src)
        start_tracker_reconciliation(legs, stream, store, ckpt, trigger={"availableNow": True}, merge_every=2).awaitTermination()
        early.repartition(3).write.mode("append").parquet(src)
    stream = spark.readStream.schema(SCHEMAS["tracker_trip"]).option("maxFilesPerTrigger", 1).parquet(src)
    start_tracker_reconciliation(legs, stream, store, ckpt, trigger={"availableNow": True}, merge_every=2).awaitTermination()
    # A merge that stopped midway counts for nothing, and merged changes are no longer read.
    merged = max(int(name.removeprefix("batch=")) for name in os.listdir(os.path.join(store, "merged")))
    os.makedirs(os.path.join(store, "merged", "batch=999"))
    for name in os.listdir(os.path.join(store, "changes")):
        if int(name.removeprefix("batch=")) <= merged:
            os.rename(os.path.join(store, "changes", name), os.path.join(root, name))
    got = Counter(tuple(r) for r in read_reconciliation(spark, store).collect())
    want = Counter(tuple(r) for r in reconciliation_of(t).select("shipment_id", "leg_id", "trip_id", "check_code", "plate_check").collect())
    assert got == want


def test_monthly_totals_restart(spark, odd_dir):
    s = FreightTables(spark, odd_dir).shipment
    root = tempfile.mkdtemp(prefix="stream-ship-")
    src, store, ckpt = (os.path.join(root, p) for p in ("src", "store", "ckpt"))
    late, early = _halves(s, "id", src)
    late.write.parquet(src)
    for extra in (early, None):
        stream = spark.readStream.schema(SCHEMAS["shipment"]).option("maxFilesPerTrigger", 2).parquet(src)
        start_monthly_totals(stream, store, ckpt, trigger={"availableNow": True}).awaitTermination()
        if extra is not None:
            extra.repartition(4).write.mode("append").parquet(src)
    stream = spark.readStream.schema(SCHEMAS["shipment"]).parquet(src)
    start_monthly_totals(stream, store, ckpt, trigger={"availableNow": True}).awaitTermination()
    got = Counter(tuple(r) for r in read_monthly_totals(spark, store).collect())
    assert got == Counter(tuple(r) for r in monthly_totals(s).collect())


def test_monthly_totals_of_an_empty_stream(spark):
    root = tempfile.mkdtemp(prefix="stream-empty-")
    src, store, ckpt = (os.path.join(root, p) for p in ("src", "store", "ckpt"))
    os.makedirs(src)
    os.makedirs(store)
    stream = spark.readStream.schema(SCHEMAS["shipment"]).parquet(src)
    start_monthly_totals(stream, store, ckpt, trigger={"availableNow": True}).awaitTermination()
    assert read_monthly_totals(spark, store).count() == 0
