"""Plate reconciliation kept current while tracker rows arrive as a stream.

State: a streaming aggregation keeps, per trip key, the tracker row with
the smallest row number seen so far (``min(struct(row_no, plate))``), in
Spark's checkpointed state store, so a later row never replaces the first
one whichever batch brings it.  Each micro-batch emits the trip keys it
touched (update mode); ``foreachBatch`` joins them with the legs and
writes the refreshed outcomes to ``changes/batch=<id>``, replacing that
folder if the batch is replayed after a restart.  The legs with a trip are
stored once, partitioned by a hash bucket of the trip key, so a micro-batch
reads only the buckets of the keys it touched instead of every leg.  The current result is
the base outcomes (before any tracker row) overlaid by the latest change
per (shipment, leg): an upsert keyed by shipment and leg.

Every so many batches the changes are merged into a new base, ``merged/batch=<id>``, which
covers all up to that batch.  Readers take the last finished base and only the changes
after it, so reading costs the same however long the stream has run, and a merge that
stops midway loses nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightbook.functions import normalize_plate, tracker_trip_key, trip_text
from freightbook.operators.reconcile import SystemNames, check_code, check_message
from freightbook.session import finished_folders, path_exists

#: Legs that one bucket holds on average; a micro-batch reads whole buckets.
LEGS_PER_BUCKET = 500_000

OUTCOME_COLUMNS = ["shipment_id", "leg_id", "trip_id", "check_code", "plate_check"]


def _outcomes(legs: DataFrame, names: SystemNames) -> DataFrame:
    code = check_code(F.col("trip_id"), F.col("plate_key"), F.col("matched"), F.col("tracker_plate"))
    out = legs.withColumn("check_code", code)
    return out.withColumn("plate_check", check_message(F.col("check_code"), F.col("tracker_plate"), names))


def base_outcomes(legs: DataFrame, names: SystemNames = SystemNames()) -> DataFrame:
    """Outcomes with a tracker that has no rows yet."""
    start = legs.withColumn("matched", F.lit(False)).withColumn("tracker_plate", F.lit(None).cast("string"))
    return _outcomes(start, names).select(*OUTCOME_COLUMNS)


def first_rows_per_trip(tracker_stream: DataFrame) -> DataFrame:
    """Streaming aggregation: the first tracker row (smallest row_no) per trip key."""
    keyed = tracker_stream.select(
        tracker_trip_key("trip_id").alias("trip_key"), "row_no", normalize_plate("plate").alias("plate")
    ).filter(F.col("trip_key").isNotNull())
    first = keyed.groupBy("trip_key").agg(F.min(F.struct("row_no", "plate")).alias("_first"))
    return first.select("trip_key", F.col("_first.plate").alias("tracker_plate"))


def _bucket(key, buckets: int):
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def start_tracker_reconciliation(
    legs: DataFrame,
    tracker_stream: DataFrame,
    store: str,
    checkpoint: str,
    names: SystemNames = SystemNames(),
    trigger: dict | None = None,
    merge_every: int = 100,
):
    """Start the streaming query; ``legs`` has shipment_id, leg_id, trip_id and plate.

    Writes the base outcomes and the bucketed legs once, then one change
    folder per micro-batch, merged after every ``merge_every`` batches.  Returns the ``StreamingQuery``.
    """
    spark = legs.sparkSession
    legs = legs.select("shipment_id", "leg_id", "trip_id", normalize_plate("plate").alias("plate_key"))
    base_path = os.path.join(store, "base")
    # The number of buckets is part of the folder's name, so a restarted stream finds it.
    stored = [name for name in finished_folders(spark, store) if name.startswith("legs-")]
    buckets = int(stored[0].removeprefix("legs-")) if stored else max(8, legs.count() // LEGS_PER_BUCKET + 1)
    legs_path = os.path.join(store, f"legs-{buckets}")
    keyed = legs.filter(F.col("trip_id").isNotNull()).withColumn("_trip_key", trip_text(F.col("trip_id")))
    keyed = keyed.withColumn("_bucket", _bucket(F.col("_trip_key"), buckets))
    legs_schema = keyed.schema
    # A folder without the marker is what a stopped start left behind; it is written anew.
    if not path_exists(spark, os.path.join(base_path, "_SUCCESS")):
        base_outcomes(legs, names).write.mode("overwrite").parquet(base_path)
    if not stored:
        keyed.write.mode("overwrite").partitionBy("_bucket").parquet(legs_path)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("_bucket", _bucket(F.col("trip_key"), buckets)).persist()
        try:
            touched = [r[0] for r in batch.select("_bucket").distinct().collect()]
            keyed_legs = spark.read.schema(legs_schema).parquet(legs_path).filter(F.col("_bucket").isin(touched))
            hit = keyed_legs.join(batch, (keyed_legs["_bucket"] == batch["_bucket"]) & (keyed_legs["_trip_key"] == batch["trip_key"]), "inner")
            changed = _outcomes(hit.withColumn("matched", F.lit(True)), names).select(*OUTCOME_COLUMNS)
            changed.write.mode("overwrite").parquet(os.path.join(store, "changes", f"batch={batch_id}"))
        finally:
            batch.unpersist()
        if (batch_id + 1) % merge_every == 0:
            merge_changes(spark, store)

    writer = first_rows_per_trip(tracker_stream).writeStream.outputMode("update").foreachBatch(upsert)
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def _number(name: str) -> int:
    return int(name.removeprefix("batch="))


def merge_changes(spark: SparkSession, store: str) -> None:
    """Write the current outcomes as a new base that covers all batches so far."""
    changes = finished_folders(spark, os.path.join(store, "changes"))
    if changes:
        last = max(map(_number, changes))
        read_reconciliation(spark, store).write.mode("overwrite").parquet(os.path.join(store, "merged", f"batch={last}"))


def read_reconciliation(spark: SparkSession, store: str) -> DataFrame:
    """Current outcome per (shipment, leg): the latest change, else that of the last base."""
    merged = max(finished_folders(spark, os.path.join(store, "merged")), key=_number, default=None)
    covered = _number(merged) if merged else -1
    rows = spark.read.parquet(os.path.join(store, "merged", merged) if merged else os.path.join(store, "base"))
    rows = rows.withColumn("_batch", F.lit(-1).cast("long"))
    later = [name for name in finished_folders(spark, os.path.join(store, "changes")) if _number(name) > covered]
    if later:
        root = os.path.join(store, "changes")
        changes = spark.read.option("basePath", root).parquet(*(os.path.join(root, name) for name in later))
        rows = rows.unionByName(changes.withColumn("_batch", F.col("batch").cast("long")).drop("batch"))
    latest = rows.groupBy("shipment_id", "leg_id").agg(F.max_by(F.struct(*OUTCOME_COLUMNS[2:]), F.col("_batch")).alias("_o"))
    return latest.select("shipment_id", "leg_id", *[F.col("_o").getField(c).alias(c) for c in OUTCOME_COLUMNS[2:]])
