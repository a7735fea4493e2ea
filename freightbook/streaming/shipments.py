"""Monthly shipment and billing totals maintained while shipments arrive as a stream.

A streaming aggregation by month of the process time keeps running totals
in Spark's checkpointed state store.  No watermark is set: a shipment
backdated by months still updates its own month, which the month count
(three years is 36 keys) keeps cheap.  Update mode emits the months each
micro-batch touched with their new totals; ``foreachBatch`` writes them to
``changes/batch=<id>`` (replaced if the batch is replayed), and the current
table is the latest row per month.  A restart resumes from the checkpoint
without counting a row twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightbook.functions import month_start
from freightbook.plans.report import BILLABLE_STATUSES

TOTAL_COLUMNS = ["month", "shipments", "billable", "billable_amount"]
STORE_SCHEMA = "month date, shipments long, billable long, billable_amount decimal(25,2), batch long"


def monthly_totals(shipments: DataFrame) -> DataFrame:
    """Per month of ts: shipments, billable shipments and their billed amount (batch or stream)."""
    billable = F.col("status").isin(list(BILLABLE_STATUSES))
    s = shipments.filter(F.col("ts").isNotNull())
    return s.groupBy(month_start("ts").alias("month")).agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count_if(F.coalesce(billable, F.lit(False))).alias("billable"),
        F.sum(F.when(billable, F.col("amount_receivable"))).cast("decimal(25,2)").alias("billable_amount"),
    )


def start_monthly_totals(shipment_stream: DataFrame, store: str, checkpoint: str, trigger: dict | None = None):
    """Start the streaming aggregation; returns the ``StreamingQuery``."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.select(*TOTAL_COLUMNS).write.mode("overwrite").parquet(os.path.join(store, f"batch={batch_id}"))

    writer = monthly_totals(shipment_stream).writeStream.outputMode("update").foreachBatch(upsert)
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_monthly_totals(spark: SparkSession, store: str) -> DataFrame:
    """Current totals: the row of the latest batch for each month."""
    rows = spark.read.schema(STORE_SCHEMA).parquet(store)
    latest = rows.groupBy("month").agg(F.max_by(F.struct(*TOTAL_COLUMNS[1:]), F.col("batch")).alias("_t"))
    return latest.select("month", *[F.col("_t").getField(c).alias(c) for c in TOTAL_COLUMNS[1:]])
