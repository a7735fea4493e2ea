"""Ordered operators: report sort and running aggregates over a global order.

A running aggregate over the whole table (position in a sort, the largest
value seen so far) must not be computed with an unpartitioned window, which
would put every row in one task.  ``prefix_aggregate`` range-partitions the
rows on the order keys, computes the running value inside each range, and
adds the combined value of all earlier ranges from a table with one row per
partition.  The ranged rows are checkpointed so both uses see the same
partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightbook.session import reliable_checkpoint


def report_sort_keys(chronological: bool = False) -> list[Column]:
    """Sort keys of the billing report: date text, then waybill number, NULLs last.

    The date is compared as its 'dd-MM-yyyy' text, so day of month sorts
    first, as the report has always been ordered; ``chronological=True`` sorts
    by the real date instead.
    """
    if chronological:
        date_key = F.to_date(F.col("shipment_date"), "dd-MM-yyyy").asc_nulls_last()
    else:
        date_key = F.col("shipment_date").asc_nulls_last()
    return [date_key, F.col("waybill_no").asc_nulls_last()]


def order_report(df: DataFrame, chronological: bool = False) -> DataFrame:
    """The billing report in its presentation order (a global range-partitioned sort)."""
    return df.orderBy(*report_sort_keys(chronological))


_OPS = {
    "sum": (F.sum, lambda a, b: a + b),
    "max": (F.max, F.greatest),
}


def prefix_aggregate(
    df: DataFrame,
    order_by: Sequence[Column],
    value: str,
    op: str,
    out: str,
    inclusive: bool = True,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: ``op`` of ``value`` over all rows before (and with ``inclusive``, at) each row.

    Rows are ordered by ``order_by``; ties must not occur (use a unique key).
    ``op`` is 'sum' or 'max'; NULL values are ignored and the result is NULL
    when no earlier value exists.
    """
    agg, combine = _OPS[op]
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order_by).withColumn("_pid", F.spark_partition_id())
    ranged = reliable_checkpoint(ranged)
    frame = (Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    w = Window.partitionBy("_pid").orderBy(*order_by).rowsBetween(*frame)
    local = ranged.withColumn("_local", agg(F.col(value)).over(w))
    # One row per range partition: its total, then the total of all earlier ranges.
    totals = ranged.groupBy("_pid").agg(agg(F.col(value)).alias("_part"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", agg(F.col("_part")).over(before)).select("_pid", "_offset")
    joined = local.join(F.broadcast(offsets), "_pid", "left")
    if op == "sum":
        res = F.when(F.col("_offset").isNull(), F.col("_local")).when(F.col("_local").isNull(), F.col("_offset")).otherwise(
            combine(F.col("_offset"), F.col("_local"))
        )
    else:
        res = F.greatest(F.col("_offset"), F.col("_local"))
    return joined.withColumn(out, res).drop("_pid", "_local", "_offset")
