"""A reproducible shuffle of all rows into shards of equal size.

Rows are numbered from 0 without gaps, the number is permuted by a Feistel network,
and the permuted number gives both shard and slot.  Where any row went can be
computed from its number alone.  Only DataFrame functions are used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightbook.session import reliable_checkpoint

#: Groups in which rows are numbered; their counts are the only table that is broadcast.
GROUPS = 4096
ROUNDS = 6


def feistel(x: Column, rows: int, seed: int = 0) -> Column:
    """A permutation of 0 .. a*b - 1, the smallest near-square grid with at least ``rows`` cells."""
    a, b = grid(rows)

    def step(state: Column, n: Column) -> Column:
        left = F.pmod(state["left"] + F.xxhash64(state["right"], n, F.lit(seed)) % a, F.lit(a))
        return F.transform(
            F.array(left),
            lambda new: F.struct(
                new.alias("left"),
                F.pmod(state["right"] + F.xxhash64(new, -n, F.lit(seed)) % b, F.lit(b)).alias("right"),
            ),
        )[0]

    start = F.struct(F.floor(x / F.lit(b)).alias("left"), F.pmod(x, F.lit(b)).alias("right"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda s: s["left"] * b + s["right"])


def grid(rows: int) -> tuple[int, int]:
    """Sides of the grid; it has fewer than ``a`` cells more than rows."""
    a = max(1, math.isqrt(max(rows, 1) - 1) + 1)
    return a, -(-max(rows, 1) // a)


def _longest_walk(spark: SparkSession, rows: int, seed: int) -> int:
    """How often the permutation must be repeated at most until a number below ``rows`` comes out.

    Follows the cells beyond ``rows``, fewer than the square root of all.
    """
    a, b = grid(rows)
    outside, steps = spark.range(rows, a * b).select("id", F.col("id").alias("x")), 0
    while not outside.isEmpty():
        outside = outside.select("id", feistel(F.col("x"), rows, seed).alias("x"))
        outside = outside.where((F.col("x") >= rows) & (F.col("x") != F.col("id")))  # no row leads into a closed cycle
        steps += 1
    return steps


def permuted(spark: SparkSession, x: Column, rows: int, seed: int = 0) -> Column:
    """A permutation of 0 .. rows - 1 by cycle walking: repeated until the result is a row number."""
    walk = F.sequence(F.lit(1), F.lit(_longest_walk(spark, rows, seed) + 1))
    inside = F.aggregate(
        walk, F.lit(-1).cast("long"),
        lambda y, n: F.when((n > 1) & (y < rows), y).otherwise(feistel(F.when(n == 1, x).otherwise(y), rows, seed)),
    )
    return inside


def number_rows(df: DataFrame, keys: list[str], name: str) -> tuple[DataFrame, int]:
    """``df`` with numbers from 0 without gaps in a column ``name``, and how many rows there are.

    The order depends on the values of ``keys`` only, not on files or partitions.  Rows equal in all keys
    are interchangeable.
    """
    group, place = _new_name(df, "group"), _new_name(df, "place")
    grouped = df.withColumn(group, F.pmod(F.xxhash64(*keys), F.lit(GROUPS)).cast("int"))
    counts = reliable_checkpoint(grouped.groupBy(group).count())
    before = Window.orderBy(group).rowsBetween(Window.unboundedPreceding, -1)  # over GROUPS rows at most
    offsets = counts.select(group, F.coalesce(F.sum("count").over(before), F.lit(0)).alias(place))
    within = F.row_number().over(Window.partitionBy(group).orderBy(*keys))
    numbered = grouped.withColumn(name, within - 1).join(F.broadcast(offsets), group)
    return (
        numbered.withColumn(name, F.col(name) + F.col(place)).drop(group, place),
        counts.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0],
    )


def _new_name(df: DataFrame, name: str) -> str:
    while name in map(str.lower, df.columns):
        name += "_"
    return name


def assign_shards(df: DataFrame, keys: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (from 0 without gaps in each shard) to every row.

    Shard sizes differ by one row at most.  The same rows, keys, number of shards and seed give the same
    result on any cluster.  Nulls are ordinary values.  Columns ``shard`` and ``slot`` of ``df`` are replaced,
    so they can't be keys.
    """
    df = df.drop("shard", "slot")
    number = _new_name(df, "number")
    numbered, rows = number_rows(df, keys, number)
    place = permuted(df.sparkSession, F.col(number), rows, seed)
    return (
        numbered.withColumn(number, place)
        .withColumn("shard", F.pmod(number, F.lit(shards)).cast("int"))
        .withColumn("slot", F.floor(F.col(number) / shards))
        .drop(number)
    )
