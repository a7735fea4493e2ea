"""Connected components of an edge table, by alternating star contractions.

Every round replaces edges by edges to smaller neighbours; the number of rounds
grows with the logarithm of the longest path.  Only narrow rows of two longs are
shuffled, minima are combined before the shuffle, and each round is cut off by a
reliable checkpoint, so a lost executor costs part of one round.  Tables that have
become small are kept in few partitions, as every round leaves files for each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightbook.session import reliable_checkpoint

#: Edges that one partition holds at least (1.6 MB), and of which the minima are broadcast.
PARTITION_EDGES = 100_000


def _gathered(rows: DataFrame, edges: int) -> DataFrame:
    """``rows`` in no more partitions than so many ``edges`` need."""
    return rows.coalesce(max(rows.sparkSession.sparkContext.defaultParallelism, -(-edges // PARTITION_EDGES)))


def _stored(rows: DataFrame, edges: int) -> DataFrame:
    return reliable_checkpoint(_gathered(rows, edges))


def _towards_minimum(edges: DataFrame, count: int) -> DataFrame:
    """For each node, its smallest neighbour or itself (``low``).

    A table of its own, so that Spark can split a hub's edges in the join that follows.
    """
    lows = _stored(edges.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("low")), count)
    return F.broadcast(lows) if count <= PARTITION_EDGES else lows


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(20,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node that can be reached) for all nodes of the edges.

    ``edges`` has two long columns; nulls, loops and repeated edges are ignored.
    Nodes without an edge to another node are not in the result.
    """
    a, b = (F.col(c) for c in edges.columns[:2])
    edges = reliable_checkpoint(
        edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct()
    )
    before = _state(edges)
    while before[0]:
        count = before[0]
        edges = _gathered(edges, count)
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = (
            both.join(_towards_minimum(both, count), "node")
            .where(F.col("other") > F.col("node"))
            .select(F.col("other").alias("node"), F.col("low").alias("other"))
            .distinct()
        )
        large = _stored(large, count)
        low = _towards_minimum(large, count)
        edges = _stored(
            large.join(low, "node")
            .where(F.col("other") != F.col("low"))
            .select(F.col("other").alias("node"), F.col("low").alias("other"))
            .unionByName(low.select("node", F.col("low").alias("other")))
            .distinct(),
            count,
        )
        after = _state(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return edges.select("node", F.col("other").alias("component")).unionByName(roots)
