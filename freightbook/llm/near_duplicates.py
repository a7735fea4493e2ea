"""Near-duplicate documents by min-max hashing of their word shingles.

A document is the set of its distinct word shingles; two documents are linked
when the Jaccard similarity of their sets reaches the threshold.

1. Each permutation gives two signature values, its minimum and its maximum, so
   160 values take 80 hash evaluations per shingle.  32 bands of 5 values find a
   pair of similarity 0.8 with a probability above 0.99999.
2. Documents with equal sets are one node.  In each bucket of a band every node
   is paired with one hub, so rows stay proportional to documents however large a
   bucket is.  Pairs whose signatures are far apart are left out; the rest joins
   nodes into clusters.  Nodes that are not close to their hub get further hubs among
   themselves until every two nodes of the bucket that may be alike are in one cluster.
3. Within each cluster the full shingle sets are compared exactly, and only links
   that hold there count.  A search from document to document compares each one
   with those not yet reached, so a tight group costs little more than one pass.
   A large cluster is dealt out in small blocks, and a few of its nodes visit each of
   them, which joins most of the cluster to one group.  Only the nodes that are left
   are compared with the members of all blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightbook.operators.components import connected_components
from freightbook.llm.tasks import releasing
from freightbook.llm.words import VISIBLE, documents_words, hash_runs, mix
from freightbook.session import reliable_checkpoint

PERMUTATIONS = 80
BAND_VALUES = 5
BANDS = 2 * PERMUTATIONS // BAND_VALUES

#: Shingles that one block of a cluster holds on average when it is first searched (0.5 MB), and
#: at most when the nodes left over are compared with all others (16 MB).
FIRST_BLOCK_SHINGLES = 1 << 16
BLOCK_SHINGLES = 2_000_000

#: Nodes that one block of a bucket holds on average when they get further hubs.
BLOCK_NODES = 8_000

_SEEDS = mix(np.arange(1, 2 * PERMUTATIONS + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
_XORS, _FACTORS = _SEEDS[:PERMUTATIONS, None], _SEEDS[PERMUTATIONS:, None] | np.uint64(1)


def shingles(words: np.ndarray, length: int) -> np.ndarray:
    """The distinct shingles of a document, sorted; with fewer words, all of them as one."""
    return np.unique(hash_runs(words, min(length, len(words)))) if len(words) else words


def min_max_signature(items: np.ndarray) -> np.ndarray:
    """Minimum and maximum of a non-empty set under each permutation."""
    low = np.full(PERMUTATIONS, np.iinfo(np.uint64).max, np.uint64)
    high = np.zeros(PERMUTATIONS, np.uint64)
    for a in range(0, len(items), 4096):
        x = (items[None, a : a + 4096] ^ _XORS) * _FACTORS
        np.minimum(low, x.min(axis=1), out=low)
        np.maximum(high, x.max(axis=1), out=high)
    return np.concatenate([low, high])


def _band_keys(signature: np.ndarray) -> np.ndarray:
    bands = mix(signature).reshape(BAND_VALUES, BANDS)  # a band never holds both values of a permutation
    key = np.arange(BANDS, dtype=np.uint64)
    for row in bands:
        key = mix(key + row)
    return key.view(np.int64)


def _set_id(items: np.ndarray) -> int:
    return int(mix(np.add.reduce(mix(items), keepdims=True) + np.uint64(len(items))).view(np.int64)[0])


def _profiler(length: int):
    """Adds the set's id and size, its band keys and the low bytes of its signature to (id, text)."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, keys, marks = [], [], [], []
            for words in documents_words(batch.column(1), VISIBLE):
                items = shingles(words, length)
                sizes.append(len(items))
                if not len(items):
                    ids.append(None), keys.append(None), marks.append(None)
                    continue
                signature = min_max_signature(items)
                ids.append(_set_id(items))
                keys.append(_band_keys(signature))
                marks.append(mix(signature).astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(keys, pa.list_(pa.int64())), pa.array(marks, pa.binary())],
                names=["id", "set_id", "size", "keys", "signature"],
            )

    return profile


def _compare(floor: float, close: float):
    """Turns (node, hub, keys, both signatures) into node, hub, whether they are alike, and the buckets still open.

    Signatures of alike nodes agree in a share of at least ``floor``.  From ``close`` on, whatever is
    nearly equal to the node is alike to the hub too, so the node's buckets need no further hub for it.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (
                    np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8).reshape(batch.num_rows, -1)
                    for i in (3, 4)
                )
                share = (a == b).mean(axis=1)
                keys = pc.if_else(pa.array(share < close), batch.column(2), pa.scalar(None, batch.column(2).type))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(share >= floor), keys],
                    names=["set_id", "hub", "alike", "keys"],
                )

    return compare


def further_links(marks: np.ndarray, joined: np.ndarray, floor: float, close: float) -> list[tuple[int, int]]:
    """Links (by position) that put every two nearly equal signatures of a bucket into one group.

    Nodes that are ``joined`` are in one group already.  One node after the other is the hub of those that
    are left; nodes ``close`` to it are done with it.  Links within a group are left out.
    """
    group = np.where(joined, -1, np.arange(len(marks)))
    left, links = np.argsort(joined, kind="stable"), []
    while len(left) > 1 and not joined[left[0]]:
        hub, left = left[0], left[1:]
        others = left[group[left] != group[hub]]
        share = (marks[others] == marks[hub]).mean(axis=1)
        found = others[share >= floor]
        if len(found):
            groups, first = np.unique(group[found], return_index=True)
            links += [(int(hub), int(found[i])) for i in first]
            group[np.isin(group, groups)] = group[hub]
            left = np.setdiff1d(left, others[share >= close], assume_unique=True) if (share >= close).any() else left
    return links


def _further(floor: float, close: float):
    def link(table: pa.Table) -> pa.Table:
        ids = table.column("set_id").to_numpy()
        marks = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(len(ids), -1)
        joined = table.column("alike").to_numpy()
        links = np.array(further_links(marks, joined, floor, close), int).reshape(-1, 2)
        return pa.table({"set_id": ids[links[:, 0]], "hub": ids[links[:, 1]]})

    return link


def _members(length: int):
    """The shingles of each (id, text, set_id, ...) whose set is the wanted one."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column(2).to_pylist()
            for at, words in enumerate(documents_words(batch.column(1), VISIBLE)):
                items = shingles(words, length)
                if len(items) and _set_id(items) == wanted[at]:
                    row = batch.slice(at, 1)
                    yield pa.RecordBatch.from_arrays(
                        [row.column(2), row.column(3), row.column(4), pa.array([items.tobytes()], pa.binary())],
                        names=["set_id", "cluster", "blocks", "items"],
                    )

    return read


def linked_groups(sets: list[np.ndarray], threshold: Fraction) -> np.ndarray:
    """For each set, the position of the first set that links of at least ``threshold`` lead to."""
    n, num, den = len(sets), threshold.numerator, threshold.denominator
    sizes = np.array([len(s) for s in sets])
    _, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    own = np.split(tokens, np.cumsum(sizes)[:-1])
    owners = np.repeat(np.arange(n), sizes)
    order = np.argsort(tokens, kind="stable")
    tokens, owners = tokens[order], owners[order]
    root, left, indexed = np.full(n, -1), n, n + 1
    for seed in range(n):
        if root[seed] >= 0:
            continue
        root[seed], queue, left = seed, [seed], left - 1
        while queue and left:
            if left <= indexed // 2:  # index only those not yet reached
                open_ = root[owners] < 0
                tokens, owners, indexed = tokens[open_], owners[open_], left
                at = np.searchsorted(tokens, np.arange(int(tokens[-1]) + 2)) if len(tokens) else np.zeros(1, int)
            elif indexed == n + 1:
                indexed, at = n, np.searchsorted(tokens, np.arange(int(tokens[-1]) + 2))
            i = queue.pop()
            mine = own[i][own[i] < len(at) - 1]
            counts = at[mine + 1] - at[mine]
            spots = np.repeat(at[mine] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            shared = np.bincount(owners[spots], minlength=n)
            found = np.flatnonzero((root < 0) & (shared > 0) & (den * shared >= num * (sizes[i] + sizes - shared)))
            root[found] = seed
            left -= len(found)
            queue.extend(found.tolist())
    return root


def _links(threshold: Fraction, *keep: str):
    """Each node of a block with the smallest one that links within the block lead to, its set's size and columns to ``keep``."""

    def link(table: pa.Table) -> pa.Table:
        ids = table.column("set_id").to_numpy()
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("items")]
        first = np.unique(ids, return_index=True)[1]  # documents with equal sets and ids
        ids, sets = ids[first], [sets[i] for i in first]
        return pa.table(
            {
                "node": ids,
                "other": ids[linked_groups(sets, threshold)],
                "cluster": table.column("cluster").take(first),
                "size": np.array([len(s) for s in sets], np.int64),
                **{name: table.column(name).take(first) for name in keep},
            }
        )

    return link


def _cluster_links(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Links (``node``, ``other``) that join all nodes of a cluster that exact links connect.

    ``members`` has ``set_id``, ``cluster`` (the smallest set_id in it), ``blocks`` and ``items``.  Each node is
    searched in its block, where the cluster's first node and an eighth of a block's nodes are guests.  Groups
    that share a guest with the largest one are one group with it.  Nodes outside it then meet the members of
    all blocks: the more are left, the larger the blocks, so both sides are copied about equally.
    """
    link, schema = _links(threshold), "node long, other long, cluster long, size long"

    def spread(column: str) -> Column:
        return F.pmod(F.xxhash64("set_id"), F.col(column)).cast("int")

    def everywhere(column: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(column) - 1))

    guest = (F.col("set_id") == F.col("cluster")) | (F.pmod(F.xxhash64("set_id", F.lit(1)), 8 * F.col("blocks")) == 0)
    home = members.where(~guest).select("set_id", "cluster", "items", spread("blocks").alias("block"))
    guests = members.where(guest).select("set_id", "cluster", "items", everywhere("blocks").alias("block"))
    dealt = home.unionByName(guests).groupBy("cluster", "block")
    found = reliable_checkpoint(dealt.applyInArrow(_links(threshold, "block"), f"{schema}, block int"))

    split = members.where("blocks > 1").select("cluster", "blocks").distinct()
    parts = reliable_checkpoint(found.join(split, "cluster", "left_semi"))
    local = ["cluster", "block", "other"]  # a group that links join within a block
    largest = parts.groupBy(local).agg(F.sum("size").alias("size")).groupBy("cluster").agg(F.max(F.struct("size", "block", "other")).alias("g"))
    seeds = parts.join(largest.select("cluster", "g.block", "g.other"), local, "left_semi").select("node")
    joined = parts.join(seeds, "node", "left_semi").select(local).distinct()  # groups that share a guest with the largest
    left = reliable_checkpoint(parts.join(joined, local, "left_anti").groupBy("cluster", "node").agg(F.max("size").alias("size")))
    sizes = parts.groupBy("cluster").agg(F.sum("size").alias("all")).join(left.groupBy("cluster").agg(F.sum("size").alias("left")), "cluster")
    open_ = reliable_checkpoint(
        split.join(sizes, "cluster")
        .select(
            "cluster",
            everywhere("blocks").alias("block"),  # members meet this table block by block, not a whole cluster in one task
            F.ceil(F.col("left") / BLOCK_SHINGLES).cast("int").alias("left_blocks"),
            F.ceil(F.col("all") / F.least(F.greatest("left", F.lit(FIRST_BLOCK_SHINGLES)), F.lit(BLOCK_SHINGLES)))
            .cast("int").alias("all_blocks"),
        )
    )
    wide = members.withColumn("block", spread("blocks")).join(open_, ["cluster", "block"])
    hosts = wide.select("set_id", "cluster", "items", spread("all_blocks").alias("a"), everywhere("left_blocks").alias("b"))
    visitors = wide.join(left.select(F.col("node").alias("set_id")), "set_id", "left_semi").select(
        "set_id", "cluster", "items", everywhere("all_blocks").alias("a"), spread("left_blocks").alias("b")
    )
    further = hosts.unionByName(visitors).groupBy("cluster", "a", "b").applyInArrow(link, schema)
    return found.select("node", "other").union(further.select("node", "other"))


def _dealt(column: str) -> tuple[Column, Column]:
    """A row's block out of ``blocks``, and the blocks that it is compared with."""
    block = F.pmod(F.xxhash64(column), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: (k != block) | (F.col("blocks") == 1))
    return block, others


def _further_edges(compared: DataFrame, marks: DataFrame, floor: float, close: float) -> DataFrame:
    """Edges among the nodes of each bucket that are not close to its hub, in pairs of blocks where they are many."""
    open_ = compared.select("set_id", "alike", F.explode("keys").alias("key"))
    buckets = (
        open_.groupBy("key")
        .agg(F.ceil(F.count("*") / BLOCK_NODES).cast("int").alias("blocks"), F.count("*").alias("n"), F.min("alike").alias("all_alike"))
        .where("n > 1 and not all_alike")
        .select("key", "blocks")
    )
    block, others = _dealt("set_id")
    return (
        open_.join(buckets, "key")
        .join(marks, "set_id")
        .select("key", "set_id", "alike", "signature", block.alias("block"), F.explode(others).alias("with_block"))
        .groupBy("key", F.least("block", "with_block").alias("a"), F.greatest("block", "with_block").alias("b"))
        .applyInArrow(_further(floor, close), "set_id long, hub long")
    )


def near_duplicates(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """``n_shingles``, ``component_id`` and ``kept`` for each row of ``df``.

    Args:
        df: documents; only the two named columns are read.
        words: words in a shingle.  A document with fewer is one shingle.
        threshold: least Jaccard similarity of a link, taken as an exact decimal.

    Returns:
        ``id_col``, ``n_shingles`` (long), ``component_id`` (the smallest id that links lead to, the
        row's own included) and ``kept`` (whether that is the row's own id).  Null texts and texts
        without words have no shingles and no links.  Rows that repeat an id are separate documents
        that share it.  Null ids come last: a group gets one only if all its ids are null.
    """
    share = Fraction(str(threshold))
    ids = df.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = ids.schema["id"].dataType
    fields = [T.StructField("id", id_type), T.StructField("set_id", T.LongType()), T.StructField("size", T.LongType())]
    profiles = reliable_checkpoint(
        ids.mapInArrow(
            releasing(_profiler(words)),
            T.StructType(
                [*fields, T.StructField("keys", T.ArrayType(T.LongType())), T.StructField("signature", T.BinaryType())]
            ),
        )
    )
    sets = reliable_checkpoint(
        profiles.where("size > 0")
        .groupBy("set_id")
        .agg(F.min("id").alias("id"), F.max("size").alias("size"), F.first("keys").alias("keys"),
             F.first("signature").alias("signature"))
    )

    bands = sets.select("set_id", F.explode("keys").alias("key"))
    hubs = reliable_checkpoint(
        bands.groupBy("key").agg(F.min("set_id").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    pairs = bands.join(hubs, "key").where("set_id != hub").groupBy("set_id", "hub").agg(F.collect_list("key").alias("keys"))
    marks = sets.select("set_id", "signature")
    floor, close = float(share) / 2, 1 - float(share) / 4  # apart, they leave room for pairs that agree in 3/4 of the threshold
    compared = reliable_checkpoint(
        pairs.join(marks, "set_id")
        .join(marks.toDF("hub", "hub_signature"), "hub")
        .select("set_id", "hub", "keys", "signature", "hub_signature")
        .mapInArrow(releasing(_compare(floor, close)), "set_id long, hub long, alike boolean, keys array<long>")
    )
    edges = compared.where("alike").select("set_id", "hub").unionByName(_further_edges(compared, marks, floor, close))

    clusters = connected_components(edges).toDF("set_id", "cluster")
    sized = sets.select("id", "set_id", "size").join(clusters, "set_id")
    blocks = sized.groupBy("cluster").agg(F.ceil(F.sum("size") / FIRST_BLOCK_SHINGLES).cast("int").alias("blocks"))
    members = sized.join(blocks, "cluster").select(F.col("id").alias("member"), "set_id", "cluster", "blocks")
    read = reliable_checkpoint(
        ids.join(members, ids["id"].eqNullSafe(members["member"]))
        .select("id", "text", "set_id", "cluster", "blocks")
        .mapInArrow(releasing(_members(words)), "set_id long, cluster long, blocks int, items binary")
    )

    groups = connected_components(_cluster_links(read, share)).toDF("set_id", "component")
    grouped = sets.select("set_id", "id").join(groups, "set_id")
    smallest = grouped.groupBy("component").agg(F.min("id").alias("smallest"))
    found = reliable_checkpoint(grouped.join(smallest, "component").select("set_id", "smallest"))
    component = F.coalesce("smallest", "first_id", "id")
    equal = sets.select("set_id", F.col("id").alias("first_id")).join(found, "set_id", "left")
    return (
        profiles.select("id", "set_id", "size")
        .join(reliable_checkpoint(equal), "set_id", "left")
        .select(
            F.col("id").alias(id_col),
            F.col("size").alias("n_shingles"),
            component.alias("component_id"),
            F.col("id").eqNullSafe(component).alias("kept"),
        )
    )
