"""Benchmark passages in documents, found by winnowing.

Every window of ``window`` words keeps the smallest hash of the k-word grams in it
as its fingerprint.  Equal windows keep equal fingerprints, so a passage of
``window`` words that a document shares with a benchmark item is always found.

Test fingerprints are joined with those of the documents, and each hit is extended
to its full window, which must agree.  A bit table of fixed size, made from the
test fingerprints, keeps most other windows of the documents out of the join; it
never drops a hit.  Items shorter than a window are one window of their own length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightbook.llm.tasks import releasing
from freightbook.llm.words import LETTERS_DIGITS, documents_words, hash_runs
from freightbook.session import reliable_checkpoint

WINDOW_WORDS = 13
GRAM_WORDS = 7
FILTER_BITS = 1 << 22

_WINDOW = pa.struct(
    [("start", pa.int32()), ("length", pa.int32()), ("fingerprint", pa.int64()), ("window", pa.int64())]
)
_WINDOW_SQL = "array<struct<start int, length int, fingerprint long, window long>>"


def winnow(words: np.ndarray, length: int) -> np.ndarray:
    """The fingerprint of every window of ``length`` words."""
    grams = hash_runs(words, min(GRAM_WORDS, length))
    width = length - min(GRAM_WORDS, length) + 1
    if len(grams) < width:
        return np.empty(0, np.uint64)
    low = grams[: len(grams) - width + 1].copy()
    for j in range(1, width):
        np.minimum(low, grams[j : j + len(low)], out=low)
    return low


def _windows(lengths: list[int] | None, longest: int, known: np.ndarray | None):
    """Adds the number of words and the windows of each text to (key, text).

    ``lengths`` are the window lengths to take; by default the longest, or all words of a shorter text.
    ``known`` is the bit table of wanted fingerprints.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ends, parts = [], [0], []
            for words in documents_words(batch.column(1), LETTERS_DIGITS):
                sizes.append(len(words))
                found = 0
                for length in lengths if lengths is not None else [min(longest, len(words))]:
                    if not 0 < length <= len(words):
                        continue
                    prints = winnow(words, length)
                    at = np.arange(len(prints))
                    if known is not None:
                        bit = prints % np.uint64(FILTER_BITS)
                        at = np.flatnonzero(known[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1)
                    if len(at):
                        whole = hash_runs(words, length)[at]
                        parts.append((at, np.full(len(at), length), prints[at].view(np.int64), whole.view(np.int64)))
                        found += len(at)
                ends.append(ends[-1] + found)
            columns = [np.concatenate(x) for x in zip(*parts)] if parts else [[], [], [], []]
            items = pa.StructArray.from_arrays(
                [pa.array(x, f.type) for x, f in zip(columns, _WINDOW)], fields=list(_WINDOW)
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), items)],
                names=["key", "n_words", "windows"],
            )

    return read


def _read(df: DataFrame, key: str, text: str, reader) -> DataFrame:
    rows = df.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(releasing(reader), f"key {rows.schema['key'].dataType.simpleString()}, n_words long, windows {_WINDOW_SQL}")


def _bit_table(prints: DataFrame) -> np.ndarray:
    """A table of FILTER_BITS bits with those of all fingerprints set; at most FILTER_BITS / 32 rows are collected."""
    bit = F.pmod("fingerprint", F.lit(FILTER_BITS))
    rows = (
        prints.groupBy(F.floor(bit / 32).alias("word"))
        .agg(F.bit_or(F.pow(F.lit(2.0), F.pmod(bit, F.lit(32))).cast("long")).alias("bits"))
        .collect()
    )
    table = np.zeros(FILTER_BITS // 32, np.uint32)
    for row in rows:
        table[row["word"]] = row["bits"]
    return table.view(np.uint8)


def benchmark_hits(
    documents: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW_WORDS,
) -> DataFrame:
    """Words of each document that lie in benchmark windows.

    Returns one row per document: ``id_col``, ``n_words``, ``n_hit`` (words inside any occurrence of a
    window), ``item_ids`` (the items whose windows occur, as sorted texts) and ``passages`` (merged
    ``start`` and ``end`` in words).  Null texts have no words.  Items with equal windows all count;
    items without an id count for ``n_hit`` only.  Documents that repeat an id stay separate.
    """
    items = reliable_checkpoint(
        _read(benchmark, item_id_col, item_text_col, _windows(None, window, None))
        .select("key", F.explode("windows").alias("w"))
        .select(F.col("key").cast("string").alias("item"), "w.length", "w.fingerprint", "w.window")
        .distinct()
    )
    lengths = [row["length"] for row in items.select("length").distinct().collect()]  # at most ``window``
    read = _read(documents, id_col, text_col, _windows(sorted(lengths), window, _bit_table(items)))
    scanned = reliable_checkpoint(read.withColumn("row", F.monotonically_increasing_id()))
    windows = (
        scanned.select("row", F.explode("windows").alias("w"))
        .select("row", "w.*")
        .join(items, ["fingerprint", "window", "length"])
    )
    by_start = F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end"))))
    hits = windows.groupBy("row").agg(
        F.array_sort(F.collect_set("item")).alias("item_ids"), _merged(by_start).alias("passages")
    )
    covered = F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["end"] - p["start"])
    return scanned.join(hits, "row", "left").select(
        F.col("key").alias(id_col),
        "n_words",
        F.coalesce(covered, F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.coalesce("passages", F.array().cast("array<struct<start:int,end:int>>")).alias("passages"),
    )


def _merged(spans):
    """Sorted (start, end) spans with those that touch or overlap joined."""

    def add(done, span):
        last = F.try_element_at(done, F.lit(-1))
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when(
            (F.size(done) > 0) & (last["end"] >= span["start"]),
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined)),
        ).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(spans, F.array().cast("array<struct<start:int,end:int>>"), add)
