"""Phrases whose words occur together more often than chance would have it.

Only the longest windows are counted: each word with the next ones of its piece of text,
padded with nulls where the piece ends.  ROLLUP then sums ever shorter prefixes of these
windows, which gives the count of every phrase, and of all words, from the one table.

A frequent phrase consists of frequent words, pairs and triples.  These are found first, by
hashes, and kept in bit tables of bounded size; a window ends before one that is not
among them.  A table that fills up lets rarer windows pass, which costs time but changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightbook.llm.tasks import releasing
from freightbook.llm.words import _LOWER, hash_words, mix, text_chunks
from freightbook.session import reliable_checkpoint

#: Text bytes that are counted at a time, and counts that a task gathers before it hands them on; both bound its memory.
CHUNK_BYTES = 4 << 20
GATHERED = 3_000_000
#: Bits of a table for each frequent item, and the most bits of a table.
BITS_PER_ITEM = 16
MOST_BITS = 1 << 28
#: Words of the longest phrases that have a table, and the bits of a hash that are counted, which are enough for any table.
TABLES = 3
_COUNTED_BITS = np.uint64((1 << 40) - 1)

_BLANK = np.zeros(256, bool)
_BLANK[[0x20, 0x09]] = True
_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True


class _Words:
    """The words of a text column in order, with ASCII capitals as small letters."""

    def __init__(self, texts: pa.Array, groups: pa.Array):
        ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        data = _LOWER[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]]
        ends -= ends[0]
        breaks = _BREAK[data]
        inside = ~(breaks | _BLANK[data])
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        first = ends[:-1][ends[:-1] < len(data)]
        begins[first] = inside[first]
        start = np.flatnonzero(begins)
        kept = data[inside]
        offsets = np.append(np.flatnonzero(begins[inside]), len(kept)).astype(np.int32)
        #: The words as strings, and the row and the piece of text that each lies in.
        self.texts = pa.StringArray.from_buffers(len(start), pa.py_buffer(offsets), pa.py_buffer(kept))
        self.rows = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(start, ends)))
        piece = np.cumsum(breaks, dtype=np.int32)[start]
        self.joined = (piece[1:] == piece[:-1]) & (self.rows[1:] == self.rows[:-1])
        words, whole = self.texts.dictionary_encode(), np.ones(256, bool)
        of_group = hash_words(pc.binary_join_element_wise("=", groups, ""), whole)[0]
        #: One hash for each word in its group.
        self.keys = mix(hash_words(words.dictionary, whole)[0][words.indices.to_numpy()] ^ of_group[self.rows])


def _has(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bit = keys & np.uint64(8 * len(table) - 1)
    return (table[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _known(words: _Words, tables: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """At which words phrases of one word, two words and so on begin that may be frequent, by their tables.

    Then the hashes of phrases with one word more, where both shorter phrases in them may be frequent.
    """
    n, keys, found = len(words.keys), words.keys, []
    going = np.ones(n, bool)
    for size, table in enumerate(tables, 1):
        known = going.copy()
        known[going] = _has(table, keys[going])
        found.append(known)
        left = max(0, n - size)
        going = np.zeros(n, bool)
        going[:left] = known[:left] & known[1 : left + 1] & words.joined[size - 1 :]
        longer = np.zeros(n, np.uint64)
        longer[:left] = mix(keys[:left] * np.uint64(3) + words.keys[size:])
        keys = longer
    return found, keys[going]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Words, pa.Array]]:
    """Words of (group, text) rows, and the groups of the rows."""
    for batch in batches:
        for first, texts in text_chunks(batch.column(1), CHUNK_BYTES):
            groups = batch.column(0).slice(first, len(texts))
            words = _Words(texts, groups)
            if len(words.keys):
                yield words, groups


def _frequent(rows: DataFrame, shorter: list[Broadcast], least: int) -> np.ndarray:
    """A bit table of the phrases that occur ``least`` times or more and have one word more than those of the tables ``shorter``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.empty(0, np.uint64), np.empty(0, np.int64)

        def handed_on() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], names=["key", "n"])

        for words, _ in _chunks(batches):
            new, n = np.unique(_known(words, [table.value for table in shorter])[1] & _COUNTED_BITS, return_counts=True)
            keys, at = np.unique(np.concatenate([keys, new]), return_inverse=True)
            counts = np.bincount(at, np.concatenate([counts, n]), len(keys)).astype(np.int64)
            if len(keys) > GATHERED:
                yield handed_on()
                keys, counts = keys[:0], counts[:0]
        yield handed_on()

    counted = rows.mapInArrow(releasing(count), "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    found = reliable_checkpoint(counted.where(F.col("n") >= least).select("key"))
    bits = 1 << 16
    while bits < min(MOST_BITS, BITS_PER_ITEM * found.count()):
        bits *= 2
    # in blocks of 32,768 bits, so that the driver gets no more than the table itself
    bit = F.col("key").bitwiseAND(F.lit(bits - 1)) + 1
    blocks = found.groupBy(F.bitmap_bucket_number(bit).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    table = np.zeros((bits >> 15, 4096), np.uint8)
    for row in blocks.collect():
        table[row["block"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return table.reshape(-1)


def _windows(rows: DataFrame, longest: int, tables: list[Broadcast]) -> DataFrame:
    """The longest windows: ``w1`` and the words after it, or nulls, with their number ``n``, in parts.

    Windows that begin with a rare word have only nulls, and count as words alone.
    """
    names = [f"w{i + 1}" for i in range(longest)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, groups in _chunks(batches):
            size = len(words.keys)
            found, _ = _known(words, [table.value for table in tables])
            known = found[0]
            length, window, going = known.astype(np.int64), np.where(known, words.keys, 0), known
            for i in range(1, longest):
                end = found[min(i, len(found) - 1)][max(0, i + 1 - len(found)) :]  # of the phrase that the next word ends
                going = going & np.pad(end, (0, size - len(end)))
                length += going
                at = np.flatnonzero(going)
                window[at] = mix(window[at] * np.uint64(3) + words.keys[at + i])
            window[~known] = words.rows[~known]  # one for each row, which has one group
            _, first, n = np.unique(window, return_index=True, return_counts=True)
            columns = [
                words.texts.take(pa.array(np.minimum(first + i, size - 1), mask=length[first] <= i)) for i in range(longest)
            ]
            yield pa.RecordBatch.from_arrays([groups.take(pa.array(words.rows[first])), *columns, pa.array(n)], names=["lang", *names, "n"])

    return rows.mapInArrow(releasing(count), f"lang string, {', '.join(f'{w} string' for w in names)}, n long")


def phrase_counts(documents: DataFrame, text_col: str = "text", group_col: str = "lang", longest: int = 5, least: int = 100) -> DataFrame:
    """How often each phrase of up to ``longest`` words occurs within pieces of text, for each group.

    Returns ``lang`` (the group; null: ``und``), ``words`` (an array) and ``n``, for phrases that occur
    ``least`` times or more, and with an empty array the number of all words of the group.

    Pieces end at ``. , ; : ! ?`` and line ends, words at spaces and tabs; A to Z count as small letters.
    Null and empty texts have no words.
    """
    rows = documents.select(F.coalesce(F.col(group_col).cast("string"), F.lit("und")).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    tables: list[Broadcast] = []
    for _ in range(min(TABLES, longest)):
        tables.append(documents.sparkSession.sparkContext.broadcast(_frequent(rows, tables[:], least)))
    names = [f"w{i + 1}" for i in range(longest)]
    top = _windows(rows, longest, tables).groupBy("lang", *names).agg(F.sum("n").alias("n"))
    sums = top.rollup("lang", *names).agg(F.sum("n").alias("n"), F.grouping_id().alias("summed"))
    words = F.filter(F.array(*names), lambda w: w.isNotNull())
    # a prefix that reaches into the padding is no phrase: fewer words are left than columns not summed over
    left = F.lit(longest) - F.size(words)
    whole = (F.col("summed") == F.pow(F.lit(2), left).cast("long") - 1) & F.col("lang").isNotNull()
    return sums.where(whole & ((F.size(words) == 0) | (F.col("n") >= least))).select("lang", words.alias("words"), "n")


def collocations(
    documents: DataFrame, text_col: str = "text", group_col: str = "lang", longest: int = 5, least: int = 100, best: int = 2000
) -> DataFrame:
    """The ``best`` phrases of two to ``longest`` words of each group, by how much more often than by chance they occur.

    A phrase that occurs ``a`` times is cut in two after each of its words.  With ``l`` and ``r`` occurrences of
    the parts and ``n`` words in all, a cut scores ``floor(1000 * a * n / (l * r))``; the lowest cut counts, and
    among equals the first.  A phrase that never occurs outside one longer phrase is left out.

    Returns ``lang``, ``rank`` (from 1; equal scores by ``a``, then by the phrase), ``phrase``, ``a``, ``l``, ``r``,
    ``n`` and ``score``.  See ``phrase_counts`` for words, pieces, nulls and ``least``.
    """
    counts = reliable_checkpoint(phrase_counts(documents, text_col, group_col, longest, least))
    phrase, size = lambda words: F.array_join(words, " "), F.size("words")
    parts = counts.where(size > 0).select("lang", phrase("words").alias("part"), F.col("n").alias("part_n"))
    totals = counts.where(size == 0).select("lang", "n")
    found = counts.where(size > 1).select("lang", "words", phrase("words").alias("phrase"), F.col("n").alias("a"))

    shorter = found.where(size > 2).select(
        "lang", F.explode(F.array(phrase(F.slice("words", F.lit(1), size - 1)), phrase(F.slice("words", F.lit(2), size - 1)))).alias("phrase"), "a"
    )  # a phrase inside a much longer one is also inside one with a single word more, which is at least as frequent
    around = shorter.groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    found = found.join(around, ["lang", "phrase"], "left").where(F.col("around").isNull() | (F.col("around") < F.col("a")))

    cuts = found.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "lang", "phrase", "a", "k",
        phrase(F.slice("words", F.lit(1), F.col("k"))).alias("left"), phrase(F.slice("words", F.col("k") + 1, size)).alias("right"),
    )
    scored = (
        cuts.join(parts.select("lang", F.col("part").alias("left"), F.col("part_n").alias("l")), ["lang", "left"])
        .join(parts.select("lang", F.col("part").alias("right"), F.col("part_n").alias("r")), ["lang", "right"])
        .join(totals, "lang")
        .withColumn("score", F.expr("(1000 * cast(a as decimal(17, 0)) * cast(n as decimal(17, 0))) div (cast(l as decimal(17, 0)) * cast(r as decimal(17, 0)))"))
    )
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    rows = lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    # the best of each slice first, so that no task sorts all phrases of a language
    slices = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(slices))).orderBy(*order)
    rows = rows.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= best)
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= best).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
