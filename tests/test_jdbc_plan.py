"""The JDBC source reads tables in parallel ranges of their integer first column that hold similar numbers of rows.

No database runs here, so a stand-in reader answers the queries that Spark's JDBC source would receive.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import types as T

from freightbook.sources.schemas import SCHEMAS
from freightbook.sources.tables import JdbcSource, _read_jdbc, key_ranges


class _Rows(list):
    def first(self):
        return self[0]

    def collect(self):
        return self


class _Reader:
    """Answers questions about a table of the given keys."""

    def __init__(self, keys):
        self.keys, self.calls = keys, []

    def jdbc(self, url, table, predicates=None, properties=None):
        self.calls.append((table, predicates, properties))
        if "MIN(" in table:
            return _Rows([{"lo": min(self.keys, default=None), "hi": max(self.keys, default=None)}])
        if "COUNT(" in table:
            start, step, end = map(int, re.search(r"- (-?\d+)\) / (\d+)\).*< (-?\d+) GROUP", table).groups())
            return _Rows({"slot": s, "n": n} for s, n in Counter((k - start) // step for k in self.keys if start <= k < end).items())
        return "frame"


class _Session:
    def __init__(self, keys):
        self.read = _Reader(keys)


CROWDED = [*range(1000), *range(10**15, 10**15 + 3000), 2**62]


@pytest.mark.parametrize("keys", [range(10, 990), CROWDED, random.Random(1).sample(range(-(10**6), 10**6), 5000), [5], [7] * 40 + [8]])
def test_ranges_hold_similar_numbers_of_rows(keys):
    spark = _Session(list(keys))
    src = JdbcSource("jdbc:postgresql://db/freight", {"user": "reader"}, partitions=8, table_names={"shipment": "processo"})
    assert _read_jdbc(spark, src, "shipment", SCHEMAS["shipment"]) == "frame"
    table, predicates, props = spark.read.calls[-1]
    assert table == "processo" and props["preferTimestampNTZ"] == "true" and props["user"] == "reader"
    assert "FROM processo" in spark.read.calls[0][0] and predicates[0].endswith("OR id IS NULL")
    bounds = [tuple(map(int, re.search(r"id >= (-?\d+) AND id < (-?\d+)", p).groups())) for p in predicates]
    assert all(a[1] == b[0] for a, b in zip(bounds, bounds[1:])) and len(bounds) <= 17
    counts = [sum(a <= k < b for k in keys) for a, b in bounds]
    assert sum(counts) == len(keys)
    assert max(counts) <= max(1, len(keys) // 8, max(Counter(keys).values()))


def test_few_questions_are_asked_even_for_crowded_keys():
    spark = _Session(CROWDED)
    _read_jdbc(spark, JdbcSource("jdbc:x", partitions=8), "shipment", SCHEMAS["shipment"])
    assert len(spark.read.calls) < 40


def test_ranges_of_a_single_key():
    assert key_ranges(3, 3, 8, lambda start, end, step: {0: 1}) == [(3, 4)]


def test_tables_without_integer_key_or_rows_are_read_whole():
    spark = _Session([])
    assert _read_jdbc(spark, JdbcSource("jdbc:x", partitions=8), "shipment", SCHEMAS["shipment"]) == "frame"
    assert spark.read.calls[-1][1] is None
    text_first = T.StructType([T.StructField("code", T.StringType()), T.StructField("id", T.LongType())])
    spark = _Session([1, 2])
    _read_jdbc(spark, JdbcSource("jdbc:x", partitions=8), "codes", text_first)
    assert len(spark.read.calls) == 1 and spark.read.calls[0][1] is None
