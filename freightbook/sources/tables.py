"""Reading the freight tables from Parquet snapshots or a JDBC database.

Both sources go through ``read_table``, which checks the declared schema and
returns a lazy DataFrame.  Nothing is collected: filters and column pruning
reach the Parquet reader (or the database, for JDBC) through Catalyst.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from freightbook.sources.schemas import SCHEMAS, check_schema


@dataclass(frozen=True)
class ParquetSource:
    """A folder holding one ``<table>.parquet`` file or folder per table."""

    root: str

    def path(self, name: str) -> str:
        return os.path.join(self.root, f"{name}.parquet")


@dataclass(frozen=True)
class JdbcSource:
    """A relational database read with Spark's JDBC source.

    Tables whose first column is an integer are read in ``partitions`` parallel
    ranges of that column that hold similar numbers of rows, by a histogram taken
    from the database.  Rows entered meanwhile above the largest key are left out.
    """

    url: str
    properties: dict = field(default_factory=dict)
    partitions: int = 16
    table_names: dict = field(default_factory=dict)

    def table(self, name: str) -> str:
        return self.table_names.get(name, name)


#: Equal steps of the key that one histogram query counts, for each range wanted.
SLOTS_PER_RANGE = 16


def key_ranges(lo: int, hi: int, parts: int, histogram: Callable[[int, int, int], dict[int, int]]) -> list[tuple[int, int]]:
    """Ranges [start, end) that cover the keys from ``lo`` to ``hi`` with similar row counts, about ``parts`` of them.

    ``histogram(start, end, step)`` counts the rows of each step from ``start`` on.  A step that alone
    holds more rows than a range should is counted again in finer steps, so ids that crowd together
    don't end up in one range.
    """
    slots = parts * SLOTS_PER_RANGE

    def count(start: int, end: int) -> list[tuple[int, int, int]]:
        step = max(1, -(-(end - start) // slots))
        found = sorted(histogram(start, end, step).items())
        return [(start + i * step, min(end, start + (i + 1) * step), n) for i, n in found]

    cells = count(lo, hi + 1)
    most = max(1, sum(n for *_, n in cells) // parts)
    fine: list[tuple[int, int, int]] = []
    while cells:
        start, end, n = cells.pop(0)
        if n > most and end - start > 1:
            cells = count(start, end) + cells
        else:
            fine.append((start, end, n))
    starts, held = [lo], 0
    for start, _, n in fine:
        if held and held + n > most:
            starts.append(start)
            held = 0
        held += n
    return list(zip(starts, [*starts[1:], hi + 1]))


def _read_jdbc(spark: SparkSession, src: JdbcSource, name: str, declared: T.StructType) -> DataFrame:
    props = {"preferTimestampNTZ": "true", **src.properties}
    table = src.table(name)
    first = declared.fields[0]
    if not isinstance(first.dataType, (T.LongType, T.IntegerType)) or src.partitions < 2:
        return spark.read.jdbc(src.url, table, properties=props)
    key = first.name
    bounds = spark.read.jdbc(src.url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b", properties=props).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(src.url, table, properties=props)

    def histogram(start: int, end: int, step: int) -> dict[int, int]:
        slot = f"FLOOR(({key} - {start}) / {step})"
        query = f"(SELECT {slot} AS slot, COUNT(*) AS n FROM {table} WHERE {key} >= {start} AND {key} < {end} GROUP BY {slot}) h"
        return {int(row["slot"]): int(row["n"]) for row in spark.read.jdbc(src.url, query, properties=props).collect()}

    ranges = key_ranges(int(bounds["lo"]), int(bounds["hi"]), src.partitions, histogram)
    predicates = [f"{key} >= {start} AND {key} < {end}" for start, end in ranges]
    predicates[0] += f" OR {key} IS NULL"
    return spark.read.jdbc(src.url, table, predicates=predicates, properties=props)


def read_table(spark: SparkSession, source, name: str, declared: T.StructType | None = None) -> DataFrame:
    """Read one freight table and check it against its declared schema.

    Extra source columns are kept; a missing column or a type other than the
    declared one raises ``SchemaMismatch`` before any job runs.
    """
    declared = declared or SCHEMAS[name]
    if isinstance(source, str):
        source = ParquetSource(source)
    if isinstance(source, ParquetSource):
        df = spark.read.parquet(source.path(name))
    elif isinstance(source, JdbcSource):
        df = _read_jdbc(spark, source, name, declared)
    else:
        raise TypeError(f"unsupported source {source!r}")
    check_schema(name, df.schema, declared)
    return df


# Checked table frames per (session, source): sources are immutable snapshots,
# so the file listing and schema check of a table are done once per session.
_READ_CACHE: dict[tuple, DataFrame] = {}


def _cached_read(spark: SparkSession, source, name: str) -> DataFrame:
    if isinstance(source, ParquetSource):
        key = (id(spark), spark.sparkContext.applicationId, source.root, name)
        df = _READ_CACHE.get(key)
        if df is None:
            df = _READ_CACHE[key] = read_table(spark, source, name)
        return df
    return read_table(spark, source, name)


def forget_tables(source_root: str | None = None) -> None:
    """Drop cached table frames (all, or those of one folder) so they are listed again."""
    for key in [k for k in _READ_CACHE if source_root is None or k[2] == source_root]:
        del _READ_CACHE[key]


class FreightTables:
    """Lazy access to the twelve freight tables of one source.

    ``tables.shipment`` reads and checks the table on first use; Parquet
    folders are treated as immutable snapshots and their checked frames are
    shared within a session (``forget_tables`` drops them).  A table can be
    replaced (``tables.with_table('tracker_trip', df)``) to run the same jobs
    over another export or a built input.
    """

    def __init__(self, spark: SparkSession, source, overrides: dict | None = None):
        self.spark = spark
        self.source = ParquetSource(source) if isinstance(source, str) else source
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = _cached_read(self.spark, self.source, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.table(name)

    def with_table(self, name: str, df: DataFrame | None) -> "FreightTables":
        frames = dict(self._frames)
        frames[name] = df
        return FreightTables(self.spark, self.source, frames)


def empty_like(spark: SparkSession, name: str) -> DataFrame:
    """An empty frame with a table's declared schema."""
    return spark.createDataFrame([], SCHEMAS[name])


def lit_table(spark: SparkSession, rows: list[tuple], schema) -> DataFrame:
    """A small parameter table (rules, codes) as a DataFrame."""
    return spark.createDataFrame(rows, schema)


__all__ = ["FreightTables", "JdbcSource", "ParquetSource", "empty_like", "forget_tables", "lit_table", "read_table"]
