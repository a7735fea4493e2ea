"""Fixtures and helpers for tests over the tables: a local Spark session, the folders and a DuckDB oracle."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ.get("TEST_DATA_DIR")


def data_dir(name: str) -> str:
    if not DATA_ROOT:
        pytest.skip("TEST_DATA_DIR is not set")
    path = os.path.join(DATA_ROOT, name)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("freightbook-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="freightbook-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return data_dir("odd")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(records) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(source_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(source_dir, f)}')")
    return con


def duck_rows(source_dir: str, sql: str, **views) -> tuple[list[str], list[tuple]]:
    con = duck(source_dir)
    for name, rows in views.items():
        con.register(name, rows)
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rows_of(rel.fetchall())


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, rows_of([tuple(r) for r in df.collect()])


@pytest.fixture(scope="session")
def compare():
    """Assert a Spark result equals the DuckDB SQL result as a multiset of rows."""

    def _compare(df, source_dir: str, sql: str, **views):
        s_cols, s_rows = spark_rows(df)
        d_cols, d_rows = duck_rows(source_dir, sql, **views)
        assert s_cols == d_cols, (s_cols, d_cols)
        assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
        mismatches = [(a, b) for a, b in zip(s_rows, d_rows) if a != b]
        assert not mismatches, mismatches[:3]
        return len(s_rows)

    return _compare
