"""Column-set operators: derived columns that replace same-named ones, and per-column transforms."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightbook.functions.common import as_col


def derive(df: DataFrame, **columns: Column) -> DataFrame:
    """Add computed or constant columns; a column of the same name is replaced, so reruns are idempotent."""
    return df.withColumns({name: (c if isinstance(c, Column) else F.lit(c)) for name, c in columns.items()})


def map_columns(df: DataFrame, names: Sequence[str], fn: Callable[[Column], Column]) -> DataFrame:
    """Apply ``fn`` to each listed column that exists, in one projection; missing names are skipped."""
    present = [n for n in names if n in df.columns]
    return df.withColumns({n: fn(F.col(n)) for n in present}) if present else df


def is_zero_or_null(col) -> Column:
    """True when the value is NULL or equal to zero."""
    c = as_col(col)
    return c.isNull() | (c == 0)
