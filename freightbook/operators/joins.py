"""Join operators: existence, attach, effective-dated, component widening.

All joins are declared with the DataFrame API; Catalyst and AQE choose the
physical strategy.  Dimension sides are never broadcast by hint unless their
size is bounded by a parameter; AQE converts a join to a broadcast at run
time when the measured side is small, and falls back to a shuffled join
otherwise.  Skewed keys are split by AQE's skew-join handling.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightbook.functions.common import as_col


def require_parent(df: DataFrame, parent: DataFrame, left_key: str, right_key: str = "id") -> DataFrame:
    """Keep rows of ``df`` whose ``left_key`` names an existing ``parent`` row.

    A left-semi join: it never fans out, and repeated parent keys do not matter.
    """
    keys = parent.select(F.col(right_key).alias("_parent_key"))
    return df.join(keys, F.col(left_key) == F.col("_parent_key"), "left_semi")


def flag_missing(df: DataFrame, parent: DataFrame, left_key: str, right_key: str, flag: str, spread_by: str) -> DataFrame:
    """Add ``flag``: true where ``left_key`` is NULL or names no ``parent`` row.

    Rows are never dropped or repeated.  ``spread_by`` names a column whose hash spreads rows with a NULL key.
    """
    known = parent.select(F.col(right_key).alias("_known_key")).distinct().withColumn("_known", F.lit(True))
    out = attach(df, known, left_key, "_known_key", {"_known": "_known"}, spread_nulls_by=F.col(spread_by))
    return out.withColumn(flag, F.col("_known").isNull()).drop("_known")


def nearest_by_day(wanted: DataFrame, candidates: DataFrame, key: str, day: str, order: str, carry: Sequence[str]) -> DataFrame:
    """For each distinct (key, day) of ``wanted``, the candidate of that key whose day is nearest, before or after.

    Among equally near ones the smallest ``order`` wins.  Returns (key, day, nearest), ``nearest`` being a
    struct of ``day``, ``order`` and the ``carry`` columns; a key without candidates has none, so it is absent.
    Keys and days must not be NULL.

    Both sides are reduced to one row per key and day before they meet, so a key's rows never outnumber
    the days of the calendar, and no pairs are formed.
    """
    first = F.min(F.struct(F.col(order), *(F.col(c) for c in carry)))
    fields = [F.col("_first").getField(c).alias(c) for c in (order, *carry)]
    offered = candidates.groupBy(key, day).agg(first.alias("_first"))
    offered = offered.select(key, day, F.struct(F.col(day).alias("day"), *fields).alias("_offer"), F.lit(False).alias("_wanted"))
    asked = wanted.select(key, day).distinct().withColumn("_wanted", F.lit(True))
    days = offered.unionByName(asked, allowMissingColumns=True).groupBy(key, day).agg(
        F.first("_offer", ignorenulls=True).alias("_offer"), F.bool_or("_wanted").alias("_wanted")
    )

    def last_seen(by: Column) -> Column:
        so_far = Window.partitionBy(key).orderBy(by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return F.last("_offer", ignorenulls=True).over(so_far)

    days = days.withColumns({"_before": last_seen(F.col(day)), "_after": last_seen(F.desc(day))}).where("_wanted")
    distance = lambda offer: F.abs(F.datediff(F.col(offer)["day"], F.col(day)))
    later = F.col("_before").isNull() | (distance("_after") < distance("_before"))
    later = later | ((distance("_after") == distance("_before")) & (F.col("_after")[order] < F.col("_before")[order]))
    nearest = F.when(F.col("_after").isNotNull() & later, F.col("_after")).otherwise(F.col("_before"))
    return days.select(key, day, nearest.alias("nearest")).where(F.col("nearest").isNotNull())


NULL_SPREAD = 64


def _null_salt(keys: Sequence[Column], spread: Column) -> Column:
    """0 for rows whose keys are all present, 1..NULL_SPREAD otherwise.

    Rows with a NULL key can never match, but a shuffled join would send all
    of them to the one partition NULL hashes to; the salt, joined against a
    constant 0 on the other side, spreads them without changing any match.
    """
    any_null = None
    for k in keys:
        c = k.isNull()
        any_null = c if any_null is None else any_null | c
    return F.when(any_null, F.pmod(F.xxhash64(spread), F.lit(NULL_SPREAD)) + 1).otherwise(F.lit(0)).cast("int")


def attach(
    df: DataFrame,
    dim: DataFrame,
    left_key: str | Sequence[str],
    right_key: str | Sequence[str] = "id",
    columns: Mapping[str, str] | None = None,
    how: str = "left",
    spread_nulls_by: Column | None = None,
) -> DataFrame:
    """Join ``dim`` onto ``df`` by key equality and add the chosen dim columns.

    ``columns`` maps dim column -> output name (default: every non-key column
    under its own name).  With ``how='left'`` rows without a match keep NULLs;
    several matches fan out.  ``spread_nulls_by`` (a column hashed per row)
    spreads rows with a NULL key over the shuffle instead of piling them up.
    """
    lk = [left_key] if isinstance(left_key, str) else list(left_key)
    rk = [right_key] if isinstance(right_key, str) else list(right_key)
    if columns is None:
        columns = {c: c for c in dim.columns if c not in rk}
    tmp = [f"_rk{i}" for i in range(len(rk))]
    right = dim.select(*[F.col(r).alias(t) for r, t in zip(rk, tmp)], *[F.col(c).alias(o) for c, o in columns.items()])
    cond = None
    for l_name, t in zip(lk, tmp):
        c = df[l_name] == right[t]
        cond = c if cond is None else cond & c
    if spread_nulls_by is not None:
        df = df.withColumn("_lsalt", _null_salt([df[k] for k in lk], spread_nulls_by))
        right = right.withColumn("_rsalt", F.lit(0))
        cond = cond & (df["_lsalt"] == right["_rsalt"])
        return df.join(right, cond, how).drop(*tmp, "_lsalt", "_rsalt")
    return df.join(right, cond, how).drop(*tmp)


def join_effective(
    df: DataFrame,
    dim: DataFrame,
    left_key: str,
    right_key: str,
    at: str | Column,
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    columns: Mapping[str, str] | None = None,
    how: str = "left",
    spread_nulls_by: Column | None = None,
) -> DataFrame:
    """Effective-dated join: same key and ``valid_from <= at <= valid_to`` (NULL end = open).

    Both bounds inclusive.  A NULL start or NULL ``at`` never matches; several
    valid periods return one row each.  Plans as an equi-join on the key with
    a residual range condition, so it shuffles on the key, not a cross join.
    ``spread_nulls_by`` spreads rows with a NULL key as in ``attach``.
    """
    if columns is None:
        columns = {c: c for c in dim.columns if c != right_key}
    tmp_key, tmp_from, tmp_to = "_eff_key", "_eff_from", "_eff_to"
    right = dim.select(
        F.col(right_key).alias(tmp_key),
        F.col(valid_from).alias(tmp_from),
        F.col(valid_to).alias(tmp_to),
        *[F.col(c).alias(o) for c, o in columns.items()],
    )
    at_col = as_col(at)
    cond = (
        (df[left_key] == right[tmp_key])
        & (right[tmp_from] <= at_col)
        & (right[tmp_to].isNull() | (right[tmp_to] >= at_col))
    )
    if spread_nulls_by is not None:
        df = df.withColumn("_lsalt", _null_salt([df[left_key]], spread_nulls_by))
        right = right.withColumn("_rsalt", F.lit(0))
        cond = (df[left_key] == right[tmp_key]) & (df["_lsalt"] == right["_rsalt"]) & cond
        return df.join(right, cond, how).drop(tmp_key, tmp_from, tmp_to, "_lsalt", "_rsalt")
    return df.join(right, cond, how).drop(tmp_key, tmp_from, tmp_to)


def widen_components(
    long_df: DataFrame,
    key: str,
    attr: str,
    value: str,
    mapping: Mapping[int, str],
) -> DataFrame:
    """Long (key, attr, value) rows to one row per key with an array per wanted attr.

    Each output column ``name`` holds the distinct values of ``value`` among the
    key's rows with ``attr == id`` (a NULL value included: the values are
    collected as one-field structs, which ``collect_set`` keeps, then
    unwrapped).  An empty array means the attribute is absent.
    ``explode_components`` turns the arrays into every combination, as one
    left join per attribute would.  One shuffle on ``key``; partial
    aggregation runs map-side.
    """
    wanted = long_df.filter(F.col(attr).isin(list(mapping)))
    aggs = [
        F.transform(
            F.collect_set(F.when(F.col(attr) == F.lit(cid), F.struct(F.col(value).alias("v")))), lambda s: s.getField("v")
        ).alias(name)
        for cid, name in mapping.items()
    ]
    return wanted.groupBy(key).agg(*aggs)


def explode_components(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Expand each array column made by ``widen_components`` into its values.

    A missing array (no row for the key) or an empty one yields one NULL, so
    rows are never dropped; several values multiply rows.
    """
    for name in names:
        df = df.withColumn(name, F.explode_outer(F.col(name)))
    return df


def component_counts(long_df: DataFrame, key: str, attr: str, mapping: Mapping[int, str]) -> DataFrame:
    """Per key, how many rows each wanted attribute has (repeats included)."""
    wanted = long_df.filter(F.col(attr).isin(list(mapping)))
    aggs = [F.count_if(F.col(attr) == F.lit(cid)).alias(name) for cid, name in mapping.items()]
    return wanted.groupBy(key).agg(*aggs)


def max_per_key(df: DataFrame, key: str, col: str, out: str | None = None) -> DataFrame:
    """``max(col)`` per key; NULLs ignored."""
    return df.groupBy(key).agg(F.max(col).alias(out or col))


def latest_invoice(installment: DataFrame, bridge: DataFrame) -> DataFrame:
    """Highest invoice id billing any instalment of each receivable.

    Bridge rows naming unknown instalments drop out in the inner join; repeated
    rows do not change a maximum.  Returns (receivable_id, invoice_id).
    """
    inst = installment.select(F.col("id").alias("_inst_id"), "receivable_id")
    billed = bridge.join(inst, bridge["installment_id"] == inst["_inst_id"], "inner")
    return billed.groupBy("receivable_id").agg(F.max("invoice_id").alias("invoice_id"))


def first_per_key(df: DataFrame, key: str, order_col: str, carry: Sequence[str]) -> DataFrame:
    """The row with the smallest ``order_col`` per key, as (key, order_col, *carry).

    Uses ``min(struct(order_col, carry...))``, which aggregates partially on
    the map side, so a hot key does not gather its rows in one task.
    """
    st = F.min(F.struct(F.col(order_col), *[F.col(c) for c in carry])).alias("_first")
    out = df.groupBy(key).agg(st)
    return out.select(key, *[F.col("_first").getField(c).alias(c) for c in [order_col, *carry]])


def unmatched(df: DataFrame, ref: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Rows of ``df`` whose key has no row in ``ref`` (left-anti join)."""
    keys = ref.select(F.col(right_key).alias("_ref_key"))
    return df.join(keys, F.col(left_key) == F.col("_ref_key"), "left_anti")


# Largest key set broadcast for a semi join: one long per key, about 100 MB
# as a hashed relation; larger sets are joined by shuffle.
BROADCAST_KEY_LIMIT = 4_000_000


class KeySet:
    """A materialised set of keys with its exact size, used to cut large tables early.

    ``restrict`` semi-joins a table on the keys: broadcast when the set holds
    at most ``limit`` keys (checked, not estimated), shuffled otherwise.
    """

    def __init__(self, keys: DataFrame, column: str, limit: int = BROADCAST_KEY_LIMIT, unique: bool = False):
        """``unique`` says the column holds no value twice, so no deduplicating shuffle is needed."""
        keys = keys.select(F.col(column).alias("_key")).filter(F.col("_key").isNotNull())
        self.keys = keys if unique else keys.distinct()
        self.size = self.keys.count()
        self.limit = limit

    @property
    def broadcast(self) -> bool:
        return self.size <= self.limit

    def restrict(self, df: DataFrame, key: str) -> DataFrame:
        keys = F.broadcast(self.keys) if self.broadcast else self.keys
        return df.join(keys, df[key] == keys["_key"], "left_semi")
