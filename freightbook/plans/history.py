"""Keep every version of a table's rows over successive nightly extracts.

The store holds the versions that are current after each night (``open/night=<n>``) and those
that ended (``closed/last_night=<n>``).  Loading a night compares its extract with the current
versions of the night before, so it reads no closed ones.  A night that is loaded again replaces
its own folders and nothing else; one that stopped midway left no finished night and is loaded again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightbook.session import finished_folders, reliable_checkpoint


def _nights(spark: SparkSession, root: str) -> list[int]:
    return sorted(int(name.removeprefix("night=")) for name in finished_folders(spark, f"{root}/open"))


def load_night(spark: SparkSession, root: str, night: int, extract: DataFrame, key: str = "id") -> None:
    """Bring the history below ``root`` up to date with the extract of ``night``.

    ``key`` is unique and not NULL in an extract.  Values compare exactly, NULL equal to NULL.  Nights are
    numbered upwards; loading one before the last stored is an error.
    """
    nights = _nights(spark, root)
    if nights and night < nights[-1]:
        raise ValueError(f"night {night} is before the last stored night {nights[-1]}")
    before = max((n for n in nights if n < night), default=None)
    if before is None:
        extract.withColumn("first_night", F.lit(night)).write.mode("overwrite").parquet(f"{root}/open/night={night}")
        return
    values = [c for c in extract.columns if c != key]
    stored = spark.read.parquet(f"{root}/open/night={before}").select(key, F.struct(*values).alias("old"), "first_night")
    both = stored.join(extract.select(key, F.struct(*values).alias("new")), key, "full")
    same = reduce(lambda a, b: a & b, (F.col(f"old.`{c}`").eqNullSafe(F.col(f"new.`{c}`")) for c in values), F.lit(True))
    both = reliable_checkpoint(both.withColumn("same", F.col("old").isNotNull() & F.col("new").isNotNull() & same))
    ended = both.filter(F.col("old").isNotNull() & ~F.col("same"))
    ended.select(key, "old.*", "first_night").write.mode("overwrite").parquet(f"{root}/closed/last_night={before}")
    first = F.when(F.col("same"), F.col("first_night")).otherwise(F.lit(night))
    current = both.filter(F.col("new").isNotNull()).select(key, "new.*", first.alias("first_night"))
    current.write.mode("overwrite").parquet(f"{root}/open/night={night}")


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """All versions: their columns, ``first_night`` and ``last_night`` (NULL for versions still current)."""
    last = _nights(spark, root)[-1]
    versions = spark.read.parquet(f"{root}/open/night={last}").withColumn("last_night", F.lit(None).cast("int"))
    # a stopped load may have left versions that ended with the last finished night; they are still current
    for name in finished_folders(spark, f"{root}/closed"):
        night = int(name.removeprefix("last_night="))
        if night < last:
            versions = versions.unionByName(spark.read.parquet(f"{root}/closed/{name}").withColumn("last_night", F.lit(night)))
    return versions


def as_of(history: DataFrame, night: int) -> DataFrame:
    """The extract of a night, from its history."""
    current = (F.col("first_night") <= night) & (F.col("last_night").isNull() | (F.col("last_night") >= night))
    return history.filter(current).drop("first_night", "last_night")
