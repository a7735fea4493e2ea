"""Document fingerprints from chains of content words that follow common words.

Common words occur all over natural text and seldom in boilerplate, so the chains
behind them stand for the running text.  A fingerprint is the set of a text's chains,
as hashes.  Two fingerprints are compared by Jaccard similarity.  Only DataFrame
functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Common words of English, French, German and Spanish, as anchors.
ANCHORS = (
    "a", "als", "and", "are", "au", "auf", "be", "by", "con", "dans", "das", "de", "del", "dem", "den", "der",
    "des", "die", "du", "ein", "eine", "el", "en", "est", "et", "for", "from", "im", "in", "is", "it", "la",
    "las", "le", "les", "los", "mit", "nicht", "no", "of", "on", "par", "para", "pas", "por", "pour", "que",
    "qui", "se", "sich", "sur", "that", "the", "this", "to", "un", "una", "und", "une", "von", "was", "with",
    "y", "zu",
)
CHAIN_WORDS = 3


def fingerprint(text: Column, anchors: tuple[str, ...] = ANCHORS, chain: int = CHAIN_WORDS) -> Column:
    """The sorted set of a text's chains as 32-bit hashes.

    A chain is an anchor with up to ``chain`` content words behind it; a longer run of content words goes
    on in further chains, so text without anchors has a fingerprint too.  Null and wordless texts: empty.
    """
    words = F.concat(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    anchor = f"(?:{'|'.join(anchors)}) "
    pattern = rf"(?<![^ ])(?:{anchor})?(?:(?!{anchor})[^ ]+ ){{1,{chain}}}"
    chains = F.regexp_extract_all(words, F.lit(pattern), F.lit(0))
    return F.array_sort(F.array_distinct(F.transform(chains, lambda c: F.hash(c))))


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two fingerprints.  Two empty ones: 1."""
    shared = F.size(F.array_intersect(a, b))
    either = F.size(a) + F.size(b) - shared
    return F.when(either == 0, 1.0).otherwise(shared / F.greatest(either, F.lit(1)))


def with_next(df: DataFrame, order_col: str, value_col: str, name: str) -> DataFrame:
    """Add ``name``: ``value_col`` of the next row by ``order_col``, a long; after the last row comes the first.

    Rows are dealt into ranges with about as many rows each.  The first row of each range also visits the
    range before, so that every row finds its successor in its own range after one shuffle.  Null sorts
    first; rows with equal order are taken by the value's hash.  A column ``name`` is replaced.
    """
    spark = df.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce(F.col(order_col).cast("long"), F.lit(-(2**63)))
    shares = [i / ranges for i in range(1, ranges)] or [0.5]
    low, cuts = df.agg(F.min(key), F.percentile_approx(key, shares, 10 * ranges)).first()
    bounds = sorted({low, *(cuts or [])} - {None}) or [0]
    starts = F.array(*(F.lit(b).cast("long") for b in bounds))
    own = F.size(F.filter(starts, lambda b: b <= key)) - 1
    visits = F.when(F.array_contains(starts, key), F.array(own, F.pmod(own - 1, F.lit(len(bounds))) + len(bounds)))
    place = F.explode(F.coalesce(visits, F.array(own)))  # visitors count on from the number of ranges

    columns = df.drop(name).columns
    rows = df.select(F.struct(*columns).alias("row"), F.col(value_col).alias("value"), key.alias("key"), place.alias("place"))
    visitor = F.col("place") >= len(bounds)
    order = Window.partitionBy(F.pmod("place", F.lit(len(bounds)))).orderBy(visitor, "key", F.xxhash64("value"))
    return (
        rows.withColumn("next", F.lead("value").over(order)).where(~visitor)
        .select(*(F.col("row").getField(c).alias(c) for c in columns), F.col("next").alias(name))
    )
