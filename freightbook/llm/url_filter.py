"""Allow or block URLs: by rules on hosts and paths, else by a learned judgement.

A logistic regression on hashed character trigrams of host and path, fitted on a small
table of labelled URLs, decides where no rule does.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightbook.llm.linear import bounded_share, fit

HASHED_FEATURES = 1 << 14
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_of(url: Column) -> Column:
    """The host with ASCII capitals as small letters; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _ADDRESS, 1), F.lit("")), _CAPITALS, _CAPITALS.lower())


def path_of(url: Column) -> Column:
    """What follows the host up to the query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (host and path prefix, like ``example.org/en/``) that fits, or null."""
    choice = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, _, prefix = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{prefix}")
        choice = F.when(fits, rule).otherwise(choice)
    return choice


def _featured(df: DataFrame) -> DataFrame:
    for part in ("host", "path"):
        letters = F.split(F.concat(F.lit("^^"), part, F.lit("$")), "")
        df = df.withColumn(f"{part}_letters", letters)
        df = NGram(n=3, inputCol=f"{part}_letters", outputCol=f"{part}_grams").transform(df)
        df = HashingTF(numFeatures=HASHED_FEATURES, binary=True, inputCol=f"{part}_grams", outputCol=f"{part}_features").transform(df)
    return VectorAssembler(inputCols=["host_features", "path_features"], outputCol="features").transform(df)


def judge_urls(df: DataFrame, labelled: DataFrame, rules: dict[str, str], url_col: str = "url", key_col: str = "page_id") -> DataFrame:
    """``key_col``, ``host``, ``path``, ``rule`` and ``verdict`` for each row.

    Args:
        labelled: ``url`` and ``blocked`` (boolean); about ``linear.FIT_ROWS`` rows of it are used, and rows
            with a null are not.  If it lacks one of the two labels, what no rule decides is allowed.
        rules: verdict by host and path prefix.
    """
    examples = bounded_share(labelled.dropna(subset=["url", "blocked"]), "url")
    examples = examples.select(host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), F.col("blocked").cast("double").alias("label"))
    model = fit(_featured(examples).select("features", "label"))
    url = F.col(url_col)
    rows = df.select(F.col(key_col), host_of(url).alias("host"), path_of(url).alias("path"))
    rows = rows.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    if model is None:
        learned = F.lit(0.0)
    else:
        rows = model.transform(_featured(rows))
        learned = vector_to_array("probability")[1]
    by_rule = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair))[F.col("rule")] if rules else F.lit(None)
    verdict = F.coalesce(by_rule, F.when(learned >= 0.5, "block").otherwise("allow"))
    return rows.select(key_col, "host", "path", "rule", verdict.alias("verdict"), learned.alias("block_score"))
