"""Document quality: what a text says for itself, and what is known of its site.

A logistic regression on hashed words and marks gives the evidence of the text.  The
share of good documents of a host is shrunk towards that of all hosts, and the share
of a path towards that of its host: places with few labels count as what they are part
of.  The path's share then takes the place of the overall share as prior odds.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightbook.llm.linear import bounded_share, fit
from freightbook.session import reliable_checkpoint

HASHED_FEATURES = 1 << 16

#: Bounds of the number of labels that a prior is worth.
LEAST_WEIGHT, MOST_WEIGHT = 2.0, 1000.0


def text_features(text: Column) -> Column:
    """The distinct words and marks of a text; words in capitals are one feature."""
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"\p{L}+|[^\p{L}\s]+"), F.lit(0))
    return F.array_distinct(
        F.transform(pieces, lambda w: F.when((F.length(w) > 3) & (F.upper(w) == w) & (F.lower(w) != w), "CAPITALS").otherwise(F.lower(w)))
    )


def _hashed(df: DataFrame, text_col: str) -> DataFrame:
    words = df.withColumn("_words", text_features(F.col(text_col)))
    return HashingTF(numFeatures=HASHED_FEATURES, binary=True, inputCol="_words", outputCol="features").transform(words)


def _log_odds(share: Column) -> Column:
    return F.log(share / (1 - share))


def _weight(groups: DataFrame) -> float:
    """The number of labels that a prior is worth, from how much groups differ within what they are part of (by moments).

    ``groups`` has the labels ``n`` of each group and the ``good`` ones, and ``of_n`` and ``of_share`` of the whole.
    """
    n, whole = F.col("n"), F.col("of_share")
    row = groups.agg(
        F.sum(n * F.pow(F.col("good") / n - whole, 2)).alias("between"), F.sum(n).alias("n"), F.sum(n * n / F.col("of_n")).alias("squares"),
        (F.count("*") - F.sum(n / F.col("of_n"))).alias("free"), (F.sum(n * whole * (1 - whole)) / F.sum(n)).alias("noise"),
    ).first()
    if row["free"] is None or row["free"] < 0.5:
        return MOST_WEIGHT
    spread = (row["between"] - row["free"] * row["noise"]) / max(row["n"] - row["squares"], 1.0)
    return min(max(row["noise"] / spread - 1, LEAST_WEIGHT), MOST_WEIGHT) if spread > 0 else MOST_WEIGHT


def site_shares(labelled: DataFrame) -> tuple[float, DataFrame, DataFrame]:
    """The overall share of good documents, that by host, and that by host and path, each shrunk.

    ``labelled`` has ``host``, ``path`` and ``label`` (0 or 1).  How far a share is shrunk depends on how much
    hosts differ from each other, and paths from others of their host.
    """
    paths = reliable_checkpoint(labelled.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("label").alias("good")))
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    total = hosts.agg(F.sum("n").alias("n"), F.sum("good").alias("good")).first()
    overall = ((total["good"] or 0) + 1) / ((total["n"] or 0) + 2)
    weight = _weight(hosts.withColumns({"of_n": F.lit(total["n"]), "of_share": F.lit(overall)}))
    share = (F.col("good") + weight * overall) / (F.col("n") + weight)
    hosts = hosts.select(F.col("host").alias("known_host"), share.alias("host_share"), F.col("n").alias("of_n"), (F.col("good") / F.col("n")).alias("of_share"))
    paths = reliable_checkpoint(paths.join(hosts, F.col("host").eqNullSafe(F.col("known_host"))))
    weight = _weight(paths)
    share = (F.col("good") + weight * F.col("host_share")) / (F.col("n") + weight)
    paths = paths.select(F.col("host").alias("path_host"), F.col("path").alias("known_path"), share.alias("path_share"))
    return overall, hosts.select("known_host", "host_share"), paths


def judge_quality(
    df: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "host", path_col: str = "path"
) -> DataFrame:
    """``id_col``, ``quality`` (probability that the document is good) and ``keep`` (0.5 or more) per row.

    Args:
        labelled: the same columns with ``label``, 1 for good and 0 for bad.  The regression is fitted on
            about ``linear.FIT_ROWS`` of them, shares of sites count all.  Rows without a label are ignored.
        host_col, path_col: the site of a document and its part; null is a site of its own.

    Null and empty texts speak neither for nor against themselves.  Without both labels all are kept.
    """
    labelled = labelled.dropna(subset=["label"]).withColumn("label", F.col("label").cast("double"))
    # Only the examples' texts are read and stored; all other labelled rows count by their place.
    examples = reliable_checkpoint(bounded_share(labelled, id_col).select(F.col(text_col).alias("text"), "label"))
    model = fit(_hashed(examples, "text").select("features", "label"), penalty=1e-3)
    if model is None:
        return df.select(id_col, F.lit(1.0).alias("quality"), F.lit(True).alias("keep"))
    places = labelled.select(F.col(host_col).alias("host"), F.col(path_col).alias("path"), "label")
    overall, hosts, paths = site_shares(places)
    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(host_col).alias("at_host"), F.col(path_col).alias("at_path"))
    judged = model.transform(_hashed(rows, "text")).select(
        "id", "at_host", "at_path", (F.trim(F.coalesce("text", F.lit(""))) != "").alias("spoken"),
        vector_to_array("rawPrediction")[1].alias("evidence"),
    )
    prior = F.coalesce("path_share", "host_share", F.lit(overall))
    text_odds = F.when(F.col("spoken"), F.col("evidence") - _log_odds(F.lit(overall))).otherwise(0.0)
    quality = 1 / (1 + F.exp(-(text_odds + _log_odds(prior))))
    return (
        judged.join(hosts, F.col("at_host").eqNullSafe(F.col("known_host")), "left")
        .join(paths, F.col("at_host").eqNullSafe(F.col("path_host")) & F.col("at_path").eqNullSafe(F.col("known_path")), "left")
        .select(F.col("id").alias(id_col), quality.alias("quality"), (quality >= 0.5).alias("keep"))
    )
