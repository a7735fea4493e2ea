"""Turn raw documents into token ids for training, in five stages.

Each stage takes ``documents`` (columns ``doc_id``, ``text``, ``lang``, ``source``,
``n_chars``, and others that it passes on) and returns what the next one works on.
Between stages ``run`` writes Parquet below the cluster's checkpoint folder, so a lost
executor costs part of one stage only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightbook.llm.byte_pairs import encode_and_decode
from freightbook.llm.decontamination import benchmark_hits
from freightbook.llm.languages import UNKNOWN, identify_language, learn_profiles
from freightbook.llm.near_duplicates import near_duplicates
from freightbook.llm.queries import contaminated, tokenizer_file
from freightbook.llm.secrets import find_secrets
from freightbook.session import work_dir

_KEY = "document_key"


def _packed(docs: DataFrame) -> DataFrame:
    """A key by id and text, the text, and all else in one column, whose names can't clash with an operator's.

    Ids may be null or repeat; rows with equal id and text are one document.
    """
    others = [c for c in docs.columns if c != "text"]
    return docs.select(F.xxhash64("doc_id", "text").alias(_KEY), "text", F.struct(*others).alias("others"))


def _unpacked(rows: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    """The documents of packed rows, with new values for the ``changed`` columns among theirs."""
    values = {"text": F.col("text"), **changed}
    return rows.select(*(values.get(c, F.col("others").getField(c)).alias(c) for c in columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter, whose language can't be told.

    Without any labelled document no language is known, and all documents with letters stay.
    """
    found = identify_language(_packed(docs).drop(_KEY), learn_profiles(docs))
    return _unpacked(found.where((F.col("lang_pred") != UNKNOWN) | F.col("text").rlike(r"\p{L}")), docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates (five-word shingles, 0.8 alike)."""
    rows = _packed(docs)
    kept = near_duplicates(rows, id_col=_KEY).where("kept").select(_KEY)
    return _unpacked(rows.join(kept.distinct(), _KEY).dropDuplicates([_KEY]), docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    rows = _packed(docs)
    hits = benchmark_hits(rows, spark.read.parquet(f"{folder}/benchmark.parquet"), id_col=_KEY)
    return _unpacked(rows.join(hits.where(contaminated()).select(_KEY), _KEY, "left_anti"), docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets by a mark; all documents stay."""
    clean = find_secrets(_packed(docs).drop(_KEY), redacted="clean")
    return _unpacked(clean, docs.columns, text=F.col("clean"), n_chars=F.length("clean").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document (packed little-endian unsigned 32-bit integers), and the text they stand for."""
    rows = encode_and_decode(docs.select("doc_id", "text"), tokenizer_file()).drop("text")
    return rows.withColumn("n_tokens", F.floor(F.octet_length("token_ids") / 4))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark text", drop_benchmark_text),
    ("secrets", redact_secrets),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
