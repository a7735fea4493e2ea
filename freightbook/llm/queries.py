"""The corpus jobs: each operator over its whole table, with results as compact digests."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightbook.llm.byte_pairs import encode_and_decode
from freightbook.llm.collocations import collocations
from freightbook.llm.decontamination import benchmark_hits
from freightbook.llm.languages import identify_language, learn_profiles
from freightbook.llm.licences import find_licences
from freightbook.llm.near_duplicates import near_duplicates
from freightbook.llm.quality import judge_quality
from freightbook.llm.secrets import KNOWN, find_secrets, span_text
from freightbook.llm.shards import assign_shards
from freightbook.llm.spot_signatures import fingerprint, likeness, with_next
from freightbook.llm.token_counts import count_tokens
from freightbook.llm.url_filter import host_of, judge_urls, matching_rule, path_of

#: Verdicts by host and path prefix.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
SHARDS = 24


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    """The tokenizer that the corpus is encoded for, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of the text they decode to."""
    documents = _table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    decoded = encode_and_decode(documents, tokenizer_file())
    return decoded.select(
        "doc_id",
        F.floor(F.octet_length("token_ids") / 4).alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are at least 0.8 alike."""
    return near_duplicates(_table(spark, folder, "documents"), words=4, threshold=0.8)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page; URLs that a rule decides are the examples for the others."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    rule = matching_rule(host_of(F.col("url")), path_of(F.col("url")), URL_RULES)
    verdicts = F.create_map(*(F.lit(x) for pair in URL_RULES.items() for x in pair))
    labelled = pages.select("url", (verdicts[rule] == "block").alias("blocked"))
    return judge_urls(pages, labelled, URL_RULES)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of those with a known one."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    profiles = learn_profiles(documents.where(~held_out))
    rows = documents.select("doc_id", held_out.alias("held_out"), "text")
    return identify_language(rows, profiles).select("doc_id", "held_out", "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each document is good: of quality and not toxic.  Sources are sites, their languages the parts."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", F.col("source").alias("host"), F.col("lang").alias("path"))
    labels = _table(spark, folder, "labels")
    good = labels.groupBy("doc_id").agg(F.min((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("label"))
    labelled = documents.join(good.withColumn("label", F.col("label").cast("int")), "doc_id")
    return judge_quality(documents, labelled)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text; from a twentieth on it counts as contaminated."""
    hits = benchmark_hits(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
    )


def contaminated() -> Column:
    """Whether benchmark words are a twentieth of a document or more."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A reproducible shuffle of all documents into 24 shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text).cast("long") + 8).alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32")
    )
    return assign_shards(rows, ["doc_id", "text_crc32", "size"], SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of each document: how many of each known form, and where they and random strings are."""
    found = find_secrets(_table(spark, folder, "documents").select("doc_id", "text"))
    known = F.filter("secrets", lambda s: s["kind"].isin(*KNOWN))
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size("secrets") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KNOWN]
    return found.select(
        "doc_id", *counts, F.sha2(span_text(known), 256).alias("base_sha256"), span_text(F.col("secrets")).alias("spans")
    )


def _joined(column: str) -> Column:
    return F.array_join(F.col(column).cast("array<string>"), ",")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of each document and of an edit of it, whose last quarter is the start of the next document."""
    documents = _table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n, replaced = F.length("text"), F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - replaced), F.substring("next", F.lit(1), replaced))
    prints = with_next(documents, "doc_id", "text", "next").select(
        "doc_id",
        n.cast("long").alias("n_chars"),
        F.sha2(F.encode(edited, "UTF-8"), 256).alias("edited_sha256"),
        fingerprint(F.col("text")).alias("own"),
        fingerprint(edited).alias("edited"),
        fingerprint(F.col("next")).alias("following"),
    )
    return prints.select(
        "doc_id", "n_chars", "edited_sha256", _joined("own").alias("fingerprint"), _joined("edited").alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited")).alias("near_edited"),
        likeness(F.col("own"), F.col("following")).alias("near_next"),
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or quoted in each document, in order, with their places."""
    found = find_licences(_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.size("licences").cast("long").alias("n_licences"), "licences")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a context of 512 tokens."""
    documents = _table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    counted = count_tokens(documents, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return counted.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return collocations(_table(spark, folder, "documents"), longest=5, least=100, best=2000)
