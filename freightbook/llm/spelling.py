"""Group spelling variants: words that differ by one letter, led by the most frequent one.

A word is cut into two halves, of which one edit leaves one untouched.  The letters of the
other half are a multiset, seen as a binary vector with one bit for each letter and copy.
Replacing a letter flips two bits, inserting or deleting one flips a single bit.  Clearing
one bit of both vectors (of the longer one only, if the lengths differ) makes them equal.  So
a word's signatures are its halves, each with the other half's letters less one, and near
words always share a signature: candidates are found by equality and then verified.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightbook.session import reliable_checkpoint


_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def letter_runs(text: Column, shortest: int = 1) -> Column:
    """All longest runs of Latin letters (A to Z and U+00C0 to U+00FF) of ``shortest`` or more; A to Z as small letters."""
    runs = F.regexp_extract_all(text, F.lit(f"[A-Za-z\u00c0-\u00ff]{{{shortest},}}"), F.lit(0))
    plain = lambda run: F.octet_length(run) == F.length(run)
    return F.transform(runs, lambda run: F.when(plain(run), F.lower(run)).otherwise(F.translate(run, _CAPITALS, _CAPITALS.lower())))


def _signatures(words: DataFrame, prefix: str, shorter: Column, cleared: bool) -> DataFrame:
    """The signatures of each word: the ``side`` of the untouched half, and a ``hash``.

    ``shorter`` is the length of the shorter word of the pairs sought; ``cleared`` says whether one bit is
    cleared.  The columns of ``words`` follow with ``prefix``.
    """
    word, length = F.col("word"), F.length("word")
    half = F.floor(shorter / 2).cast("int")
    tail = length - (shorter - half)
    cuts = [(F.substring(word, F.lit(1), half), F.substring(word, half + 1, length)), (F.substring(word, tail + 1, length), F.substring(word, F.lit(1), tail))]
    halves = [
        F.struct(F.lit(side).alias("side"), untouched.alias("untouched"), F.array_join(F.sort_array(F.split(rest, "")), "").alias("letters"))
        for side, (untouched, rest) in enumerate(cuts)
    ]
    rows = words.select(F.struct(*words.columns).alias("own"), shorter.alias("shorter"), F.inline(F.array(*halves)))
    vector = F.col("letters")
    if cleared:  # clearing another copy of the same letter would give the same vector
        rows = rows.select("*", F.explode(F.array_distinct(F.split("letters", ""))).alias("letter"))
        at = F.instr(vector, F.col("letter"))
        vector = F.concat(F.substring(vector, F.lit(1), at - 1), F.substring(vector, at + 1, F.length(vector)))
    own = [F.col("own").getField(c).alias(f"{prefix}_{c}") for c in words.columns]
    return rows.select("side", F.xxhash64("shorter", "untouched", vector).alias("hash"), *own)


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that differ by exactly one inserted, deleted or replaced code point, each once.

    ``words`` has distinct strings, none of them empty, in ``word``.  All its columns are
    returned for both words, with the prefixes ``a_`` and ``b_``.
    """
    length = F.length("word")

    a, b = F.col("a_word"), F.col("b_word")
    near = F.levenshtein(a, b, 1) == 1
    replaced = _signatures(words, "a", length, True).join(_signatures(words, "b", length, True), ["side", "hash"])
    replaced = replaced.where((a < b) & (F.length(a) == F.length(b)) & near)
    inserted = _signatures(words, "a", length, False).join(_signatures(words, "b", length - 1, True), ["side", "hash"])
    # a letter inserted beside its like can leave both halves untouched; such a pair counts on the first side
    half = F.floor(F.length(a) / 2).cast("int")
    first = F.substring(a, F.lit(1), half) == F.substring(b, F.lit(1), half)
    inserted = inserted.where((F.length(a) + 1 == F.length(b)) & near & ((F.col("side") == 0) | ~first))
    return replaced.unionByName(inserted).drop("side", "hash")


def group_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Lead every word to the spelling that it most likely is a variant of.

    ``words`` has distinct strings in ``word`` and their counts in ``n``; other columns are dropped.
    Returns ``word``, ``form`` (the near word with the largest count, the first in code-point order among
    equals, if it occurs at least ``ratio`` times as often, else null), ``root`` (where following forms
    ends, the word itself without one), ``n``, ``n_near`` (number of near words) and ``form_n``.

    A null word is left out, and an empty one has no near words.  ``ratio`` is at least 2, so that forms never lead in a circle.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2")
    words = reliable_checkpoint(words.where("word is not null").select("word", F.col("n").cast("long").alias("n")))
    pairs = near_words(words.where(F.length("word") > 0))
    each = pairs.select(F.inline(F.array(
        F.struct(F.col("a_word").alias("word"), F.struct((-F.col("b_n")).alias("n"), F.col("b_word").alias("word")).alias("other")),
        F.struct(F.col("b_word").alias("word"), F.struct((-F.col("a_n")).alias("n"), F.col("a_word").alias("word")).alias("other")),
    )))
    best = each.groupBy("word").agg(F.count("*").alias("n_near"), F.min("other").alias("best"))
    leads = -F.col("best.n") >= ratio * F.col("n")
    found = reliable_checkpoint(
        words.join(best, "word", "left").select(
            "word",
            F.when(leads, F.col("best.word")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(leads, -F.col("best.n")).alias("form_n"),
        )
    )
    # counts grow ``ratio``-fold from form to form, which bounds the steps; each round doubles those taken
    most = found.agg(F.max("n")).first()[0] or 1
    rounds = math.ceil(math.log2(max(1.0, math.log(most, ratio)))) + 1
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(rounds):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = reliable_checkpoint(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(documents: DataFrame, text_col: str = "text", shortest: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """``group_variants`` of the words of all texts that have ``shortest`` letters and occur ``least`` times or more.

    Null and empty texts have no words.
    """
    words = documents.select(F.explode(letter_runs(F.col(text_col), shortest)).alias("word"))
    return group_variants(words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least), ratio)
