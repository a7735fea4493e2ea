"""Spelling variants against a comparison of all pairs; all words are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from freightbook.llm.spelling import group_variants, letter_runs, near_words, spelling_variants


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts: dict[str, int], ratio: int = 10) -> set[tuple]:
    near = {w: [v for v in counts if one_edit(v, w)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: b if b and counts[b] >= ratio * counts[w] else None for w, b in best.items()}
    rows = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return rows


@pytest.mark.parametrize("seed", range(3))
def test_groups_are_those_of_all_pairs(spark, seed):
    source = random.Random(seed)
    # few letters, so that words have many near ones, anagrams and runs of one letter
    counts = {"".join(source.choices("abé", k=source.randrange(2, 9))): source.choice([2, 2, 3, 30, 31, 400, 5000]) for _ in range(400)}
    counts |= {"a" * n: 10**n for n in range(2, 12)} | {"z": 5, "zz": 50, "b" * 5000: 2, "b" * 5001: 40}
    words = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, side string")
    rows = [tuple(r) for r in group_variants(words).collect()]
    want = expected(counts)
    assert len(rows) == len(want) and set(rows) == want


def test_each_near_pair_is_found_once(spark):
    words = ["aaaaaaa", "aaaaaaaa", "aaabaaa", "baaaaaa", "abcdefg", "abcdegf", "abcdefgh", "xabcdefg", "abcxdefg"]
    rows = near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()
    want = sorted(tuple(sorted((a, b))) for i, a in enumerate(words) for b in words[:i] if one_edit(a, b))
    assert sorted(tuple(sorted(r)) for r in rows) == want


def test_words_of_texts(spark):
    texts = [None, "", "Éclairs ÉCLAIRS éclairs, x×y÷z 12", "colours COLOURS " * 10 + "colors", "colors"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    runs = [r[0] for r in df.select(letter_runs(F.col("text"))).collect()]
    assert runs[:3] == [None, [], ["Éclairs", "Éclairs".upper().replace("CLAIRS", "clairs"), "éclairs", "x×y÷z"]]
    rows = {r["word"]: (r["form"], r["n"]) for r in spelling_variants(df, shortest=6).collect()}
    assert rows == {"colours": (None, 20), "colors": ("colours", 2), "Éclairs": (None, 2)}
    assert spelling_variants(df.limit(0)).count() == 0


def test_ratio_must_rule_out_circles(spark):
    with pytest.raises(ValueError):
        group_variants(spark.createDataFrame([("ab", 1)], "word string, n long"), ratio=1)
