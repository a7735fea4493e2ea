"""Collocations against counts of all phrases; all texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from freightbook.llm.collocations import collocations

_SMALL = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def expected(rows, least: int, longest: int = 5, best: int = 2000) -> list[tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    for lang, text in (("und" if lang is None else lang, text) for lang, text in rows):
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(_SMALL)):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang][()] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for i in range(len(words)) for k in range(1, min(longest, len(words) - i) + 1))
    out = []
    for lang, f in counts.items():
        found = {p for p in f if len(p) > 1 and f[p] >= least}
        inside = {p[i : i + k] for p in found for k in range(2, len(p)) for i in range(len(p) - k + 1) if f[p] >= f[p[i : i + k]]}
        scored = []
        for p in found - inside:
            cut = min((1000 * f[p] * f[()] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-cut[0], -f[p], " ".join(p).encode(), f[p[: cut[1]]], f[p[cut[1] :]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, f[()], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:best])]
    return sorted(out)


@pytest.mark.parametrize(("least", "best"), [(1, 2000), (4, 2000), (4, 7)])
def test_phrases_are_those_of_a_plain_count(spark, least, best):
    source = random.Random(least)
    words = ["The", "of", "é", "É", "你好", "a", "a", "new", "york", "new york city hall", "(x)", "\x00", "x" * 3000]
    signs = [" ", " ", " ", " ", "\t ", ", ", ".", "\n", " - "]
    rows = [(source.choice(["en", "en", "en", None, "und", ""]), "".join(source.choice(words) + source.choice(signs) for _ in range(source.randrange(60)))) for _ in range(120)]
    rows += [("en", None), ("en", ""), (None, " \n ,"), ("fr", "a a a a a a a a a"), ("fr", "one")] + [("en", "over and over again")] * 5
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n int, w1 string")
    got = collocations(df.repartition(5), least=least, best=best).collect()
    assert sorted(map(tuple, got)) == expected(rows, least, best=best)


def test_without_rows(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
    assert collocations(spark.createDataFrame([(None, None)], "lang string, text string")).count() == 0
