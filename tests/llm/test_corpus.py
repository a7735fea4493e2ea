"""Corpus operators on small tables built here, against plain-Python versions; all texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import plain
from freightbook.llm.byte_pairs import decode, encode, encode_and_decode
from freightbook.operators.components import connected_components
from freightbook.llm import near_duplicates as near_duplicates_module
from freightbook.llm import quality as quality_module
from freightbook.llm.decontamination import benchmark_hits
from freightbook.llm.languages import identify_language, learn_profiles
from freightbook.llm.licences import find_licences, licences_of
from freightbook.llm.near_duplicates import further_links, linked_groups, near_duplicates
from freightbook.llm.quality import judge_quality, site_shares
from freightbook.llm.secrets import ALPHABETS, find_secrets, random_strings, secrets_of
from freightbook.llm.shards import assign_shards
from freightbook.llm.spot_signatures import fingerprint, likeness, with_next
from freightbook.llm.url_filter import judge_urls

#: Names that operators use inside, and names of their results.
CLASHING = ["row", "key", "id", "window", "group", "place", "score", "lang_pred", "secrets", "licences", "shard", "slot", "token_ids",
            "decoded", "next", "features", "kept", "n_words"]
SCHEMA = "doc_id long, text string, " + ", ".join(f"{name} string" for name in CLASHING)
WORDS = [a + b + c for a in ("ba", "ko", "ri", "tu") for b in ("na", "lo", "mi", "s") for c in ("", "t", "ren", "da")]


def prose(seed: int, n: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=n)


def table(spark, texts, ids=None):
    """Documents with further columns whose names clash with those the operators use inside."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, None, *CLASHING[1:]) for i, t in zip(ids, texts)], SCHEMA)


def odd_texts() -> list[str | None]:
    base = prose(1, 120)
    near = [" ".join([*base[:k], "changed", *base[k + 1 :]]) for k in (5, 30, 60, 90, 110)]
    chain = [" ".join(base[:n]) for n in (118, 100, 84, 70)]  # each only links with its neighbours
    return [
        None, "", " \t\n", "one", "ONE", "two words", " ".join(base), " ".join(base).upper(), *near, *chain,
        " ".join(prose(2, 20_000)), "é è 你好 — ñ", "é è 你好 — ñ", " ".join(prose(3, 40)), "!!! ???",
    ]


@pytest.mark.parametrize("words", [4, 5])
def test_near_duplicates_are_those_of_all_pairs(spark, words):
    texts = odd_texts()
    rows = {r["doc_id"]: r for r in near_duplicates(table(spark, texts), words=words).collect()}
    assert [rows[i]["component_id"] for i in range(len(texts))] == plain.groups(texts, words, 80)
    assert [rows[i]["n_shingles"] for i in range(len(texts))] == [len(plain.shingle_set(t, words)) for t in texts]
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows.values())


def test_near_copies_among_longer_documents_with_the_same_passage(spark):
    passage, end = prose(60, 100), prose(254, 22)
    texts = [" ".join([*passage, end[0]]), " ".join([*passage, *end])]
    # of the longer documents, one comes first in each bucket that the two near copies share
    texts += [" ".join([*passage, *prose(s, 180)]) for s in (1021, 1115, 1424, 2339, 3442, 4925, 6055)]
    rows = {r["doc_id"]: r["component_id"] for r in near_duplicates(table(spark, texts)).collect()}
    assert [rows[i] for i in range(len(texts))] == plain.groups(texts, 5, 80) == [0, 0, *range(2, 9)]


def test_large_clusters_are_searched_in_blocks(spark, monkeypatch):
    def edited(words, seed, n):
        source = random.Random(seed)
        words = list(words)
        for at in source.sample(range(len(words)), n):
            words[at] = f"new{source.random()}"
        return words

    base = prose(7, 200)
    chain = [base[k : k + 140] for k in range(0, 60, 6)]  # neighbours are alike, the ends are not
    apart = [edited(base, s, 12) for s in range(100, 106)]  # in one cluster with the base, yet not alike
    texts = [edited(base, s, 3) for s in range(40)] + chain + apart + [edited(apart[s % 6], s, 2) for s in range(30)]
    texts = [" ".join(x) for x in texts]
    expected = plain.groups(texts, 5, 80)
    assert 5 < len(set(expected)) < len(texts) / 2
    for first, most in [(400, 900), (1_000, 100_000), (1 << 16, 2_000_000)]:
        monkeypatch.setattr(near_duplicates_module, "FIRST_BLOCK_SHINGLES", first)
        monkeypatch.setattr(near_duplicates_module, "BLOCK_SHINGLES", most)
        rows = {r["doc_id"]: r["component_id"] for r in near_duplicates(table(spark, texts)).collect()}
        assert [rows[i] for i in range(len(texts))] == expected


def test_further_hubs_join_all_that_are_nearly_equal():
    source = np.random.default_rng(1)
    far = source.integers(0, 256, (50, 160), np.uint8)
    near = far.copy()
    near[:, :30] = source.integers(0, 256, (50, 30), np.uint8)
    links = further_links(np.concatenate([far, near]), np.zeros(100, bool), 0.4, 0.8)
    assert sorted(tuple(sorted(x)) for x in links) == [(i, i + 50) for i in range(50)]
    assert further_links(np.concatenate([far, near]), np.ones(100, bool), 0.4, 0.8) == []
    between = far[0].copy()
    between[:90] = far[1, :90]  # less than close to its hub, so it still meets its own near copy
    copy = between.copy()
    copy[90:130] = far[2, 90:130]
    assert len(further_links(np.stack([far[0], between, copy]), np.array([False] * 3), 0.4, 0.8)) == 2


def test_near_duplicates_with_null_and_repeated_ids_and_without_rows(spark):
    same = " ".join(prose(4, 30))
    rows = near_duplicates(table(spark, [same, same, same, "other words here"], [None, 5, 5, 5])).collect()
    assert sorted((r["doc_id"] is None, r["component_id"], r["kept"]) for r in rows) == [
        (False, 5, True), (False, 5, True), (False, 5, True), (True, 5, False),
    ]
    assert near_duplicates(table(spark, [])).count() == 0


def test_linked_groups_finds_links_through_others():
    sets = [np.arange(a, a + 100, dtype=np.uint64) for a in (0, 30, 10, 20, 500)]
    from fractions import Fraction

    assert linked_groups(sets, Fraction(4, 5)).tolist() == [0, 0, 0, 0, 4]
    assert linked_groups(sets, Fraction(9, 10)).tolist() == [0, 1, 2, 3, 4]


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (None, 3)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 150), 100)}


def test_benchmark_words_are_those_of_a_plain_search(spark):
    shared = prose(5, 13)
    items = {"1": " ".join(prose(6, 5) + shared), "2": " ".join(shared).upper() + "!", "3": "tiny item", "4": None, "5": "...", "30": "tiny item"}
    texts = [None, "", " ".join(prose(7, 60) + shared + shared + prose(8, 60)), " ".join(shared[:12]), "a Tiny, item b tiny item",
             " ".join(prose(9, 400) + shared), items["1"], "x" * 100_000]
    benchmark = spark.createDataFrame([(int(i), t, 3) for i, t in items.items()], "item_id long, text string, length int")
    rows = {r["doc_id"]: r for r in benchmark_hits(table(spark, texts), benchmark).collect()}
    for i, text in enumerate(texts):
        assert (rows[i]["n_words"], rows[i]["n_hit"], rows[i]["item_ids"]) == plain.benchmark_words(text, items), i
    assert sum(e - s for s, e in rows[2]["passages"]) == rows[2]["n_hit"]
    none = benchmark_hits(table(spark, texts), benchmark.limit(0))
    assert none.agg(F.sum("n_hit")).first()[0] == 0
    assert benchmark_hits(table(spark, []), benchmark).count() == 0


def test_token_ids_are_those_of_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    reference = Tokenizer.from_file(path)
    texts = [None, "", "  ", "Hello, World's 123 <|endoftext|>x", "ΟΔΟΣ Σ İ ½ ² ٣ \x1c\x85​ 你好 😀 \x00 'll", "aaaaaaaaaaaaaaaaaaaaaaa " * 50,
             "éà̖", "z" * 3000, *odd_texts()]
    rows = decode(encode(table(spark, texts), path), path).collect()
    assert len(rows) == len(texts)
    for r in rows:
        if r["text"] is None:
            assert r["token_ids"] is None and r["decoded"] is None
            continue
        ids = reference.encode(r["text"], add_special_tokens=False).ids
        assert np.frombuffer(r["token_ids"], "<u4").tolist() == ids
        assert r["decoded"] == reference.decode(ids, skip_special_tokens=False)


def test_secrets_of_known_forms_and_random_strings(spark):
    # made up for this test, as are all keys below
    hidden = "".join(random.Random(2).choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=40))
    texts = [None, "", 'API-KEY: x password = "abc" Secret:hunter22 TOKEN=token=abcdef', "AKIA" + "Q7" * 8 + " AKIAshort", "0123456789abcdef" * 2,
             f"the value {hidden} is here", "pneumonoultramicroscopicsilicovolcanoconiosis-2024", "paſſword=abcdefg"]
    found = {r["doc_id"]: r for r in find_secrets(table(spark, texts), redacted="clean").collect()}
    for i, text in enumerate(texts):
        known = [(s["start"], s["end"], s["kind"]) for s in found[i]["secrets"] if s["kind"] != "random"]
        assert known == plain.base_secrets(text), i
    assert [(s["kind"], texts[5][s["start"] : s["end"]]) for s in found[5]["secrets"]] == [("random", hidden)]
    assert found[5]["clean"] == "the value [secret] is here" and found[0]["clean"] is None
    assert found[6]["secrets"] == []


def test_few_ordinary_long_strings_count_as_random():
    source = random.Random(3)
    made = ["".join(source.choices(WORDS, k=8)) + str(source.randrange(10)) for _ in range(300)]
    drawn = ["".join(source.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=40)) for _ in range(300)]
    assert sum(bool(random_strings(s)) for s in made) <= 3
    assert sum(bool(random_strings(s)) for s in drawn) >= 270


def test_random_keys_in_paths_and_names():
    # made up for this test
    key = "".join(random.Random(2).choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=40))
    for before, after in [("see example.org/reset-password/", " now"), ("my_app/live-", "/next_page"), ("", "")]:
        text = before + key + after
        found = [text[a:b] for a, b, _ in random_strings(text)]  # may take in a short word joined to the key
        assert len(found) == 1 and key in found[0], text


@pytest.mark.parametrize("name", [name for name in ALPHABETS if name not in ("digits", "hex")])
@pytest.mark.parametrize(("length", "least"), [(32, 210), (40, 264)])
def test_most_random_keys_of_each_encoding_are_found(name, length, least):
    source = random.Random(4)
    assert sum(bool(random_strings("".join(source.choices(ALPHABETS[name], k=length)))) for _ in range(300)) >= least


@pytest.mark.parametrize("rows", [0, 1, 2, 5, 30, 101])
def test_shards_are_even_gapless_and_reproducible(spark, rows):
    df = table(spark, [f"text {i % 7}" for i in range(rows)], [None if i % 5 == 0 else i for i in range(rows)])
    got = [tuple(r) for r in assign_shards(df, ["doc_id", "text"], 4).select("doc_id", "text", "shard", "slot").collect()]
    again = assign_shards(df.repartition(5), ["doc_id", "text"], 4).select("doc_id", "text", "shard", "slot").collect()
    assert sorted(got, key=str) == sorted(map(tuple, again), key=str)
    slots = {s: sorted(x[3] for x in got if x[2] == s) for s in range(4)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_next_text_goes_round_in_order(spark):
    ids = [5, 3, 9, None, 40, 41, 42, 7]
    rows = with_next(table(spark, [f"t{i}" for i in ids], ids), "doc_id", "text", "next").collect()
    order = ["tNone", "t3", "t5", "t7", "t9", "t40", "t41", "t42"]
    assert {r["text"]: r["next"] for r in rows} == dict(zip(order, order[1:] + order[:1]))
    assert [r["next"] for r in with_next(table(spark, ["only"]), "doc_id", "text", "next").collect()] == ["only"]
    assert with_next(table(spark, []), "doc_id", "text", "next").count() == 0


def test_fingerprints_tell_edits_from_other_texts(spark):
    a = " the ".join(" ".join(prose(s, 3)) for s in range(60))
    b = " the ".join(" ".join(prose(s, 3)) for s in range(10, 70))
    c = " of ".join(" ".join(prose(s, 3)) for s in range(100, 160))
    df = spark.createDataFrame([(a, a), (a, b), (a, c), (None, ""), (a, None), ("x", a)], "l string, r string")
    got = [r[0] for r in df.select(likeness(fingerprint(F.col("l")), fingerprint(F.col("r")))).collect()]
    assert got[0] == 1.0 and 0.6 < got[1] < 0.9 and got[2] < 0.1 and got[3:] == [1.0, 0.0, 0.0]


def test_languages_of_texts_held_out(spark):
    vowels = {"aa": "a e ka te ra ne".split(), "bb": "o u wo mu lo du".split()}
    make = lambda lang, s: " ".join("".join(random.Random(s * 99 + k).choices(vowels[lang], k=3)) for k in range(30))
    labelled = spark.createDataFrame([(lang, make(lang, s)) for lang in vowels for s in range(10)] + [(None, "x"), ("aa", None)], "lang string, text string")
    texts = [make("aa", 50), make("bb", 51), None, "", "12 !?", "ka"]
    profiles = learn_profiles(labelled)
    rows = {r["doc_id"]: r for r in identify_language(table(spark, texts), profiles).collect()}
    assert [rows[i]["lang_pred"] for i in range(6)] == ["aa", "bb", "und", "und", "und", "aa"]
    assert all(0 <= r["score"] <= 1 for r in rows.values())
    unknown = identify_language(table(spark, texts), learn_profiles(labelled.limit(0))).select("lang_pred").distinct().collect()
    assert [r[0] for r in unknown] == ["und"]


def test_rules_come_before_the_learned_verdict(spark):
    rules = {"org/": "allow", "a.org/bad": "block"}
    urls = ["http://A.org/bad/1", "https://x.a.org/good", "ftp://aorg/", None, "no address", "http://casino.net/win?x#y", "http://book.net/read"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labelled = [(f"http://{w}.net/{i}", w == "casino") for i in range(40) for w in ("casino", "book")] + [(None, True), ("x", None)]
    rows = judge_urls(pages, spark.createDataFrame(labelled, "url string, blocked boolean"), rules).orderBy("page_id").collect()
    assert [r["rule"] for r in rows] == ["a.org/bad", "org/", None, None, None, None, None]
    assert [rows[i]["verdict"] for i in (0, 1, 5, 6)] == ["block", "allow", "block", "allow"]
    assert [(r["host"], r["path"]) for r in rows[3:6]] == [("", ""), ("", ""), ("casino.net", "/win")]
    plainly = judge_urls(pages, spark.createDataFrame([], "url string, blocked boolean"), rules)
    assert plainly.where("rule is null and verdict != 'allow'").count() == 0


def test_quality_of_documents_held_out(spark):
    def rows(seeds, label):
        return [(s, " ".join(prose(s, 30) + (["### $$$"] if s % 2 else [])), None if s % 5 == 0 else f"h{s % 3}", "p", s % 2 ^ 1 if label else None) for s in seeds]

    schema = "doc_id long, text string, host string, path string, label int"
    new = spark.createDataFrame(rows(range(1000, 1060), False) + [(1, None, "h0", "p", None), (2, "", "new", None, None)], schema)
    new = new.withColumn("features", F.lit("f"))
    got = judge_quality(new, spark.createDataFrame(rows(range(200), True), schema).withColumn("features", F.lit("f"))).collect()
    assert len(got) == 62
    assert sum(r["keep"] == (r["doc_id"] % 2 == 0) for r in got if r["doc_id"] >= 1000) >= 57
    assert all(r["keep"] for r in judge_quality(new, new).collect())


def test_paths_are_shrunk_towards_their_host(spark):
    # 30 paths of 10 labels on each host, 9 in 10 good on one and 1 in 10 on the other, so paths don't differ within a host
    rows = [(h, f"p{p}", int((i == 0) == (h == "bad"))) for h in ("fine", "bad") for p in range(30) for i in range(10)]
    rows += [("fine", "new", 0), ("fine", "new", 0)]
    overall, hosts, paths = site_shares(spark.createDataFrame(rows, "host string, path string, label int"))
    by_host = {r["known_host"]: r["host_share"] for r in hosts.collect()}
    assert abs(by_host["fine"] - 270 / 302) < 0.01 and abs(by_host["bad"] - 0.1) < 0.01 and abs(overall - 0.5) < 0.01
    new = next(r["path_share"] for r in paths.collect() if r["known_path"] == "new")
    assert abs(new - 1000 * by_host["fine"] / 1002) < 0.001  # the most that a prior may weigh, as nothing tells paths apart
    none = site_shares(spark.createDataFrame([], "host string, path string, label int"))
    assert none[0] == 0.5 and none[1].count() == none[2].count() == 0


def test_licences_by_their_sentences(spark):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files "
           "(the \"Software\"), to deal\nin the Software without restriction, including without limitation the rights\nto use, copy, modify, merge, "
           "publish, distribute, sublicense, and/or sell\ncopies of the Software, and to permit persons to whom the Software is\nfurnished to do so, "
           "subject to the following conditions:\n\nThe above copyright notice and this permission notice shall be included in all\ncopies or "
           "substantial portions of the Software.\n\nTHE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR\nIMPLIED.")  # fmt: skip
    texts = [None, "", "Some words\nLicensed under the Apache License, Version 2.0.\nmore", mit, mit[:300], "Released under the MIT License. Licensed under CC BY-NC 4.0."]
    rows = {r["doc_id"]: [x["licence"] for x in r["licences"]] for r in find_licences(table(spark, texts)).collect()}
    assert rows == {0: [], 1: [], 2: ["Apache-2.0"], 3: ["MIT"], 4: [], 5: ["MIT", "CC-BY-NC-4.0"]}


@pytest.mark.parametrize(
    ("text", "licences"),
    [
        ("Licensed under the MIT License", ["MIT"]),
        ("This project is licensed under the MIT License - see LICENSE for details.", ["MIT"]),
        ("This work is licensed under a Creative Commons Attribution 4.0 International License.", ["CC-BY-4.0"]),
        ("Text is available under the Creative Commons Attribution-ShareAlike 3.0 Unported License", ["CC-BY-SA-3.0"]),
        ("Photos are licensed under CC BY-NC-SA 4.0, maps are released under CC BY-ND 4.0.", ["CC-BY-NC-SA-4.0", "CC-BY-ND-4.0"]),
        ("This program is free software; you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\n"
         "the Free Software Foundation; either version 2 of the License, or\n(at your option) any later version.", ["GPL-2.0-or-later"]),
        ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
         "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.", ["AGPL-3.0-or-later"]),
        ("Distributed under the GNU Lesser General Public License, version 2.1.", ["LGPL-2.1-only"]),
        ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy", ["MPL-2.0"]),
        ("made available under the terms of the Eclipse Public License 2.0 which", ["EPL-2.0"]),
        ("// SPDX-License-Identifier: (GPL-2.0+ WITH Classpath-exception-2.0) OR ISC", ["GPL-2.0-or-later", "ISC"]),
        ("# SPDX-License-Identifier: CC0-1.0\nimport os", ["CC0-1.0"]),
        ("Licensed under either the Apache License, Version 2.0 or the MIT license", ["Apache-2.0", "MIT"]),
        ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
        ("GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n", ["GPL-3.0-only"]),
        ("Released under CC0 1.0", ["CC0-1.0"]),
        ("She studied at MIT under a general. Apache helicopters were provided by MIT.\nMIT\nISCHIA\nBSDs", []),
    ],
)
def test_licences_by_notice_name_and_spdx_line(text, licences):
    assert [x[0] for x in licences_of(text)] == licences


def test_long_texts_take_time_in_proportion():
    import time

    # all made up for this test, keys included
    source = random.Random(5)
    keys = ["".join(source.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=40)) for _ in range(50)]
    cases = [
        (licences_of, "permission is not given by\n", 4000),
        (licences_of, "Released under the MIT License\n", 3000),
        (licences_of, "licensed under\n", 6000),
        (secrets_of, " ".join(f"{k} token={k[:12]}" for k in keys) + "\n", 20),
    ]
    for scan, line, repeats in cases:
        seconds = []
        for n in (repeats, 8 * repeats):
            start = time.perf_counter()
            scan(line * n)
            seconds.append(time.perf_counter() - start)
        assert seconds[1] < 24 * seconds[0] + 0.5, (line[:40], seconds)  # in proportion would be 8, with the square 64


def test_bsd_text_is_no_other_licence():
    text = """Copyright (c) 2020, Someone. All rights reserved.

Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and more.
3. Neither the name of the copyright holder nor others may be used."""
    assert [x[0] for x in licences_of(text)] == ["BSD-3-Clause"]
    assert licences_of("Shop of shoes. All rights reserved.") == []


def test_pipeline_stages_keep_clean_documents(spark, tmp_path):
    import corpus_pipeline

    clean = [" ".join(prose(s, 80)) for s in range(20, 30)]
    item = " ".join(prose(50, 40))
    texts = [*clean, clean[0], clean[1] + " more", None, "1234 !!", item, clean[2][:200] + " password=made4test99"]
    ids = [*range(len(texts) - 1), None]
    schema = "doc_id long, text string, lang string, source string, n_chars long, score int, others string, document_key string, clean string"
    docs = spark.createDataFrame([(i, t, "xx", "s", 0, 1, "o", "d", "c") for i, t in zip(ids, texts)], schema)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r["doc_id"] for r in rows}
    assert len(rows) == 11 and None in kept and set(range(2, 10)) < kept
    assert not {12, 13, 14} & kept
    for _, stage in corpus_pipeline.STAGES[:-1]:
        passed = stage(spark, docs, str(tmp_path))
        assert passed.schema.names == docs.schema.names
        assert {tuple(r) for r in passed.select("score", "others", "document_key", "clean").collect()} == {(1, "o", "d", "c")}
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, str(tmp_path)).count() == 0


def test_pipeline_keeps_documents_with_letters_when_none_is_labelled(spark, tmp_path):
    import corpus_pipeline

    texts = ["some words", "é", "你好", "12 !?", "", None]
    docs = spark.createDataFrame([(i, t, None, "s", 0) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path)).collect()
    assert sorted(r["doc_id"] for r in kept) == [0, 1, 2]


def test_digests_of_the_given_tables(spark, odd_dir):
    from freightbook.llm import queries

    documents = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    rows = queries.document_shards(spark, odd_dir).collect()
    assert sorted(((r["doc_id"], r["text_crc32"]) for r in rows), key=str) == sorted(
        ((r["doc_id"], zlib.crc32((r["text"] or "").encode())) for r in documents), key=str
    )
    texts = {r["doc_id"]: r["text"] for r in documents}
    once = {i for i in texts if i is not None and sum(r["doc_id"] == i for r in documents) == 1}
    for r in queries.document_secrets(spark, odd_dir).collect():
        if r["doc_id"] in once:
            spans = ",".join(f"{k}:{a}:{b}" for a, b, k in plain.base_secrets(texts[r["doc_id"]]))
            assert r["base_sha256"] == hashlib.sha256(spans.encode()).hexdigest()


def test_quality_stores_the_texts_of_its_examples_only(spark, monkeypatch):
    stored = []
    share, checkpoint = quality_module.bounded_share, quality_module.reliable_checkpoint
    monkeypatch.setattr(quality_module, "bounded_share", lambda labelled, key: share(labelled, key, 40))
    monkeypatch.setattr(quality_module, "reliable_checkpoint", lambda df: stored.append(checkpoint(df)) or stored[-1])
    rows = [(i, "fine words" if i % 2 else "BAD words", f"h{i % 3}", "p", i % 2) for i in range(400)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, host string, path string, label int")
    assert judge_quality(labelled.drop("label"), labelled).count() == 400
    assert [df.count() < 100 for df in stored if "text" in df.columns] == [True]


def test_encoding_and_decoding_share_one_python_process(spark):
    texts = table(spark, ["Ba ko  ri!", "", None, "naïve <b> \u4e2d"])
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    both = encode_and_decode(texts, path)
    assert both._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    assert sorted(map(str, both.collect())) == sorted(map(str, decode(encode(texts, path), path).collect()))
