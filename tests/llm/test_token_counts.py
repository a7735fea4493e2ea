"""Token counts against the tokenizers library; all texts are made up."""

from __future__ import annotations

import os
import random

import pytest

from freightbook.llm.token_counts import count_tokens


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_counts_are_those_of_the_tokenizers_library(spark, tokenizer_path):
    from tokenizers import Tokenizer

    source = random.Random(1)
    signs = ["a", " ", "  ", "\n", "'s", "!", "12", "é", "<|endoftext|>", "\x01", "　", "Be", "你", " the", "<|endof", "\x1c", "unusualwordish"]
    texts = ["".join(source.choices(signs, k=source.randrange(14))) for _ in range(3000)]
    texts += ["", "a" * 30_000, "ab-" * 20_000, " " * 9999 + "x", "Hello, World's  end \n", "ß" * 25, "x" * 39, "x" * 41]
    rows = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "id int, text string, n_tokens string")
    got = {r["id"]: r["n_tokens"] for r in count_tokens(rows, tokenizer_path).collect()}
    reference = Tokenizer.from_file(tokenizer_path)
    for i, text in enumerate(texts):
        assert got[i] == len(reference.encode(text, add_special_tokens=False).ids), text[:80]


def test_null_texts_and_empty_tables(spark, tokenizer_path):
    rows = spark.createDataFrame([(1, None), (1, None), (None, "one")], "id int, text string")
    assert sorted(r["n_tokens"] for r in count_tokens(rows, tokenizer_path).collect()) == [0, 0, 1]
    assert count_tokens(rows.limit(0), tokenizer_path).count() == 0


def test_tokenizers_of_other_kinds_are_refused(spark):
    import json

    from freightbook.llm.token_counts import TokenCounter

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        with pytest.raises(ValueError):
            TokenCounter(json.load(file))
