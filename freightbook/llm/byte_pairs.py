"""Byte-pair encoding by dynamic programming over the prefixes of a word, and decoding.

The encoding of a prefix ends in exactly one token.  An automaton yields the tokens
that are suffixes of each prefix, longest first; the last token of the prefix is the
one that is compatible with the last token of the prefix before it.  Two tokens are
compatible when no merge across their border would come before the merges that
formed them.  Following the last tokens back from the end of a word gives its ids,
the same ones that applying all merges in order would give.

Reads tokenizer files (JSON) with a byte-level BPE model, word ends and lower-casing.
"""

from __future__ import annotations

import json
import re
import struct
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from freightbook.llm.tasks import releasing

#: Ids and comparisons that a task remembers of each kind (up to twice as many); bounds its memory.
REMEMBERED = 200_000

#: Unicode's White_Space characters, for a character class.
_SPACE = r"\t-\r \x85\xa0  -     　"
_MARKS = "\x1c\x1d\x1e\x1f"  # white space for str.split, but not for Unicode
_END = "\n"  # stands for the end of a word in the automaton; byte characters never include it


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself, or the next one from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class _Remembered(dict):
    """Results of ``make`` by key.  Those not used for long are forgotten, and those of long texts at once."""

    def __init__(self, make, size: int = REMEMBERED):
        super().__init__()
        self._make, self._size, self._older = make, size, {}

    def __missing__(self, key):
        value = self._older.pop(key, None)
        if value is None:
            value = self._make(key)
            if isinstance(key, str) and len(key) > 64:
                return value
        if len(self) >= self._size:
            self._older = dict(self)
            self.clear()
        self[key] = value
        return value

    def forget(self) -> None:
        self._older = {}
        self.clear()


def _special_tokens(definition: dict) -> dict[str, int]:
    return {t["content"]: t["id"] for t in definition["added_tokens"]}


class TokenTexts:
    """Turns token ids into text, as the tokenizer described by ``definition`` does."""

    def __init__(self, definition: dict):
        tokens = {**definition["model"]["vocab"], **_special_tokens(definition)}
        self._texts = [""] * (max(tokens.values()) + 1)
        for text, token in tokens.items():
            self._texts[token] = text

    def decode(self, ids: bytes) -> str:
        """The text of packed ids: their token texts with a space between, special tokens included."""
        return " ".join(map(self._texts.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def forget(self) -> None:
        """Nothing is remembered between texts."""


class PrefixEncoder:
    """Encodes texts to token ids, as the tokenizer described by ``definition`` does."""

    def __init__(self, definition: dict):
        model = definition["model"]
        suffix = model["end_of_word_suffix"]
        if model["type"] != "BPE" or not suffix or definition["decoder"] is not None:
            raise ValueError("not a BPE tokenizer with word ends and without a decoder")
        vocabulary: dict[str, int] = model["vocab"]
        self._special = _special_tokens(definition)
        self._split_special = re.compile("(" + "|".join(map(re.escape, sorted(self._special, key=len, reverse=True))) + ")")
        pattern = definition["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._words = regex.compile(pattern.replace(r"\s", _SPACE)).findall
        self._spaces = re.compile(f"[{_SPACE}]")
        self._bytes = _byte_characters()

        self._rank: dict[tuple[int, int], int] = {}
        parts: dict[int, tuple[int, int, int]] = {}
        for rank, (a, b) in enumerate(model["merges"]):
            a, b, whole = vocabulary[a], vocabulary[b], vocabulary[a + b]
            self._rank[a, b] = rank
            parts.setdefault(whole, (a, b, rank))
        self._parts = parts
        self._compatible = _Remembered(self._compatible_pair, REMEMBERED // 3)

        self._suffixes = ahocorasick.Automaton()
        for text, token in vocabulary.items():
            length = len(text)
            if text.endswith(suffix):
                text = text[: -len(suffix)] + _END
                length = len(text) - 1
            self._suffixes.add_word(text, (length, token))
        self._suffixes.make_automaton()
        self._ids = _Remembered(self._encode_piece)

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that stand at one side of ``token`` as it forms, with the rank of the merge that ends each."""
        out, until = [(token, float("inf"))], None
        while token in self._parts:
            a, b, until = self._parts[token]
            token = (a, b)[side]
            out.append((token, until))
        return out

    def _compatible_pair(self, pair: tuple[int, int]) -> bool:
        right = self._edge(pair[1], 0)
        for a, a_until in self._edge(pair[0], 1):
            for b, b_until in right:
                rank = self._rank.get((a, b))
                if rank is not None and rank < a_until and rank <= b_until:
                    return False
        return True

    def _encode_word(self, word: str) -> bytes:
        if not (word.isascii() and word.isprintable()):
            word = "".join(map(self._bytes.__getitem__, word.encode()))
        n = len(word)
        tokens, starts = [-1] * (n + 1), [0] * (n + 1)  # by the end of the prefix; the last is the whole word
        compatible, done = self._compatible, -1
        for end, (length, token) in self._suffixes.iter(word + _END):
            if end == done:
                continue
            start = end - length + (end < n)
            if not start or compatible[tokens[start - 1], token]:
                tokens[end], starts[end], done = token, start, end
        ids, at = [], n
        while at >= 0:
            ids.append(tokens[at])
            at = starts[at] - 1
        return struct.pack(f"<{len(ids)}I", *reversed(ids))

    def _encode_piece(self, piece: str) -> bytes:
        words = [piece] if piece.isalpha() else self._words(piece)
        return self._encode_word(piece) if words == [piece] else b"".join(map(self._ids.__getitem__, words))

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        if "<" not in text:
            return self._encode_plain(text)
        out = []
        for part in self._split_special.split(text):
            special = self._special.get(part)
            out.append(self._encode_plain(part) if special is None else np.array([special], "<u4").tobytes())
        return b"".join(out)

    def _encode_plain(self, text: str) -> bytes:
        if not text.isascii():
            # capital sigma becomes the same small letter everywhere, also at the end of a word
            text = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3")
        if any(mark in text for mark in _MARKS):
            pieces = self._spaces.sub(" ", text).lower().split(" ")
        else:
            pieces = text.lower().split()
        return b"".join(map(self._ids.__getitem__, pieces))

    def forget(self) -> None:
        """Free the memory of all remembered ids and comparisons."""
        self._ids.forget()
        self._compatible.forget()


@lru_cache(2)
def _coder(kind: type, definition: str) -> PrefixEncoder | TokenTexts:
    return kind(json.loads(definition))


def _shared_definition(df: DataFrame, path: str):
    """The tokenizer file's text, sent to every executor once."""
    with open(path, encoding="utf-8") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


#: What a pass over texts or ids can add: the type of the new column, for Spark and for Arrow, and how it is made.
_ENCODE = (T.BinaryType(), pa.binary(), PrefixEncoder, "encode")
_DECODE = (T.StringType(), pa.string(), TokenTexts, "decode")


def _mapped(df: DataFrame, tokenizer_path: str, *steps: tuple[str, str, tuple]) -> DataFrame:
    """``df`` with a column for each step (source column, new column, what to do), all made in one pass.

    Columns that have the name of a new one are replaced.
    """
    df = df.drop(*(name for _, name, _ in steps))
    definition = _shared_definition(df, tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = [_coder(coder, definition.value) for _, _, (_, _, coder, _) in steps]
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                for (source, name, (_, arrow, _, method)), coder in zip(steps, made):
                    call = getattr(coder, method)
                    values = [None if x is None else call(x) for x in part.column(source).to_pylist()]
                    part = pa.RecordBatch.from_arrays([*part.columns, pa.array(values, arrow)], names=[*part.schema.names, name])
                yield part
        for coder in made:
            coder.forget()  # the process lives on and runs tasks of other kinds

    return df.mapInArrow(releasing(run), T.StructType([*df.schema.fields, *(T.StructField(name, kind[0]) for _, name, kind in steps)]))


def encode(df: DataFrame, tokenizer_path: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """Add ``ids_col``: the ids of each text, packed as little-endian unsigned 32-bit integers.

    ``tokenizer_path`` is read on the driver.  A null text gets null, an empty one no bytes.  Special
    tokens are recognised where their text occurs; none are added.  A column ``ids_col`` is replaced.
    """
    return _mapped(df, tokenizer_path, (text_col, ids_col, _ENCODE))


def decode(df: DataFrame, tokenizer_path: str, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """Add ``text_col``: the text of packed ids as ``encode`` makes them.  Null stays null.

    A column ``text_col`` is replaced.
    """
    return _mapped(df, tokenizer_path, (ids_col, text_col, _DECODE))


def encode_and_decode(
    df: DataFrame, tokenizer_path: str, text_col: str = "text", ids_col: str = "token_ids", decoded_col: str = "decoded"
) -> DataFrame:
    """Add what ``encode`` and then ``decode`` add, in one Python process for each task instead of two."""
    return _mapped(df, tokenizer_path, (text_col, ids_col, _ENCODE), (ids_col, decoded_col, _DECODE))
