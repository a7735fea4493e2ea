"""Count the tokens of texts without forming them all.

Most pieces of a text are vocabulary strings.  Which of these strings encode alone as one
token is settled once, by merging each of them before any text is read.  A piece that is
among them counts as one; only the rest are merged, each distinct one once and many at a time.

Reads tokenizer files (JSON) with a byte-level BPE model that neither changes texts nor
marks the ends of words.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from freightbook.llm.byte_pairs import _SPACE, _byte_characters, _special_tokens
from freightbook.llm.tasks import releasing
from freightbook.llm.words import text_chunks

#: Text bytes that are counted at a time, and counts of distinct pieces that a task remembers; both bound its memory.
CHUNK_BYTES = 8 << 20
REMEMBERED = 1_000_000

#: How the byte-level pre-tokenizer cuts texts: contractions, letters, numbers, other signs, white space.
_PRE_TOKENS = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
_CUT = "\x01"  # put before every space of a text, to cut there
_LONG = 40  # bytes from which a pre-token is merged on its own


class TokenCounter:
    """Counts the tokens that the tokenizer described by ``definition`` makes of texts."""

    def __init__(self, definition: dict):
        model, cut = definition["model"], definition["pre_tokenizer"]
        plain = cut["type"] == "ByteLevel" and cut["use_regex"] and not cut["add_prefix_space"]
        if model["type"] != "BPE" or model["end_of_word_suffix"] or definition["normalizer"] or not plain:
            raise ValueError("not a plain byte-level BPE tokenizer")
        special = "|".join(map(re.escape, sorted(_special_tokens(definition), key=len, reverse=True)))
        self._parts = re.compile(special or r"(?!)").split
        self._odd = "|".join(filter(None, [f"[{_SPACE}] [{_SPACE}]", _CUT, special]))
        self._cut = regex.compile(_PRE_TOKENS).findall

        vocabulary: dict[str, int] = model["vocab"]
        self._byte_tokens = np.array([vocabulary[c] for c in _byte_characters()], np.int64)
        pairs = [(vocabulary[a], vocabulary[b]) for a, b in model["merges"]]
        self._rank = {pair: rank for rank, pair in enumerate(pairs)}
        self._merged = np.array([vocabulary[a + b] for a, b in model["merges"]], np.int64)
        keys = np.array([a << 32 | b for a, b in pairs], np.int64)
        self._rank_order = np.argsort(keys)
        self._keys = keys[self._rank_order]

        texts = list(self._whole_characters(vocabulary))
        self.whole = frozenset(text for text, n in zip(texts, self._merged_lengths(texts)) if n == 1)
        self._known: dict[str, int] = {}

    @staticmethod
    def _whole_characters(vocabulary: dict[str, int]) -> Iterator[str]:
        """The texts of the vocabulary; a token of broken characters is never a piece of a text."""
        byte = {character: b for b, character in enumerate(_byte_characters())}
        for token in vocabulary:
            try:
                yield bytes(map(byte.__getitem__, token)).decode()
            except UnicodeDecodeError:
                continue

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """When each pair of tokens merges; pairs that never do come last."""
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self._keys, wanted), len(self._keys) - 1)
        return np.where(self._keys[at] == wanted, self._rank_order[at], len(self._keys))

    def _merged_lengths(self, pieces: list[str]) -> np.ndarray:
        """Tokens left of each pre-token after all merges, the earliest learned first, from the left."""
        coded = [piece.encode() for piece in pieces]
        sizes = np.fromiter(map(len, coded), np.int64, len(coded))
        left = sizes.copy()
        for i in np.flatnonzero(sizes >= _LONG).tolist():
            left[i] = self._long_merged_length(coded[i])
        for first in range(0, len(coded), 1 << 16):
            rows = first + np.flatnonzero(sizes[first : first + (1 << 16)] < _LONG)
            if not len(rows):
                continue
            width = max(2, int(sizes[rows].max()))
            data = np.frombuffer(b"".join(coded[i].ljust(width, b"\0") for i in rows.tolist()), np.uint8)
            tokens = self._byte_tokens[data].reshape(-1, width)
            tokens[np.arange(width) >= sizes[rows, None]] = -1
            ranks = self._ranks(tokens[:, :-1], tokens[:, 1:])
            while True:
                best = ranks.argmin(1)
                merge = ranks[np.arange(len(rows)), best]
                open_ = merge < len(self._keys)
                if not open_.all():
                    rows, tokens, ranks, best, merge = rows[open_], tokens[open_], ranks[open_], best[open_], merge[open_]
                if not len(rows):
                    break
                left[rows] -= 1
                row, place = np.arange(len(rows)), np.arange(width)
                tokens[row, best] = self._merged[merge]
                # close the gap behind each merged pair
                tokens = np.take_along_axis(tokens, np.minimum(place + (place > best[:, None]), width - 1), 1)
                tokens[:, -1] = -1
                ranks = np.take_along_axis(ranks, np.minimum(place[:-1] + (place[:-1] > best[:, None]), width - 2), 1)
                ranks[:, -1] = len(self._keys)
                for i in (np.maximum(best - 1, 0), np.minimum(best, width - 2)):
                    ranks[row, i] = self._ranks(tokens[row, i], tokens[row, i + 1])
        return left

    def _long_merged_length(self, coded: bytes) -> int:
        """The same for one long pre-token, with a heap of possible merges, so that time hardly grows faster than it."""
        tokens = self._byte_tokens[np.frombuffer(coded, np.uint8)].tolist()
        left = end = len(tokens)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        rank = self._rank
        waiting = [(rank[pair], i, *pair) for i, pair in enumerate(zip(tokens, tokens[1:])) if pair in rank]
        heapq.heapify(waiting)
        while waiting:
            merge, i, a, b = heapq.heappop(waiting)
            j = after[i]
            if tokens[i] != a or j == end or tokens[j] != b:
                continue  # one of the two was merged with another since
            tokens[i], tokens[j] = int(self._merged[merge]), -1
            left -= 1
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                if (pair := (tokens[i], tokens[k])) in rank:
                    heapq.heappush(waiting, (rank[pair], i, *pair))
            if (h := before[i]) >= 0 and (pair := (tokens[h], tokens[i])) in rank:
                heapq.heappush(waiting, (rank[pair], h, *pair))
        return left

    def _lengths(self, pieces: list[str]) -> list[int]:
        """Tokens of each distinct piece, which is one or more pre-tokens."""
        known = self._known
        new = [piece for piece in pieces if piece not in known]
        cut = [[piece] if piece in self.whole or piece.lstrip(" ").isalpha() else self._cut(piece) for piece in new]
        rest = list({part for parts in cut for part in parts if part not in self.whole})
        merged = dict(zip(rest, self._merged_lengths(rest).tolist()))
        known.update(
            (piece, merged.get(parts[0], 1) if len(parts) == 1 else sum(merged.get(part, 1) for part in parts))
            for piece, parts in zip(new, cut)
        )
        lengths = [known[piece] for piece in pieces]
        if len(known) > REMEMBERED:
            known.clear()
        return lengths

    def _sums(self, pieces: pa.ListArray) -> np.ndarray:
        distinct = pieces.flatten().dictionary_encode()
        lengths = np.array(self._lengths(distinct.dictionary.to_pylist()), np.int64)
        total = np.concatenate([[0], np.cumsum(lengths[distinct.indices.to_numpy()])])
        ends = pieces.offsets.to_numpy() - pieces.offsets[0].as_py()
        return total[ends[1:]] - total[ends[:-1]]

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; a null has none, and a special token's string counts as one.

        A pre-token begins at every space, except at one with white space on both sides, so texts without
        such spaces are cut at all spaces first.
        """
        texts = pc.fill_null(texts.cast(pa.string()), "")
        odd = pc.match_substring_regex(texts, self._odd).to_numpy(zero_copy_only=False)
        counts = np.zeros(len(texts), np.int64)
        plain = texts.filter(pa.array(~odd))
        counts[~odd] = self._sums(pc.split_pattern(pc.replace_substring(plain, " ", _CUT + " "), _CUT))
        if odd.any():
            parts = [self._parts(text) for text in texts.filter(pa.array(odd)).to_pylist()]
            pieces = pa.array([list(chain.from_iterable(map(self._cut, p))) for p in parts], pa.list_(pa.string()))
            counts[odd] = self._sums(pieces) + [len(p) - 1 for p in parts]
        return counts

    def forget(self) -> None:
        """Free the memory of all remembered counts."""
        self._known.clear()


@lru_cache(1)
def _counter(definition: str) -> TokenCounter:
    return TokenCounter(json.loads(definition))


def count_tokens(df: DataFrame, tokenizer_path: str, text_col: str = "text", count_col: str = "n_tokens") -> DataFrame:
    """Add ``count_col``: how many tokens each text has, without any that a tokenizer adds at its ends.

    ``tokenizer_path`` is read on the driver.  Null and empty texts have 0 tokens.  A column
    ``count_col`` is replaced.
    """
    df = df.drop(count_col)
    at = df.columns.index(text_col)
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = df.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(definition.value)
        for batch in batches:
            for first, texts in text_chunks(batch.column(at), CHUNK_BYTES):
                part = batch.slice(first, len(texts))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(counter.count(texts))], names=[*part.schema.names, count_col])
        counter.forget()  # the process lives on and runs tasks of other kinds

    return df.mapInArrow(releasing(run), T.StructType([*df.schema.fields, T.StructField(count_col, T.LongType())]))
