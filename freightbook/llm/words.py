"""Words of whole Arrow text columns as 64-bit hashes, without a Python loop over words.

A word is a run of bytes of one class; ASCII capitals count as small letters.
Every non-ASCII character consists of bytes from 0x80 up in UTF-8, so classes
stated on characters below 0x80 plus "everything else" hold on bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes that are turned into words at a time; bounds the memory of a task.
CHUNK_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

#: Anything but space, tab, line feed, vertical tab, form feed and carriage return.
VISIBLE = np.ones(256, bool)
VISIBLE[[0x20, *range(0x09, 0x0E)]] = False

#: ASCII letters and digits, and all characters beyond ASCII.
LETTERS_DIGITS = np.zeros(256, bool)
LETTERS_DIGITS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_BASE = 0x9E3779B97F4A7C15 | 1


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _BASE, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_words(texts: pa.Array, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each row's words begin (one more entry than rows).

    A null text has no words.
    """
    texts = pc.fill_null(texts.cast(pa.string()), "")
    if not len(texts):
        return np.empty(0, np.uint64), np.zeros(1, np.int64)
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if ends[0] == ends[-1]:
        return np.empty(0, np.uint64), np.zeros(len(ends), np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[ends[0] : ends[-1]]
    ends -= ends[0]
    inside = word_bytes[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = ends[:-1][ends[:-1] < len(data)]
    begins[first] = inside[first]
    begin = np.flatnonzero(begins)
    kept = _LOWER[data[inside]]
    if not len(kept):
        return np.empty(0, np.uint64), np.zeros(len(ends), np.int64)
    starts = np.flatnonzero(begins[inside])
    lengths = np.diff(starts, append=len(kept))
    at = np.arange(len(kept)) - np.repeat(starts, lengths)
    values = (kept.astype(np.uint64) + np.uint64(1)) * _powers(int(lengths.max()))[at]
    return mix(np.add.reduceat(values, starts)), np.searchsorted(begin, ends)


def hash_runs(words: np.ndarray, length: int) -> np.ndarray:
    """One hash for every run of ``length`` consecutive words."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.full(n, length, np.uint64)
    for j in range(length):
        out = out * np.uint64(_BASE) + words[j : j + n]
    return mix(out)


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Slices of a text column of about ``chunk_bytes`` (or one longer text), with their first row."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0), np.int64)
    part = (np.cumsum(sizes) - sizes) // chunk_bytes
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield a, texts.slice(a, b - a)


def documents_words(texts: pa.Array, word_bytes: np.ndarray) -> Iterator[np.ndarray]:
    """The word hashes of each row, row by row."""
    for _, chunk in text_chunks(texts):
        words, ends = hash_words(chunk, word_bytes)
        for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
            yield words[a:b]
