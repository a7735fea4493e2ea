"""Secrets in texts: known forms, and strings that look drawn at random.

Strings without a known form go through a battery of randomness tests over the
alphabet of their encoding (digits, hexadecimal, base 32, letters and digits, base 64):

* chi-squared: are the characters spread evenly?  Ordinary words are not; the p-value is
  the chance that text with the letter frequencies of ordinary writing looks as even at
  that length.
* runs above and below the middle of the alphabet, and correlation of neighbours: both
  must be within what chance allows.

The first p-values of a text are judged together by the Benjamini-Hochberg procedure with
weights by length, so a long text does not collect chance finds and short strings, about
which the tests say little, need stronger evidence.

Separators join keys to paths and names (``reset-password/<key>``), but are also characters
of base 64.  So a run of characters is tested whole and in its parts between separators.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightbook.llm.tasks import releasing

#: Kinds with a known form, in the order in which they are named.
KNOWN = ("assign", "access", "hex")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
#: Parts of a candidate: between slashes (base64url), between - and _ (base 64), between all separators.
_PARTS = [re.compile(rf"[{characters}]{{20,}}={{0,2}}") for characters in ("A-Za-z0-9_-", "A-Za-z0-9+/", "A-Za-z0-9")]

#: Alphabets from narrow to wide, with the name of their encoding.
ALPHABETS = {
    "digits": "0123456789",
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base32 small": "abcdefghijklmnopqrstuvwxyz234567",
    "base36": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "base36 small": "0123456789abcdefghijklmnopqrstuvwxyz",
    "alphanumeric": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "base64url": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
}
FALSE_DISCOVERY_RATE = 0.01
CHANCE = 0.01

#: Sum of squared letter frequencies in ordinary writing of European languages.
LETTER_REPETITION = 0.072

#: In narrow alphabets, how many times more often than by chance characters repeat in ordinary strings, at least.
#: At 2.6, 19 of 20 random hexadecimal keys of 32 characters are found.
LEAST_EXCESS = 2.6

SPAN = T.StructType(
    [T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]
)
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def known_secrets(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of strings in a known form."""
    found = [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text)]
    found += [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]
    return found


def _upper_tail(z: float) -> float:
    return math.erfc(z / math.sqrt(2)) / 2


def randomness(text: str) -> float | None:
    """Chance that ordinary writing looks as random as ``text``; None where it doesn't look random at all."""
    text = text.rstrip("=")
    alphabet = next((a for a in ALPHABETS.values() if set(text) <= set(a)), None)
    if alphabet is None or not re.search("[0-9]", text) or text.isdigit():
        return None  # words have no digits, and numbers are no secrets by themselves
    n, m = len(text), len(alphabet)
    places = np.array([alphabet.index(c) for c in text], float)
    counts = np.bincount(places.astype(int), minlength=m)
    chi = float((counts.astype(float) ** 2).sum() * m / n - n)
    excess = n * (max(LETTER_REPETITION * m, LEAST_EXCESS) - 1)
    mean, spread = m - 1 + excess, math.sqrt(2 * (m - 1 + 2 * excess))
    uneven = _upper_tail((chi - (m - 1)) / math.sqrt(2 * (m - 1)))
    high = places >= m / 2
    ones = int(high.sum())
    if uneven < CHANCE or not 0 < ones < n:
        return None
    expected = 2 * ones * (n - ones) / n + 1
    spread_runs = math.sqrt(max((expected - 1) * (expected - 2) / (n - 1), 1e-9))
    runs = 1 + int((high[1:] != high[:-1]).sum())
    centred = places - places.mean()
    serial = float((centred[1:] * centred[:-1]).sum() / (centred**2).sum()) * math.sqrt(n)
    if min(2 * _upper_tail(abs(runs - expected) / spread_runs), 2 * _upper_tail(abs(serial))) < CHANCE:
        return None
    return _upper_tail((mean - chi) / spread)


def _candidates(text: str) -> list[tuple[int, int]]:
    """Start and end of the runs of a text that may be keys, and of their parts."""
    spans = {}
    for run in _CANDIDATE.finditer(text):
        spans[run.span()] = None
        if not run[0].isalnum():
            spans.update((m.span(), None) for part in _PARTS for m in part.finditer(text, *run.span()))
    return [*spans]


def random_strings(text: str, rate: float = FALSE_DISCOVERY_RATE) -> list[tuple[int, int, str]]:
    """Start, end and kind (``random``) of strings that look drawn at random."""
    spans = _candidates(text)
    chances = [randomness(text[a:b]) for a, b in spans]
    if not any(p is not None for p in chances):
        return []
    weights = np.array([b - a for a, b in spans], float)
    weighted = np.array([1.0 if p is None else p for p in chances]) * weights.mean() / weights
    ranked = np.sort(weighted)
    passed = np.flatnonzero(ranked <= rate * np.arange(1, len(ranked) + 1) / len(ranked))
    limit = ranked[passed[-1]] if len(passed) else -1.0
    found: list[tuple[int, int, str]] = []
    passing = (span for span, p, q in zip(spans, chances, weighted) if p is not None and q <= limit)
    for start, end in sorted(passing, key=lambda s: (s[0], -s[1])):
        if found and start < found[-1][1]:  # parts of one run: the key is all that they cover
            found[-1] = (found[-1][0], max(end, found[-1][1]), "random")
        else:
            found.append((start, end, "random"))
    return found


def secrets_of(text: str) -> list[tuple[int, int, str]]:
    """All secrets of a text by start; random strings only where no known form is."""
    order = [*KNOWN, "random"].index
    known = sorted(known_secrets(text), key=lambda s: (s[0], order(s[2])))
    # both are sorted by start, and random strings don't overlap each other, so one pass finds those that meet a known one
    alone, at, reached = [], 0, 0
    for start, end, kind in random_strings(text):
        while at < len(known) and known[at][0] < end:
            reached = max(reached, known[at][1])
            at += 1
        if reached <= start:
            alone.append((start, end, kind))
    return sorted(known + alone, key=lambda s: (s[0], order(s[2])))


def redact_text(text: str, spans: list[tuple[int, int, str]], mark: str) -> str:
    """``text`` with each secret replaced by ``mark``; secrets that overlap are one."""
    parts, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def find_secrets(df: DataFrame, text_col: str = "text", name: str = "secrets", redacted: str | None = None) -> DataFrame:
    """Add ``name``: kind, start and end (exclusive) of each text's secrets, in characters.

    With ``redacted``, a column of that name gets the text with secrets replaced by ``[secret]``.
    Null and empty texts have none; a null text stays null.  Columns of these names are replaced.
    """
    new = [T.StructField(name, T.ArrayType(SPAN))]
    if redacted:
        new.append(T.StructField(redacted, T.StringType()))
    df = df.drop(*(f.name for f in new))
    at = df.columns.index(text_col)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at).to_pylist()
            found = [secrets_of(text or "") for text in texts]
            rows = [[{"kind": k, "start": a, "end": b} for a, b, k in spans] for spans in found]
            columns = [*batch.columns, pa.array(rows, _ARROW_SPANS)]
            if redacted:
                clean = [t if not s else redact_text(t, s, "[secret]") for t, s in zip(texts, found)]
                columns.append(pa.array(clean, pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, *(f.name for f in new)])

    return df.mapInArrow(releasing(scan), T.StructType([*df.schema.fields, *new]))


def span_text(spans) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
