"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  The vector of a letter trigram binds
the vectors of its letters, each shifted by its place.  The sum over all trigrams of a
text is the text's profile, and the sum over a language's texts is its prototype.  A
text gets the language whose prototype has the highest cosine with its profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightbook.llm.tasks import releasing
from freightbook.llm.words import text_chunks

DIMENSIONS = 1024
UNKNOWN = "und"

#: 0 is any gap between words, 1 to 26 are a to z, further letters share the rest.
SYMBOLS = 64
CODES = SYMBOLS**3

#: Texts that are turned into profiles at a time, by their bytes.
_CHUNK_BYTES = 1 << 18

#: Texts and trigram vectors that are multiplied at a time; they bound the memory of a task.
_TEXTS, _VECTORS = 128, 2048


@cache
def _symbols() -> np.ndarray:
    """The symbol of every code point."""
    points = np.arange(0x110000)
    letters = np.fromiter((chr(p).isalpha() for p in range(0x110000)), bool, 0x110000)
    out = np.where(letters, 27 + points % (SYMBOLS - 27), 0).astype(np.uint8)
    out[ord("a") : ord("z") + 1] = np.arange(1, 27)
    return out


@cache
def _letter_vectors() -> np.ndarray:
    return np.random.default_rng(20).choice(np.array([-1, 1], np.int8), (SYMBOLS, DIMENSIONS))


def _trigram_vectors(codes: np.ndarray) -> np.ndarray:
    letters = _letter_vectors()
    first, second, third = codes // SYMBOLS**2, codes // SYMBOLS % SYMBOLS, codes % SYMBOLS
    bound = np.roll(letters, 2, axis=1)[first] * np.roll(letters, 1, axis=1)[second] * letters[third]
    return bound.astype(np.float32)


def _trigrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The text number and the code of every trigram.  A text with letters has at least one."""
    joined = [f" {(t or '').lower()} " for t in texts]
    points = np.frombuffer("".join(joined).encode("utf-32-le", "surrogatepass"), np.uint32)
    symbols = _symbols()[points]
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in joined])
    kept = np.ones(len(symbols), bool)
    kept[1:] = (symbols[1:] != 0) | (symbols[:-1] != 0) | (owner[1:] != owner[:-1])
    symbols, owner = symbols[kept].astype(np.int64), owner[kept]
    codes = symbols[:-2] * SYMBOLS**2 + symbols[1:-1] * SYMBOLS + symbols[2:]
    inside = (owner[:-2] == owner[2:]) & (codes != 0)
    return owner[:-2][inside], codes[inside]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram counts of (language, text) rows, by language."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = batch.column(0).to_pylist()
        for first, chunk in text_chunks(batch.column(1), _CHUNK_BYTES):
            owner, codes = _trigrams(chunk.to_pylist())
            of = np.array(languages[first : first + len(chunk)])[owner]
            for language in np.unique(of).tolist():
                totals.setdefault(language, np.zeros(CODES, np.int64))
                totals[language] += np.bincount(codes[of == language], minlength=CODES)
    for language, counts in totals.items():
        codes = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([language] * len(codes)), pa.array(codes, pa.int64()), pa.array(counts[codes], pa.int64())],
            names=["language", "code", "n"],
        )


def learn_profiles(labelled: DataFrame, text_col: str = "text", language_col: str = "lang") -> dict[str, np.ndarray]:
    """One prototype of unit length for each language, from all labelled texts.

    Tasks count trigrams; of each language at most ``CODES`` counts reach the driver.  Rows without a
    language or a text are ignored.
    """
    rows = labelled.select(F.col(language_col).cast("string"), F.col(text_col).cast("string")).dropna()
    counts = rows.mapInArrow(releasing(_count), "language string, code long, n long").groupBy("language", "code").agg(F.sum("n").alias("n"))
    table = counts.toPandas()
    profiles = {}
    for language, part in sorted(table.groupby("language")):
        total = np.zeros(DIMENSIONS)
        for at in range(0, len(part), 4096):
            total += part["n"].to_numpy(float)[at : at + 4096] @ _trigram_vectors(part["code"].to_numpy()[at : at + 4096])
        profiles[language] = total / max(float(np.linalg.norm(total)), 1e-12)
    return profiles


def text_profiles(texts: list[str | None]) -> np.ndarray:
    """The profile of each text; zeros without letters."""
    owner, codes = _trigrams(texts)
    seen = np.zeros(CODES, bool)
    seen[codes] = True
    distinct = np.flatnonzero(seen)
    place = np.cumsum(seen) - 1
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    for at in range(0, len(texts), _TEXTS if len(distinct) else len(texts)):
        mine = (owner >= at) & (owner < at + _TEXTS)
        n = min(_TEXTS, len(texts) - at)
        counts = np.bincount((owner[mine] - at) * len(distinct) + place[codes[mine]], minlength=n * len(distinct))
        counts = counts.reshape(n, -1).astype(np.float32)
        for code in range(0, len(distinct), _VECTORS):
            vectors = _trigram_vectors(distinct[code : code + _VECTORS])
            out[at : at + n] += counts[:, code : code + _VECTORS] @ vectors
    return out


def identify_language(df: DataFrame, profiles: dict[str, np.ndarray], text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the cosine with that language's prototype (0 at least).

    Null texts, texts without a letter, and all texts if no language was learned get ``und`` and 0.
    Columns of these names are replaced.
    """
    new = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    df = df.drop(*(f.name for f in new))
    at, names = df.columns.index(text_col), np.array([*profiles, UNKNOWN])
    prototypes = np.array(list(profiles.values()), np.float32).reshape(-1, DIMENSIONS)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, chunk in text_chunks(batch.column(at), _CHUNK_BYTES):
                found = text_profiles(chunk.to_pylist())
                length = np.linalg.norm(found, axis=1)
                likeness = found @ prototypes.T / np.maximum(length, 1e-12)[:, None]
                best = likeness.argmax(axis=1) if len(prototypes) else np.zeros(len(chunk), int)
                best[length == 0] = len(prototypes)
                score = np.clip(np.max(likeness, axis=1, initial=0), 0, 1).astype(float)
                rows = batch.slice(first, len(chunk))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(names[best].tolist(), pa.string()), pa.array(score)],
                    names=[*batch.schema.names, *(f.name for f in new)],
                )

    return df.mapInArrow(releasing(identify), T.StructType([*df.schema.fields, *new]))
