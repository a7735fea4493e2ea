"""Licences named or quoted in texts, by the sentences they are made of.

Sentences are normalised to their words and looked up among known licence sentences.
A licence rule is an ordered list of sentence names.  The longest rule that begins at
a known sentence and goes on in order, with few other sentences between, wins.

Elsewhere, a licence counts where a text says that something is under it, where its name
is a line of its own, and in SPDX lines.  Results are SPDX identifiers; a name without a
version gives the identifier without one.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import islice, takewhile
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from freightbook.llm.tasks import releasing

#: Known sentences by name.  ``*`` stands for any words.
SENTENCES = {
    "apache-notice": "Licensed under the Apache License, Version 2.0",
    "apache-notice-long": "Licensed under the Apache License, Version 2.0 (the \"License\")",
    "apache-use": "you may not use this file except in compliance with the License",
    "apache-copy": "You may obtain a copy of the License at *",
    "apache-warranty": "Unless required by applicable law or agreed to in writing, software distributed under the License "
    "is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied",
    "mit-notice": "Released under the MIT License",
    "mit-notice-long": "This project is licensed under the MIT License",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
    "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
    "persons to whom the Software is furnished to do so, subject to the following conditions",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or substantial "
    "portions of the Software",
    "as-is-software": "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, *",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3",
    "gpl-notice-long": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
    "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
    "option) any later version",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, *",
    "bsd-names": "Neither the name of *",
    "cc-by-nc": "Licensed under CC BY-NC 4.0",
    "cc-by": "Licensed under CC BY 4.0",
    "cc-by-sa": "Licensed under CC BY-SA 4.0",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies",
    "isc-grant-old": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "unlicense": "This is free and unencumbered software released into the public domain",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
    "alter it and redistribute it freely, subject to the following restrictions",
    "boost-grant": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
    "accompanying documentation covered by this license *",
}

#: Licences by the sentences that show them, in order.
RULES = {
    ("apache-notice",): "Apache-2.0",
    ("apache-notice-long",): "Apache-2.0",
    ("apache-notice-long", "apache-use", "apache-copy", "apache-warranty"): "Apache-2.0",
    ("mit-notice",): "MIT",
    ("mit-notice-long",): "MIT",
    ("mit-grant", "mit-condition", "as-is-software"): "MIT",
    ("gpl3-notice",): "GPL-3.0-only",
    ("gpl-notice-long",): "GPL-3.0-or-later",
    ("bsd-grant", "bsd-source", "bsd-binary"): "BSD-2-Clause",
    ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names"): "BSD-3-Clause",
    ("cc-by-nc",): "CC-BY-NC-4.0",
    ("cc-by",): "CC-BY-4.0",
    ("cc-by-sa",): "CC-BY-SA-4.0",
    ("isc-grant",): "ISC",
    ("isc-grant-old",): "ISC",
    ("0bsd-grant",): "0BSD",
    ("unlicense",): "Unlicense",
    ("zlib-grant",): "Zlib",
    ("boost-grant",): "BSL-1.0",
}

_VERSION = r"(?:(?:\W{0,3}\s*(?:licen[sc]e\W{1,3})?(?:version\W{1,3}|v\W{0,2})|[ ,-]{0,2}(?:licen[sc]e,?[ ])?)(?P<version>\d(?:\.\d)?)(?![\w]|\.\d))?"
_LATER = r"(?P<later>\+|(?:\s+of\s+the\s+licen[sc]e)?\W{1,3}or\W{1,3}(?:at\s+your\s+option\W{1,3})?(?:any\s+)?(?:later|newer))?"
_PUBLISHED = r"(?:\W{1,3}as\s+published\s+by\s+the\s+free\s+software\s+foundation\W{1,3}(?:either\s+)?)?"

#: Names of licences by identifier; one without a version of its own takes that of the text.
NAMES = {
    "AGPL": rf"(?:(?:GNU\s+)?Affero\s+General\s+Public\s+Licen[sc]e|(?:GNU\s+)?AGPL){_PUBLISHED}{_VERSION}{_LATER}",
    "LGPL": rf"(?:(?:GNU\s+)?(?:Lesser|Library)\s+General\s+Public\s+Licen[sc]e|(?:GNU\s+)?LGPL){_PUBLISHED}{_VERSION}{_LATER}",
    "GPL": rf"(?:(?:GNU\s+)?General\s+Public\s+Licen[sc]e|(?:GNU\s+)?GPL){_PUBLISHED}{_VERSION}{_LATER}",
    "GFDL": rf"(?:GNU\s+Free\s+Documentation\s+Licen[sc]e|(?:GNU\s+)?GFDL){_VERSION}{_LATER}",
    "Apache": rf"(?:Apache\s+Software\s+Licen[sc]e|Apache(?:\s+Licen[sc]e)?|ASL){_VERSION}",
    "MPL": rf"(?:Mozilla\s+Public\s+Licen[sc]e|MPL){_VERSION}",
    "EPL": rf"(?:Eclipse\s+Public\s+Licen[sc]e|EPL){_VERSION}",
    "CDDL": rf"(?:Common\s+Development\s+and\s+Distribution\s+Licen[sc]e|CDDL){_VERSION}",
    "EUPL": rf"(?:European\s+Union\s+Public\s+Licen[sc]e|EUPL){_VERSION}",
    "Artistic": rf"Artistic\s+Licen[sc]e{_VERSION}",
    "OFL": rf"(?:SIL\s+Open\s+Font\s+Licen[sc]e|(?:SIL\s+)?OFL){_VERSION}",
    "BSL-1.0": r"Boost\s+Software\s+Licen[sc]e(?:\W{1,3}(?:version\s+)?1\.0)?",
    "0BSD": r"(?:0BSD|(?:BSD\s+Zero\W+Clause|Zero\W+Clause\s+BSD))",
    "BSD-2-Clause": r"(?:BSD\W(?:2|two)\W+Clause|(?:2|two)\W+Clause\s+BSD|Simplified\s+BSD|FreeBSD\s+Licen[sc]e)",
    "BSD-3-Clause": r"(?:BSD\W(?:3|three)\W+Clause|(?:3|three)\W+Clause\s+BSD|(?:New|Modified|Revised)\s+BSD)",
    "BSD": r"BSD(?:\W+style)?",
    "MIT": r"(?:MIT|Expat)(?:/X11)?",
    "ISC": r"ISC",
    "Zlib": r"zlib(?:/libpng)?",
    "Unlicense": r"Unlicense",
    "WTFPL": r"(?:WTFPL|Do\s+What\s+The\s+Fuck\s+You\s+Want\s+To\s+Public\s+Licen[sc]e)",
    "CC0-1.0": r"(?:Creative\s+Commons\s+(?:CC0|Zero)|CC0|CC\s+Zero)(?:\W{1,3}(?:v|version\s+)?1\.0)?(?:\s+Universal)?",
    "CC": r"(?:CC|Creative\s+Commons(?:\s+\(?CC\)?)?)\W{1,3}(?P<terms>(?:BY|Attribution)(?:\W{1,3}(?:NC|SA|ND|Non\W?Commercial|Share\W?Alike|No\W?Deriv(?:ative)?s?(?:\s+Works)?)\b)*)"
    + _VERSION,
}

#: Unknown sentences allowed between two sentences of a rule.
GAP = 3

_WORDS = re.compile(r"[^\W_]+")
_ENDS = re.compile(r"[.;:!?]+(?=\s|$)|\n\s*\n")


_NAMES = [(name, re.compile(rf"{pattern}(?!\w)(?:\s+(?:International|Unported|Public))*(?:\s+Licen[sc]e)?(?!\w)", re.IGNORECASE)) for name, pattern in NAMES.items()]
_UNDER = re.compile(
    r"\b(?:(?:licen[sc]ed|released|distributed|available|published|provided|covered|offered|redistribute|modify)\b[^.;:!?]{0,40}?\sunder|subject\s+to)"
    r"\s+(?:(?:either|both|the|an?|terms|and|conditions|of)\s+)*",
    re.IGNORECASE,
)
_LINE = re.compile(r"^[^\w\n]*(?:licen[sc]e:[^\w\n]*)?(?:the\s+)?(?=[A-Z0-9])", re.IGNORECASE | re.MULTILINE)
_LINE_END = re.compile(r"[^\w\n]*(?:\d+ \w+ \d{4}[^\w\n]*)?(?:\n|$)")
_NEXT = re.compile(r"(?:\s*[,/]\s*|\s+)(?:(?:and/or|and|or)\s+)?(?:the\s+)?", re.IGNORECASE)
_SPDX = re.compile(r"SPDX-License-Identifier:[ \t]*([^\n]*)", re.IGNORECASE)
_SPDX_NAME = re.compile(r"(?<!\S)(WITH\s+)?\(*([A-Za-z0-9][A-Za-z0-9.+-]*)")
_LICENCE_INITIALS = frozenset("aAbBcCdDeEfFgGiIlLmMnNoOrRsStTuUwWzZ0123")


def normalise(sentence: str) -> str:
    """A sentence's words in small letters, with single spaces."""
    return " ".join(_WORDS.findall(sentence.lower()))


_EXACT = {normalise(s): name for name, s in SENTENCES.items() if "*" not in s}
_OPEN = {normalise(s.rstrip("*")) + " ": name for name, s in SENTENCES.items() if "*" in s}
_FIRST_WORDS = {s.split()[0] for s in [*_EXACT, *_OPEN]}
_OPENINGS = {tuple(s.split()[:3]) for s in [*_EXACT, *_OPEN]}
_LONGEST = max(len(s.split()) for s in [*_EXACT, *_OPEN])


def known_sentences(text: str) -> list[tuple[int, str, int, int]]:
    """Number, name, start and end of the known sentences of a text.

    A sentence may run over line ends, and a line may be a sentence without a full stop.
    """
    found, start, number = [], 0, 0
    for end in [*(m.start() for m in _ENDS.finditer(text)), len(text)]:
        lines = [start, *(m.end() for m in re.finditer(r"\n", text[start:end]))]
        lines[1:] = [start + a for a in lines[1:]]
        for a, b in zip(lines, [*lines[1:], end]):
            first = _WORDS.search(text, a, b)
            if first is None or first[0].lower() not in _FIRST_WORDS:
                continue
            if tuple(m[0].lower() for m in islice(_WORDS.finditer(text, a, end), 3)) not in _OPENINGS:
                continue
            for stop in dict.fromkeys((end, b)):
                # no more words than the longest known sentence has, and one that would make it another
                words = " ".join(m[0].lower() for m in islice(_WORDS.finditer(text, a, stop), _LONGEST + 1))
                name = _EXACT.get(words) or next((n for s, n in _OPEN.items() if words.startswith(s)), None)
                if name:
                    found.append((number, name, first.start(), stop))
                    break
            else:
                continue
            break
        start, number = end, number + 1
    return found


def _identifier(name: str, found: re.Match) -> str:
    """The identifier of a named licence with its terms and version."""
    parts = found.groupdict()
    if parts.get("terms"):
        terms = re.sub(r"\W", "", parts["terms"].lower())
        kinds = {"NC": r"nc|noncommercial", "SA": r"sa|sharealike", "ND": r"nd|noderiv"}
        rest = terms.removeprefix("attribution").removeprefix("by")
        name = "-".join(["CC", "BY", *(k for k, pattern in kinds.items() if re.search(pattern, rest))])
    if parts.get("version"):
        name += "-" + (parts["version"] if "." in parts["version"] else parts["version"] + ".0")
        if "later" in parts:
            name += "-or-later" if parts["later"] else "-only"
    return name


def _named_at(text: str, at: int) -> tuple[str, int] | None:
    """Identifier and end of the licence whose name begins at a place."""
    if text[at : at + 1] in _LICENCE_INITIALS:
        for name, pattern in _NAMES:
            if found := pattern.match(text, at):
                return _identifier(name, found), found.end()
    return None


def named_licences(text: str) -> list[tuple[str, int, int]]:
    """Licence, start and end where a text says that something is under a licence, and of SPDX lines and titles."""
    out = []
    for line in _SPDX.finditer(text):
        for m in _SPDX_NAME.finditer(line[1]):
            if m[1] or m[2] in ("OR", "AND", "WITH"):
                continue
            name = m[2]
            if re.fullmatch(r"(?:A|L)?GPL-\d\.\d\+?", name):  # identifiers of older lists
                name = name[:-1] + "-or-later" if name.endswith("+") else name + "-only"
            out.append((name, line.start() if not out or out[-1][2] <= line.start() else line.start(1) + m.start(2), line.start(1) + m.end(2)))
    for notice in _UNDER.finditer(text):
        start, at = notice.start(), notice.end()
        while found := _named_at(text, at):
            out.append((found[0], start, found[1]))
            following = _NEXT.match(text, found[1])
            if not following:
                break
            start = at = following.end()
    for line in _LINE.finditer(text):
        found = _named_at(text, line.end())
        named = found and re.search(r"licen[sc]e|\d", text[line.start() : found[1]], re.IGNORECASE)  # not only a word like MIT
        if named and _LINE_END.match(text, found[1]):
            out.append((found[0], line.end(), found[1]))
    return out


def licences_of(text: str) -> list[tuple[str, int, int]]:
    """Licence, start and end of each licence in a text, in order; of places that overlap, those that a rule fits."""
    out = quoted_licences(text)
    place = itemgetter(1, 2)
    for licence, start, end in named_licences(text):
        at = bisect_right(out, (start, end), key=place)
        if (at == 0 or out[at - 1][2] <= start) and (at == len(out) or end <= out[at][1]):
            out.insert(at, (licence, start, end))
    return out


def quoted_licences(text: str) -> list[tuple[str, int, int]]:
    """Licence, start and end of each place in a text that a rule fits."""
    sentences, out, at = known_sentences(text), [], 0
    while at < len(sentences):
        best: tuple[int, str] | None = None
        for rule, licence in RULES.items():
            last = at
            if sentences[at][1] != rule[0]:
                continue
            for name in rule[1:]:
                near = takewhile(lambda i: sentences[i][0] - sentences[last][0] <= GAP + 1, range(last + 1, len(sentences)))
                following = next((i for i in near if sentences[i][1] == name), None)
                if following is None:
                    break
                last = following
            else:
                if best is None or last > best[0]:
                    best = (last, licence)
        if best:
            out.append((best[1], sentences[at][2], sentences[best[0]][3]))
            at = best[0]
        at += 1
    return out


_SPAN = T.ArrayType(
    T.StructType([T.StructField("licence", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
)
_ARROW = pa.list_(pa.struct([("licence", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def find_licences(df: DataFrame, text_col: str = "text", name: str = "licences") -> DataFrame:
    """Add ``name``: licence, start and end (in characters) of each licence in a text, in order.

    Null and empty texts have none.  A column of that name is replaced.
    """
    df = df.drop(name)
    at = df.columns.index(text_col)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[{"licence": x, "start": a, "end": b} for x, a, b in licences_of(t or "")] for t in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows, _ARROW)], names=[*batch.schema.names, name])

    return df.mapInArrow(releasing(scan), T.StructType([*df.schema.fields, T.StructField(name, _SPAN)]))
