"""Plain-Python versions of the corpus operators, for small inputs."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations

_SMALL = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def shingle_set(text: str | None, words: int) -> frozenset:
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_SMALL))
    return frozenset(tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))) if found else frozenset()


def groups(texts: list[str | None], words: int, percent: int) -> list[int]:
    """For each text the first one that links lead to."""
    sets = [shingle_set(t, words) for t in texts]
    root = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            a, b = sorted((root[i], root[j]))
            root = [a if r == b else r for r in root]
    return root


def benchmark_words(text: str | None, items: dict[str, str | None], window: int = 13) -> tuple[int, int, list[str]]:
    """Words, words hit, and the items whose windows occur."""

    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(_SMALL))

    own, hit, found = words(text), set(), []
    places: dict[int, dict[tuple, list[int]]] = {}
    for item, item_text in items.items():
        of = words(item_text)
        n = min(window, len(of))
        if n and n not in places:
            places[n] = {}
            for i in range(len(own) - n + 1):
                places[n].setdefault(tuple(own[i : i + n]), []).append(i)
        starts = [s for i in range(len(of) - n + 1 if n else 0) for s in places[n].get(tuple(of[i : i + n]), [])]
        hit.update(s + k for s in starts for k in range(n))
        if starts:
            found.append(item)
    return len(own), len(hit), sorted(found)


def base_secrets(text: str | None) -> list[tuple[int, int, str]]:
    """Known forms, with ASCII letters in either case spelled out for the keywords."""
    text = text or ""
    either = "".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in "(password|passwd|secret|token|api_?key)")
    rules = {
        "assign": (either + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        "access": (r"AKIA[A-Z0-9]+", 0, 20),
        "hex": (r"[0-9a-f]+", 0, 24),
    }
    found = [
        (m.start(), m.end(), kind)
        for kind, (pattern, group, least) in rules.items()
        for m in re.finditer(pattern, text)
        if len(m[group]) >= least
    ]
    return sorted(found, key=lambda s: (s[0], list(rules).index(s[2])))


def counts_by(rows, column: str) -> Counter:
    return Counter(r[column] for r in rows)
