"""Slow, plain versions of the text operators to compare with."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def similar(docs: dict[int, str | None], size: int, percent: int) -> dict[int, tuple[int, int]]:
    """Number of shingles and smallest linked id of each document, comparing every pair."""
    sets = {}
    for d, text in docs.items():
        w = WORD.findall(lower(text))
        sets[d] = {tuple(w[i:i + size]) for i in range(max(len(w) - size + 1, 1))} if w else set()
    group = {d: d for d in docs}
    for a in sorted(docs):
        for b in sorted(docs):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    return {d: (len(sets[d]), group[d]) for d in docs}


def without_repeats(docs: dict[int, str | None], window: int = 20) -> dict[int, tuple[int, int, str]]:
    """Words, removed words and what is left, remembering every window seen."""
    seen, out = set(), {}
    for d in sorted(docs):
        w = WORD.findall(docs[d] or "")
        gone = [False] * len(w)
        for i in range(len(w) - window + 1):
            run = tuple(w[i:i + window])
            if run in seen:
                gone[i:i + window] = [True] * window
            seen.add(run)
        out[d] = (len(w), sum(gone), " ".join(x for x, g in zip(w, gone) if not g))
    return out


def leaks(docs: dict[int, str | None], items: list[tuple[int, str | None]]) -> dict[int, tuple[int, int, set[int]]]:
    """Words, words in shared windows and the items found in each document."""
    known = defaultdict(set)
    for item, text in items:
        w = ALPHANUMERIC.findall(lower(text))
        size = min(10, len(w))
        for i in range(len(w) - size + 1 if w else 0):
            known[tuple(w[i:i + size])].add(item)
    out = {}
    for d, text in docs.items():
        w, hit, found = ALPHANUMERIC.findall(lower(text)), set(), set()
        for size in {len(k) for k in known}:
            for i in range(len(w) - size + 1):
                if ids := known.get(tuple(w[i:i + size])):
                    found |= ids
                    hit |= set(range(i, i + size))
        out[d] = (len(w), len(hit), found)
    return out


def statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and words in repeated windows."""
    text = text or ""
    w = WORD.findall(text)
    windows = [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
    twice = {k for k, n in Counter(windows).items() if n > 1}
    repeated = {j for i, k in enumerate(windows) if k in twice for j in range(i, i + 5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)
