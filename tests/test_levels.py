"""Canonical levels against comparing every pair of spellings, on made-up levels."""

from __future__ import annotations

import random
import re

from riskforge.operators.levels import canonical_levels


def close(a: str, b: str) -> bool:
    """At most one character inserted, deleted or replaced, and the same digits."""
    if re.sub("[^0-9]", "", a) != re.sub("[^0-9]", "", b) or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    long, short = sorted((a, b), key=len, reverse=True)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_groups_equal_pairwise_comparison(spark):
    rng = random.Random(11)
    levels = {("A", "".join(rng.choices("abé1", k=rng.randrange(7)))) for _ in range(150)}
    levels |= {("B", s) for s in ["airtime", " airtime", "AIRTIME ", "airtme", "aritime", "ProductId_1", "ProductId_2", "ProductId_12", "", " ", "x", "ÀB", "àb"]}
    levels |= {("B", "q" * 5 + "z" * n) for n in range(40)}  # a long chain
    levels |= {("PricingStrategy", s) for s in ["a", "b", "ab"]}
    rows = [(c, s, rng.randrange(1, 4)) for c, s in sorted(levels)]
    group = list(range(len(rows)))
    text = [s.strip().lower() for _, s, _ in rows]
    for i, (c, s, _) in enumerate(rows):
        for j in range(i):
            if rows[j][0] == c != "PricingStrategy" and close(text[i], text[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    best = {}
    for g, (_, s, n) in zip(group, rows):
        best[g] = min(best.get(g, (0, "")), (-n, s))
    got = {(r.column, r.level): (r.canonical_level, r.transactions)
           for r in canonical_levels(spark.createDataFrame(rows, "column string, level string, transactions long")).collect()}
    assert got == {(c, s): (best[g][1], n) for g, (c, s, n) in zip(group, rows)}
