"""Monotone bins against the minimax formula of monotone regression."""

from __future__ import annotations

import math
import random
from fractions import Fraction
from itertools import groupby

import pytest

from riskforge.operators.monotone import ONE_CLASS_WOE, monotone_woe_table
from riskforge.plans import runs


def fitted(counts: list[tuple[float, int, int]], rising: bool) -> list[Fraction]:
    """The fitted share at each value: the greatest, over starts, of the least mean up to any end."""
    if not rising:
        return fitted(counts[::-1], True)[::-1]
    mean = lambda i, j: Fraction(sum(b for _, _, b in counts[i:j]), sum(g + b for _, g, b in counts[i:j]))
    n = len(counts)
    return [max(min(mean(i, j) for j in range(k + 1, n + 1)) for i in range(k + 1)) for k in range(n)]


def plain_bins(counts: list[tuple[float, int, int]]) -> list[tuple]:
    fits = [fitted(counts, way) for way in (True, False)]
    errors = [sum(g * p ** 2 + b * (1 - p) ** 2 for p, (_, g, b) in zip(fit, counts)) for fit in fits]
    best = fits[errors[1] < errors[0]]
    runs = [[c for _, c in run] for _, run in groupby(zip(best, counts), key=lambda x: x[0])]
    return [(run[0][0], run[-1][0], sum(g for _, g, _ in run), sum(b for _, _, b in run)) for run in runs]


def test_bins_equal_the_minimax_formula(spark):
    rng = random.Random(3)
    counts = {"constant": {0.0: (5, 3)}, "tie": {1.0: (0, 1), 2.0: (1, 0), 3.0: (0, 1)}, "pure": {1.0: (4, 0), 2.0: (0, 2)}}
    for name, slope in (("up", 0.02), ("down", -0.02), ("flat", 0.0)):
        bad = lambda v: rng.random() < 0.5 + slope * (v - 20)
        counts[name] = {float(v): (g, 4 - g) for v in range(40) for g in [sum(not bad(v) for _ in range(4))]}
    rows = [(f, v, g, b) for f, values in counts.items() for v, (g, b) in values.items()]
    rows += [("tie", 1.0 + 1e-12, 0, 0), ("up", None, 3, 3)]  # equal after rounding; no value
    got = {}
    for r in monotone_woe_table(spark.createDataFrame(rows, "feature string, value double, good long, bad long").repartition(3)).collect():
        got.setdefault(r.feature, []).append(r)
    for name, values in counts.items():
        bins = sorted(got.pop(name), key=lambda r: r.bin)
        assert [r.bin for r in bins] == list(range(len(bins)))
        assert [(r.lo, r.hi, r.good, r.bad) for r in bins] == plain_bins([(v, *c) for v, c in sorted(values.items())])
    assert not got


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_woe_of_real_features_is_monotone(spark, scale, request):
    folder = request.getfixturevalue(scale)
    features = {}
    for r in runs.monotone_woe_table(spark, folder).collect():
        features.setdefault(r.feature, []).append(r)
    assert set(features) == {r.Variable_Name for r in runs.information_value(spark, folder).collect()}
    totals = {(sum(r.good for r in rows), sum(r.bad for r in rows)) for rows in features.values()}
    assert len(totals) == 1
    (good, bad), = totals
    for rows in features.values():
        rows.sort(key=lambda r: r.bin)
        steps = {math.copysign(1, b.woe - a.woe) for a, b in zip(rows, rows[1:]) if a.woe != b.woe or pytest.fail("equal neighbours")}
        assert len(steps) <= 1 and all(a.hi < b.lo for a, b in zip(rows, rows[1:]))
        for r in rows:
            plain = ONE_CLASS_WOE if not r.bad else -ONE_CLASS_WOE if not r.good else math.log(r.good / good / (r.bad / bad))
            assert r.woe == pytest.approx(plain, abs=1e-9)
