"""Approximate quantile jobs keep their rank-error promise, and the rest follows exactly."""

from __future__ import annotations

import numpy as np
import pytest
from riskforge.plans import runs


def _rank_ok(sorted_vals: np.ndarray, value: float, q: float, slack: float) -> bool:
    """Some position holding ``value`` lies within ``slack`` ranks of (n - 1) * q."""
    lo = np.searchsorted(sorted_vals, value, side="left")
    hi = np.searchsorted(sorted_vals, value, side="right") - 1
    if lo > hi:
        return False
    target = (len(sorted_vals) - 1) * q
    return lo - slack <= target <= hi + slack


def test_approx_bin_edges(spark, sf001):
    a = runs._artifacts(spark, sf001)
    exact = {r["feature"]: r["edges"] for r in a.edges.collect()}
    approx = {r["feature"]: r for r in runs.approx_quantile_bin_edges(spark, sf001).collect()}
    assert set(approx) == set(exact)
    long = a.long.select("feature", "value").toPandas()
    for feature, row in approx.items():
        vals = np.sort(long.loc[long["feature"] == feature, "value"].to_numpy())
        edges = row["edges"]
        assert edges[0] == vals[0] and edges[-1] == vals[-1] and row["bins"] == len(edges) - 1
        assert all(x < y for x, y in zip(edges, edges[1:]))
        for e in edges[1:-1]:
            assert any(_rank_ok(vals, e, q, 0.01 * len(vals)) for q in (0.2, 0.4, 0.6, 0.8)), feature
