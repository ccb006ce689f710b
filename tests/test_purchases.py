"""The purchase model against a plain likelihood, numerical integrals and simulated customers."""

from __future__ import annotations

import math
import random
from dataclasses import astuple

import numpy as np
import pytest

from riskforge.operators import purchases
from riskforge.operators.purchases import PurchaseModel
from riskforge.plans import runs


def plain_likelihood(m: PurchaseModel, rows) -> float:
    r, alpha, a, b = astuple(m)
    beta = lambda p, q: math.lgamma(p) + math.lgamma(q) - math.lgamma(p + q)
    total = 0.0
    for x, seen, observed in rows:
        stayed = beta(a, b + x) - beta(a, b) - (r + x) * math.log(alpha + observed)
        left = beta(a + 1, b + x - 1) - beta(a, b) - (r + x) * math.log(alpha + seen) if x else -math.inf
        top = max(stayed, left)
        total += math.lgamma(r + x) - math.lgamma(r) + r * math.log(alpha) + top + math.log(math.exp(stayed - top) + math.exp(left - top))
    return total


def simulated(m: PurchaseModel, n: int) -> list[tuple[int, float, float]]:
    """Made-up customers who behave as the model says."""
    rng, rows = random.Random(21), []
    for _ in range(n):
        rate, leave, observed = rng.gammavariate(m.shape, 1 / m.rate), rng.betavariate(m.leave, m.stay), rng.uniform(20, 180)
        x, last = 0, 0.0
        while (at := last + rng.expovariate(rate)) < observed:
            x, last = x + 1, at
            if rng.random() < leave:
                break
        rows.append((x, last, observed))
    return rows


def test_fit_reaches_the_most_likely_parameters(spark):
    true = PurchaseModel(0.8, 8.0, 0.9, 3.0)
    rows = simulated(true, 3_000)
    table = spark.createDataFrame(rows, "repeat_purchases long, last_purchase_days double, observed_days double").coalesce(2).cache()
    model = purchases.fit_purchases(table)
    best = plain_likelihood(model, rows)
    assert best >= plain_likelihood(true, rows)
    for i in range(4):
        for factor in (0.99, 1.01):
            moved = list(astuple(model))
            moved[i] *= factor
            assert plain_likelihood(PurchaseModel(*moved), rows) < best
    assert model.shape == pytest.approx(true.shape, rel=0.25)


@pytest.mark.parametrize("model", [PurchaseModel(0.8, 8.0, 0.9, 3.0), PurchaseModel(2.5, 1.0, 1.0, 0.4), PurchaseModel(0.3, 0.5, 3.0, 9.0)])
def test_expected_purchases_equal_the_integral(model):
    x, observed = np.array([0.0, 1.0, 7.0, 400.0]), np.array([5.0, 60.0, 180.0, 180.0])
    got = purchases.expected_while_active(x, observed, 30, model)
    log_odds = np.linspace(-80, 80, 400_001)  # of leaving; the beta density is smooth over them
    leave, stay = 1 / (1 + np.exp(-log_odds)), 1 / (1 + np.exp(log_odds))
    for count, until, value in zip(x, observed, got):
        density = leave ** model.leave * stay ** (model.stay + count)
        bought = -np.expm1(-(model.shape + count) * np.log1p(leave * 30 / (model.rate + until))) / leave
        assert value == pytest.approx((bought * density).sum() / density.sum(), rel=1e-5)


def test_forecasts_of_customers(spark, sf001):
    rows = runs.purchase_forecast(spark, sf001).collect()
    assert len(rows) == len({r.CustomerId for r in rows}) > 100
    assert all(r.probability_active == 1 for r in rows if not r.repeat_purchases)
    assert all(0 <= r.probability_active <= 1 and r.expected_purchases >= 0 for r in rows)
    usual = [r for r in rows if r.observed_days > 0]
    error = lambda guess: sum(abs(guess(r) - r.actual_purchases) for r in usual)
    assert error(lambda r: r.expected_purchases) < error(lambda r: 30 * r.repeat_purchases / r.observed_days)
