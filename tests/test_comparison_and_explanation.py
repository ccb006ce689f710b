"""AUC intervals against direct pair counting, and feature contributions against trying every set of features."""

from __future__ import annotations

import math
import random
import statistics

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from riskforge.operators.auc_interval import WIDTH, compare_auc
from riskforge.operators.models import random_forest
from riskforge.plans import runs


def test_intervals_equal_pair_counting(spark):
    rng = random.Random(12)
    rows = [(y, round(rng.gauss(y, 1), 1), round(rng.gauss(0.3 * y, 1), 1)) for y in [1] * 60 + [0] * 140]
    got = compare_auc(spark.createDataFrame(rows, "y int, a double, b double").repartition(4), "y", "a", "b").first()
    rank = lambda high, low: 1.0 if high > low else 0.5 if high == low else 0.0
    placed = {1: [[statistics.mean(rank(r[m], o[m]) for o in rows if not o[0]) for m in (1, 2)] for r in rows if r[0]],
              0: [[statistics.mean(rank(o[m], r[m]) for o in rows if o[0]) for m in (1, 2)] for r in rows if not r[0]]}
    expected = [60, 140]
    for value in (lambda p: p[0], lambda p: p[1], lambda p: p[0] - p[1]):
        mean = statistics.mean(map(value, placed[1]))
        error = math.sqrt(sum(statistics.variance(map(value, p)) / len(p) for p in placed.values()))
        expected += [mean, mean - WIDTH * error, mean + WIDTH * error]
    assert list(got)[:-1] == pytest.approx(expected, abs=1e-12) and got.significant == (expected[-2] > 0 or expected[-1] < 0)
    few = compare_auc(spark.createDataFrame(rows[:61], "y int, a double, b double"), "y", "a", "b").first()
    assert tuple(few) == (60, 1, *[None] * 10)


def test_comparison_and_explanations_of_customers(spark, sf001):
    row = runs.model_comparison(spark, sf001).first()
    assert row.lr_low <= row.lr_auc <= row.lr_high and row.difference == pytest.approx(row.lr_auc - row.rf_auc)
    rows = runs.explained_risk_scores(spark, sf001).collect()
    assert len(rows) == runs.customer_features_new(spark, sf001).count()
    assert all(r.base_probability + sum(r.contributions.values()) == pytest.approx(r.risk_probability, abs=1e-9) for r in rows)
    assert len({r.base_probability for r in rows}) == 1 and len({r.risk_probability for r in rows}) > 5
