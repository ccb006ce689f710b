"""Cross-validated means, ties and the choice between models, recomputed in plain Python on made-up customers."""

from __future__ import annotations

import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskforge.operators.behaviour import STAT_NAMES
from riskforge.operators.models import PenalisedLogisticRegression, random_forest, with_risk
from riskforge.operators.woe import WoeFit
from riskforge.plans import runs, train as training, training_table as tt
from riskforge.plans.features import FeatureStage, features_for, scale
from riskforge.session import cache_scope, right_size

NAMES = STAT_NAMES[:2]
SMALL_LR, SMALL_RF = {"c_values": [0.01, 1.0], "max_iters": [100, 200]}, {"trees": [5], "depths": [3], "min_splits": [5]}


def auc(rows) -> float:
    """Share of pairs of one bad and one good customer that the probabilities rank correctly, ties half."""
    good, bad = ([r.risk_probability for r in rows if r.label == y] for y in (0, 1))
    return statistics.mean((b > g) + (b == g) / 2 for b in bad for g in good)


def customers(spark, rule, n: int = 400):
    """A training table with two features, labelled by ``rule``."""
    rng = random.Random(17)
    rows = [(f"c{i}", {name: rng.gauss(0, 1) for name in NAMES}) for i in range(n)]
    return spark.createDataFrame([(c, x, int(rule(*x.values(), rng))) for c, x in rows],
                                 "CustomerId string, features map<string,double>, is_high_risk int")


def artifacts() -> tt.WoeArtifacts:
    """A fitted state that leaves values as they are; only saving a model needs it."""
    stage = FeatureStage([], {c: (0.0, 1.0) for c in FeatureStage([], {}).columns})
    return tt.WoeArtifacts(stage, None, None, None, None, None, WoeFit(NAMES), NAMES)


def test_grid_means_are_those_of_the_folds_and_the_first_best_wins(spark):
    table = customers(spark, lambda a, b, rng: a + b + rng.gauss(0, 1) > 0.5)
    with cache_scope():
        frame = right_size(training.model_frame(table, NAMES).where("split = 'train'"))[0].cache()  # forests draw rows by partition
        grid = training.grid_search_lr(frame, **SMALL_LR)
        forests = training.grid_search_rf(frame, trees=[5], depths=[2, 2], min_splits=[5])

        def mean(estimator) -> float:
            scored = [with_risk(estimator.fit(frame.where(f"fold <> {k}")).transform(frame.where(f"fold = {k}"))).collect() for k in range(5)]
            assert sum(map(len, scored)) == frame.count()
            return statistics.mean(map(auc, scored))

        means = [mean(PenalisedLogisticRegression(C=c)) for c in (0.01, 1.0)]
        assert [r[:2] for r in grid.rows] == [(0.01, 100), (0.01, 200), (1.0, 100), (1.0, 200)]
        assert [r[2] for r in grid.rows] == pytest.approx([means[0]] * 2 + [means[1]] * 2, abs=1e-9)
        assert grid.best_index == (0 if grid.rows[0][2] >= grid.rows[2][2] else 2)
        assert forests.rows[0] == forests.rows[1] and forests.best_index == 0
        assert forests.best_auc == pytest.approx(mean(random_forest(5, 2, 5)), abs=1e-9)


@pytest.mark.parametrize(("rule", "winner"), [
    (lambda a, b, rng: a + b + rng.gauss(0, 0.3) > 0, "logistic_regression"),
    (lambda a, b, rng: (a > 0) != (b > 0), "random_forest"),
    (lambda a, b, rng: a > 0, "random_forest"),  # both rank without a fault: a tie
])
def test_the_better_model_on_test_customers_is_kept(spark, rule, winner):
    table = customers(spark, rule)
    if winner == "random_forest":  # whole steps, so that the tie is exact
        table = table.withColumn("features", F.transform_values("features", lambda _, v: F.signum(v)))
    with cache_scope():
        result = training.train_and_evaluate(table, artifacts(), NAMES, lr_grid={"c_values": [1.0], "max_iters": [100]},
                                             rf_grid={"trees": [20], "depths": [5], "min_splits": [5]})
        test = training.model_frame(table, NAMES).where("split = 'test'")
        rows = {r.model: r for r in result.metrics.collect()}
        for family, model in (("logistic_regression", result.lr.model), ("random_forest", result.rf.model)):
            scored = with_risk(model.transform(test)).collect()
            hits = [(r.risk_probability > 0.5, r.label == 1) for r in scored]
            both, said, true = hits.count((True, True)), sum(p for p, _ in hits), sum(y for _, y in hits)
            got = rows[family]
            assert got.roc_auc == pytest.approx(auc(scored), abs=1e-9)
            assert (got.accuracy, got.precision, got.recall) == pytest.approx(
                (sum(p == y for p, y in hits) / len(hits), both / max(said, 1), both / true))
            assert got.selected == (family == winner)
        assert result.selected == winner and result.pipeline.stages[-1].uid == (
            result.lr if winner == "logistic_regression" else result.rf).model.uid


def test_a_grid_grows_one_forest_for_each_fold_and_split_size(spark, monkeypatch):
    grown, make = [], training.random_forest
    monkeypatch.setattr(training, "random_forest", lambda *a, **kw: grown.append(a) or make(*a, **kw))
    table = customers(spark, lambda a, b, rng: a > 0, n=150)
    with cache_scope():
        frame = training.model_frame(table, NAMES).where("split = 'train'")
        grid = training.grid_search_rf(frame, trees=[2, 4], depths=[2, 3], min_splits=[2, 5], refit=False)
    assert [r[:3] for r in grid.rows] == [(n, d, s) for n in (2, 4) for d in (2, 3) for s in (2, 5)]
    assert sorted(grown) == [(4, 3, 2)] * 5 + [(4, 3, 5)] * 5
