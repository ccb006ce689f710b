"""Encoded tables, fitted models and their scores, against plain computations from the tables they start from."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskforge.operators import behaviour, models, segments
from riskforge.plans import runs

EPS = 1e-10


def wide(rows: pd.DataFrame) -> pd.DataFrame:
    """A customer feature table with a column per feature instead of the map of level counts."""
    rows = rows.set_index("CustomerId").sort_index()
    levels = pd.DataFrame(rows.pop("level_counts").tolist(), index=rows.index)
    return pd.concat([rows, levels], axis=1).astype(float)


def quintile_edges(values: np.ndarray) -> list[float]:
    v = np.sort(values)
    edges = [v[0]]
    for j in range(1, 6):
        at, part = divmod((len(v) - 1) * j, 5)
        edges.append(v[at] + (v[min(at + 1, len(v) - 1)] - v[at]) * (part / 5))
    return sorted(set(edges))


def bins_of(values: np.ndarray, edges: list[float]) -> np.ndarray:
    return np.searchsorted(edges[1:-1], values, side="left")


def weights(values: np.ndarray, labels: np.ndarray, edges: list[float]) -> tuple[list[float | None], float]:
    """Weight of evidence of each bin, and the feature's information value."""
    bins, woes, iv = bins_of(values, edges), [], 0.0
    for b in range(len(edges) - 1):
        good, bad = np.sum((bins == b) & (labels == 0)), np.sum((bins == b) & (labels == 1))
        share_good, share_bad = good / (np.sum(labels == 0) + EPS), bad / (np.sum(labels == 1) + EPS)
        woe = None if good + bad == 0 else 0.0 if bad == 0 else math.log((share_good / share_bad) + EPS)
        woes.append(woe)
        iv += 0.0 if woe is None else (share_good - share_bad) * woe
    return woes, iv


def fit(table: pd.DataFrame, labels: np.ndarray) -> dict[str, tuple[list[float], list[float | None]]]:
    """Edges and weights of every feature with an information value above 0.02."""
    out = {}
    for name in table:
        edges = quintile_edges(table[name].to_numpy())
        if len(edges) > 2:
            woes, iv = weights(table[name].to_numpy(), labels, edges)
            if iv > 0.02:
                out[name] = edges, woes
    return out


def assert_encoded(rows, table: pd.DataFrame, fitted: dict) -> None:
    rows = {r["CustomerId"]: r["features"] for r in rows}
    assert set(rows) == set(table.index) and fitted
    assert all(set(m) == set(fitted) for m in rows.values())
    for name, (edges, woes) in fitted.items():
        expected = [woes[b] or 0.0 for b in bins_of(table[name].to_numpy(), edges)]
        assert np.allclose([rows[c][name] for c in table.index], expected, atol=1e-9), name


@pytest.fixture(scope="module")
def population(spark, sf001):
    """Scaled features of the labelled customers, and their labels."""
    labels = runs.proxy_label_given_centres(spark, sf001).toPandas().set_index("CustomerId")["is_high_risk"]
    table = wide(runs.customer_feature_table(spark, sf001).toPandas())
    table = table[table.index.isin(labels.index)]
    return table, labels.loc[table.index].to_numpy()


def test_training_table(spark, sf001, population):
    table, labels = population
    rows = runs.training_table_given_centres(spark, sf001).collect()
    assert_encoded(rows, table, fit(table, labels))
    assert {r["CustomerId"]: r["is_high_risk"] for r in rows} == dict(zip(table.index, labels))


def test_leak_free_table_is_fitted_on_training_customers(spark, sf001, population):
    table, labels = population
    rows = runs.leak_free_training_table(spark, sf001).collect()
    split = {r["CustomerId"]: r["split"] for r in runs.stratified_split(spark, sf001).collect()}
    assert {r["CustomerId"]: r["split"] for r in rows} == split
    train = np.array([split[c] == "train" for c in table.index])
    fitted = fit(table[train].drop(columns=["Transaction_Count", "Value_sum"]), labels[train])
    assert_encoded(rows, table, fitted)


def test_later_customers_are_encoded_by_the_history(spark, sf001, population):
    table, labels = population
    history = wide(runs.customer_features(spark, sf001).toPandas())
    later = wide(runs.customer_features_new(spark, sf001).toPandas())
    assert set(later) == set(history)
    spread = history.std(ddof=0)
    scaled = ((later[history.columns] - history.mean()) / spread.where(spread > 0)).fillna(0.0)
    fitted = fit(table, labels)
    rows = {r["CustomerId"]: r["features"] for r in runs.woe_encode_new_customers(spark, sf001).collect()}
    assert set(rows) == set(later.index)
    for name, (edges, woes) in fitted.items():
        values = scaled[name].to_numpy()
        clear = np.min(np.abs(values[:, None] - np.array(edges)), axis=1) > 1e-9  # rounding may move values on an edge
        expected = np.array([woes[b] or 0.0 for b in bins_of(values, edges)])
        assert np.allclose(np.array([rows[c][name] for c in later.index])[clear], expected[clear], atol=1e-9), name


def test_later_features_count_only_the_history_levels(spark, sf001):
    later = runs.new_transactions(spark, sf001)
    got = wide(runs.customer_features_new(spark, sf001).toPandas())
    counts = {(r["CustomerId"], r["feature"]): r["count"] for r in behaviour.category_counts(later).collect()}
    known = {r["feature"] for r in runs.category_vocabulary(spark, sf001).collect()}
    assert known <= set(got)
    for name in known:
        assert got[name].tolist() == [counts.get((c, name), 0) for c in got.index], name
    sizes = {r["CustomerId"]: r["count"] for r in later.where("CustomerId is not null").groupBy("CustomerId").count().collect()}
    assert got["Transaction_Count"].to_dict() == sizes


def test_equal_width_and_smoothed_weights(spark, sf001, population):
    table, labels = population
    equal = runs.woe_table_equal_width(spark, sf001).toPandas().sort_values("bin").groupby("feature")
    assert set(equal.groups) == {name for name in table if table[name].nunique() > 1}
    for name, rows in equal:
        values = table[name].to_numpy()
        edges = [rows["lo"].iloc[0], *rows["hi"]]
        assert len(rows) == min(5, len(set(values)))
        assert np.allclose(edges[1:], np.linspace(values.min(), values.max(), len(edges))[1:])
        woes, iv = weights(values, labels, edges)
        assert np.allclose(rows["woe"].astype(float), np.array(woes, dtype=float), equal_nan=True), name
        assert np.allclose(rows["iv"], iv), name
    for name, rows in runs.woe_smoothed(spark, sf001).toPandas().sort_values("bin").groupby("feature"):
        bins = bins_of(table[name].to_numpy(), quintile_edges(table[name].to_numpy()))
        good = np.bincount(bins[labels == 0], minlength=len(rows)) + 0.5
        bad = np.bincount(bins[labels == 1], minlength=len(rows)) + 0.5
        assert np.allclose(rows["woe"], np.log(good / good.sum() / (bad / bad.sum()))), name


def test_holdout_scores_follow_the_coefficients(spark, sf001):
    terms = {r["term"]: r["coefficient"] for r in runs.logistic_regression_fit(spark, sf001).collect()}
    table = {r["CustomerId"]: r for r in runs.training_table_given_centres(spark, sf001).collect()}
    test = {r["CustomerId"] for r in runs.stratified_split(spark, sf001).where("split = 'test'").collect()}
    rows = runs.predict_holdout(spark, sf001).collect()
    assert {r["CustomerId"] for r in rows} == test
    for r in rows:
        margin = terms["(intercept)"] + sum(terms[n] * v for n, v in table[r["CustomerId"]]["features"].items())
        assert r["risk_probability"] == pytest.approx(1 / (1 + math.exp(-margin)), abs=1e-6)
        assert r["prediction"] == int(r["risk_probability"] > 0.5)
        assert r["is_high_risk"] == table[r["CustomerId"]]["is_high_risk"]
    y, p = np.array([r["is_high_risk"] for r in rows]), np.array([r["risk_probability"] for r in rows])
    metrics = runs.evaluate_lr_holdout(spark, sf001).first()
    above = p[y == 1][:, None] - p[y == 0][None, :]
    assert metrics["roc_auc"] == pytest.approx(np.mean((above > 0) + 0.5 * (above == 0)), abs=1e-6)
    assert metrics["accuracy"] == pytest.approx(np.mean((p > 0.5) == y))


def test_forest_scores_the_test_customers(spark, sf001):
    rows = runs.random_forest_fit(spark, sf001).collect()
    test = {r["CustomerId"]: r["is_high_risk"] for r in runs.stratified_split(spark, sf001).where("split = 'test'").collect()}
    assert {r["CustomerId"]: r["is_high_risk"] for r in rows} == test
    assert all(0 <= r["risk_probability"] <= 1 and r["prediction"] == int(r["risk_probability"] > 0.5) for r in rows)
    assert np.mean([r["prediction"] == r["is_high_risk"] for r in rows]) > 0.9


def test_streamed_statistics_equal_the_batch(spark, sf001):
    streamed, batch = runs.customer_stats_stream(spark, sf001), runs.customer_stats(spark, sf001)
    streamed = streamed.select(*batch.columns)
    assert streamed.exceptAll(batch).isEmpty() and batch.exceptAll(streamed).isEmpty()


def test_profile_report_writes_every_section(spark, sf001):
    sections = {r["section"]: r for r in runs.profile_report(spark, sf001).collect()}
    assert {"preview", "missing_percent", "density_curve", "correlation_matrix"} < set(sections)
    for name in ("column_overview", "numeric_describe", "histogram", "box_stats"):
        written, direct = spark.read.parquet(sections[name]["path"]), getattr(runs, name)(spark, sf001)
        assert sections[name]["rows"] == direct.count() > 0
        assert {r[0] for r in written.collect()} == {r[0] for r in direct.collect()}


def test_limits_are_reported(spark, monkeypatch):
    """Small made-up points: no fit reaches its end within one step."""
    points = spark.createDataFrame(
        [(f"c{i}", float(i % 17), float(i * i % 23), float(i % 5), float(i % 3 == 0)) for i in range(300)],
        "CustomerId string, Recency_z double, Frequency_z double, Monetary_z double, label double")
    with pytest.warns(RuntimeWarning, match="k-means stopped after 1 rounds"):
        segments.fit_kmeans(points, max_iter=1)
    data = points.select("label", models.array_to_vector(F.array("Recency_z", "Frequency_z")).alias("features"))
    monkeypatch.setattr(models, "SOLVER_MAX_ITER", 1)
    with pytest.warns(RuntimeWarning, match="stopped after 1 steps"):
        models.PenalisedLogisticRegression(C=1.0, maxIter=1).fit(data)
    monkeypatch.setattr(models, "UNLIMITED_DEPTH", 2)
    with pytest.warns(RuntimeWarning, match="reached the depth limit of 2"):
        models.warn_of_cut_trees(models.random_forest(3, None, 2).fit(data))
