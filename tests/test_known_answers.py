"""Small cases with hand-computed answers.

All inputs here are made up for the tests.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from riskforge.operators import behaviour, segments
from riskforge.operators.binning import quantile_bin_edges
from riskforge.operators.scaling import apply_moments, fit_moments
from riskforge.operators.woe import information_value, woe_table
from riskforge.sources.tables import TRANSACTION_SCHEMA

ROWS = [
    ("T1", "C1", "2024-01-01T23:00:00Z", 1000.0, 1000.0, "ProviderId_1", "ProductId_10", "airtime", "ChannelId_3", 2, 0),
    ("T2", "C1", "2024-01-03T01:00:00Z", -200.0, 200.0, "ProviderId_4", "ProductId_6", "financial_services", "ChannelId_2", 2, 0),
    ("T3", "C2", "2024-01-01T23:00:00Z", 500.0, 500.0, "ProviderId_6", "ProductId_3", "airtime", "ChannelId_3", 4, 1),
    ("T4", "C3", "2024-01-02T12:00:00Z", 300.0, 300.0, "ProviderId_1", "ProductId_10", "airtime", "ChannelId_3", 2, 0),
    ("T5", "C3", "2024-01-02T18:00:00Z", 300.0, 300.0, "ProviderId_1", "ProductId_3", None, "ChannelId_3", 2, 0),
    ("T6", None, "2024-01-02T00:00:00Z", 50.0, 50.0, "ProviderId_1", "ProductId_3", "airtime", "ChannelId_3", 2, 0),
]


@pytest.fixture(scope="module")
def small_feed(spark):
    full = [(t, "B1", "A1", "S1", c, "KES", 254, p, pr, pc, ch, a, v, ts, ps, fr, None)
            for t, c, ts, a, v, p, pr, pc, ch, ps, fr in ROWS]
    df = spark.createDataFrame(full, TRANSACTION_SCHEMA)
    return df.withColumn("ReceivedAt", F.timestamp_micros(F.lit(1704067200000000)))


def test_rfm_and_snapshot(small_feed):
    snap = behaviour.snapshot_date(small_feed).first()["snapshot"]
    assert snap.strftime("%Y-%m-%d %H:%M") == "2024-01-04 01:00"
    got = {r["CustomerId"]: (r["Recency"], r["Frequency"], r["Monetary"]) for r in behaviour.rfm(small_feed).collect()}
    assert got == {"C1": (1, 2, 1200.0), "C2": (2, 1, 500.0), "C3": (1, 2, 600.0)}


def test_customer_features(small_feed):
    feats = {r["CustomerId"]: r for r in behaviour.customer_features(small_feed).collect()}
    assert set(feats) == {"C1", "C2", "C3"}
    c1, c2, c3 = feats["C1"], feats["C2"], feats["C3"]
    assert c1["Amount_sum"] == 800 and math.isclose(c1["Amount_std"], 848.528137, rel_tol=1e-8)
    assert c2["Amount_std"] == 0 and c3["Amount_std"] == 0
    assert (c1["Hour_mean"], c2["Hour_mean"], c3["Hour_mean"]) == (12, 23, 15)
    assert (c1["WeekDay_mean"], c2["WeekDay_mean"], c3["WeekDay_mean"]) == (1, 0, 1)
    assert [f["level_counts"]["ProductCategory_airtime"] for f in (c1, c2, c3)] == [1, 1, 1]
    assert set(c1["level_counts"]) == set(c2["level_counts"])


def test_level_counts_sum_to_rows(small_feed):
    counts = behaviour.category_counts(small_feed)
    by_col = (counts.withColumn("col", F.split("feature", "_")[0])
              .groupBy("CustomerId", "col").agg(F.sum("count").alias("n")))
    rows = {(r["CustomerId"], r["col"]): r["n"] for r in by_col.collect()}
    assert rows[("C3", "ProductCategory")] == 1 and rows[("C3", "ProviderId")] == 2


def _long(spark, values, labels, name="f"):
    return spark.createDataFrame([(f"c{i}", name, float(v), y) for i, (v, y) in enumerate(zip(values, labels))],
                                 "CustomerId string, feature string, value double, is_high_risk int")


LABELS = [1, 1, 1, 0, 1, 0, 0, 0, 0, 0]


@pytest.mark.parametrize("values, edges, woes, iv", [
    (list(range(1, 11)), [1, 2.8, 4.6, 6.4, 8.2, 10], [-23.025851, -0.405465, -0.405465, 0, 0], 11.580503),
    ([1, 1, 1, 1, 5, 5, 5, 5, 9, 9], [1, 3.4, 5, 5.8, 9], [-1.504077, 0.693147, None, 0], 1.050665),
])
def test_bins_woe_iv(spark, values, edges, woes, iv):
    long = _long(spark, values, LABELS)
    e = quantile_bin_edges(long)
    got_edges = e.first()["edges"]
    assert all(math.isclose(a, b, abs_tol=1e-9) for a, b in zip(got_edges, edges)) and len(got_edges) == len(edges)
    table = woe_table(long, e).orderBy("bin").collect()
    for row, w in zip(table, woes):
        assert (row["woe"] is None) if w is None else math.isclose(row["woe"], w, abs_tol=1e-6)
    names = spark.createDataFrame([("f", 0)], "feature string, position int")
    assert math.isclose(information_value(woe_table(long, e), names).first()["Information_Value"], iv, abs_tol=1e-6)


def test_constant_features_have_one_bin_or_none(spark):
    one_bin = quantile_bin_edges(_long(spark, [0] * 9 + [7], LABELS)).first()
    assert one_bin["bins"] == 1
    assert quantile_bin_edges(_long(spark, [3] * 10, LABELS)).count() == 0


def test_scaling(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    out = apply_moments(df, fit_moments(df, ["a", "b"])).collect()
    assert [round(r["a"], 6) for r in out] == [-1.224745, 0.0, 1.224745]
    assert [r["b"] for r in out] == [0.0, 0.0, 0.0]


def test_riskiest_cluster_uses_raw_means(spark):
    members = spark.createDataFrame(
        [(0, 300.0, 2.0, 5000.0), (1, 10.0, 3.0, 1000.0), (2, 5.0, 50.0, 90000.0)],
        "Cluster int, Recency double, Frequency double, Monetary double")
    prof = segments.cluster_profile(members)
    scores = {r["Cluster"]: r["RiskScore"] for r in prof.collect()}
    assert scores == {0: -4702.0, 1: -993.0, 2: -90045.0}
    assert segments.freeze_risky_cluster(prof) == 1
