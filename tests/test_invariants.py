"""Laws the jobs must obey, checked on the odd and sf0.01 tables and small made-up inputs."""

from __future__ import annotations

import math
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskforge.functions.timeparse import parse_event_time
from riskforge.operators import behaviour, ingest, sampling, segments
from riskforge.operators.quantiles import exact_quantiles
from riskforge.plans import runs
from riskforge.sources.tables import read_transactions, table_path


def test_exact_quantiles_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for g, n in (("a", 1), ("b", 2), ("c", 57), ("d", 4001)):
        rows += [(g, float(rng.choice([rng.randint(0, 30), rng.random() * 1000]))) for _ in range(n)]
    rows += [("e", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    fractions = [(1, 5), (1, 4), (1, 2), (3, 4), (4, 5)]
    counted = df.groupBy("g", "v").agg(F.count(F.lit(1)).alias("times"))
    for given, times in ((df, None), (df.repartition(5), None), (counted, "times")):
        got = {r["g"]: r for r in exact_quantiles(given, "g", "v", fractions, rows=times).collect()}
        assert "e" not in got
        for g in "abcd":
            vals = np.sort([v for k, v in rows if k == g])
            expect = np.quantile(vals, [j / d for j, d in fractions], method="linear")
            assert got[g]["n"] == len(vals)
            assert np.allclose(got[g]["quantiles"], expect, rtol=1e-12, atol=1e-12), (g, times)


def test_event_time_ignores_session_zone(spark):
    texts = ["2025-03-01T02:00:00+03:00", "2025-03-01 02:00:00", "2025-03-01T02:00:00Z",
             "2025-02-31T10:00:00Z", " 2025-03-01T02:00:00Z", "N/A", "", None, "2025-13-01 00:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    old = spark.conf.get("spark.sql.session.timeZone")
    results = []
    for zone in ("UTC", "Asia/Tokyo", "America/Lima"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        results.append([r[0] for r in df.select(F.unix_micros(parse_event_time(F.col("s")))).collect()])
    spark.conf.set("spark.sql.session.timeZone", old)
    assert results[0] == results[1] == results[2]
    assert results[0][:3] == [1740783600000000, 1740794400000000, 1740794400000000]
    assert results[0][3:] == [None] * 6


def test_ingest_partitions_transactions(spark, odd):
    raw = read_transactions(spark, table_path(odd, "transactions"))
    classified = ingest.classify_current(raw)
    good = ingest.clean_transactions(classified).select("TransactionId")
    bad = ingest.quarantined_transactions(classified).select("TransactionId")
    ids = raw.select("TransactionId").distinct()
    assert good.intersect(bad).count() == 0
    assert good.count() + bad.count() == ids.count()
    assert good.union(bad).distinct().count() == ids.count()


def test_rfm_survives_repartitioning(spark, sf001):
    raw = read_transactions(spark, table_path(sf001, "transactions"))
    a = behaviour.customer_stats(raw)
    b = behaviour.customer_stats(raw.repartition(13, "TransactionId"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_split_and_folds(spark):
    rows = [(f"c{i}", int(i % 7 == 0)) for i in range(503)]
    df = spark.createDataFrame(rows, "CustomerId string, is_high_risk int")
    split = sampling.stratified_split(df).cache()
    counts = {(r["is_high_risk"], r["split"]): r["count"] for r in split.groupBy("is_high_risk", "split").count().collect()}
    n1 = sum(1 for _, y in rows if y == 1)
    quotas = sampling.test_quotas({0: 503 - n1, 1: n1})
    assert counts[(1, "test")] == quotas[1] and counts[(0, "test")] == quotas[0]
    assert sum(quotas.values()) == math.ceil(0.2 * 503)
    folds = sampling.stratified_folds(split)
    sizes = folds.groupBy("is_high_risk", "fold").count().groupBy("is_high_risk").agg(
        (F.max("count") - F.min("count")).alias("spread")).collect()
    assert all(r["spread"] <= 1 for r in sizes)
    expected_first = sorted(((__import__("hashlib").md5(f"42:{c}".encode()).hexdigest(), c) for c, y in rows if y == 1))
    firsts = {r["CustomerId"] for r in split.filter("is_high_risk = 1 AND split = 'test'").collect()}
    assert firsts == {c for _, c in expected_first[:quotas[1]]}


def test_kmeans_reaches_a_fixed_point(spark, sf001):
    raw = read_transactions(spark, table_path(sf001, "transactions"))
    scaled = segments.scaled_rfm(raw).cache()
    centres = segments.fit_kmeans(scaled)
    assigned = segments.assign_to_centres(scaled, centres)
    means = sorted(segments._member_means(assigned))
    assert len(means) == 3
    for m, c in zip(means, centres):
        assert all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) for a, b in zip(m, c))
    again = segments.fit_kmeans(segments.scaled_rfm(raw.repartition(5)).cache())
    assert all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) for m, c in zip(again, centres) for a, b in zip(m, c))


def test_logistic_optimum_has_zero_gradient(spark, sf001):
    coefs = {r["term"]: r["coefficient"] for r in runs.logistic_regression_fit(spark, sf001).collect()}
    a = runs._artifacts(spark, sf001)
    names = a.selected()
    from riskforge.plans import train as training
    from riskforge.plans import training_table as tt
    frame = training.model_frame(tt.training_table(a), names, tt.split_population(a)).filter("split = 'train'")
    rows = [(np.array(r["features"].toArray()), r["label"]) for r in frame.collect()]
    x = np.array([r[0] for r in rows])
    y = np.array([r[1] for r in rows])
    w = np.array([coefs[n] for n in names])
    b = coefs["(intercept)"]
    p = 1 / (1 + np.exp(-(x @ w + b)))
    grad_w = w + x.T @ (p - y)
    grad_b = np.sum(p - y)
    assert np.max(np.abs(grad_w)) < 1e-3 and abs(grad_b) < 1e-3


def test_rfm_stream_resumes_after_restart(spark, sf001):
    from riskforge.streaming.customer_state import current_rfm, start_rfm_stream
    raw = read_transactions(spark, table_path(sf001, "transactions"))
    src = tempfile.mkdtemp(prefix="stream-src-")
    work = tempfile.mkdtemp(prefix="stream-work-")
    month = F.month(F.col("ReceivedAt"))
    raw.filter(month <= 2).write.mode("overwrite").parquet(f"{src}/part1")
    q = start_rfm_stream(spark, f"{src}/part1", f"{work}/state", f"{work}/ck", max_files_per_trigger=1)
    q.awaitTermination()
    first = current_rfm(spark, f"{work}/state")
    assert first.count() > 0
    # Later files arrive in the same folder; the restarted query resumes from its checkpoint.
    raw.filter(month > 2).write.mode("append").parquet(f"{src}/part1")
    q = start_rfm_stream(spark, f"{src}/part1", f"{work}/state", f"{work}/ck", max_files_per_trigger=2)
    q.awaitTermination()
    final = current_rfm(spark, f"{work}/state")
    batch = behaviour.rfm(raw)
    assert final.exceptAll(batch).count() == 0 and batch.exceptAll(final).count() == 0


def test_customer_feature_table_laws(spark, sf001):
    scaled = runs.customer_feature_table(spark, sf001).toPandas()
    raw = runs.customer_features(spark, sf001).toPandas().set_index("CustomerId").loc[scaled["CustomerId"]]
    scaled = scaled.set_index("CustomerId")
    keys = set(scaled["level_counts"].iloc[0])
    assert all(set(m) == keys for m in scaled["level_counts"])
    columns = {c: (scaled[c].to_numpy(), raw[c].to_numpy()) for c in scaled.columns if c != "level_counts"}
    for k in keys:
        columns[k] = (np.array([m[k] for m in scaled["level_counts"]]), np.array([m[k] for m in raw["level_counts"]]))
    for name, (z, x) in columns.items():
        if np.all(x == x[0]):
            assert np.all(z == 0), name
            continue
        assert abs(z.mean()) < 1e-9 and abs(z.std() - 1) < 1e-9, name
        order = np.argsort(x, kind="stable")
        assert np.all(np.diff(z[order]) >= -1e-12), name
