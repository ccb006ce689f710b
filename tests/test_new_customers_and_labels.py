"""Scorecard, request model, label checks and the CSV feed, against plain computations."""

from __future__ import annotations

import datetime as dt
import math
import tempfile

import pytest
from pyspark.sql import functions as F

from riskforge.functions.timeparse import parse_event_time, utc_date
from riskforge.operators import label_checks, segments
from riskforge.plans import runs
from riskforge.sources.csv_feed import load_csv_feed
from riskforge.sources.tables import TRANSACTION_COLUMNS, read_transactions, table_path


def test_credit_score_follows_the_model(spark, sf001):
    scores = {r["CustomerId"]: r for r in runs.credit_scores(spark, sf001).collect()}
    model = {r["term"]: r["coefficient"] for r in runs.logistic_regression_fit(spark, sf001).collect()}
    encoded = runs.woe_encode_new_customers(spark, sf001).collect()
    assert len(encoded) == len(scores) > 0
    for r in encoded:
        margin = model["(intercept)"] + sum(model[n] * v for n, v in r["features"].items())
        expected = 600 - 20 / math.log(2) * (math.log(50) + margin)
        got = scores[r["CustomerId"]]
        assert got["score"] == pytest.approx(expected, abs=0.01)
        assert got["score"] == pytest.approx(got["base_points"] + sum(got["points"].values()), abs=1e-9)


def test_every_valid_request_gets_a_probability(spark, sf001):
    scored = runs.request_model_scores(spark, sf001).join(
        runs.validate_score_requests(spark, sf001).select("request_id", "valid", "features"), "request_id").collect()
    by_fields: dict = {}
    for r in scored:
        assert (r["error"] is None) == r["valid"]
        if r["valid"]:
            assert 0 <= r["risk_probability"] <= 1 and r["is_high_risk"] == int(r["risk_probability"] > 0.5)
            by_fields.setdefault(tuple(sorted(r["features"].items())), set()).add(r["risk_probability"])
        else:
            assert (r["is_high_risk"], r["risk_probability"]) == (-1, -1.0)
    assert by_fields and all(len(p) == 1 for p in by_fields.values())
    metrics = spark.read.parquet(f"{runs.work_dir(spark, sf001)}/request_model/metrics").first()
    assert metrics["roc_auc"] > 0.8


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_migration_equals_labelling_each_month_anew(spark, scale, request):
    folder = request.getfixturevalue(scale)
    tx = read_transactions(spark, table_path(folder, "transactions"))
    when = parse_event_time(F.col("TransactionStartTime"))
    dated = tx.withColumn("month", F.trunc(utc_date(when), "month")).where("month is not null").cache()
    expected, before = {}, {}
    for month in sorted(r["month"] for r in dated.select("month").distinct().collect()):
        labels = segments.proxy_labels_given_centres(dated.where(F.col("month") <= F.lit(month))).collect()
        flagged = {r["Cluster"] for r in labels if r["is_high_risk"]}
        for r in labels:
            move = (month, before.get(r["CustomerId"], -1), r["is_high_risk"])
            expected[move] = expected.get(move, 0) + 1
        before = {r["CustomerId"]: r["is_high_risk"] for r in labels}
        expected[month] = flagged
    got = label_checks.risk_migration(tx).collect()
    assert {(r["month"], r["previous_label"], r["label"]): r["customers"] for r in got} == {
        k: v for k, v in expected.items() if isinstance(k, tuple)}
    assert all({r["flagged_cluster"]} == expected[r["month"]] for r in got)


def test_csv_feed_keeps_text_and_refuses_misfits(spark):
    """The records are made up for the test."""
    folder = tempfile.mkdtemp(prefix="feed-")
    row = {c: "" for c in TRANSACTION_COLUMNS} | {
        "TransactionId": "t1", "CustomerId": "  Ünï, \"c\"\\ \r\nx ", "ProductCategory": "N/A", "CountryCode": "254",
        "Amount": "-0.1", "ReceivedAt": "2025-01-01T03:00:00.123456+03:00"}

    def line(values):
        return ",".join('"' + v.replace('"', '""') + '"' for v in values)

    backwards = TRANSACTION_COLUMNS[::-1]
    with open(f"{folder}/a.csv", "w", encoding="utf-8", newline="") as f:
        f.write("\n".join([",".join(TRANSACTION_COLUMNS), line(row.values()), line((row | {"Amount": "much"}).values()), "a,b"]))
    with open(f"{folder}/b.csv", "w", encoding="utf-8", newline="") as f:
        f.write("\n".join([",".join(backwards), line(row[c] for c in backwards)]) + "\n")
    for _ in range(2):  # a rerun replaces the output
        valid, refused = load_csv_feed(spark, folder, f"{folder}-out")
    rows = valid.withColumn("ReceivedAt", F.unix_micros("ReceivedAt")).collect()
    assert len(rows) == 2 and rows[0] == rows[1]
    got = rows[0].asDict()
    instant = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc).timestamp() * 10**6 + 123456
    assert got == {c: None for c in TRANSACTION_COLUMNS} | {
        "TransactionId": "t1", "CustomerId": row["CustomerId"], "ProductCategory": "N/A", "CountryCode": 254,
        "Amount": -0.1, "ReceivedAt": int(instant)}
    raw = sorted(r["raw"] for r in refused.collect())
    assert len(raw) == 2 and raw[0] == "a,b" and "much" in raw[1]
