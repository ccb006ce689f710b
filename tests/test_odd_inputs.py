"""Inputs that once gave wrong values or stopped a job."""

from __future__ import annotations

import statistics
from datetime import datetime, timezone
from itertools import product

import pytest
from pyspark.sql import functions as F

from riskforge.functions.moments import exact_mean, exact_stddev_samp, moment_aggregates
from riskforge.functions.timeparse import parse_event_time
from riskforge.operators import behaviour, ingest
from riskforge.operators.models import random_forest
from riskforge.plans import runs
from riskforge.sources.tables import read_csv_table, read_transactions, table_path, write_csv_table


def test_event_time_with_line_break_is_invalid(spark):
    rows = spark.createDataFrame([("2025-03-01T02:00:00Z",), ("2025-03-01T02:00:00Z\n",), (" 2025-03-01T02:00:00Z",)], "t string")
    assert [r[0] is None for r in rows.select(parse_event_time(F.col("t"))).collect()] == [False, True, True]


def test_event_times_are_cast_and_impossible_ones_are_invalid(spark):
    days, hours = ("2024-02-29", "2025-02-29", "2025-04-31", "1900-01-01", "2025-00-10"), ("00:00:00", "23:59:59", "24:00:00", "10:60:00")
    texts = [f"{d}T{h}{end}" for d, h, end in product(days, hours, ("Z", "+18:00", "-03:30"))] + [f"{d} {h}" for d, h in product(days, hours)]

    def expected(text: str) -> int | None:
        try:
            when = datetime.fromisoformat(text) if "24:00" not in text else None
        except ValueError:
            return None
        return when and int(when.replace(tzinfo=when.tzinfo or timezone.utc).timestamp())

    when = parse_event_time(F.col("t"))
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", F.unix_seconds(when).alias("s")).collect()
    assert {r.t: r.s for r in rows} == {t: expected(t) for t in texts}
    assert "to_timestamp" not in str(when)  # parsing by a pattern takes several times as long


def test_calendar_parts_need_whole_sums_only(spark):
    assert sum("stddev" in str(c) for c in behaviour.stat_partials()) == 3  # amounts, values and fraud flags
    days = [1, 59, 60, 366, 366]
    df = spark.createDataFrame([(d,) for d in [*days, None]], "x int")
    got = df.agg(*moment_aggregates(F.col("x"), "x", True, small=True)).select(exact_stddev_samp("x"), exact_mean("x")).first()
    assert tuple(got) == pytest.approx((statistics.stdev(days), statistics.mean(days)), rel=1e-15)


def test_vocabulary_has_every_level_once(spark):
    rows = [("p1", "a", None, "web", 10), ("p1", "b", "x", "web", 2), ("p2", "a", "x", None, 10), ("p1", "a", None, "web", 10)]
    df = spark.createDataFrame([(None, *r) for r in rows], "CustomerId string, ProviderId string, ProductId string, "
                               "ProductCategory string, ChannelId string, PricingStrategy long")
    assert [level.feature for level in behaviour.fit_vocabulary(df)] == [
        "ProviderId_p1", "ProviderId_p2", "ProductId_a", "ProductId_b", "ProductCategory_x", "ChannelId_web",
        "PricingStrategy_2", "PricingStrategy_10"]


@pytest.mark.parametrize("values", [[0.0123, 0.0456, 0.0789], [2e16, 1.0, 5.5], [1 / 3, 2 / 3, 7.25], [1e7, 1e7 + 0.25]])
def test_standard_deviation_of_fine_and_huge_values(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.agg(*moment_aggregates(F.col("x"), "x", False)).select(exact_stddev_samp("x")).first()[0]
    assert got == pytest.approx(statistics.stdev(values), rel=1e-7)


def test_csv_keeps_outer_spaces(spark, tmp_path):
    df = spark.createDataFrame([("airtime",), ("airtime  ",), ("  airtime",)], "name string")
    write_csv_table(df, f"{tmp_path}/names")
    assert {r.name for r in read_csv_table(spark, f"{tmp_path}/names", df.schema).collect()} == {"airtime", "airtime  ", "  airtime"}


def test_forest_keeps_nodes_below_the_minimum_whole():
    assert random_forest(10, 5, 5, featuresCol="f", labelCol="l").getMinInstancesPerNode() == 3


def test_ingest_with_nothing_to_quarantine(spark, sf001, tmp_path):
    clean, _ = ingest.read_ingested(spark, ingest.write_ingest(
        read_transactions(spark, table_path(sf001, "transactions")).limit(500), f"{tmp_path}/first"))
    raw = clean.drop("event_time")
    valid, refused = ingest.read_ingested(spark, ingest.write_ingest(raw, f"{tmp_path}/second"))
    assert valid.count() == clean.count() > 0
    assert refused.count() == 0


def test_stream_reads_a_table_stored_as_a_folder(spark, sf001, tmp_path):
    table = read_transactions(spark, table_path(sf001, "transactions"))
    table.repartition(3).write.parquet(table_path(str(tmp_path), "transactions"))
    streamed = {tuple(r) for r in runs.rfm_stream(spark, str(tmp_path)).collect()}
    assert streamed == {tuple(r) for r in runs.rfm(spark, sf001).collect()}


def test_scoring_without_a_model_gives_error_rows_and_trains_nothing(spark, sf001, tmp_path):
    table = spark.read.parquet(table_path(sf001, "score_requests")).limit(50)
    table.write.parquet(table_path(str(tmp_path), "score_requests"))
    rows = runs.score_request_batch(spark, str(tmp_path)).collect()
    assert len(rows) == 50 and all(r.error for r in rows)
