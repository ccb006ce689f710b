"""A monthly refit gives what a fit on all rows together gives, however they are divided."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskforge.operators import behaviour
from riskforge.plans import monthly, runs
from riskforge.session import cache_scope
from riskforge.sources.tables import table_path


def rows(table) -> dict:
    return {r.CustomerId: (r.features, r.is_high_risk) for r in table.collect()}


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_refit_equals_a_full_fit(spark, scale, request, tmp_path):
    folder = request.getfixturevalue(scale)
    everything = runs.transactions(spark, folder).unionByName(runs.new_transactions(spark, folder))
    everything.write.parquet(table_path(str(tmp_path), "transactions"))
    full = rows(runs.training_table_given_centres(spark, str(tmp_path)))
    assert len(full) > 100
    same = lambda got: got.keys() == full.keys() and all(
        got[k][1] == full[k][1] and got[k][0] == pytest.approx(full[k][0], abs=1e-9) for k in full)
    assert same(rows(runs.monthly_refit(spark, folder)))
    with cache_scope():  # customers in both parts, and three runs instead of two
        parts = [everything.where(F.pmod(F.xxhash64("TransactionId", "ReceivedAt"), F.lit(3)) == i) for i in range(3)]
        monthly.refit(parts[0], f"{tmp_path}/0")
        monthly.refit(parts[1], f"{tmp_path}/1", stored=f"{tmp_path}/0")
        assert same(rows(monthly.refit(parts[2], f"{tmp_path}/2", stored=f"{tmp_path}/1")))


def test_merged_sums_of_fine_and_extreme_amounts(spark):
    """Made-up amounts that leave the exact sums' range."""
    data = {"fine": [1 / 3, 2 / 3, 7.25, 0.1], "huge": [1e21, 5.0, 7.0, 1e21], "one": [4.0], "usual": [0.1, 0.2, 0.7, None], "none": [None, None]}
    table = spark.createDataFrame([(k, i, v) for k, vs in data.items() for i, v in enumerate(vs)], "CustomerId string, i int, Amount double")
    table = table.withColumns({"Value": F.col("Amount"), "FraudResult": F.lit(0), "event_time": F.timestamp_seconds(F.lit(0))})
    whole = {r.CustomerId: r.asDict() for r in behaviour.customer_stats(table).collect()}
    parts = monthly.customer_sums(table.where("i < 2")).unionByName(monthly.customer_sums(table.where("i >= 2")))
    merged = monthly.merge_sums(parts).select("CustomerId", *behaviour.stat_results())
    got = {r.CustomerId: r.asDict() for r in merged.collect()}
    assert got.keys() == whole.keys()
    for customer, stats in whole.items():
        name = stats.pop("CustomerId"), got[customer].pop("CustomerId")
        assert name[0] == name[1] and got[customer] == pytest.approx(stats, rel=1e-7)
