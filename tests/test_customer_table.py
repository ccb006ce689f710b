"""The compacted customer table: equal to the batch jobs, whatever stops it and whenever it is folded."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from riskforge.operators import behaviour
from riskforge.operators.behaviour import KEY
from riskforge.plans import runs
from riskforge.sources.tables import read_transactions, table_path
from riskforge.streaming import customer_table
from riskforge.streaming.customer_table import CustomerTable


@pytest.fixture()
def feed(spark, sf001, tmp_path):
    """Five files of the feed that arrive one by one: ``arrive(n)`` adds the next n."""
    raw = read_transactions(spark, table_path(sf001, "transactions"))
    raw.repartitionByRange(5, "ReceivedAt").write.parquet(f"{tmp_path}/all")
    files = sorted(f for f in os.listdir(f"{tmp_path}/all") if f.endswith(".parquet"))
    os.mkdir(f"{tmp_path}/feed")

    def arrive(n: int):
        for _ in range(n):
            name = files.pop(0)
            os.link(f"{tmp_path}/all/{name}", f"{tmp_path}/feed/{name}")
        return spark.read.schema(raw.schema).parquet(f"{tmp_path}/feed")

    return arrive


def expected(tx):
    return behaviour.rfm(tx).join(behaviour.customer_stats(tx), KEY)


def assert_equal(table: CustomerTable, tx) -> None:
    got, want = table.read(), expected(tx)
    assert got.columns == want.columns and got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0


def run(table: CustomerTable) -> None:
    table.start()
    table.await_end()


def versions(path) -> int:
    return sum(name.startswith("batch_id=") for kind in ("rfm", "stats") for name in os.listdir(f"{path}/{kind}"))


def test_folds_between_batches_and_over_restarts(spark, feed, tmp_path):
    path, new = f"{tmp_path}/table", lambda: CustomerTable(spark, f"{tmp_path}/feed", f"{tmp_path}/table", max_files_per_trigger=1)
    table = new()
    assert table.read().count() == 0 and not table.fold()
    tx = feed(2)
    run(table)
    assert table.fold() and not table.fold()
    assert_equal(table, tx)
    tx = feed(1)
    run(table)
    reader = table.read()
    assert table.fold()
    assert reader.count() > 0  # a reader of the table before may still finish
    table.close()
    assert_equal(table, tx)
    assert versions(path) == 0 and len(os.listdir(f"{path}/tables")) == 1

    tx = feed(2)
    run(new())  # this process ends before it folds
    table = new()
    assert not table.fold()  # it has not resumed the streams yet, so a batch may still be repeated
    run(table)
    assert table.fold()
    table.close()
    assert_equal(table, tx)
    assert len(table.leftovers()) == versions(path) == 4  # written by the process that ended


@pytest.mark.parametrize("stopped_at", ["merge", "commit", "removal"])
def test_a_stop_during_a_fold_loses_and_repeats_nothing(spark, feed, tmp_path, monkeypatch, stopped_at):
    new = lambda: CustomerTable(spark, f"{tmp_path}/feed", f"{tmp_path}/table")
    first = feed(2)
    table = new()
    run(table)
    table.fold()
    tx = feed(1)
    run(table)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        if stopped_at == "merge":
            patch.setattr(CustomerTable, "_merged", stop)
        elif stopped_at == "commit":
            patch.setattr(type(spark), "createDataFrame", stop)
        else:
            patch.setattr(customer_table, "remove_table", stop)
        with pytest.raises(KeyboardInterrupt):
            table.fold()
    assert_equal(new(), tx if stopped_at == "removal" else first)
    table = new()
    run(table)
    table.fold()
    assert_equal(table, tx)


def test_extreme_amounts_neither_stop_the_job_nor_vanish(spark, tmp_path):
    """Amounts far beyond real ones, made up for this test."""
    amounts = {"huge": [1e21, 5.0], "infinite": [float("inf"), 1.0], "many": [9e19] * 3, "usual": [0.1, 0.2, None]}
    base = {c: F.lit(None) for c in ("BatchId", "AccountId", "SubscriptionId", "CurrencyCode", "CountryCode", "ProviderId", "ProductId",
                                     "ProductCategory", "ChannelId", "PricingStrategy", "FraudResult")}
    rows = [(f"{k}{i}", k, v, "2025-01-0%dT00:00:00Z" % (i + 1)) for k, vs in amounts.items() for i, v in enumerate(vs)]
    tx = (spark.createDataFrame(rows, "TransactionId string, CustomerId string, Amount double, TransactionStartTime string")
          .withColumns(base | {"Value": F.col("Amount"), "ReceivedAt": F.timestamp_seconds(F.lit(0))}))
    schema = read_transactions(spark, table_path(os.path.join(os.environ["TEST_DATA_DIR"], "odd"), "transactions")).schema
    tx = tx.select(*[F.col(f.name).cast(f.dataType) for f in schema])
    sums = {"huge": 1e21 + 5, "infinite": float("inf"), "many": 2.7e20, "usual": 0.3}
    tx.write.parquet(table_path(str(tmp_path), "transactions"))
    for table in (expected(tx), runs.customer_state_compaction(spark, str(tmp_path))):
        got = {r.CustomerId: r for r in table.collect()}
        assert {k: r.Monetary for k, r in got.items()} == {k: r.Amount_sum for k, r in got.items()} == pytest.approx(sums)
        assert got["usual"].Monetary == 0.3 and got["huge"].Amount_mean == pytest.approx(5e20)
    assert runs.rfm_stream(spark, str(tmp_path)).where("CustomerId = 'infinite'").first().Monetary == float("inf")
