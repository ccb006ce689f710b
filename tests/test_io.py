"""Written outputs: the training CSV round trip and idempotent ingest reruns."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskforge.operators import ingest
from riskforge.sources.tables import read_transactions, table_path


def test_ingest_rerun_replaces_output(spark, odd):
    raw = read_transactions(spark, table_path(odd, "transactions"))
    out = tempfile.mkdtemp(prefix="ingest-") + "/tables"
    first = ingest.write_ingest(raw, out)
    ingest.write_ingest(raw, out)
    valid, bad = ingest.read_ingested(spark, first)
    ids = raw.select("TransactionId").distinct().count()
    assert valid.count() + bad.count() == ids
    assert valid.select("TransactionId").distinct().count() == valid.count()
    assert valid.filter(F.col("event_time").isNull() | F.col("CustomerId").isNull()).count() == 0
    assert bad.filter(F.size("reasons") == 0).count() == 0
