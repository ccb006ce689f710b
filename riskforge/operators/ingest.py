"""Ingest of the raw transaction feed: current versions, validation, quarantine.

A transaction may be delivered several times: exact copies, and corrections that
arrive days later with the same ``TransactionId``.  The current version is the
one received last.  It is valid when it names a customer, its event time parses
and both money columns are present; otherwise it is quarantined with every
reason that applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskforge.functions.timeparse import parse_event_time
from riskforge.sources.tables import TRANSACTION_COLUMNS

REASONS = ["null_customer", "bad_time", "null_amount", "null_value"]


def with_event_time(df: DataFrame, text_col: str = "TransactionStartTime") -> DataFrame:
    """Append ``event_time``, the parsed UTC instant (NULL when the text is invalid)."""
    return df.withColumn("event_time", parse_event_time(F.col(text_col)))


def parse_transaction_time(df: DataFrame) -> DataFrame:
    """One row per input row: the raw text, its parsed instant and a validity flag."""
    parsed = with_event_time(df)
    return parsed.select(
        "TransactionId", "ReceivedAt", "TransactionStartTime", "event_time",
        F.col("event_time").isNotNull().alias("valid"),
    )


def current_versions(df: DataFrame, key: str = "TransactionId", version_col: str = "ReceivedAt") -> DataFrame:
    """Keep the latest-received row per transaction; exact copies collapse to one.

    A single hash-partitioned aggregation on the transaction id with partial
    aggregation map-side; rows sharing key and receive time are copies, so the
    choice between them is immaterial.
    """
    cols = [c for c in df.columns]
    latest = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(version_col))
    return df.groupBy(key).agg(latest.alias("_row")).select("_row.*")


def failure_reasons() -> Column:
    """Array of failed checks, in a fixed order; empty when the row is valid."""
    checks = [
        F.when(F.col("CustomerId").isNull(), F.lit("null_customer")),
        F.when(F.col("event_time").isNull(), F.lit("bad_time")),
        F.when(F.col("Amount").isNull(), F.lit("null_amount")),
        F.when(F.col("Value").isNull(), F.lit("null_value")),
    ]
    return F.array_compact(F.array(*checks))


def classify_current(df: DataFrame) -> DataFrame:
    """Current versions with ``event_time`` and ``reasons`` (empty when valid)."""
    return with_event_time(current_versions(df)).withColumn("reasons", failure_reasons())


def clean_transactions(classified: DataFrame) -> DataFrame:
    """Valid current versions: the 17 feed columns unchanged plus ``event_time``."""
    return (classified.filter(F.size("reasons") == 0)
            .select(*TRANSACTION_COLUMNS, "event_time"))


def quarantined_transactions(classified: DataFrame) -> DataFrame:
    """Refused current versions with every reason they failed."""
    return (classified.filter(F.size("reasons") > 0)
            .select("TransactionId", "ReceivedAt", "TransactionStartTime", "reasons"))


def write_ingest(raw: DataFrame, out_dir: str) -> str:
    """Deduplicate, validate and write the feed in one pass.

    Both outcomes are written by a single job, partitioned by ``status``, so the
    dedup shuffle runs once.  The write replaces the whole output folder, so a
    rerun after a stop leaves exactly one copy of each transaction.
    """
    classified = classify_current(raw).withColumn(
        "status", F.when(F.size("reasons") == 0, F.lit("valid")).otherwise(F.lit("quarantined")))
    (classified.write.mode("overwrite").partitionBy("status").parquet(out_dir))
    return out_dir


def read_ingested(spark, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read back the clean and quarantine tables written by :func:`write_ingest`; either may be empty."""
    from riskforge.sources.tables import TRANSACTION_SCHEMA
    from pyspark.sql import types as T

    schema = (T.StructType(TRANSACTION_SCHEMA.fields
                           + [T.StructField("event_time", T.TimestampType()),
                              T.StructField("reasons", T.ArrayType(T.StringType())),
                              T.StructField("status", T.StringType())]))
    both = spark.read.schema(schema).parquet(out_dir)
    valid, bad = both.filter("status = 'valid'"), both.filter("status = 'quarantined'")
    return (valid.select(*TRANSACTION_COLUMNS, "event_time"),
            bad.select("TransactionId", "ReceivedAt", "TransactionStartTime", "reasons"))
