"""Declared schemas and readers for the transaction feed and scoring requests.

Nothing is inferred: the feed is read with the schema the platform exports, so a
malformed file fails loudly instead of silently changing a column's type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TRANSACTION_SCHEMA = T.StructType([
    T.StructField("TransactionId", T.StringType()),
    T.StructField("BatchId", T.StringType()),
    T.StructField("AccountId", T.StringType()),
    T.StructField("SubscriptionId", T.StringType()),
    T.StructField("CustomerId", T.StringType()),
    T.StructField("CurrencyCode", T.StringType()),
    T.StructField("CountryCode", T.LongType()),
    T.StructField("ProviderId", T.StringType()),
    T.StructField("ProductId", T.StringType()),
    T.StructField("ProductCategory", T.StringType()),
    T.StructField("ChannelId", T.StringType()),
    T.StructField("Amount", T.DoubleType()),
    T.StructField("Value", T.DoubleType()),
    T.StructField("TransactionStartTime", T.StringType()),
    T.StructField("PricingStrategy", T.LongType()),
    T.StructField("FraudResult", T.LongType()),
    T.StructField("ReceivedAt", T.TimestampType()),
])

TRANSACTION_COLUMNS = [f.name for f in TRANSACTION_SCHEMA.fields]

SCORE_REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Read a transaction feed (parquet) with the declared schema."""
    return spark.read.schema(TRANSACTION_SCHEMA).parquet(path)


def read_score_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read raw scoring requests (parquet) with the declared schema."""
    return spark.read.schema(SCORE_REQUEST_SCHEMA).parquet(path)


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write a headed CSV folder, replacing any earlier output at ``path``; outer spaces are kept."""
    (df.write.mode("overwrite")
       .option("header", "true").option("escape", '"')
       .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
       .csv(path))


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV folder with a declared schema (no type inference)."""
    return (spark.read.schema(schema)
            .option("header", "true").option("escape", '"')
            .option("mode", "FAILFAST")
            .csv(path))
