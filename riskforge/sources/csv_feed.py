"""The transaction feed as headed CSV files, turned into the typed table.

Columns are matched by the header of each file, so files may order them
differently.  Text is kept byte for byte; an empty field is NULL.  Quoted fields
may hold line breaks, so a file is read by one task: a large feed should come as
many files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskforge.sources.tables import TRANSACTION_COLUMNS, TRANSACTION_SCHEMA

_RAW = [f"_c{i}" for i in range(len(TRANSACTION_COLUMNS))]


def _headers(spark: SparkSession, path: str) -> DataFrame:
    """(file, header): the column names of each file in its own order."""
    names = F.split(F.regexp_replace("value", '["\ufeff\r]', ""), ",")
    expected = F.array(*[F.lit(c) for c in sorted(TRANSACTION_COLUMNS)])
    return (spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), names.alias("header"))
            .where(F.array_sort("header") == expected)
            .groupBy("file").agg(F.min("header").alias("header")))


def _typed(text: Column, kind: T.DataType) -> Column:
    if isinstance(kind, T.TimestampType):  # an instant without a zone is in UTC
        text = F.when(text.rlike(r"(Z|[+-]\d{2}:\d{2})\z"), text).otherwise(F.concat(text, F.lit("Z")))
    return text.try_cast(kind)


def read_csv_feed(spark: SparkSession, path: str) -> DataFrame:
    """Every record with its 17 typed columns, ``status`` and, for refused records, ``raw``.

    A record is ``quarantined`` when it has too few or too many fields, a value
    that does not fit its column's type, or when its file lacks the header.
    ``raw`` holds the text of such a record, written anew as CSV where only a type
    is wrong.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in [*_RAW, "_broken"]])
    records = (spark.read.schema(schema)
               .option("header", "false").option("multiLine", "true").option("escape", '"')
               .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_broken")
               .csv(path)
               .select("*", F.col("_metadata.file_path").alias("file"), F.array(*_RAW).alias("fields")))
    # One header per file: sent to the records, which would otherwise meet by file in one task each.
    named = records.join(F.broadcast(_headers(spark, path)), "file", "left").where("header is null or not (fields <=> header)")
    texts = named.select("*", *[
        F.nullif(F.get("fields", F.array_position("header", F.lit(c)).cast("int") - 1), F.lit("")).alias(f"_t_{c}")
        for c in TRANSACTION_COLUMNS])
    typed = texts.select("*", *[_typed(F.col(f"_t_{f.name}"), f.dataType).alias(f.name) for f in TRANSACTION_SCHEMA.fields])
    misfit = F.col("header").isNull() | F.col("_broken").isNotNull()
    for c in TRANSACTION_COLUMNS:
        misfit = misfit | (F.col(f"_t_{c}").isNotNull() & F.col(c).isNull())
    raw = F.coalesce("_broken", F.to_csv(F.struct(*_RAW), {"escape": '"'}))
    return typed.select(*TRANSACTION_COLUMNS, F.when(misfit, raw).alias("raw"),
                        F.when(misfit, "quarantined").otherwise("valid").alias("status"))


def load_csv_feed(spark: SparkSession, path: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the feed as parquet under ``out_dir`` and return (transactions, quarantined records).

    The write replaces earlier output, so a rerun after a stop doubles nothing.
    """
    read_csv_feed(spark, path).write.mode("overwrite").partitionBy("status").parquet(out_dir)
    schema = T.StructType([*TRANSACTION_SCHEMA.fields, T.StructField("raw", T.StringType()),
                           T.StructField("status", T.StringType())])
    both = spark.read.schema(schema).parquet(out_dir)
    return (both.where("status = 'valid'").select(*TRANSACTION_COLUMNS),
            both.where("status = 'quarantined'").select("raw"))
