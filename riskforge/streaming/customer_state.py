"""Per-customer state kept current as transactions stream in.

The running state is a streaming aggregation keyed by ``CustomerId`` (the NULL
customer is its own group, so the overall latest event time is kept too).  In
update mode each micro-batch emits only the customers it changed; the sink
writes them under ``batch_id=<n>`` with overwrite, so a replayed batch after a
restart replaces its own output and never duplicates it.  The current table is
the latest version of each customer across batches.  Late rows are simply
counted: no watermark drops them, because the aggregates have no time window.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskforge.functions.moments import total
from riskforge.functions.timeparse import days_between
from riskforge.operators.behaviour import COUNT_NAME, KEY, STAT_NAMES, stat_partials, stat_results, with_calendar
from riskforge.sources.tables import TRANSACTION_SCHEMA


def read_transaction_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the transaction files of ``folder`` matching ``file_glob``, declared schema."""
    reader = spark.readStream.schema(TRANSACTION_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _versioned_writer(path: str, written: Callable[[int], None] | None):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        if written:
            written(batch_id)
    return write


def start_state_stream(state: DataFrame, state_path: str, checkpoint: str, available_now: bool,
                       written: Callable[[int], None] | None = None) -> StreamingQuery:
    """Write each batch's changed rows as a version of its own; ``written`` hears of every finished version."""
    writer = (state.writeStream.outputMode("update").foreachBatch(_versioned_writer(state_path, written))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def rfm_state(stream: DataFrame) -> DataFrame:
    """Running latest event time, row count and value sum per customer (NULL customer kept)."""
    timed = with_calendar(stream.select(KEY, "TransactionStartTime", "Value"))
    return timed.groupBy(KEY).agg(
        F.max("event_time").alias("last_event"), F.count(F.lit(1)).alias("Frequency"),
        total(F.col("Value")).alias("Monetary"))


def start_rfm_stream(spark: SparkSession, folder: str, state_path: str, checkpoint: str,
                     file_glob: str = "*.parquet", available_now: bool = True,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the running RFM job; state checkpointed at ``checkpoint``."""
    stream = read_transaction_stream(spark, folder, file_glob, max_files_per_trigger)
    return start_state_stream(rfm_state(stream), state_path, checkpoint, available_now)


def _latest_versions(spark: SparkSession, state_path: str, cols: list[str]) -> DataFrame:
    versions = spark.read.parquet(state_path)
    latest = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("batch_id"))
    return versions.groupBy(KEY).agg(latest.alias("_s")).select(KEY, "_s.*")


def current_rfm(spark: SparkSession, state_path: str) -> DataFrame:
    """The RFM table as of the latest completed batch."""
    state = _latest_versions(spark, state_path, ["last_event", "Frequency", "Monetary"])
    overall = state.select(F.max("last_event")).scalar()
    return (state.filter(F.col(KEY).isNotNull())
            .select(KEY, (F.lit(1) + days_between(overall, F.col("last_event"))).cast("long").alias("Recency"),
                    F.col("Frequency").cast("long").alias("Frequency"),
                    F.coalesce(F.col("Monetary"), F.lit(0.0)).alias("Monetary")))


def stats_state(stream: DataFrame) -> DataFrame:
    """Running summary statistics per customer (rows without a customer dropped)."""
    cal = with_calendar(stream).filter(F.col(KEY).isNotNull())
    return cal.groupBy(KEY).agg(*stat_partials()).select(KEY, *stat_results())


def start_stats_stream(spark: SparkSession, folder: str, state_path: str, checkpoint: str,
                       file_glob: str = "*.parquet", available_now: bool = True,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the running customer-statistics job; state checkpointed at ``checkpoint``."""
    stream = read_transaction_stream(spark, folder, file_glob, max_files_per_trigger)
    return start_state_stream(stats_state(stream), state_path, checkpoint, available_now)


def current_stats(spark: SparkSession, state_path: str) -> DataFrame:
    """The customer statistics table as of the latest completed batch."""
    return _latest_versions(spark, state_path, [*STAT_NAMES, COUNT_NAME])


__all__ = ["current_rfm", "current_stats", "read_transaction_stream", "rfm_state",
           "start_rfm_stream", "start_state_stream", "start_stats_stream", "stats_state"]
