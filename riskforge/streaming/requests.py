"""Continuous scoring of raw scoring requests.

The model is loaded once when the query starts.  The plan is stateless
(validation and scoring are projections), so late or out-of-order requests are
scored as they arrive and retries are scored again under their own id.  The
parquet file sink with a checkpoint commits each micro-batch exactly once, so a
stop and restart neither loses nor repeats a request in the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskforge.operators.scoring import load_model, score_validated, validate_requests
from riskforge.sources.tables import SCORE_REQUEST_SCHEMA


def read_request_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCORE_REQUEST_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def start_request_scoring(spark: SparkSession, folder: str, model_path: str, sink_path: str,
                          checkpoint: str, file_glob: str = "*.parquet", available_now: bool = True,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start scoring requests from ``folder`` into an append-only parquet sink."""
    model, reason = load_model(model_path)
    requests = read_request_stream(spark, folder, file_glob, max_files_per_trigger)
    scored = score_validated(validate_requests(requests), model, reason)
    writer = (scored.writeStream.outputMode("append").format("parquet")
              .option("path", sink_path).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def read_scored(spark: SparkSession, sink_path: str) -> DataFrame:
    """The committed output of the scoring stream."""
    return spark.read.parquet(sink_path)
