"""Session construction and the shared working folder.

Jobs that persist intermediate tables, models or stream checkpoints write them
under the folder named by ``spark.checkpoint.dir``.  On a cluster that folder
is shared storage configured by the operator; this module only reads it.
"""

from __future__ import annotations

import gc
import os
import uuid
from collections.abc import Callable
from contextlib import contextmanager
from functools import wraps

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CHECKPOINT_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, app_name: str = "riskforge",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces small shuffle partitions at
    run time; skew-join splitting protects against a hot customer.  Streaming
    state (one entry per customer) lives in RocksDB, off the JVM heap.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and persisted tables.

    Read from the session (``spark.checkpoint.dir``) or the SparkContext's
    checkpoint directory.  When neither is configured, a folder under the
    session's warehouse location (the cluster's shared table storage) is used.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_riskforge_work"
    return str(path).rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder, or set ``fallback`` when none is set.

    Only for local runs and tests: a cluster names its shared folder itself.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        path = fallback
        os.makedirs(path, exist_ok=True)
        spark.conf.set(CHECKPOINT_CONF, path)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(str(path))
    return str(path).rstrip("/")


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, unique path under the shared folder for one run's tables."""
    return "/".join([shared_dir(spark), *parts, uuid.uuid4().hex])


_SCOPES: list[list[DataFrame]] = []


def reuse(df: DataFrame) -> DataFrame:
    """Keep a table that several later jobs of the same run read.

    Persisted in memory and on local disk; a lost block is recomputed from its
    (short) lineage.  Long lineages are cut with :func:`materialize` instead.
    Inside :func:`cache_scope` the table is released when the scope ends.
    """
    from pyspark import StorageLevel
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    if _SCOPES:
        _SCOPES[-1].append(kept)
    return kept


@contextmanager
def cache_scope():
    """Release every table kept with :func:`reuse` inside the block when it ends.

    Used by jobs that return a small written result, so a long-lived session
    that runs many jobs does not accumulate cached intermediates.
    """
    _SCOPES.append([])
    try:
        yield
    finally:
        for df in _SCOPES.pop():
            df.unpersist()
        gc.collect()


def materialize(df: DataFrame, *parts: str) -> DataFrame:
    """Write ``df`` as parquet under the shared folder and read it back.

    Cuts the lineage, so a lost executor re-reads the written table instead of
    recomputing everything before it.  Each call writes a fresh folder.
    """
    path = scratch_path(df.sparkSession, "tables", *parts)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_if_written(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The parquet table at ``path``, or an empty one with its schema if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def remove_table(spark: SparkSession, path: str) -> None:
    """Delete a table's folder from whatever storage holds it; only for tables that the caller wrote itself."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def shuffles_removed(job: Callable) -> Callable:
    """Remove the shuffle files of each query inside ``job``, a function of a table, as soon as that query ends.

    Otherwise they stay until the JVM happens to collect garbage.  For jobs whose
    steps are written and read again, so that no later query could use the files.
    """
    @wraps(job)
    def run(table: DataFrame, *args, **kwargs):
        conf = table.sparkSession.conf
        before = conf.get(SHUFFLE_CLEANUP_CONF)
        conf.set(SHUFFLE_CLEANUP_CONF, "true")
        try:
            return job(table, *args, **kwargs)
        finally:
            conf.set(SHUFFLE_CLEANUP_CONF, before)
    return run


def right_size(df: DataFrame, rows_per_partition: int = 100_000) -> tuple[DataFrame, int]:
    """Coalesce a table to about one partition per ``rows_per_partition`` rows.

    Iterative learners launch a job per step over their input; on a small
    table, many near-empty partitions only add task overhead.  The number depends
    on the rows alone, not on how many executors happen to run.  Returns the table and
    its row count.
    """
    n = df.count()
    target = max(1, -(-n // rows_per_partition))
    if target < df.rdd.getNumPartitions():
        df = df.coalesce(target)
    return df, n
