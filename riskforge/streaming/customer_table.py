"""One current table of all customers, folded from the versions that the running streams write.

The RFM and the statistics stream each write a version of every customer that a
batch touches.  :meth:`CustomerTable.fold` merges all finished versions with the
current table into a new one, and then names it in a commit log.  A commit is one
row in one file, which appears under its name in one step, so readers switch from
a whole table to the next whole table.

A stop leaves at most a table that no commit names: versions count as folded only
once the commit exists, and the streams continue from their own checkpoints.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from riskforge.functions.timeparse import days_between
from riskforge.operators.behaviour import COUNT_NAME, KEY, STAT_NAMES
from riskforge.session import read_if_written, remove_table
from riskforge.streaming.customer_state import read_transaction_stream, rfm_state, start_state_stream, stats_state

_COMMIT = "version long, table string, rfm long, stats long"
_NOTHING = {"version": 0, "table": None, "rfm": -1, "stats": -1}


class CustomerTable:
    """The streams over a transaction feed, and the current customer table under ``path``.

    A single process folds at a time; any number may read.  Tables are removed one
    fold after they were replaced, so a reader may take as long as one fold's
    distance; :meth:`close` removes what is left.  Only versions and tables that
    this object wrote are ever removed: those of an earlier process are no longer
    read once folded, and :meth:`leftovers` lists them for the operator.
    """

    def __init__(self, spark: SparkSession, source: str, path: str, file_glob: str = "*.parquet",
                 max_files_per_trigger: int | None = None):
        self.spark, self.path = spark, path
        stream = read_transaction_stream(spark, source, file_glob, max_files_per_trigger)
        self.states = {"rfm": rfm_state(stream), "stats": stats_state(stream)}
        self.running: dict[str, StreamingQuery] = {}
        self.written: dict[str, set[int]] = {name: set() for name in self.states}
        self.replaced: list[str] = []  # by the latest fold
        self.own_table: str | None = None

    def start(self, available_now: bool = True) -> None:
        """Start both streams, or resume them from their checkpoints."""
        for name, state in self.states.items():
            self.running[name] = start_state_stream(
                state, f"{self.path}/{name}", f"{self.path}/checkpoints/{name}", available_now, self.written[name].add)

    def await_end(self) -> None:
        """Wait until both streams have taken in all rows there are; raises what stopped them."""
        for query in self.running.values():
            query.awaitTermination()

    def _last_commit(self) -> dict:
        commits = read_if_written(self.spark, f"{self.path}/commits", _COMMIT)
        latest = commits.orderBy(F.desc("version")).limit(1).collect()
        return latest[0].asDict() if latest else _NOTHING

    def _versions(self, name: str) -> DataFrame:
        schema = StructType([*self.states[name].schema.fields, StructField("batch_id", LongType())])
        return read_if_written(self.spark, f"{self.path}/{name}", schema)

    def _finished(self, name: str, folded: int) -> int:
        """The last batch whose version is whole and will not be written again.

        A resumed stream first repeats a batch that it had not completed; so until
        it has ended, or has written a batch, no version is sure to stay.
        """
        if self.written[name]:
            return max(self.written[name])
        query = self.running.get(name)
        if query is None or query.isActive or query.exception() is not None:
            return folded
        newest = self._versions(name).agg(F.max("batch_id")).first()[0]
        return folded if newest is None else newest

    def fold(self) -> bool:
        """Merge the finished versions into a new current table; False if there are none."""
        last = self._last_commit()
        until = {name: max(last[name], self._finished(name, last[name])) for name in self.states}
        if all(until[name] == last[name] for name in self.states):
            return False
        table = f"{self.path}/tables/{uuid.uuid4().hex}"
        self._merged(last, until).write.parquet(table)
        commit = (last["version"] + 1, table, until["rfm"], until["stats"])
        self.spark.createDataFrame([commit], _COMMIT).coalesce(1).write.mode("append").parquet(f"{self.path}/commits")

        self.close()
        self.replaced = [self.own_table] if self.own_table else []
        for name, batches in self.written.items():
            gone = {b for b in batches if b <= until[name]}
            self.replaced += [f"{self.path}/{name}/batch_id={b}" for b in sorted(gone)]
        self.own_table = table
        return True

    def _merged(self, last: dict, until: dict[str, int]) -> DataFrame:
        """The newest state of each customer: of the current table, or of a later version."""
        columns = {name: [c for c in state.columns if c != KEY] for name, state in self.states.items()}
        parts = []
        for name in self.states:
            new = self._versions(name).where((F.col("batch_id") > last[name]) & (F.col("batch_id") <= until[name]))
            parts.append(new.select(KEY, "batch_id", F.struct(*columns[name]).alias(name)))
        if last["table"]:
            old = self.spark.read.parquet(last["table"])
            parts.append(old.select(KEY, F.lit(-1).cast("long").alias("batch_id"), *self.states))
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part, allowMissingColumns=True)
        newest = [F.max_by(name, F.when(F.col(name).isNotNull(), F.col("batch_id"))).alias(name) for name in self.states]
        return rows.groupBy(KEY).agg(*newest)

    def read(self) -> DataFrame:
        """The current table: one row per customer with RFM and statistics, as of the last fold.

        Recency counts from the latest event time of the whole feed, so it changes for all
        customers when a newer transaction arrives.
        """
        table = self._last_commit()["table"]
        states = self.spark.read.parquet(table) if table else self._merged(_NOTHING, {name: -1 for name in self.states})
        latest = states.select(F.max("rfm.last_event")).scalar()
        recency = (F.lit(1) + days_between(latest, F.col("rfm.last_event"))).cast("long")
        return states.where(F.col(KEY).isNotNull()).select(
            KEY, recency.alias("Recency"), F.col("rfm.Frequency").alias("Frequency"),
            F.coalesce("rfm.Monetary", F.lit(0.0)).alias("Monetary"), *[F.col(f"stats.{c}").alias(c) for c in [*STAT_NAMES, COUNT_NAME]])

    def close(self) -> None:
        """Remove what the latest fold replaced; readers of the table before it must have ended."""
        for path in self.replaced:
            remove_table(self.spark, path)
        self.replaced = []

    def leftovers(self) -> list[str]:
        """Folded versions that an earlier process wrote and nothing reads any more."""
        last = self._last_commit()
        found = []
        for name in self.states:
            own = {path.rsplit("=", 1)[1] for path in self.replaced if f"/{name}/" in path}
            old = self._versions(name).where(F.col("batch_id") <= last[name]).select("batch_id").distinct().collect()
            found += [f"{self.path}/{name}/batch_id={r.batch_id}" for r in sorted(old) if str(r.batch_id) not in own]
        return found


__all__ = ["CustomerTable"]
