"""Monotone bins: per feature, weight of evidence that only rises or only falls.

The share of bad customers is fitted by the monotone step function with the least
squared error.  Pooling neighbours that break the order gives it, and may start
anywhere: runs of neighbouring values are pooled where they lie, and only the
blocks that remain meet in one task per feature.  Their shares differ from block
to block, so of n customers' values some n^(2/3) blocks can remain at most.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: WoE of bins without bad or without good customers: ten powers of ten.
ONE_CLASS_WOE = 23.0258509

#: Neighbouring values: (least, greatest, good customers, bad customers).
Block = tuple[float, float, int, int]
_BLOCK = "feature string, rising boolean, lo double, hi double, good long, bad long"


def pool(blocks: Iterable[Block], rising: bool) -> list[Block]:
    """Merge neighbours until the share of bad customers strictly rises, or strictly falls."""
    done: list[Block] = []
    for lo, hi, good, bad in blocks:
        while done:
            first, _, g, b = done[-1]
            order = b * (good + bad) - bad * (g + b)
            if order < 0 if rising else order > 0:
                break
            lo, good, bad = first, good + g, bad + b
            done.pop()
        done.append((lo, hi, good, bad))
    return done


def _closer(rising: list[Block], falling: list[Block]) -> list[Block]:
    """The fit with the smaller squared error, compared exactly; on a tie the rising one."""
    error = lambda blocks: sum((Fraction(good * bad, good + bad) for _, _, good, bad in blocks), Fraction(0))
    return falling if error(falling) < error(rising) else rising


def _pool_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pool the sorted values of each feature in a partition, both ways."""
    def rows(feature: str, found: dict[bool, list[Block]]) -> pa.RecordBatch:
        out = [(feature, way, *block) for way, blocks in found.items() for block in blocks]
        names = ["feature", "rising", "lo", "hi", "good", "bad"]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=names)

    current, found = None, {}
    for batch in batches:
        table = pa.Table.from_batches([batch])
        for feature in table.column("feature").unique().to_pylist():
            if feature != current:
                if found:
                    yield rows(current, found)
                current, found = feature, {True: [], False: []}
            own = table.filter(pc.equal(table.column("feature"), feature))
            value, good, bad = (own.column(c).to_pylist() for c in ("value", "good", "bad"))
            new = list(zip(value, value, good, bad))
            found = {way: pool([*blocks, *new], way) for way, blocks in found.items()}
    if found:
        yield rows(current, found)


def _join_runs(table: pa.Table) -> pa.Table:
    """One feature's bins from the blocks of all its runs."""
    fits = {True: [], False: []}
    for row in table.sort_by("lo").to_pylist():
        fits[row["rising"]].append((row["lo"], row["hi"], row["good"], row["bad"]))
    bins = _closer(*(pool(blocks, way) for way, blocks in fits.items()))
    lo, hi, good, bad = zip(*bins)
    return pa.table({"feature": [table.column("feature")[0].as_py()] * len(bins), "bin": pa.array(range(len(bins)), pa.int32()),
                     "lo": lo, "hi": hi, "good": good, "bad": bad})


def monotone_woe_table(values: DataFrame) -> DataFrame:
    """feature, bin, lo, hi, good, bad and woe, from counts of good and bad customers per (feature, value).

    Values are rounded to nine decimals.  A bin without bad customers has a WoE of
    ``ONE_CLASS_WOE``, one without good customers its negative.
    """
    rounded = values.where("value is not null").groupBy("feature", F.round("value", 9).alias("value")).agg(
        F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    runs = rounded.repartitionByRange("feature", "value").sortWithinPartitions("feature", "value").mapInArrow(_pool_runs, _BLOCK)
    bins = runs.groupBy("feature").applyInArrow(_join_runs, "feature string, bin int, lo double, hi double, good long, bad long")
    whole = Window.partitionBy("feature")
    odds = (F.col("good") / F.sum("good").over(whole)) / (F.col("bad") / F.sum("bad").over(whole))
    woe = F.when(F.col("bad") == 0, ONE_CLASS_WOE).when(F.col("good") == 0, -ONE_CLASS_WOE).otherwise(F.ln(odds))
    return bins.withColumn("woe", woe)
