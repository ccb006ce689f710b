"""Exact and approximate quantiles per group, without one task holding a group.

Spark's exact ``percentile`` aggregate keeps every distinct value of a group in
one task's memory, which fails for a feature over billions of customers.  The
exact path here works alike at every size:

1. one aggregate counts the rows of each distinct value of a group;
2. these are dealt out in order of group and value, so a partition holds a run
   of neighbouring values, and the row counts of the runs tell which run holds a
   target's rank;
3. only those runs are ranked, each within its own partition.

Quantiles are linearly interpolated at 0-based position ``(n - 1) * j / d``,
computed in integer arithmetic so the positions are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskforge.session import reuse

DEFAULT_ACCURACY = 10_000


def _targets(sizes: DataFrame, fractions: list[tuple[int, int]]) -> DataFrame:
    """One row per (group, target): the ranks r0 and r1 it lies between, and its share of the way."""
    items = []
    for k, (j, d) in enumerate(fractions):
        scaled = (F.col("n") - 1) * F.lit(j)
        r0 = F.floor(scaled / F.lit(d)).cast("long")
        items.append(F.struct(
            F.lit(k).alias("k"), r0.alias("r0"), F.least(r0 + 1, F.col("n") - 1).alias("r1"),
            (F.pmod(scaled, F.lit(d)).cast("double") / F.lit(float(d))).alias("frac")))
    return sizes.select("g", F.explode(F.array(*items)).alias("t")).select("g", "t.*")


def exact_quantiles(long: DataFrame, group: str, value: str, fractions: list[tuple[int, int]],
                    rows: str | None = None) -> DataFrame:
    """Per group: ``n``, ``min``, ``max`` and ``quantiles`` (array aligned with ``fractions``).

    ``fractions`` are (j, d) pairs for the probability j / d.  ``rows`` names a
    column saying how many rows each given row stands for; without it, one.  NULL
    values are ignored; groups with no value are absent.  Tables of one row per
    group, run or target are broadcast; none grows with the rows.
    """
    count = F.count(F.lit(1)) if rows is None else F.sum(rows)
    values = (long.groupBy(F.col(group).alias("g"), F.col(value).cast("double").alias("v")).agg(count.alias("c"))
              .where("v is not null"))
    # Kept, so that every later step sees the same partitions.
    values = reuse(values.repartitionByRange("g", "v").withColumn("run", F.spark_partition_id()))
    earlier = Window.partitionBy("g").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = reuse(values.groupBy("g", "run").agg(F.sum("c").alias("rows"), F.min("v").alias("vmin"), F.max("v").alias("vmax"))
                 .withColumn("start", F.coalesce(F.sum("rows").over(earlier), F.lit(0))))
    sizes = runs.groupBy("g").agg(F.sum("rows").alias("n"), F.min("vmin").alias("vmin"), F.max("vmax").alias("vmax"))
    ranks = _targets(sizes, fractions).select("g", "k", "frac", F.posexplode(F.array("r0", "r1")).alias("end", "rank"))
    wanted = (ranks.join(runs, "g").where("rank >= start and rank < start + rows")
              .select("g", "run", "start", "k", "frac", "end", "rank"))
    within = Window.partitionBy("g", "run").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (values.join(F.broadcast(wanted.select("g", "run").distinct()), ["g", "run"], "left_semi")
              .withColumn("upto", F.sum("c").over(within)))
    found = (ranked.join(F.broadcast(wanted), ["g", "run"])
             .where("rank >= start + upto - c and rank < start + upto")
             .groupBy("g", "k", "frac").agg(F.max(F.when(F.col("end") == 0, F.col("v"))).alias("v0"),
                                            F.max(F.when(F.col("end") == 1, F.col("v"))).alias("v1")))
    value_at = F.col("v0") + (F.col("v1") - F.col("v0")) * F.col("frac")
    per_group = found.groupBy("g").agg(F.array_sort(F.collect_list(F.struct("k", value_at.alias("q")))).alias("qs"))
    return sizes.join(per_group, "g", "left").select(
        F.col("g").alias(group), "n", F.col("vmin").alias("min"), F.col("vmax").alias("max"),
        F.transform(F.coalesce(F.col("qs"), F.array()), lambda s: s["q"]).alias("quantiles"))


def approx_quantiles(long: DataFrame, group: str, value: str, probs: list[float],
                     accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Per group: ``n``, ``min``, ``max`` and sketch quantiles (values of the column).

    Each returned quantile is a data value whose rank is within ``n / accuracy``
    of the target; one partial aggregate, no sort.
    """
    base = long.select(F.col(group).alias("g"), F.col(value).cast("double").alias("v")).where("v is not null")
    return base.groupBy("g").agg(
        F.count(F.lit(1)).alias("n"), F.min("v").alias("min"), F.max("v").alias("max"),
        F.percentile_approx("v", probs, accuracy).alias("quantiles")).withColumnRenamed("g", group)
