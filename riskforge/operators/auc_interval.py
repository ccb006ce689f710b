"""Confidence intervals of ROC-AUC, and whether one model truly ranks better than another.

A row's placement is the share of the other class that its score ranks correctly
against it.  The mean placement of the positive rows is the AUC, and how much the
placements vary in each class tells its standard error; the same rows scored by two
models give the error of the difference.

Placements follow from how many rows of each class score lower.  Distinct scores are
dealt out by range and counted up within each range, so no task holds all of them.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskforge.session import materialize

#: Standard errors to either side that hold the true value in 95 of 100 cases.
WIDTH = 1.959964


def placements(counts: DataFrame, score: str) -> DataFrame:
    """(score, positive, negative): the placement of a positive and of a negative row with each score.

    ``counts`` holds the score and how many rows have it: ``pos`` and ``neg``.
    """
    distinct = counts.groupBy(score).agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    dealt = materialize(distinct.repartitionByRange(score).withColumn("_run", F.spark_partition_id()), "scores")
    earlier = Window.orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    runs = dealt.groupBy("_run").agg(F.sum("pos").alias("p"), F.sum("neg").alias("n"))
    starts = runs.select("_run", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_start") for c in "pn"])
    totals = dealt.agg(F.sum("pos").alias("p_all"), F.sum("neg").alias("n_all"))
    lower = Window.partitionBy("_run").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    below = lambda column, start: F.col(start) + F.coalesce(F.sum(column).over(lower), F.lit(0))
    ranked = dealt.join(starts, "_run").select(
        score, "pos", "neg", below("pos", "p_start").alias("pos_below"), below("neg", "n_start").alias("neg_below"))
    return ranked.join(F.broadcast(totals)).select(
        score, ((F.col("neg_below") + F.col("neg") / 2) / F.col("n_all")).alias("positive"),
        ((F.col("p_all") - F.col("pos_below") - F.col("pos") / 2) / F.col("p_all")).alias("negative"))


def _interval(mean: float, errors: dict[int, float], sizes: dict[int, int]) -> tuple[float, float, float]:
    error = math.sqrt(sum(errors[c] / sizes[c] for c in (0, 1)))
    return mean, mean - WIDTH * error, mean + WIDTH * error


def compare_auc(scored: DataFrame, label: str, first: str, second: str) -> DataFrame:
    """One row: the class sizes, both AUCs and their difference with intervals, and whether 0 lies outside the last.

    ``scored`` holds the 0/1 ``label`` and the two models' scores of each row; columns
    are named after the models.  Rows that tie count half.  Without two rows of each
    class there is nothing to tell, and all but the sizes are null.
    """
    # Rows with equal scores are alike, so they are counted before anything else.
    rows = materialize(scored.groupBy(first, second).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")), "scores")
    size = rows.agg(F.coalesce(F.sum("pos"), F.lit(0)).alias("p"), F.coalesce(F.sum("neg"), F.lit(0)).alias("n")).first()
    sizes = {1: size["p"], 0: size["n"]}
    names = [f"{m}{part}" for m in (first, second, "difference") for part in ("_auc", "_low", "_high")]
    names[6] = "difference"
    schema = "n_pos long, n_neg long, " + ", ".join(f"{n} double" for n in names) + ", significant boolean"
    if min(sizes.values()) < 2:
        return scored.sparkSession.createDataFrame([(sizes[1], sizes[0], *[None] * 10)], schema)

    placed = rows
    for model in (first, second):
        at = placements(rows, model).select(F.col(model).alias("_s"), F.struct("positive", "negative").alias(f"_{model}"))
        placed = placed.join(at, F.col(model) == F.col("_s")).drop("_s")
    kinds = F.explode(F.array(
        *[F.struct(F.lit(c).alias("kind"), F.col(n).alias("n"), F.col(f"_{first}.{side}").alias("a"), F.col(f"_{second}.{side}").alias("b"))
          for c, n, side in ((1, "pos", "positive"), (0, "neg", "negative"))]))
    each = materialize(placed.select(kinds.alias("_k")).select("_k.*").where("n > 0").withColumn("d", F.col("a") - F.col("b")), "placements")
    means = {r["kind"]: r for r in each.groupBy("kind").agg(
        *[(F.sum(F.col("n") * F.col(m)) / F.sum("n")).alias(m) for m in "abd"]).collect()}
    # Deviations from the mean are summed in a second pass: placements near 1 would cancel otherwise.
    centre = lambda m: F.when(F.col("kind") == 1, means[1][m]).otherwise(means[0][m])
    spread = {r["kind"]: r for r in each.groupBy("kind").agg(
        *[(F.sum(F.col("n") * (F.col(m) - centre(m)) ** 2) / (F.sum("n") - 1)).alias(m) for m in "abd"]).collect()}
    found = [_interval(means[1][m], {c: spread[c][m] for c in (0, 1)}, sizes) for m in "abd"]
    significant = not found[2][1] <= 0 <= found[2][2]
    return scored.sparkSession.createDataFrame([(sizes[1], sizes[0], *[x for part in found for x in part], significant)], schema)
