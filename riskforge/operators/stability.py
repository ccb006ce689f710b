"""Population stability index (PSI): how far a later batch drifted from the history.

For each feature, the history's quantile bins are applied to both populations;
with bin shares h (history) and n (new), floored at ``eps`` so empty bins stay
finite,

    psi = sum over bins of (n - h) * ln(n / h)

Below 0.1 a feature is stable, up to 0.25 it shifted moderately, above that
significantly.  Bin counts are partial aggregates over the long
``(feature, value)`` rows; the rest works on features x bins rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskforge.operators.binning import bin_index

EPS = 1e-4
MODERATE = 0.1
SIGNIFICANT = 0.25


def bin_shares(long: DataFrame, edges: DataFrame) -> DataFrame:
    """(feature, bin, share) of non-null values per history bin; outer bins absorb values beyond."""
    binned = (long.filter(F.col("value").isNotNull())
              .join(F.broadcast(edges.select("feature", "edges")), "feature")
              .withColumn("bin", bin_index(F.col("value"), F.col("edges"))))
    counts = binned.groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("c"))
    total = F.sum("c").over(Window.partitionBy("feature"))
    return counts.select("feature", "bin", (F.col("c") / total).alias("share"))


def population_stability(history_long: DataFrame, new_long: DataFrame, edges: DataFrame,
                         eps: float = EPS) -> DataFrame:
    """feature, bins, psi, drift ('stable', 'moderate', 'significant') per binned feature."""
    binned = edges.filter(F.col("bins") >= 2)
    grid = binned.select("feature", "bins", F.explode(F.sequence(F.lit(0), F.col("bins") - 1)).alias("bin"))
    hist = bin_shares(history_long, binned).withColumnRenamed("share", "h")
    new = bin_shares(new_long, binned).withColumnRenamed("share", "n")
    h = F.greatest(F.coalesce(F.col("h"), F.lit(0.0)), F.lit(eps))
    n = F.greatest(F.coalesce(F.col("n"), F.lit(0.0)), F.lit(eps))
    terms = (grid.join(hist, ["feature", "bin"], "left").join(new, ["feature", "bin"], "left")
             .withColumn("term", (n - h) * F.ln(n / h)))
    psi = terms.groupBy("feature", "bins").agg(F.sum("term").alias("psi"))
    drift = (F.when(F.col("psi") > SIGNIFICANT, F.lit("significant"))
              .when(F.col("psi") > MODERATE, F.lit("moderate")).otherwise(F.lit("stable")))
    return psi.select("feature", F.col("bins").cast("int").alias("bins"), "psi", drift.alias("drift"))
