"""Bin edges per feature: exact quantile bins, approximate quantile bins, equal width.

Features arrive in long form ``(feature, value)``.  Edges are small per-feature
arrays (at most six numbers), so the edge table is bounded by the number of
features and is safe to broadcast or collect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskforge.operators.quantiles import approx_quantiles, exact_quantiles

QUINTILES = [(1, 5), (2, 5), (3, 5), (4, 5)]


def bin_index(value: Column, edges: Column) -> Column:
    """Zero-based bin: the number of interior edges strictly below ``value``.

    Bins are [e0, e1], (e1, e2], ...; values beyond the outer edges fall in the
    end bins, so fitted edges can encode data they were not fitted on.
    """
    interior = F.slice(edges, 2, F.greatest(F.size(edges) - 2, F.lit(0)))
    return F.size(F.filter(interior, lambda e: e < value)).cast("int")


def quantile_bin_edges(long: DataFrame, q: int = 5, **kwargs) -> DataFrame:
    """(feature, edges, bins) for features with at least two distinct values.

    Edges are the exact 0, 1/q, ..., 1 quantiles, ascending, duplicates removed.
    Further arguments go to :func:`exact_quantiles`.
    """
    fractions = QUINTILES if q == 5 else [(j, q) for j in range(1, q)]
    qs = exact_quantiles(long, "feature", "value", fractions, **kwargs)
    edges = F.array_distinct(F.concat(F.array(F.col("min")), F.col("quantiles"), F.array(F.col("max"))))
    return (qs.filter(F.col("min") < F.col("max"))
            .select("feature", edges.alias("edges"))
            .withColumn("bins", (F.size("edges") - 1).cast("int")))


def approx_quantile_bin_edges(long: DataFrame, q: int = 5, accuracy: int = 10_000) -> DataFrame:
    """Like :func:`quantile_bin_edges` with sketch quantiles for interior edges.

    The outer edges are the exact extremes; each interior edge is a value of
    the feature within ``n / accuracy`` ranks of its target.
    """
    probs = [j / q for j in range(1, q)]
    qs = approx_quantiles(long, "feature", "value", probs, accuracy)
    edges = F.array_distinct(F.concat(F.array(F.col("min")), F.col("quantiles"), F.array(F.col("max"))))
    return (qs.filter(F.col("min") < F.col("max"))
            .select("feature", edges.alias("edges"))
            .withColumn("bins", (F.size("edges") - 1).cast("int")))


def feature_ranges(long: DataFrame) -> DataFrame:
    """(feature, vmin, vmax, distinct_values) over non-null values, repeated or not."""
    vals = long.filter(F.col("value").isNotNull())
    return vals.groupBy("feature").agg(
        F.min("value").alias("vmin"), F.max("value").alias("vmax"),
        F.count_distinct("value").alias("distinct_values"))


def equal_width_bin_edges(long: DataFrame, max_bins: int = 5) -> DataFrame:
    """(feature, edges, bins): ``min(max_bins, distinct)`` equal-width, right-closed bins.

    Edges are evenly spaced from the minimum to the maximum; the first is then
    lowered by 0.1% of the range so the minimum falls inside bin 0.
    """
    r = feature_ranges(long).filter(F.col("distinct_values") >= 2)
    bins = F.least(F.lit(max_bins).cast("long"), F.col("distinct_values")).cast("int")
    step = (F.col("vmax") - F.col("vmin")) / bins
    span = F.col("vmax") - F.col("vmin")
    edges = F.transform(
        F.sequence(F.lit(0), bins),
        lambda i: F.when(i == 0, F.col("vmin") - span * F.lit(0.001))
                   .when(i == bins, F.col("vmax"))
                   .otherwise(F.col("vmin") + i * step))
    return r.select("feature", edges.alias("edges"), bins.alias("bins"))
