"""Weight of evidence (WoE) and information value (IV) per feature and bin.

Label 1 is "bad", 0 is "good".  With eps = 1e-10 and per-feature totals G, B:

    dist_good = good / (G + eps)      dist_bad = bad / (B + eps)
    woe = ln(dist_good / dist_bad + eps)   when the bin holds both classes
        = 0                                when it holds no bad rows
        = ln(eps)                          when it holds no good rows
        = NULL                             when it is empty
    iv  = sum over bins with a WoE of (dist_good - dist_bad) * woe

Counting is one partial aggregate over the long ``(feature, value, label)``
rows to one row per distinct value, which bin edges can be taken from as well;
everything after the binning works on at most features x bins rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskforge.operators.binning import bin_index

EPS = 1e-10
IV_THRESHOLD = 0.02


def value_counts(labelled: DataFrame, label: str = "is_high_risk") -> DataFrame:
    """(feature, value, good, bad, rows): how many customers of each class have each value."""
    return labelled.groupBy("feature", "value").agg(
        F.count_if(F.col(label) == 0).alias("good"), F.count_if(F.col(label) == 1).alias("bad"),
        F.count(F.lit(1)).alias("rows"))


def bin_counts(values: DataFrame, edges: DataFrame) -> DataFrame:
    """Good and bad counts per (feature, bin) from :func:`value_counts`, empty bins included, with lo and hi."""
    binned = (values.join(F.broadcast(edges.select("feature", "edges")), "feature")
              .withColumn("bin", bin_index(F.col("value"), F.col("edges"))))
    counts = binned.groupBy("feature", "bin").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    grid = edges.select("feature", "edges", F.explode(F.sequence(F.lit(0), F.col("bins") - 1)).alias("bin"))
    return (grid.join(counts, ["feature", "bin"], "left")
            .select("feature", F.col("bin").cast("int").alias("bin"),
                    F.col("edges")[F.col("bin")].alias("lo"), F.col("edges")[F.col("bin") + 1].alias("hi"),
                    F.coalesce("good", F.lit(0)).cast("long").alias("good"),
                    F.coalesce("bad", F.lit(0)).cast("long").alias("bad")))


def woe_from_counts(counts: DataFrame) -> DataFrame:
    """Shares and WoE from per-bin counts (a table of features x bins rows)."""
    per_feature = Window.partitionBy("feature")
    good, bad = F.col("good"), F.col("bad")
    dist_good = good / (F.sum(good).over(per_feature) + F.lit(EPS))
    dist_bad = bad / (F.sum(bad).over(per_feature) + F.lit(EPS))
    with_dist = counts.withColumn("dist_good", dist_good).withColumn("dist_bad", dist_bad)
    woe = (F.when((good > 0) & (bad > 0),
                  F.ln(F.col("dist_good") / F.col("dist_bad") + F.lit(EPS)))
            .when((good > 0) & (bad == 0), F.lit(0.0))
            .when((good == 0) & (bad > 0), F.lit(math.log(EPS))))
    return with_dist.withColumn("woe", woe)


def woe_table(labelled: DataFrame, edges: DataFrame, label: str = "is_high_risk") -> DataFrame:
    """feature, bin, lo, hi, good, bad, dist_good, dist_bad, woe."""
    return woe_from_counts(bin_counts(value_counts(labelled, label), edges))


def smoothed_woe(counts: DataFrame, alpha: float = 0.5) -> DataFrame:
    """WoE from per-bin counts with ``alpha`` added to every bin's good and bad count.

    Single-class bins get finite values, symmetric between all-good and all-bad
    bins, and empty bins a WoE of ln(G' / B') instead of NULL.
    """
    per_feature = Window.partitionBy("feature")
    g = F.col("good") + F.lit(alpha)
    b = F.col("bad") + F.lit(alpha)
    dist_good = g / F.sum(g).over(per_feature)
    dist_bad = b / F.sum(b).over(per_feature)
    out = (counts.withColumn("dist_good", dist_good).withColumn("dist_bad", dist_bad)
           .withColumn("woe", F.ln(F.col("dist_good") / F.col("dist_bad"))))
    iv = F.sum((F.col("dist_good") - F.col("dist_bad")) * F.col("woe")).over(per_feature)
    return out.withColumn("iv", iv)


def iv_per_feature(table: DataFrame) -> DataFrame:
    """(feature, iv) summed over bins that have a WoE."""
    term = F.when(F.col("woe").isNotNull(), (F.col("dist_good") - F.col("dist_bad")) * F.col("woe"))
    return table.groupBy("feature").agg(F.coalesce(F.sum(term), F.lit(0.0)).alias("iv"))


def information_value(table: DataFrame, features: DataFrame) -> DataFrame:
    """Variable_Name, Information_Value for every feature; 0 for unbinned ones.

    ``features`` lists all feature names with their ``position``; a feature
    missing from the WoE table (one distinct value or one bin) has IV 0.
    """
    iv = iv_per_feature(table)
    return (features.join(F.broadcast(iv), "feature", "left")
            .orderBy("position")
            .select(F.col("feature").alias("Variable_Name"),
                    F.coalesce("iv", F.lit(0.0)).alias("Information_Value")))


def encode_long(labelled: DataFrame, edges: DataFrame, table: DataFrame, key: str = "CustomerId") -> DataFrame:
    """(key, feature, woe): each value replaced by its bin's WoE; 0 when unbinned."""
    lookup = table.select("feature", "bin", "woe")
    binned = (labelled.join(F.broadcast(edges.select("feature", "edges")), "feature", "left")
              .withColumn("bin", F.when(F.col("edges").isNotNull(), bin_index(F.col("value"), F.col("edges")))))
    return (binned.join(F.broadcast(lookup), ["feature", "bin"], "left")
            .select(key, "feature", F.coalesce("woe", F.lit(0.0)).alias("woe")))


@dataclass
class WoeFit:
    """Fitted WoE state: edges and WoE per binned feature, IV for every feature.

    Small by construction (features x bins numbers); held on the driver and
    turned into literal CASE expressions, so encoding needs no join.
    """

    features: list[str]
    edges: dict[str, list[float]] = field(default_factory=dict)
    woe: dict[str, list[float | None]] = field(default_factory=dict)
    iv: dict[str, float] = field(default_factory=dict)

    @classmethod
    def collect(cls, features: list[str], edges: DataFrame, table: DataFrame) -> "WoeFit":
        fit = cls(features=list(features))
        for r in edges.collect():
            fit.edges[r["feature"]] = [float(e) for e in r["edges"]]
        rows = table.select("feature", "bin", "woe", "dist_good", "dist_bad").collect()
        by_feature: dict[str, dict[int, tuple]] = {}
        for r in rows:
            by_feature.setdefault(r["feature"], {})[r["bin"]] = (r["woe"], r["dist_good"], r["dist_bad"])
        for name, bins in by_feature.items():
            fit.woe[name] = [bins[b][0] for b in sorted(bins)]
            fit.iv[name] = float(sum((dg - db) * w for w, dg, db in bins.values() if w is not None))
        return fit

    def information_value(self, name: str) -> float:
        return self.iv.get(name, 0.0)

    def selected(self, threshold: float = IV_THRESHOLD) -> list[str]:
        """Features with IV strictly above ``threshold``, in feature order."""
        return [f for f in self.features if self.information_value(f) > threshold]

    def encode(self, name: str, value: Column) -> Column:
        """WoE of the bin holding ``value``; outer bins absorb values beyond the edges."""
        edges = self.edges.get(name)
        woes = self.woe.get(name)
        if not edges or not woes or len(edges) < 3:
            return F.lit(0.0)
        expr = F.when(value.isNull(), F.lit(0.0))
        for j in range(len(woes) - 1):
            expr = expr.when(value <= F.lit(edges[j + 1]), F.lit(float(woes[j] or 0.0)))
        return expr.otherwise(F.lit(float(woes[-1] or 0.0)))
