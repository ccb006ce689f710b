"""Credit scores in points, from a logistic regression on WoE-encoded features.

A customer whose odds of being good are ``ODDS`` to 1 gets ``BASE_SCORE`` points;
each doubling of these odds adds ``DOUBLING_POINTS``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskforge.operators.behaviour import KEY
from riskforge.operators.woe import WoeFit

BASE_SCORE = 600.0
ODDS = 50.0
DOUBLING_POINTS = 20.0
FACTOR = DOUBLING_POINTS / math.log(2)


def base_points(intercept: float) -> float:
    """Points that every customer starts from."""
    return BASE_SCORE - FACTOR * (math.log(ODDS) + intercept)


def scorecard(spark: SparkSession, fit: WoeFit, coefficients: dict[str, float]) -> DataFrame:
    """feature, bin, lo, hi, points: what a value in each bin adds to the score.

    The first and last bin also take values beyond their outer edges.
    """
    rows = []
    for name, coefficient in coefficients.items():
        edges = fit.edges[name]
        for i, woe in enumerate(fit.woe[name]):
            rows.append((name, i, edges[i], edges[i + 1], -FACTOR * coefficient * (woe or 0.0)))
    return spark.createDataFrame(rows, "feature string, bin int, lo double, hi double, points double")


def credit_scores(encoded: DataFrame, coefficients: dict[str, float], intercept: float,
                  features: str = "features") -> DataFrame:
    """CustomerId, score, base_points and points per feature, from a map of encoded features."""
    entries: list[Column] = []
    for name, coefficient in coefficients.items():
        entries += [F.lit(name), F.lit(-FACTOR * coefficient) * F.col(features)[F.lit(name)]]
    points = F.create_map(*entries) if entries else F.create_map().cast("map<string,double>")
    total = F.aggregate(F.map_values("points"), F.lit(0.0), lambda a, b: a + b)
    return (encoded.select(KEY, F.lit(base_points(intercept)).alias("base_points"), points.alias("points"))
            .select(KEY, (F.col("base_points") + total).alias("score"), "base_points", "points"))
