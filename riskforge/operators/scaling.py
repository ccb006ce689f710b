"""Z-scoring with population moments.

Moments are one aggregate over the customer table (a mean and a population
standard deviation per column), so only two numbers per column reach the driver.
A column that is constant over customers scales to 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_moments(df: DataFrame, cols: list[str]) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation of each column, in one job.

    The columns are unpivoted in-task to (column, value) and aggregated per
    column, which keeps the aggregate small however many columns there are.
    """
    if not cols:
        return {}
    pairs = [F.struct(F.lit(i).alias("i"), F.col(c).cast("double").alias("v")) for i, c in enumerate(cols)]
    long = df.select(F.explode(F.array(*pairs)).alias("_p")).select("_p.i", "_p.v")
    rows = long.groupBy("i").agg(F.avg("v").alias("m"), F.stddev_pop("v").alias("s")).collect()
    found = {r["i"]: (r["m"], r["s"]) for r in rows}
    return {c: found.get(i, (None, None)) for i, c in enumerate(cols)}


def zscore(col: Column, mean: float | None, std: float | None) -> Column:
    """(x - mean) / std, or 0 when the column was constant (or empty) at fit time."""
    if mean is None or std is None or std == 0.0:
        return F.lit(0.0)
    return (col.cast("double") - F.lit(float(mean))) / F.lit(float(std))


def apply_moments(df: DataFrame, moments: dict[str, tuple[float, float]],
                  keep: list[str] | None = None) -> DataFrame:
    """Replace each fitted column by its z-score; other columns in ``keep`` pass through."""
    out = []
    for c in df.columns:
        if c in moments:
            out.append(zscore(F.col(c), *moments[c]).alias(c))
        elif keep is None or c in keep:
            out.append(F.col(c))
    return df.select(*out)
