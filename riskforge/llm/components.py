"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskforge.session import materialize

MAX_STEPS = 60


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component``, the smallest node that links reach.

    ``edges`` has two ``long`` columns ``a`` and ``b``; direction, repeats, loops
    and nulls don't matter.  Nodes without a link to another node are left out.

    Large-star and small-star steps alternate: each hangs the neighbours of
    every node on the smallest of them, until all components are stars.  A node
    with very many neighbours is only ever reduced to its smallest neighbour
    before it is joined, and the join may be split, so no task holds them all.
    Each step is written to the shared folder.
    """
    now = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                      .distinct(), "components")
    before = None
    for _ in range(MAX_STEPS):
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return (now.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .union(now.select("b", "b").distinct()))
        before = state
        now = materialize(_small_star(_large_star(now)), "components")
    raise RuntimeError(f"components did not settle in {MAX_STEPS} steps")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    low = edges.groupBy("a").agg(F.min("b").alias("low"))
    joined = edges.join(low, "a")
    return (joined.select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(low.select("a", "low")).where("a <> b").distinct())
