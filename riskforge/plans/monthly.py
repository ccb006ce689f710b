"""Monthly refit: the training table brought up to date from stored sums and the new month alone.

All that a fit needs of past transactions are sums, extremes and counts per
customer.  They are stored after each run and merged with those of the new rows,
so a refit reads one row per customer instead of the whole history, and gives
what a fit on all rows together would.  Rows without a customer are one more row:
they hold category levels and the latest event time, which count for everyone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskforge.functions.moments import merged_moments
from riskforge.functions.timeparse import days_between
from riskforge.operators import segments
from riskforge.operators.behaviour import (
    KEY, STAT_SPEC, Level, feature_columns, level_column, levels_long, ordered_levels, stat_partials, stat_results, with_calendar,
)
from riskforge.operators.scaling import fit_moments
from riskforge.plans.features import FeatureStage
from riskforge.plans.training_table import fit_woe, labelled_population, training_table
from riskforge.session import reuse

_LEVEL = ["column", "level"]


def customer_sums(transactions: DataFrame) -> DataFrame:
    """Per customer, the sums, extremes and counts that its features follow from."""
    return with_calendar(transactions).groupBy(KEY).agg(F.max("event_time").alias("last_event"), *stat_partials())


def level_counts(transactions: DataFrame) -> DataFrame:
    """(CustomerId, column, level, n): how often each customer has each category level."""
    return levels_long(transactions).groupBy(KEY, *_LEVEL).agg(F.count(F.lit(1)).alias("n"))


def merge_sums(parts: DataFrame) -> DataFrame:
    """One row per customer from :func:`customer_sums` of several parts of the feed."""
    merged: list[Column] = [F.max("last_event").alias("last_event"), F.sum("_rows").alias("_rows")]
    for column, stats in STAT_SPEC:
        merged += merged_moments(f"_{column}")
        merged += [getattr(F, s)(f"_{column}__{s}").alias(f"_{column}__{s}") for s in ("min", "max") if s in stats]
    return parts.groupBy(KEY).agg(*merged).select(*parts.columns)


def rfm_of(sums: DataFrame) -> DataFrame:
    """Recency, frequency and spend of every customer."""
    latest = sums.select(F.max("last_event")).scalar()
    results = sums.where(F.col(KEY).isNotNull()).select(KEY, "last_event", *stat_results())
    return results.select(KEY, (F.lit(1) + days_between(latest, F.col("last_event"))).cast("long").alias("Recency"),
                          F.col("Transaction_Count").cast("long").alias("Frequency"), F.col("Value_sum").alias("Monetary"))


def features_of(sums: DataFrame, levels: DataFrame) -> tuple[FeatureStage, DataFrame]:
    """The feature stage fitted on all customers, and their unscaled features."""
    vocabulary = [Level(r["column"], r["level"]) for r in ordered_levels(levels.select(*_LEVEL).distinct()).collect()]
    named = {level_column(i): (F.col("column") == lv.column) & (F.col("level") == lv.level) for i, lv in enumerate(vocabulary)}
    counts = levels.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(
        F.count(F.lit(1)).alias("_levels"), *[F.sum(F.when(own, F.col("n")).otherwise(0)).alias(c) for c, own in named.items()])
    *stats, transactions = stat_results()
    wide = (sums.where(F.col(KEY).isNotNull()).join(counts, KEY, "left")
            .select(KEY, *stats, *[F.coalesce(c, F.lit(0)).cast("double").alias(c) for c in named], transactions))
    wide = reuse(wide)
    return FeatureStage(vocabulary, fit_moments(wide, feature_columns(vocabulary))), wide


def refit(new_rows: DataFrame, out: str, stored: str | None = None) -> DataFrame:
    """Fit on ``new_rows`` and all rows behind the state ``stored`` by an earlier run; returns the training table.

    Writes to ``out``: ``customers`` and ``levels``, the state that the next run
    takes as ``stored``; ``scaling``, ``bins`` and ``woe``, all that was fitted;
    and ``training_table``.  ``stored`` itself is only read, so a run that was
    stopped can be started again with the same arguments.
    """
    spark: SparkSession = new_rows.sparkSession
    sums, levels = customer_sums(new_rows), level_counts(new_rows)
    if stored:
        sums = merge_sums(spark.read.parquet(f"{stored}/customers").unionByName(sums))
        levels = (spark.read.parquet(f"{stored}/levels").unionByName(levels)
                  .groupBy(KEY, *_LEVEL).agg(F.sum("n").alias("n")))
    written = {}
    for name, table in {"customers": sums, "levels": levels}.items():
        table.write.mode("overwrite").parquet(f"{out}/{name}")
        written[name] = spark.read.parquet(f"{out}/{name}")

    labels = segments.proxy_labels_of_rfm(rfm_of(written["customers"]))
    stage, population = labelled_population(new_rows, labels, features_of(written["customers"], written["levels"]))
    artifacts = fit_woe(stage, population)
    scaling = [(name, mean, std) for name, (mean, std) in stage.moments_by_name().items()]
    fitted = {"scaling": spark.createDataFrame(scaling, "feature string, mean double, std double"),
              "bins": artifacts.edges, "woe": artifacts.table, "training_table": training_table(artifacts)}
    for name, table in fitted.items():
        table.write.mode("overwrite").parquet(f"{out}/{name}")
    return spark.read.parquet(f"{out}/training_table")
