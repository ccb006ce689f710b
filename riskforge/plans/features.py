"""The feature stage: customer features, fitted vocabulary and scaling moments.

The fitted stage (level vocabulary plus a mean and population deviation per
feature) is small and lives on the driver; applying it to any batch is one
grouped aggregation followed by a projection.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskforge.operators.behaviour import (
    COUNT_NAME, KEY, STAT_NAMES, Level, customer_feature_columns, feature_columns, feature_names,
    fit_vocabulary, level_map,
)
from riskforge.operators.scaling import apply_moments, fit_moments
from riskforge.session import reuse


@dataclass
class FeatureStage:
    """Fitted vocabulary and z-score moments of the customer feature table."""

    vocabulary: list[Level]
    moments: dict[str, tuple[float, float]]

    @property
    def names(self) -> list[str]:
        return feature_names(self.vocabulary)

    @property
    def columns(self) -> list[str]:
        return feature_columns(self.vocabulary)

    def moments_by_name(self) -> dict[str, tuple[float, float]]:
        return {n: self.moments[c] for n, c in zip(self.names, self.columns)}


def fit_feature_stage(transactions: DataFrame) -> tuple[FeatureStage, DataFrame]:
    """Fit vocabulary and moments; also return the unscaled wide table (kept for reuse)."""
    vocab = fit_vocabulary(transactions)
    wide = reuse(customer_feature_columns(transactions, vocab))
    moments = fit_moments(wide, feature_columns(vocab))
    return FeatureStage(vocab, moments), wide


def scale(wide: DataFrame, stage: FeatureStage) -> DataFrame:
    """Z-score every feature column with the fitted moments (history-constant -> 0)."""
    return apply_moments(wide, stage.moments)


def features_for(transactions: DataFrame, stage: FeatureStage) -> DataFrame:
    """Unscaled wide features of any batch with the fitted vocabulary."""
    return customer_feature_columns(transactions, stage.vocabulary)


def as_output_table(wide: DataFrame, stage: FeatureStage) -> DataFrame:
    """Statistics, ``level_counts`` map and ``Transaction_Count`` per customer."""
    return wide.select(KEY, *STAT_NAMES, level_map(stage.vocabulary).alias("level_counts"), COUNT_NAME)


def customer_feature_table(transactions: DataFrame) -> DataFrame:
    """Per-customer features z-scored over all customers (the training feature stage)."""
    stage, wide = fit_feature_stage(transactions)
    return as_output_table(scale(wide, stage), stage)


def to_long(wide: DataFrame, stage: FeatureStage, ids: list[str]) -> DataFrame:
    """(ids..., feature, value): one row per customer and feature, generated in-task."""
    pairs = [F.struct(F.lit(n).alias("feature"), F.col(c).cast("double").alias("value"))
             for n, c in zip(stage.names, stage.columns)]
    return (wide.select(*ids, F.explode(F.array(*pairs)).alias("_f"))
            .select(*ids, "_f.feature", "_f.value"))


def feature_positions(spark, stage: FeatureStage) -> DataFrame:
    """(feature, position) in feature-table order; as many rows as features."""
    return spark.createDataFrame([(n, i) for i, n in enumerate(stage.names)], "feature string, position int")
