"""Training tables: labelled customers, fitted bins and WoE, selected features.

The chain is: customer features (one aggregation) -> z-scores -> inner join with
the proxy label -> class counts per feature value -> exact quantile edges -> WoE
table -> IV -> selection -> encoding.  The labelled, scaled population is customer-sized and
read by several jobs, so it is materialised once, and expanded to one row per
feature once: edges, WoE and IV all follow from the counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskforge.operators import segments
from riskforge.operators.behaviour import KEY
from riskforge.operators.binning import equal_width_bin_edges, feature_ranges, quantile_bin_edges
from riskforge.operators.sampling import stratified_split
from riskforge.operators.woe import (
    IV_THRESHOLD, WoeFit, bin_counts, encode_long, information_value, value_counts, woe_from_counts,
)
from riskforge.plans.features import FeatureStage, feature_positions, fit_feature_stage, scale, to_long
from riskforge.session import materialize, reuse

LABEL = "is_high_risk"
LEAKY_FEATURES = ["Transaction_Count", "Value_sum"]


@dataclass
class WoeArtifacts:
    """Everything fitted on one labelled population."""

    stage: FeatureStage
    population: DataFrame  # wide scaled features with the label, one row per customer
    long: DataFrame        # (CustomerId, is_high_risk, feature, value)
    values: DataFrame      # (feature, value, good, bad, rows) of the customers fitted on
    edges: DataFrame       # (feature, edges, bins)
    table: DataFrame       # WoE table
    fit: WoeFit
    names: list[str]

    def selected(self, threshold: float = IV_THRESHOLD) -> list[str]:
        return self.fit.selected(threshold)

    def information_value(self) -> DataFrame:
        spark = self.population.sparkSession
        positions = feature_positions(spark, self.stage).filter(F.col("feature").isin(self.names))
        return information_value(self.table, positions)


def labelled_population(transactions: DataFrame, labels: DataFrame,
                        stage_and_wide: tuple[FeatureStage, DataFrame] | None = None,
                        ) -> tuple[FeatureStage, DataFrame]:
    """Scaled features of customers that carry a label (inner join on CustomerId)."""
    stage, wide = stage_and_wide or fit_feature_stage(transactions)
    scaled = scale(wide, stage)
    population = materialize(scaled.join(labels.select(KEY, LABEL), KEY), "population")
    return stage, population


def fit_woe(stage: FeatureStage, population: DataFrame, names: list[str] | None = None,
            fit_filter=None) -> WoeArtifacts:
    """Fit quantile edges and WoE on the population (optionally on a subset of rows)."""
    names = names or stage.names
    def expand(customers: DataFrame) -> DataFrame:
        return to_long(customers, stage, [KEY, LABEL]).filter(F.col("feature").isin(names))

    fitted_on = population if fit_filter is None else population.join(fit_filter, KEY, "left_semi")
    values = reuse(value_counts(expand(fitted_on), LABEL))
    edges = reuse(quantile_bin_edges(values, rows="rows"))
    table = reuse(woe_from_counts(bin_counts(values, edges.filter(F.col("bins") >= 2))))
    fit = WoeFit.collect(names, edges.filter(F.col("bins") >= 2), table)
    return WoeArtifacts(stage, population, expand(population), values, edges, table, fit, names)


def encoded_map(artifacts: WoeArtifacts, features: list[str]):
    """Map column from each feature name to its WoE, built from literal CASE expressions."""
    cols = dict(zip(artifacts.stage.names, artifacts.stage.columns))
    entries = []
    for name in features:
        entries += [F.lit(name), artifacts.fit.encode(name, F.col(cols[name]))]
    if not entries:
        return F.create_map().cast("map<string,double>")
    return F.create_map(*entries)


def training_table(artifacts: WoeArtifacts, threshold: float = IV_THRESHOLD) -> DataFrame:
    """CustomerId, features (selected name -> WoE), is_high_risk."""
    selected = artifacts.selected(threshold)
    return artifacts.population.select(
        KEY, encoded_map(artifacts, selected).alias("features"), F.col(LABEL).cast("int").alias(LABEL))


def given_centre_artifacts(transactions: DataFrame) -> WoeArtifacts:
    """WoE fit on the repeatable population labelled by the fixed centres."""
    labels = segments.proxy_labels_given_centres(transactions)
    stage, population = labelled_population(transactions, labels)
    return fit_woe(stage, population)


def constant_features(artifacts: WoeArtifacts) -> DataFrame:
    """feature, distinct_values, bins, is_constant over the labelled population."""
    ranges = feature_ranges(artifacts.values)
    return (ranges.join(artifacts.edges.select("feature", "bins"), "feature", "left")
            .select("feature", F.col("distinct_values").cast("long").alias("distinct_values"),
                    F.when(F.col("distinct_values") <= 1, F.lit(0))
                     .otherwise(F.coalesce("bins", F.lit(1))).cast("int").alias("bins"))
            .withColumn("is_constant", (F.col("distinct_values") <= 1) | (F.col("bins") <= 1)))


def equal_width_woe(artifacts: WoeArtifacts) -> DataFrame:
    """WoE table over equal-width bins with each feature's IV repeated on its rows."""
    edges = equal_width_bin_edges(artifacts.values)
    table = woe_from_counts(bin_counts(artifacts.values, edges))
    term = F.when(F.col("woe").isNotNull(), (F.col("dist_good") - F.col("dist_bad")) * F.col("woe"))
    from pyspark.sql import Window
    return table.withColumn("iv", F.coalesce(F.sum(term).over(Window.partitionBy("feature")), F.lit(0.0)))


def woe_encode(artifacts: WoeArtifacts) -> DataFrame:
    """(CustomerId, feature, woe) for every customer and feature."""
    binned = artifacts.edges.filter(F.col("bins") >= 2)
    return encode_long(artifacts.long, binned, artifacts.table)


def selected_features(artifacts: WoeArtifacts, threshold: float = IV_THRESHOLD) -> DataFrame:
    """Variable_Name, Information_Value, position of features with IV above ``threshold``."""
    spark = artifacts.population.sparkSession
    positions = feature_positions(spark, artifacts.stage)
    iv = artifacts.information_value()
    return (iv.join(positions, iv["Variable_Name"] == positions["feature"])
            .filter(F.col("Information_Value") > F.lit(threshold))
            .orderBy("position")
            .select("Variable_Name", "Information_Value", "position"))


def split_population(artifacts: WoeArtifacts) -> DataFrame:
    """Stratified 80/20 split of the labelled population (with internal rank columns)."""
    return stratified_split(artifacts.population.select(KEY, LABEL))


def leak_free_table(artifacts: WoeArtifacts, split: DataFrame,
                    threshold: float = IV_THRESHOLD) -> tuple[DataFrame, WoeArtifacts]:
    """Training table with WoE fitted on train customers only, leaky columns excluded."""
    names = [n for n in artifacts.stage.names if n not in LEAKY_FEATURES]
    train_ids = split.filter(F.col("split") == "train").select(KEY)
    fitted = fit_woe(artifacts.stage, artifacts.population, names, fit_filter=train_ids)
    selected = fitted.selected(threshold)
    table = (fitted.population.join(split.select(KEY, "split"), KEY)
             .select(KEY, "split", encoded_map(fitted, selected).alias("features"),
                     F.col(LABEL).cast("int").alias(LABEL)))
    return table, fitted
