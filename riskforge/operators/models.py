"""Model stages: scaling and WoE encoding as pipeline stages, and the classifiers.

A saved scoring model is a ``PipelineModel`` of three stages:

1. :class:`ZScoreMapModel` z-scores the raw features it needs, read from a
   ``map<string,double>`` column, with the history's means and deviations;
2. :class:`WoeVectorModel` replaces each scaled value by the WoE of its fitted
   bin and assembles the feature vector;
3. the fitted classifier (logistic regression or random forest).

Raw feature names may hold spaces or dots (category levels), which is why the
input is a map rather than columns.  Both custom stages keep their small fitted
state in a JSON param, so they save and load with the pipeline.
"""

from __future__ import annotations

import json
import warnings

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression, RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasInputCol, HasLabelCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskforge.operators.scaling import zscore
from riskforge.operators.woe import WoeFit

SOLVER_MAX_ITER = 500
SOLVER_TOL = 1e-10
UNLIMITED_DEPTH = 30  # MLlib's deepest tree stands in for "no depth limit"


class _HasState(Params):
    state = Param(Params._dummy(), "state", "fitted state as JSON", typeConverter=TypeConverters.toString)

    def _state(self) -> dict:
        return json.loads(self.getOrDefault(self.state))


class ZScoreMapModel(Model, HasInputCol, HasOutputCol, _HasState, DefaultParamsReadable, DefaultParamsWritable):
    """Z-scores named entries of a raw feature map into a map of scaled values."""

    @keyword_only
    def __init__(self, inputCol: str = "raw_features", outputCol: str = "scaled_features", state: str = "{}"):
        super().__init__()
        self._setDefault(inputCol="raw_features", outputCol="scaled_features", state="{}")
        self._set(**self._input_kwargs)

    @classmethod
    def from_moments(cls, names: list[str], moments: dict[str, tuple[float, float]], **kw) -> "ZScoreMapModel":
        state = {"names": names, "mean": [moments[n][0] for n in names], "std": [moments[n][1] for n in names]}
        return cls(state=json.dumps(state), **kw)

    def feature_names(self) -> list[str]:
        return list(self._state()["names"])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        s = self._state()
        raw = F.col(self.getInputCol())
        entries: list[Column] = []
        for name, mean, std in zip(s["names"], s["mean"], s["std"]):
            entries += [F.lit(name), zscore(F.try_element_at(raw, F.lit(name)), mean, std)]
        scaled = F.create_map(*entries) if entries else F.create_map().cast("map<string,double>")
        return dataset.withColumn(self.getOutputCol(), scaled)


class WoeVectorModel(Model, HasInputCol, HasOutputCol, _HasState, DefaultParamsReadable, DefaultParamsWritable):
    """Encodes scaled map entries to their bin's WoE and assembles a vector."""

    @keyword_only
    def __init__(self, inputCol: str = "scaled_features", outputCol: str = "features", state: str = "{}"):
        super().__init__()
        self._setDefault(inputCol="scaled_features", outputCol="features", state="{}")
        self._set(**self._input_kwargs)

    @classmethod
    def from_fit(cls, fit: WoeFit, names: list[str], **kw) -> "WoeVectorModel":
        state = {"names": names, "edges": [fit.edges.get(n, []) for n in names],
                 "woe": [fit.woe.get(n, []) for n in names]}
        return cls(state=json.dumps(state), **kw)

    def woe_fit(self) -> tuple[list[str], WoeFit]:
        s = self._state()
        fit = WoeFit(features=s["names"], edges=dict(zip(s["names"], s["edges"])),
                     woe=dict(zip(s["names"], s["woe"])))
        return s["names"], fit

    def _transform(self, dataset: DataFrame) -> DataFrame:
        names, fit = self.woe_fit()
        scaled = F.col(self.getInputCol())
        values = [fit.encode(n, F.try_element_at(scaled, F.lit(n))) for n in names]
        return dataset.withColumn(self.getOutputCol(), array_to_vector(F.array(*values)))


class FeatureVectorModel(Model, HasInputCol, HasOutputCol, _HasState, DefaultParamsReadable, DefaultParamsWritable):
    """Assembles named entries of a raw feature map into a vector; missing ones count as 0."""

    @keyword_only
    def __init__(self, inputCol: str = "raw_features", outputCol: str = "features", state: str = "{}"):
        super().__init__()
        self._setDefault(inputCol="raw_features", outputCol="features", state="{}")
        self._set(**self._input_kwargs)

    @classmethod
    def of(cls, names: list[str], **kw) -> "FeatureVectorModel":
        return cls(state=json.dumps({"names": names}), **kw)

    def feature_names(self) -> list[str]:
        return list(self._state()["names"])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        raw = F.col(self.getInputCol())
        values = [F.coalesce(F.try_element_at(raw, F.lit(n)), F.lit(0.0)) for n in self.feature_names()]
        return dataset.withColumn(self.getOutputCol(), array_to_vector(F.array(*values)))


def assemble(features_map: str, names: list[str], out: str = "features") -> Column:
    """Vector of the named entries of a WoE feature map, in ``names`` order."""
    return array_to_vector(F.array(*[F.col(features_map)[F.lit(n)] for n in names])).alias(out)


class PenalisedLogisticRegression(Estimator, HasFeaturesCol, HasLabelCol, DefaultParamsReadable, DefaultParamsWritable):
    """L2 logistic regression minimising 0.5 * |w|^2 + C * sum(log-loss).

    MLlib minimises mean log-loss + regParam / 2 * |w|^2, so each fit sets
    ``regParam = 1 / (C * n)`` with n the rows of that fit (a cross-validation
    fold differs in n).  The intercept is not penalised.  The solver runs to a
    tight tolerance so the unique optimum is reached; ``maxIter`` is the grid
    label of the candidate and does not limit it.  A fit that stops at the
    solver's own limit, short of the optimum, warns.
    """

    C = Param(Params._dummy(), "C", "inverse regularisation strength", typeConverter=TypeConverters.toFloat)
    maxIter = Param(Params._dummy(), "maxIter", "iteration budget label", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, featuresCol: str = "features", labelCol: str = "label", C: float = 1.0, maxIter: int = 100):
        super().__init__()
        self._setDefault(featuresCol="features", labelCol="label", C=1.0, maxIter=100)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame):
        n = dataset.count()
        c = self.getOrDefault(self.C)
        limit = max(SOLVER_MAX_ITER, self.getOrDefault(self.maxIter))
        model = LogisticRegression(
            featuresCol=self.getFeaturesCol(), labelCol=self.getLabelCol(),
            regParam=1.0 / (c * max(n, 1)), elasticNetParam=0.0, standardization=False,
            fitIntercept=True, family="binomial", maxIter=limit,
            tol=SOLVER_TOL).fit(dataset)
        if model.summary.totalIterations >= limit:
            warnings.warn(f"logistic regression with C = {c} stopped after {limit} steps, short of its optimum", RuntimeWarning)
        return model


def random_forest(n_estimators: int = 100, max_depth: int | None = 20, min_samples_split: int = 5,
                  seed: int = 42, featuresCol: str = "features", labelCol: str = "label") -> RandomForestClassifier:
    """Gini forest with bootstrap samples and square-root feature sampling.

    A node needs ``min_samples_split`` rows to be split; MLlib instead bounds
    child size, and half of ``min_samples_split``, rounded up, as the smallest
    child keeps smaller nodes whole.  No depth limit maps to MLlib's maximum of 30.
    """
    return RandomForestClassifier(
        featuresCol=featuresCol, labelCol=labelCol, numTrees=n_estimators,
        maxDepth=UNLIMITED_DEPTH if max_depth is None else max_depth,
        minInstancesPerNode=max(1, -(-min_samples_split // 2)), impurity="gini", bootstrap=True,
        featureSubsetStrategy="sqrt", subsamplingRate=1.0, seed=seed, cacheNodeIds=True)


def warn_of_cut_trees(forest: RandomForestClassificationModel) -> None:
    """Warn when a forest without a depth limit has trees as deep as MLlib allows."""
    if forest.getMaxDepth() == UNLIMITED_DEPTH:
        cut = sum(tree.depth >= UNLIMITED_DEPTH for tree in forest.trees)
        if cut:
            warnings.warn(f"{cut} trees reached the depth limit of {UNLIMITED_DEPTH}", RuntimeWarning)


def with_risk(scored: DataFrame, probability: str = "probability") -> DataFrame:
    """Append risk_probability (class-1 probability) and is_high_risk (> 0.5)."""
    p = vector_to_array(F.col(probability))[1]
    return (scored.withColumn("risk_probability", p)
            .withColumn("is_high_risk", (F.col("risk_probability") > 0.5).cast("int")))
