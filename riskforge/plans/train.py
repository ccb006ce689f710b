"""Model tuning, evaluation, selection and saving.

Both families are tuned by 5-fold cross-validated exact ROC-AUC on the train
split (all fits of an explicit fold column run in parallel),
refit on all train rows, and evaluated on the test rows.  Logistic regression
is kept only when its test ROC-AUC is strictly higher.  The saved model carries
its scaling and WoE stages, so it scores raw customer features.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from riskforge.operators.behaviour import KEY
from riskforge.operators.metrics import evaluation_row
from riskforge.operators.models import (
    UNLIMITED_DEPTH, PenalisedLogisticRegression, WoeVectorModel, ZScoreMapModel, assemble, random_forest, warn_of_cut_trees, with_risk,
)
from riskforge.operators.sampling import stratified_folds, stratified_split
from riskforge.operators.trees import nested_probabilities, read_trees
from riskforge.plans.training_table import LABEL, WoeArtifacts
from riskforge.session import materialize, reuse, right_size, scratch_path

LR_C = [0.001, 0.01, 0.1, 1.0, 10.0]
LR_MAX_ITER = [100, 200]
RF_TREES = [50, 100]
RF_DEPTH: list[int | None] = [10, 20, None]
RF_MIN_SPLIT = [2, 5]
FOLDS = 5


def model_frame(table: DataFrame, names: list[str], split: DataFrame | None = None) -> DataFrame:
    """CustomerId, label (double), features vector, split and fold (train rows only)."""
    if split is None:
        split = stratified_split(table.select(KEY, LABEL))
    folds = stratified_folds(split).select(KEY, "fold")
    return (table.join(split.select(KEY, "split"), KEY)
            .join(folds, KEY, "left")
            .select(KEY, F.col(LABEL).cast("int").alias(LABEL), F.col(LABEL).cast("double").alias("label"),
                    assemble("features", names), "split", F.coalesce("fold", F.lit(-1)).alias("fold")))


def _evaluator() -> BinaryClassificationEvaluator:
    return BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label",
                                         metricName="areaUnderROC", numBins=0)


def default_parallelism(spark) -> int:
    return max(2, int(spark.sparkContext.defaultParallelism))


def cross_validate(make_estimator, candidates: list, train: DataFrame, parallelism: int | None = None,
                   folds: int = FOLDS) -> list[float]:
    """Mean held-out ROC-AUC of each candidate over the fold column.

    Every (candidate, fold) fit is an independent Spark job chain, so all of
    them are submitted through one thread pool rather than fold after fold:
    small fits are dominated by per-job latency, and running them side by side
    keeps the cluster busy.  All of them filter one cached table by its fold column.
    """
    spark = train.sparkSession
    parallelism = parallelism or default_parallelism(spark)
    train, _ = right_size(train)
    train = train if train.is_cached else reuse(train)
    train.count()
    evaluator = _evaluator()

    def run(task):
        ci, k = task
        model = make_estimator(candidates[ci]).fit(train.filter(F.col("fold") != k))
        return ci, k, float(evaluator.evaluate(model.transform(train.filter(F.col("fold") == k))))

    tasks = [(ci, k) for ci in range(len(candidates)) for k in range(folds)]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = list(pool.map(inheritable_thread_target(run), tasks))
    sums = [0.0] * len(candidates)
    for ci, _, auc in results:
        sums[ci] += auc
    return [v / folds for v in sums]


@dataclass
class GridResult:
    rows: list[tuple]      # candidate values followed by mean_auc
    best_index: int
    model: object          # best candidate refit on all train rows

    @property
    def best_auc(self) -> float:
        return self.rows[self.best_index][-1]


def _best(metrics: list[float]) -> int:
    best = 0
    for i, m in enumerate(metrics):
        if m > metrics[best]:
            best = i
    return best


def _lr(candidate):
    c, max_iter = candidate
    return PenalisedLogisticRegression(featuresCol="features", labelCol="label", C=c, maxIter=max_iter)


def _rf(candidate):
    n, d, s = candidate
    return random_forest(n, d, s, featuresCol="features", labelCol="label")


def grid_search_lr(train: DataFrame, c_values=None, max_iters=None, parallelism: int | None = None,
                   refit: bool = True) -> GridResult:
    """Cross-validated ROC-AUC of each (C, max_iter) candidate, C outer; best refit on all rows."""
    candidates = [(c, it) for c in (c_values or LR_C) for it in (max_iters or LR_MAX_ITER)]
    # Every fit runs to the unique optimum, so candidates sharing C are the same model:
    # cross-validate each distinct C once and report it for each max_iter.
    distinct_c = list(dict.fromkeys(c for c, _ in candidates))
    per_c = dict(zip(distinct_c, cross_validate(_lr, [(c, LR_MAX_ITER[0]) for c in distinct_c], train,
                                                 parallelism)))
    means = [per_c[c] for c, _ in candidates]
    best = _best(means)
    model = _lr(candidates[best]).fit(train) if refit else None
    return GridResult([(*cand, m) for cand, m in zip(candidates, means)], best, model)


def cross_validate_forests(train: DataFrame, trees: list[int], depths: list[int | None], min_splits: list[int],
                           parallelism: int | None = None, folds: int = FOLDS) -> list[float]:
    """Mean held-out ROC-AUC of each forest of the grid, ``trees`` outer and ``min_splits`` fastest.

    For each fold and minimum split size only the largest and deepest forest is
    grown: every other candidate is its first trees, stopped at a smaller depth.
    Each candidate is scored on all held-out rows.
    """
    spark = train.sparkSession
    train, _ = right_size(train)
    train = train if train.is_cached else reuse(train)
    train.count()
    limits = [UNLIMITED_DEPTH if d is None else d for d in depths]
    nested = [(n, d) for n in range(len(trees)) for d in range(len(depths))]

    def run(task):
        min_split, k = task
        path = scratch_path(spark, "forests")
        forest = _rf((max(trees), max(limits), min_split)).fit(train.filter(F.col("fold") != k))
        forest.write().save(path)
        grown = spark.sparkContext.broadcast(read_trees(spark, path))

        def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    scores = nested_probabilities(grown.value, np.stack(batch["x"]), trees, limits)
                    yield pd.DataFrame({"label": batch["label"], "scores": list(scores)})

        held_out = train.filter(F.col("fold") == k).select("label", vector_to_array("features").alias("x"))
        scored = held_out.mapInPandas(score, "label double, scores array<double>").persist()
        aucs = [float(_evaluator().evaluate(scored.select("label", F.col("scores")[i].alias("probability"))))
                for i in range(len(nested))]
        scored.unpersist()
        grown.unpersist()
        return aucs

    tasks = [(s, k) for s in min_splits for k in range(folds)]
    with ThreadPoolExecutor(max_workers=parallelism or default_parallelism(spark)) as pool:
        found = dict(zip(tasks, pool.map(inheritable_thread_target(run), tasks)))
    return [sum(found[s, k][i] for k in range(folds)) / folds for i in range(len(nested)) for s in min_splits]


def grid_search_rf(train: DataFrame, trees=None, depths=None, min_splits=None,
                   parallelism: int | None = None, refit: bool = True) -> GridResult:
    """Cross-validated ROC-AUC of each (trees, depth, min split) candidate, last fastest."""
    trees, depths, min_splits = trees or RF_TREES, depths or RF_DEPTH, min_splits or RF_MIN_SPLIT
    candidates = [(n, d, s) for n in trees for d in depths for s in min_splits]
    means = cross_validate_forests(train, trees, depths, min_splits, parallelism)
    best = _best(means)
    model = _rf(candidates[best]).fit(train) if refit else None
    if model is not None:
        warn_of_cut_trees(model)
    return GridResult([(*cand, m) for cand, m in zip(candidates, means)], best, model)


def scoring_pipeline(artifacts: WoeArtifacts, names: list[str], classifier) -> PipelineModel:
    """Scaling, WoE encoding and classifier as one saveable model over raw features."""
    moments = artifacts.stage.moments_by_name()
    scaler = ZScoreMapModel.from_moments(names, moments, inputCol="raw_features", outputCol="scaled_features")
    encoder = WoeVectorModel.from_fit(artifacts.fit, names, inputCol="scaled_features", outputCol="features")
    return PipelineModel(stages=[scaler, encoder, classifier])


def _params_text(values: dict) -> str:
    return ", ".join(f"{k}={v}" for k, v in values.items())


@dataclass
class TrainingResult:
    metrics: DataFrame
    selected: str
    pipeline: PipelineModel
    lr: GridResult
    rf: GridResult


def train_and_evaluate(table: DataFrame, artifacts: WoeArtifacts, names: list[str],
                       split: DataFrame | None = None, lr_grid: dict | None = None,
                       rf_grid: dict | None = None, parallelism: int | None = None) -> TrainingResult:
    """Tune both families, evaluate on test rows and pick the winner.

    ``names`` are the model's features (keys of the table's ``features`` map).
    """
    frame, _ = right_size(materialize(model_frame(table, names, split), "model_frame"))
    train = reuse(frame.filter(F.col("split") == "train"))
    test = frame.filter(F.col("split") == "test")
    lr = grid_search_lr(train, parallelism=parallelism, **(lr_grid or {}))
    rf = grid_search_rf(train, parallelism=parallelism, **(rf_grid or {}))
    results = []
    for family, grid, keys in (("logistic_regression", lr, ("C", "max_iter")),
                               ("random_forest", rf, ("n_estimators", "max_depth", "min_samples_split"))):
        scored = with_risk(grid.model.transform(test))
        # is_high_risk is the model's class from here on; ``label`` is still the true one.
        metrics = evaluation_row(scored, "label", "is_high_risk", "risk_probability").first()
        params = dict(zip(keys, grid.rows[grid.best_index][:-1]))
        results.append((family, _params_text(params), grid.best_auc, metrics["accuracy"], metrics["precision"],
                        metrics["recall"], metrics["f1"], metrics["roc_auc"]))
    lr_auc, rf_auc = results[0][-1], results[1][-1]
    lr_wins = lr_auc is not None and (rf_auc is None or lr_auc > rf_auc)
    selected = "logistic_regression" if lr_wins else "random_forest"
    rows = [r + (r[0] == selected,) for r in results]
    spark = table.sparkSession
    metrics_df = spark.createDataFrame(
        rows, "model string, params string, cv_auc double, accuracy double, precision double, "
              "recall double, f1 double, roc_auc double, selected boolean")
    winner = lr.model if lr_wins else rf.model
    return TrainingResult(metrics_df, selected, scoring_pipeline(artifacts, names, winner), lr, rf)


def save_training(result: TrainingResult, model_path: str, metrics_path: str) -> None:
    """Save the selected pipeline (replacing any earlier one) and the metrics table."""
    result.pipeline.write().overwrite().save(model_path)
    result.metrics.coalesce(1).write.mode("overwrite").parquet(metrics_path)


def fit_logistic(train: DataFrame, c: float = 1.0):
    """The penalised logistic regression of the given C on the train rows."""
    return PenalisedLogisticRegression(featuresCol="features", labelCol="label", C=c).fit(train)


def coefficient_table(spark, model, names: list[str]) -> DataFrame:
    """term, coefficient: one row per feature plus '(intercept)'."""
    coefs = [float(x) for x in model.coefficients.toArray()]
    rows = list(zip(names, coefs)) + [("(intercept)", float(model.intercept))]
    return spark.createDataFrame(rows, "term string, coefficient double")
