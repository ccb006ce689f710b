"""Runnable jobs over a folder of tables stored as ``<folder>/<table>.parquet``.

Each function takes a session and the folder and returns the job's result as a
DataFrame.  Jobs that write (ingest, training, model, scores, stream sinks)
write under ``<spark.checkpoint.dir>/riskforge/<digest of folder>/``.
"""

from __future__ import annotations

import functools
import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskforge.operators import (
    auc_interval, behaviour, explain, ingest, label_checks, levels, monotone, profile, purchases, scorecard, segments, velocity,
)
from riskforge.operators.behaviour import KEY
from riskforge.operators.metrics import confusion_metrics, evaluation_row, roc_auc_table
from riskforge.operators.models import random_forest, with_risk
from riskforge.operators.scoring import score_requests, validate_requests
from riskforge.operators.woe import bin_counts, smoothed_woe
from riskforge.plans import features, jobs, monthly, request_model, train as training, training_table as tt
from riskforge.session import cache_scope, materialize, reuse, right_size, shared_dir
from riskforge.sources.tables import read_score_requests, read_transactions, table_path
from riskforge.streaming import customer_state, requests as request_stream
from riskforge.streaming.customer_table import CustomerTable


def scoped(fn):
    """Run a fitting job inside a cache scope and return its written result.

    The result is written in full under the shared folder, and every table the job kept for reuse is
    released before returning, so a session can run job after job.
    """
    @functools.wraps(fn)
    def run(spark: SparkSession, folder: str) -> DataFrame:
        with cache_scope():
            return materialize(fn(spark, folder), "results", fn.__name__)
    return run


def transactions(spark: SparkSession, folder: str) -> DataFrame:
    return read_transactions(spark, table_path(folder, "transactions"))


def new_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return read_transactions(spark, table_path(folder, "new_transactions"))


def work_dir(spark: SparkSession, folder: str) -> str:
    """Per-input output folder under the shared checkpoint folder."""
    digest = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/riskforge/{digest}"


def _streamed(folder: str, name: str) -> str:
    """A table as a stream's source: matches a single file as well as a folder of part files."""
    return f"{table_path(folder, name)}*"


def _fresh(spark: SparkSession, folder: str, name: str) -> str:
    return f"{work_dir(spark, folder)}/{name}/{uuid.uuid4().hex}"


# ---- ingest and time -------------------------------------------------------

def parse_transaction_time(spark, folder):
    return ingest.parse_transaction_time(transactions(spark, folder))


def time_features(spark, folder):
    return behaviour.time_features(transactions(spark, folder))


def ingest_transactions(spark, folder):
    out = ingest.write_ingest(transactions(spark, folder), f"{work_dir(spark, folder)}/ingest")
    return ingest.read_ingested(spark, out)[0]


def quarantined_transactions(spark, folder):
    return ingest.quarantined_transactions(ingest.classify_current(transactions(spark, folder)))


def _valid(feed):
    """Id, customer, time and value of each transaction that ingest accepts, in its current version."""
    columns = ["TransactionId", "ReceivedAt", KEY, "TransactionStartTime", "Amount", "Value"]
    current = ingest.classify_current(feed.select(*columns)).where(F.size("reasons") == 0)
    return current.select("TransactionId", KEY, "event_time", "Value")


@scoped
def spending_velocity(spark, folder):
    """Spending of each transaction's customer in the hour, day and week up to it, to spot sudden bursts."""
    return velocity.spending_velocity(materialize(_valid(transactions(spark, folder)), "valid"))


@scoped
def purchase_forecast(spark, folder):
    """Expected purchases of every customer in the next 30 days, beside those of the later month; saves the model."""
    valid = materialize(_valid(transactions(spark, folder)), "valid")
    histories, _ = right_size(materialize(purchases.purchase_histories(valid), "histories"))
    histories = reuse(histories)
    model = purchases.fit_purchases(histories)
    purchases.model_table(histories, model).write.mode("overwrite").parquet(f"{work_dir(spark, folder)}/purchase_model")
    since = F.unix_micros("event_time") - F.lit(valid.select(F.unix_micros(F.max("event_time"))).first()[0])
    then = _valid(new_transactions(spark, folder)).where((since > 0) & (since <= 30 * purchases.DAY_SECONDS * 1_000_000))
    bought = then.groupBy(KEY).agg(F.count(F.lit(1)).alias("actual_purchases"))
    return purchases.forecast(histories, model).join(bought, KEY, "left").fillna(0, ["actual_purchases"]).select(
        KEY, "repeat_purchases", "last_purchase_days", "observed_days", "probability_active", "expected_purchases", "actual_purchases")


# ---- customer behaviour ----------------------------------------------------

def snapshot_date(spark, folder):
    return behaviour.snapshot_date(transactions(spark, folder))


def rfm(spark, folder):
    return behaviour.rfm(transactions(spark, folder))


def customer_stats(spark, folder):
    return behaviour.customer_stats(transactions(spark, folder))


def category_vocabulary(spark, folder):
    return behaviour.category_vocabulary(transactions(spark, folder))


def category_counts(spark, folder):
    return behaviour.category_counts(transactions(spark, folder))


@scoped
def canonical_levels(spark, folder):
    """One canonical spelling for each category level; written as ``canonical_levels``."""
    out = f"{work_dir(spark, folder)}/canonical_levels"
    levels.canonical_levels(behaviour.category_vocabulary(transactions(spark, folder))).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


@scoped
def customer_features(spark, folder):
    return behaviour.customer_features(transactions(spark, folder))


@scoped
def customer_features_new(spark, folder):
    vocab = behaviour.fit_vocabulary(transactions(spark, folder))
    return behaviour.customer_features(new_transactions(spark, folder), vocab)


@scoped
def customer_feature_table(spark, folder):
    return features.customer_feature_table(transactions(spark, folder))


# ---- segments and labels ---------------------------------------------------

@scoped
def scaled_rfm(spark, folder):
    return segments.scaled_rfm(transactions(spark, folder))


@scoped
def rfm_kmeans(spark, folder):
    """Fit k-means on scaled RFM; the centres and scaling moments are written with the model."""
    scaled, moments = segments.scale_rfm(segments.labelled_rfm(transactions(spark, folder)))
    centres = segments.fit_kmeans(scaled)
    (segments.centres_table(spark, centres, moments).coalesce(1)
     .write.mode("overwrite").parquet(f"{work_dir(spark, folder)}/kmeans/centres"))
    return segments.kmeans_clusters(scaled, centres)


@scoped
def assign_given_centres(spark, folder):
    return segments.given_centre_members(transactions(spark, folder)).select(KEY, "Cluster", "distance")


@scoped
def cluster_profile(spark, folder):
    return segments.cluster_profile(segments.given_centre_members(transactions(spark, folder)))


@scoped
def riskiest_cluster(spark, folder):
    return segments.riskiest_cluster(segments.cluster_profile(segments.given_centre_members(transactions(spark, folder))))


@scoped
def riskiest_cluster_scaled(spark, folder):
    return segments.riskiest_cluster_scaled(segments.given_centre_members(transactions(spark, folder)))


@scoped
def proxy_label_given_centres(spark, folder):
    return segments.proxy_labels_given_centres(transactions(spark, folder))


@scoped
def target_labels(spark, folder):
    """Proxy labels; the mean RFM of each cluster is written to ``target_labels/cluster_means``."""
    labels, profile, _ = segments.target_labels(transactions(spark, folder))
    profile.orderBy("Cluster").write.mode("overwrite").parquet(f"{work_dir(spark, folder)}/target_labels/cluster_means")
    return labels


@scoped
def proxy_label_backtest(spark, folder):
    """What the customers of each cluster did in the later month."""
    return label_checks.backtest_labels(segments.proxy_labels_given_centres(transactions(spark, folder)),
                                        new_transactions(spark, folder))


@scoped
def risk_migration(spark, folder):
    """Customers moving into and out of the high-risk group, month by month."""
    return label_checks.risk_migration(transactions(spark, folder))


# ---- bins, WoE and IV ------------------------------------------------------

def _artifacts(spark, folder) -> tt.WoeArtifacts:
    return tt.given_centre_artifacts(transactions(spark, folder))


@scoped
def quantile_bin_edges(spark, folder):
    return _artifacts(spark, folder).edges


@scoped
def approx_quantile_bin_edges(spark, folder):
    from riskforge.operators.binning import approx_quantile_bin_edges as approx
    return approx(_artifacts(spark, folder).long)


@scoped
def equal_width_bin_edges(spark, folder):
    from riskforge.operators.binning import equal_width_bin_edges as ew
    return ew(_artifacts(spark, folder).values)


@scoped
def constant_features(spark, folder):
    return tt.constant_features(_artifacts(spark, folder))


@scoped
def woe_table(spark, folder):
    return _artifacts(spark, folder).table


@scoped
def woe_table_equal_width(spark, folder):
    return tt.equal_width_woe(_artifacts(spark, folder))


@scoped
def monotone_woe_table(spark, folder):
    """Bins over which each feature's weight of evidence only rises or only falls."""
    return monotone.monotone_woe_table(_artifacts(spark, folder).values)


@scoped
def woe_smoothed(spark, folder):
    a = _artifacts(spark, folder)
    return smoothed_woe(bin_counts(a.values, a.edges.filter(F.col("bins") >= 2)))


@scoped
def information_value(spark, folder):
    return _artifacts(spark, folder).information_value()


@scoped
def woe_encode(spark, folder):
    return tt.woe_encode(_artifacts(spark, folder))


@scoped
def selected_features(spark, folder):
    return tt.selected_features(_artifacts(spark, folder))


@scoped
def training_table_given_centres(spark, folder):
    return tt.training_table(_artifacts(spark, folder))


@scoped
def monthly_refit(spark, folder):
    """Fit on the history, then bring everything up to date from the stored state and the new month."""
    out = _fresh(spark, folder, "monthly")
    monthly.refit(transactions(spark, folder), f"{out}/history")
    return monthly.refit(new_transactions(spark, folder), f"{out}/month", stored=f"{out}/history")


@scoped
def build_training_table(spark, folder):
    return jobs.build_training_table(transactions(spark, folder), f"{work_dir(spark, folder)}/build").table


@scoped
def leak_free_training_table(spark, folder):
    a = _artifacts(spark, folder)
    table, _ = tt.leak_free_table(a, tt.split_population(a))
    return table


@scoped
def woe_encode_new_customers(spark, folder):
    return jobs.woe_encode_new_customers(transactions(spark, folder), new_transactions(spark, folder))


@scoped
def feature_stability(spark, folder):
    """Drift of each scaled feature from the history to the later month (PSI over history bins)."""
    from riskforge.operators.binning import quantile_bin_edges as edges_of
    from riskforge.operators.stability import population_stability
    history = transactions(spark, folder)
    stage, wide = features.fit_feature_stage(history)
    hist_long = features.to_long(features.scale(wide, stage), stage, [KEY])
    new_wide = features.scale(features.features_for(new_transactions(spark, folder), stage), stage)
    new_long = features.to_long(new_wide, stage, [KEY])
    return population_stability(hist_long, new_long, reuse(edges_of(hist_long)))


# ---- split, metrics, models ------------------------------------------------

@scoped
def stratified_split(spark, folder):
    return tt.split_population(_artifacts(spark, folder)).select(KEY, "is_high_risk", "split")


@scoped
def stratified_folds(spark, folder):
    from riskforge.operators.sampling import stratified_folds as folds
    return folds(tt.split_population(_artifacts(spark, folder))).select(KEY, "is_high_risk", "fold")


@scoped
def score_given_weights(spark, folder):
    scaled = segments.scaled_rfm(transactions(spark, folder))
    margin = -1 + 0.8 * F.col("Recency_z") - 0.5 * F.col("Frequency_z") - 0.5 * F.col("Monetary_z")
    p = 1 / (1 + F.exp(-margin))
    return scaled.select(KEY, p.alias("risk_probability"), (p > 0.5).cast("int").alias("is_high_risk"))


def _given_weight_test_scores(spark, folder):
    a = _artifacts(spark, folder)
    test = tt.split_population(a).filter(F.col("split") == "test").select(KEY, "is_high_risk")
    scores = score_given_weights(spark, folder).select(KEY, F.round("risk_probability", 2).alias("score"))
    return test.join(scores, KEY).withColumn("prediction", (F.col("score") > 0.5).cast("int"))


@scoped
def classification_metrics(spark, folder):
    return confusion_metrics(_given_weight_test_scores(spark, folder), "is_high_risk", "prediction")


@scoped
def roc_auc(spark, folder):
    return roc_auc_table(_given_weight_test_scores(spark, folder), "is_high_risk", "score")


def _given_centre_frame(spark, folder):
    a = _artifacts(spark, folder)
    names = a.selected()
    frame, _ = right_size(materialize(
        training.model_frame(tt.training_table(a), names, tt.split_population(a)), "model_frame"))
    return a, names, frame


@scoped
def logistic_regression_fit(spark, folder):
    _, names, frame = _given_centre_frame(spark, folder)
    model = training.fit_logistic(frame.filter(F.col("split") == "train"), 1.0)
    return training.coefficient_table(spark, model, names)


def _lr_holdout(spark, folder):
    _, names, frame = _given_centre_frame(spark, folder)
    model = training.fit_logistic(frame.filter(F.col("split") == "train"), 1.0)
    scored = with_risk(model.transform(frame.filter(F.col("split") == "test")))
    return scored.select(KEY, F.col("label").cast("int").alias("is_high_risk"), "risk_probability",
                         (F.col("risk_probability") > 0.5).cast("int").alias("prediction"))


@scoped
def predict_holdout(spark, folder):
    return _lr_holdout(spark, folder)


@scoped
def evaluate_lr_holdout(spark, folder):
    return evaluation_row(_lr_holdout(spark, folder), "is_high_risk", "prediction", "risk_probability")


def _forest(train):
    return random_forest(100, 20, 5, featuresCol="features", labelCol="label").fit(train)


@scoped
def random_forest_fit(spark, folder):
    _, names, frame = _given_centre_frame(spark, folder)
    model = _forest(frame.filter(F.col("split") == "train"))
    scored = with_risk(model.transform(frame.filter(F.col("split") == "test")))
    return scored.select(KEY, F.col("label").cast("int").alias("is_high_risk"), "risk_probability",
                         (F.col("risk_probability") > 0.5).cast("int").alias("prediction"))


@scoped
def model_comparison(spark, folder):
    """Whether logistic regression or the forest ranks held-out customers better, on the leak-free table."""
    base = _artifacts(spark, folder)
    split = tt.split_population(base)
    table, fitted = tt.leak_free_table(base, split)
    frame, _ = right_size(materialize(training.model_frame(table.drop("split"), fitted.selected(), split), "model_frame"))
    train, test = frame.filter(F.col("split") == "train"), frame.filter(F.col("split") == "test")
    scored = with_risk(training.fit_logistic(train, 1.0).transform(test)).select("label", "features", F.col("risk_probability").alias("lr"))
    scored = with_risk(_forest(train).transform(scored)).select("label", "lr", F.col("risk_probability").alias("rf"))
    return auc_interval.compare_auc(scored, "label", "lr", "rf")


@scoped
def explained_risk_scores(spark, folder):
    """What every feature adds to the forest's probability for each customer of the later month; saves the forest."""
    artifacts, names, frame = _given_centre_frame(spark, folder)
    path = f"{work_dir(spark, folder)}/explained_forest"
    _forest(frame.filter(F.col("split") == "train")).write().overwrite().save(path)
    later = features.scale(features.features_for(new_transactions(spark, folder), artifacts.stage), artifacts.stage)
    encoded = later.select(KEY, tt.encoded_map(artifacts, names).alias("features"))
    return explain.explain(encoded, explain.read_leaves(spark, path), names).select(
        KEY, "risk_probability", "base_probability", "contributions")


@scoped
def grid_search_lr(spark, folder):
    _, _, frame = _given_centre_frame(spark, folder)
    g = training.grid_search_lr(frame.filter(F.col("split") == "train"))
    rows = [(float(c), int(it), auc, i == g.best_index) for i, (c, it, auc) in enumerate(g.rows)]
    return spark.createDataFrame(rows, "C double, max_iter int, mean_auc double, is_best boolean")


@scoped
def grid_search_rf(spark, folder):
    _, _, frame = _given_centre_frame(spark, folder)
    g = training.grid_search_rf(frame.filter(F.col("split") == "train"))
    rows = [(n, d, s, auc, i == g.best_index) for i, (n, d, s, auc) in enumerate(g.rows)]
    return spark.createDataFrame(
        rows, "n_estimators int, max_depth int, min_samples_split int, mean_auc double, is_best boolean")


def model_path(spark, folder) -> str:
    return f"{work_dir(spark, folder)}/train/model"


def saved_model(spark, folder) -> PipelineModel:
    """The model saved by :func:`train_and_evaluate`, trained first only if none was ever saved.

    A model that exists but can't be read raises its error and is left as it is.
    """
    path = model_path(spark, folder)
    try:
        spark.read.text(f"{path}/metadata")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        jobs.train(transactions(spark, folder), f"{work_dir(spark, folder)}/train")
    return PipelineModel.load(path)


@scoped
def train_and_evaluate(spark, folder):
    jobs.train(transactions(spark, folder), f"{work_dir(spark, folder)}/train")
    return spark.read.parquet(f"{work_dir(spark, folder)}/train/metrics")


@scoped
def train_leak_free(spark, folder):
    result = jobs.train_leak_free(transactions(spark, folder), f"{work_dir(spark, folder)}/train_leak_free")
    return result.metrics


# ---- scoring ---------------------------------------------------------------

def validate_score_requests(spark, folder):
    return validate_requests(read_score_requests(spark, table_path(folder, "score_requests")))


@scoped
def score_request_batch(spark, folder):
    """Score requests with the saved model; without one, every request gets an error row."""
    return score_requests(read_score_requests(spark, table_path(folder, "score_requests")), model_path(spark, folder))


def score_request_stream(spark, folder):
    sink = _fresh(spark, folder, "request_scores")
    query = request_stream.start_request_scoring(
        spark, _streamed(folder, "score_requests"), model_path(spark, folder), sink, f"{sink}_checkpoint")
    query.awaitTermination()
    return request_stream.read_scored(spark, sink)


@scoped
def score_all_customers(spark, folder):
    return jobs.score_customers(transactions(spark, folder), saved_model(spark, folder),
                                out_path=f"{work_dir(spark, folder)}/scores/all_customers")


@scoped
def score_new_customers(spark, folder):
    return jobs.score_new_customers(transactions(spark, folder), new_transactions(spark, folder),
                                    saved_model(spark, folder),
                                    out_path=f"{work_dir(spark, folder)}/scores/new_customers")


@scoped
def credit_scores(spark, folder):
    """Points of the later month's customers; the scorecard and the scores are written as tables."""
    artifacts, names, frame = _given_centre_frame(spark, folder)
    model = training.fit_logistic(frame.filter(F.col("split") == "train"), 1.0)
    coefficients = dict(zip(names, (float(c) for c in model.coefficients.toArray())))
    later = features.scale(features.features_for(new_transactions(spark, folder), artifacts.stage), artifacts.stage)
    encoded = later.select(KEY, tt.encoded_map(artifacts, names).alias("features"))
    out = f"{work_dir(spark, folder)}/credit_scores"
    scorecard.scorecard(spark, artifacts.fit, coefficients).coalesce(1).write.mode("overwrite").parquet(f"{out}/scorecard")
    scorecard.credit_scores(encoded, coefficients, float(model.intercept)).write.mode("overwrite").parquet(f"{out}/scores")
    return spark.read.parquet(f"{out}/scores")


@scoped
def request_model_scores(spark, folder):
    """Fit and save the model over the request's own fields, then score every request with it."""
    path = request_model.fit_request_model(transactions(spark, folder), f"{work_dir(spark, folder)}/request_model")
    requests = read_score_requests(spark, table_path(folder, "score_requests"))
    return score_requests(requests, path).select("request_id", "is_high_risk", "risk_probability", "error")


# ---- streams ---------------------------------------------------------------

def rfm_stream(spark, folder):
    state = _fresh(spark, folder, "rfm_state")
    q = customer_state.start_rfm_stream(spark, _streamed(folder, "transactions"), state, f"{state}_checkpoint")
    q.awaitTermination()
    return customer_state.current_rfm(spark, state)


def customer_stats_stream(spark, folder):
    state = _fresh(spark, folder, "stats_state")
    q = customer_state.start_stats_stream(spark, _streamed(folder, "transactions"), state, f"{state}_checkpoint")
    q.awaitTermination()
    return customer_state.current_stats(spark, state)


def customer_state_compaction(spark, folder):
    """Run both customer streams over the feed and fold their versions into one current table."""
    table = CustomerTable(spark, _streamed(folder, "transactions"), _fresh(spark, folder, "customer_table"))
    table.start()
    table.await_end()
    table.fold()
    table.close()
    return table.read()


# ---- profile ---------------------------------------------------------------

def preview(spark, folder):
    return profile.preview(transactions(spark, folder))


def column_overview(spark, folder):
    return profile.column_overview(transactions(spark, folder))


def missing_percent(spark, folder):
    return profile.missing_percent(transactions(spark, folder))


@scoped
def numeric_describe(spark, folder):
    # One file keeps the order of the few rows.
    return profile.numeric_describe(transactions(spark, folder)).coalesce(1)


def approx_numeric_describe(spark, folder):
    return profile.approx_numeric_describe(transactions(spark, folder))


def histogram(spark, folder):
    return profile.histogram(transactions(spark, folder))


def density_curve(spark, folder):
    return profile.density_curve(transactions(spark, folder))


@scoped
def box_stats(spark, folder):
    return profile.box_stats(transactions(spark, folder))


@scoped
def approx_box_stats(spark, folder):
    return profile.approx_box_stats(transactions(spark, folder))


@scoped
def box_outliers(spark, folder):
    return profile.box_outliers(transactions(spark, folder))


def correlation_matrix(spark, folder):
    return profile.correlation_matrix(transactions(spark, folder))


@scoped
def profile_report(spark, folder):
    """Run every profile section once and write each under the work folder."""
    tx = transactions(spark, folder)
    out = f"{work_dir(spark, folder)}/profile"
    sections = {
        "preview": profile.preview(tx), "column_overview": profile.column_overview(tx),
        "missing_percent": profile.missing_percent(tx), "numeric_describe": profile.numeric_describe(tx),
        "histogram": profile.histogram(tx), "density_curve": profile.density_curve(tx),
        "box_stats": profile.box_stats(tx), "correlation_matrix": profile.correlation_matrix(tx),
    }
    rows = []
    for name, df in sections.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
        rows.append((name, spark.read.parquet(f"{out}/{name}").count(), f"{out}/{name}"))
    return spark.createDataFrame(rows, "section string, rows bigint, path string")
