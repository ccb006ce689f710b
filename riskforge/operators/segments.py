"""Customer segments and the proxy default label.

Customers are clustered on z-scored recency, frequency and spend; the cluster
with the highest raw ``Recency - Frequency - Monetary`` mean is flagged as the
high-risk segment.  The flagged id is decided once, at fit time.
"""

from __future__ import annotations

import warnings

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskforge.operators.behaviour import KEY, rfm
from riskforge.operators.scaling import fit_moments, zscore
from riskforge.session import reuse

RFM_COLUMNS = ["Recency", "Frequency", "Monetary"]
Z_COLUMNS = ["Recency_z", "Frequency_z", "Monetary_z"]

# The fixed stand-in centres in (Recency_z, Frequency_z, Monetary_z), by cluster id.
GIVEN_CENTRES = [(1.5, -1.0, -1.0), (0.0, -0.5, -0.5), (-0.3, 1.0, 1.0)]


def labelled_rfm(df: DataFrame) -> DataFrame:
    """RFM of customers with a valid event time (the clustering population).

    Kept for reuse: the moments, the clustering and the labels all read it.
    """
    return reuse(rfm(df).filter(F.col("Recency").isNotNull()))


def scale_rfm(rfm_df: DataFrame) -> tuple[DataFrame, dict[str, tuple[float, float]]]:
    """Append Recency_z, Frequency_z, Monetary_z (population z-scores) to an RFM table."""
    moments = fit_moments(rfm_df, RFM_COLUMNS)
    return rfm_df.withColumns(
        {z: zscore(F.col(c), *moments[c]) for c, z in zip(RFM_COLUMNS, Z_COLUMNS)}), moments


def scaled_rfm(df: DataFrame) -> DataFrame:
    """CustomerId with its three z-scored RFM values."""
    scaled, _ = scale_rfm(labelled_rfm(df))
    return scaled.select(KEY, *Z_COLUMNS)


def squared_distance(centre: tuple[float, float, float]) -> Column:
    return sum(((F.col(z) - F.lit(float(c))) ** 2 for z, c in zip(Z_COLUMNS, centre)), F.lit(0.0))


def assign_to_centres(scaled: DataFrame, centres: list[tuple[float, float, float]]) -> DataFrame:
    """Nearest centre by squared Euclidean distance, ties to the lowest id.

    A pure projection: the centres are literals, so no shuffle or join.
    """
    dists = [squared_distance(c) for c in centres]
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    cluster = F.lit(len(centres) - 1)
    for i in range(len(centres) - 2, -1, -1):
        cluster = F.when(dists[i] == best, F.lit(i)).otherwise(cluster)
    return scaled.withColumn("distance", best).withColumn("Cluster", cluster.cast("int"))


def _member_means(assigned: DataFrame) -> list[tuple[float, float, float]]:
    rows = (assigned.groupBy("Cluster").agg(*[F.avg(z).alias(z) for z in Z_COLUMNS])
            .orderBy("Cluster").collect())
    return [tuple(r[z] for z in Z_COLUMNS) for r in rows]


def fit_kmeans(scaled: DataFrame, k: int = 3, seed: int = 42, max_iter: int = 300,
               layout_partitions: int | None = None) -> list[tuple[float, float, float]]:
    """Fit k-means on the z-scored RFM points and return centres at a fixed point.

    The input is laid out by a fixed hash partitioning and sorted by customer
    first, so the seeded k-means|| initialisation does not depend on how the
    feed happened to be split into files.  MLlib runs Lloyd iterations until no
    centre moves; a final check re-assigns and re-averages until every centre is
    the mean of its members, then centres are numbered in ascending order.  Both
    together take at most ``max_iter`` rounds; centres that still move then are
    returned with a warning.
    """
    spark = scaled.sparkSession
    parts = layout_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    points = (scaled.select(KEY, *Z_COLUMNS)
              .repartition(parts, KEY).sortWithinPartitions(KEY))
    vec = VectorAssembler(inputCols=Z_COLUMNS, outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, initMode="k-means||",
                   distanceMeasure="euclidean").fit(vec)
    centres = sorted(tuple(float(x) for x in c) for c in model.clusterCenters())
    rounds = model.summary.numIter
    while True:
        assigned = assign_to_centres(scaled, centres)
        means = sorted(_member_means(assigned))
        if len(means) == len(centres) and all(
                abs(a - b) <= 1e-12 * max(1.0, abs(a)) for m, c in zip(means, centres) for a, b in zip(m, c)):
            return means
        if rounds >= max_iter:
            warnings.warn(f"k-means stopped after {max_iter} rounds while centres still moved", RuntimeWarning)
            return centres
        centres, rounds = means, rounds + 1


def centres_table(spark, centres: list[tuple[float, float, float]],
                  moments: dict[str, tuple[float, float]] | None = None) -> DataFrame:
    """The fitted model as a small table: one row per cluster with its centre,
    and the RFM scaling moments it was fitted in."""
    moments = moments or {}
    rows = [(i, *c, *[v for col in RFM_COLUMNS for v in moments.get(col, (None, None))])
            for i, c in enumerate(centres)]
    schema = ("Cluster int, Recency_z double, Frequency_z double, Monetary_z double, "
              + ", ".join(f"{c}_mean double, {c}_std double" for c in RFM_COLUMNS))
    return spark.createDataFrame(rows, schema)


def kmeans_clusters(scaled: DataFrame, centres: list[tuple[float, float, float]]) -> DataFrame:
    """CustomerId, Cluster and squared distance to the cluster's centre."""
    return assign_to_centres(scaled, centres).select(KEY, "Cluster", "distance")


def cluster_profile(members: DataFrame) -> DataFrame:
    """Member count and mean raw R, F, M per cluster, with RiskScore = R - F - M."""
    prof = members.groupBy("Cluster").agg(
        F.count(F.lit(1)).alias("customers"),
        *[F.avg(F.col(c).cast("double")).alias(f"{c}_mean") for c in RFM_COLUMNS])
    return prof.withColumn(
        "RiskScore", F.col("Recency_mean") - F.col("Frequency_mean") - F.col("Monetary_mean"))


def riskiest_cluster(profile: DataFrame) -> DataFrame:
    """The cluster with the highest RiskScore, ties to the lowest id (one row)."""
    return (profile.orderBy(F.desc("RiskScore"), F.asc("Cluster")).limit(1)
            .select("Cluster", "RiskScore"))


def riskiest_cluster_scaled(members: DataFrame) -> DataFrame:
    """Clusters ranked on z-scored means, so R, F and M weigh equally."""
    prof = members.groupBy("Cluster").agg(
        F.count(F.lit(1)).alias("customers"),
        (F.avg("Recency_z") - F.avg("Frequency_z") - F.avg("Monetary_z")).alias("RiskScore_z"))
    rows = prof.orderBy(F.desc("RiskScore_z"), F.asc("Cluster")).select("Cluster").limit(1).collect()
    top = rows[0]["Cluster"] if rows else -1
    return prof.withColumn("riskiest", F.col("Cluster") == F.lit(top))


def freeze_risky_cluster(profile: DataFrame) -> int:
    """The flagged cluster id, decided once from the fitted profile."""
    rows = riskiest_cluster(profile).collect()
    return int(rows[0]["Cluster"]) if rows else -1


def label_customers(members: DataFrame, risky: int) -> DataFrame:
    """CustomerId, raw RFM, Cluster and is_high_risk (1 for the frozen risky cluster)."""
    return members.select(
        KEY, "Recency", "Frequency", "Monetary", "Cluster",
        (F.col("Cluster") == F.lit(risky)).cast("int").alias("is_high_risk"))


def given_centre_members(df: DataFrame) -> DataFrame:
    """Scaled RFM population assigned to the fixed stand-in centres."""
    scaled, _ = scale_rfm(labelled_rfm(df))
    return assign_to_centres(scaled, GIVEN_CENTRES)


def proxy_labels_given_centres(df: DataFrame) -> DataFrame:
    """Proxy label from the fixed centres (repeatable stand-in for a k-means fit)."""
    return _labels(given_centre_members(df))


def proxy_labels_of_rfm(rfm_df: DataFrame) -> DataFrame:
    """The same labels from an RFM table instead of transactions."""
    scaled, _ = scale_rfm(reuse(rfm_df.filter(F.col("Recency").isNotNull())))
    return _labels(assign_to_centres(scaled, GIVEN_CENTRES))


def _labels(members: DataFrame) -> DataFrame:
    risky = freeze_risky_cluster(cluster_profile(members))
    return label_customers(members, risky)


def target_labels(df: DataFrame, seed: int = 42) -> tuple[DataFrame, DataFrame, int]:
    """Proxy label from a k-means fit: (labels, cluster profile, flagged cluster)."""
    scaled, _ = scale_rfm(labelled_rfm(df))
    centres = fit_kmeans(scaled, seed=seed)
    members = assign_to_centres(scaled, centres)
    profile = cluster_profile(members)
    risky = freeze_risky_cluster(profile)
    return label_customers(members, risky), profile, risky
