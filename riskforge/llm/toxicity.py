"""Toxicity: a linear classifier on character n-grams scaled by naive Bayes ratios.

A text's features are the distinct character n-grams in it, hashed to a fixed
number of buckets.  Each is scaled by the log ratio of its frequency in toxic
and in other labelled texts, and a logistic regression is fitted on the scaled
features.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIZES = (4, 5)
BUCKET_BITS = 19
#: Labelled texts that the model learns from: the first by hashed id.
MAX_LABELLED = 20_000
#: Buckets that the regression uses: those whose frequencies differ most clearly between the classes.
MAX_FEATURES = 4_096
#: An n-gram must be in so many toxic or other texts to count.
MIN_TEXTS = 5
REGULARISATION = 0.01

_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1], np.uint32)


def buckets(text: str | None) -> np.ndarray:
    """The bucket of every character n-gram of a lower-cased text, with repeats.

    N-grams are runs of UTF-8 bytes, with a space before and after the text.
    """
    raw = np.frombuffer(f" {(text or '').lower()} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    out = []
    for size in SIZES:
        n = max(len(raw) - size + 1, 0)
        mixed = np.full(n, size, np.uint32)
        for j in range(size):
            mixed = (mixed + raw[j:j + n]) * _MULTIPLIERS[j]
            mixed ^= mixed >> np.uint32(15)
        out.append(mixed >> np.uint32(32 - BUCKET_BITS))
    return np.concatenate(out)


def train(docs: DataFrame, labels: DataFrame, limit: int = MAX_LABELLED) -> tuple[np.ndarray, float]:
    """Weight of each bucket and the intercept, from at most ``limit`` labelled texts.

    ``labels`` holds doc_id and toxic (0 or 1); null labels are ignored and a
    text with several labels counts as toxic if one says so.  Without texts of
    both classes all weights are 0 and every score is the share of toxic labels.
    """
    chosen = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"toxic": b["toxic"], "found": [np.unique(buckets(t)).astype(np.int32) for t in b["text"]]})

    texts = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .mapInPandas(features, "toxic double, found array<int>").checkpoint())
    totals = {r.toxic: r.n for r in texts.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic, other = totals.get(1.0, 0), totals.get(0.0, 0)
    weights = np.zeros(1 << BUCKET_BITS, np.float32)
    if not toxic or not other:
        share = (toxic + 0.5) / (toxic + other + 1)
        return weights, float(np.log(share / (1 - share)))

    p, q = (F.col("yes") + 1) / (toxic + 2), (F.col("no") + 1) / (other + 2)
    clear = F.abs(p - q) / F.sqrt(p * (1 - p) / toxic + q * (1 - q) / other)
    kept = (texts.select("toxic", F.explode("found").alias("bucket")).groupBy("bucket")
            .agg(F.sum("toxic").alias("yes"), F.sum(1 - F.col("toxic")).alias("no"))
            .where(F.greatest("yes", "no") >= MIN_TEXTS)
            .select("bucket", F.log(p / q).alias("ratio"), clear.alias("clear"))
            .orderBy(F.desc("clear"), "bucket").limit(MAX_FEATURES).toPandas())
    place = {int(b): (i, r) for i, (b, r) in enumerate(zip(kept["bucket"], kept["ratio"]))}
    size = max(len(place), 1)
    vector = F.udf(lambda found: Vectors.sparse(size, sorted(place[b] for b in found if b in place)), VectorUDT())
    # Both classes weigh the same, however rare toxic texts are.
    weight = F.when(F.col("toxic") == 1, (toxic + other) / (2 * toxic)).otherwise((toxic + other) / (2 * other))
    rows = (texts.select(F.col("toxic").alias("label"), weight.alias("weight"), vector("found").alias("features"))
            .repartition(8).persist())
    model = LogisticRegression(regParam=REGULARISATION, standardization=False, maxIter=60, weightCol="weight").fit(rows)
    rows.unpersist()
    weights[kept["bucket"]] = model.coefficients.toArray()[:len(kept)] * kept["ratio"]
    return weights, float(model.intercept)


def score(docs: DataFrame, model: tuple[np.ndarray, float], column: str = "toxicity") -> DataFrame:
    """``docs`` with ``column``, the probability from 0 to 1 that each whole text is toxic.

    Null and empty texts have no n-gram but the blank ones and score near the
    share of toxic texts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # as large as the buckets, 2 MB

    @F.pandas_udf("double")
    def probability(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights, intercept = shared.value
        used = weights != 0
        for part in texts:
            sums = []
            for text in part:
                found = buckets(text)
                sums.append(weights[np.unique(found[used[found]])].sum(dtype=np.float64))
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.array(sums, np.float64) + intercept, -500, 500))))

    return docs.withColumn(column, probability("text"))
