"""Repeatable stratified split and cross-validation folds.

Within each class customers are ordered by the hex MD5 of ``'<seed>:<id>'``,
then by id.  Ranks come from a two-level scheme that never sends a class to one
task: rows are bucketed by the first hex digits of the hash (an order-preserving
prefix), ranked inside their (class, bucket) by a window, and shifted by the
number of rows in earlier buckets.  The offset table has at most
classes x 16^prefix rows, so it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PREFIX_DIGITS = 4


def ordered_ranks(df: DataFrame, key: str, label: str, seed: int = 42,
                  prefix_digits: int = PREFIX_DIGITS) -> DataFrame:
    """Append ``_rank``: 0-based position within the class in (md5, key) order."""
    hashed = (df.withColumn("_h", F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string"))))
                .withColumn("_b", F.substring("_h", 1, prefix_digits)))
    within = Window.partitionBy(label, "_b").orderBy("_h", key)
    ranked = hashed.withColumn("_r", F.row_number().over(within) - 1)
    sizes = hashed.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).select(label, "_b", "_off")
    return (ranked.join(F.broadcast(offsets), [label, "_b"])
            .withColumn("_rank", (F.col("_off") + F.col("_r")).cast("long"))
            .drop("_h", "_b", "_r", "_off"))


def test_quotas(class_counts: dict[int, int], test_share: tuple[int, int] = (1, 5)) -> dict[int, int]:
    """Test seats per class: floors of share * n_c, then the ceil(share * n) remainder
    one each by larger fractional part, ties to the lower class."""
    j, d = test_share
    n = sum(class_counts.values())
    total = -(-n * j // d)
    quotas = {c: (k * j) // d for c, k in class_counts.items()}
    order = sorted(class_counts, key=lambda c: (-((class_counts[c] * j) % d), c))
    for c in order[: max(0, total - sum(quotas.values()))]:
        quotas[c] += 1
    return quotas


def stratified_split(df: DataFrame, key: str = "CustomerId", label: str = "is_high_risk",
                     seed: int = 42) -> DataFrame:
    """Append ``split`` ('test' for the first quota of each class, else 'train') and ``_rank``."""
    counts = {int(r[label]): int(r["n"]) for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = test_quotas(counts)
    quota = F.lit(0)
    for c, q in quotas.items():
        quota = F.when(F.col(label) == F.lit(c), F.lit(q)).otherwise(quota)
    ranked = ordered_ranks(df, key, label, seed)
    return (ranked.withColumn("_quota", quota)
            .withColumn("split", F.when(F.col("_rank") < F.col("_quota"), F.lit("test")).otherwise(F.lit("train"))))


def stratified_folds(split: DataFrame, folds: int = 5) -> DataFrame:
    """Train rows with ``fold``: the k-th train row of its class gets fold k mod ``folds``."""
    return (split.filter(F.col("split") == "train")
            .withColumn("fold", F.pmod(F.col("_rank") - F.col("_quota"), F.lit(folds)).cast("int")))
