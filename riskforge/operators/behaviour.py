"""Per-customer behaviour: snapshot, RFM, summary statistics and category counts.

Every customer table here is one hash aggregation keyed by ``CustomerId``.  All
aggregates are algebraic (count, sum, min, max, mean, variance), so Spark's
partial aggregation combines a hot customer's rows map-side and the shuffle
carries one partial row per customer per task, however skewed the feed is.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskforge.functions.moments import exact_mean, exact_stddev_samp, exact_sum, moment_aggregates, total
from riskforge.functions.timeparse import calendar_parts, days_between, parse_event_time, plus_one_day

KEY = "CustomerId"
CATEGORY_COLUMNS = ["ProviderId", "ProductId", "ProductCategory", "ChannelId", "PricingStrategy"]
CALENDAR_COLUMNS = ["Hour", "Day", "Month", "WeekDay", "DayOfYear"]

# Per-customer statistics of the feature table, in output order.
STAT_SPEC: list[tuple[str, list[str]]] = [
    ("Amount", ["sum", "mean", "std", "min", "max"]),
    ("Value", ["sum", "mean", "std", "min", "max"]),
    ("Hour", ["mean", "std"]),
    ("Day", ["mean", "std"]),
    ("Month", ["mean", "std"]),
    ("WeekDay", ["mean", "std"]),
    ("DayOfYear", ["mean", "std"]),
    ("FraudResult", ["sum", "mean"]),
]
STAT_NAMES = [f"{col}_{stat}" for col, stats in STAT_SPEC for stat in stats]
COUNT_NAME = "Transaction_Count"



def with_calendar(df: DataFrame) -> DataFrame:
    """Append ``event_time`` (if absent) and its five UTC calendar parts."""
    if "event_time" not in df.columns:
        df = df.withColumn("event_time", parse_event_time(F.col("TransactionStartTime")))
    return df.withColumns(calendar_parts(F.col("event_time")))


def time_features(df: DataFrame) -> DataFrame:
    """One row per transaction row with its event time and calendar parts."""
    cal = with_calendar(df)
    return cal.select("TransactionId", "ReceivedAt", "event_time", *CALENDAR_COLUMNS)


def snapshot_date(df: DataFrame) -> DataFrame:
    """One row: the scoring snapshot, 24 hours after the latest event time."""
    times = df.select(parse_event_time(F.col("TransactionStartTime")).alias("event_time"))
    return times.agg(plus_one_day(F.max("event_time")).alias("snapshot"))


def rfm(df: DataFrame) -> DataFrame:
    """Recency (whole days before the snapshot, at least 1), frequency and spend.

    Recency is measured against the latest event time of the whole feed, carried
    in as a scalar subquery instead of a join.  Frequency counts every row;
    Monetary sums ``Value`` exactly (0 when all values are missing), so the
    result does not depend on how rows were partitioned or streamed.
    """
    times = df.select(KEY, "TransactionStartTime", "Value").withColumn(
        "event_time", parse_event_time(F.col("TransactionStartTime")))
    latest = times.select(F.max("event_time")).scalar()
    per_customer = (times.filter(F.col(KEY).isNotNull())
                    .groupBy(KEY)
                    .agg(F.max("event_time").alias("_last"),
                         F.count(F.lit(1)).alias("Frequency"),
                         total(F.col("Value")).alias("Monetary")))
    return per_customer.select(
        KEY,
        (F.lit(1) + days_between(latest, F.col("_last"))).cast("long").alias("Recency"),
        F.col("Frequency").cast("long").alias("Frequency"),
        F.coalesce(F.col("Monetary"), F.lit(0.0)).alias("Monetary"),
    )


INTEGRAL_STAT_COLUMNS = {"Hour", "Day", "Month", "WeekDay", "DayOfYear", "FraudResult"}


def stat_partials() -> list[Column]:
    """Aggregate expressions the statistics are finished from.

    Sums, means and deviations come from exact per-column moments, so identical
    transactions give identical statistics on any partitioning; min and max
    are exact already.
    """
    exprs: list[Column] = []
    for col, stats in STAT_SPEC:
        src = F.col(col)
        if {"sum", "mean", "std"} & set(stats):
            exprs += moment_aggregates(src, f"_{col}", col in INTEGRAL_STAT_COLUMNS, small=col in CALENDAR_COLUMNS)
        if "min" in stats:
            exprs.append(F.min(src.cast("double")).alias(f"_{col}__min"))
        if "max" in stats:
            exprs.append(F.max(src.cast("double")).alias(f"_{col}__max"))
    exprs.append(F.count(F.lit(1)).alias("_rows"))
    return exprs


def stat_results() -> list[Column]:
    """The 22 statistics and ``Transaction_Count`` from :func:`stat_partials`; NULL becomes 0."""
    finish = {"sum": exact_sum, "mean": exact_mean, "std": exact_stddev_samp,
              "min": lambda p: F.col(f"{p}__min"), "max": lambda p: F.col(f"{p}__max")}
    out = []
    for col, stats in STAT_SPEC:
        for stat in stats:
            out.append(F.coalesce(finish[stat](f"_{col}"), F.lit(0.0)).alias(f"{col}_{stat}"))
    out.append(F.col("_rows").cast("double").alias(COUNT_NAME))
    return out


def customer_stats(df: DataFrame) -> DataFrame:
    """Per-customer summary statistics of amounts, values, calendar parts and fraud."""
    cal = with_calendar(df).filter(F.col(KEY).isNotNull())
    return cal.groupBy(KEY).agg(*stat_partials()).select(KEY, *stat_results())


@dataclass(frozen=True)
class Level:
    """One observed level of a category column and its feature name."""

    column: str
    level: str

    @property
    def feature(self) -> str:
        return f"{self.column}_{self.level}"


def _level_text(column: str) -> Column:
    return F.col(column).cast("string")


def levels_long(df: DataFrame) -> DataFrame:
    """(column, level, CustomerId) for every non-null category value."""
    pairs = [F.struct(F.lit(c).alias("column"), _level_text(c).alias("level")) for c in CATEGORY_COLUMNS]
    return (df.select(KEY, F.explode(F.array(*pairs)).alias("_p"))
              .select(KEY, "_p.column", "_p.level")
              .filter(F.col("level").isNotNull()))


def ordered_levels(vocab: DataFrame) -> DataFrame:
    """Order by column (fixed order), then level: numeric for PricingStrategy, else code point."""
    col_rank = F.array_position(F.array(*[F.lit(c) for c in CATEGORY_COLUMNS]), F.col("column"))
    numeric = F.when(F.col("column") == "PricingStrategy", F.col("level").cast("long"))
    return vocab.orderBy(col_rank, numeric.asc_nulls_last(), F.col("level"))


def category_vocabulary(df: DataFrame) -> DataFrame:
    """Observed levels of the five category columns with row and customer counts."""
    long = levels_long(df)
    vocab = (long.groupBy("column", "level")
             .agg(F.count(F.lit(1)).alias("transactions"),
                  F.count_distinct(KEY).alias("customers")))
    return ordered_levels(vocab.select(
        "column", "level", F.concat_ws("_", "column", "level").alias("feature"),
        "transactions", "customers"))


def fit_vocabulary(df: DataFrame) -> list[Level]:
    """The level vocabulary, collected to the driver in feature order.

    Its size is the number of distinct category levels (tens), not the data size.
    """
    combinations = df.select(*CATEGORY_COLUMNS).distinct().withColumn(KEY, F.lit(None))  # far fewer than transactions
    distinct = ordered_levels(levels_long(combinations).select("column", "level").distinct())
    return [Level(r["column"], r["level"]) for r in distinct.collect()]


def category_counts(df: DataFrame) -> DataFrame:
    """(CustomerId, feature, count) for every level a customer has at least once."""
    long = levels_long(df.filter(F.col(KEY).isNotNull()))
    return (long.groupBy(KEY, F.concat_ws("_", "column", "level").alias("feature"))
            .agg(F.count(F.lit(1)).alias("count")))


def level_column(i: int) -> str:
    """Internal column name of the i-th vocabulary level (level text may hold dots)."""
    return f"_lvl{i}"


def customer_feature_columns(df: DataFrame, vocabulary: list[Level]) -> DataFrame:
    """The wide feature table: statistics, one count per level, transaction count.

    One aggregation computes everything: each level count is a conditional count
    inside the same grouped aggregate, so the feed is shuffled once.  Level
    columns carry internal names ``_lvl<i>`` in vocabulary order.
    """
    cal = with_calendar(df).filter(F.col(KEY).isNotNull())
    counts = [F.count_if(_level_text(lv.column) == F.lit(lv.level)).cast("double").alias(level_column(i))
              for i, lv in enumerate(vocabulary)]
    agg = cal.groupBy(KEY).agg(*stat_partials(), *counts)
    results = stat_results()
    return agg.select(KEY, *results[:-1], *[level_column(i) for i in range(len(vocabulary))], results[-1])


def level_map(vocabulary: list[Level], prefix: str = "") -> Column:
    """Map from feature name to the internal level column, in vocabulary order."""
    entries = []
    for i, lv in enumerate(vocabulary):
        entries += [F.lit(lv.feature), F.col(prefix + level_column(i))]
    if not entries:
        return F.create_map().cast("map<string,double>")
    return F.create_map(*entries)


def with_level_map(wide: DataFrame, vocabulary: list[Level]) -> DataFrame:
    """Output layout: statistics, ``level_counts`` map, ``Transaction_Count``."""
    return wide.select(KEY, *STAT_NAMES, level_map(vocabulary).alias("level_counts"), COUNT_NAME)


def customer_features(df: DataFrame, vocabulary: list[Level] | None = None) -> DataFrame:
    """Unscaled per-customer features with a fixed-key ``level_counts`` map.

    With ``vocabulary`` from the history, later batches keep the history's keys:
    unseen levels count nowhere and missing levels hold 0.
    """
    vocab = vocabulary if vocabulary is not None else fit_vocabulary(df)
    return with_level_map(customer_feature_columns(df, vocab), vocab)


def feature_names(vocabulary: list[Level]) -> list[str]:
    """All feature names in feature-table order."""
    return [*STAT_NAMES, *[lv.feature for lv in vocabulary], COUNT_NAME]


def feature_columns(vocabulary: list[Level]) -> list[str]:
    """Physical column names of the wide table, aligned with :func:`feature_names`."""
    return [*STAT_NAMES, *[level_column(i) for i in range(len(vocabulary))], COUNT_NAME]
