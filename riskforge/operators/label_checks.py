"""How well the proxy label holds: later behaviour of each cluster, and changes from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskforge.functions.moments import total
from riskforge.functions.timeparse import days_between, parse_event_time, utc_date
from riskforge.operators.behaviour import KEY
from riskforge.operators.segments import GIVEN_CENTRES, RFM_COLUMNS, Z_COLUMNS, assign_to_centres
from riskforge.session import reuse


def backtest_labels(labels: DataFrame, later: DataFrame) -> DataFrame:
    """One row per cluster: how many of its customers came back later, what they spent, and frauds.

    Means run over all customers of the cluster; those who stayed away count as 0.
    """
    seen = later.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n"), total(F.col("Value")).alias("spent"),
        F.max((F.col("FraudResult") == 1).cast("int")).alias("fraud"))
    return (labels.join(seen, KEY, "left").groupBy("Cluster", "is_high_risk")
            .agg(F.count(F.lit(1)).alias("customers"), F.count("n").alias("returned"),
                 F.avg(F.coalesce("n", F.lit(0))).alias("later_frequency_mean"),
                 F.avg(F.coalesce("spent", F.lit(0.0))).alias("later_monetary_mean"),
                 F.count_if(F.col("fraud") == 1).alias("fraud_customers"))
            .select("Cluster", "is_high_risk", "customers", "returned",
                    (F.col("returned") / F.col("customers")).alias("returned_share"),
                    "later_frequency_mean", "later_monetary_mean", "fraud_customers"))


def monthly_rfm(transactions: DataFrame) -> DataFrame:
    """(month, CustomerId, Recency, Frequency, Monetary) as known at the end of each month.

    The feed is aggregated once, by customer and month; running sums over a
    customer's months give the rest.  Rows without a valid event time are left out.
    """
    timed = (transactions.select(KEY, "Value", parse_event_time(F.col("TransactionStartTime")).alias("event_time"))
             .where("event_time is not null"))
    parts = reuse(timed.groupBy(KEY, F.trunc(utc_date(F.col("event_time")), "month").alias("month")).agg(
        F.max("event_time").alias("last"), F.count(F.lit(1)).alias("n"),
        total(F.col("Value")).alias("spent")))
    # One row per calendar month: small enough for one window and a broadcast.
    months = (parts.groupBy("month").agg(F.max("last").alias("last"))
              .select("month", F.max("last").over(Window.orderBy("month")).alias("latest")))
    all_months = months.agg(F.collect_set("month")).scalar()
    customers = parts.where(F.col(KEY).isNotNull())
    grid = (customers.groupBy(KEY).agg(F.min("month").alias("first"))
            .withColumn("months", all_months)
            .select(KEY, F.explode(F.filter("months", lambda m: m >= F.col("first"))).alias("month")))
    so_far = Window.partitionBy(KEY).orderBy("month")
    running = grid.join(customers, [KEY, "month"], "left").select(
        KEY, "month", F.max("last").over(so_far).alias("last"),
        F.sum("n").over(so_far).alias("Frequency"), F.sum("spent").over(so_far).alias("spent"))
    return running.join(F.broadcast(months), "month").select(
        "month", KEY, (F.lit(1) + days_between(F.col("latest"), F.col("last"))).alias("Recency"), "Frequency",
        F.coalesce(F.col("spent"), F.lit(0.0)).alias("Monetary"))


def risk_migration(transactions: DataFrame) -> DataFrame:
    """Per month and pair of labels: how many customers moved from the one to the other.

    Each month is scaled, clustered around the fixed centres and labelled by
    itself, from what was known at its end.  ``previous_label`` is -1 for
    customers first seen in the month.
    """
    known = reuse(monthly_rfm(transactions))
    moments = known.groupBy("month").agg(*[
        x for c in RFM_COLUMNS for x in (F.avg(c).alias(f"{c}_mean"), F.stddev_pop(c).alias(f"{c}_std"))])
    scaled = known.join(F.broadcast(moments), "month").withColumns({
        z: F.when(F.col(f"{c}_std") == 0, 0.0).otherwise((F.col(c) - F.col(f"{c}_mean")) / F.col(f"{c}_std"))
        for c, z in zip(RFM_COLUMNS, Z_COLUMNS)})
    members = assign_to_centres(scaled, GIVEN_CENTRES).select("month", KEY, *RFM_COLUMNS, "Cluster")
    risk = F.avg("Recency") - F.avg("Frequency") - F.avg("Monetary")
    flagged = (members.groupBy("month", "Cluster").agg(risk.alias("risk"))
               .groupBy("month").agg(F.min_by("Cluster", F.struct(-F.col("risk"), "Cluster")).alias("flagged_cluster")))
    labelled = members.join(F.broadcast(flagged), "month").withColumn(
        "label", (F.col("Cluster") == F.col("flagged_cluster")).cast("int"))
    before = F.lag("label", 1, -1).over(Window.partitionBy(KEY).orderBy("month"))
    moves = (labelled.withColumn("previous_label", before)
             .groupBy("month", "previous_label", "label", "flagged_cluster").agg(F.count(F.lit(1)).alias("customers")))
    origin = Window.partitionBy("month", "previous_label")
    return moves.select("month", "previous_label", "label", "customers",
                        (F.col("customers") / F.sum("customers").over(origin)).alias("share"), "flagged_cluster")
