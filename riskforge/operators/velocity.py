"""Spending velocity: how often and how much a customer had spent shortly before each transaction.

Event times are whole seconds, so a customer's transactions are first added up by
second; a week then holds at most 604,800 rows, however busy the customer is.
Time is cut into slices of the longest window, and each slice also sees the one
before it: all that its windows reach back to.  No task holds more of a customer.

A window's total is the running total up to its end less that up to its start.
Both grow row by row, where a sliding frame would be summed anew for every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskforge.functions.moments import FRACTION_TYPE
from riskforge.operators.behaviour import KEY

#: Seconds that each window reaches back; the end counts, the start doesn't.
WINDOWS = {"hour": 3_600, "day": 86_400, "week": 604_800}
_SLICE = max(WINDOWS.values())


def spending_velocity(tx: DataFrame) -> DataFrame:
    """Per transaction of ``tx`` (TransactionId, CustomerId, event_time, Value): count and sum over each window.

    A window holds all of the customer's transactions up to the same instant,
    itself included.  Sums are exact; one with an infinite value is infinite.
    """
    value, finite = F.col("Value"), F.abs("Value") < float("inf")
    fits = value.try_cast(FRACTION_TYPE)
    seconds = tx.groupBy(KEY, "event_time").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(fits), F.lit(0)).alias("exact"),
        F.coalesce(F.sum(F.when(finite & fits.isNull(), value)), F.lit(0.0)).alias("large"), F.count_if(~finite).alias("infinite"))
    at = F.unix_seconds("event_time")
    own = F.floor(at / F.lit(_SLICE))
    sliced = (seconds.withColumns({"at": at, "own": own})
              .withColumn("slice", F.explode(F.array(F.col("own"), F.col("own") + 1))))
    in_order = Window.partitionBy(KEY, "slice").orderBy("at")

    def within(measure: str, length: int) -> Column:
        until_now = F.sum(measure).over(in_order.rangeBetween(Window.unboundedPreceding, 0))
        before = F.sum(measure).over(in_order.rangeBetween(Window.unboundedPreceding, -length))
        return until_now - F.coalesce(before, F.lit(0))

    results: list[Column] = []
    for name, length in WINDOWS.items():
        total = within("exact", length).cast("double") + within("large", length)
        results += [within("n", length).alias(f"count_{name}"),
                    F.when(within("infinite", length) > 0, float("inf")).otherwise(total).alias(f"value_{name}")]
    totals = sliced.select(KEY, "event_time", "slice", "own", *results).where("slice = own").drop("slice", "own")
    return tx.select("TransactionId", KEY, "event_time").join(totals, [KEY, "event_time"]).select(
        "TransactionId", KEY, "event_time", *[c for c in totals.columns if c not in (KEY, "event_time")])
