"""Forecast of future purchases from how often, how long and until when each customer bought.

An active customer buys at random times at a constant rate and, after each repeat
purchase, leaves for good with a constant probability.  Over customers, rates are
gamma and probabilities beta distributed.  The four parameters maximise the
likelihood of all customers' histories: each step is one aggregate over the
customer table that returns the likelihood and its slope, five numbers.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import astuple, dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskforge.operators.behaviour import KEY

DAY_SECONDS = 86_400
#: The fit stops when the mean likelihood's slope is below this, or after so many steps.
SLOPE = 1e-9
STEPS = 200
_SERIES_TERMS = 20_000


@dataclass(frozen=True)
class PurchaseModel:
    """Gamma shape and rate (per day) of purchase rates; both shapes of the leaving probabilities."""

    shape: float
    rate: float
    leave: float
    stay: float


def purchase_histories(tx: DataFrame) -> DataFrame:
    """repeat_purchases, last_purchase_days and observed_days of each customer of valid transactions."""
    latest = tx.select(F.unix_micros(F.max("event_time"))).scalar()
    days = lambda later, earlier: (later - earlier) / F.lit(DAY_SECONDS * 1e6)
    seen = tx.groupBy(KEY).agg(F.count(F.lit(1)).alias("n"), F.unix_micros(F.min("event_time")).alias("first"),
                               F.unix_micros(F.max("event_time")).alias("last"))
    return seen.select(KEY, (F.col("n") - 1).alias("repeat_purchases"), days(F.col("last"), F.col("first")).alias("last_purchase_days"),
                       days(latest, F.col("first")).alias("observed_days"))


def _leaving_odds(x: Column, seen: Column, observed: Column, m: PurchaseModel) -> Column:
    """Logarithm of the odds that a customer has left after the last purchase, if there was a repeat."""
    return F.log(F.lit(m.leave) / (m.stay + x - 1)) + (m.shape + x) * F.log((m.rate + observed) / (m.rate + seen))


def _digamma(x: float) -> float:
    """Slope of the logarithm of the gamma function."""
    below = 0.0
    while x < 10:
        below, x = below + 1 / x, x + 1
    return math.log(x) - 1 / (2 * x) - 1 / (12 * x ** 2) + 1 / (120 * x ** 4) - 1 / (252 * x ** 6) - below


def _likelihood(histories: DataFrame, repeats: list[tuple[int, int]], m: PurchaseModel) -> tuple[float, np.ndarray]:
    """Log likelihood of all histories and its slope in each parameter.

    ``repeats`` says how many customers have each number of repeat purchases.
    """
    x, seen, observed = F.col("repeat_purchases"), F.col("last_purchase_days"), F.col("observed_days")
    odds = F.when(x > 0, _leaving_odds(x, seen, observed, m))
    left = F.coalesce(1 / (1 + F.exp(-odds)), F.lit(0.0))
    softplus = F.coalesce(F.greatest(odds, F.lit(0.0)) + F.log1p(F.exp(-F.abs(odds))), F.lit(0.0))
    total, until, since = m.shape + x, m.rate + observed, m.rate + seen
    sums = histories.agg(
        F.sum(softplus - total * F.log(until)), F.sum(left * F.log(until / since) - F.log(until)),
        F.sum(total * (left * (1 / until - 1 / since) - 1 / until)), F.sum(left / m.leave),
        F.sum(F.when(x > 0, -left / (m.stay + x - 1)).otherwise(0.0))).first()
    value, slope = sums[0], np.array(sums[1:], float)
    g, psi, both = math.lgamma, _digamma, m.leave + m.stay
    for k, n in repeats:
        value += n * (g(m.shape + k) - g(m.shape) + m.shape * math.log(m.rate) + g(both) - g(both + k) + g(m.stay + k) - g(m.stay))
        shared = psi(both) - psi(both + k)
        slope += n * np.array([psi(m.shape + k) - psi(m.shape) + math.log(m.rate), m.shape / m.rate, shared, shared + psi(m.stay + k) - psi(m.stay)])
    return value, slope


def _maximise(rise: Callable[[np.ndarray], tuple[float, np.ndarray]], at: np.ndarray) -> np.ndarray:
    """Quasi-Newton ascent with a halved step whenever the value would not rise enough."""
    value, slope = rise(at)
    inverse = np.eye(len(at))
    for _ in range(STEPS):
        if np.abs(slope).max() < SLOPE:
            break
        step = inverse @ slope
        if step @ slope <= 0:
            inverse, step = np.eye(len(at)), slope
        step *= min(1.0, 2 / np.abs(step).max())
        new, new_slope = rise(at + step)
        while not new >= value + 1e-4 * (step @ slope):
            if np.abs(step).max() < 1e-10:  # as high as rounding lets it get
                return at
            step = step / 2
            new, new_slope = rise(at + step)
        change = slope - new_slope
        if (curve := step @ change) > 0:
            turn = np.eye(len(at)) - np.outer(step, change) / curve
            inverse = turn @ inverse @ turn.T + np.outer(step, step) / curve
        at, value, slope = at + step, new, new_slope
    return at


def fit_purchases(histories: DataFrame) -> PurchaseModel:
    """The parameters under which the histories are most likely; keep ``histories``, it is read in every step."""
    # Few numbers: n purchases have room for some sqrt(2n) different counts.
    repeats = [(r[0], r[1]) for r in histories.groupBy("repeat_purchases").count().collect()]
    customers = sum(n for _, n in repeats)
    if not customers:
        raise ValueError("no customer to fit on")

    def rise(logs: np.ndarray) -> tuple[float, np.ndarray]:
        parameters = np.exp(np.clip(logs, -12, 12))
        value, slope = _likelihood(histories, repeats, PurchaseModel(*map(float, parameters)))
        return value / customers, slope * parameters / customers

    return PurchaseModel(*map(float, np.exp(np.clip(_maximise(rise, np.array([0.0, 2.0, 0.0, 1.0])), -12, 12))))


def expected_while_active(x: np.ndarray, observed: np.ndarray, days: float, m: PurchaseModel) -> np.ndarray:
    """Purchases to expect in the next ``days`` from customers who are still active: a hypergeometric series."""
    leave = m.leave if abs(m.leave - 1) > 1e-6 else 1 + 1e-6  # the formula has a gap there, its values don't
    share = days / (m.rate + observed + days)
    a, b, c = leave + m.stay - 1 - m.shape, leave - 1, leave + m.stay + x - 1
    term = total = np.ones(len(x))
    for k in range(_SERIES_TERMS):
        term = term * (a + k) * (b + k) / (c + k) / (k + 1) * share
        total = total + term
        if not len(x) or np.abs(term).max() < 1e-13:
            break
    return c / b * (1 - (1 - share) ** b * total)


def forecast(histories: DataFrame, m: PurchaseModel, days: int = 30) -> DataFrame:
    """``histories`` with probability_active and expected_purchases in the next ``days``."""
    x, seen, observed = F.col("repeat_purchases"), F.col("last_purchase_days"), F.col("observed_days")
    active = F.when(x > 0, 1 / (1 + F.exp(_leaving_odds(x, seen, observed, m)))).otherwise(1.0)

    @F.pandas_udf("double")
    def purchases(count: pd.Series, until: pd.Series) -> pd.Series:
        return pd.Series(expected_while_active(count.to_numpy(float), until.to_numpy(float), days, m))

    return histories.withColumn("probability_active", active).withColumn(
        "expected_purchases", F.col("probability_active") * purchases(x, observed))


def model_table(histories: DataFrame, m: PurchaseModel) -> DataFrame:
    """The fitted parameters as a table of one row."""
    return histories.sparkSession.createDataFrame([astuple(m)], "shape double, rate double, leave double, stay double")
