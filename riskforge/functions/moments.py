"""Order-independent count, sum, mean and sample deviation.

Floating-point sums depend on the order rows are combined, so two customers with
the same transactions could get standard deviations that differ in the last
bit, and land in different quantile bins.  Here the raw sums are exact: integral
columns sum as longs, fractional ones as decimals (ten decimal places, far
beyond money precision).  Mean and variance are then one rounding away from
the exact value, identical for identical inputs on any partitioning.

Squares are exact for values of up to six decimals below 10^12, among them sums
such as 2084.7799999999997 that miss their decimal by rounding alone.  If a
customer has any other value, the usual floating-point deviation is taken instead.
In the same way, sums with a value beyond 10^20, or an infinite one, are
floating-point sums.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FRACTION_TYPE = "decimal(30,10)"
_SQUARED_TYPE = "decimal(18,6)"
_NOISE = 1e-15


def total(x: Column) -> Column:
    """Aggregate: the exact sum of a fractional column as a double, whatever the values' size."""
    fits = x.try_cast(FRACTION_TYPE)
    return F.coalesce(F.when(F.count(fits) == F.count(x), F.try_sum(fits)).cast("double"), F.sum(x.cast("double")))


def moment_aggregates(x: Column, prefix: str, integral: bool, small: bool = False) -> list[Column]:
    """Partial-aggregate friendly count, sums and plain deviation of a column.

    ``__fit`` and ``__exact`` count the values that the exact sums ``__s1`` and ``__s2`` cover.
    ``small`` integers, such as calendar parts, always have exact sums and need no plain deviation.
    """
    if small:
        n, s1, s2 = F.count(x), F.sum(x.cast("long")), F.sum(x.cast("long") * x.cast("long"))
        return [n.alias(f"{prefix}__n"), *_covered(s1, n, f"{prefix}__s1", f"{prefix}__fit"),
                *_covered(s2, n, f"{prefix}__s2", f"{prefix}__exact"),
                s1.cast("double").alias(f"{prefix}__sum"), F.lit(None).cast("double").alias(f"{prefix}__plain")]
    v = x.cast("long") if integral else x.try_cast(FRACTION_TYPE)
    fine = x.cast("long") if integral else x.try_cast(_SQUARED_TYPE)
    off = F.abs(fine.cast("double") - x.cast("double"))
    exact = F.when(off <= F.abs(x.cast("double")) * F.lit(_NOISE), fine)
    plain_sum = F.sum(v).cast("double") if integral else F.sum(x.cast("double"))
    return [F.count(x).alias(f"{prefix}__n"),
            *_covered(F.try_sum(v), F.count(x if integral else v), f"{prefix}__s1", f"{prefix}__fit"),
            *_covered(F.try_sum(exact * exact), F.count(exact), f"{prefix}__s2", f"{prefix}__exact"),
            plain_sum.alias(f"{prefix}__sum"), F.stddev_samp(x.cast("double")).alias(f"{prefix}__plain")]


def _covered(total: Column, count: Column, total_name: str, count_name: str) -> list[Column]:
    """A sum and how many values it covers: none if it grew too large."""
    return [total.alias(total_name), F.when(total.isNotNull(), count).otherwise(F.lit(0)).alias(count_name)]


def merged_moments(prefix: str) -> list[Column]:
    """Aggregate several rows of :func:`moment_aggregates` over parts of the data to the row of the whole.

    Exact sums stay exact; the plain deviation is off by rounding alone.
    """
    n, total, plain = F.col(f"{prefix}__n"), F.col(f"{prefix}__sum"), F.col(f"{prefix}__plain")
    squares = F.sum(F.when(n > 0, total * total / n + F.coalesce(plain * plain * (n - 1), F.lit(0.0))))
    spread = F.greatest(squares - F.sum(total) * F.sum(total) / F.sum(n), F.lit(0.0))
    return [F.sum(n).alias(f"{prefix}__n"),
            *_covered(F.try_sum(f"{prefix}__s1"), F.sum(f"{prefix}__fit"), f"{prefix}__s1", f"{prefix}__fit"),
            *_covered(F.try_sum(f"{prefix}__s2"), F.sum(f"{prefix}__exact"), f"{prefix}__s2", f"{prefix}__exact"),
            F.sum(total).alias(f"{prefix}__sum"),
            F.when(F.sum(n) > 1, F.sqrt(spread / (F.sum(n) - 1))).alias(f"{prefix}__plain")]


def _parts(prefix: str) -> tuple[Column, Column, Column]:
    return F.col(f"{prefix}__n"), F.col(f"{prefix}__s1"), F.col(f"{prefix}__s2")


def exact_sum(prefix: str) -> Column:
    n, s1, _ = _parts(prefix)
    return F.when(n > 0, F.when(F.col(f"{prefix}__fit") == n, s1.cast("double")).otherwise(F.col(f"{prefix}__sum")))


def exact_mean(prefix: str) -> Column:
    return exact_sum(prefix) / F.col(f"{prefix}__n").cast("double")


def exact_stddev_samp(prefix: str) -> Column:
    """Sample standard deviation from exact sums; NULL below two values.

    The numerator n * S2 - S1^2 is formed exactly in decimal arithmetic: with
    twelve decimals, or with six where the sums are too large for that, or else
    in doubles from the exact sums.
    """
    n, s1, s2 = _parts(prefix)

    def numerator(count_type: str, square_type: str, sum_type: str) -> Column:
        total = s1.try_cast(sum_type)
        return F.try_subtract(F.try_multiply(n.try_cast(count_type), s2.try_cast(square_type)), F.try_multiply(total, total))

    s1d, s2d, ndd = s1.cast("double"), s2.cast("double"), n.cast("double")
    best = F.coalesce(numerator("decimal(11,0)", "decimal(26,12)", "decimal(18,6)").cast("double"),
                      numerator("decimal(20,0)", "decimal(38,6)", "decimal(38,10)").cast("double"), ndd * s2d - s1d * s1d)
    var = F.greatest(best, F.lit(0.0)) / (ndd * (ndd - F.lit(1.0)))
    return F.when(n >= 2, F.when(F.col(f"{prefix}__exact") == n, F.coalesce(F.sqrt(var), F.col(f"{prefix}__plain")))
                  .otherwise(F.col(f"{prefix}__plain")))
