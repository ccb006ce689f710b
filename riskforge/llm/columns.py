"""Column helpers for text: splitting into words, lower-casing, local names."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word is a run of characters other than ASCII white space.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: A word is a run of digits, letters a-z and characters beyond ASCII.
NOT_ALPHANUMERIC = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays as it is.

    Texts within ASCII take the much faster ``lower``, which does the same there.
    """
    return F.when(text.rlike(r"[^\x00-\x7F]"), F.translate(text, _UPPER, _UPPER.lower())).otherwise(F.lower(text))


def words(text: Column, separators: str = WHITE_SPACE) -> Column:
    """The words of a text in order; null and blank texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    Inside a lambda of an array function a plain column expression is evaluated
    again for every element; a bound variable is not.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def window_hashes(hashes: Column, size: int) -> Column:
    """One hash per run of ``size`` consecutive items; none if there are fewer."""
    def of(items: Column) -> Column:
        at = F.transform(items, lambda x, i: F.xxhash64(x, *[F.get(items, i + j) for j in range(1, size)]))
        return F.slice(at, F.lit(1), F.greatest(F.size(items) - F.lit(size - 1), F.lit(0)))
    return let(hashes, of)


def covered(starts: Column, size: int) -> Column:
    """How many positions lie in a run of ``size`` from any of the sorted, distinct ``starts``."""
    def of(sorted_starts: Column) -> Column:
        gaps = F.transform(sorted_starts, lambda x, i: F.least(
            F.lit(size), F.coalesce(F.get(sorted_starts, i + 1) - x, F.lit(size))))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)
    return let(starts, of)
