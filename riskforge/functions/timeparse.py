"""Event-time parsing and calendar parts, independent of the session time zone.

The feed writes event time as text in three layouts.  Texts without an offset
get one before they are cast, so the session time zone never shifts a value, and
impossible dates (month 13, 31 February, hour 24) come back NULL instead of being
rolled over.  A cast takes a fraction of the time of parsing by a pattern.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts of the event-time text; \z, unlike $, allows no line break at the end.
#   2025-03-01T02:00:00Z   2025-03-01T02:00:00+03:00   2025-03-01 02:00:00 (UTC)
_LAYOUTS = r"^\d{4}-\d{2}-\d{2}(?:T\d{2}:\d{2}:\d{2}(?:Z|[+-]\d{2}:\d{2})| \d{2}:\d{2}:\d{2})\z"
_NAIVE_LENGTH = 19

_MICROS_PER_DAY = 86_400_000_000


def parse_event_time(text: Column) -> Column:
    """UTC instant (TimestampType) of an event-time text, or NULL when invalid."""
    with_offset = F.when(F.length(text) == _NAIVE_LENGTH, F.concat(text, F.lit("Z"))).otherwise(text)
    return F.when(text.rlike(_LAYOUTS), with_offset).try_cast("timestamp")


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def calendar_parts(ts: Column) -> dict[str, Column]:
    """Hour, Day, Month, WeekDay (Monday = 0) and DayOfYear of an instant, in UTC."""
    day = utc_date(ts)
    micros_in_day = F.pmod(F.unix_micros(ts), F.lit(_MICROS_PER_DAY))
    return {
        "Hour": F.floor(micros_in_day / F.lit(3_600_000_000)).cast("int"),
        "Day": F.dayofmonth(day),
        "Month": F.month(day),
        "WeekDay": F.weekday(day),
        "DayOfYear": F.dayofyear(day),
    }


def days_between(later: Column, earlier: Column) -> Column:
    """Whole 24-hour periods from ``earlier`` to ``later`` (floor), as a long."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(_MICROS_PER_DAY)).cast("long")


def plus_one_day(ts: Column) -> Column:
    """The instant exactly 24 hours after ``ts``."""
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(_MICROS_PER_DAY))
