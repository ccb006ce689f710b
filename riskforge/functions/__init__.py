"""Column-level helpers: event-time parsing, calendar parts, safe statistics."""

from riskforge.functions.timeparse import calendar_parts, days_between, parse_event_time

__all__ = ["calendar_parts", "days_between", "parse_event_time"]
