"""Wall-clock (``TIMESTAMP_NTZ``) arithmetic that is independent of the session time zone.

Casts and ``timestampdiff`` convert through the session time zone, which would distort ride
durations around a daylight saving transition. Subtracting two wall-clock timestamps does not.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def midnight(day: date) -> Column:
    """Return the start of ``day`` as a literal that supports predicate pushdown."""
    return F.expr(f"TIMESTAMP_NTZ '{day.isoformat()} 00:00:00'")


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal that supports predicate pushdown."""
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(' ')}'")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, flooring each to a whole second first."""
    origin = midnight(date.min)
    return (end - origin).cast("bigint") - (start - origin).cast("bigint")


def week_start(timestamp: Column) -> Column:
    """Return the date of the Monday on or before ``timestamp``."""
    return F.trunc(timestamp.cast("date"), "week")
