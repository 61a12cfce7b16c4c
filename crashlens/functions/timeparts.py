"""Calendar parts of UTC instants, independent of the session time zone.

Report times are instants. Reading their day, hour or month through Spark's
session time zone would make results depend on a setting, so these helpers
derive them from microseconds since the Unix epoch instead.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR

# Weekly windows of crash time start on this Monday.
WEEK_ORIGIN = datetime(2024, 1, 1, tzinfo=timezone.utc)


def _micros(ts: str | Column) -> Column:
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def utc_date(ts: str | Column) -> Column:
    """Calendar date of the instant in UTC."""
    return F.date_from_unix_date(F.floor(_micros(ts) / _MICROS_PER_DAY).cast("int"))


def utc_month(ts: str | Column) -> Column:
    """'YYYY-MM' of the instant in UTC."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def utc_hour(ts: str | Column) -> Column:
    return F.pmod(F.floor(_micros(ts) / _MICROS_PER_HOUR), F.lit(24)).cast("int")


def utc_iso_weekday(ts: str | Column) -> Column:
    """1 = Monday ... 7 = Sunday; 1970-01-01 was a Thursday."""
    days = F.floor(_micros(ts) / _MICROS_PER_DAY)
    return (F.pmod(days + 3, F.lit(7)) + 1).cast("int")


def hours_between(later: str | Column, earlier: str | Column) -> Column:
    """(later - earlier) in hours, as a double."""
    return (_micros(later) - _micros(earlier)) / F.lit(float(_MICROS_PER_HOUR))


def is_late(received: str | Column, happened: str | Column, hours: int = 720) -> Column:
    """Arrived more than ``hours`` after the event."""
    return (_micros(received) - _micros(happened)) > F.lit(hours * _MICROS_PER_HOUR)


def window_start(ts: str | Column, days: int = 7, origin: datetime = WEEK_ORIGIN) -> Column:
    """Start of the ``days``-long window holding ``ts``, windows aligned to ``origin``."""
    span = days * _MICROS_PER_DAY
    origin_us = int(origin.timestamp()) * 1_000_000
    start = F.floor((_micros(ts) - F.lit(origin_us)) / F.lit(span)) * F.lit(span) + F.lit(origin_us)
    return F.timestamp_micros(start.cast("long"))


def window_offset(days: int = 7, origin: datetime = WEEK_ORIGIN) -> str:
    """``startTime`` for ``F.window`` so its windows align to ``origin``."""
    epoch_days = int(origin.timestamp()) // 86_400
    return f"{epoch_days % days} days"
