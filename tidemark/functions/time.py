"""Time conversions that do not depend on the session time zone.

Change events carry epoch milliseconds; history boundaries are UTC instants.
Day and hour buckets are computed from epoch arithmetic so that results are
the same whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_US_PER_HOUR = 3_600_000_000
_US_PER_DAY = 86_400_000_000
LAST_MS = (2 ** 63 - 1) // 1000


def has_timestamp(ms: Column) -> Column:
    """Whether epoch milliseconds fit a TIMESTAMP, which counts microseconds in 64 bits."""
    return ms.between(-LAST_MS, LAST_MS)


def ms_to_ts(ms: Column) -> Column:
    """Epoch milliseconds to a TIMESTAMP, kept to the millisecond; null for times that do not fit one."""
    return F.timestamp_millis(F.when(has_timestamp(ms), ms))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_US_PER_DAY)).cast("int"))


def utc_day_of_ms(ms: Column) -> Column:
    """UTC calendar date of epoch milliseconds."""
    return F.date_from_unix_date(F.floor(ms / F.lit(86_400_000)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour holding an instant."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(_US_PER_HOUR)))


def utc_hour_of_ms(ms: Column) -> Column:
    """Start of the UTC hour holding epoch milliseconds."""
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(3_600_000)))


def utc(y: int, m: int, d: int, hh: int = 0, mm: int = 0, ss: int = 0) -> datetime:
    """A UTC instant as an aware ``datetime``, safe to pass to ``F.lit``."""
    return datetime(y, m, d, hh, mm, ss, tzinfo=timezone.utc)


def instant(t: datetime | str) -> Column:
    """A literal instant; strings are read as ISO times in UTC."""
    if isinstance(t, str):
        t = datetime.fromisoformat(t)
    if t.tzinfo is None:
        t = t.replace(tzinfo=timezone.utc)
    us = int(t.timestamp()) * 1_000_000 + t.microsecond
    return F.timestamp_micros(F.lit(us))


def epoch_ms(t: datetime) -> int:
    """Epoch milliseconds of a datetime (naive means UTC)."""
    if t.tzinfo is None:
        t = t.replace(tzinfo=timezone.utc)
    return int(t.timestamp() * 1000)


def day_number(d: date) -> int:
    """Days since 1970-01-01."""
    return (d - date(1970, 1, 1)).days
