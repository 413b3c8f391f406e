"""Time columns that do not depend on the session time zone.

Message times are UTC instants.  Casting a timestamp to a date or truncating it with
``date_trunc`` follows the session zone, so these helpers work on epoch microseconds instead
and give the same answer whatever zone the session runs in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_ZONE = "America/New_York"
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def floor_to(ts: Column | str, seconds: int) -> Column:
    """An instant truncated to a multiple of ``seconds`` since the epoch (UTC hours, minutes...)."""
    step = seconds * MICROS_PER_SECOND
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / F.lit(step)) * F.lit(step))


def wall_time(ts: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """The wall-clock time of an instant in ``zone``, as a timestamp that reads that way in UTC.

    Both instants of the repeated autumn hour map to the same value, so the result is not an
    instant and must never carry a watermark.
    """
    return F.from_utc_timestamp(_col(ts), zone)


def wall_date(ts: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """The calendar date of an instant in ``zone``."""
    return utc_date(wall_time(ts, zone))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds, as a double with microsecond precision."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(MICROS_PER_SECOND))
