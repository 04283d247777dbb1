"""Calendar helpers that do not depend on the session time zone.

Every date in this library is a UTC calendar date. Instead of relying on
``spark.sql.session.timeZone``, dates are derived from the instant itself
(epoch microseconds), and day-range filters on timestamps are written as
half-open instant ranges so that Parquet can push them down.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The default analysis window of the bot reports, inclusive on both ends.
WINDOW_START = dt.date(2024, 10, 30)
WINDOW_END = dt.date(2025, 10, 29)

MICROS_PER_DAY = 86_400_000_000


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def utc_midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def utc_date_from_micros(micros: Column) -> Column:
    """UTC calendar date of an epoch-microsecond count (NULL stays NULL)."""
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return utc_date_from_micros(F.unix_micros(ts))


def month_start(day: Column) -> Column:
    """First day of the calendar month of a date column."""
    return F.trunc(day, "month")


def in_utc_days(ts: Column, start, end) -> Column:
    """``ts`` falls on a UTC day in ``[start, end]``; pushable to Parquet."""
    lo = utc_midnight(as_date(start))
    hi = utc_midnight(as_date(end) + dt.timedelta(days=1))
    return (ts >= F.lit(lo)) & (ts < F.lit(hi))


def micros_in_utc_days(micros: Column, start, end) -> Column:
    """An epoch-microsecond count falls on a UTC day in ``[start, end]``; pushable to Parquet."""
    epoch = dt.date(1970, 1, 1)
    lo = (as_date(start) - epoch).days * MICROS_PER_DAY
    hi = ((as_date(end) - epoch).days + 1) * MICROS_PER_DAY
    return (micros >= F.lit(lo)) & (micros < F.lit(hi))


def effective_end(end, cap_at_today: bool = True, today=None) -> dt.date:
    """Window end, lowered to ``today`` when capping is on."""
    end = as_date(end)
    if not cap_at_today:
        return end
    today = as_date(today) if today is not None else dt.datetime.now(dt.timezone.utc).date()
    return min(end, today)


def day_count(start, end) -> int:
    return (as_date(end) - as_date(start)).days + 1


def check_range(start, end) -> tuple[dt.date, dt.date]:
    """Validate an inclusive day range and return it as dates."""
    start, end = as_date(start), as_date(end)
    if end < start:
        raise ValueError(f"end {end} is before start {start}")
    return start, end
