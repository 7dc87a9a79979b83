"""Calendar periods computed in UTC, independent of the session time zone.

Timestamps are instants; these helpers work on their epoch microseconds so a
job gives the same days and weeks whatever ``spark.sql.session.timeZone`` is.
A period includes its start and excludes its end.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
MICROS_PER_WEEK = 7 * MICROS_PER_DAY
# 1970-01-01 was a Thursday; the first Monday 07:00 after it is 4 days 7 hours later.
MONDAY_0700_OFFSET = 4 * MICROS_PER_DAY + 7 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    micros = F.unix_micros(_col(ts))
    days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def day_start(d: Column | str, hour: int = 0) -> Column:
    """Timestamp of ``hour``:00 UTC on date ``d``."""
    micros = F.unix_date(_col(d)).cast("bigint") * F.lit(MICROS_PER_DAY) + F.lit(hour * MICROS_PER_HOUR)
    return F.timestamp_micros(micros)


def date_start_micros(value: dt.date | str) -> int:
    """Epoch microseconds of 00:00 UTC on a date given as ``date`` or ISO text."""
    d = dt.date.fromisoformat(value) if isinstance(value, str) else value
    return (d - dt.date(1970, 1, 1)).days * MICROS_PER_DAY


def week_start_monday_0700(ts: Column | str) -> Column:
    """Start of the week, beginning Monday 07:00 UTC, that holds ``ts``."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros - F.lit(MONDAY_0700_OFFSET), F.lit(MICROS_PER_WEEK)))


def odd_day_period_start(ts: Column | str, hour: int = 5) -> Column:
    """Start of the period, beginning ``hour``:00 UTC on odd days of the month, holding ``ts``.

    Periods start on the 1st, 3rd, ..., 29th and 31st; one starting on the 31st
    ends on the 1st, and one starting on the 29th of a 30-day month lasts two days.
    """
    shifted = F.timestamp_micros(F.unix_micros(_col(ts)) - F.lit(hour * MICROS_PER_HOUR))
    d = utc_day(shifted)
    start_day = F.date_sub(d, F.pmod(F.dayofmonth(d) - 1, F.lit(2)))
    return day_start(start_day, hour)


def days_between(later: Column, earlier: Column) -> Column:
    """Whole days from date ``earlier`` to date ``later`` (negative when earlier is later)."""
    return F.datediff(later, earlier)


def whole_hours_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in whole hours, rounded down."""
    diff = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return ((diff - F.pmod(diff, F.lit(MICROS_PER_HOUR))) / F.lit(MICROS_PER_HOUR)).cast("bigint")
