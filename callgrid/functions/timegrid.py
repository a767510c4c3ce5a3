"""Minute grids, weekdays and strict time parsing as native column expressions.

All values are zoneless wall-clock times (``timestamp_ntz``).  Nothing here
goes through a session time zone: ``date_trunc`` would return a zoned value
and shift times on daylight-saving days, so the minute floor is rebuilt from
the date-time fields instead.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


# Weekday labels, Sunday first: dayofweek() numbers them 1 to 7 in this order.
DAY_LABELS = ["SUN", "MON", "TUE", "WED", "THU", "FRI", "SAT"]

# A valid call time: yyyy-MM-dd, a space or T, HH:mm:ss, optionally a dot and
# one to six fraction digits, and nothing else.  The cast afterwards rejects
# dates and times that do not exist (month 13, February 30, hour 24).
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?\z"


def one_minute() -> Column:
    return F.expr("INTERVAL 1 MINUTE")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(text) -> Column:
    """Text to ``timestamp_ntz``, or null unless it is a valid call time."""
    text = _col(text)
    return F.when(text.rlike(TIME_PATTERN), text.try_cast("timestamp_ntz"))


def minute_floor(ts) -> Column:
    """The minute holding ``ts``: seconds and fractions cleared."""
    ts = _col(ts)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts),
                                F.hour(ts), F.minute(ts), F.lit(0))


def hour_floor(ts) -> Column:
    """The clock hour holding ``ts``: minutes, seconds and fractions cleared."""
    ts = _col(ts)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def minute_after(ts) -> Column:
    """Start of the minute after the one holding ``ts``.

    Not a ceiling: 10:02:00 gives 10:03:00.
    """
    return minute_floor(ts) + one_minute()


def add_minutes(ts, n: int = 1) -> Column:
    """``ts`` shifted by ``n`` minutes, seconds and fractions kept."""
    return _col(ts) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(n))


def minute_grid(start, end) -> Column:
    """Every whole minute from ``start``'s minute to the minute after ``end``'s.

    Both bounds are included, so a call from 10:00:10 to 10:00:20 touches
    10:00 and 10:01: the grid runs one minute past the call, which makes the
    per-minute counts a little wider than true concurrency.  A reversed span
    gives the minutes that remain (10:00:30 to 09:59:30 gives 10:00) or an
    empty array, never null and never an error.
    """
    lo = minute_floor(start)
    hi = minute_after(end)
    return F.when(hi >= lo, F.sequence(lo, hi, one_minute())).otherwise(
        F.array().cast("array<timestamp_ntz>"))


def grid_size(start, end) -> Column:
    """Number of minutes in ``minute_grid(start, end)`` without building it."""
    lo = minute_floor(start)
    hi = minute_after(end)
    # Whole minutes between two zoneless minute marks, from calendar fields
    # only, so no time zone can shift the difference.
    minutes = (F.datediff(F.to_date(hi), F.to_date(lo)).cast("bigint") * 1440
               + (F.hour(hi) * 60 + F.minute(hi)) - (F.hour(lo) * 60 + F.minute(lo)))
    return F.when(hi >= lo, minutes + 1).otherwise(F.lit(0).cast("bigint"))


def weekday_number(ts) -> Column:
    """Weekday of ``ts``'s calendar date, 1 = Sunday to 7 = Saturday."""
    return F.dayofweek(F.to_date(_col(ts)))


def weekday_label(n) -> Column:
    """Three-letter upper-case label of a weekday number 1-7, else null."""
    labels = F.array(*[F.lit(x) for x in DAY_LABELS])
    return F.try_element_at(labels, _col(n))


def duration_seconds(start, end) -> Column:
    """Wall-clock seconds from ``start`` to ``end`` (negative when reversed)."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(1_000_000.0)
