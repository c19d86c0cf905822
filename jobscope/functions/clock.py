"""Dates, clock times and durations stored as integers.

Dates are ``yyyymmdd`` integers (0 means never), times of day and durations are
``hhmmss`` integers without leading zeros. Durations are not seconds: 1234506
means 123 hours, 45 minutes and 6 seconds. Everything here is done with integer
arithmetic on the digits, so impossible dates are printed as they are stored and
nothing raises under ANSI mode.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def moment(at: dt.datetime) -> Column:
    """A zone-free timestamp, whatever the session's time zone."""
    return F.lit(at.isoformat(" ")).cast("timestamp_ntz")


def hms_parts(value: str | Column) -> tuple[Column, Column, Column]:
    v = _c(value)
    return (F.floor(v / 10000), F.floor(v / 100) % 100, v % 100)


def hms_text(value: str | Column) -> Column:
    """``hh:mm:ss`` from an ``hhmmss`` integer; hours in full, NULL stays NULL.

    13000 gives ``01:30:00`` and 1234506 gives ``123:45:06``.
    """
    v = _c(value)
    h, m, s = hms_parts(v)
    return F.when(v.isNotNull(), F.format_string("%02d:%02d:%02d", h, m, s))


def ymd_text(value: str | Column) -> Column:
    """``yyyy/MM/dd`` cut from the digits of a ``yyyymmdd`` integer; NULL stays NULL."""
    v = _c(value)
    return F.when(
        v.isNotNull(),
        F.format_string(
            "%04d/%02d/%02d", F.floor(v / 10000), F.floor(v / 100) % 100, v % 100
        ),
    )


def run_at_text(date: str | Column, time: str | Column) -> Column:
    """``No info`` for a date of 0 or NULL, else ``yyyy/MM/dd HH:mm:ss``.

    A real date with a NULL time gives NULL.
    """
    d, t = _c(date), _c(time)
    return (
        F.when(d.isNull() | (d == 0), F.lit("No info"))
        .otherwise(F.concat(ymd_text(d), F.lit(" "), hms_text(t)))
    )


def duration_seconds(value: str | Column) -> Column:
    """Seconds of an ``hhmmss`` duration (hours unbounded) as a bigint."""
    h, m, s = hms_parts(value)
    return (h * 3600 + m * 60 + s).cast("bigint")


def second_of_day(value: str | Column) -> Column:
    """Seconds since midnight of an ``hhmmss`` time of day, NULL if there is no such time."""
    h, m, s = hms_parts(value)
    real = (_c(value) >= 0) & (h < 24) & (m < 60) & (s < 60)
    return F.when(real, duration_seconds(value))


def day_start(value: str | Column) -> Column:
    """Midnight of a ``yyyymmdd`` integer as a local timestamp, NULL if no such day."""
    v = _c(value)
    midnight = F.try_make_timestamp_ntz(
        F.floor(v / 10000).cast("int"),
        (F.floor(v / 100) % 100).cast("int"),
        (v % 100).cast("int"),
        F.lit(0),
        F.lit(0),
        F.lit(0),
    )
    return F.when(v > 0, midnight)


def calendar_date(value: str | Column) -> Column:
    """The date of a ``yyyymmdd`` integer, or NULL when it is not a real calendar day."""
    return F.to_date(day_start(value))


def date_number(day: str | Column) -> Column:
    """The ``yyyymmdd`` integer of a date or timestamp."""
    d = _c(day)
    return F.year(d) * 10000 + F.month(d) * 100 + F.day(d)


def start_timestamp(date: str | Column, time: str | Column) -> Column:
    """Local timestamp of a run start from its date and time integers.

    NULL when the date is not a real calendar day or the time is NULL.
    """
    t = _c(time)
    h, m, s = hms_parts(t)
    seconds = (h * 3600 + m * 60 + s).cast("bigint")
    return F.when(t.isNotNull(), F.timestamp_add("SECOND", seconds, day_start(date)))


def add_seconds(ts: str | Column, seconds: str | Column) -> Column:
    return F.timestamp_add("SECOND", _c(seconds), _c(ts))


def hour_start(ts: str | Column) -> Column:
    """The clock hour of a zone-free timestamp, whatever the session's time zone."""
    v = _c(ts)
    return F.make_timestamp_ntz(F.year(v), F.month(v), F.day(v), F.hour(v), F.lit(0), F.lit(0))
