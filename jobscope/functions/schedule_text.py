"""Plain-English descriptions of encoded schedule rules.

``freq_interval`` changes meaning with ``freq_type``: a day count (daily), a
weekday bit mask (weekly), a day of the month (monthly) or a day code (relative
monthly). All descriptions are native column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobscope.functions.clock import hms_text
from jobscope.functions.labels import code_label

ONCE, DAILY, WEEKLY, MONTHLY, MONTHLY_RELATIVE = 1, 4, 8, 16, 32

# Frequency label per freq_type; other codes are shown as empty text.
FREQUENCY_LABELS = {
    1: "Once",
    4: "Daily",
    8: "Weekly",
    16: "Monthly",
    32: "Monthly",
    64: "When SQL Server Agent starts",
    128: "When the CPU(s) become idle",
}

# Weekday bits of a weekly schedule's freq_interval, in output order.
WEEKDAY_BITS = [
    (1, "Sunday"),
    (2, "Monday"),
    (4, "Tuesday"),
    (8, "Wednesday"),
    (16, "Thursday"),
    (32, "Friday"),
    (64, "Saturday"),
]

# Relative monthly schedules: which occurrence (freq_relative_interval) ...
ORDINALS = {1: "1st", 2: "2nd", 4: "3rd", 8: "4th", 16: "last"}

# ... of which day (freq_interval).
RELATIVE_DAYS = {
    1: "Sunday",
    2: "Monday",
    3: "Tuesday",
    4: "Wednesday",
    5: "Thursday",
    6: "Friday",
    7: "Saturday",
    8: "day",
    9: "weekday",
    10: "weekend day",
}

# Units of a repeating time of day, per freq_subday_type.
SUBDAY_UNITS = {2: "second", 4: "minute", 8: "hour"}
AT_TIME = 1


def frequency(freq_type: Column | str = "freq_type") -> Column:
    return code_label(freq_type, FREQUENCY_LABELS, default="")


def daily_details(interval: Column | str = "freq_interval") -> Column:
    n = F.col(interval) if isinstance(interval, str) else interval
    return F.when(n != 1, F.concat(F.lit("Every "), n.cast("string"), F.lit("days"))).otherwise(
        F.lit("")
    )


def weekday_list(mask: Column | str = "freq_interval") -> Column:
    """Names of the days set in a weekday bit mask, joined by ``', '``."""
    m = F.col(mask) if isinstance(mask, str) else mask
    return F.concat_ws(
        ", ", *[F.when(m.bitwiseAND(bit) == bit, F.lit(day)) for bit, day in WEEKDAY_BITS]
    )


def weekly_details(
    mask: Column | str = "freq_interval", factor: Column | str = "freq_recurrence_factor"
) -> Column:
    f = F.col(factor) if isinstance(factor, str) else factor
    prefix = F.when(f > 1, F.concat(F.lit("Every "), f.cast("string"), F.lit(" weeks on "))).otherwise(
        F.lit("On ")
    )
    return F.concat(prefix, weekday_list(mask))


def month_suffix(factor: Column | str = "freq_recurrence_factor") -> Column:
    f = F.col(factor) if isinstance(factor, str) else factor
    return F.when(f != 1, F.concat(F.lit(" of every "), f.cast("string"), F.lit(" months"))).otherwise(
        F.lit(" of each month")
    )


def monthly_details(
    day: Column | str = "freq_interval", factor: Column | str = "freq_recurrence_factor"
) -> Column:
    d = F.col(day) if isinstance(day, str) else day
    return F.concat(F.lit("On day "), d.cast("string"), month_suffix(factor))


def monthly_relative_details(
    day_code: Column | str = "freq_interval",
    ordinal: Column | str = "freq_relative_interval",
    factor: Column | str = "freq_recurrence_factor",
) -> Column:
    return F.concat(
        F.lit("On "),
        code_label(ordinal, ORDINALS),
        F.lit(" "),
        code_label(day_code, RELATIVE_DAYS),
        month_suffix(factor),
    )


def frequency_details(freq_type: Column | str = "freq_type") -> Column:
    """Details text chosen by freq_type; other types, NULL included, give ``''``."""
    t = F.col(freq_type) if isinstance(freq_type, str) else freq_type
    return (
        F.when(t == DAILY, daily_details())
        .when(t == WEEKLY, weekly_details())
        .when(t == MONTHLY, monthly_details())
        .when(t == MONTHLY_RELATIVE, monthly_relative_details())
        .otherwise(F.lit(""))
    )


def time_of_day(
    subday_type: Column | str = "freq_subday_type",
    interval: Column | str = "freq_subday_interval",
    start: Column | str = "active_start_time",
    end: Column | str = "active_end_time",
) -> Column:
    """A fixed start time, or ``Every N units between start and end``."""
    t = F.col(subday_type) if isinstance(subday_type, str) else subday_type
    i = F.col(interval) if isinstance(interval, str) else interval
    unit = code_label(t, SUBDAY_UNITS)
    every = F.when(i > 1, F.concat(i.cast("string"), F.lit(" "), unit, F.lit("s"))).otherwise(unit)
    repeating = F.concat(
        F.lit("Every "), every, F.lit(" between "), hms_text(start), F.lit(" and "), hms_text(end)
    )
    return (
        F.when(t == AT_TIME, hms_text(start))
        .when(t.isin(*SUBDAY_UNITS), repeating)
        .otherwise(F.lit(""))
    )
