"""What schedules plan, worked out day by day and start by start in plain Python."""

from datetime import datetime, timedelta

ORDINALS = {1: 0, 2: 1, 4: 2, 8: 3, 16: -1}


def real_date(number):
    try:
        return datetime.strptime(str(number), "%Y%m%d").date()
    except ValueError:
        return None


def real_time(number):
    try:
        return datetime.strptime(f"{number:06d}", "%H%M%S") - datetime(1900, 1, 1)
    except ValueError:
        return None


def sunday_weekday(day):
    return day.isoweekday() % 7 + 1


def days_named(rule, day):
    """The days of a month that a relative rule means by its day code."""
    first = day.replace(day=1)
    month = [first + timedelta(n) for n in range(31) if (first + timedelta(n)).month == day.month]
    code = rule["freq_interval"]
    kinds = {8: range(1, 8), 9: range(2, 7), 10: (1, 7)}
    return [d for d in month if sunday_weekday(d) in kinds.get(code, (code,))]


def fires(rule, day, active):
    kind, interval = rule["freq_type"], rule["freq_interval"]
    factor = max(rule["freq_recurrence_factor"], 1)
    months = (day.year - active.year) * 12 + day.month - active.month
    if kind == 1:
        return day == active
    if kind == 4:
        return (day - active).days % max(interval, 1) == 0
    if kind == 8:
        sunday = lambda d: d - timedelta(sunday_weekday(d) - 1)
        weeks = (sunday(day) - sunday(active)).days // 7
        return weeks % factor == 0 and bool(interval >> (sunday_weekday(day) - 1) & 1)
    if kind == 16:
        return months % factor == 0 and day.day == interval
    if kind == 32 and rule["freq_relative_interval"] in ORDINALS:
        named, place = days_named(rule, day), ORDINALS[rule["freq_relative_interval"]]
        return months % factor == 0 and len(named) > place and bool(named) and named[place] == day
    return False


def starts(rule, first, last):
    """All starts that one schedule plans from the day ``first`` to the day ``last``."""
    active, until = real_date(rule["active_start_date"]), real_date(rule["active_end_date"])
    start, end = real_time(rule["active_start_time"]), real_time(rule["active_end_time"])
    if None in (active, until, start, end):
        return
    unit = {2: 1, 4: 60, 8: 3600}.get(rule["freq_subday_type"])
    if end < start:
        end += timedelta(1)
    day = max(active, first - timedelta(1))
    while day <= min(until, last):
        if fires(rule, day, active):
            at = start
            while True:
                moment = datetime.combine(day, datetime.min.time()) + at
                if first <= moment.date() <= last:
                    yield moment
                at += timedelta(seconds=(unit or 0) * max(rule["freq_subday_interval"], 1))
                if unit is None or at > end:
                    break
        day += timedelta(1)
