"""What the schedules plan: job starts by date and time, missed runs and idle periods.

Recurrence rules are expanded with date arithmetic in two steps: first the days on
which a schedule fires, then the times of each such day. Times have no zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobscope.functions import schedule_text as st
from jobscope.functions.clock import add_seconds, calendar_date, date_number, hour_start, moment, second_of_day
from jobscope.operators.runs import duration_values, job_medians, outcome_runs

JOB = ["server", "job_id"]
DAY_SECONDS = 86400
SUBDAY_SECONDS = {2: 1, 4: 60, 8: 3600}


def _at_least_one(column: str) -> Column:
    return F.greatest(F.col(column), F.lit(1))


def _is_named_day(day: Column) -> Column:
    """Whether ``day`` is of the kind that a relative monthly schedule names: a weekday or a group of them."""
    code, weekday = F.col("freq_interval"), F.dayofweek(day)
    return (
        F.when(code.between(1, 7), weekday == code)
        .when(code == 8, F.lit(True))
        .when(code == 9, weekday.between(2, 6))
        .when(code == 10, weekday.isin(1, 7))
        .otherwise(F.lit(False))
    )


def _is_relative_day(day: Column) -> Column:
    """Whether ``day`` is, say, the third Tuesday or the last weekday of its month."""
    upto = F.size(F.filter(F.sequence(F.trunc(day, "month"), day), _is_named_day))
    left = F.size(F.filter(F.sequence(day, F.last_day(day)), _is_named_day))
    which = F.col("freq_relative_interval")
    nth = F.when(which == 16, left == 1)
    for place, code in enumerate((1, 2, 4, 8), start=1):
        nth = nth.when(which == code, upto == place)
    return _is_named_day(day) & F.coalesce(nth, F.lit(False))


def fires_on(day: Column, first: Column) -> Column:
    """Whether a schedule that is active from ``first`` starts its jobs on ``day``."""
    kind, interval, factor = F.col("freq_type"), F.col("freq_interval"), _at_least_one("freq_recurrence_factor")
    week = lambda d: F.floor((F.unix_date(d) + 4) / 7)  # weeks begin on Sunday
    month = lambda d: F.year(d) * 12 + F.month(d)
    due_week = (week(day) - week(first)) % factor == 0
    due_month = (month(day) - month(first)) % factor == 0
    weekday_bit = F.pow(F.lit(2), F.dayofweek(day) - 1).cast("int")
    return (
        F.when(kind == st.ONCE, day == first)
        .when(kind == st.DAILY, F.date_diff(day, first) % _at_least_one("freq_interval") == 0)
        .when(kind == st.WEEKLY, due_week & (interval.bitwiseAND(weekday_bit) != 0))
        .when(kind == st.MONTHLY, due_month & (F.day(day) == interval))
        .when(kind == st.MONTHLY_RELATIVE, due_month & _is_relative_day(day))
        .otherwise(F.lit(False))
    )


def _start_ranges() -> Column:
    """The starts of a day as ranges of seconds since midnight; what runs past midnight is the next day's."""
    start, end = second_of_day("active_start_time"), second_of_day("active_end_time")
    unit = F.col("freq_subday_type")
    step = F.when(unit == 2, SUBDAY_SECONDS[2]).when(unit == 4, SUBDAY_SECONDS[4]).when(unit == 8, SUBDAY_SECONDS[8])
    step = step * _at_least_one("freq_subday_interval").cast("bigint")
    last = F.when(step.isNull(), start).when(end < start, end + DAY_SECONDS).otherwise(end)
    step = F.coalesce(step, F.lit(DAY_SECONDS).cast("bigint"))
    tomorrow = start + F.ceil((DAY_SECONDS - start) / step) * step - DAY_SECONDS

    def part(day: int, first: Column, last: Column) -> Column:
        return F.struct(F.date_add("_day", day).alias("day"), first.alias("first"), last.alias("last"), step.alias("step"))

    return F.array(part(0, start, F.least(last, F.lit(DAY_SECONDS - 1))), part(1, tomorrow, last - DAY_SECONDS))


def planned_days(
    jobs: DataFrame, links: DataFrame, schedules: DataFrame, first_day: dt.date, last_day: dt.date,
    days_before: Column | None = None,
) -> DataFrame:
    """The columns of enabled ``jobs`` with ``day, first, last, step`` for each day of each schedule.

    The job is planned to start at ``first`` seconds after midnight and every ``step``
    seconds up to ``last``. ``days_before``, from the columns of ``jobs``, also lists days
    that much earlier. A schedule with an impossible date or time plans nothing.
    """
    before = F.lit(0) if days_before is None else days_before.cast("int")
    enabled = jobs.where(F.col("enabled") == 1).withColumn("_from", F.date_sub(F.lit(first_day), before))
    rules = schedules.where(F.col("enabled") == 1).select(
        "server", "schedule_id", *[c for c in schedules.columns if c.startswith(("freq_", "active_"))]
    )
    linked = enabled.join(links.select(*JOB, "schedule_id"), JOB).join(rules, ["server", "schedule_id"])
    active, until = calendar_date("active_start_date"), calendar_date("active_end_date")
    # The day before may have repeats that run past midnight.
    begin = F.greatest(active, F.date_sub("_from", 1))
    end = F.least(until, F.lit(last_day))
    times = second_of_day("active_start_time").isNotNull() & second_of_day("active_end_time").isNotNull()
    days = linked.where(active.isNotNull() & until.isNotNull() & times & (begin <= end))
    return (
        days.select("*", F.explode(F.sequence(begin, end)).alias("_day"))
        .where(fires_on(F.col("_day"), active))
        .select(*jobs.columns, "_from", F.inline(_start_ranges()))
        .where((F.col("first") <= F.col("last")) & F.col("day").between(F.col("_from"), F.lit(last_day)))
        .drop("_from")
    )


def _at(second: str | Column) -> Column:
    return add_seconds(F.col("day").cast("timestamp_ntz"), second)


def planned_starts(
    jobs: DataFrame, links: DataFrame, schedules: DataFrame, first_day: dt.date, last_day: dt.date
) -> DataFrame:
    """``server, job_id, start_at, schedules``: each start planned for enabled jobs within the days.

    ``schedules`` counts the enabled, linked schedules that plan the same start.
    """
    days = planned_days(jobs.select(*JOB, "enabled"), links, schedules, first_day, last_day)
    seconds = days.select(*JOB, "day", F.explode(F.sequence("first", "last", "step")).alias("_second"))
    return seconds.groupBy(*JOB, _at("_second").alias("start_at")).agg(F.count(F.lit(1)).alias("schedules"))


def missed_runs(
    jobs: DataFrame, links: DataFrame, schedules: DataFrame, history: DataFrame, first_day: dt.date, last_day: dt.date
) -> DataFrame:
    """Days on which a job ran less often than planned, with both counts.

    Starts planned before the job was created don't count. Any outcome row is a run.
    Starts are counted within each day of a job, where its schedules meet.
    """
    days = planned_days(jobs.select(*JOB, "enabled", "date_created"), links, schedules, first_day, last_day)
    created = F.timestamp_diff("MICROSECOND", F.col("day").cast("timestamp_ntz"), F.col("date_created")) / 1_000_000
    seconds = F.flatten(F.transform("_ranges", lambda r: F.sequence(r["first"], r["last"], r["step"])))
    since = F.when(F.col("_created") > 0, F.filter(seconds, lambda s: s >= F.col("_created"))).otherwise(seconds)
    planned = (
        days.groupBy(*JOB, "day")
        .agg(F.collect_set(F.struct("first", "last", "step")).alias("_ranges"), F.max(created).alias("_created"))
        .where(F.col("_created") < DAY_SECONDS)
        .select(*JOB, date_number("day").alias("run_date"), F.size(F.array_distinct(since)).cast("bigint").alias("planned"))
    )
    bounds = [int(day.strftime("%Y%m%d")) for day in (first_day, last_day)]
    ran = outcome_runs(history.where(F.col("run_date").between(*bounds)))
    runs = ran.groupBy(*JOB, "run_date").agg(F.count(F.lit(1)).alias("_runs"))
    return (
        planned.join(runs, [*JOB, "run_date"], "left")
        .withColumn("runs", F.coalesce("_runs", F.lit(0).cast("bigint")))
        .where(F.col("runs") < F.col("planned"))
        .select(*JOB, "run_date", "planned", "runs")
    )


def expected_runs(
    jobs: DataFrame, links: DataFrame, schedules: DataFrame, history: DataFrame, first_day: dt.date, last_day: dt.date,
    least_pause: int = 0,
) -> DataFrame:
    """Planned runs that reach into the days: ``server, job_id, start_at, end_at``.

    Each is expected to take its job's median duration, and a second if that is unknown
    or 0. Repeats on one day with pauses below ``least_pause`` seconds are one long run.
    """
    timed = (
        jobs.select(*JOB, "enabled")
        .join(job_medians(duration_values(history)), JOB, "left")
        .withColumn("_seconds", F.greatest(F.coalesce("median_seconds", F.lit(1)), F.lit(1)))
    )
    days = planned_days(timed, links, schedules, first_day, last_day, F.ceil(F.col("_seconds") / DAY_SECONDS))
    last_start = F.col("last") - (F.col("last") - F.col("first")) % F.col("step")
    apart = F.transform(F.sequence("first", "last", "step"), lambda s: F.struct(s.alias("_start"), s.alias("_last")))
    joined = F.array(F.struct(F.col("first").alias("_start"), last_start.alias("_last")))
    runs = F.when(F.col("step") - F.col("_seconds") < least_pause, joined).otherwise(apart)
    return (
        days.select(*JOB, "day", "_seconds", F.inline(runs))
        .select(*JOB, _at("_start").alias("start_at"), _at(F.col("_last") + F.col("_seconds")).alias("end_at"))
        .where(F.col("end_at") > F.lit(first_day).cast("timestamp_ntz"))
    )


def idle_periods(
    runs: DataFrame, servers: DataFrame, first: dt.datetime, last: dt.datetime, min_seconds: int
) -> DataFrame:
    """Each server's longest periods between ``first`` and ``last`` without any of the ``runs``.

    The time until which a server is busy is carried from hour to hour, so no task needs
    all runs of a server. A server without runs is idle throughout.
    """
    begin, end = moment(first), moment(last)
    close = servers.select("server", end.alias("start_at"), end.alias("end_at"))
    busy = (
        runs.select("server", "start_at", "end_at")
        .where((F.col("end_at") > begin) & (F.col("start_at") < end))
        .unionByName(close)
        .groupBy("server", "start_at")
        .agg(F.max("end_at").alias("end_at"))
        .withColumn("_hour", hour_start("start_at"))
    )
    earlier = lambda keys, order: Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    hours = busy.groupBy("server", "_hour").agg(F.max("end_at").alias("_end"))
    hours = hours.withColumn("_before_hour", F.max("_end").over(earlier(["server"], "_hour"))).drop("_end")
    in_hour = F.max("end_at").over(earlier(["server", "_hour"], "start_at"))
    return (
        busy.withColumn("_in_hour", in_hour)
        .join(hours, ["server", "_hour"])
        .select(
            "server",
            F.greatest(begin, "_before_hour", "_in_hour").alias("idle_from"),
            F.col("start_at").alias("idle_to"),
        )
        .withColumn("seconds", F.timestamp_diff("SECOND", F.col("idle_from"), F.col("idle_to")))
        .where(F.col("seconds") >= min_seconds)
    )
