"""Planned job starts of the coming days, and what they say about missed runs and idle time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.operators import planning as pl
from jobscope.operators.balancing import balanced_starts, movable_jobs
from jobscope.session import shared_dir
from jobscope.sources.catalog import load_catalog

FIRST_DAY, DAYS = dt.date(2026, 4, 1), 7
SLOT_MINUTES = 15
PAST_DAYS = dt.date(2026, 1, 1), dt.date(2026, 3, 31)


def _tables(spark: SparkSession, location: str):
    cat = load_catalog(spark, location)
    return cat, (cat.jobs, cat.job_schedules, cat.schedules)


def schedule_calendar(spark: SparkSession, location: str, first_day: dt.date = FIRST_DAY, days: int = DAYS) -> DataFrame:
    """Every job start that the schedules plan for the coming week."""
    _, tables = _tables(spark, location)
    return pl.planned_starts(*tables, first_day, first_day + dt.timedelta(days - 1))


def missed_runs(
    spark: SparkSession, location: str, first_day: dt.date = PAST_DAYS[0], last_day: dt.date = PAST_DAYS[1]
) -> DataFrame:
    """Days on which a job ran less often than its schedules planned."""
    cat, tables = _tables(spark, location)
    return pl.missed_runs(*tables, cat.job_history, first_day, last_day)


def maintenance_windows(
    spark: SparkSession, location: str, first_day: dt.date = FIRST_DAY, days: int = DAYS, min_seconds: int = 3600
) -> DataFrame:
    """Periods of the coming week in which no job is expected to run on a server."""
    cat, tables = _tables(spark, location)
    first = dt.datetime.combine(first_day, dt.time())
    last = first + dt.timedelta(days)
    runs = pl.expected_runs(*tables, cat.job_history, first_day, first_day + dt.timedelta(days - 1), min_seconds)
    return pl.idle_periods(runs, cat.jobs.select("server").distinct(), first, last, min_seconds)


def start_time_rebalancing(
    spark: SparkSession, location: str, first_day: dt.date = FIRST_DAY, days: int = DAYS
) -> DataFrame:
    """Jobs to start earlier or later, so that fewer jobs of their server are at work at once.

    Each row has the job's first start in the coming week as planned and as proposed, and
    the server's peak before and after all of its moves.
    """
    cat, tables = _tables(spark, location)
    shared_dir(spark)
    first = dt.datetime.combine(first_day, dt.time())
    last_day = first_day + dt.timedelta(days - 1)
    runs = pl.expected_runs(*tables, cat.job_history, first_day, last_day, SLOT_MINUTES * 60).checkpoint()
    moves = balanced_starts(runs, movable_jobs(cat.job_schedules, cat.schedules), first, SLOT_MINUTES)
    starts = runs.groupBy("server", "job_id").agg(F.min("start_at").alias("planned_start"))
    names = cat.jobs.select("server", "job_id", F.col("name").alias("job_name"))
    return moves.join(starts, ["server", "job_id"]).join(names, ["server", "job_id"]).select(
        "server",
        "job_id",
        "job_name",
        "planned_start",
        F.timestamp_add("MINUTE", F.col("shift_minutes"), F.col("planned_start")).alias("proposed_start"),
        "shift_minutes",
        "peak",
        "new_peak",
    )
