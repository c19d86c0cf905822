"""Schedules: English descriptions, links to jobs and schedule-level counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.functions import schedule_text as st

SCHEDULE_KEY = ["server", "schedule_id"]

SCHEDULE_FIELDS = [
    "freq_type",
    "freq_interval",
    "freq_subday_type",
    "freq_subday_interval",
    "freq_relative_interval",
    "freq_recurrence_factor",
    "active_start_time",
    "active_end_time",
]


def schedule_frequency(schedules: DataFrame) -> DataFrame:
    return schedules.select(
        *SCHEDULE_KEY,
        st.frequency().alias("frequency"),
        st.frequency_details().alias("frequency_details"),
    )


def schedule_details(schedules: DataFrame, freq_type: int) -> DataFrame:
    """Details text of the schedules of one frequency type."""
    text = {
        st.DAILY: st.daily_details,
        st.WEEKLY: st.weekly_details,
        st.MONTHLY: st.monthly_details,
        st.MONTHLY_RELATIVE: st.monthly_relative_details,
    }[freq_type]
    return schedules.where(F.col("freq_type") == freq_type).select(*SCHEDULE_KEY, text().alias("details"))


def schedule_time_of_day(schedules: DataFrame) -> DataFrame:
    return schedules.select(*SCHEDULE_KEY, st.time_of_day().alias("time_of_day"))


def job_schedule_rows(jobs: DataFrame, links: DataFrame, schedules: DataFrame) -> DataFrame:
    """One row per link of each job, and one row for a job without links.

    The schedule's columns are NULL for an unscheduled job or a dangling link;
    ``schedule_name`` and ``schedule_enabled_code`` keep the raw values.
    """
    sched = schedules.select(
        *SCHEDULE_KEY,
        F.col("name").alias("schedule_name_raw"),
        F.col("enabled").alias("schedule_enabled_code"),
        *SCHEDULE_FIELDS,
    )
    link_cols = links.select("server", "job_id", "schedule_id")
    return jobs.join(link_cols, ["server", "job_id"], "left").join(sched, SCHEDULE_KEY, "left")


def schedule_columns():
    """The five descriptive columns of a job's schedule row."""
    name = F.col("schedule_name_raw")
    enabled = F.col("schedule_enabled_code")
    return [
        F.coalesce(name, F.lit("")).alias("schedule_name"),
        F.when(enabled == 1, F.lit("Yes"))
        .when(name.isNotNull() & (enabled == 0), F.lit("No"))
        .otherwise(F.lit(""))
        .alias("schedule_enabled"),
        st.frequency().alias("frequency"),
        st.frequency_details().alias("frequency_details"),
        st.time_of_day().alias("time_of_day"),
    ]
