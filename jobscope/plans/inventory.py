"""Building blocks of the reports, each runnable on its own over a stored catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.functions import schedule_text as st
from jobscope.operators import history as hist
from jobscope.operators import jobs as jb
from jobscope.operators import schedules as sc
from jobscope.operators import steps as stp
from jobscope.sources.catalog import load_catalog


def latest_job_runs(spark: SparkSession, location: str) -> DataFrame:
    """Every job's most recent outcome rows, ties kept, all history columns."""
    return hist.latest_job_runs(load_catalog(spark, location).job_history)


def latest_step_runs(spark: SparkSession, location: str) -> DataFrame:
    """Every step's most recent step rows, ties kept, all history columns."""
    return hist.latest_step_runs(load_catalog(spark, location).job_history)


def job_last_run(spark: SparkSession, location: str) -> DataFrame:
    """How each job's last run went: start, duration, status label and message."""
    cat = load_catalog(spark, location)
    return hist.job_last_run(cat.jobs, cat.job_history)


def step_last_run(spark: SparkSession, location: str) -> DataFrame:
    """Each step's own last-run snapshot with the message of its latest history row."""
    cat = load_catalog(spark, location)
    return hist.step_last_run(cat.job_steps, cat.job_history)


def job_counts(spark: SparkSession, location: str) -> DataFrame:
    """Steps, schedule links and enabled schedules per job, as digits or ``None``."""
    cat = load_catalog(spark, location)
    return jb.job_counts(cat.jobs, cat.job_steps, cat.job_schedules, cat.schedules)


def job_profile(spark: SparkSession, location: str) -> DataFrame:
    """Job name, enabled flag, owner, category and description with placeholders blanked."""
    cat = load_catalog(spark, location)
    return jb.job_profile(cat.jobs, cat.categories, cat.principals)


def job_notifications(spark: SparkSession, location: str) -> DataFrame:
    """When and to whom each job sends e-mail."""
    cat = load_catalog(spark, location)
    return jb.job_notifications(cat.jobs, cat.operators)


def step_context(spark: SparkSession, location: str) -> DataFrame:
    """Each step of an existing job with job name, run-as account and database."""
    cat = load_catalog(spark, location)
    return stp.step_context(cat.job_steps, cat.jobs, cat.proxies)


def step_flow(spark: SparkSession, location: str) -> DataFrame:
    """Readable success and failure branches of every step."""
    return stp.step_flow(load_catalog(spark, location).job_steps)


def schedule_frequency(spark: SparkSession, location: str) -> DataFrame:
    """Frequency label and details of every schedule."""
    return sc.schedule_frequency(load_catalog(spark, location).schedules)


def schedule_daily(spark: SparkSession, location: str) -> DataFrame:
    """Details of daily schedules."""
    return sc.schedule_details(load_catalog(spark, location).schedules, st.DAILY)


def schedule_weekly(spark: SparkSession, location: str) -> DataFrame:
    """Details of weekly schedules, with the weekday mask decoded."""
    return sc.schedule_details(load_catalog(spark, location).schedules, st.WEEKLY)


def schedule_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Details of monthly schedules on a fixed day."""
    return sc.schedule_details(load_catalog(spark, location).schedules, st.MONTHLY)


def schedule_monthly_relative(spark: SparkSession, location: str) -> DataFrame:
    """Details of relative monthly schedules, such as the 3rd Tuesday."""
    return sc.schedule_details(load_catalog(spark, location).schedules, st.MONTHLY_RELATIVE)


def schedule_time_of_day(spark: SparkSession, location: str) -> DataFrame:
    """Time-of-day text of every schedule."""
    return sc.schedule_time_of_day(load_catalog(spark, location).schedules)


def failed_last_runs(spark: SparkSession, location: str) -> DataFrame:
    """Jobs whose most recent run failed, with when, how long and the message."""
    cat = load_catalog(spark, location)
    latest = hist.latest_job_runs(cat.job_history).where(F.col("run_status") == 0)
    jobs = cat.jobs.select("server", "job_id", F.col("name").alias("job_name"), "enabled")
    return latest.join(jobs, ["server", "job_id"], "inner").select(
        "server", "job_id", "job_name", "enabled", "instance_id",
        "run_date", "run_time", "run_duration", "message",
    )
