"""Run-history analytics for the whole fleet."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.functions.clock import start_timestamp
from jobscope.operators import encounters as en
from jobscope.operators import runs as rn
from jobscope.operators import sequences as sq
from jobscope.operators.history import job_outcomes
from jobscope.sources.catalog import load_catalog

STALE_AS_OF = 20260331
STALE_DAYS = 7


def _history(spark: SparkSession, location: str) -> DataFrame:
    return load_catalog(spark, location).job_history


def job_duration_stats(spark: SparkSession, location: str) -> DataFrame:
    """Completed runs and minimum, mean and maximum run duration per job, in seconds."""
    return rn.job_duration_stats(_history(spark, location))


def step_duration_stats(spark: SparkSession, location: str) -> DataFrame:
    """Executions and minimum, mean and maximum duration per step, in seconds."""
    return rn.step_duration_stats(_history(spark, location))


def job_daily_run_counts(spark: SparkSession, location: str) -> DataFrame:
    """Job runs started per server and day, split into failed, succeeded and other."""
    return rn.job_daily_run_counts(_history(spark, location))


def run_start_heatmap(spark: SparkSession, location: str) -> DataFrame:
    """Job runs per server, ISO weekday and hour of the start."""
    return rn.run_start_heatmap(_history(spark, location))


def weekly_success_rate(spark: SparkSession, location: str) -> DataFrame:
    """Runs and success share per job and ISO week."""
    return rn.weekly_success_rate(_history(spark, location))


def failure_message_counts(spark: SparkSession, location: str) -> DataFrame:
    """Error numbers behind step failures per server: failures, jobs and last date."""
    return rn.failure_message_counts(_history(spark, location))


def subsystem_failure_rates(spark: SparkSession, location: str) -> DataFrame:
    """Failure rate of step executions per step type."""
    cat = load_catalog(spark, location)
    return rn.subsystem_failure_rates(cat.job_history, cat.job_steps)


def retry_effectiveness(spark: SparkSession, location: str) -> DataFrame:
    """Per step: runs that retried, how many then succeeded, and total retries."""
    return rn.retry_effectiveness(_history(spark, location))


def top_failing_jobs(spark: SparkSession, location: str, top: int = 20) -> DataFrame:
    """The jobs with the most failed runs across the fleet."""
    cat = load_catalog(spark, location)
    return rn.top_failing_jobs(cat.job_history, cat.jobs, top)


def cutoff(as_of: int, days: int) -> int:
    """The ``yyyymmdd`` date ``days`` calendar days before ``as_of``."""
    day = dt.date(as_of // 10000, as_of // 100 % 100, as_of % 100) - dt.timedelta(days=days)
    return day.year * 10000 + day.month * 100 + day.day


def stale_jobs(
    spark: SparkSession, location: str, as_of: int = STALE_AS_OF, days: int = STALE_DAYS
) -> DataFrame:
    """Enabled jobs without a run in the ``days`` before ``as_of``, or never run."""
    cat = load_catalog(spark, location)
    return rn.stale_jobs(cat.job_history, cat.jobs, cutoff(as_of, days))


def step_time_share(spark: SparkSession, location: str) -> DataFrame:
    """Share of each job's step execution time spent in each step."""
    return rn.step_time_share(_history(spark, location))


def step_last_run_mismatch(spark: SparkSession, location: str) -> DataFrame:
    """Steps whose last-run snapshot disagrees with their latest history row."""
    cat = load_catalog(spark, location)
    return rn.step_last_run_mismatch(cat.job_history, cat.job_steps)


def history_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Missing ranges of history sequence numbers per server."""
    return rn.history_gaps(_history(spark, location))


def collection_lag(spark: SparkSession, location: str) -> DataFrame:
    """How late history rows reach the fleet store after the run ended, per server."""
    return rn.collection_lag(_history(spark, location))


def post_change_failures(spark: SparkSession, location: str) -> DataFrame:
    """Failure counts before and after a job change made during the history period.

    The period's first and last run start are one aggregate row, read as two
    values and used as literals in the job filter.
    """
    cat = load_catalog(spark, location)
    starts = job_outcomes(cat.job_history).select(
        start_timestamp("run_date", "run_time").alias("start")
    )
    bounds = starts.agg(F.min("start").alias("lo"), F.max("start").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return rn.post_change_failures(cat.job_history, cat.jobs.limit(0), None, None)
    return rn.post_change_failures(cat.job_history, cat.jobs, bounds["lo"], bounds["hi"])


def long_running_jobs(spark: SparkSession, location: str) -> DataFrame:
    """Runs longer than three times their job's median and longer than ten minutes."""
    return rn.long_running_jobs(_history(spark, location))


def duration_outliers(spark: SparkSession, location: str) -> DataFrame:
    """Runs whose duration is extreme for their job by standard score."""
    return rn.duration_outliers(_history(spark, location))


def approx_duration_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Approximate median and 95th percentile of run duration per job."""
    return rn.approx_duration_quantiles(_history(spark, location))


def approx_distinct_jobs_per_day(spark: SparkSession, location: str) -> DataFrame:
    """Estimated distinct jobs that ran on each day across the fleet."""
    return rn.approx_distinct_jobs_per_day(_history(spark, location))


def approx_top_failure_messages(spark: SparkSession, location: str, top: int = 100) -> DataFrame:
    """The most frequent failure messages: every message above 1% of failures, none below 0.5%.

    Counts are exact (one row per message after de-duplication, with partial
    aggregation); the total is one aggregate value read back as a literal.
    """
    totals = rn.failure_message_totals(_history(spark, location))
    n = totals.agg(F.sum("count_estimate")).first()[0] or 0
    return (
        totals.where(F.col("count_estimate") * 200 >= F.lit(n))
        .orderBy(F.col("count_estimate").desc(), "message")
        .limit(top)
    )


def failure_streaks(spark: SparkSession, location: str) -> DataFrame:
    """Per job, the longest run of consecutive failed executions."""
    return sq.failure_streaks(_history(spark, location))


def current_failure_streak(spark: SparkSession, location: str) -> DataFrame:
    """Jobs failing right now, with how many of their latest runs failed in a row."""
    cat = load_catalog(spark, location)
    return sq.current_failure_streak(cat.job_history, cat.jobs)


def job_run_sessions(spark: SparkSession, location: str) -> DataFrame:
    """Each job outcome row with the step rows of the same execution."""
    return sq.job_run_sessions(_history(spark, location))


def concurrent_runs_peak(spark: SparkSession, location: str) -> DataFrame:
    """Per server, the most job runs in progress at once and when that first happened."""
    return sq.concurrent_runs_peak(_history(spark, location))


def server_busy_hours(spark: SparkSession, location: str) -> DataFrame:
    """Per server and clock hour, seconds of job execution inside that hour."""
    return sq.server_busy_hours(_history(spark, location))


def failure_incidents(spark: SparkSession, location: str, gap_seconds: int = 900) -> DataFrame:
    """Job failures that follow closely on each other on a server, grouped into incidents."""
    return sq.failure_incidents(_history(spark, location), gap_seconds)


def failure_diagnosis(spark: SparkSession, location: str) -> DataFrame:
    """Every failed run with its cause, how often that was seen before, and the run that recovered the job."""
    return sq.failure_diagnosis(_history(spark, location))


def duration_shifts(spark: SparkSession, location: str) -> DataFrame:
    """Since when each job's runs have been lastingly slower or faster."""
    return sq.duration_shifts(_history(spark, location))


def database_contention(spark: SparkSession, location: str) -> DataFrame:
    """Pairs of jobs that work in the same database at the same time."""
    cat = load_catalog(spark, location)
    return en.database_contention(cat.job_history, cat.job_steps)


def hidden_job_chains(spark: SparkSession, location: str, gap_seconds: int = 300) -> DataFrame:
    """Jobs that in practice start right after another job ends."""
    return en.hidden_job_chains(_history(spark, location), gap_seconds)
