"""Catalog usage: owners, categories, proxies, databases, schedules and step code."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.functions.clock import calendar_date
from jobscope.operators import usage as us
from jobscope.sources.catalog import load_catalog

DEFAULT_PHRASE = "update statistics"


def owner_job_counts(spark: SparkSession, location: str) -> DataFrame:
    """Jobs per owner, to find jobs owned by personal or unknown accounts."""
    cat = load_catalog(spark, location)
    return us.owner_job_counts(cat.jobs, cat.principals)


def category_job_counts(spark: SparkSession, location: str) -> DataFrame:
    """Jobs per category name, jobs with a missing category grouped apart."""
    cat = load_catalog(spark, location)
    return us.category_job_counts(cat.jobs, cat.categories)


def proxy_usage(spark: SparkSession, location: str) -> DataFrame:
    """Run-as proxies used by steps per server, including missing ones."""
    cat = load_catalog(spark, location)
    return us.proxy_usage(cat.job_steps, cat.proxies)


def database_usage(spark: SparkSession, location: str) -> DataFrame:
    """Databases that steps run against, per server."""
    return us.database_usage(load_catalog(spark, location).job_steps)


def shared_schedules(spark: SparkSession, location: str) -> DataFrame:
    """Schedules used by more than one job."""
    cat = load_catalog(spark, location)
    return us.shared_schedules(cat.schedules, cat.job_schedules)


def unscheduled_enabled_jobs(spark: SparkSession, location: str) -> DataFrame:
    """Enabled jobs that no enabled, existing schedule starts."""
    cat = load_catalog(spark, location)
    return us.unscheduled_enabled_jobs(cat.jobs, cat.job_schedules, cat.schedules)


def next_scheduled_runs(spark: SparkSession, location: str) -> DataFrame:
    """When each enabled job runs next, from its links to enabled schedules."""
    cat = load_catalog(spark, location)
    return us.next_scheduled_runs(cat.jobs, cat.job_schedules, cat.schedules)


def step_output_files(spark: SparkSession, location: str) -> DataFrame:
    """Steps writing an output file, per server and folder, to find logs on disks being retired."""
    return us.step_output_files(load_catalog(spark, location).job_steps)


def schedule_active_windows(spark: SparkSession, location: str, as_of: int | None = None) -> DataFrame:
    """Enabled schedules outside their active dates on ``as_of``.

    ``as_of`` (``yyyymmdd``) defaults to the latest run date in history, the
    day the tables were collected. Run dates that no calendar has don't count.
    """
    cat = load_catalog(spark, location)
    if as_of is None:
        day = cat.job_history.where(calendar_date(F.col("run_date")).isNotNull()).agg(F.max("run_date").alias("d")).first()["d"]
        if day is None:
            raise ValueError("history has no run dates; pass as_of")
        as_of = int(day)
    return us.schedule_active_windows(cat.schedules, cat.job_schedules, cat.jobs, F.lit(as_of))


def schedule_type_mix(spark: SparkSession, location: str) -> DataFrame:
    """Schedules and enabled schedules per server and frequency label."""
    return us.schedule_type_mix(load_catalog(spark, location).schedules)


def weekday_schedule_load(spark: SparkSession, location: str) -> DataFrame:
    """Enabled weekly schedule links firing on each weekday, per server."""
    cat = load_catalog(spark, location)
    return us.weekday_schedule_load(cat.schedules, cat.job_schedules, cat.jobs)


def command_search(spark: SparkSession, location: str, phrase: str = DEFAULT_PHRASE) -> DataFrame:
    """Steps whose command mentions ``phrase`` (case ignored), with occurrence counts."""
    return us.command_search(load_catalog(spark, location).job_steps, phrase)


def job_definition_drift(spark: SparkSession, location: str) -> DataFrame:
    """Job names on several servers whose step definitions differ between servers."""
    cat = load_catalog(spark, location)
    return us.job_definition_drift(cat.jobs, cat.job_steps)


def similar_step_commands(spark: SparkSession, location: str) -> DataFrame:
    """Pairs of nearly identical step commands (token Jaccard at least 0.9) across the fleet."""
    return us.similar_commands(load_catalog(spark, location).job_steps)


def command_dependencies(spark: SparkSession, location: str) -> DataFrame:
    """Stored procedures and file servers that each step's command uses, to see what a migration would break."""
    return us.command_dependencies(load_catalog(spark, location).job_steps)
