"""Catalog health: integrity violations and what needs attention, fleet-wide."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.operators import history as hist
from jobscope.operators import integrity as ig
from jobscope.operators import stepgraph as sg
from jobscope.session import source_dir
from jobscope.sources.catalog import load_catalog
from jobscope.sources.published import publish


def orphan_steps(spark: SparkSession, location: str) -> DataFrame:
    """Steps left behind by deleted jobs."""
    cat = load_catalog(spark, location)
    return ig.orphan_steps(cat.job_steps, cat.jobs)


def broken_step_jumps(spark: SparkSession, location: str) -> DataFrame:
    """Step branches that jump to a step missing from the job."""
    return ig.broken_step_jumps(load_catalog(spark, location).job_steps)


def dangling_schedule_links(spark: SparkSession, location: str) -> DataFrame:
    """Job-to-schedule links whose schedule no longer exists."""
    cat = load_catalog(spark, location)
    return ig.dangling_schedule_links(cat.job_schedules, cat.schedules, cat.jobs)


def unknown_job_owners(spark: SparkSession, location: str) -> DataFrame:
    """Jobs owned by a security id the principal directory does not know."""
    cat = load_catalog(spark, location)
    return ig.unknown_job_owners(cat.jobs, cat.principals)


def disabled_owner_jobs(spark: SparkSession, location: str) -> DataFrame:
    """Enabled jobs owned by a disabled principal, to hand over before the login is dropped."""
    cat = load_catalog(spark, location)
    return ig.disabled_owner_jobs(cat.jobs, cat.principals)


def silent_failure_jobs(spark: SparkSession, location: str) -> DataFrame:
    """Enabled jobs whose failures neither e-mail nor the event log reports."""
    return ig.silent_failure_jobs(load_catalog(spark, location).jobs)


def notification_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Jobs that ask for e-mail but whose operator cannot receive it."""
    cat = load_catalog(spark, location)
    return ig.notification_gaps(cat.jobs, cat.operators)


def catalog_validation(spark: SparkSession, location: str) -> DataFrame:
    """Integrity violations per server and rule, stored as a table partitioned by server."""
    table = ig.catalog_validation(load_catalog(spark, location))
    return publish(spark, source_dir(spark, "quality", location), {"catalog_validation": table})["catalog_validation"]


def fleet_status_summary(spark: SparkSession, location: str) -> DataFrame:
    """One line per server: jobs, enabled jobs, last run failed, never run, steps, schedules."""
    cat = load_catalog(spark, location)
    latest = (
        hist.latest_job_runs(cat.job_history)
        .groupBy("server", "job_id")
        .agg(F.max(F.when(F.col("run_status") == 0, 1).otherwise(0)).alias("_failed"))
    )
    jobs = (
        cat.jobs.join(latest, ["server", "job_id"], "left")
        .groupBy("server")
        .agg(
            F.count(F.lit(1)).alias("jobs"),
            F.count_if(F.col("enabled") == 1).alias("enabled_jobs"),
            F.count_if(F.col("_failed") == 1).alias("last_failed"),
            F.count_if(F.col("_failed").isNull()).alias("never_run"),
        )
    )
    steps = (
        cat.job_steps.join(cat.jobs.select("server", "job_id"), ["server", "job_id"], "left_semi")
        .groupBy("server")
        .agg(F.count(F.lit(1)).alias("steps"))
    )
    schedules = cat.schedules.groupBy("server").agg(F.count(F.lit(1)).alias("schedules"))
    return (
        jobs.join(steps, ["server"], "left")
        .join(schedules, ["server"], "left")
        .select(
            "server", "jobs", "enabled_jobs", "last_failed", "never_run",
            F.coalesce("steps", F.lit(0)).alias("steps"),
            F.coalesce("schedules", F.lit(0)).alias("schedules"),
        )
    )


def operator_load(spark: SparkSession, location: str) -> DataFrame:
    """Per operator: jobs pointing at them, jobs that notify, and mails history says were sent."""
    cat = load_catalog(spark, location)
    pointing = (
        cat.jobs.groupBy("server", F.col("notify_email_operator_id").alias("id"))
        .agg(
            F.count(F.lit(1)).alias("jobs"),
            F.count_if(F.col("notify_level_email").isin(1, 2, 3)).alias("notifying_jobs"),
        )
    )
    mails = (
        hist.distinct_runs(cat.job_history.where(F.col("operator_id_emailed") != 0))
        .groupBy("server", F.col("operator_id_emailed").alias("id"))
        .agg(F.count(F.lit(1)).alias("emails"))
    )
    return (
        cat.operators.join(pointing, ["server", "id"], "left")
        .join(mails, ["server", "id"], "left")
        .select(
            "server", "id", "name", "enabled",
            F.coalesce("jobs", F.lit(0)).alias("jobs"),
            F.coalesce("notifying_jobs", F.lit(0)).alias("notifying_jobs"),
            F.coalesce("emails", F.lit(0)).alias("emails"),
        )
    )


def unreachable_steps(spark: SparkSession, location: str) -> DataFrame:
    """Steps that no success or failure path from the job's start step reaches."""
    cat = load_catalog(spark, location)
    return sg.unreachable_steps(cat.jobs, cat.job_steps)


def step_flow_cycles(spark: SparkSession, location: str) -> DataFrame:
    """Jobs whose step branches form a loop."""
    return sg.step_flow_cycles(load_catalog(spark, location).job_steps)
