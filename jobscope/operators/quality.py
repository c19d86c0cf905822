"""Screening incoming history rows before any report reads them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.functions.clock import calendar_date
from jobscope.operators.history import distinct_runs

# Quarantine reasons, in the order they are tested.
REASONS = ["no_date", "no_time", "no_duration", "bad_date", "unknown_job"]
OK = "ok"


def _with_known_jobs(history: DataFrame, jobs: DataFrame) -> DataFrame:
    """Each distinct history row, with ``_known`` set where its job exists.

    The job check is a left join with the job keys; Spark broadcasts the keys
    when they are below the size threshold and otherwise splits skewed
    partitions of a busy job at runtime. It splits only what a shuffle hands
    straight to the join, so the distinct keys are shuffled once more.
    """
    known = jobs.select("server", "job_id").distinct().repartition("job_id").withColumn("_known", F.lit(True))
    return distinct_runs(history).join(known, ["server", "job_id"], "left")


def with_reason(history: DataFrame, jobs: DataFrame) -> DataFrame:
    """Each distinct history row with the first reason that applies, or ``ok``."""
    date = F.col("run_date")
    reason = (
        F.when(date.isNull() | (date == 0), F.lit("no_date"))
        .when(F.col("run_time").isNull(), F.lit("no_time"))
        .when(F.col("run_duration").isNull(), F.lit("no_duration"))
        .when(calendar_date(date).isNull(), F.lit("bad_date"))
        .when(F.col("_known").isNull(), F.lit("unknown_job"))
        .otherwise(F.lit(OK))
    )
    return _with_known_jobs(history, jobs).withColumn("reason", reason).drop("_known")


def with_unusable_reason(history: DataFrame, jobs: DataFrame) -> DataFrame:
    """Each distinct history row with the reason why no report can ever show it, or ``ok``."""
    reason = (
        F.when(F.col("run_date").isNull(), F.lit("no_date"))
        .when(F.col("run_time").isNull(), F.lit("no_time"))
        .when(F.col("_known").isNull(), F.lit("unknown_job"))
        .otherwise(F.lit(OK))
    )
    return _with_known_jobs(history, jobs).withColumn("reason", reason).drop("_known")
