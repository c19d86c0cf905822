"""Run history: outcome and step rows, de-duplication and each job's latest run.

History is the large, append-only table. A job run writes one row per executed
step and then one outcome row with ``step_id = 0``. Collectors deliver some rows
twice; copies agree on ``(server, instance_id)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobscope.functions.clock import duration_seconds, hms_text, run_at_text
from jobscope.functions.labels import JOB_RUN_STATUS, STEP_RUN_STATUS, blank_null, code_label

JOB_KEY = ("server", "job_id")
STEP_KEY = ("server", "job_id", "step_id")


def job_outcomes(history: DataFrame) -> DataFrame:
    """Whole-job outcome rows. A NULL step_id is neither an outcome nor a step row."""
    return history.where(F.col("step_id") == 0)


def step_outcomes(history: DataFrame) -> DataFrame:
    """Step rows (any step_id other than 0)."""
    return history.where(F.col("step_id") != 0)


def distinct_runs(history: DataFrame) -> DataFrame:
    """One row per ``(server, instance_id)``; repeated deliveries are exact copies.

    The key also names ``job_id`` (equal in copies) so the job survives the
    de-duplication. Rows are spread by ``instance_id`` as well, so a busy job's
    runs land in many tasks; a later grouping by job shuffles only the partial
    aggregates of each task, not the runs.
    """
    return history.dropDuplicates(["server", "job_id", "instance_id"])


def with_seconds(history: DataFrame, source: str = "run_duration", name: str = "seconds") -> DataFrame:
    return history.withColumn(name, duration_seconds(source))


def latest_runs(rows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """All rows at the greatest ``(run_date, run_time)`` of each group, ties kept.

    Rows without a date or time never count. ``rank() == 1`` lets Spark put a
    partial per-group limit before the shuffle, so a job that runs every few
    seconds sends only its local latest rows across the network. Copies are
    removed afterwards within the same partitioning.
    """
    order = Window.partitionBy(*keys).orderBy(F.col("run_date").desc(), F.col("run_time").desc())
    return (
        rows.where(F.col("run_date").isNotNull() & F.col("run_time").isNotNull())
        .withColumn("_rank", F.rank().over(order))
        .where(F.col("_rank") == 1)
        .drop("_rank")
        .dropDuplicates([*keys, "instance_id"])
    )


def latest_job_runs(history: DataFrame) -> DataFrame:
    """Each job's most recent outcome rows with all history columns."""
    return latest_runs(job_outcomes(history), JOB_KEY)


def latest_step_runs(history: DataFrame) -> DataFrame:
    """Each step's most recent step rows; steps of one job may show different runs."""
    return latest_runs(step_outcomes(history), STEP_KEY)


def with_last_run(jobs: DataFrame, history: DataFrame) -> DataFrame:
    """Adds the formatted last run of each job.

    A job is repeated once per tied latest outcome row; a job that never ran
    keeps one row with ``No info`` and empty texts.
    """
    latest = latest_job_runs(history).select(
        *JOB_KEY,
        F.lit(True).alias("_ran"),
        F.col("run_date").alias("_run_date"),
        F.col("run_time").alias("_run_time"),
        F.col("run_duration").alias("_run_duration"),
        F.col("run_status").alias("_run_status"),
        F.col("message").alias("_message"),
    )
    ran = F.col("_ran").isNotNull()
    return (
        jobs.join(latest, list(JOB_KEY), "left")
        .withColumn(
            "last_run_at",
            F.when(ran, run_at_text("_run_date", "_run_time")).otherwise(F.lit("No info")),
        )
        .withColumn(
            "last_run_duration",
            F.when(ran & F.col("_run_duration").isNotNull(), hms_text("_run_duration")).otherwise(
                F.lit("")
            ),
        )
        .withColumn(
            "last_run_status",
            F.when(~ran, F.lit("")).otherwise(code_label("_run_status", JOB_RUN_STATUS)),
        )
        .withColumn("last_run_message", blank_null("_message"))
        .drop("_ran", "_run_date", "_run_time", "_run_duration", "_run_status", "_message")
    )


LAST_RUN_COLUMNS = ["last_run_at", "last_run_duration", "last_run_status", "last_run_message"]


def job_last_run(jobs: DataFrame, history: DataFrame) -> DataFrame:
    """Each job with its last run formatted; a job is repeated once per tied latest row."""
    return with_last_run(jobs, history).select(
        *JOB_KEY, F.col("name").alias("job_name"), *LAST_RUN_COLUMNS
    )


def with_step_last_run(steps: DataFrame, history: DataFrame) -> DataFrame:
    """Adds each step's last run: snapshot columns of the step, message from history.

    Date, duration and status come from the step row even where history
    disagrees; a step is repeated once per tied latest history row.
    """
    latest = latest_step_runs(history).select(*STEP_KEY, F.col("message").alias("_message"))
    never = F.col("last_run_date").isNull() | (F.col("last_run_date") == 0)
    return (
        steps.join(latest, list(STEP_KEY), "left")
        .withColumn("_at", run_at_text("last_run_date", "last_run_time"))
        .withColumn(
            "_duration",
            F.when(never & (F.col("last_run_duration") == 0), F.lit("")).otherwise(
                hms_text("last_run_duration")
            ),
        )
        .withColumn(
            "_status",
            F.when(never & (F.col("last_run_outcome") == 0), F.lit("")).otherwise(
                code_label("last_run_outcome", STEP_RUN_STATUS)
            ),
        )
        .withColumn("last_run_message", blank_null("_message"))
        .drop("_message")
    )


def step_last_run(steps: DataFrame, history: DataFrame) -> DataFrame:
    return with_step_last_run(steps, history).select(
        *STEP_KEY,
        F.col("_at").alias("last_run_at"),
        F.col("_duration").alias("last_run_duration"),
        F.col("_status").alias("last_run_status"),
        "last_run_message",
    )
