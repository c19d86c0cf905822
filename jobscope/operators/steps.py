"""Per-step catalog facts: job name, run-as account, database and branch labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.functions.labels import blank_null, branch_text

STEP_KEY = ["server", "job_id", "step_id"]


def with_job(steps: DataFrame, jobs: DataFrame, columns=("name",)) -> DataFrame:
    """Steps joined to their job; steps of deleted jobs are dropped."""
    job_cols = [F.col(c).alias("job_name") if c == "name" else F.col(c) for c in columns]
    return steps.join(jobs.select("server", "job_id", *job_cols), ["server", "job_id"], "inner")


def with_proxy(steps: DataFrame, proxies: DataFrame) -> DataFrame:
    """Run-as proxy name as ``proxy_name`` (NULL for the agent account or a missing proxy)."""
    names = proxies.select("server", "proxy_id", F.col("name").alias("proxy_name"))
    return steps.join(names, ["server", "proxy_id"], "left")


def with_branch_targets(steps: DataFrame, catalog_steps: DataFrame | None = None) -> DataFrame:
    """Names of the success and failure jump targets within the same job.

    Two left joins to the step table on ``(server, job_id, target id)``; a
    target id that names no step of the job leaves the name NULL. The targets
    come from ``catalog_steps`` (default ``steps``), so a report whose step rows
    already carry job and proxy columns looks its targets up in the plain step
    table instead of joining those again.
    """
    names = (steps if catalog_steps is None else catalog_steps).select(
        "server",
        "job_id",
        F.col("step_id").alias("_target_id"),
        F.col("step_name").alias("_target_name"),
    )
    success = names.withColumnRenamed("_target_id", "on_success_step_id").withColumnRenamed(
        "_target_name", "on_success_name"
    )
    failure = names.withColumnRenamed("_target_id", "on_fail_step_id").withColumnRenamed(
        "_target_name", "on_fail_name"
    )
    return steps.join(success, ["server", "job_id", "on_success_step_id"], "left").join(
        failure, ["server", "job_id", "on_fail_step_id"], "left"
    )


def flow_columns():
    return [
        branch_text("on_success_action", "on_success_step_id", "on_success_name").alias("on_success"),
        branch_text("on_fail_action", "on_fail_step_id", "on_fail_name").alias("on_failure"),
    ]


def step_flow(steps: DataFrame) -> DataFrame:
    return with_branch_targets(steps).select(*STEP_KEY, *flow_columns())


def step_context(steps: DataFrame, jobs: DataFrame, proxies: DataFrame) -> DataFrame:
    return with_proxy(with_job(steps, jobs), proxies).select(
        *STEP_KEY,
        "job_name",
        blank_null("proxy_name").alias("run_as"),
        blank_null("database_name").alias("database_name"),
    )
