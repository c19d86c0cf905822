"""Integrity checks of the fleet catalog: rows that point at things that do not exist.

Each check is an anti-join on a key that includes ``server`` (except owners,
whose directory is fleet-wide). History rows are never joined one by one to the
catalog: they are first reduced to counts per job, so a job with a huge history
cannot make one task hold all its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.functions.labels import NOTIFY_LEVELS, code_label

GO_TO_STEP = 4


def orphan_steps(steps: DataFrame, jobs: DataFrame) -> DataFrame:
    """Steps whose job no longer exists on their server."""
    return steps.join(jobs.select("server", "job_id"), ["server", "job_id"], "left_anti").select(
        "server", "job_id", "step_id", "step_name", "subsystem"
    )


def step_jumps(steps: DataFrame) -> DataFrame:
    """One row per branch that jumps to a named step: ``server, job_id, step_id, branch, target_step_id``."""
    success = steps.where(F.col("on_success_action") == GO_TO_STEP).select(
        "server", "job_id", "step_id", F.lit("success").alias("branch"),
        F.col("on_success_step_id").alias("target_step_id"),
    )
    failure = steps.where(F.col("on_fail_action") == GO_TO_STEP).select(
        "server", "job_id", "step_id", F.lit("failure").alias("branch"),
        F.col("on_fail_step_id").alias("target_step_id"),
    )
    return success.unionByName(failure)


def broken_step_jumps(steps: DataFrame) -> DataFrame:
    """Branches whose target step does not exist in the same job."""
    targets = steps.select("server", "job_id", F.col("step_id").alias("target_step_id"))
    return step_jumps(steps).join(targets, ["server", "job_id", "target_step_id"], "left_anti").select(
        "server", "job_id", "step_id", "branch", "target_step_id"
    )


def dangling_schedule_links(links: DataFrame, schedules: DataFrame, jobs: DataFrame) -> DataFrame:
    """Links to schedules that no longer exist, with the job's name when the job exists."""
    names = jobs.select("server", "job_id", F.col("name").alias("job_name"))
    return (
        links.join(schedules.select("server", "schedule_id"), ["server", "schedule_id"], "left_anti")
        .join(names, ["server", "job_id"], "left")
        .select("server", "job_id", "schedule_id", "job_name")
    )


def unknown_job_owners(jobs: DataFrame, principals: DataFrame) -> DataFrame:
    """Jobs whose owner sid is not in the principal directory."""
    sids = principals.select(F.col("sid").alias("owner_sid"))
    return jobs.join(sids, ["owner_sid"], "left_anti").select(
        "server", "job_id", F.col("name").alias("job_name"), "owner_sid"
    )


def disabled_owner_jobs(jobs: DataFrame, principals: DataFrame) -> DataFrame:
    """Enabled jobs whose owner is a disabled principal, with the owner's name.

    Such jobs fail once the disabled login is removed, so they are listed for
    a change of owner before that happens.
    """
    disabled = (
        principals.where(F.col("is_disabled") == 1)
        .select(F.col("sid").alias("owner_sid"), F.col("name").alias("owner_name"))
        .distinct()
    )
    return (
        jobs.where(F.col("enabled") == 1)
        .join(disabled, ["owner_sid"], "inner")
        .select("server", "job_id", F.col("name").alias("job_name"), "owner_sid", "owner_name")
    )


def _reports_failure(level: str) -> Column:
    return F.coalesce(F.col(level).isin(2, 3), F.lit(False))


def silent_failure_jobs(jobs: DataFrame) -> DataFrame:
    """Enabled jobs whose failures neither e-mail nor the event log reports.

    A notification level reports failures when it is 2 (on failure) or 3 (on
    completion); any other level, NULL included, stays silent on failure.
    """
    return jobs.where(
        (F.col("enabled") == 1)
        & ~_reports_failure("notify_level_email")
        & ~_reports_failure("notify_level_eventlog")
    ).select(
        "server",
        "job_id",
        F.col("name").alias("job_name"),
        code_label("notify_level_email", NOTIFY_LEVELS).alias("email_notify_level"),
        code_label("notify_level_eventlog", NOTIFY_LEVELS).alias("eventlog_notify_level"),
    )


def notification_gaps(jobs: DataFrame, operators: DataFrame) -> DataFrame:
    """Jobs that ask for e-mail but whose operator cannot receive it, with the first reason."""
    ops = operators.select(
        "server",
        F.col("id").alias("notify_email_operator_id"),
        F.lit(True).alias("_found"),
        F.col("enabled").alias("_op_enabled"),
        F.col("email_address").alias("_email"),
    )
    reason = (
        F.when(F.col("notify_email_operator_id") == 0, F.lit("no_operator"))
        .when(F.col("_found").isNull(), F.lit("missing_operator"))
        .when(F.col("_op_enabled") == 0, F.lit("disabled_operator"))
        .when(F.col("_email").isNull() | (F.trim(F.col("_email")) == ""), F.lit("no_address"))
    )
    return (
        jobs.where(F.col("notify_level_email").isin(1, 2, 3))
        .join(ops, ["server", "notify_email_operator_id"], "left")
        .select("server", "job_id", F.col("name").alias("job_name"), "notify_level_email", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def history_job_summary(history: DataFrame) -> DataFrame:
    """Per ``(server, job_id)``: stored rows, distinct runs and undated rows.

    The first grouping removes repeated deliveries (partial aggregation before
    the shuffle); the second reduces to one row per job.
    """
    undated = F.col("run_date").isNull() | F.col("run_time").isNull()
    per_run = history.groupBy("server", "job_id", "instance_id").agg(
        F.count(F.lit(1)).alias("copies"), F.count_if(undated).alias("undated")
    )
    return per_run.groupBy("server", "job_id").agg(
        F.sum("copies").alias("stored_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum("undated").alias("undated_rows"),
    )


def _per_server(df: DataFrame, rule: str, counted: F.Column | None = None) -> DataFrame:
    value = F.count(F.lit(1)) if counted is None else F.sum(counted)
    return df.groupBy("server").agg(value.cast("bigint").alias("violations")).select(
        "server", F.lit(rule).alias("rule"), "violations"
    )


def catalog_validation(cat) -> DataFrame:
    """Violations per server and rule, rules with no violation left out."""
    jobs, steps, links = cat.jobs, cat.job_steps, cat.job_schedules
    job_keys = jobs.select("server", "job_id")
    parts = [
        _per_server(
            jobs.join(cat.categories.select("server", "category_id"), ["server", "category_id"], "left_anti"),
            "missing_category",
        ),
        _per_server(
            jobs.join(cat.principals.select(F.col("sid").alias("owner_sid")), ["owner_sid"], "left_anti"),
            "unknown_owner",
        ),
        _per_server(
            jobs.where(F.col("notify_email_operator_id") != 0).join(
                cat.operators.select("server", F.col("id").alias("notify_email_operator_id")),
                ["server", "notify_email_operator_id"],
                "left_anti",
            ),
            "missing_operator",
        ),
        _per_server(steps.join(job_keys, ["server", "job_id"], "left_anti"), "orphan_step"),
        _per_server(
            broken_step_jumps(steps).select("server", "job_id", "step_id").distinct(), "bad_jump"
        ),
        _per_server(
            steps.where(F.col("proxy_id").isNotNull()).join(
                cat.proxies.select("server", "proxy_id"), ["server", "proxy_id"], "left_anti"
            ),
            "missing_proxy",
        ),
        _per_server(
            links.join(cat.schedules.select("server", "schedule_id"), ["server", "schedule_id"], "left_anti"),
            "dangling_link",
        ),
    ]
    summary = history_job_summary(cat.job_history).join(
        job_keys.withColumn("_known", F.lit(True)), ["server", "job_id"], "left"
    )
    rules = {
        "repeated_history": F.sum(F.col("stored_rows") - F.col("distinct_rows")),
        "undated_history": F.sum("undated_rows"),
        "unknown_job_history": F.sum(F.when(F.col("_known").isNull(), F.col("distinct_rows")).otherwise(0)),
    }
    counted = summary.groupBy("server").agg(*[total.cast("bigint").alias(rule) for rule, total in rules.items()])
    parts.append(counted.unpivot("server", list(rules), "rule", "violations"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.where(F.col("violations") > 0)
