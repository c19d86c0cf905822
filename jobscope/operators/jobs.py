"""Per-job catalog facts: counts, owner, category, description and notification target."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.functions.labels import (
    NO_DESCRIPTION,
    NOTIFY_LEVELS,
    UNCATEGORIZED,
    blank_if,
    code_label,
    count_text,
    yes_no,
)

JOB_KEY = ["server", "job_id"]


def step_counts(steps: DataFrame) -> DataFrame:
    """Steps per job: ``server, job_id, step_count``."""
    return steps.groupBy(*JOB_KEY).agg(F.count(F.lit(1)).alias("step_count"))


def schedule_counts(links: DataFrame, schedules: DataFrame) -> DataFrame:
    """Schedule links per job, dangling links included, and links to enabled schedules.

    One grouping yields both counts: ``server, job_id, schedule_count, enabled_count``.
    """
    enabled = schedules.select("server", "schedule_id", F.col("enabled").alias("_sched_enabled"))
    return (
        links.select("server", "job_id", "schedule_id")
        .join(enabled, ["server", "schedule_id"], "left")
        .groupBy(*JOB_KEY)
        .agg(
            F.count(F.lit(1)).alias("schedule_count"),
            F.count_if(F.col("_sched_enabled") == 1).alias("enabled_count"),
        )
    )


def with_counts(jobs: DataFrame, steps: DataFrame, links: DataFrame, schedules: DataFrame) -> DataFrame:
    """Adds ``step_count``, ``schedule_count`` and ``enabled_count`` (0 when none)."""
    return (
        jobs.join(step_counts(steps), JOB_KEY, "left")
        .join(schedule_counts(links, schedules), JOB_KEY, "left")
        .withColumn("step_count", F.coalesce("step_count", F.lit(0)))
        .withColumn("schedule_count", F.coalesce("schedule_count", F.lit(0)))
        .withColumn("enabled_count", F.coalesce("enabled_count", F.lit(0)))
    )


def count_columns():
    return [
        count_text("step_count").alias("steps"),
        count_text("schedule_count").alias("schedules"),
        count_text("enabled_count").alias("enabled_schedules"),
    ]


def job_counts(jobs: DataFrame, steps: DataFrame, links: DataFrame, schedules: DataFrame) -> DataFrame:
    return with_counts(jobs, steps, links, schedules).select(*JOB_KEY, *count_columns())


def with_owner(jobs: DataFrame, principals: DataFrame, name: str = "owner_name") -> DataFrame:
    """Owner login name from the principal directory; NULL for unknown sids."""
    owners = principals.select(F.col("sid").alias("owner_sid"), F.col("name").alias(name))
    return jobs.join(owners, ["owner_sid"], "left")


def with_category(jobs: DataFrame, categories: DataFrame, how: str = "left") -> DataFrame:
    """Category name as ``category_name``; ``how='inner'`` drops jobs whose category is missing."""
    names = categories.select("server", "category_id", F.col("name").alias("category_name"))
    return jobs.join(names, ["server", "category_id"], how)


def with_operator(jobs: DataFrame, operators: DataFrame) -> DataFrame:
    """The notified operator's ``operator_enabled`` and ``operator_email``."""
    ops = operators.select(
        "server",
        F.col("id").alias("notify_email_operator_id"),
        F.col("enabled").alias("operator_enabled"),
        F.col("email_address").alias("operator_email"),
        F.lit(True).alias("_operator_found"),
    )
    return jobs.join(ops, ["server", "notify_email_operator_id"], "left")


def profile_columns(raw: bool = False):
    """Enabled flag, owner, category and description; placeholders blanked unless ``raw``."""
    category = F.col("category_name")
    description = F.col("description")
    if not raw:
        category = blank_if(category, UNCATEGORIZED)
        description = blank_if(description, NO_DESCRIPTION)
    return [
        yes_no("enabled").alias("job_enabled"),
        F.col("owner_name").alias("job_owner"),
        category.alias("job_category"),
        description.alias("job_description"),
    ]


def notify_columns():
    """When e-mail is sent and to whom; a disabled operator is marked ``(Disabled)``."""
    email = (
        F.when(F.col("notify_email_operator_id") == 0, F.lit(""))
        .when(F.col("operator_enabled") == 0, F.concat(F.lit("(Disabled) "), F.col("operator_email")))
        .otherwise(F.col("operator_email"))
    )
    return [
        code_label("notify_level_email", NOTIFY_LEVELS).alias("email_notify_level"),
        email.alias("email_to_notify"),
    ]


def job_profile(jobs: DataFrame, categories: DataFrame, principals: DataFrame) -> DataFrame:
    enriched = with_category(with_owner(jobs, principals), categories)
    return enriched.select(*JOB_KEY, F.col("name").alias("job_name"), *profile_columns())


def job_notifications(jobs: DataFrame, operators: DataFrame) -> DataFrame:
    return with_operator(jobs, operators).select(*JOB_KEY, *notify_columns())
