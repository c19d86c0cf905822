"""Statistics over run history: durations, counts per day and week, failures, retries.

Inputs are de-duplicated on ``(server, instance_id)`` first. Grouped counts,
sums, minima and maxima are computed with partial aggregation before the
shuffle, so a job that runs every few seconds costs one partial row per task.
Where a per-job statistic has to be matched back to single runs (medians,
standard scores), the match is made on ``(server, job_id, seconds)`` with the
qualifying duration values only, so no task receives all runs of a busy job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobscope.functions.clock import (
    add_seconds,
    calendar_date,
    duration_seconds,
    start_timestamp,
)
from jobscope.operators.history import distinct_runs, job_outcomes, step_outcomes

JOB = ["server", "job_id"]
STEP = ["server", "job_id", "step_id"]


def _failed():
    return F.col("run_status") == 0


def _succeeded():
    return F.col("run_status") == 1


def outcome_runs(history: DataFrame) -> DataFrame:
    """Whole-job outcome rows, one per ``(server, instance_id)``."""
    return distinct_runs(job_outcomes(history))


def step_runs(history: DataFrame) -> DataFrame:
    """Step rows, one per ``(server, instance_id)``."""
    return distinct_runs(step_outcomes(history))


def timed(rows: DataFrame) -> DataFrame:
    """Rows with a duration, with ``seconds`` added."""
    return rows.where(F.col("run_duration").isNotNull()).withColumn(
        "seconds", duration_seconds("run_duration")
    )


def duration_stats(history: DataFrame, keys=JOB, steps: bool = False) -> DataFrame:
    rows = timed(step_runs(history) if steps else outcome_runs(history))
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("runs"),
        F.min("seconds").alias("min_seconds"),
        F.max("seconds").alias("max_seconds"),
        F.avg("seconds").alias("mean_seconds"),
    )


def job_duration_stats(history: DataFrame) -> DataFrame:
    return duration_stats(history, JOB)


def step_duration_stats(history: DataFrame) -> DataFrame:
    return duration_stats(history, STEP, steps=True)


def job_daily_run_counts(history: DataFrame) -> DataFrame:
    rows = outcome_runs(history).where(F.col("run_date").isNotNull() & (F.col("run_date") != 0))
    return rows.groupBy("server", "run_date").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(_failed()).alias("failed"),
        F.count_if(_succeeded()).alias("succeeded"),
        F.count_if(~_failed() & ~_succeeded()).alias("other"),
    )


def run_start_heatmap(history: DataFrame) -> DataFrame:
    """Runs per server, ISO weekday (1 Monday .. 7 Sunday) and hour of the start."""
    day = calendar_date("run_date")
    rows = outcome_runs(history).where(day.isNotNull() & F.col("run_time").isNotNull())
    return rows.groupBy(
        "server",
        (F.weekday(day) + 1).alias("weekday"),
        F.floor(F.col("run_time") / 10000).cast("int").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("runs"))


def weekly_success_rate(history: DataFrame) -> DataFrame:
    """Runs and success share per job and ISO week (weeks start on Monday)."""
    day = calendar_date("run_date")
    rows = outcome_runs(history).where(day.isNotNull())
    week = F.to_date(F.date_trunc("week", day)).alias("week_start")
    return (
        rows.groupBy(*JOB, week)
        .agg(F.count(F.lit(1)).alias("runs"), F.count_if(_succeeded()).alias("succeeded"))
        .withColumn("success_rate", F.col("succeeded") / F.col("runs"))
    )


def failure_message_counts(history: DataFrame) -> DataFrame:
    """Failed step rows per server and error number and severity."""
    rows = step_runs(history.where(_failed()))
    return rows.groupBy("server", "sql_message_id", "sql_severity").agg(
        F.count(F.lit(1)).alias("failures"),
        F.countDistinct("job_id").alias("jobs"),
        F.max("run_date").alias("last_date"),
    )


def subsystem_failure_rates(history: DataFrame, steps: DataFrame) -> DataFrame:
    """Failure rate of step executions per step type.

    Executions are first counted per step, then the step catalog is joined to
    those counts, so the join never sees single runs.
    """
    per_step = step_runs(history).groupBy(*STEP).agg(
        F.count(F.lit(1)).alias("_runs"), F.count_if(_failed()).alias("_failures")
    )
    return (
        per_step.join(steps.select(*STEP, "subsystem"), STEP, "inner")
        .groupBy("subsystem")
        .agg(F.sum("_runs").alias("runs"), F.sum("_failures").alias("failures"))
        .withColumn("failure_rate", F.col("failures") / F.col("runs"))
    )


def retry_effectiveness(history: DataFrame) -> DataFrame:
    rows = step_runs(history.where(F.col("retries_attempted") > 0))
    return rows.groupBy(*STEP).agg(
        F.count(F.lit(1)).alias("retried_runs"),
        F.count_if(_succeeded()).alias("retried_succeeded"),
        F.sum("retries_attempted").cast("bigint").alias("retries"),
    )


def top_failing_jobs(history: DataFrame, jobs: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` jobs with the most failed runs; ties by server, then job id.

    The top rows are found per task and merged (no global sort), and names are
    joined to those rows only.
    """
    failures = outcome_runs(history.where(_failed())).groupBy(*JOB).agg(F.count(F.lit(1)).alias("failures"))
    best = failures.orderBy(F.col("failures").desc(), "server", "job_id").limit(top)
    names = jobs.select(*JOB, F.col("name").alias("job_name"))
    order = Window.orderBy(F.col("failures").desc(), "server", "job_id")
    return (
        best.join(names, JOB, "left")
        .withColumn("rank", F.row_number().over(order))
        .select("rank", "server", "job_id", "job_name", "failures")
    )


def stale_jobs(history: DataFrame, jobs: DataFrame, cutoff_date: int) -> DataFrame:
    """Enabled jobs whose latest run date is before ``cutoff_date``, 0, or missing.

    A job's latest run is its greatest dated and timed outcome row, so its date
    is simply the greatest such run date.
    """
    last = (
        job_outcomes(history)
        .where(F.col("run_date").isNotNull() & F.col("run_time").isNotNull())
        .groupBy(*JOB)
        .agg(F.max("run_date").alias("last_run_date"))
    )
    return (
        jobs.where(F.col("enabled") == 1)
        .join(last, JOB, "left")
        .where(
            F.col("last_run_date").isNull()
            | (F.col("last_run_date") == 0)
            | (F.col("last_run_date") < cutoff_date)
        )
        .select("server", "job_id", F.col("name").alias("job_name"), "last_run_date")
    )


def step_time_share(history: DataFrame) -> DataFrame:
    """Each step's share of its job's total step execution time."""
    per_step = timed(step_runs(history)).groupBy(*STEP).agg(F.sum("seconds").alias("seconds"))
    job_total = F.sum("seconds").over(Window.partitionBy(*JOB))
    return per_step.withColumn(
        "share", F.when(job_total != 0, F.col("seconds") / job_total)
    ).select(*STEP, F.col("seconds").cast("bigint").alias("seconds"), "share")


def step_last_run_mismatch(history: DataFrame, steps: DataFrame) -> DataFrame:
    """Steps whose own last-run date and time differ from their latest history row."""
    latest = (
        step_outcomes(history)
        .where(F.col("run_date").isNotNull() & F.col("run_time").isNotNull())
        .groupBy(*STEP)
        .agg(F.max(F.struct("run_date", "run_time")).alias("_latest"))
        .select(
            *STEP,
            F.col("_latest.run_date").alias("history_date"),
            F.col("_latest.run_time").alias("history_time"),
        )
    )
    same = (F.col("last_run_date") == F.col("history_date")) & (
        F.col("last_run_time") == F.col("history_time")
    )
    return (
        steps.join(latest, STEP, "inner")
        .where(~F.coalesce(same, F.lit(False)))
        .select(*STEP, "last_run_date", "last_run_time", "history_date", "history_time")
    )


def history_gaps(history: DataFrame, bucket_width: int = 1 << 20) -> DataFrame:
    """Ranges of missing ``instance_id`` values per server.

    Ids are cut into buckets of ``bucket_width`` values. Gaps inside a bucket
    come from a window over that bucket (at most ``bucket_width`` rows, since ids
    are unique per server); gaps across buckets come from a window over the
    per-bucket minimum and maximum. No task holds a whole server's history.
    """
    ids = history.select("server", "instance_id").where(F.col("instance_id").isNotNull()).distinct()
    ids = ids.withColumn("_bucket", F.floor(F.col("instance_id") / bucket_width))
    inner = Window.partitionBy("server", "_bucket").orderBy("instance_id")
    within = ids.withColumn("_prev", F.lag("instance_id").over(inner)).select(
        "server", F.col("_prev").alias("a"), F.col("instance_id").alias("b")
    )
    buckets = ids.groupBy("server", "_bucket").agg(
        F.min("instance_id").alias("_lo"), F.max("instance_id").alias("_hi")
    )
    across = buckets.withColumn(
        "a", F.lag("_hi").over(Window.partitionBy("server").orderBy("_bucket"))
    ).select("server", "a", F.col("_lo").alias("b"))
    pairs = within.unionByName(across).where(
        F.col("a").isNotNull() & (F.col("b") - F.col("a") > 1)
    )
    return pairs.select(
        "server",
        (F.col("a") + 1).alias("gap_start"),
        (F.col("b") - 1).alias("gap_end"),
        (F.col("b") - F.col("a") - 1).alias("missing"),
    )


def run_intervals(history: DataFrame, steps: bool = False, all_rows: bool = False) -> DataFrame:
    """Runs with ``start`` and ``end`` timestamps (valid date, time and duration)."""
    rows = distinct_runs(history) if all_rows else (step_runs(history) if steps else outcome_runs(history))
    start = start_timestamp("run_date", "run_time")
    return (
        rows.where(F.col("run_duration").isNotNull())
        .withColumn("start", start)
        .where(F.col("start").isNotNull())
        .withColumn("seconds", duration_seconds("run_duration"))
        .withColumn("end", add_seconds("start", "seconds"))
    )


def collection_lag(history: DataFrame) -> DataFrame:
    """Per server, how long after the run's end rows were collected (whole seconds, floored)."""
    rows = run_intervals(history, all_rows=True)
    lag = F.floor(F.timestamp_diff("MICROSECOND", F.col("end"), F.col("collected_at")) / 1_000_000)
    return (
        rows.withColumn("_lag", lag.cast("bigint"))
        .groupBy("server")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.max("_lag").alias("max_lag_seconds"),
            F.count_if(F.col("_lag") > 3600).alias("late_rows"),
        )
    )


def post_change_failures(history: DataFrame, jobs: DataFrame, first_start, last_start) -> DataFrame:
    """Failure counts before and after each job's last change within the history period.

    Runs are counted per job and day first. Only those of the day of the change are
    compared one by one, so a busy job's history never meets in one task.
    """
    rows = outcome_runs(history).withColumn("start", start_timestamp("run_date", "run_time")).where(
        F.col("start").isNotNull()
    )
    changed = jobs.where(F.col("date_modified").between(F.lit(first_start), F.lit(last_start))).select(
        *JOB, "date_modified"
    )
    rows = rows.select(*JOB, "start", F.to_date("start").alias("day"), _failed().cast("int").alias("failed"))
    change = changed.withColumn("change_day", F.to_date("date_modified"))
    daily = rows.groupBy(*JOB, "day").agg(F.count(F.lit(1)).alias("runs"), F.sum("failed").alias("failed"))
    other_days = (
        daily.join(change, JOB, "inner")
        .where(F.col("day") != F.col("change_day"))
        .select(*JOB, (F.col("day") < F.col("change_day")).alias("before"), "runs", "failed")
    )
    same_day = rows.join(change.withColumnRenamed("change_day", "day"), [*JOB, "day"], "inner").select(
        *JOB, (F.col("start") < F.col("date_modified")).alias("before"), F.lit(1).alias("runs"), "failed"
    )
    before = F.col("before")
    counts = (
        other_days.unionByName(same_day)
        .groupBy(*JOB)
        .agg(
            F.sum(F.when(before, F.col("runs"))).alias("runs_before"),
            F.sum(F.when(before, F.col("failed"))).alias("failed_before"),
            F.sum(F.when(~before, F.col("runs"))).alias("runs_after"),
            F.sum(F.when(~before, F.col("failed"))).alias("failed_after"),
        )
    )
    zero = F.lit(0).cast("bigint")
    return changed.join(counts, JOB, "left").select(
        *JOB,
        "date_modified",
        *[F.coalesce(c, zero).alias(c) for c in ("runs_before", "failed_before", "runs_after", "failed_after")],
    )


def duration_values(history: DataFrame) -> DataFrame:
    """How often each duration occurs per job: ``server, job_id, seconds, n``."""
    return timed(outcome_runs(history)).groupBy(*JOB, "seconds").agg(F.count(F.lit(1)).alias("n"))


def job_medians(values: DataFrame) -> DataFrame:
    """Exact median per job: the duration at position ceil(n/2) in ascending order.

    Works on the distinct durations of a job with their counts, so the window
    holds one row per distinct value, not one per run.
    """
    job = Window.partitionBy(*JOB)
    upto = Window.partitionBy(*JOB).orderBy("seconds").rowsBetween(Window.unboundedPreceding, 0)
    ranked = values.withColumn("_total", F.sum("n").over(job)).withColumn("_upto", F.sum("n").over(upto))
    return (
        ranked.where(F.col("_upto") >= F.ceil(F.col("_total") / 2))
        .groupBy(*JOB)
        .agg(F.min("seconds").alias("median_seconds"))
    )


def long_running_jobs(history: DataFrame, factor: int = 3, floor_seconds: int = 600) -> DataFrame:
    """Runs longer than ``factor`` times their job's median and than ``floor_seconds``."""
    values = duration_values(history)
    medians = job_medians(values)
    slow = (
        values.join(medians, JOB, "inner")
        .where((F.col("seconds") > factor * F.col("median_seconds")) & (F.col("seconds") > floor_seconds))
        .select(*JOB, "seconds", "median_seconds")
    )
    runs = timed(outcome_runs(history)).select("server", "instance_id", "job_id", "run_date", "run_time", "seconds")
    return runs.join(slow, [*JOB, "seconds"], "inner").select(
        "server", "instance_id", "job_id", "run_date", "run_time", "seconds", "median_seconds"
    )


def duration_outliers(history: DataFrame, min_runs: int = 30, threshold: float = 4.0) -> DataFrame:
    """Runs whose duration lies more than ``threshold`` population deviations from the job mean.

    Mean and deviation are mergeable aggregates; the extreme duration values of
    each job are then matched back to the runs that have them.
    """
    runs = timed(outcome_runs(history)).select("server", "instance_id", "job_id", "seconds")
    stats = (
        runs.groupBy(*JOB)
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.avg("seconds").alias("_mean"),
            F.stddev_pop("seconds").alias("_std"),
        )
        .where((F.col("_n") >= min_runs) & (F.col("_std") > 0))
    )
    extreme = (
        duration_values(history)
        .join(stats, JOB, "inner")
        .withColumn("z", (F.col("seconds") - F.col("_mean")) / F.col("_std"))
        .where(F.abs("z") > threshold)
        .select(*JOB, "seconds", "z")
    )
    return runs.join(extreme, [*JOB, "seconds"], "inner").select("server", "instance_id", "job_id", "seconds", "z")


def approx_duration_quantiles(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of run duration per job (mergeable sketch)."""
    rows = timed(outcome_runs(history))
    q = F.percentile_approx("seconds", [0.5, 0.95], accuracy)
    return rows.groupBy(*JOB).agg(F.count(F.lit(1)).alias("runs"), q.alias("_q")).select(
        *JOB,
        "runs",
        F.col("_q")[0].cast("bigint").alias("p50_seconds"),
        F.col("_q")[1].cast("bigint").alias("p95_seconds"),
    )


def approx_distinct_jobs_per_day(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ``(server, job_id)`` per run date (HyperLogLog++, mergeable)."""
    rows = history.where(F.col("run_date").isNotNull() & (F.col("run_date") != 0))
    return rows.groupBy("run_date").agg(
        F.approx_count_distinct(F.xxhash64("server", "job_id"), rsd).cast("double").alias("jobs_estimate")
    )


def failure_message_totals(history: DataFrame) -> DataFrame:
    """Failed step rows per message text, each ``(server, instance_id)`` once."""
    rows = step_outcomes(history).where(_failed() & F.col("message").isNotNull())
    per_run = rows.select("message", "server", "instance_id").distinct()
    return per_run.groupBy("message").agg(F.count(F.lit(1)).alias("count_estimate"))
