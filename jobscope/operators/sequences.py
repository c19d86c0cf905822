"""Ordered scans over a job's runs or a server's timeline, without one task per group.

A per-job ordered scan written as one window over the whole job would send every
run of a busy job to one task. Here the order is cut into chunks whose size has
a natural bound (a job's runs on one day, a server's ids within one id bucket,
a server's events within one clock hour). A window runs inside each chunk, a
second window runs over one summary row per chunk to carry counts across chunk
boundaries, and everything else is grouping with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobscope.functions.clock import hour_start
from jobscope.operators.history import distinct_runs, job_outcomes
from jobscope.operators.runs import job_medians, run_intervals

JOB = ["server", "job_id"]


def _prefix_before(summary: DataFrame, keys, order: str, value: str, name: str) -> DataFrame:
    """Adds ``name`` = sum of ``value`` over the earlier chunks of the same group."""
    earlier = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return summary.withColumn(name, F.coalesce(F.sum(value).over(earlier), F.lit(0)).cast("bigint"))


def failure_islands(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Runs of consecutive failed outcomes per job, and per-job totals.

    Order: run date, run time, instance id. A failed run's island is the number
    of non-failed runs before it in its job, computed as (non-failed runs on
    earlier days) + (non-failed runs earlier on the same day).

    Returns ``islands`` (server, job_id, island, length, first key) and
    ``totals`` (server, job_id, non_failed, last run key).
    """
    rows = (
        distinct_runs(job_outcomes(history))
        .where(F.col("run_date").isNotNull() & F.col("run_time").isNotNull())
        .select(*JOB, "run_date", "run_time", "instance_id", "run_status")
        .withColumn("_ok", F.when(F.col("run_status") == 0, 0).otherwise(1))
    )
    days = rows.groupBy(*JOB, "run_date").agg(F.sum("_ok").alias("_day_ok"))
    days = _prefix_before(days, JOB, "run_date", "_day_ok", "_ok_before_day")
    in_day = (
        Window.partitionBy(*JOB, "run_date")
        .orderBy("run_time", "instance_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    failed = (
        rows.withColumn("_ok_before", F.coalesce(F.sum("_ok").over(in_day), F.lit(0)))
        .where(F.col("_ok") == 0)
        .join(days.select(*JOB, "run_date", "_ok_before_day"), [*JOB, "run_date"], "inner")
        .withColumn("island", F.col("_ok_before_day") + F.col("_ok_before"))
    )
    islands = failed.groupBy(*JOB, "island").agg(
        F.count(F.lit(1)).alias("length"),
        F.min(F.struct("run_date", "run_time", "instance_id")).alias("first"),
    )
    totals = rows.groupBy(*JOB).agg(
        F.sum("_ok").cast("bigint").alias("non_failed"),
        F.max(F.struct("run_date", "run_time", "instance_id")).alias("last"),
    )
    return islands, totals


def failure_streaks(history: DataFrame) -> DataFrame:
    """Per job with failures: failed runs, the longest streak and where the earliest longest one starts."""
    islands, _ = failure_islands(history)
    earliest_first = F.struct(
        F.col("length"),
        -F.col("first.run_date"),
        -F.col("first.run_time"),
        -F.col("first.instance_id"),
    )
    best = F.max_by(F.col("first.instance_id"), earliest_first)
    return islands.groupBy(*JOB).agg(
        F.sum("length").cast("bigint").alias("failures"),
        F.max("length").alias("longest_streak"),
        best.alias("streak_start_instance"),
    )


def current_failure_streak(history: DataFrame, jobs: DataFrame) -> DataFrame:
    """Jobs whose latest runs failed, with how many failed in a row at the end."""
    islands, totals = failure_islands(history)
    trailing = islands.join(
        totals.withColumnRenamed("non_failed", "island"), [*JOB, "island"], "inner"
    ).select(*JOB, F.col("length").alias("current_streak"), F.col("last.run_date").alias("last_failure_date"))
    names = jobs.select(*JOB, F.col("name").alias("job_name"))
    return trailing.join(names, JOB, "left").select(
        *JOB, "job_name", "current_streak", "last_failure_date"
    )


def numbered_sessions(history: DataFrame, columns: list[str], bucket_width: int = 1 << 20) -> DataFrame:
    """History rows with ``k``, which ties each outcome row to the step rows before it.

    ``k`` is the number of outcome rows of the job with a smaller instance id. A step
    row belongs to the outcome row with the same ``k`` (the next outcome after it).
    It is a prefix count computed per id bucket plus the outcomes of the job's earlier
    buckets. ``_outcome`` is 1 for outcome rows.
    """
    rows = distinct_runs(history).select(*JOB, "instance_id", "step_id", "run_status", *columns).where(
        F.col("step_id").isNotNull() & F.col("instance_id").isNotNull()
    )
    rows = rows.withColumn("_outcome", F.when(F.col("step_id") == 0, 1).otherwise(0)).withColumn(
        "_bucket", F.floor(F.col("instance_id") / bucket_width)
    )
    buckets = rows.groupBy(*JOB, "_bucket").agg(F.sum("_outcome").alias("_n"))
    buckets = _prefix_before(buckets, JOB, "_bucket", "_n", "_before_bucket")
    in_bucket = (
        Window.partitionBy(*JOB, "_bucket").orderBy("instance_id").rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        rows.withColumn("_before", F.coalesce(F.sum("_outcome").over(in_bucket), F.lit(0)))
        .join(buckets.select(*JOB, "_bucket", "_before_bucket"), [*JOB, "_bucket"], "inner")
        .withColumn("k", F.col("_before_bucket") + F.col("_before"))
    )


def job_run_sessions(history: DataFrame) -> DataFrame:
    """Each outcome row with what the steps of the same execution did."""
    ranked = numbered_sessions(history, [])
    failed = F.col("run_status") == 0
    sessions = (
        ranked.where(F.col("_outcome") == 0)
        .groupBy(*JOB, "k")
        .agg(
            F.count(F.lit(1)).alias("steps_run"),
            F.count_if(failed).alias("failed_steps"),
            F.max(F.struct("instance_id", "step_id")).alias("_last"),
        )
    )
    outcomes = ranked.where(F.col("_outcome") == 1).select(*JOB, "k", "instance_id", "run_status")
    zero = F.lit(0).cast("bigint")
    return outcomes.join(sessions, [*JOB, "k"], "left").select(
        "server",
        "instance_id",
        "job_id",
        "run_status",
        F.coalesce("steps_run", zero).alias("steps_run"),
        F.coalesce("failed_steps", zero).alias("failed_steps"),
        F.col("_last.step_id").alias("last_step_id"),
    )


def _events(history: DataFrame) -> DataFrame:
    """+1 at each run start and -1 at its end, for runs of positive length."""
    runs = run_intervals(history).where(F.col("seconds") > 0)
    return runs.select(
        "server",
        F.explode(
            F.array(
                F.struct(F.col("start").alias("at"), F.lit(1).alias("delta")),
                F.struct(F.col("end").alias("at"), F.lit(-1).alias("delta")),
            )
        ).alias("e"),
    ).select("server", "e.at", "e.delta")


def concurrent_runs_peak(history: DataFrame) -> DataFrame:
    """Per server, the most runs in progress at one instant and the first instant it happened.

    Runs occupy ``[start, end)``. Events are swept in time order with ends
    before starts at the same instant; the level before each clock hour comes
    from the net events of the server's earlier hours.
    """
    events = _events(history).withColumn("_hour", F.date_trunc("hour", "at"))
    hours = events.groupBy("server", "_hour").agg(F.sum("delta").alias("_net"))
    hours = _prefix_before(hours, ["server"], "_hour", "_net", "_level_before")
    in_hour = (
        Window.partitionBy("server", "_hour").orderBy("at", "delta").rowsBetween(Window.unboundedPreceding, 0)
    )
    levels = (
        events.withColumn("_within", F.sum("delta").over(in_hour))
        .join(hours.select("server", "_hour", "_level_before"), ["server", "_hour"], "inner")
        .withColumn("level", F.col("_level_before") + F.col("_within"))
    )
    first_peak = F.struct(-F.col("level"), F.col("at"))
    return levels.groupBy("server").agg(
        F.max("level").cast("bigint").alias("peak_runs"),
        F.min_by("at", first_peak).alias("peak_at"),
    )


def server_busy_hours(history: DataFrame) -> DataFrame:
    """Seconds of job execution per server and clock hour; overlapping runs add up."""
    runs = run_intervals(history).where(F.col("seconds") > 0)
    hours = F.sequence(hour_start("start"), hour_start("end"), F.expr("INTERVAL 1 HOUR"))
    pieces = runs.select("server", "start", "end", F.explode(hours).alias("hour_start"))
    hour_end = F.timestamp_add("HOUR", F.lit(1), F.col("hour_start"))
    lo = F.greatest(F.col("start"), F.col("hour_start"))
    hi = F.least(F.col("end"), hour_end)
    return (
        pieces.withColumn("_s", (hi - lo).cast("interval second").cast("decimal(18,6)").cast("bigint"))
        .where(F.col("_s") > 0)
        .groupBy("server", "hour_start")
        .agg(F.sum("_s").cast("bigint").alias("busy_seconds"))
    )


def failure_incidents(history: DataFrame, gap_seconds: int = 900) -> DataFrame:
    """Failed runs of a server that end at most ``gap_seconds`` apart, as one incident each.

    Failures are first grouped within each clock hour, where a group has its first and
    last moment. Groups are then joined across hours, so only they meet per server.
    """
    failed = run_intervals(history.where(F.col("run_status") == 0)).select("server", "job_id", F.col("end").alias("at"))
    failed = failed.withColumn("_hour", hour_start("at"))

    def numbered(rows: DataFrame, keys: list[str], first: str, last: str, name: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(first)
        pause = F.timestamp_diff("SECOND", F.lag(last).over(order), F.col(first)) > gap_seconds
        rows = rows.withColumn("_new", F.coalesce(pause, F.lit(False)).cast("int"))
        return rows.withColumn(name, F.sum("_new").over(order)).drop("_new")

    group = ["server", "_hour", "_group"]
    jobs = (
        numbered(failed, ["server", "_hour"], "at", "at", "_group")
        .groupBy(*group, "job_id")
        .agg(F.min("at").alias("_first"), F.max("at").alias("_last"), F.count(F.lit(1)).alias("_failures"))
    )
    groups = jobs.groupBy(*group).agg(F.min("_first").alias("_begin"), F.max("_last").alias("_end"))
    incidents = numbered(groups, ["server"], "_begin", "_end", "_incident").select(*group, "_incident")
    return (
        jobs.join(incidents, group)
        .groupBy("server", "_incident")
        .agg(
            F.min("_first").alias("started_at"),
            F.max("_last").alias("ended_at"),
            F.sum("_failures").alias("failures"),
            F.countDistinct("job_id").alias("jobs"),
        )
        .drop("_incident")
    )


def failure_diagnosis(history: DataFrame) -> DataFrame:
    """Each failed run with the step and error that caused it, earlier cases, and the run that recovered the job.

    The cause is the last failed step row of the run. Both looks along the job's runs
    go day by day first, so no task needs all runs of a job.
    """
    moment = ["run_date", "run_time", "instance_id"]
    ranked = numbered_sessions(history, ["step_name", "sql_message_id", "message", "run_date", "run_time"])
    cause = F.struct("step_id", "step_name", "sql_message_id", "message")
    causes = ranked.where("_outcome = 0 AND run_status = 0").groupBy(*JOB, "k").agg(F.max_by(cause, "instance_id").alias("cause"))
    runs = ranked.where("_outcome = 1 AND run_date IS NOT NULL AND run_time IS NOT NULL").select(*JOB, *moment, "k", "run_status")

    day = [*JOB, "run_date"]
    success = F.when(F.col("run_status") == 1, F.struct(*moment))
    later_days = Window.partitionBy(*JOB).orderBy("run_date").rowsBetween(1, Window.unboundedFollowing)
    days = runs.groupBy(*day).agg(F.min(success).alias("_day")).withColumn("_later", F.min("_day").over(later_days)).drop("_day")
    later = Window.partitionBy(*day).orderBy("run_time", "instance_id").rowsBetween(1, Window.unboundedFollowing)
    failed = (
        runs.withColumn("_next", F.min(success).over(later))
        .where("run_status = 0")
        .join(days, day)
        .join(causes, [*JOB, "k"], "left")
        .withColumn("recovered_by", F.coalesce(F.col("_next.instance_id"), F.col("_later.instance_id")))
        .select(*JOB, *moment, "recovered_by", "cause", F.xxhash64("cause.step_id", "cause.sql_message_id", F.isnull("cause.sql_message_id")).alias("_kind"))
    )
    kind = [*JOB, "_kind"]
    per_day = failed.groupBy(*kind, "run_date").agg(F.count(F.lit(1)).alias("_n"))
    per_day = _prefix_before(per_day, kind, "run_date", "_n", "_earlier").drop("_n")
    in_day = F.row_number().over(Window.partitionBy(*kind, "run_date").orderBy("run_time", "instance_id")) - 1
    seen = F.when(F.col("cause").isNull(), F.lit(0)).otherwise(F.col("_earlier") + F.col("_in_day"))
    return (
        failed.withColumn("_in_day", in_day)
        .join(per_day, [*kind, "run_date"])
        .select(
            "server",
            "instance_id",
            "job_id",
            F.col("cause.step_id").alias("failed_step_id"),
            F.col("cause.step_name").alias("failed_step_name"),
            F.col("cause.sql_message_id").alias("error_number"),
            F.col("cause.message").alias("error_message"),
            seen.cast("bigint").alias("seen_before"),
            "recovered_by",
        )
    )


def duration_shifts(history: DataFrame) -> DataFrame:
    """Since when each job's successful runs take longer or shorter, by Pettitt's test.

    Ranks come from the distinct durations of a job. Their sums along its runs are
    taken per day first and then within each day. Ranks count twice, to stay whole.
    """
    runs = run_intervals(history.where(F.col("run_status") == 1)).select(*JOB, "instance_id", "start", "seconds")
    values = runs.groupBy(*JOB, "seconds").agg(F.count(F.lit(1)).alias("_same"))
    less = F.coalesce(F.sum("_same").over(Window.partitionBy(*JOB).orderBy("seconds").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    values = values.withColumn("_rank", 2 * less + F.col("_same") + 1).withColumn("n", F.sum("_same").over(Window.partitionBy(*JOB)))
    ranked = runs.join(values.drop("_same"), [*JOB, "seconds"]).withColumn("_day", F.to_date("start"))

    days = ranked.groupBy(*JOB, "_day").agg(F.sum("_rank").alias("_ranks"), F.count(F.lit(1)).alias("_runs"))
    days = _prefix_before(days, JOB, "_day", "_ranks", "_ranks_before")
    days = _prefix_before(days, JOB, "_day", "_runs", "_runs_before").select(*JOB, "_day", "_ranks_before", "_runs_before")
    earlier = Window.partitionBy(*JOB, "_day").orderBy("start", "instance_id").rowsBetween(Window.unboundedPreceding, -1)
    # t runs come before each one; it is the first after a change there.
    placed = (
        ranked.withColumn("_in_day", F.coalesce(F.sum("_rank").over(earlier), F.lit(0)))
        .withColumn("_runs", F.count(F.lit(1)).over(earlier))
        .join(days, [*JOB, "_day"])
        .withColumn("t", F.col("_runs_before") + F.col("_runs"))
        .withColumn("u", F.abs(F.col("_ranks_before") + F.col("_in_day") - F.col("t") * (F.col("n") + 1)))
    )
    change = (
        placed.where("t > 0")
        .groupBy(*JOB)
        .agg(F.max(F.struct("u", (-F.col("t")).alias("minus_t"), "start", "n")).alias("c"))
        .select(*JOB, F.col("c.u").alias("k"), (-F.col("c.minus_t")).alias("runs_before"), F.col("c.start").alias("changed_at"), "c.n")
    )
    sides = placed.join(change.select(*JOB, "runs_before"), JOB).groupBy(*JOB, (F.col("t") >= F.col("runs_before")).alias("after"), "seconds").agg(F.count(F.lit(1)).alias("n"))
    medians = [
        job_medians(sides.where(side)).withColumnRenamed("median_seconds", name)
        for side, name in ((~F.col("after"), "median_before"), (F.col("after"), "median_after"))
    ]
    n, k = F.col("n").cast("double"), F.col("k").cast("double")
    return change.join(medians[0], JOB).join(medians[1], JOB).select(
        *JOB,
        "changed_at",
        "runs_before",
        (F.col("n") - F.col("runs_before")).alias("runs_after"),
        "median_before",
        "median_after",
        F.least(F.lit(1.0), 2 * F.exp(-6 * k * k / (n * n * n + n * n))).alias("p_value"),
    )
