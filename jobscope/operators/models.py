"""Models learned from run history: failure risk of the next run and next run duration.

Features are built from per-job daily aggregates (small: one row per job and
day) and joined back to single runs on ``(server, job_id, day)``, so a busy job
is spread over many join keys. Training uses Spark ML, which aggregates
gradients across tasks; only model coefficients reach the driver.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobscope.functions.clock import calendar_date, duration_seconds
from jobscope.operators.history import distinct_runs, job_outcomes

JOB = ["server", "job_id"]

RISK_FEATURES = [
    "runs_7d",
    "failure_rate_7d",
    "failed_prev_day",
    "failure_rate_all",
    "hour_sin",
    "hour_cos",
    "steps",
    "retrying_steps",
    "subsystems",
]


def dated_outcomes(history: DataFrame) -> DataFrame:
    """Outcome runs with a real calendar day and time, as ``day`` (days since epoch) and ``hour``."""
    day = calendar_date("run_date")
    return (
        distinct_runs(job_outcomes(history))
        .where(day.isNotNull() & F.col("run_time").isNotNull())
        .select(
            *JOB,
            "run_status",
            "run_duration",
            F.datediff(day, F.lit("1970-01-01").cast("date")).alias("day"),
            F.floor(F.col("run_time") / 10000).cast("int").alias("hour"),
        )
    )


def daily_history(runs: DataFrame) -> DataFrame:
    """Runs and failures per job and day, with the 7 previous days and all earlier days summed."""
    daily = runs.groupBy(*JOB, "day").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(F.col("run_status") == 0).alias("failures")
    )
    week = Window.partitionBy(*JOB).orderBy("day").rangeBetween(-7, -1)
    before = Window.partitionBy(*JOB).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    prev = Window.partitionBy(*JOB).orderBy("day").rangeBetween(-1, -1)
    return (
        daily.withColumn("_runs_7d", F.coalesce(F.sum("runs").over(week), F.lit(0)))
        .withColumn("_fail_7d", F.coalesce(F.sum("failures").over(week), F.lit(0)))
        .withColumn("_runs_all", F.coalesce(F.sum("runs").over(before), F.lit(0)))
        .withColumn("_fail_all", F.coalesce(F.sum("failures").over(before), F.lit(0)))
        .withColumn("_fail_prev", F.coalesce(F.sum("failures").over(prev), F.lit(0)))
    )


def _rates(df: DataFrame) -> DataFrame:
    """Smoothed failure rates (one imaginary success added) from the summed columns."""
    return (
        df.withColumn("runs_7d", F.col("_runs_7d").cast("double"))
        .withColumn("failure_rate_7d", F.col("_fail_7d") / (F.col("_runs_7d") + 1))
        .withColumn("failed_prev_day", (F.col("_fail_prev") > 0).cast("double"))
        .withColumn("failure_rate_all", F.col("_fail_all") / (F.col("_runs_all") + 1))
    )


def _hour_features(df: DataFrame, hour: str = "hour") -> DataFrame:
    angle = F.coalesce(F.col(hour), F.lit(0)) * (2 * math.pi / 24)
    return df.withColumn("hour_sin", F.sin(angle)).withColumn("hour_cos", F.cos(angle))


def step_features(steps: DataFrame) -> DataFrame:
    return steps.groupBy(*JOB).agg(
        F.count(F.lit(1)).cast("double").alias("steps"),
        F.count_if(F.col("retry_attempts") > 0).cast("double").alias("retrying_steps"),
        F.countDistinct("subsystem").cast("double").alias("subsystems"),
    )


def risk_training_rows(history: DataFrame, steps: DataFrame) -> DataFrame:
    """One row per dated outcome run: label (failed) and features known before its day."""
    runs = dated_outcomes(history)
    days = _rates(daily_history(runs)).select(
        *JOB, "day", "runs_7d", "failure_rate_7d", "failed_prev_day", "failure_rate_all"
    )
    # Step features join the daily rows, so that a busy job's runs are spread by day.
    days = days.join(step_features(steps), JOB, "left")
    rows = runs.join(days, [*JOB, "day"], "inner")
    rows = _hour_features(rows).fillna(0.0, subset=["steps", "retrying_steps", "subsystems"])
    return rows.withColumn("label", (F.col("run_status") == 0).cast("double"))


def fit_failure_model(train: DataFrame):
    assembler = VectorAssembler(inputCols=RISK_FEATURES, outputCol="features")
    model = LogisticRegression(maxIter=50, regParam=0.01, elasticNetParam=0.0, standardization=True)
    return Pipeline(stages=[assembler, model]).fit(train)


def probability_of_failure(scored: DataFrame) -> DataFrame:
    from pyspark.ml.functions import vector_to_array

    return scored.withColumn("failure_probability", vector_to_array("probability")[1])


def log_loss(scored: DataFrame, p: str = "failure_probability") -> DataFrame:
    eps = 1e-12
    q = F.least(F.greatest(F.col(p), F.lit(eps)), F.lit(1 - eps))
    return scored.agg(
        F.avg(-(F.col("label") * F.log(q) + (1 - F.col("label")) * F.log(1 - q))).alias("log_loss"),
        F.avg("label").alias("base_rate"),
        F.count(F.lit(1)).alias("rows"),
    )


def failure_risk(history: DataFrame, jobs: DataFrame, steps: DataFrame, holdout_days: int = 14):
    """Train on all but the last ``holdout_days`` days, check on them, score every enabled job.

    Returns ``(scores, evaluation)``: scores as a DataFrame, and the held-out
    ``log_loss``, ``base_rate`` and ``rows`` with the ``train_base_rate`` as a
    dict. Scores use each job's features as of the day after the last history
    day and the hour of its latest run.

    The training rows are read several times (last day, fit, held-out check),
    so they are kept in executor memory and disk while the model is built and
    released before returning; a lost block is recomputed from its lineage.
    """
    rows = risk_training_rows(history, steps).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        last_day = rows.agg(F.max("day")).first()[0]
        if last_day is None:
            raise ValueError("history has no dated outcome runs")
        train = rows.where(F.col("day") <= last_day - holdout_days)
        test = rows.where(F.col("day") > last_day - holdout_days)
        if train.isEmpty():
            raise ValueError(f"history spans less than the {holdout_days} held-out days")
        model = fit_failure_model(train)
        evaluation = log_loss(probability_of_failure(model.transform(test))).first().asDict()
        evaluation["train_base_rate"] = train.agg(F.avg("label")).first()[0] or 0.0
    finally:
        rows.unpersist()

    runs = dated_outcomes(history)
    daily = runs.groupBy(*JOB, "day").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("run_status") == 0).alias("failures"),
        F.max("hour").alias("hour"),
    )
    target = last_day + 1
    recent = daily.groupBy(*JOB).agg(
        F.sum(F.when(F.col("day") >= target - 7, F.col("runs")).otherwise(0)).alias("_runs_7d"),
        F.sum(F.when(F.col("day") >= target - 7, F.col("failures")).otherwise(0)).alias("_fail_7d"),
        F.sum("runs").alias("_runs_all"),
        F.sum("failures").alias("_fail_all"),
        F.sum(F.when(F.col("day") == target - 1, F.col("failures")).otherwise(0)).alias("_fail_prev"),
        F.max_by("hour", F.struct("day", "hour")).alias("hour"),
    )
    enabled = jobs.where(F.col("enabled") == 1).select(*JOB, F.col("name").alias("job_name"))
    current = (
        enabled.join(recent, JOB, "left")
        .fillna(0, subset=["_runs_7d", "_fail_7d", "_runs_all", "_fail_all", "_fail_prev"])
        .transform(_rates)
        .transform(_hour_features)
        .join(step_features(steps), JOB, "left")
        .fillna(0.0, subset=["steps", "retrying_steps", "subsystems"])
    )
    scores = probability_of_failure(model.transform(current)).select(
        *JOB,
        "job_name",
        "failure_probability",
        F.col("_runs_7d").cast("bigint").alias("runs_last_7_days"),
        F.col("_fail_7d").cast("bigint").alias("failures_last_7_days"),
    )
    return scores, evaluation


def duration_forecast(history: DataFrame, half_life_days: float = 7.0, recent_days: int = 14) -> DataFrame:
    """Next-run duration per job: a run-weighted, exponentially decayed mean of daily means.

    Each day's weight halves every ``half_life_days`` back from the job's last
    day, so a change in a job's runtime shows up within a week or two. Also
    gives the plain mean and the 90th percentile of recent runs.
    """
    runs = dated_outcomes(history).where(F.col("run_duration").isNotNull()).withColumn(
        "seconds", duration_seconds("run_duration")
    )
    daily = runs.groupBy(*JOB, "day").agg(
        F.count(F.lit(1)).alias("runs"), F.sum("seconds").alias("total")
    )
    last = daily.groupBy(*JOB).agg(F.max("day").alias("_last"))
    weighted = daily.join(last, JOB, "inner").withColumn(
        "_w", F.pow(F.lit(0.5), (F.col("_last") - F.col("day")) / half_life_days)
    )
    forecast = weighted.groupBy(*JOB).agg(
        F.sum("runs").alias("runs"),
        F.max("_last").alias("_last"),
        (F.sum(F.col("_w") * F.col("total")) / F.sum(F.col("_w") * F.col("runs"))).alias("forecast_seconds"),
        (F.sum("total") / F.sum("runs")).alias("mean_seconds"),
    )
    # Equal durations of a day count together, so that a busy job's runs don't meet in one task.
    recent = (
        runs.groupBy(*JOB, "day", "seconds")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(last, JOB, "inner")
        .where(F.col("day") > F.col("_last") - recent_days)
        .groupBy(*JOB)
        .agg(F.percentile("seconds", 0.9, F.col("n")).cast("bigint").alias("recent_p90_seconds"))
    )
    return forecast.join(recent, JOB, "left").select(
        *JOB,
        "runs",
        F.date_format(F.date_add(F.lit("1970-01-01").cast("date"), F.col("_last").cast("int")), "yyyyMMdd")
        .cast("int")
        .alias("last_run_date"),
        "forecast_seconds",
        "mean_seconds",
        "recent_p90_seconds",
    )
