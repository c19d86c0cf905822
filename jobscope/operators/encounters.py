"""Jobs that meet in time: at work in one database at once, or one right after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobscope.functions.clock import add_seconds, hour_start
from jobscope.operators.runs import run_intervals

STEP = ["server", "job_id", "step_id"]


def busy_hours(history: DataFrame, steps: DataFrame) -> DataFrame:
    """``server, database_name, job_id, hour, from, to``: when each job is at work in a database.

    Steps are cut at full hours and joined within each hour where they touch or overlap,
    so a busy job's steps are spread over its hours.
    """
    runs = run_intervals(history, steps=True).where(F.col("seconds") > 0)
    named = steps.where(F.col("database_name").isNotNull()).select(*STEP, "database_name")
    hours = F.sequence(hour_start("start"), hour_start(add_seconds("end", F.lit(-1))), F.expr("INTERVAL 1 HOUR"))
    pieces = runs.join(named, STEP).select("server", "database_name", "job_id", "start", "end", F.explode(hours).alias("hour"))
    pieces = pieces.select(
        "server", "database_name", "job_id", "hour", F.greatest("start", "hour").alias("from"),
        F.least("end", add_seconds("hour", F.lit(3600))).alias("to"),
    ).distinct()
    key = ["server", "database_name", "job_id", "hour"]
    order = Window.partitionBy(*key).orderBy("from", "to")
    apart = F.col("from") > F.max("to").over(order.rowsBetween(Window.unboundedPreceding, -1))
    pieces = pieces.withColumn("_apart", F.coalesce(apart, F.lit(True)).cast("int"))
    period = F.sum("_apart").over(order.rowsBetween(Window.unboundedPreceding, 0))
    return pieces.withColumn("_period", period).groupBy(*key, "_period").agg(F.min("from").alias("from"), F.max("to").alias("to")).drop("_period")


def database_contention(history: DataFrame, steps: DataFrame) -> DataFrame:
    """Pairs of jobs at work in one database at the same time, with how often and how long.

    Jobs meet within each hour. What goes on over a full hour is one overlap.
    """
    busy = busy_hours(history, steps)
    place = ["server", "database_name", "hour"]
    other = busy.select(*place, F.col("job_id").alias("job_b"), F.col("from").alias("_from"), F.col("to").alias("_to"))
    both = (
        busy.withColumnRenamed("job_id", "job_a")
        .join(other, place)
        .where((F.col("job_a") < F.col("job_b")) & (F.col("from") < F.col("_to")) & (F.col("_from") < F.col("to")))
        .select(*place, "job_a", "job_b", F.greatest("from", "_from").alias("from"), F.least("to", "_to").alias("to"))
    )
    # Each overlap leaves a row of its own, and one for each full hour that it touches.
    at = F.array_compact(
        F.array(
            F.struct(F.lit(None).cast("timestamp_ntz").alias("border"), F.timestamp_diff("SECOND", F.col("from"), F.col("to")).alias("seconds")),
            *[F.when(edge == hour, F.struct(edge.alias("border"), F.lit(0).cast("bigint").alias("seconds")))
              for edge, hour in ((F.col("from"), F.col("hour")), (F.col("to"), add_seconds("hour", F.lit(3600))))],
        )
    )
    pair = ["server", "database_name", "job_a", "job_b"]
    marks = both.select(*pair, F.inline(at)).groupBy(*pair, "border").agg(F.count(F.lit(1)).alias("n"), F.sum("seconds").alias("seconds"))
    count = F.when(F.col("border").isNull(), F.col("n")).otherwise(1 - F.col("n"))
    return marks.groupBy(*pair).agg(F.sum(count).alias("overlaps"), F.sum("seconds").alias("overlap_seconds"))


def hidden_job_chains(history: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """Jobs that start at most ``gap_seconds`` after another one ends, and how regularly.

    Ends and starts meet in slices of time as long as the gap: a start lies in the
    slice of the end or in the next one.
    """
    runs = run_intervals(history).select("server", "job_id", "instance_id", "start", "end")
    second = lambda at: F.unix_micros(F.col(at).cast("timestamp")) / 1_000_000
    slice_of = lambda at: F.floor(second(at) / gap_seconds)
    ended = runs.select(
        "server", F.col("job_id").alias("first_job"), F.col("instance_id").alias("_first"), "end",
        F.explode(F.array(slice_of("end"), slice_of("end") + 1)).alias("_slice"),
    )
    started = runs.select("server", F.col("job_id").alias("next_job"), F.col("instance_id").alias("_next"), "start", slice_of("start").alias("_slice"))
    pause = F.timestamp_diff("SECOND", F.col("end"), F.col("start"))
    follows = (
        ended.join(started, ["server", "_slice"])
        .where((F.col("first_job") != F.col("next_job")) & pause.between(0, gap_seconds))
        .groupBy("server", "first_job", "next_job")
        .agg(F.countDistinct("_first").alias("runs_followed"), F.countDistinct("_next").alias("runs_following"))
    )
    total = runs.groupBy("server", "job_id").agg(F.count(F.lit(1)).alias("_n"))
    first, following = total.toDF("server", "first_job", "_first_runs"), total.toDF("server", "next_job", "_next_runs")
    strength = F.least(F.col("runs_followed") / F.col("_first_runs"), F.col("runs_following") / F.col("_next_runs"))
    return (
        follows.join(first, ["server", "first_job"])
        .join(following, ["server", "next_job"])
        .select("server", "first_job", "next_job", "runs_followed", "runs_following", strength.alias("strength"))
    )
