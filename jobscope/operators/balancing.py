"""New start times that flatten each server's peak of jobs at work at the same time.

The time line is cut into slots. A job is at work in every slot that one of its expected
runs touches. Each round looks at the servers' fullest slots and moves jobs out of them
to times where they make no new peak. All servers are worked on together, and a round
moves at most one job for each full slot. Moves of one round can get into each other's
way, so every server returns to the best state it had: no peak ever rises.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.functions.clock import moment
from jobscope.operators.planning import SUBDAY_SECONDS

JOB = ["server", "job_id"]


def movable_jobs(links: DataFrame, schedules: DataFrame) -> DataFrame:
    """Jobs whose enabled schedules all start them once on a day, not in repeats."""
    rules = schedules.where(F.col("enabled") == 1).select(
        "server", "schedule_id", (~F.col("freq_subday_type").isin(*SUBDAY_SECONDS)).alias("_once")
    )
    linked = links.join(rules, ["server", "schedule_id"])
    return linked.groupBy(*JOB).agg(F.every("_once").alias("_once")).where("_once").select(*JOB)


def balanced_starts(
    runs: DataFrame, movable: DataFrame, first: dt.datetime, slot_minutes: int = 15, furthest: int = 12, rounds: int = 8
) -> DataFrame:
    """``server, job_id, shift_minutes, peak, new_peak``: the jobs to move, and what their server gains.

    ``runs`` has ``server, job_id, start_at, end_at``. A job moves with all of its runs,
    by at most ``furthest`` slots to either side. Peaks count jobs at work in one slot.
    """

    def slot(at: str, early: int = 0):
        return F.floor((F.timestamp_diff("SECOND", moment(first), F.col(at)) - early) / (slot_minutes * 60))

    at_work = (
        runs.select(*JOB, F.explode(F.sequence(slot("start_at"), slot("end_at", 1))).alias("slot"))
        .distinct()
        .join(movable.withColumn("_moves", F.lit(True)), JOB, "left")
        .checkpoint()
    )
    fixed = at_work.where(F.col("_moves").isNull()).groupBy("server", "slot").agg(F.count(F.lit(1)).alias("n"))
    moving = at_work.where("_moves").groupBy(*JOB).agg(F.collect_list("slot").alias("slots"))
    offers = F.array(*[F.lit(n).cast("long") for n in range(-furthest, furthest + 1)])
    shifts = moving.select(*JOB, F.lit(0).cast("long").alias("shift"))
    states, tops = [], []
    for number in range(rounds + 1):
        placed = moving.join(shifts, JOB)
        taken = placed.select("server", F.explode("slots").alias("_at"), "shift").withColumn("slot", F.col("_at") + F.col("shift"))
        load = (
            taken.groupBy("server", "slot").agg(F.count(F.lit(1)).alias("n"))
            .unionByName(fixed).groupBy("server", "slot").agg(F.sum("n").alias("n"))
            .checkpoint()
        )
        top = load.groupBy("server").agg(F.max("n").alias("peak"))
        full = load.join(top, "server").where(F.col("n") == F.col("peak"))
        states.append(shifts.withColumn("round", F.lit(number)))
        tops.append(full.groupBy("server", "peak").agg(F.count(F.lit(1)).alias("slots")).withColumn("round", F.lit(number)))
        if number == rounds:
            break
        crowded = (
            placed.select("*", F.explode("slots").alias("_at"))
            .withColumn("slot", F.col("_at") + F.col("shift"))
            .join(full.select("server", "slot", "peak"), ["server", "slot"])
            .groupBy(*JOB, "shift", "peak").agg(F.min("slot").alias("full_slot"), F.first("slots").alias("slots"))
        )
        # How full the fullest slot would be in which the job is at work after a move.
        trials = (
            crowded.select("*", F.explode(offers).alias("offer"))
            .select("*", F.explode("slots").alias("_at"))
            .withColumn("slot", F.col("_at") + F.col("offer"))
            .withColumn("_own", F.array_contains("slots", F.col("slot") - F.col("shift")).cast("int"))
            .join(load, ["server", "slot"], "left")
            .groupBy(*JOB, "full_slot", "peak", "offer")
            .agg(F.max(F.coalesce("n", F.lit(0)) - F.col("_own") + 1).alias("worst"))
            .where(F.col("worst") < F.col("peak"))
        )
        best = F.min(F.struct("worst", F.abs("offer").alias("_far"), "job_id", "offer")).alias("best")
        moves = trials.groupBy("server", "full_slot").agg(best).select("server", "best.job_id", F.col("best.offer").alias("_new")).checkpoint()
        if moves.isEmpty():
            break
        shifts = shifts.join(moves, JOB, "left").select(*JOB, F.coalesce("_new", "shift").alias("shift")).checkpoint()
    before = tops[0].select("server", "peak")
    best_round = (
        reduce(DataFrame.unionByName, tops)
        .groupBy("server")
        .agg(F.min(F.struct("peak", "slots", "round")).alias("best"))
        .select("server", F.col("best.peak").alias("new_peak"), "best.round")
    )
    return (
        reduce(DataFrame.unionByName, states)
        .where(F.col("shift") != 0)
        .join(best_round, ["server", "round"])
        .join(before, "server")
        .where(F.col("new_peak") < F.col("peak"))
        .select(*JOB, (F.col("shift") * slot_minutes).cast("int").alias("shift_minutes"), "peak", "new_peak")
    )
