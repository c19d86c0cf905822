"""Control flow between the steps of a job: reachability from the start step and loops.

Each step has two branches. Action 3 continues with the next step (if it
exists), action 4 jumps to a named step (if it exists); other actions end the
job. A job's step list is part of its definition and stays small, so each job
becomes one row holding its step ids and a map from step to branch targets;
reachability is then a fixed number of set expansions with Spark's
higher-order array functions, evaluated in the JVM. Work is spread over jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NEXT_STEP, GO_TO_STEP = 3, 4


def _target(action: str, target: str) -> Column:
    return (
        F.when(F.col(action) == NEXT_STEP, F.col("step_id") + 1)
        .when(F.col(action) == GO_TO_STEP, F.col(target))
    )


def job_graphs(steps: DataFrame) -> DataFrame:
    """One row per job: ``ids`` (its step ids) and ``next`` (step -> existing branch targets)."""
    raw = steps.select(
        "server",
        "job_id",
        "step_id",
        F.array_compact(
            F.array(_target("on_success_action", "on_success_step_id"), _target("on_fail_action", "on_fail_step_id"))
        ).alias("_raw"),
    ).where(F.col("step_id").isNotNull())
    grouped = raw.groupBy("server", "job_id").agg(
        F.array_distinct(F.collect_list("step_id")).alias("ids"),
        F.collect_list(F.struct("step_id", "_raw")).alias("_edges"),
    )
    existing = F.transform(
        "_edges",
        lambda e: F.struct(
            e["step_id"].alias("key"),
            F.array_distinct(F.filter(e["_raw"], lambda t: F.array_contains("ids", t))).alias("value"),
        ),
    )
    return grouped.select("server", "job_id", "ids", F.map_from_entries(existing).alias("next"))


def _successors(graph_next: Column, nodes: Column) -> Column:
    return F.flatten(F.transform(nodes, lambda x: F.coalesce(F.try_element_at(graph_next, x), F.array().cast("array<int>"))))


def closure(graph_next: Column, seed: Column, rounds: Column) -> Column:
    """Everything reachable from ``seed`` (included) in at most ``rounds`` expansions."""
    return F.aggregate(
        F.sequence(F.lit(1), F.greatest(rounds, F.lit(1))),
        seed,
        lambda acc, _: F.array_distinct(F.concat(acc, _successors(graph_next, acc))),
    )


def unreachable_steps(jobs: DataFrame, steps: DataFrame) -> DataFrame:
    """Steps of existing jobs that no branch path from the job's start step reaches.

    If the start step does not exist, every step of the job is listed.
    """
    starts = jobs.select("server", "job_id", "start_step_id").dropDuplicates(["server", "job_id"])
    graphs = job_graphs(steps).join(starts, ["server", "job_id"], "inner")
    seed = F.filter(F.array(F.col("start_step_id")), lambda s: F.array_contains("ids", s))
    reached = graphs.select(
        "server", "job_id", closure(F.col("next"), seed, F.size("ids")).alias("_reached")
    )
    return (
        steps.select("server", "job_id", "step_id", "step_name")
        .join(reached, ["server", "job_id"], "inner")
        .where(~F.coalesce(F.array_contains("_reached", F.col("step_id")), F.lit(False)))
        .drop("_reached")
    )


def step_flow_cycles(steps: DataFrame) -> DataFrame:
    """Jobs whose branches form a loop: steps on a loop and the smallest of them.

    A step is on a loop when it can be reached again from its own successors.
    """
    graphs = job_graphs(steps)
    looped = F.filter(
        "ids",
        lambda s: F.array_contains(
            closure(F.col("next"), F.coalesce(F.try_element_at("next", s), F.array().cast("array<int>")), F.size("ids")),
            s,
        ),
    )
    return (
        graphs.select("server", "job_id", looped.alias("_looped"))
        .where(F.size("_looped") > 0)
        .select(
            "server",
            "job_id",
            F.size("_looped").cast("bigint").alias("cycle_steps"),
            F.array_min("_looped").alias("smallest_step_id"),
        )
    )
