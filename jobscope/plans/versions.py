"""Every state of each job's definition, with the days on which it held.

A definition is a job with its steps, but without what the steps last ran. Each one is
stored once. Which days it held is a small table of its own, which every harvest replaces.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobscope.sources.catalog import Catalog
from jobscope.sources.published import publish, read_published, versions
from jobscope.sources.schemas import SCHEMAS

JOB = ["server", "job_id"]
STEP = StructType([f for f in SCHEMAS["job_steps"].fields if not f.name.startswith("last_run_")])
SPANS = "server string, job_id string, digest string, valid_from date, last_seen date"
DEFINITIONS = f"digest string, job {SCHEMAS['jobs'].simpleString()}, steps array<{STEP.simpleString()}>"


def _schema(text: str) -> StructType:
    return StructType.fromDDL(text)


def definitions(cat: Catalog) -> DataFrame:
    """``server, job_id, digest, job, steps`` of each job; steps without a job don't count."""
    steps = cat.job_steps.groupBy(*JOB).agg(F.sort_array(F.collect_list(F.struct(*STEP.fieldNames()))).alias("steps"))
    jobs = cat.jobs.select(*JOB, F.struct(*SCHEMAS["jobs"].fieldNames()).alias("job"))
    whole = jobs.join(steps, JOB, "left").withColumn("steps", F.coalesce("steps", F.array()))
    return whole.select(*JOB, F.sha2(F.to_json(F.struct("job", "steps")), 256).alias("digest"), "job", "steps")


def stored_definitions(spark: SparkSession, path: str) -> DataFrame:
    folders = [f"{path}/{version}/definitions" for version in versions(spark, path)]
    return spark.read.schema(_schema(DEFINITIONS)).parquet(*folders) if folders else spark.createDataFrame([], _schema(DEFINITIONS))


def take_in_harvest(spark: SparkSession, path: str, cat: Catalog, day: dt.date) -> None:
    """Add the catalog as harvested on ``day``; days must come in order, and a day taken in before changes nothing."""
    days = [r.day for r in read_published(spark, path, "harvests", _schema("day date")).orderBy("day").collect()]
    if days and day <= days[-1]:
        return
    found = definitions(cat).checkpoint()
    spans = read_published(spark, path, "spans", _schema(SPANS))
    is_open = F.col("last_seen") == F.lit(days[-1] if days else day)
    held = found.select(*JOB, "digest", F.lit(day).alias("_today"))
    current = (
        spans.where(is_open)
        .join(held, [*JOB, "digest"], "full")
        .select(*JOB, "digest", F.coalesce("valid_from", "_today").alias("valid_from"), F.coalesce("_today", "last_seen").alias("last_seen"))
    )
    new = found.dropDuplicates(["digest"]).join(stored_definitions(spark, path).select("digest"), "digest", "left_anti")
    tables = {
        "definitions": new.select("digest", "job", "steps"),
        "spans": spans.where(~is_open).unionByName(current),
        "harvests": spark.createDataFrame([(d,) for d in [*days, day]], "day date"),
    }
    publish(spark, path, tables, ())


def job_versions(spark: SparkSession, path: str) -> DataFrame:
    """``server, job_id, version, valid_from, valid_to``; the last day is open for what the newest harvest holds."""
    newest = read_published(spark, path, "harvests", _schema("day date")).agg(F.max("day")).first()[0]
    order = Window.partitionBy(*JOB).orderBy("valid_from")
    spans = read_published(spark, path, "spans", _schema(SPANS))
    valid_to = F.when(F.col("last_seen") < F.lit(newest), F.col("last_seen")).alias("valid_to")
    return spans.select(*JOB, F.row_number().over(order).alias("version"), "valid_from", valid_to)


def catalog_as_of(spark: SparkSession, path: str, day: dt.date) -> Catalog:
    """The jobs and steps as the harvest of ``day`` had them, without what the steps last ran."""
    spans = read_published(spark, path, "spans", _schema(SPANS)).where(F.lit(day).between(F.col("valid_from"), F.col("last_seen")))
    held = spans.select("digest").distinct().join(stored_definitions(spark, path), "digest")
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in SCHEMAS["job_steps"].fields if f.name not in STEP.names]
    steps = held.select(F.inline("steps")).select("*", *missing).select(*SCHEMAS["job_steps"].fieldNames())
    return Catalog.of(jobs=held.select("job.*"), job_steps=steps)
