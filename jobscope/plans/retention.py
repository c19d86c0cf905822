"""Trimming the fleet's run history to a retention period, with an archive for the rest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.functions.clock import moment
from jobscope.operators.history import STEP_KEY, latest_runs
from jobscope.session import source_dir
from jobscope.sources.catalog import load_catalog
from jobscope.sources.published import publish, read_published, versions
from jobscope.sources.schemas import SCHEMAS

KEEP_FROM = dt.datetime(2026, 3, 1)
ROW = ["server", "instance_id"]
HISTORY = SCHEMAS["job_history"]

#: Rows whose instance ids share a block of this length are stored together.
BLOCK = 1 << 18


def recently_collected(keep_from: dt.datetime) -> Column:
    return F.coalesce(F.col("collected_at") >= moment(keep_from), F.lit(False))


def old_latest_runs(history: DataFrame, keep_from: dt.datetime) -> DataFrame:
    """Ids of the rows collected before ``keep_from`` that are a job's or step's latest, ties included."""
    runs = history.select(*STEP_KEY, "run_date", "run_time", "instance_id", "collected_at").dropna(subset=STEP_KEY)
    return latest_runs(runs, STEP_KEY).where(~recently_collected(keep_from)).select(*ROW).distinct()


def with_destination(history: DataFrame, latest: DataFrame, keep_from: dt.datetime) -> DataFrame:
    """Each history row, copies included, with ``destination``: ``keep`` or ``archive``.

    Rows collected since ``keep_from`` stay, and so do the latest rows of each job and
    step, ties included, so that no report changes. ``latest`` has the ``old_latest_runs``.
    """
    return (
        history.join(latest.withColumn("_is_latest", F.lit(True)), ROW, "left")
        .withColumn("destination", F.when(recently_collected(keep_from) | F.col("_is_latest"), F.lit("keep")).otherwise(F.lit("archive")))
        .select(*HISTORY.fieldNames(), "destination")
    )


def not_yet_archived(rows: DataFrame, archived: DataFrame) -> DataFrame:
    """One of each of ``rows`` that is not in ``archived``, laid out for storage by server.

    Copies, and ids archived before, meet in blocks of a server's instance ids. A block is
    also what is written together, so that the rows are moved only once.
    """
    rest = [name for name in HISTORY.fieldNames() if name not in ROW]
    row = F.struct(*rest)
    done = archived.select(*ROW, F.lit(None).cast(rows.select(row.alias("row")).schema["row"].dataType).alias("row"))
    return (
        rows.select(*ROW, row.alias("row"))
        .union(done)
        .withColumn("block", F.floor(F.col("instance_id") / BLOCK))
        .repartition("server", "block")
        .groupBy("server", "block", "instance_id")
        .agg(F.first("row", ignorenulls=True).alias("row"), F.bool_or(F.col("row").isNull()).alias("done"))
        .where(~F.col("done"))
        .select(*[F.col(name if name in ROW else f"row.{name}") for name in HISTORY.fieldNames()])
    )


def archived_history(spark: SparkSession, path: str) -> DataFrame:
    """All rows that the retention runs below ``path`` have archived."""
    folders = [f"{path}/{version}/archive" for version in versions(spark, path)]
    if not folders:
        return spark.createDataFrame([], HISTORY)
    return spark.read.schema(HISTORY).parquet(*folders).select(*HISTORY.fieldNames())


def kept_history(spark: SparkSession, path: str) -> DataFrame:
    """The trimmed history that the last retention run below ``path`` left."""
    return read_published(spark, path, "kept", HISTORY)


def trim_history(spark: SparkSession, path: str, history: DataFrame, keep_from: dt.datetime) -> None:
    """Split ``history`` into the kept table and new rows for the archive below ``path``.

    Both become current in one step, so a run that fails changes nothing and can be
    repeated. Rows archived before are left where they are, even if ``history`` still has them.
    """
    latest = old_latest_runs(history, keep_from).persist()
    try:
        latest.count()  # Spark then knows how few they are, and need not move the history to meet them
        rows, archived = with_destination(history, latest, keep_from), archived_history(spark, path)
        part = lambda destination: not_yet_archived(rows.where(F.col("destination") == destination), archived)
        publish(spark, path, {"kept": part("keep"), "archive": part("archive")}, laid_out=True)
    finally:
        latest.unpersist()


def history_retention(spark: SparkSession, location: str, keep_from: dt.datetime = KEEP_FROM) -> DataFrame:
    """Trim the run history to what was collected since ``keep_from``; says where each row went."""
    path = source_dir(spark, f"retention/{keep_from:%Y%m%dT%H%M%S}", location)
    trim_history(spark, path, load_catalog(spark, location).job_history, keep_from)
    kept = kept_history(spark, path).select(*ROW, F.lit("keep").alias("destination"))
    return kept.unionByName(archived_history(spark, path).select(*ROW, F.lit("archive").alias("destination")))
