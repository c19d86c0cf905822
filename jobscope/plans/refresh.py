"""The nightly job: take in a night's harvest, set unusable history aside, publish the reports.

History is stored by night, the day on which it was collected. A night replaces its own
part of the table, so it can be repeated at will. The three reports are published
together as the last step. Until then, readers see those of the night before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType

from jobscope.operators.quality import OK, with_unusable_reason
from jobscope.plans.reports import report_frames
from jobscope.plans.storage import extended
from jobscope.session import source_dir
from jobscope.sources.catalog import Catalog, load_catalog
from jobscope.sources.published import publish
from jobscope.sources.schemas import SCHEMAS
from jobscope.sources.sinks import read_table_back, write_table

STORED = extended(SCHEMAS["job_history"], ("reason", StringType()), ("night", DateType()))


def take_in(path: str, cat: Catalog, night: dt.date | None = None) -> None:
    """Store the history collected in ``night``, or in all nights, each row once.

    Copies of a row were collected at the same moment, so they meet in one night. Rows
    that no report can use get a reason; they are the quarantine.
    """
    history = cat.job_history.withColumn("night", F.to_date("collected_at"))
    if night is not None:
        history = history.where(F.col("night") == F.lit(night))
    write_table(with_unusable_reason(history, cat.jobs), f"{path}/history", ("night",), replace="partitions")


def stored_history(spark: SparkSession, path: str) -> DataFrame:
    """All history taken in so far, with ``reason`` (``ok`` unless in quarantine) and ``night``."""
    return read_table_back(spark, f"{path}/history", STORED)


def refresh_fleet(
    spark: SparkSession, path: str, cat: Catalog, night: dt.date | None = None
) -> dict[str, DataFrame]:
    """One night's run: take in its history and publish the reports over all history so far."""
    take_in(path, cat, night)
    usable = stored_history(spark, path).where(F.col("reason") == OK).select(*SCHEMAS["job_history"].fieldNames())
    return publish(spark, f"{path}/reports", report_frames(cat.replace(job_history=usable)))


def refresh_summary(spark: SparkSession, path: str, cat: Catalog, reports: dict[str, DataFrame]) -> DataFrame:
    """Stored, quarantined and reported rows of every server that has jobs or history."""
    stored = stored_history(spark, path)
    usable = F.col("reason") == OK
    out = cat.jobs.select("server").unionByName(stored.select("server")).distinct()
    counts = [stored.groupBy("server").agg(F.count_if(usable).alias("history_rows"), F.count_if(~usable).alias("quarantined_rows"))]
    for name, column in (("job_report", "job_rows"), ("step_report", "step_rows"), ("schedule_report", "schedule_rows")):
        counts.append(reports[name].groupBy("server").agg(F.count(F.lit(1)).alias(column)))
    for part in counts:
        out = out.join(part, "server", "left")
    return out.na.fill(0)


def nightly_fleet_refresh(spark: SparkSession, location: str) -> DataFrame:
    """Take in all nights below ``location``, publish the reports and count rows per server.

    The counts are kept on their own, so they stay as they were when a later run replaces files.
    """
    cat = load_catalog(spark, location)
    path = source_dir(spark, "nightly_refresh", location)
    return refresh_summary(spark, path, cat, refresh_fleet(spark, path, cat)).checkpoint()
