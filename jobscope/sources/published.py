"""Tables published in versions, so that no reader ever meets a half-written one.

Each publication writes its tables to a new folder and then adds one row to a small
log beside them. Readers look up the newest version there. A run that fails before its
log row is written leaves the previous version current, and can simply be repeated.
Rows read from one version stay readable after any later publication.

Older versions stay until whoever owns the folder removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobscope.sources.sinks import read_table_back, write_table


def publish(
    spark: SparkSession,
    path: str,
    tables: Mapping[str, DataFrame],
    partition_by: Sequence[str] = ("server",),
    laid_out: bool = False,
) -> dict[str, DataFrame]:
    """Store ``tables`` as the new current version below ``path`` and return them as stored.

    All of them become current in one step. A table is partitioned by those of the
    ``partition_by`` columns that it has. ``laid_out`` is as in ``write_table``.
    """
    version = uuid.uuid4().hex
    for name, rows in tables.items():
        write_table(rows, f"{path}/{version}/{name}", [c for c in partition_by if c in rows.columns], laid_out=laid_out)
    entry = spark.range(0, 1, 1, 1).select(F.current_timestamp().alias("published_at"), F.lit(version).alias("version"))
    entry.write.mode("append").parquet(f"{path}/published")
    return {name: read_table_back(spark, f"{path}/{version}/{name}", rows.schema) for name, rows in tables.items()}


def versions(spark: SparkSession, path: str) -> list[str]:
    """The versions published below ``path``, oldest first."""
    try:
        log = spark.read.schema("published_at timestamp, version string").parquet(f"{path}/published")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return [row.version for row in log.orderBy("published_at", "version").collect()]


def read_published(spark: SparkSession, path: str, name: str, schema: StructType) -> DataFrame:
    """Table ``name`` of the current version below ``path``; without any version, no rows."""
    found = versions(spark, path)
    if not found:
        return spark.createDataFrame([], schema)
    return read_table_back(spark, f"{path}/{found[-1]}/{name}", schema)
