"""Writing and reading back partitioned tables.

Reports and derived history are stored as Parquet tables partitioned by server
(and, for history, by run month). Rows are rebalanced on the partition columns
before writing: adaptive execution gathers each partition's rows into few tasks
(few files per folder) and splits a partition that is too large for one task,
so a busy server does not become one huge writer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = ("server",),
    replace: str = "all",
    fmt: str = "parquet",
    laid_out: bool = False,
) -> None:
    """Write ``df`` as a table partitioned by ``partition_by``.

    ``replace='all'`` replaces the whole table; ``replace='partitions'`` replaces
    only the partitions present in ``df`` and leaves the others (dynamic
    partition overwrite), which makes a rerun with the same input idempotent.
    ``laid_out`` says that each partition's rows are in few tasks already, so they
    are written where they are.
    """
    mode = {"all": "static", "partitions": "dynamic"}[replace]
    writer = df.hint("rebalance", *partition_by) if partition_by and not laid_out else df
    (
        writer.write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .partitionBy(*partition_by)
        .format(fmt)
        .save(path)
    )


def read_table_back(
    spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet"
) -> DataFrame:
    """Read a table written by ``write_table`` with its columns in ``schema`` order.

    The schema is given, so partition values are not re-inferred (a server
    named like a number stays text).
    """
    return spark.read.format(fmt).schema(schema).load(path).select(*schema.fieldNames())
