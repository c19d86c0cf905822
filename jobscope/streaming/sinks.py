"""Idempotent micro-batch sinks for ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def ensure_table(spark: SparkSession, path: str, schema: StructType, partition_by: Sequence[str]) -> None:
    """Create an empty table at ``path`` if nothing is stored there yet."""
    try:
        spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        empty = spark.createDataFrame([], schema)
        empty.write.mode("append").partitionBy(*partition_by).parquet(path)


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def stored_slice(rows: DataFrame, keys: Sequence[str], partition_by: Sequence[str]) -> Column:
    """A filter keeping the stored rows that could share a key with ``rows``.

    It names the batch's partition values, so the scan lists only those
    folders, and bounds the first other key column (for history, the
    ever-growing ``instance_id``) by the batch's range, which Parquet min/max
    statistics use to skip row groups. The batch is reduced to one row per
    partition value before it reaches the driver.
    """
    rest = [k for k in keys if k not in partition_by]
    ranged = F.col(rest[0]) if rest else F.lit(None)
    bounds = rows.groupBy(*partition_by).agg(F.min(ranged).alias("_lo"), F.max(ranged).alias("_hi")).collect()
    wanted = F.lit(bool(bounds))
    for c in partition_by:
        values = {b[c] for b in bounds}
        known = F.col(c).isin(sorted(values - {None}))
        wanted = wanted & (known | F.col(c).isNull() if None in values else known)
    lows, highs = ([b[end] for b in bounds if b[end] is not None] for end in ("_lo", "_hi"))
    return wanted & ranged.between(F.lit(min(lows)), F.lit(max(highs))) if lows else wanted


def append_new_keys(
    batch: DataFrame, path: str, schema: StructType, keys: Sequence[str], partition_by: Sequence[str]
) -> None:
    """Append the batch rows whose key is not stored yet (copies within the batch dropped).

    Replaying a batch appends nothing the first attempt already committed. The
    stored keys are read only for the batch's partition values and key range
    (``stored_slice``), so a batch costs what it touches, not the whole table.
    """
    spark = batch.sparkSession
    rows = batch.select(*schema.fieldNames()).dropDuplicates(list(keys)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stored = read_stored(spark, path, schema).where(stored_slice(rows, keys, partition_by)).select(*keys)
        fresh = rows.join(stored, list(keys), "left_anti")
        fresh.hint("rebalance", *partition_by).write.mode("append").partitionBy(*partition_by).parquet(path)
    finally:
        rows.unpersist()
