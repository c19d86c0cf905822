"""Jobs that load, store and re-read tables: catalog scans, report snapshots, history layout."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from jobscope.operators import quality
from jobscope.operators.history import distinct_runs
from jobscope.plans import reports
from jobscope.session import shared_dir, source_dir
from jobscope.sources.catalog import TABLE_NAMES, Catalog, load_catalog
from jobscope.sources.published import publish
from jobscope.sources.schemas import KEYS, SCHEMAS
from jobscope.sources.sinks import read_table_back, write_table


def extended(schema: StructType, *fields) -> StructType:
    """A copy of ``schema`` with more nullable fields at the end."""
    return StructType(list(schema.fields) + [StructField(n, t, True) for n, t in fields])


def catalog_counts(cat: Catalog, tables=TABLE_NAMES) -> DataFrame:
    """Rows read and rows without copies per table and server ('' for the principal directory).

    Copies agree on the table's key, so distinct keys count the distinct rows.
    """
    parts = []
    for name in tables:
        df = cat.table(name)
        keys = [k for k in KEYS[name] if k != "server"]
        server = F.col("server") if "server" in df.columns else F.lit("")
        parts.append(
            df.groupBy(server.alias("server")).agg(
                F.count(F.lit(1)).alias("rows"), F.countDistinct(*keys).alias("distinct_rows")
            ).select(F.lit(name).alias("table_name"), "server", "rows", "distinct_rows")
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def catalog_load(spark: SparkSession, location: str) -> DataFrame:
    """Read the nine tables with declared schemas (mismatches rejected) and count what was read."""
    return catalog_counts(load_catalog(spark, location))


def matches_per_server(computed: DataFrame, stored: DataFrame) -> DataFrame:
    """Per server: rows stored and whether stored rows equal computed rows as a multiset.

    Rows are compared by a hash of all values and of which ones are NULL, so '' and
    NULL stay different, and timestamps count to the microsecond. Only the hashes move.
    """

    def hashed(rows: DataFrame, side: int) -> DataFrame:
        columns = sorted(rows.columns)
        row = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])
        return rows.select("server", row.alias("_row"), F.lit(side).alias("_side"))

    per_row = (
        hashed(computed, -1)
        .unionByName(hashed(stored, 1))
        .groupBy("server", "_row")
        .agg(F.sum("_side").alias("_surplus"), F.count_if(F.col("_side") == 1).alias("_stored"))
    )
    return per_row.groupBy("server").agg(
        F.sum("_stored").alias("rows"), F.every(F.col("_surplus") == 0).alias("matches")
    )


def report_snapshot_write(spark: SparkSession, location: str) -> DataFrame:
    """Store the three reports partitioned by server, read them back and check them.

    Each report is checkpointed once (to the shared checkpoint folder), so
    writing and comparing do not recompute it from history.
    """
    shared_dir(spark)
    built = {name: rows.checkpoint() for name, rows in reports.report_frames(load_catalog(spark, location)).items()}
    stored = publish(spark, source_dir(spark, "snapshots", location), built)
    parts = [matches_per_server(built[name], stored[name]).select(F.lit(name).alias("report"), "*") for name in built]
    return reduce(DataFrame.unionByName, parts)


def with_run_month(history: DataFrame) -> DataFrame:
    """Adds ``run_month`` = yyyymm of the run date, 0 when the date is missing or 0."""
    month = F.when(F.col("run_date").isNull() | (F.col("run_date") == 0), F.lit(0)).otherwise(
        F.floor(F.col("run_date") / 100).cast("int")
    )
    return history.withColumn("run_month", month)


def write_history_by_month(history: DataFrame, path: str) -> None:
    """Write de-duplicated history partitioned by server and run month.

    Only the partitions present in ``history`` are replaced, so a rerun with the
    same input leaves the table as it was.
    """
    write_table(with_run_month(distinct_runs(history)), path, ("server", "run_month"), replace="partitions")


def written_partitions(spark: SparkSession, path: str, history: DataFrame) -> DataFrame:
    """Rows and greatest id of the stored partitions that ``history`` has rows for.

    The table may hold partitions of earlier runs, which a new one leaves in place.
    Only folders of the months in ``history`` are read: a few values, which the filter
    names one by one.
    """
    touched = with_run_month(history).select("server", "run_month").distinct()
    months = [row.run_month for row in touched.select("run_month").distinct().collect()]
    stored = read_table_back(spark, path, extended(SCHEMAS["job_history"], ("run_month", IntegerType())))
    return (
        stored.where(F.col("run_month").isin(months))
        .join(touched, ["server", "run_month"], "left_semi")
        .groupBy("server", "run_month")
        .agg(F.count(F.lit(1)).alias("rows"), F.max("instance_id").alias("max_instance_id"))
    )


def history_partitioned_write(spark: SparkSession, location: str) -> DataFrame:
    """Store de-duplicated history by server and run month; summarise the partitions written.

    The summary is kept on its own, so it stays as it was when a later run replaces files.
    """
    history = load_catalog(spark, location).job_history
    path = source_dir(spark, "tables/history_by_month", location)
    write_history_by_month(history, path)
    return written_partitions(spark, path, history).checkpoint()


def history_quarantine(spark: SparkSession, location: str) -> DataFrame:
    """Each history row once, with ``ok`` or the reason why no report can use it.

    Rows are stored by reason: the clean history is the part with the reason ``ok``, and
    the quarantine is the rest.
    """
    cat = load_catalog(spark, location)
    screened = {"history": quality.with_reason(cat.job_history, cat.jobs)}
    stored = publish(spark, source_dir(spark, "tables/screened", location), screened, ("reason", "server"))
    return stored["history"].select("server", "instance_id", "job_id", "reason")
