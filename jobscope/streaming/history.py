"""Streaming jobs over run history: ingest, live latest runs, hourly failures, notifications."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType, TimestampType

from jobscope.functions.clock import hour_start, start_timestamp
from jobscope.operators.history import latest_job_runs, latest_runs
from jobscope.session import source_dir
from jobscope.sources.catalog import load_catalog
from jobscope.sources.schemas import SCHEMAS
from jobscope.sources.sinks import write_table
from jobscope.streaming.sinks import append_new_keys, ensure_table, read_stored, stored_slice

HISTORY = SCHEMAS["job_history"]
RUN_KEY = ["server", "instance_id"]


#: History files handled in one micro-batch, unless a job says otherwise.
FILES_PER_BATCH = 64


def history_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Run history as a stream of files, read with the declared schema in file order."""
    reader = spark.readStream.schema(HISTORY)
    return reader.option("maxFilesPerTrigger", files_per_batch or FILES_PER_BATCH).parquet(path)


FILES = StructType(
    [StructField("path", StringType()), StructField("modified", TimestampType()), StructField("length", LongType())]
)


def progress_dir(spark: SparkSession, source: str, home: str) -> str:
    """Where a stream over ``source`` keeps its progress.

    A file stream never reads a path again. So the versions of all files are kept
    in a table, and each time a file was replaced (its time or size changed),
    progress starts anew; the tables skip the rows that they have.
    """
    files = spark.read.format("binaryFile").load(source)
    files = files.select("path", F.col("modificationTime").alias("modified"), "length")
    ensure_table(spark, f"{home}/files", FILES, [])
    seen = read_stored(spark, f"{home}/files", FILES)
    files.subtract(seen).checkpoint().write.mode("append").parquet(f"{home}/files")
    versions = read_stored(spark, f"{home}/files", FILES).agg(F.count("*") - F.count_distinct("path")).first()[0]
    return f"{home}/progress-{versions}"


def history_source(location: str) -> str:
    """The history of a catalog folder as a stream path (a file or a folder of files)."""
    return f"{location.rstrip('/')}/job_history.parque[t]"


def run_until_caught_up(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process every file available now, one checkpointed micro-batch at a time.

    Handlers read their batch more than once (key ranges, then the rows), so
    each batch is kept in executor memory and disk while its handler runs.
    """

    def persisted(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            handler(batch, batch_id)
        finally:
            batch.unpersist()

    query = (
        stream.writeStream.foreachBatch(persisted)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _fields(*pairs) -> StructType:
    return StructType([StructField(n, t, True) for n, t in pairs])


# ---------------------------------------------------------------- ingest


def ingest_history(spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch=None) -> None:
    """Upsert the history stream into a table keyed by ``(server, instance_id)``, partitioned by server."""
    ensure_table(spark, table, HISTORY, ["server"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_new_keys(batch, table, HISTORY, RUN_KEY, ["server"])

    run_until_caught_up(history_stream(spark, source, files_per_batch), handle, checkpoint)


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    return read_stored(spark, table, HISTORY)


# ---------------------------------------------------------------- latest runs

LATEST_COLUMNS = ["server", "instance_id", "job_id", "run_status", "run_date", "run_time", "run_duration", "message"]
LATEST = _fields(*[(f.name, f.dataType) for f in HISTORY.fields if f.name in LATEST_COLUMNS])


def maintain_latest_runs(spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch=None) -> None:
    """Keep each job's latest outcome rows from the history stream.

    Each batch rewrites the partitions of its servers with the latest rows (ties
    kept) of what was stored and what is new. A replayed batch or a late older row
    changes nothing.
    """
    ensure_table(spark, table, LATEST, ["server"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        mine = latest_job_runs(batch).select(*LATEST.fieldNames())
        stored = read_stored(spark, table, LATEST).where(stored_slice(mine, ["server"], ["server"]))
        both = stored.unionByName(mine).dropDuplicates(RUN_KEY)
        latest = latest_runs(both, ("server", "job_id")).select(*LATEST.fieldNames()).checkpoint()
        write_table(latest, table, ("server",), replace="partitions")

    run_until_caught_up(history_stream(spark, source, files_per_batch), handle, checkpoint)


def read_latest_runs(spark: SparkSession, table: str) -> DataFrame:
    """The maintained latest outcome rows of every job."""
    return read_stored(spark, table, LATEST).select(*LATEST_COLUMNS)


# ---------------------------------------------------------------- hourly failures

FAILURE_KEYS = _fields(("server", StringType()), ("instance_id", LongType()), ("hour_start", TimestampNTZType()))
HOURLY = _fields(("server", StringType()), ("hour_start", TimestampNTZType()), ("failures", LongType()))


def counted_failures(rows: DataFrame) -> DataFrame:
    """Failed outcome rows with a real start, and the clock hour they started in."""
    start = start_timestamp("run_date", "run_time")
    return rows.where((F.col("step_id") == 0) & (F.col("run_status") == 0)).select(
        "server", "instance_id", hour_start(start).alias("hour_start")
    ).where(F.col("hour_start").isNotNull())


def count_hourly_failures(
    spark: SparkSession, source: str, keys_table: str, counts_table: str, checkpoint: str, files_per_batch=None
) -> None:
    """Count failed runs per server and start hour, each run once however often delivered.

    Each batch appends the runs not seen before to a key table, then counts the
    keys of its servers anew. So a replay gives the same totals, whatever its
    batches, and late rows simply land in their hour.
    """
    ensure_table(spark, keys_table, FAILURE_KEYS, ["server"])
    ensure_table(spark, counts_table, HOURLY, ["server"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        failed = counted_failures(batch)
        append_new_keys(failed, keys_table, FAILURE_KEYS, RUN_KEY, ["server"])
        keys = read_stored(spark, keys_table, FAILURE_KEYS).where(stored_slice(failed, ["server"], ["server"]))
        counts = keys.groupBy("server", "hour_start").agg(F.count("*").alias("failures"))
        write_table(counts, counts_table, ("server",), replace="partitions")

    run_until_caught_up(history_stream(spark, source, files_per_batch), handle, checkpoint)


def read_hourly_failures(spark: SparkSession, counts_table: str) -> DataFrame:
    return read_stored(spark, counts_table, HOURLY)


# ---------------------------------------------------------------- notifications

OUTBOX = _fields(
    ("server", StringType()), ("instance_id", LongType()), ("job_id", StringType()),
    ("job_name", StringType()), ("run_status", HISTORY["run_status"].dataType),
    ("recipient", StringType()),
)


def notifications(outcomes: DataFrame, jobs: DataFrame, operators: DataFrame) -> DataFrame:
    """One record per finished job run that the job's e-mail level asks to report.

    Level 1 reports successes, 2 failures, 3 every run that is not in progress.
    The recipient is the operator's address when that operator exists and is
    enabled, otherwise NULL.
    """
    job_cols = jobs.select(
        "server", "job_id", F.col("name").alias("job_name"), "notify_level_email", "notify_email_operator_id"
    )
    ops = operators.select(
        "server",
        F.col("id").alias("notify_email_operator_id"),
        F.when(F.col("enabled") == 1, F.col("email_address")).alias("recipient"),
    )
    level, status = F.col("notify_level_email"), F.col("run_status")
    wanted = ((level == 1) & (status == 1)) | ((level == 2) & (status == 0)) | ((level == 3) & (status != 4))
    return (
        outcomes.where(F.col("step_id") == 0)
        .select("server", "instance_id", "job_id", "run_status")
        .join(job_cols, ["server", "job_id"], "inner")
        .where(wanted)
        .join(ops, ["server", "notify_email_operator_id"], "left")
        .select(*OUTBOX.fieldNames())
    )


def fill_outbox(
    spark: SparkSession, source: str, jobs: DataFrame, operators: DataFrame, outbox: str, checkpoint: str,
    files_per_batch=None,
) -> None:
    """Append notification records for the history stream; a run is never notified twice."""
    ensure_table(spark, outbox, OUTBOX, ["server"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_new_keys(notifications(batch, jobs, operators), outbox, OUTBOX, RUN_KEY, ["server"])

    run_until_caught_up(history_stream(spark, source, files_per_batch), handle, checkpoint)


# ---------------------------------------------------------------- jobs over a catalog folder


def _home(spark: SparkSession, name: str, location: str) -> str:
    """Tables and checkpoints of one streaming job over one source, kept across runs."""
    return source_dir(spark, f"streams/{name}", location)


def history_ingest(spark: SparkSession, location: str) -> DataFrame:
    """Fleet history table built from the history stream, one row per ``(server, instance_id)``."""
    home = _home(spark, "history_ingest", location)
    ingest_history(spark, history_source(location), f"{home}/table", progress_dir(spark, history_source(location), home))
    return read_ingested(spark, f"{home}/table")


def streaming_latest_job_runs(spark: SparkSession, location: str) -> DataFrame:
    """Each job's latest outcome rows, maintained from the history stream."""
    home = _home(spark, "latest_job_runs", location)
    maintain_latest_runs(spark, history_source(location), f"{home}/table", progress_dir(spark, history_source(location), home))
    return read_latest_runs(spark, f"{home}/table")


def streaming_hourly_failures(spark: SparkSession, location: str) -> DataFrame:
    """Failed job runs per server and start hour, maintained from the history stream."""
    home = _home(spark, "hourly_failures", location)
    count_hourly_failures(
        spark, history_source(location), f"{home}/keys", f"{home}/counts", progress_dir(spark, history_source(location), home)
    )
    return read_hourly_failures(spark, f"{home}/counts")


def notification_events(spark: SparkSession, location: str) -> DataFrame:
    """Notification records for finished runs, kept in an outbox table fed by the history stream."""
    home = _home(spark, "notification_events", location)
    cat = load_catalog(spark, location)
    fill_outbox(
        spark, history_source(location), cat.jobs, cat.operators, f"{home}/outbox", progress_dir(spark, history_source(location), home)
    )
    return read_stored(spark, f"{home}/outbox", OUTBOX)
