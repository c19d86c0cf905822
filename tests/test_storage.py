"""Stored tables: schema checks, read-back fidelity and idempotent partition rewrites."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from jobscope.plans import storage
from jobscope.sources.catalog import SchemaMismatch, read_table
from jobscope.sources.schemas import SCHEMAS
from jobscope.sources.sinks import read_table_back, write_table


def fresh(tmp_path):
    return str(tmp_path / uuid.uuid4().hex)


def test_mismatched_column_type_is_rejected(spark, sf001, tmp_path):
    folder = fresh(tmp_path)
    jobs = spark.read.parquet(os.path.join(sf001, "jobs.parquet"))
    jobs.withColumn("enabled", F.col("enabled").cast("bigint")).write.parquet(f"{folder}/jobs.parquet")
    with pytest.raises(SchemaMismatch, match="enabled"):
        read_table(spark, folder, "jobs")


def test_mismatch_in_one_part_file_is_rejected(spark, sf001, tmp_path):
    folder = fresh(tmp_path)
    jobs = spark.read.parquet(os.path.join(sf001, "jobs.parquet"))
    jobs.write.parquet(f"{folder}/jobs.parquet")
    assert read_table(spark, folder, "jobs").count() == jobs.count()
    jobs.withColumn("enabled", F.col("enabled").cast("bigint")).write.mode("append").parquet(f"{folder}/jobs.parquet")
    with pytest.raises(SchemaMismatch, match="part files differ"):
        read_table(spark, folder, "jobs")


def test_summary_reads_only_the_months_of_its_input(spark, sf001, tmp_path):
    path = fresh(tmp_path)
    history = spark.read.parquet(os.path.join(sf001, "job_history.parquet"))
    storage.write_history_by_month(history, path)
    plan = storage.written_partitions(spark, path, history.where("run_date < 20260201"))._jdf.queryExecution().toString()
    assert "PartitionFilters: [run_month" in plan


def test_missing_column_is_rejected(spark, sf001, tmp_path):
    folder = fresh(tmp_path)
    spark.read.parquet(os.path.join(sf001, "operators.parquet")).drop("email_address").write.parquet(
        f"{folder}/operators.parquet"
    )
    with pytest.raises(SchemaMismatch, match="email_address is missing"):
        read_table(spark, folder, "operators")


def test_empty_text_and_null_survive_a_round_trip(spark, tmp_path):
    path = fresh(tmp_path)
    # Made-up rows that put '' and NULL side by side in one column.
    df = spark.createDataFrame(
        [("a", "", 1), ("a", None, 2), ("b", "x", None)], "server string, text string, n int"
    )
    write_table(df, path, ("server",))
    back = read_table_back(spark, path, df.schema)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


def test_partition_rewrite_is_idempotent_and_leaves_other_partitions(spark, sf001, tmp_path):
    path = fresh(tmp_path)
    history = spark.read.parquet(os.path.join(sf001, "job_history.parquet"))
    storage.write_history_by_month(history, path)
    first = sorted(spark.read.parquet(path).groupBy("server", "run_month").count().collect())
    storage.write_history_by_month(history, path)
    assert sorted(spark.read.parquet(path).groupBy("server", "run_month").count().collect()) == first
    one_month = history.where(F.floor(F.col("run_date") / 100) == 202601)
    storage.write_history_by_month(one_month.limit(5), path)
    after = {(r.server, r.run_month): r["count"] for r in spark.read.parquet(path).groupBy("server", "run_month").count().collect()}
    before = {(r.server, r.run_month): r["count"] for r in first}
    changed = {k for k in before if before[k] != after.get(k)}
    assert changed and all(month == 202601 for _, month in changed)


def test_report_snapshots_match(spark, sf001):
    rows = storage.report_snapshot_write(spark, sf001).collect()
    assert {r.report for r in rows} == {"job_report", "step_report", "schedule_report"}
    assert all(r.matches for r in rows)


def test_declared_schemas_cover_every_table():
    assert set(SCHEMAS) == {
        "jobs", "job_steps", "job_history", "schedules", "job_schedules",
        "categories", "operators", "proxies", "principals",
    }


def test_partition_summary_covers_only_this_input(spark, sf001, tmp_path):
    # A made-up history of one server that the regular tables do not have.
    rows = [
        {"server": "elsewhere", "instance_id": i, "job_id": "j", "step_id": 0, "run_date": 20250105, "run_time": 0}
        for i in (1, 2, 2)
    ]
    schema = SCHEMAS["job_history"]
    other = tmp_path / "other"
    spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema).write.parquet(
        str(other / "job_history.parquet")
    )
    storage.history_partitioned_write(spark, sf001).count()
    got = storage.history_partitioned_write(spark, str(other)).collect()
    assert [(r.server, r.run_month, r.rows, r.max_instance_id) for r in got] == [("elsewhere", 202501, 2, 2)]
