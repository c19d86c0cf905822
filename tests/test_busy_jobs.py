"""A job that owns most of the history is spread over tasks."""

from pyspark.sql import functions as F

from jobscope.operators.quality import with_reason
from jobscope.sources.schemas import SCHEMAS

SMALL_PARTITIONS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20KB",
}


def test_screening_splits_a_busy_job(spark):
    made = {
        "server": F.when(F.col("id") % 10 < 8, "s1").otherwise(F.concat(F.lit("s"), F.col("id") % 3)),
        "instance_id": F.col("id"),
        "job_id": F.when(F.col("id") % 10 < 8, "busy").otherwise(F.concat(F.lit("job"), F.col("id") % 97)),
        "run_date": F.lit(20260101),
        "collected_at": F.lit("2026-01-02 00:00:00"),
    }
    columns = [made.get(f.name, F.lit(1)).cast(f.dataType).alias(f.name) for f in SCHEMAS["job_history"]]
    history = spark.range(0, 60_000, numPartitions=8).select(*columns)
    jobs = history.select("server", "job_id").where("job_id != 'job5'").distinct()
    before = {key: spark.conf.get(key, None) for key in SMALL_PARTITIONS}
    try:
        for key, value in SMALL_PARTITIONS.items():
            spark.conf.set(key, value)
        screened = with_reason(history, jobs.union(jobs)).select("job_id", "instance_id", "reason")
        rows = screened.collect()
        plan = screened._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    assert len(rows) == 60_000
    assert {r.job_id for r in rows if r.reason == "unknown_job"} == {"job5"}
    assert "skew=true" in plan
