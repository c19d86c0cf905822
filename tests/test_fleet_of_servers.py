"""Catalogs harvested server by server make the same fleet as one catalog."""

import shutil

from pyspark.sql import functions as F

from jobscope.plans import reports, usage
from jobscope.sources.catalog import Catalog, combine, load_catalog, tag_server
from jobscope.sources.schemas import SCHEMAS

from .conftest import spark_rows


def test_tagged_catalogs_combine_to_the_fleet(spark, sf001):
    fleet = load_catalog(spark, sf001)
    servers = [r.server for r in fleet.jobs.select("server").distinct().collect()]

    def harvested(keep):
        # A single server's tables don't name the server.
        own = {n: fleet.table(n).where(keep).drop("server") for n in SCHEMAS if n != "principals"}
        return Catalog(frames=own | {"principals": fleet.principals})

    first = F.col("server") == servers[0]
    second = F.col("server") == servers[1]
    merged = combine([tag_server(harvested(first), servers[0]), tag_server(harvested(second), servers[1])])
    got = spark_rows(reports.job_report_frame(merged))
    want = spark_rows(reports.job_report_frame(fleet).where(F.col("server").isin(servers[:2])))
    assert got and sorted(map(repr, got)) == sorted(map(repr, want))


def test_an_impossible_run_date_ends_no_schedule(spark, sf001, tmp_path):
    want = spark_rows(usage.schedule_active_windows(spark, sf001))
    location = tmp_path / "catalog"
    location.mkdir()
    for name in SCHEMAS:
        if name != "job_history":
            shutil.copy(f"{sf001}/{name}.parquet", location)
    history = load_catalog(spark, sf001).job_history
    # Made up for the test: February has no 30th.
    corrupt = history.limit(1).withColumn("run_date", F.lit(20990230))
    history.union(corrupt).write.parquet(str(location / "job_history.parquet"))
    got = spark_rows(usage.schedule_active_windows(spark, str(location)))
    assert sorted(map(repr, got)) == sorted(map(repr, want))
