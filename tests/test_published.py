"""Stored results: a later run never takes away what an earlier one returned."""

import pytest

from jobscope.plans import health, reports, storage
from jobscope.sources.published import publish, read_published

STORING = [
    reports.job_report, reports.step_report, reports.schedule_report, health.catalog_validation,
    storage.report_snapshot_write, storage.history_partitioned_write, storage.history_quarantine,
]


@pytest.mark.parametrize("job", STORING, ids=lambda job: job.__name__)
def test_results_stay_readable_after_later_runs(spark, sf001, odd, job):
    first = job(spark, sf001)
    counts = first.count()
    again, other = job(spark, sf001), job(spark, odd)
    assert other.count() > 0
    assert sorted(map(repr, again.collect())) == sorted(map(repr, first.collect()))
    assert first.count() == counts


def test_a_failed_publication_leaves_the_current_version(spark, tmp_path):
    path = str(tmp_path / "tables")
    rows = spark.createDataFrame([("a", 1)], "server string, n int")
    assert read_published(spark, path, "t", rows.schema).count() == 0
    publish(spark, path, {"t": rows, "u": rows})
    broken = rows.selectExpr("server", "raise_error('made up') AS n")
    with pytest.raises(Exception, match="made up"):
        publish(spark, path, {"t": rows.selectExpr("server", "n + 1 AS n"), "u": broken})
    assert [r.n for r in read_published(spark, path, "t", rows.schema).collect()] == [1]
    publish(spark, path, {"t": rows.selectExpr("server", "n + 1 AS n")})
    assert [r.n for r in read_published(spark, path, "t", rows.schema).collect()] == [2]
