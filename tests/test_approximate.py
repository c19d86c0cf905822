"""Approximate jobs checked against exact answers computed by brute force in DuckDB."""

import pytest

from jobscope.plans import runs

from .conftest import duck

SECONDS = "((run_duration // 10000) * 3600 + ((run_duration // 100) % 100) * 60 + run_duration % 100)"


@pytest.fixture(params=["sf001", "odd"])
def location(request):
    return request.getfixturevalue(request.param)


def test_duration_quantiles_within_rank_bound(spark, location):
    got = {(r.server, r.job_id): r for r in runs.approx_duration_quantiles(spark, location).collect()}
    con = duck(location)
    durations = {}
    for server, job_id, seconds in con.execute(
        f"SELECT server, job_id, {SECONDS} FROM (SELECT DISTINCT * FROM job_history "
        "WHERE step_id = 0 AND run_duration IS NOT NULL)"
    ).fetchall():
        durations.setdefault((server, job_id), []).append(seconds)
    assert set(got) == set(durations)
    for key, values in durations.items():
        values.sort()
        n = len(values)
        row = got[key]
        assert row.runs == n
        slack = max(1.0, 0.01 * n)
        for q, value in ((0.5, row.p50_seconds), (0.95, row.p95_seconds)):
            positions = [i + 1 for i, v in enumerate(values) if v == value]
            assert positions, (key, q, value)
            assert min(abs(p - q * n) for p in positions) <= slack, (key, q, value, n)


def test_distinct_jobs_per_day_within_five_percent(spark, location):
    got = {r.run_date: r.jobs_estimate for r in runs.approx_distinct_jobs_per_day(spark, location).collect()}
    exact = dict(
        duck(location)
        .execute(
            "SELECT run_date, count(DISTINCT (server, job_id)) FROM job_history "
            "WHERE run_date IS NOT NULL AND run_date <> 0 GROUP BY run_date"
        )
        .fetchall()
    )
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n, (day, got[day], n)


def test_top_failure_messages_bounds(spark, location):
    got = {r.message: r.count_estimate for r in runs.approx_top_failure_messages(spark, location).collect()}
    exact = dict(
        duck(location)
        .execute(
            "SELECT message, count(*) FROM (SELECT DISTINCT server, instance_id, message FROM job_history "
            "WHERE step_id <> 0 AND run_status = 0 AND message IS NOT NULL) GROUP BY message"
        )
        .fetchall()
    )
    total = sum(exact.values())
    assert len(got) <= 100
    for message, n in exact.items():
        if n > 0.01 * total:
            assert message in got
        if n < 0.005 * total:
            assert message not in got
    for message, estimate in got.items():
        assert abs(estimate - exact[message]) <= 0.001 * total
