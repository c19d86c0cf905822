"""The reports come back in display order: server, job name and then each report's own keys."""

import pytest

from jobscope.plans import reports

# Position of each frequency label in code order; both monthly kinds share one slot.
FREQUENCY_ORDER = {
    "Once": 1,
    "Daily": 4,
    "Weekly": 8,
    "Monthly": 16,
    "When SQL Server Agent starts": 64,
    "When the CPU(s) become idle": 128,
}


def nulls_first(value):
    return (value is not None, value if value is not None else "")


@pytest.fixture(scope="module", params=["sf001", "odd"])
def location(request):
    return request.getfixturevalue(request.param)


def test_job_report_order(spark, location):
    keys = [(nulls_first(r.server), nulls_first(r.job_name)) for r in reports.job_report(spark, location).collect()]
    assert keys == sorted(keys)


def test_step_report_order(spark, location):
    rows = reports.step_report(spark, location).collect()
    keys = [(nulls_first(r.server), nulls_first(r.job_name), nulls_first(r.step_number)) for r in rows]
    assert keys == sorted(keys)


def test_schedule_report_order(spark, location):
    rows = reports.schedule_report(spark, location).collect()
    jobs = [(nulls_first(r.server), nulls_first(r.job_name)) for r in rows]
    assert jobs == sorted(jobs)
    # Within one job, schedules with a known frequency follow the frequency code.
    last = {}
    for job, row in zip(jobs, rows):
        code = FREQUENCY_ORDER.get(row.frequency)
        if code is None:
            continue
        assert code >= last.get(job, 0), (job, row)
        last[job] = code
