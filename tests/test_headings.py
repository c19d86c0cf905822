"""Reports under display headings hold the values of the plain reports."""

import pytest

from jobscope.plans import reports

from .conftest import spark_rows

JOB = ["Server", "Job Name", "Job Enabled", "Steps", "Schedules", "Enabled Schedules"]
STEP = ["Server", "Job Name", "Step Number", "Step Name"]
SCHEDULE = [
    "Server", "Job Name", "Schedule Name", "Schedule Enabled", "Frequency", "Frequency Details", "Time Of Day",
]


@pytest.mark.parametrize(
    "headed, plain, first",
    [
        (reports.report_headings, reports.job_report, JOB),
        (reports.step_report_headings, reports.step_report, STEP),
        (reports.schedule_report_headings, reports.schedule_report, SCHEDULE),
    ],
)
def test_values_stay_under_their_headings(spark, odd, headed, plain, first):
    got, want = headed(spark, odd), plain(spark, odd)
    names = [reports.HEADINGS[c] for c in want.columns]
    assert set(first) <= set(got.columns) and sorted(got.columns) == sorted(names)
    assert sorted(map(repr, spark_rows(got.select(*names)))) == sorted(map(repr, spark_rows(want)))
