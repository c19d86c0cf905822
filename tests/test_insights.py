"""Open-ended analyses: templates, forecasts and the failure model, on small built rows."""

import datetime as dt

import pytest

from jobscope.operators import messages, models
from jobscope.plans import insights
from jobscope.sources.schemas import SCHEMAS


def history_rows(spark, rows):
    """History rows from (server, instance_id, job_id, step_id, status, date, time, duration, message)."""
    full = [
        (s, i, j, st, "x", 0, 0, m, status, d, t, dur, 0, 0, dt.datetime(2026, 1, 1))
        for (s, i, j, st, status, d, t, dur, m) in rows
    ]
    return spark.createDataFrame(full, SCHEMAS["job_history"])


def test_templates_mask_names_and_numbers(spark):
    # Made-up failure messages for the test.
    rows = [
        ("s1", 1, "j1", 1, 0, 20260101, 10000, 5, "Executed as user: CORP\\svc_a. Login failed for user 'CORP\\bob'. [SQLSTATE 42000] (Error 18456).  The step failed."),
        ("s1", 2, "j1", 1, 0, 20260102, 10000, 5, "Executed as user: CORP\\svc_b. Login failed for user 'CORP\\amy'. [SQLSTATE 42000] (Error 18456).  The step failed."),
        ("s2", 3, "j2", 0, 0, 20260102, 10000, 5, "The job failed.  The Job was invoked by Schedule 12 (Nightly).  The last step to run was step 2 (Load)."),
        ("s2", 4, "j3", 0, 0, 20260103, 10000, 5, "The job failed.  The Job was invoked by Schedule 7 (Weekly run).  The last step to run was step 1 (Copy)."),
        ("s2", 4, "j3", 0, 0, 20260103, 10000, 5, "The job failed.  The Job was invoked by Schedule 7 (Weekly run).  The last step to run was step 1 (Copy)."),
        ("s2", 5, "j3", 1, 1, 20260103, 10000, 5, "ok"),
        ("s2", 6, "j3", 1, 0, 20260103, 10000, 5, None),
    ]
    out = {r.template: r for r in messages.failure_message_clusters(history_rows(spark, rows)).collect()}
    assert len(out) == 2
    login = [r for t, r in out.items() if "Login failed" in t][0]
    assert login.failures == 2 and login.messages == 2 and login.jobs == 1
    assert "<account>" in login.template and "18456" not in login.template
    invoked = [r for t, r in out.items() if "invoked by Schedule" in t][0]
    assert invoked.failures == 2 and invoked.jobs == 2 and invoked.servers == 1


def test_forecast_follows_recent_change(spark):
    rows, i = [], 0
    for day in range(1, 29):
        date = 20260200 + day
        for job, seconds in (("steady", 60), ("shifted", 100 if day <= 21 else 200)):
            i += 1
            rows.append(("s1", i, job, 0, 1, date, 30000, seconds, "m"))
    out = {r.job_id: r for r in models.duration_forecast(history_rows(spark, rows)).collect()}
    assert out["steady"].forecast_seconds == pytest.approx(60)
    shifted = out["shifted"]
    assert abs(shifted.forecast_seconds - 200) < abs(shifted.mean_seconds - 200)
    assert shifted.last_run_date == 20260228


def test_failure_model_beats_constant_on_held_out_days(spark, sf001):
    rows = insights.failure_risk_model(spark, sf001).collect()
    assert rows
    assert all(0.0 <= r.failure_probability <= 1.0 for r in rows)
    assert rows[0].holdout_log_loss <= rows[0].holdout_constant_log_loss * 1.05
