"""Catalog checks on made-up rows: next planned runs, disabled owners, output folders, silent failures."""

from pyspark.sql import functions as F

from jobscope.operators import integrity as ig
from jobscope.operators import usage as us
from jobscope.sources.schemas import SCHEMAS


def frame(spark, table, rows):
    schema = SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def test_earliest_live_link_wins(spark):
    # A made-up catalog on one server.
    jobs = frame(
        spark,
        "jobs",
        [
            {"server": "s1", "job_id": "a", "name": "a", "enabled": 1},
            {"server": "s1", "job_id": "b", "name": "b", "enabled": 1},
            {"server": "s1", "job_id": "c", "name": "c", "enabled": 0},
        ],
    )
    schedules = frame(
        spark,
        "schedules",
        [
            {"server": "s1", "schedule_id": 1, "enabled": 1},
            {"server": "s1", "schedule_id": 2, "enabled": 1},
            {"server": "s1", "schedule_id": 3, "enabled": 0},
        ],
    )
    links = frame(
        spark,
        "job_schedules",
        [
            # Same day: the earlier time wins, not the smaller schedule id.
            {"server": "s1", "job_id": "a", "schedule_id": 1, "next_run_date": 20260110, "next_run_time": 93000},
            {"server": "s1", "job_id": "a", "schedule_id": 2, "next_run_date": 20260110, "next_run_time": 5},
            # A disabled schedule, a missing schedule and a date of 0 plan nothing.
            {"server": "s1", "job_id": "a", "schedule_id": 3, "next_run_date": 20250101, "next_run_time": 0},
            {"server": "s1", "job_id": "a", "schedule_id": 9, "next_run_date": 20250101, "next_run_time": 0},
            {"server": "s1", "job_id": "b", "schedule_id": 1, "next_run_date": 0, "next_run_time": 0},
            # A disabled job is not listed at all.
            {"server": "s1", "job_id": "c", "schedule_id": 1, "next_run_date": 20240101, "next_run_time": 0},
        ],
    )
    rows = {r.job_id: r for r in us.next_scheduled_runs(jobs, links, schedules).collect()}
    assert set(rows) == {"a", "b"}
    assert (rows["a"].next_run_date, rows["a"].next_run_time) == (20260110, 5)
    assert rows["a"].next_run_at == "2026/01/10 00:00:05"
    assert rows["a"].planned_links == 2
    assert (rows["b"].next_run_date, rows["b"].next_run_at, rows["b"].planned_links) == (None, None, 0)


def test_disabled_owner_jobs(spark):
    # Made-up accounts and jobs.
    principals = frame(
        spark,
        "principals",
        [{"sid": "x1", "name": "old_login", "is_disabled": 1}, {"sid": "x2", "name": "svc", "is_disabled": 0}],
    )
    jobs = frame(
        spark,
        "jobs",
        [
            {"server": "s1", "job_id": "a", "name": "a", "enabled": 1, "owner_sid": "x1"},
            {"server": "s1", "job_id": "b", "name": "b", "enabled": 0, "owner_sid": "x1"},
            {"server": "s1", "job_id": "c", "name": "c", "enabled": 1, "owner_sid": "x2"},
            {"server": "s1", "job_id": "d", "name": "d", "enabled": 1, "owner_sid": None},
        ],
    )
    rows = ig.disabled_owner_jobs(jobs, principals).collect()
    assert [(r.job_id, r.owner_name) for r in rows] == [("a", "old_login")]


def test_output_file_folders(spark):
    # Made-up step rows with Windows, POSIX, bare and blank output file names.
    def row(job, step, path):
        return {"server": "s1", "job_id": job, "step_id": step, "output_file_name": path}

    steps = frame(
        spark,
        "job_steps",
        [
            row("a", 1, "L:\\logs\\a1.txt"),
            row("a", 2, "L:\\logs\\a2.txt"),
            row("b", 1, "L:\\logs\\b1.txt"),
            row("b", 2, "/var/log/agent/b2.log"),
            row("c", 1, "c1.txt"),
            row("c", 2, "   "),
            row("c", 3, None),
        ],
    )
    got = {(r.folder, r.steps, r.jobs) for r in us.step_output_files(steps).collect()}
    assert got == {("L:\\logs", 3, 2), ("/var/log/agent", 1, 1), ("", 1, 1)}


def test_silent_failure_jobs(spark):
    # Made-up jobs covering each notification level, NULL included.
    def job(job_id, email, eventlog, enabled=1):
        return {
            "server": "s1", "job_id": job_id, "name": job_id, "enabled": enabled,
            "notify_level_email": email, "notify_level_eventlog": eventlog,
        }

    jobs = frame(
        spark,
        "jobs",
        [job("quiet", 0, 0), job("success_only", 1, None), job("mail", 2, 0), job("log", 0, 3), job("off", 0, 0, 0)],
    )
    got = {(r.job_id, r.email_notify_level, r.eventlog_notify_level) for r in ig.silent_failure_jobs(jobs).collect()}
    assert got == {("quiet", "", ""), ("success_only", "On Success", None)}


def test_schedules_outside_their_active_dates(spark):
    # Made-up schedules around an as-of day of 2026-03-31.
    def sched(schedule_id, start, end, enabled=1):
        return {
            "server": "s1", "schedule_id": schedule_id, "name": f"s{schedule_id}", "enabled": enabled,
            "active_start_date": start, "active_end_date": end,
        }

    schedules = frame(
        spark,
        "schedules",
        [
            sched(1, 20250101, 20251231),
            sched(2, 20260401, 99991231),
            sched(3, 20250101, 20260331),
            sched(4, 20250101, 20250102, enabled=0),
        ],
    )
    jobs = frame(
        spark,
        "jobs",
        [
            {"server": "s1", "job_id": "a", "name": "a", "enabled": 1},
            {"server": "s1", "job_id": "b", "name": "b", "enabled": 0},
        ],
    )
    links = frame(
        spark,
        "job_schedules",
        [
            {"server": "s1", "job_id": "a", "schedule_id": 1},
            {"server": "s1", "job_id": "b", "schedule_id": 1},
            {"server": "s1", "job_id": "a", "schedule_id": 4},
        ],
    )
    got = {
        (r.schedule_id, r.window, r.enabled_jobs)
        for r in us.schedule_active_windows(schedules, links, jobs, F.lit(20260331)).collect()
    }
    assert got == {(1, "ended", 1), (2, "not started", 0)}
