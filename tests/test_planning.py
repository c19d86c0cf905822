"""Planned starts, missed runs and idle periods, by hand and against plain Python."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest

from jobscope.operators import planning as pl
from jobscope.plans import planning
from jobscope.sources.schemas import SCHEMAS

from .schedule_rules import starts

FIRST, LAST = date(2026, 4, 1), date(2026, 4, 7)  # a Wednesday and the next Tuesday


def frame(spark, table, *rows):
    """Made-up rows of a catalog table; columns that a row doesn't name are null."""
    names = SCHEMAS[table].fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS[table])


def schedule(number=1, **rule):
    usual = dict(
        server="s", schedule_id=number, enabled=1, freq_type=4, freq_interval=1, freq_subday_type=1,
        freq_subday_interval=0, freq_relative_interval=0, freq_recurrence_factor=0, active_start_date=20260101,
        active_end_date=99991231, active_start_time=93000, active_end_time=235959,
    )
    return usual | rule


def planned(spark, *rules, first=FIRST, last=LAST, jobs=None):
    rules = [schedule(n, **rule) for n, rule in enumerate(rules)]
    jobs = jobs or [dict(server="s", job_id="j", enabled=1)]
    links = [dict(server="s", job_id=j["job_id"], schedule_id=r["schedule_id"]) for j in jobs for r in rules]
    tables = frame(spark, "jobs", *jobs), frame(spark, "job_schedules", *links), frame(spark, "schedules", *rules)
    return sorted((r.start_at, r.schedules) for r in pl.planned_starts(*tables, first, last).collect())


def days(found):
    return [at.day for at, _ in found]


@pytest.mark.parametrize(
    "rule, expected",
    [
        (dict(freq_type=1, active_start_date=20260403), [3]),
        (dict(freq_type=4, freq_interval=3, active_start_date=20260331), [3, 6]),
        (dict(freq_type=4, freq_interval=0), [1, 2, 3, 4, 5, 6, 7]),
        (dict(freq_type=8, freq_interval=2 | 64), [4, 6]),  # Monday and Saturday
        (dict(freq_type=8, freq_interval=1 | 8, freq_recurrence_factor=2, active_start_date=20260323), [5]),
        (dict(freq_type=8, freq_interval=0), []),
        (dict(freq_type=16, freq_interval=5), [5]),
        (dict(freq_type=16, freq_interval=5, freq_recurrence_factor=2), []),  # from January: every odd month
        (dict(freq_type=32, freq_interval=3, freq_relative_interval=1), [7]),  # first Tuesday
        (dict(freq_type=32, freq_interval=9, freq_relative_interval=4), [3]),  # third weekday
        (dict(freq_type=32, freq_interval=10, freq_relative_interval=2), [5]),  # second weekend day
        (dict(freq_type=32, freq_interval=8, freq_relative_interval=8), [4]),  # fourth day
        (dict(freq_type=32, freq_interval=3, freq_relative_interval=0), []),
        (dict(freq_type=64), []),
        (dict(freq_type=128), []),
        (dict(freq_type=2), []),
        (dict(active_end_date=20260402), [1, 2]),
        (dict(active_start_date=20260230), []),
        (dict(active_start_time=246000), []),
        (dict(enabled=0), []),
    ],
)
def test_days_of_each_frequency(spark, rule, expected):
    assert days(planned(spark, rule)) == expected


def test_last_weekday_of_a_month_and_missing_days(spark):
    may = dict(first=date(2026, 5, 1), last=date(2026, 6, 30))
    last_weekday = planned(spark, dict(freq_type=32, freq_interval=9, freq_relative_interval=16), **may)
    assert [at.date() for at, _ in last_weekday] == [date(2026, 5, 29), date(2026, 6, 30)]
    assert [at.date() for at, _ in planned(spark, dict(freq_type=16, freq_interval=31), **may)] == [date(2026, 5, 31)]


def test_repeats_run_past_midnight_into_the_first_day(spark):
    night = dict(freq_subday_type=8, freq_subday_interval=2, active_start_time=220000, active_end_time=20000)
    found = planned(spark, night, first=FIRST, last=FIRST)
    assert [at for at, _ in found] == [datetime(2026, 4, 1, h) for h in (0, 2, 22)]


def test_schedules_that_plan_one_start_count_together(spark):
    found = planned(spark, {}, dict(freq_type=1, active_start_date=20260402), first=FIRST, last=date(2026, 4, 2))
    assert found == [(datetime(2026, 4, 1, 9, 30), 1), (datetime(2026, 4, 2, 9, 30), 2)]
    assert planned(spark, {}, jobs=[dict(server="s", job_id="j", enabled=0)]) == []


def linked_rules(spark, folder):
    """(server, job) and rule of every enabled link of the stored tables."""
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    jobs = {(r.server, r.job_id): r for r in read("jobs").collect() if r.enabled == 1}
    rules = {(r.server, r.schedule_id): r.asDict() for r in read("schedules").collect() if r.enabled == 1}
    for link in read("job_schedules").collect():
        job, rule = (link.server, link.job_id), rules.get((link.server, link.schedule_id))
        if job in jobs and rule:
            yield jobs[job], rule


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_calendar_equals_plain_python(spark, request, folder):
    folder = request.getfixturevalue(folder)
    want = Counter((job.server, job.job_id, at) for job, rule in linked_rules(spark, folder) for at in starts(rule, FIRST, LAST))
    got = {(r.server, r.job_id, r.start_at): r.schedules for r in planning.schedule_calendar(spark, folder).collect()}
    assert got == dict(want) and want


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_missed_runs_equal_plain_python(spark, request, folder):
    folder = request.getfixturevalue(folder)
    first, last = planning.PAST_DAYS
    due = defaultdict(set)
    for job, rule in linked_rules(spark, folder):
        for at in starts(rule, first, last):
            if at >= job.date_created:
                due[job.server, job.job_id, int(at.strftime("%Y%m%d"))].add(at)
    history = spark.read.parquet(f"{folder}/job_history.parquet").where("step_id = 0").collect()
    runs = Counter((s, j, d) for s, j, d, _ in {(r.server, r.job_id, r.run_date, r.instance_id) for r in history})
    want = {(*key, len(starts_), runs[key]) for key, starts_ in due.items() if runs[key] < len(starts_)}
    assert {tuple(r) for r in planning.missed_runs(spark, folder).collect()} == want and want


def test_idle_periods_by_hand(spark):
    at = lambda hour, day=1: datetime(2026, 4, day, hour)
    runs = spark.createDataFrame(
        [("a", at(1), at(3)), ("a", at(2), at(9)), ("a", at(4), at(5)), ("a", at(9), at(10)), ("a", at(12), at(2, 3))],
        "server string, start_at timestamp_ntz, end_at timestamp_ntz",
    )
    servers = spark.createDataFrame([("a",), ("b",)], "server string")
    found = pl.idle_periods(runs, servers, at(0), at(0, 2), 7200).collect()
    assert {tuple(r) for r in found} == {("a", at(10), at(12), 7200), ("b", at(0), at(0, 2), 86400)}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_maintenance_windows_equal_plain_python(spark, request, folder):
    folder = request.getfixturevalue(folder)
    seconds = lambda d: d // 10000 * 3600 + d // 100 % 100 * 60 + d % 100
    durations = defaultdict(list)
    history = spark.read.parquet(f"{folder}/job_history.parquet").where("step_id = 0 AND run_duration IS NOT NULL")
    for server, job, _, duration in {(r.server, r.job_id, r.instance_id, r.run_duration) for r in history.collect()}:
        durations[server, job].append(seconds(duration))
    median = {job: max(sorted(all_)[(len(all_) + 1) // 2 - 1], 1) for job, all_ in durations.items()}
    begin, end = datetime(2026, 4, 1), datetime(2026, 4, 8)
    runs = defaultdict(list)
    for job, rule in linked_rules(spark, folder):
        lasts = timedelta(seconds=median.get((job.server, job.job_id), 1))
        for at in starts(rule, FIRST - lasts - timedelta(1), LAST):
            runs[job.server].append((at, at + lasts))
    want = set()
    for row in spark.read.parquet(f"{folder}/jobs.parquet").select("server").distinct().collect():
        busy = begin
        for start, stop in [*sorted(runs[row.server]), (end, end)]:
            if start - busy >= timedelta(hours=1):
                want.add((row.server, busy, start, (start - busy).total_seconds()))
            busy = max(busy, stop)
    assert {tuple(r) for r in planning.maintenance_windows(spark, folder).collect()} == want and want
