"""Job versions over several harvests, moving servers together, and jobs that meet in a database."""

from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest

from jobscope.operators.encounters import database_contention
from jobscope.plans import consolidation, reports, runs, versions
from jobscope.sources.catalog import Catalog, load_catalog

from .test_fleet_jobs import same
from .test_planning import frame


def test_versions_of_made_up_harvests(spark, tmp_path):
    path = str(tmp_path / "versions")
    job = lambda name, **more: dict(server="s", job_id=name, name=name, enabled=1) | more
    step = lambda text, ran=0: dict(server="s", job_id="a", step_id=1, command=text, last_run_date=ran)
    orphan = dict(server="s", job_id="gone", step_id=1)
    harvests = [
        ([job("a"), job("b")], [step("x", 1), orphan]),
        ([job("a"), job("b", description="")], [step("x", 2)]),
        ([job("b", description="")], []),
        ([job("a"), job("b", description=""), job("c")], [step("x")]),
        ([job("a"), job("b")], [step(None)]),
    ]
    cats = [Catalog.of(jobs=frame(spark, "jobs", *j), job_steps=frame(spark, "job_steps", *s)) for j, s in harvests]
    day = lambda n: date(2026, 4, n)
    for number, cat in enumerate(cats, 1):
        versions.take_in_harvest(spark, path, cat, day(number))
        if number in (2, 5):
            versions.take_in_harvest(spark, path, cat, day(number))
            versions.take_in_harvest(spark, path, cats[0], day(1))
    assert {tuple(r)[1:] for r in versions.job_versions(spark, path).collect()} == {
        ("a", 1, day(1), day(2)), ("a", 2, day(4), day(4)), ("a", 3, day(5), None),
        ("b", 1, day(1), day(1)), ("b", 2, day(2), day(4)), ("b", 3, day(5), None), ("c", 1, day(4), day(4)),
    }
    for number, cat in enumerate(cats, 1):
        then = versions.catalog_as_of(spark, path, day(number))
        assert same(then.jobs, cat.jobs)
        assert same(then.job_steps.select("job_id", "command"), cat.job_steps.where("job_id != 'gone'").select("job_id", "command"))
    assert versions.stored_definitions(spark, path).count() == 5


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_one_server_gives_the_same_reports(spark, request, tmp_path, folder):
    cat = load_catalog(spark, request.getfixturevalue(folder))
    new, ids = consolidation.consolidate(spark, str(tmp_path / "one"), cat)
    for name, rows in reports.report_frames(cat).items():
        assert same(reports.report_frames(new)[name].drop("server"), rows.drop("server"))
    assert [r.server for r in new.jobs.select("server").distinct().collect()] == [consolidation.NEW_SERVER]
    assert new.job_history.count() == cat.job_history.count()
    assert new.job_history.select("instance_id").distinct().count() == cat.job_history.select("server", "instance_id").distinct().count()
    found = ids.collect()
    for name, table in (("jobs", "jobs"), ("schedules", "schedules"), ("proxies", "proxies")):
        rows = [r for r in found if r.table_name == name]
        assert len(rows) == cat.table(table).count()
        assert new.table(table).count() == len({r.new_id for r in rows})
        assert name == "proxies" or all(r.merged == 1 for r in rows)
    linked = cat.job_schedules.join(cat.schedules, ["server", "schedule_id"]).count()
    assert sum(r.uses for r in found if r.table_name == "schedules") == linked


def union(periods):
    """Periods joined where they touch or overlap."""
    out = []
    for start, end in sorted(periods):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def test_contention_by_hand(spark):
    def row(number, job, time, duration, step=1):
        return dict(server="s", instance_id=number, job_id=job, step_id=step, run_date=20260105, run_time=time, run_duration=duration)

    steps = [dict(server="s", job_id=j, step_id=n, database_name=d) for j, n, d in (("a", 1, "x"), ("a", 2, "x"), ("b", 1, "x"), ("b", 2, None), ("c", 1, "X"))]
    history = [
        row(1, "a", 95000, 2000), row(2, "a", 101000, 500, 2), row(3, "b", 95500, 3000), row(4, "b", 103000, 100), row(4, "b", 103000, 100),
        row(5, "a", 103030, 10), row(6, "c", 95000, 10000), row(7, "b", 95000, 10000, 2), row(8, "a", 103100, 100), row(9, "b", 120000, 0),
    ]
    found = database_contention(frame(spark, "job_history", *history), frame(spark, "job_steps", *steps)).collect()
    assert [tuple(r) for r in found] == [("s", "x", "a", "b", 2, 20 * 60 + 10)]


def test_contention_equals_a_plain_sweep(spark, sf001):
    seconds = lambda t: t // 10000 * 3600 + t // 100 % 100 * 60 + t % 100
    named = {(r.server, r.job_id, r.step_id): r.database_name for r in spark.read.parquet(f"{sf001}/job_steps.parquet").collect()}
    busy = defaultdict(list)
    history = spark.read.parquet(f"{sf001}/job_history.parquet").where("step_id != 0 AND run_time IS NOT NULL AND run_duration > 0")
    for r in history.select("server", "instance_id", "job_id", "step_id", "run_date", "run_time", "run_duration").distinct().collect():
        database = named.get((r.server, r.job_id, r.step_id))
        if database is not None and r.run_date:
            start = datetime.strptime(str(r.run_date), "%Y%m%d") + timedelta(seconds=seconds(r.run_time))
            busy[r.server, database, r.job_id].append((start, start + timedelta(seconds=seconds(r.run_duration))))
    busy = {key: union(periods) for key, periods in busy.items()}
    want = set()
    for (server, database, a), one in busy.items():
        for (other_server, other_database, b), two in busy.items():
            if (server, database) == (other_server, other_database) and a < b:
                both = [min(e, f) - max(s, t) for s, e in one for t, f in two if max(s, t) < min(e, f)]
                if both:
                    want.add((server, database, a, b, len(both), int(sum(both, timedelta()).total_seconds())))
    assert {tuple(r) for r in runs.database_contention(spark, sf001).collect()} == want and want
