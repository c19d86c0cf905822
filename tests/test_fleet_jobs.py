"""Incidents, retention, the nightly refresh, change logs, dependencies and new start times."""

import re
from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from jobscope.operators.balancing import balanced_starts
from jobscope.operators.changes import catalog_changes
from jobscope.operators.sequences import failure_incidents
from jobscope.operators.usage import command_dependencies, similar_commands
from jobscope.plans import refresh, reports, retention, usage
from jobscope.plans.fleet import combine_server_catalogs
from jobscope.sources.catalog import TABLE_NAMES, Catalog, combine, load_catalog, tag_server

from .test_planning import frame


def same(a, b):
    return Counter(map(repr, a.collect())) == Counter(map(repr, b.collect()))


def test_incidents_join_across_hours(spark):
    def failed(number, job, time, duration=0, day=20260105, server="s"):
        return dict(server=server, instance_id=number, job_id=job, step_id=0, run_status=0, run_date=day, run_time=time, run_duration=duration)

    rows = [
        failed(1, "a", 95000), failed(2, "b", 95500, 1000), failed(3, "a", 102000), failed(3, "a", 102000),
        failed(4, "a", 103501), failed(5, "c", 235959, server="t"), failed(6, "c", 1459, day=20260106, server="t"),
        failed(7, "c", None), failed(8, "c", 10000, day=20260230), failed(9, "c", 104000) | {"run_status": 1},
    ]
    at = lambda *time: datetime(2026, 1, *time)
    found = {tuple(r) for r in failure_incidents(frame(spark, "job_history", *rows)).collect()}
    assert found == {
        ("s", at(5, 9, 50), at(5, 10, 20), 3, 2),
        ("s", at(5, 10, 35, 1), at(5, 10, 35, 1), 1, 1),
        ("t", at(5, 23, 59, 59), at(6, 0, 14, 59), 2, 1),
    }


def test_trimmed_history_gives_the_same_reports_and_repeats(spark, sf001, tmp_path):
    cat, path = load_catalog(spark, sf001), str(tmp_path / "retention")
    whole = cat.job_history.dropDuplicates(["server", "instance_id"]).count()
    retention.trim_history(spark, path, cat.job_history, retention.KEEP_FROM)
    kept, archived = retention.kept_history(spark, path), retention.archived_history(spark, path).count()
    assert kept.count() + archived == whole and archived > 0
    trimmed = cat.replace(job_history=kept)
    assert same(reports.job_report_frame(trimmed), reports.job_report_frame(cat))
    assert same(reports.step_report_frame(trimmed), reports.step_report_frame(cat))
    # Once more over the kept rows, and over the whole history that was delivered again.
    for again in (kept, cat.job_history):
        retention.trim_history(spark, path, again, retention.KEEP_FROM)
        assert retention.archived_history(spark, path).count() == archived
        assert same(retention.kept_history(spark, path), kept)


def test_trimming_moves_each_row_once(spark, tmp_path):
    def run(number, time, collected, step=0, job="a"):
        return dict(server="s", instance_id=number, job_id=job, step_id=step, run_date=20260105, run_time=time, collected_at=collected, message="m" * 200)

    old, new = datetime(2026, 1, 5), datetime(2026, 3, 2)
    rows = [run(1, 1, old), run(2, 2, old), run(3, 2, old), run(3, 2, old), run(4, None, old), run(5, 1, new, job="b"), run(6, 0, old, job="b")]
    history = frame(spark, "job_history", *rows)
    latest = retention.old_latest_runs(history, retention.KEEP_FROM).persist()
    assert latest.count() == 2
    marked = retention.with_destination(history, latest, retention.KEEP_FROM)
    assert {(r.instance_id, r.destination) for r in marked.collect()} == {
        (1, "archive"), (2, "keep"), (3, "keep"), (4, "archive"), (5, "keep"), (6, "archive")
    }
    stored = retention.not_yet_archived(marked, history.where("instance_id = 1"))
    assert sorted(r.instance_id for r in stored.collect()) == [2, 3, 4, 5, 6]
    plan = lambda rows: rows._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan(marked) and "SortMergeJoin" not in plan(marked)
    assert plan(retention.not_yet_archived(history, history.limit(0))).count("Exchange hashpartitioning") == 1
    # History that grows in its folder between two runs is read anew.
    for number in (1, 2):
        frame(spark, "job_history", run(number, number, old)).write.mode("append").parquet(str(tmp_path / "history"))
        retention.trim_history(spark, str(tmp_path / str(number)), spark.read.parquet(str(tmp_path / "history")), retention.KEEP_FROM)
        assert [r.instance_id for r in retention.kept_history(spark, str(tmp_path / str(number))).collect()] == [number]


def test_nights_can_be_repeated_and_taken_as_one(spark, odd, tmp_path):
    cat = load_catalog(spark, odd)
    nights = [r.night for r in cat.job_history.select(F.to_date("collected_at").alias("night")).distinct().orderBy("night").collect()]
    few = cat.job_history.where(F.to_date("collected_at").isin(nights[:3]))
    cat = cat.replace(job_history=few)
    one, three = str(tmp_path / "one"), str(tmp_path / "three")
    want = refresh.refresh_summary(spark, one, cat, refresh.refresh_fleet(spark, one, cat))
    refresh.refresh_fleet(spark, three, cat, nights[0])
    refresh.take_in(three, cat, nights[1])  # this night fails before its reports are published
    for night in (nights[1], nights[2], nights[0], nights[2]):
        published = refresh.refresh_fleet(spark, three, cat, night)
    assert same(refresh.refresh_summary(spark, three, cat, published), want)
    for name, rows in reports.report_frames(cat).items():
        assert same(published[name], rows)
    stored = refresh.stored_history(spark, three)
    assert stored.count() == few.select("server", "instance_id").distinct().count()
    assert stored.where("reason = 'ok' AND (run_date IS NULL OR run_time IS NULL)").isEmpty()


def test_changes_between_two_catalogs(spark):
    job = lambda number, **more: dict(server="s", job_id=number, name="n", enabled=1, description=None) | more
    step = lambda number, **more: dict(server="s", job_id="a", step_id=number, command="x", last_run_date=1) | more
    earlier = Catalog.of(
        jobs=frame(spark, "jobs", job("a"), job("b"), job("c")), job_steps=frame(spark, "job_steps", step(1), step(2))
    )
    later = Catalog.of(
        jobs=frame(spark, "jobs", job("a", description="", enabled=0), job("c"), job("d")),
        job_steps=frame(spark, "job_steps", step(1, last_run_date=2), step(2, command="X")),
    )
    assert {tuple(r) for r in catalog_changes(earlier, later).collect()} == {
        ("jobs", "s", "a", 0, "description", "changed", None, ""),
        ("jobs", "s", "a", 0, "enabled", "changed", "1", "0"),
        ("jobs", "s", "b", 0, "", "removed", None, None),
        ("jobs", "s", "d", 0, "", "added", None, None),
        ("job_steps", "s", "a", 2, "command", "changed", "x", "X"),
    }
    assert catalog_changes(earlier, earlier).isEmpty()


def test_dependencies_by_hand(spark):
    # Commands made up for the test.
    texts = {
        "TSQL": "EXEC dbo.A; execute  [DBO].b @x = 1\r\nexec @rc = dbo.a, exec @sql; exec('x'); my_exec c; EXEC exec d "
        "BACKUP TO DISK = '\\\\NAS-01.x\\share' \\\\\\\\q\\\\r\\",
        "CmdExec": "exec dbo.a & copy \\\\nas_2\\a\\b \\\\nas_2\\c \\\\no host\\",
        "SSIS": None,
    }
    rows = [dict(server="s", job_id="j", step_id=n, subsystem=kind, command=text) for n, (kind, text) in enumerate(texts.items())]
    found = {tuple(r)[2:] for r in command_dependencies(frame(spark, "job_steps", *rows)).collect()}
    assert found == {
        (0, "procedure", "dbo.a", 2), (0, "procedure", "[dbo].b", 1), (0, "procedure", "exec", 1), (0, "procedure", "d", 1),
        (0, "host", "nas-01.x", 1), (0, "host", "q", 1), (0, "host", "r", 1), (1, "host", "nas_2", 2),
    }


def test_dependencies_equal_a_plain_scan(spark, sf001):
    want = Counter()
    for r in spark.read.parquet(f"{sf001}/job_steps.parquet").where("command IS NOT NULL").collect():
        if r.subsystem == "TSQL":
            for word in re.finditer(r"exec(ute)?(?=\s)", r.command, re.I):
                if not re.match(r"\w", r.command[word.start() - 1 : word.start()]):
                    rest = re.sub(r"^@\S+?\s*=\s*", "", r.command[word.end() :].lstrip())
                    name = re.match(r"""[^\s'",;()]*""", rest)[0].lower()
                    if name and name[0] != "@":
                        want[r.server, r.job_id, r.step_id, "procedure", name] += 1
        parts = r.command.split("\\")
        for before, between, host in zip(parts, parts[1:], parts[2:-1]):
            if between == "" and re.fullmatch(r"[\w.-]+", host):
                want[r.server, r.job_id, r.step_id, "host", host.lower()] += 1
    assert {tuple(r)[:5]: r.uses for r in usage.command_dependencies(spark, sf001).collect()} == want


def test_combined_servers_equal_their_single_reports(spark, odd, tmp_path):
    cat, folder = load_catalog(spark, odd), tmp_path / "harvest"
    servers = [r.server for r in cat.jobs.select("server").distinct().collect()]
    alone = []
    for name in TABLE_NAMES:
        rows = cat.table(name)
        (rows.write.partitionBy("server") if "server" in rows.columns else rows.write).parquet(str(folder / name))
    for server in servers:
        mine = {n: cat.table(n).where(F.col("server") == server).drop("server") for n in TABLE_NAMES if n != "principals"}
        alone.append(tag_server(Catalog.of(**mine, principals=cat.principals), server))
    combined = combine_server_catalogs(spark, str(folder), str(tmp_path / "fleet"))
    assert not list((tmp_path / "fleet").rglob("server=*"))  # files don't grow in number with the servers
    for name, rows in reports.in_report_order(reports.report_frames(combine(alone))).items():
        assert same(combined[name], rows)
        assert same(combined[name], reports.in_report_order(reports.report_frames(cat))[name])


def test_similar_commands_are_compared_where_they_meet(spark):
    # Commands made up for the test: all share their rarest words, and few are similar.
    shared = [f"r{n}" for n in range(3)]
    texts = [" ".join(shared + [f"w{(n * k) % 41}" for k in range(1, 25)]) for n in range(1, 41)]
    texts += [texts[0] + " more", texts[0].upper(), texts[5] + " one two", "x", "X", "--", None]
    found = similar_commands(frame(spark, "job_steps", *[dict(command=c) for c in texts]))
    sets = {c: set(re.findall(r"\w+", c.lower())) for c in texts if c}
    want = {
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a in sets for b in sets if a < b and sets[a] and sets[b] and 10 * len(sets[a] & sets[b]) >= 9 * len(sets[a] | sets[b])
    }
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(want) >= 4 and set(rows) == want
    # A pair is met once, so pairs need not be gathered to drop repeats.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [cid_a" not in plan


def peak(runs):
    """The most jobs at work in one slot of 15 minutes, by server."""
    slots = Counter()
    for server, job, start, end in runs:
        first = int((start - datetime(2026, 4, 1)).total_seconds() // 900)
        last = int(((end - datetime(2026, 4, 1)).total_seconds() - 1) // 900)
        for slot in range(first, last + 1):
            slots[server, slot] += 1
    return {s: max(n for (x, _), n in slots.items() if x == s) for s in {s for s, _ in slots}}


def test_moved_starts_lower_the_peak(spark):
    at = lambda minutes: datetime(2026, 4, 1, 12) + timedelta(minutes=minutes)
    runs = [("a", f"j{n}", at(0), at(20)) for n in range(6)] + [("b", f"j{n}", at(0), at(5)) for n in range(3)]
    runs += [("c", "only", at(0), at(60))]
    table = spark.createDataFrame(runs, "server string, job_id string, start_at timestamp_ntz, end_at timestamp_ntz")
    movable = table.where("server != 'b'").select("server", "job_id")
    found = balanced_starts(table, movable, datetime(2026, 4, 1)).collect()
    assert {r.server for r in found} == {"a"}
    shift = {(r.server, r.job_id): timedelta(minutes=r.shift_minutes) for r in found}
    moved = [(s, j, start + shift.get((s, j), timedelta()), end + shift.get((s, j), timedelta())) for s, j, start, end in runs]
    assert peak(runs) == {"a": 6, "b": 3, "c": 1}
    assert peak(moved) == {"a": found[0].new_peak, "b": 3, "c": 1} and found[0].new_peak <= 2
