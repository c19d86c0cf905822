"""Branch targets are named from the step table itself, whatever the other joins repeat."""

from jobscope.plans import reports
from jobscope.sources.catalog import Catalog
from jobscope.sources.schemas import SCHEMAS


def frame(spark, table, rows):
    schema = SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def step(step_id, name, on_success_action, on_success_step_id, on_fail_action, on_fail_step_id, proxy_id=None):
    return {
        "server": "s1", "job_id": "j1", "step_id": step_id, "step_name": name, "subsystem": "TSQL",
        "command": "SELECT 1", "proxy_id": proxy_id,
        "on_success_action": on_success_action, "on_success_step_id": on_success_step_id,
        "on_fail_action": on_fail_action, "on_fail_step_id": on_fail_step_id,
        "retry_attempts": 0, "retry_interval": 0,
    }


def test_repeated_job_and_proxy_rows_do_not_multiply_targets(spark):
    # A made-up catalog: the job row and the proxy row are stored twice.
    jobs = frame(spark, "jobs", [{"server": "s1", "job_id": "j1", "name": "nightly"}] * 2)
    proxies = frame(spark, "proxies", [{"server": "s1", "proxy_id": 7, "name": "etl"}] * 2)
    steps = frame(
        spark,
        "job_steps",
        [
            step(1, "load", 4, 2, 4, 3, proxy_id=7),
            step(2, "publish", 1, 0, 2, 0),
            step(3, "alert", 2, 0, 2, 0),
        ],
    )
    history = frame(spark, "job_history", [])
    cat = Catalog.of(jobs=jobs, job_steps=steps, proxies=proxies, job_history=history)
    rows = reports.step_report_frame(cat).collect()
    by_step = {}
    for r in rows:
        by_step.setdefault(r.step_number, []).append(r)
    # Each step repeats once per job row and once more per proxy row it matches.
    assert {k: len(v) for k, v in by_step.items()} == {1: 4, 2: 2, 3: 2}
    assert {r.on_success for r in by_step[1]} == {"Go to Step: [2] publish"}
    assert {r.on_failure for r in by_step[1]} == {"Go to Step: [3] alert"}
    assert {r.run_as for r in by_step[1]} == {"etl"}
    assert {r.run_as for r in by_step[2]} == {""}
