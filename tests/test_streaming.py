"""Streaming jobs: a stop and restart, or a replayed batch, gives the same tables as one run."""

import os
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from jobscope.operators.sequences import server_busy_hours
from jobscope.streaming import history as st


def split_history(spark, source_dir, folder, parts=4):
    """Write the history table as ``parts`` files, in the table's own row order."""
    history = spark.read.parquet(os.path.join(source_dir, "job_history.parquet"))
    ordered = history.withColumn("_pos", F.monotonically_increasing_id())
    total = ordered.count()
    bounds = ordered.select("_pos").orderBy("_pos").collect()
    edges = [bounds[(total * i) // parts]["_pos"] for i in range(parts)] + [bounds[-1]["_pos"] + 1]
    paths = []
    for i in range(parts):
        chunk = ordered.where((F.col("_pos") >= edges[i]) & (F.col("_pos") < edges[i + 1])).drop("_pos")
        path = os.path.join(folder, f"part{i}")
        chunk.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def stage(paths, folder, upto):
    """Expose the first ``upto`` files in a stream folder (hard links keep it cheap)."""
    os.makedirs(folder, exist_ok=True)
    for path in paths[:upto]:
        for name in sorted(os.listdir(path)):
            if name.endswith(".parquet"):
                target = os.path.join(folder, f"{os.path.basename(path)}-{name}")
                if not os.path.exists(target):
                    os.link(os.path.join(path, name), target)


@pytest.fixture(scope="module")
def pieces(spark, tmp_path_factory, data_root):
    folder = str(tmp_path_factory.mktemp("history-pieces"))
    return split_history(spark, os.path.join(data_root, "sf0.01"), folder)


def rows(df):
    return sorted(map(repr, df.collect()))


def test_ingest_restart_equals_one_run(spark, pieces, tmp_path):
    once = str(tmp_path / "once")
    stage(pieces, f"{once}/src", len(pieces))
    st.ingest_history(spark, f"{once}/src", f"{once}/table", f"{once}/cp", files_per_batch=1)

    twice = str(tmp_path / "twice")
    stage(pieces, f"{twice}/src", 2)
    st.ingest_history(spark, f"{twice}/src", f"{twice}/table", f"{twice}/cp", files_per_batch=1)
    stage(pieces, f"{twice}/src", len(pieces))
    st.ingest_history(spark, f"{twice}/src", f"{twice}/table", f"{twice}/cp", files_per_batch=1)

    a, b = st.read_ingested(spark, f"{once}/table"), st.read_ingested(spark, f"{twice}/table")
    assert a.count() == a.select("server", "instance_id").distinct().count()
    assert rows(a) == rows(b)


def test_ingest_replayed_batches_add_nothing(spark, pieces, tmp_path):
    home = str(tmp_path / uuid.uuid4().hex)
    stage(pieces, f"{home}/src", len(pieces))
    st.ingest_history(spark, f"{home}/src", f"{home}/table", f"{home}/cp1", files_per_batch=2)
    first = rows(st.read_ingested(spark, f"{home}/table"))
    # A lost checkpoint replays every batch against the same table.
    st.ingest_history(spark, f"{home}/src", f"{home}/table", f"{home}/cp2", files_per_batch=2)
    assert rows(st.read_ingested(spark, f"{home}/table")) == first


def test_hourly_failures_restart_and_replay(spark, pieces, tmp_path):
    base = str(tmp_path / uuid.uuid4().hex)
    stage(pieces, f"{base}/src", len(pieces))
    st.count_hourly_failures(spark, f"{base}/src", f"{base}/k1", f"{base}/c1", f"{base}/cp1", files_per_batch=4)
    once = rows(st.read_hourly_failures(spark, f"{base}/c1"))

    stage(pieces, f"{base}/src2", 2)
    st.count_hourly_failures(spark, f"{base}/src2", f"{base}/k2", f"{base}/c2", f"{base}/cp2", files_per_batch=1)
    stage(pieces, f"{base}/src2", len(pieces))
    st.count_hourly_failures(spark, f"{base}/src2", f"{base}/k2", f"{base}/c2", f"{base}/cp2", files_per_batch=1)
    assert rows(st.read_hourly_failures(spark, f"{base}/c2")) == once
    # A lost checkpoint and another batch size.
    st.count_hourly_failures(spark, f"{base}/src2", f"{base}/k2", f"{base}/c2", f"{base}/cp3", files_per_batch=3)
    assert rows(st.read_hourly_failures(spark, f"{base}/c2")) == once


def test_replaced_history_file_is_read_again(spark, tmp_path, sf001):
    home = str(tmp_path / uuid.uuid4().hex)
    history = pq.read_table(os.path.join(sf001, "job_history.parquet"))
    os.makedirs(home)
    for n in (50, 500, 500):
        pq.write_table(history.slice(0, n), f"{home}/job_history.parquet")
        keys = set(zip(*history.slice(0, n).select(["server", "instance_id"]).to_pydict().values()))
        assert st.history_ingest(spark, home).count() == len(keys)


def test_hours_do_not_depend_on_the_session_time_zone(spark, sf001):
    history = spark.read.schema(st.HISTORY).parquet(os.path.join(sf001, "job_history.parquet"))
    before, seen = spark.conf.get("spark.sql.session.timeZone"), []
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            busy = server_busy_hours(history).select("server", F.col("hour_start").cast("string"), "busy_seconds")
            failed = st.counted_failures(history).select("server", "instance_id", F.col("hour_start").cast("string"))
            seen.append((sorted(map(tuple, busy.collect())), sorted(map(tuple, failed.collect()))))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert seen[0] == seen[1]


def test_outbox_never_repeats_a_run(spark, pieces, tmp_path, sf001):
    base = str(tmp_path / uuid.uuid4().hex)
    jobs = spark.read.parquet(os.path.join(sf001, "jobs.parquet"))
    operators = spark.read.parquet(os.path.join(sf001, "operators.parquet"))
    stage(pieces, f"{base}/src", len(pieces))
    st.fill_outbox(spark, f"{base}/src", jobs, operators, f"{base}/out", f"{base}/cp1", files_per_batch=1)
    st.fill_outbox(spark, f"{base}/src", jobs, operators, f"{base}/out", f"{base}/cp2", files_per_batch=2)
    out = spark.read.parquet(f"{base}/out")
    assert out.count() == out.select("server", "instance_id").distinct().count() > 0
