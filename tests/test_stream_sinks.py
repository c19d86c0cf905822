"""The key-append sink reads only the stored slice a batch can collide with, and stays exact."""

from pyspark.sql import functions as F

from jobscope.streaming import sinks
from jobscope.streaming.history import HISTORY, RUN_KEY

FIELDS = HISTORY.fieldNames()


def history_rows(spark, pairs):
    # Made-up history rows: only the key and a job id are filled.
    rows = [tuple({"server": s, "instance_id": i, "job_id": "j"}.get(f) for f in FIELDS) for s, i in pairs]
    return spark.createDataFrame(rows, HISTORY)


def test_overlapping_batches_store_each_key_once(spark, tmp_path):
    path = str(tmp_path / "table")
    sinks.ensure_table(spark, path, HISTORY, ["server"])
    first = [("a", i) for i in range(10)] + [("b", i) for i in range(5)]
    second = [("a", i) for i in range(5, 15)] + [("c", 1), ("c", 1)] + [("b", 4)]
    for pairs in (first, second, second):
        sinks.append_new_keys(history_rows(spark, pairs), path, HISTORY, RUN_KEY, ["server"])
    stored = sorted((r.server, r.instance_id) for r in sinks.read_stored(spark, path, HISTORY).collect())
    want = sorted(set(first) | set(second))
    assert stored == want


def test_stored_read_is_pruned_to_batch_servers(spark, tmp_path):
    path = str(tmp_path / "table")
    sinks.ensure_table(spark, path, HISTORY, ["server"])
    sinks.append_new_keys(history_rows(spark, [("a", 1), ("b", 2)]), path, HISTORY, RUN_KEY, ["server"])
    batch = history_rows(spark, [("a", 3)])
    stored = sinks.read_stored(spark, path, HISTORY).where(sinks.stored_slice(batch, RUN_KEY, ["server"]))
    files = {r.f for r in stored.select(F.input_file_name().alias("f")).distinct().collect()}
    assert all("/server=a/" in f for f in files)
    # Instance 1 lies in the batch's range of server a; instance 3 is not stored yet.
    wide = history_rows(spark, [("a", 0), ("a", 3)])
    kept = sinks.read_stored(spark, path, HISTORY).where(sinks.stored_slice(wide, RUN_KEY, ["server"]))
    assert [(r.server, r.instance_id) for r in kept.collect()] == [("a", 1)]
