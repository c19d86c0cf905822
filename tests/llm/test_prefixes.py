"""The prefix tree of conversations against a plain dictionary of all prefixes. Turns are made up."""

import random

import pyarrow as pa
import pytest

from jobscope.llm import prefixes
from jobscope.llm.prefixes import conversation_keys, prefix_nodes

CONVERSATIONS = "conv_id long, turns array<struct<role:string,text:string>>, node string"


def plain_nodes(conversations):
    """(smallest id, depth, parent's smallest id, members, children, leaves, saved bytes) of each prefix."""
    members = {}
    for conv, turns in conversations:
        said = tuple((r or "", t or "") for r, t in turns or ())
        for depth in range(len(said) + 1):
            members.setdefault(said[:depth], []).append(conv)
    children = {p: [c for c in members if len(c) == len(p) + 1 and c[: len(p)] == p] for p in members}
    saved, leaves = {}, {}
    for p in sorted(members, key=len, reverse=True):
        own = (len(members[p]) - 1) * len(p[-1][1].encode()) if p else 0
        saved[p] = own + sum(saved[c] for c in children[p])
        leaves[p] = sum(leaves[c] for c in children[p]) or 1
    return sorted(
        (min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), len(children[p]), leaves[p], saved[p]) for p, m in members.items()
    )


def found_nodes(spark, conversations):
    rows = [(conv, turns, "a column of the same name") for conv, turns in conversations]
    nodes = prefix_nodes(conversation_keys(spark.createDataFrame(rows, CONVERSATIONS))).collect()
    assert len({n.node for n in nodes}) == len(nodes)
    return sorted(
        (n.conv_id, n.depth, -1 if n.parent_conv_id is None else n.parent_conv_id, n.n_convs, n.n_children, n.n_leaves, n.saved_bytes)
        for n in nodes
    )


def made_up(rng, count):
    turns = [("user", "hi"), ("user", "hi "), ("assistant", "hé"), (None, None), ("", "x"), ("use", "rhi"), ("user", "")]
    some = [(n, [rng.choice(turns) for _ in range(rng.choice([0, 1, 2, 3, 3, 4, 9]))]) for n in range(count)]
    many = [("user", f"question {n}") for n in range(80)]  # more children than the small layout holds
    return some + [(1000 + n, [turn]) for n, turn in enumerate(many)] + [(2000, None), (2001, many), (2002, many[:40])]


@pytest.mark.parametrize("tree_keys", [1, 2, 7, 20_000])
def test_nodes_equal_all_prefixes(spark, monkeypatch, tree_keys):
    conversations = made_up(random.Random(tree_keys), 300)
    # Executors start afresh, so the size of trees is tried on the keys themselves.
    monkeypatch.setattr(prefixes, "TREE_KEYS", tree_keys)
    keys = {}
    rows = [(conv, turns, None) for conv, turns in conversations]
    for row in conversation_keys(spark.createDataFrame(rows, CONVERSATIONS)).collect():
        keys.setdefault(bytes(row.key), []).append(row.conv_id)
    batch = pa.RecordBatch.from_pydict(
        {"part": [0] * len(keys), "key": sorted(keys), "n": [len(keys[k]) for k in sorted(keys)], "first": [min(keys[k]) for k in sorted(keys)]}
    )
    merged = {}
    for part in prefixes._trees({0: (0, False)})(iter([batch])):
        for n in part.to_pylist():
            one = merged.setdefault(n["node"], n | {"conv_id": 1 << 62} | dict.fromkeys(("n_convs", "n_children", "n_leaves", "read", "stored"), 0))
            one["conv_id"] = min(one["conv_id"], n["conv_id"])
            for name in ("n_convs", "n_children", "n_leaves", "read", "stored"):
                one[name] += n[name]
    found = sorted(
        (n["conv_id"], n["depth"], merged[n["parent"]]["conv_id"] if n["parent"] else -1, n["n_convs"], n["n_children"], n["n_leaves"], n["read"] - n["stored"])
        for n in merged.values()
    )
    assert found == plain_nodes(conversations)


def test_nodes_over_several_ranges(spark):
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        conversations = made_up(random.Random(0), 400)
        assert found_nodes(spark, conversations) == plain_nodes(conversations)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)


def test_few_conversations(spark):
    assert found_nodes(spark, []) == []
    assert found_nodes(spark, [(7, [])]) == [(7, 0, -1, 1, 0, 1, 0)]
    assert found_nodes(spark, [(None, [("user", "x")]), (7, [("user", "é")]), (7, [("user", "é")])]) == [(7, 0, -1, 2, 1, 1, 2), (7, 1, 7, 2, 0, 1, 2)]
