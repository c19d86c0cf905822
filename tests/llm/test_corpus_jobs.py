"""Operators over whole corpora against brute-force versions."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from jobscope.llm import dedup, scoring
from jobscope.llm.dedup import near_duplicates
from jobscope.llm.mixing import mix_sources, plan_mix
from jobscope.llm.neighbours import nearest
from jobscope.llm.scoring import score_texts


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower)


def shingles(text):
    w = words(text)
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_groups_equal_all_pairs(documents, odd_docs):
    docs = documents.select("doc_id", "text").union(odd_docs.select(F.col("doc_id") + 10_000, "text"))
    found = near_duplicates(docs).collect()
    sets = {r["doc_id"]: shingles(r["text"]) for r in docs.collect() if r["doc_id"] is not None}
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            x, y = sets[a], sets[b]
            if x and y and 4 * min(len(x), len(y)) >= 3 * max(len(x), len(y)):
                common = len(x & y)
                if 100 * common >= 75 * (len(x) + len(y) - common):
                    low, high = sorted((top(a), top(b)))
                    root[high] = low
    for row in found:
        if row["doc_id"] is None:
            assert row["kept"] and row["component_id"] is None
        else:
            assert (row["component_id"], row["n_shingles"]) == (top(row["doc_id"]), len(sets[row["doc_id"]]))
            assert row["kept"] == (row["doc_id"] == row["component_id"])


def test_groups_do_not_depend_on_the_size_of_tiles(spark, monkeypatch):
    # Made-up texts of 60 words: drafts that each change a few words of an earlier one.
    rng = np.random.default_rng(4)
    drafts = [rng.integers(500, size=60)]
    for _ in range(250):
        new = drafts[rng.integers(len(drafts))].copy()
        new[rng.integers(60, size=2)] = rng.integers(500, size=2)
        drafts.append(new)
    docs = spark.createDataFrame([(n, " ".join(map(str, d))) for n, d in enumerate(drafts)], "doc_id long, text string")
    want = sorted(near_duplicates(docs).collect())
    assert 10 < sum(row.kept for row in want) < 240
    monkeypatch.setattr(dedup, "TILE_SHINGLES", 300)
    monkeypatch.setattr(dedup, "TILE_SKETCHES", 5)
    assert sorted(near_duplicates(docs).collect()) == want


def test_no_texts_have_no_groups(no_docs):
    assert near_duplicates(no_docs).count() == 0


def test_scores(documents, odd_docs, no_docs):
    docs = documents.select("doc_id", "text").union(odd_docs.select("doc_id", "text")).withColumn("score", F.lit("clash"))
    taught = F.coalesce(F.col("doc_id") % 7 != 2, F.lit(True))
    rows = docs.withColumn("taught", taught).collect()
    counts = Counter(w for r in rows if r["taught"] for w in [*words(r["text"]), None])
    total, distinct = sum(counts.values()), len(counts)
    want = Counter()
    for r in rows:
        tokens = [*words(r["text"]), None]
        base = sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in tokens)
        want[r["doc_id"], len(tokens), sum(counts[t] > 0 for t in tokens), total, round(base, 3)] += 1
    found = score_texts(docs, taught).collect()
    assert Counter((r["doc_id"], r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 3)) for r in found) == want
    held_out = [r for r in found if r["doc_id"] is not None and r["doc_id"] % 7 == 2 and r["n_tokens"] > 20 and r["doc_id"] > 20]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)
    assert all(r["score"] < 0 for r in found)
    assert score_texts(no_docs, F.lit(True)).count() == 0
    assert score_texts(odd_docs, F.lit(False)).count() == odd_docs.count()
    assert score_texts(odd_docs.select("text"), F.lit(True)).columns == ["n_tokens", "n_known", "train_tokens", "base_score", "score"]


def log10_by_bytes(taught, texts):
    """Each text's log10-probability, from plain counts of every context of up to five bytes."""
    follows, vocabulary = {}, Counter(w for t in taught for w in words(t))
    for t in taught:
        data = "".join(" " + w for w in words(t)).encode() + b"\0"
        for i, byte in enumerate(data):
            before = b"\0" + data[:i]
            for depth in range(min(5, i + 1) + 1):
                follows.setdefault(before[len(before) - depth :], Counter())[byte] += 1
    sums = {c: (sum(n.values()), len(n)) for c, n in follows.items()}
    new = (sum(n == 1 for n in vocabulary.values()) + 1) / (sum(vocabulary.values()) + 2)
    for t in texts:
        data = "".join(" " + w for w in words(t)).encode() + b"\0"
        logs = []
        for i, byte in enumerate(data):
            before, p = b"\0" + data[:i], 1 / 256
            for depth in range(min(5, i + 1) + 1):
                context = before[len(before) - depth :]
                if context in sums:
                    total, novel = sums[context]
                    p = (follows[context][byte] + novel * p) / (total + novel)
            logs.append(math.log10(p))
        score, at = logs[0], 1
        for w in words(t):
            end = at + len(w.encode()) + 1
            score += sum(logs[at:end]) + math.log10(1 - new) if w in vocabulary else math.log10(new)
            at = end
        yield score


@pytest.mark.parametrize("sent", [None, 1e-3])
def test_rare_grams_count_in_scores(spark, documents, odd_texts, monkeypatch, sent):
    if sent:  # most grams and words then meet their counts in joins
        monkeypatch.setattr(scoring, "LEAST_ARC_SHARE", sent)
        monkeypatch.setattr(scoring, "LEAST_WORD_SHARE", sent)
    # Made up: a small language beside a corpus that is mostly another one.
    small = ["þetta er lítið mál sem fáir skrifa", "fáir skrifa þetta mál"]
    texts = [r["text"] for r in documents.select("text").limit(300).collect()] + small + list(odd_texts.values())
    rows = [(i, t, i % 7 != 2) for i, t in enumerate(texts)]
    found = score_texts(spark.createDataFrame(rows, "id long, text string, taught boolean").repartition(3), F.col("taught")).collect()
    want = list(log10_by_bytes([t for _, t, taught in rows if taught], texts))
    assert {r["id"]: r["score"] for r in found} == {i: pytest.approx(x, rel=1e-5) for i, x in enumerate(want)}


def targets_by_rounds(sizes, weights, total):
    """Shares ``total`` by weight, and what a source can't take among the others, again and again."""
    taken, left, open_ = {s: 0.0 for s in sizes}, total * sum(sizes.values()), set(sizes)
    while left > 1e-6 and open_:
        unit = left / sum(weights[s] for s in open_)
        left = 0.0
        for s in list(open_):
            taken[s] += unit * weights[s]
            if taken[s] >= 2 * sizes[s]:
                left += taken[s] - 2 * sizes[s]
                taken[s] = 2.0 * sizes[s]
                open_.discard(s)
    return taken


def test_mix_meets_its_targets(documents, odd_docs, no_docs):
    docs = documents.union(odd_docs.select(*documents.columns))
    plan = plan_mix(docs).collect()
    assert len(plan) == docs.count()
    sizes = Counter()
    for r in docs.collect():
        sizes[r["source"]] += len(words(r["text"]))
    order = sorted(sizes, key=lambda s: (s is None, s))
    want = targets_by_rounds(sizes, {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}, 1.5)
    for source in order:
        own = [r for r in plan if r["source"] == source]
        assert own[0]["source_size"] == sizes[source] and own[0]["target"] == pytest.approx(want[source], abs=1)
        assert abs(sum(r["taken"] for r in own) - want[source]) <= max(r["size"] for r in own) / 2 + 1
    for r in plan:
        assert r["taken"] == len(r["positions"]) * r["size"] <= 2 * r["size"]
        assert all(0 <= p <= 1 for p in r["positions"])
    assert sorted(map(str, plan)) == sorted(map(str, plan_mix(docs.repartition(5)).collect()))
    assert mix_sources(docs).columns == docs.columns and mix_sources(no_docs).count() == 0


def test_mix_says_where_each_use_starts(documents, odd_docs):
    plan = plan_mix(documents.union(odd_docs.select(*documents.columns))).collect()
    assert all(len(r["starts"]) == len(r["positions"]) for r in plan)
    uses = sorted((start, r["size"], position) for r in plan for start, position in zip(r["starts"], r["positions"]))
    words = 0
    for start, size, _ in uses:
        assert start == words
        words += size
    assert words == sum(r["taken"] for r in plan)
    positions = [position for _, size, position in uses if size]
    assert positions == sorted(positions)


def test_nearest_vectors(spark, sf001):
    rows = [(r["vec_id"], r["embedding"], "clash") for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()]
    rows += [rows[0], (9001, None, ""), (9002, [0.0] * 64, ""), (9003, [float("nan")] * 64, ""), (9004, [None] * 64, ""), (9005, [1.0], ""), (None, rows[1][1], "")]
    rows += [(9100 + i, rows[20][1], "") for i in range(40)]  # one vector many times
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    found = nearest(table, F.col("vec_id") % 20 == 0).collect()
    good = {i: np.array(v, float) for i, v, _ in rows if i is not None and v and len(v) == 64 and None not in v and np.isfinite(v).all() and any(v)}
    hits = total = 0
    for query in (i for i in good if i % 20 == 0):
        ranked = sorted((-round(float(v @ good[query]), 9), i) for i, v in good.items() if i != query)[:20]
        own = sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 21))
        assert all(r["score"] == pytest.approx(float(good[r["vec_id"]] @ good[query]), abs=1e-12) for r in own)
        hits, total = hits + len({i for _, i in ranked} & {r["vec_id"] for r in own}), total + 20
    assert hits / total > 0.95
    assert nearest(table.limit(0), F.lit(True)).count() == 0


def test_pipeline_stages(spark, odd_docs, no_docs, documents, sf001):
    for docs in (no_docs, odd_docs.unionByName(documents.limit(50), allowMissingColumns=True)):
        for name, stage in corpus_pipeline.STAGES:
            before, docs = docs, stage(spark, docs, sf001).checkpoint()
            if name != "pieces":
                assert docs.columns == before.columns
        assert "piece_ids" in docs.columns


def test_pipeline_keeps_texts_that_share_an_id_and_columns_of_any_name(spark, documents, sf001):
    names = ("score", "spans", "plain", "_words", "_position", "key", "row", "lang_pred")
    texts = documents.where("length(text) > 400").dropDuplicates(["text"]).orderBy("doc_id").limit(60)
    docs = texts.withColumn("doc_id", F.when(F.col("doc_id") % 3 > 0, F.lit(7))).withColumns({n: F.lit(n) for n in names})
    docs = docs.union(docs.limit(5))
    stages = dict(corpus_pipeline.STAGES)
    once = stages["near duplicates"](spark, docs, sf001).checkpoint()
    groups = near_duplicates(texts.select("doc_id", "text")).where("kept").count()
    assert once.count() == groups == once.select("text").distinct().count()
    for name in ("language", "personal data", "source mix"):
        after = stages[name](spark, once, sf001)
        assert after.columns == docs.columns and after.count() > 0
        assert {tuple(r) for r in after.select(*names).distinct().collect()} == {names}


def test_training_order_survives_storage(spark, documents, sf001, tmp_path):
    stages = dict(corpus_pipeline.STAGES)
    ordered = stages["source mix"](spark, documents.limit(400), sf001).select("*").checkpoint()
    want = [r["doc_id"] for r in ordered.select("doc_id").collect()]
    # Files of very different sizes, which Spark reads largest first.
    sizes = [0, 5, 10, 200, 210, len(want)]
    numbered = ordered.rdd.zipWithIndex().map(lambda x: (sum(x[1] >= b for b in sizes[1:]), x[0]))
    parts = numbered.partitionBy(len(sizes) - 1, int).values()
    spark.createDataFrame(parts, ordered.schema).write.parquet(f"{tmp_path}/mix")
    stages["pieces"](spark, spark.read.parquet(f"{tmp_path}/mix"), sf001).write.parquet(f"{tmp_path}/pieces")
    stored = spark.read.parquet(f"{tmp_path}/pieces")
    assert [r["doc_id"] for r in stored.orderBy("position").collect()] == want
