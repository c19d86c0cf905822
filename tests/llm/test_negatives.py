"""Hard negatives against products with all rows. Vectors are made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobscope.llm import negatives
from jobscope.llm.negatives import hard_negatives

VECTORS = "vec_id long, embedding array<double>, label int, rank string"


def all_pairs(rows, is_anchor):
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    vectors = np.array([r[1] for r in rows])
    out = set()
    for anchor, vector, label, _ in rows:
        if not is_anchor(anchor):
            continue
        scores = vectors @ np.array(vector)
        order = np.lexsort((ids, -scores))
        near = [n for n in order if labels[n] == label and ids[n] != anchor][:5]
        for p in near:
            fits = [n for n in order if labels[n] != label and 30 * scores[p] <= 100 * scores[n] <= 90 * scores[p]]
            out |= {(anchor, ids[p], rank, ids[n], scores[p], scores[n]) for rank, n in enumerate(fits[:10], 1)}
    return out


@pytest.mark.parametrize("spread", [0.0, 0.8])
def test_equal_products_with_all_rows(spark, monkeypatch, spread):
    rng = np.random.default_rng(1)
    centers = rng.normal(size=(6, 12))
    vectors = centers[rng.integers(6, size=3000)] + rng.normal(size=(3000, 12)) * 0.7
    vectors = np.floor(vectors * 20 * np.exp(rng.normal(size=(3000, 1)) * spread))
    vectors[100:400] = vectors[100]  # many copies of one vector
    vectors[5] = 0
    rows = [(n, v.tolist(), int(rng.integers(4)) if n % 3 else 1, None) for n, v in enumerate(vectors)]
    odd = [
        (None, rows[0][1], 1, None), (9001, None, 1, None), (9002, rows[0][1], None, None), (9003, [1.0, 2.0], 1, None),
        (9004, [float("nan")] + rows[0][1][1:], 1, None), (9005, [None] + rows[0][1][1:], 1, None),
        (9006, [float("inf")] + rows[0][1][1:], 1, None), rows[100], rows[7],
    ]
    table = spark.createDataFrame(rows + odd, VECTORS)
    found = hard_negatives(table, F.col("vec_id") % 25 == 0).collect()
    assert {tuple(r) for r in found} == all_pairs(rows, lambda n: n % 25 == 0) and len(found) == len(set(found))


def test_ranges_leave_out_most_rows_but_no_near_one():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1000, 4))
    vectors *= rng.uniform(95, 100, size=(1000, 1)) / np.sqrt((vectors**2).sum(1, keepdims=True))
    lengths = np.sqrt((vectors**2).sum(1))
    order = np.argsort(-lengths)
    bucket = negatives.Bucket(order, order % 3, vectors[order], lengths[order])
    kept = 0
    for anchor in vectors[:50]:
        scores = bucket.vectors @ anchor
        least = np.sort(scores)[-10]
        rows = bucket.candidates(anchor, float(np.sqrt(anchor @ anchor)), least)
        assert set(np.flatnonzero(scores >= least)) <= set(rows)
        kept += len(rows)
    assert kept < 50 * 300


def test_few_rows(spark):
    none = spark.createDataFrame([], VECTORS)
    assert hard_negatives(none, F.lit(True)).count() == 0
    one = spark.createDataFrame([(1, [1.0, 0.0], 1, None), (2, [2.0, 0.0], 1, None), (3, [1.0, 5.0], 2, None)], VECTORS)
    found = hard_negatives(one, F.col("vec_id") == 1).collect()
    assert [tuple(r) for r in found] == [(1, 2, 1, 3, 2.0, 1.0)]
