"""Nearest vectors by largest inner product, from a graph index in shards.

Vectors are dealt over shards of bounded size. In each, a directed graph links
every vector with diverse neighbours: a greedy search from the middle of the shard
proposes candidates, and relaxed pruning drops those that are much closer to a
neighbour already chosen than to the vector itself. A beam search answers a query
in each shard, and the best answers of all shards are the result.

One more dimension makes all vectors equally long, so that the nearest by distance
are those with the largest inner product. Equal vectors are one node of the graph.
"""

from __future__ import annotations

import math
import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 8192
QUERY_ROWS = 1024
DEGREE = 32
#: Nodes where every search starts.
STARTS = 32
#: Vectors that a search keeps in view, while building and while answering.
BUILD_BEAM, BEAM = 64, 96
#: A candidate is dropped if it is this much closer to a chosen neighbour.
SLACK = 1.2


def _squared(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Squared distances of each row's points (rows, n, d) from its center (rows, d)."""
    gap = points - centers[:, None, :]
    return np.einsum("rnd,rnd->rn", gap, gap)


def beam_search(
    vectors: np.ndarray, graph: np.ndarray, starts: np.ndarray, queries: np.ndarray, beam: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest nodes found for each query and their distances, nearest first.

    All queries take their steps together. Missing nodes are -1 at an infinite distance.
    """
    rows = np.arange(len(queries))
    nodes = np.full((len(queries), beam), -1)
    far = np.full((len(queries), beam), np.inf, np.float32)
    nodes[:, : len(starts)] = starts
    far[:, : len(starts)] = _squared(vectors[starts][None], queries)
    open_ = nodes >= 0
    seen = np.zeros((len(queries), len(vectors) + 1), bool)  # the last column stands for -1
    seen[:, starts] = seen[:, -1] = True
    while len(rows := np.flatnonzero(open_.any(1))):
        best = np.where(open_[rows], far[rows], np.inf).argmin(1)
        open_[rows, best] = False
        new = graph[nodes[rows, best]]
        fresh = ~seen[rows[:, None], new]
        seen[rows[:, None], new] = True
        distance = np.where(fresh, _squared(vectors[new], queries[rows]), np.inf)
        all_nodes = np.concatenate([nodes[rows], np.where(fresh, new, -1)], 1)
        all_far = np.concatenate([far[rows], distance], 1)
        all_open = np.concatenate([open_[rows], fresh], 1)
        order = np.argsort(all_far, 1, kind="stable")[:, :beam]
        nodes[rows], far[rows], open_[rows] = (np.take_along_axis(x, order, 1) for x in (all_nodes, all_far, all_open))
    return nodes, far


def pruned(vectors: np.ndarray, centers: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Up to ``DEGREE`` diverse neighbours of each center among its candidates (-1: none)."""
    points = vectors[candidates]
    far = np.where((candidates < 0) | (candidates == centers[:, None]), np.inf, _squared(points, vectors[centers]))
    # A node listed twice counts once.
    order = np.argsort(candidates, 1, kind="stable")
    ranked = np.take_along_axis(candidates, order, 1)
    twice = np.zeros_like(far, bool)
    np.put_along_axis(twice, order[:, 1:], ranked[:, 1:] == ranked[:, :-1], 1)
    left = np.where(twice, np.inf, far)
    lengths = np.einsum("rnd,rnd->rn", points, points)
    between = lengths[:, :, None] + lengths[:, None, :] - 2 * (points @ points.transpose(0, 2, 1))
    chosen = np.full((len(centers), DEGREE), -1)
    rows = np.arange(len(centers))
    for k in range(DEGREE):
        best = left.argmin(1)
        found = np.isfinite(left[rows, best])
        if not found.any():
            break
        chosen[:, k] = np.where(found, candidates[rows, best], -1)
        near = SLACK**2 * between[rows, best] <= far
        left = np.where(near & found[:, None], np.inf, left)
        left[rows, best] = np.inf
    return chosen


def _counted(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each size, one after the other."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def build_graph(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Neighbours of each vector (-1: none), and the nodes where searches start.

    These are the middle and the first to enter, drawn at random: a dense cluster
    far from the middle may have no link from outside, but has some of them.

    Vectors enter in batches that grow with the graph; each batch is searched in
    the graph so far, and its links are then made mutual.
    """
    n = len(vectors)
    graph = np.full((n, DEGREE), -1)
    middle = int(_squared(vectors[None], vectors.mean(0, keepdims=True))[0].argmin())
    order = np.random.default_rng(7).permutation(n)
    order = np.concatenate([[middle], order[order != middle]])
    done = 1
    while done < n:
        batch = order[done : done + min(max(done // 2, 16), 512)]
        found, _ = beam_search(vectors, graph, order[: min(done, STARTS)], vectors[batch], BUILD_BEAM)
        graph[batch] = pruned(vectors, batch, found)
        to, by = graph[batch].ravel(), np.repeat(batch, DEGREE)
        to, by = to[to >= 0], by[to >= 0]
        rank = np.argsort(to, kind="stable")
        to, by = to[rank], by[rank]
        targets, first, counts = np.unique(to, return_index=True, return_counts=True)
        for a in range(0, len(targets), 1024):
            some, n_new = targets[a : a + 1024], counts[a : a + 1024]
            new = np.full((len(some), n_new.max()), -1)
            place = np.repeat(np.arange(len(some)), n_new)
            new[place, _counted(n_new)] = by[first[a] : first[a] + len(place)]
            both = -np.sort(-np.concatenate([graph[some], new], 1), 1)  # missing ones last
            full = both[:, DEGREE] >= 0 if both.shape[1] > DEGREE else np.zeros(len(some), bool)
            graph[some] = both[:, :DEGREE]
            graph[some[full]] = pruned(vectors, some[full], both[full])
        done += len(batch)
    return graph, order[:STARTS]


def _shard_index(longest: float):
    """A shard's rows to one row with its packed index."""

    def build(table: pa.Table) -> pa.Table:
        ids = table["vec_id"].to_numpy()
        original = np.array(table["vector"].to_pylist(), np.float64)
        ids, first = np.unique(ids, return_index=True)  # a repeated row counts once
        distinct, group = np.unique(original[first], axis=0, return_inverse=True)
        members = np.argsort(group.ravel(), kind="stable")
        ends = np.cumsum(np.bincount(group.ravel()))
        extra = np.sqrt(np.maximum(longest**2 - (distinct**2).sum(1, keepdims=True), 0))
        vectors = np.concatenate([distinct, extra], 1).astype(np.float32)
        graph, starts = build_graph(vectors)
        packed = pickle.dumps((distinct, vectors, graph.astype(np.int32), starts, ids[members], ends), protocol=5)
        return pa.table({"shard": table["shard"][:1].cast(pa.int64()), "index": pa.array([packed], pa.large_binary()).cast(pa.binary())})

    return build


def _answers(k: int):
    """(index, query ids, query vectors) to the k best in the shard for each query."""

    def search(batches):
        for batch in batches:
            for packed, ids, flat in zip(*(batch.column(c) for c in range(3))):
                original, vectors, graph, starts, members, ends = pickle.loads(packed.as_buffer())
                begins = np.concatenate([[0], ends[:-1]])
                ids = np.array(ids.as_py())
                asked = np.array(flat.as_py(), np.float64)
                padded = np.concatenate([asked, np.zeros((len(asked), 1))], 1).astype(np.float32)
                nodes, _ = beam_search(vectors, graph, starts, padded, max(BEAM, 2 * k))
                out = [[], [], []]
                for query, vector, found in zip(ids, asked, nodes):
                    found = found[found >= 0]
                    score = original[found] @ vector
                    # The first k + 1 members of a node suffice: one may be the query itself.
                    sizes = np.minimum(ends[found] - begins[found], k + 1)
                    at = np.repeat(begins[found], sizes) + _counted(sizes)
                    near, score = members[at], np.repeat(score, sizes)
                    near, score = near[near != query], score[near != query]
                    best = np.lexsort((near, -score))[:k]
                    out[0].append(np.full(len(best), query))
                    out[1].append(near[best])
                    out[2].append(score[best])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in out], names=["query_id", "vec_id", "score"])

    return search


def usable(vector: Column | str) -> Column:
    """Whether a vector is there, finite throughout and not zero."""
    finite = F.forall(vector, lambda x: F.coalesce((F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(
    rows: DataFrame, is_query: Column, k: int = 20, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest other rows of each query row.

    ``score`` is the inner product, and ties go to the smaller id. Left out are rows
    without an id, with a vector that is null, zero or not finite, or with another
    length than most. A repeated row counts once. With fewer than ``k`` other rows,
    all are returned; with no usable row, none.
    """
    rows = rows.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("asks"))
    rows = rows.where(F.col("vec_id").isNotNull() & usable("vector"))
    size = rows.agg(F.mode(F.size("vector"), True)).first()[0]
    rows = rows.where(F.size("vector") == F.lit(size))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    n, longest = rows.agg(F.count("*"), F.max(length)).first()
    shards = max(1, math.ceil(n / SHARD_ROWS))
    spread = lambda parts, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(parts))
    index = (
        rows.select(spread(shards, 1).alias("shard"), "vec_id", "vector")
        .groupBy("shard")
        .applyInArrow(_shard_index(float(longest or 0)), "shard long, index binary")
        .checkpoint()
    )
    asked = (
        rows.where("asks")
        .dropDuplicates(["vec_id"])
        .groupBy(spread(max(1, math.ceil(n / 20 / QUERY_ROWS)), 2).alias("block"))
        .agg(F.collect_list(F.struct("vec_id", "vector")).alias("asked"))
    )
    every_shard = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))
    blocks = asked.select("block", "asked.vec_id", "asked.vector", every_shard.alias("shard"))
    found = (
        blocks.join(index, "shard")
        .repartition("shard", "block")
        .select("index", "vec_id", "vector")
        .mapInArrow(_answers(k), "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )
