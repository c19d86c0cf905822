"""Hard negatives: rows of other labels that are near an anchor, but clearly less near than a positive.

Rows are dealt over shards. In each, they lie in buckets by length, longest first, and
every bucket has one sorted list per coordinate. A row with a large enough product must
point close to the anchor's direction, so its value in each coordinate lies in a known
range. The anchor's largest coordinates are the focus: rows inside all of their ranges
are candidates, and their exact products decide. The better what was found so far, the
narrower the ranges. Results are exact.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_ROWS = 1024
#: Coordinates whose ranges are intersected.
FOCUS = 4
#: Shards grow with the table, and so does their number, up to this many rows in each.
SHARD_ROWS = 1 << 17
ANCHORS_AT_ONCE = 512


class Bucket:
    """Rows of similar length with their directions' coordinates in sorted lists."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, lengths: np.ndarray):
        self.ids, self.labels, self.vectors, self.longest = ids, labels, vectors, float(lengths[0])
        directions = (vectors / np.where(lengths > 0, lengths, 1)[:, None]).astype(np.float32).T
        self.order = np.argsort(directions, 1, kind="stable").astype(np.int16)
        self.sorted = np.take_along_axis(directions, self.order.astype(np.intp), 1)

    def candidates(self, anchor: np.ndarray, length: float, least: float) -> np.ndarray | slice:
        """Rows whose product with the anchor can reach ``least``."""
        if least <= 0:
            return slice(None)
        cosine = least / (length * self.longest) if length * self.longest else math.inf
        if cosine > 1 + 1e-6:
            return np.zeros(0, np.intp)
        angle = math.acos(min(cosine, 1.0)) + 1e-3
        direction = anchor / length
        hits = np.zeros(len(self.ids), np.int8)
        focus = np.argsort(-np.abs(direction))[:FOCUS]
        for f in focus:
            own = math.acos(min(max(direction[f], -1.0), 1.0))
            low, high = math.cos(min(own + angle, math.pi)), math.cos(max(own - angle, 0.0))
            first, last = np.searchsorted(self.sorted[f], [low - 1e-6, high + 1e-6])
            hits[self.order[f, first:last]] += 1
        return np.flatnonzero(hits == len(focus))


def _pack_shard(table: pa.Table) -> pa.Table:
    """All rows of a shard to one row with its buckets."""
    ids, first = np.unique(table["vec_id"].to_numpy(), return_index=True)  # a repeated row counts once
    labels = table["label"].to_numpy()[first]
    vectors = np.stack(table["vector"].to_numpy())[first]
    lengths = np.sqrt((vectors**2).sum(1))
    order = np.argsort(-lengths, kind="stable")
    parts = [order[a : a + BUCKET_ROWS] for a in range(0, len(order), BUCKET_ROWS)]
    packed = pickle.dumps([Bucket(ids[p], labels[p], vectors[p], lengths[p]) for p in parts], protocol=5)
    return pa.table({"shard": table["shard"][:1], "packed": pa.array([packed], pa.binary())})


def _best(found: tuple[np.ndarray, np.ndarray], ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best of what was found and what is new: highest score first, ties to the smaller id."""
    ids, scores = np.concatenate([found[0], ids]), np.concatenate([found[1], scores])
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


NOTHING = np.zeros(0, np.int64), np.zeros(0)


def _positives(buckets: list[Bucket], anchor: dict, k: int) -> Iterator[tuple]:
    """The ``k`` nearest other rows of the anchor's label."""
    vector = np.array(anchor["vector"])
    length, best = float(np.sqrt(vector @ vector)), NOTHING
    for bucket in buckets:
        rows = bucket.candidates(vector, length, best[1][-1] if len(best[0]) == k else -math.inf)
        same = (bucket.labels[rows] == anchor["label"]) & (bucket.ids[rows] != anchor["vec_id"])
        best = _best(best, bucket.ids[rows][same], bucket.vectors[rows][same] @ vector, k)
    for place, score in zip(*best):
        yield anchor["vec_id"], None, place, None, score


def _negatives(buckets: list[Bucket], anchor: dict, k: int, band: tuple[int, int]) -> Iterator[tuple]:
    """For each positive, the ``k`` nearest rows of other labels in its band of scores."""
    vector = np.array(anchor["vector"])
    length = float(np.sqrt(vector @ vector))
    best = {(p["id"], p["score"]): NOTHING for p in anchor["positives"]}
    for bucket in buckets:
        least = min(max(band[0] * score / 100, found[1][-1] if len(found[0]) == k else -math.inf) for (_, score), found in best.items())
        rows = bucket.candidates(vector, length, least)
        other = bucket.labels[rows] != anchor["label"]
        ids, scores = bucket.ids[rows][other], bucket.vectors[rows][other] @ vector
        for positive, found in best.items():
            fits = (band[0] * positive[1] <= 100 * scores) & (100 * scores <= band[1] * positive[1])
            best[positive] = _best(found, ids[fits], scores[fits], k)
    for (positive, score), found in best.items():
        for place, near in zip(*found):
            yield anchor["vec_id"], positive, place, score, near


FOUND = "anchor_id long, positive_id long, near_id long, positive_score double, score double"


def _search(search, *options):
    """A shard's packed row, then anchors, to what ``search`` finds for each anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = None
        for batch in batches:
            for packed, anchors in zip(batch["packed"], batch["anchors"]):
                if packed.is_valid:
                    buckets = pickle.loads(packed.as_buffer())
                    continue
                rows = [row for anchor in anchors.as_py() for row in search(buckets, anchor, *options)]
                columns = zip(*rows) if rows else [[]] * 5
                kinds = [pa.int64()] * 3 + [pa.float64()] * 2
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=[c.split()[0] for c in FOUND.split(", ")])

    return run


def _in_each_shard(index: DataFrame, shards: int, anchors: DataFrame, search, *options) -> DataFrame:
    """Send every block of anchors to every shard, behind the shard's own row."""
    block = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, math.ceil(anchors.count() / ANCHORS_AT_ONCE))))
    blocks = anchors.groupBy(block.alias("block")).agg(F.collect_list(F.struct(*anchors.columns)).alias("anchors"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))
    both = index.withColumn("block", F.lit(-1).cast("long")).unionByName(
        blocks.select(every.alias("shard"), "block", "anchors"), allowMissingColumns=True
    )
    dealt = both.repartition(shards, "shard").sortWithinPartitions("shard", "block").select("packed", "anchors")
    return dealt.mapInArrow(_search(search, *options), FOUND)


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, band: tuple[int, int] = (30, 90),
    vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    An anchor's positives are the nearest other rows of its label. Each gets the nearest
    rows of other labels whose score is between ``band`` percent of the positive's score.
    Scores are inner products; ties go to the smaller id. Fewer are returned where there
    are fewer.

    Rows without an id or label take no part, nor do vectors that are null, hold null or
    non-finite values, or have another size than most. A repeated id counts once.
    """
    finite = F.forall(vector, lambda x: F.coalesce((F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False)))
    rows = rows.select(
        F.col(vec_id).cast("long").alias("vec_id"), F.col(label).cast("long").alias("label"),
        F.col(vector).cast("array<double>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("asks"), finite.alias("finite"),
    ).where("vec_id IS NOT NULL AND label IS NOT NULL AND finite")
    size = rows.agg(F.mode(F.size("vector"), True)).first()[0]
    rows = rows.where(F.size("vector") == F.lit(size)).drop("finite")
    n = rows.count()
    shards = max(1, math.ceil(math.sqrt(n / 512)), math.ceil(n / SHARD_ROWS))
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard")
    index = rows.select(shard, "vec_id", "label", "vector").groupBy("shard").applyInArrow(_pack_shard, "shard long, packed binary").checkpoint()
    anchors = rows.where("asks").dropDuplicates(["vec_id"]).select("vec_id", "label", "vector")

    def ranked(found: DataFrame, k: int, *keys: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "near_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    near = ranked(_in_each_shard(index, shards, anchors, _positives, positives), positives, "anchor_id")
    near = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct(F.col("near_id").alias("id"), "score")).alias("positives")
    )
    found = _in_each_shard(index, shards, anchors.join(near, "vec_id").checkpoint(), _negatives, negatives, band)
    return ranked(found, negatives, "anchor_id", "positive_id").select(
        "anchor_id", "positive_id", "rank", F.col("near_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
