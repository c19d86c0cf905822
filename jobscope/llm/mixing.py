"""How often each document is used in training, and at which point of it.

Each source has a weight, which sets its share of the training words, and a
trend: with trend ``b`` its density at time ``t`` (0 to 1) is ``1 + b * (2t - 1)``.
The integral of that density is the source's cumulative demand for words.
Documents of a source stand in an order given by a hash of their id. Inverting
the demand at a document's place in that order gives its position in training,
and a range sort by position gives the training order. The words that come before
each use in that order say where it starts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Each source's documents are summed up in so many slices of the hash, so that a
#: large source is not ordered in one task. Training is cut into as many ranges.
SLICE_BITS = 12


def word_count(text: Column | str) -> Column:
    """Number of runs of characters other than white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], total: float, repeats: float) -> DataFrame:
    """Words to take from each source: ``sizes`` (source, source_size) with ``target``.

    Sources ordered by name, null last, get the ``weights`` in turn, and share
    ``total`` times the words of all. None is used more than ``repeats`` times:
    what it can't take goes to the others by weight. One row per source.
    """
    every, rising = Window.partitionBy(), Window.orderBy("fill", "place")
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    after = rising.rowsBetween(0, Window.unboundedFollowing)
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    ranked = (
        sizes.withColumn("place", place)
        .withColumn("weight", _in_turn(weights))
        .withColumn("most", F.col("source_size") * repeats)
        .withColumn("fill", F.col("most") / F.col("weight"))
    )
    # Sources reach their limit in the order of ``fill``. ``level`` is the words per
    # unit of weight left for a source and those behind it, if all before it are
    # full. It rises while sources are full and falls afterwards.
    level = (F.sum("source_size").over(every) * total - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum(
        "weight"
    ).over(after)
    return (
        ranked.withColumn("level", level)
        .withColumn("level", F.max("level").over(every))
        .withColumn("target", F.least(F.col("most"), F.col("level") * F.col("weight")))
        .select("source", "place", "source_size", "target")
    )


def _in_turn(values: Sequence[float]) -> Column:
    """The value for the row's ``place`` (from 1), beginning anew at the end."""
    turn = F.pmod(F.col("place") - 1, F.lit(len(values))) + 1
    return F.element_at(F.array(*[F.lit(float(v)) for v in values]), turn.cast("int"))


def plan_mix(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    trends: Sequence[float] = (0.5, 0.0, -0.5),
    total: float = 1.5,
    repeats: float = 2,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """One row per row of ``docs``: how often and when training uses it.

    Columns: ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``
    (words wanted from the source), ``positions`` (one from 0 to 1 for each use),
    ``taken`` (words used, repeats counted) and ``starts`` (for each use, the words of
    training before it). The words taken from a source
    miss its target by half a document at most. Null text has no words; such
    documents go along with their neighbours. A null source is a source. The
    plan depends on the rows alone, so reruns agree.
    """
    return _in_training_order(_planned_uses(docs, weights, trends, total, repeats, doc_id, text, source))


def _planned_uses(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    trends: Sequence[float] = (0.5, 0.0, -0.5),
    total: float = 1.5,
    repeats: float = 2,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """The plan without ``starts``; ``place``, ``slice`` and ``turn`` tell its rows apart."""
    rows = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"),
        F.xxhash64(F.lit("mix"), F.col(doc_id)).alias("draw"),
    ).withColumn("slice", F.shiftrightunsigned("draw", 64 - SLICE_BITS))
    slices = rows.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    targets = source_targets(
        slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")), weights, total, repeats
    ).withColumn("trend", _in_turn(trends))
    upto = Window.partitionBy("place").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (
        slices.alias("s")
        .join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
        .select("s.source", "slice", "place", "source_size", "target", "trend", "slice_size")
        .withColumn("words_before", F.coalesce(F.sum("slice_size").over(upto), F.lit(0)))
    )
    within = Window.partitionBy("s.source", "s.slice").orderBy("draw", "doc_id", "size")
    middle = F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    return (
        rows.alias("r")
        .join(slices.alias("s"), F.col("r.source").eqNullSafe(F.col("s.source")) & (F.col("r.slice") == F.col("s.slice")))
        .withColumn("middle", F.col("words_before") + middle)
        .withColumn("turn", F.row_number().over(within))
        .withColumn("uses", F.ceil((F.col("target") - F.col("middle")) / F.greatest("source_size", F.lit(1))))
        .withColumn("uses", F.least(F.greatest("uses", F.lit(0)), F.floor(F.lit(repeats))).cast("int"))
        .withColumn("positions", F.transform(F.sequence(F.lit(0), F.lit(int(repeats))), lambda k: _position(k)))
        .select(
            "doc_id", "r.source", "size", "source_size", "target",
            F.slice("positions", F.lit(1), F.col("uses")).alias("positions"),
            (F.col("uses") * F.col("size")).alias("taken"),
            "place", "s.slice", "turn",
        )
    )


def _in_training_order(plan: DataFrame) -> DataFrame:
    """Sorts all uses by position, in ranges, and adds to each row where its uses start."""
    # Rows without a use pass through ranges of their own, below 0.
    part = F.coalesce(F.floor(F.col("position") * 2**SLICE_BITS), -1 - F.col("slice"))
    uses = plan.select("*", F.explode_outer("positions").alias("position")).withColumn("part", part)
    words = F.when(F.col("position").isNotNull(), F.col("size")).otherwise(0)
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    parts = uses.groupBy("part").agg(F.sum(words).alias("part_size"))
    parts = parts.select("part", F.coalesce(F.sum("part_size").over(before(Window.orderBy("part"))), F.lit(0)).alias("words_before"))
    order = before(Window.partitionBy("part").orderBy("position", "place", "slice", "turn"))
    start = F.col("words_before") + F.coalesce(F.sum("size").over(order), F.lit(0))
    return (
        uses.join(parts, "part")
        .withColumn("start", F.when(F.col("position").isNotNull(), start))
        .groupBy(*plan.columns)
        .agg(F.array_sort(F.collect_list("start")).alias("starts"))
        .drop("place", "slice", "turn")
    )


def _position(use: Column) -> Column:
    """The time at which the source's demand reaches this use of the document."""
    share = (use * F.col("source_size") + F.col("middle")) / F.greatest("target", F.lit(1e-9))
    share, trend = F.least(share, F.lit(1.0)), F.col("trend")
    # The demand up to t is t + trend * (t * t - t); this solves it for t.
    root = F.sqrt((1 - trend) * (1 - trend) + 4 * trend * share)
    return F.when(trend == 0, share).otherwise((root - (1 - trend)) / (2 * trend))


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """The rows of ``docs`` in training order, each as often as ``plan_mix`` uses it.

    The columns stay as they are. Rows that are equal in id and text are used alike.
    """
    key = F.xxhash64(doc_id, text).alias("key")
    plan = _planned_uses(docs.select(key, F.col(text).alias("text"), F.col(source).alias("source")), doc_id="key", **options)
    uses = plan.dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("key"), F.explode("positions").alias("position"))
    return docs.select(key, F.struct("*").alias("row")).join(uses, "key").orderBy("position", "key").select("row.*")
