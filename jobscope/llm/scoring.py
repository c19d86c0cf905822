"""Log-probability of texts under an n-gram model of a corpus.

The model is a weighted backoff automaton over bytes, see ``backoff``: each context of
up to five bytes is a state, and a context that never saw the next byte fails over to its
next shorter context at a cost. A text is read once from left to right, which carries the
state along and adds up the costs. Words are compared in lower case with one space before
each, and every text has one end; so white space does not change a score. All words that
the corpus lacks are one event, as in the unigram score: they take an arc whose
probability is the share of words that the corpus has once.

Beside it stands a plain unigram score with add-one smoothing over words and
ends. Counts for both are taken over the whole training corpus with Spark.
Contexts and words above a fixed share of the corpus go to every executor, so their number
is bounded however large the corpus is. No gram is too rare to count: the full model is a
Spark table that grows with the corpus, and bytes after rarer contexts, like rarer words,
meet their costs in joins.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.llm.arrowtext import in_slices, slices, spaced_words, text_bytes, word_hashes
from jobscope.llm.backoff import BackoffAutomaton, grams_at, smoothed
from jobscope.llm.contexts import END, gram_counts, summed
from jobscope.session import run_dir

ORDER = 5
#: A context is a state if its arcs make up this share of all bytes on average, so
#: that there are at most ``1 / share`` arcs from contexts of each length.
LEAST_ARC_SHARE = 2e-7
#: A word's count is sent to every executor if it makes up this share of all words.
LEAST_WORD_SHARE = 2e-7
#: Contexts up to this length are few in any corpus; longer ones are dealt out by their last bytes.
SHORT = 2
SHORT_GRAM = (1 << (8 * (SHORT + 1))) - 1
#: Longer grams are worked on in groups of about this many.
PART_GRAMS = 1 << 16
#: Marks rows that say what a whole gram costs, beside those that are arcs.
WHOLE = -1
#: Bytes of text that a worker takes apart at once.
SLICE = 1 << 21


def _stored(rows: DataFrame) -> DataFrame:
    """The rows as a table in the shared folder, compressed, unlike a checkpoint."""
    folder = run_dir(rows.sparkSession, "scores")
    rows.write.option("compression", "zstd").parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def _corpus_counts(batches):
    for batch in batches:
        words, grams = [], []
        for taught in (True, False):
            for part in slices(batch.column(0).filter(pc.equal(batch.column(1), taught)), SLICE):
                data, starts = text_bytes(part)
                if taught:
                    words.append(np.unique(word_hashes(data, starts)[0], return_counts=True))
                keys, n = gram_counts(spaced_words(data, starts, END)[0], ORDER)
                grams.append((keys, n * taught))
        for is_word, found in ((True, words), (False, grams)):
            keys, n = summed(*(np.concatenate(x) for x in zip(*found)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(n), is_word)), pa.array(keys.view(np.int64)), pa.array(n)], names=["is_word", "key", "n"]
            )
        pa.default_memory_pool().release_unused()


def corpus_counts(texts: DataFrame) -> DataFrame:
    """Occurrences of words (by hash) and byte grams in the taught rows of ``texts`` (text, taught).

    Grams that only other rows have are there too, with a count of 0.
    """
    return texts.mapInArrow(_corpus_counts, "is_word boolean, key long, n long").groupBy("is_word", "key").agg(F.sum("n").alias("n"))


def smoothed_grams(grams: DataFrame, least: float, parts: int) -> tuple[DataFrame, dict[str, np.ndarray]]:
    """Log2-probability (``bits``) of each gram's last byte, and the arcs of frequent contexts.

    Grams whose contexts end alike are worked on together, dealt out over ``parts``.
    """
    short, n = _keys_and_counts(grams.groupBy(F.col("key").bitwiseAND(SHORT_GRAM).alias("key")).agg(F.sum("n").alias("n")))
    shorter, short_arcs = smoothed(short, n, np.full(len(short), 1 / 256), range(SHORT + 1), least)

    def longer(part: pa.Table) -> pa.Table:
        keys = part["key"].to_numpy().view(np.uint64)
        below = shorter[np.searchsorted(short, keys & np.uint64(SHORT_GRAM))]
        found, arcs = smoothed(keys, part["n"].to_numpy(), below, range(SHORT + 1, ORDER + 1), least)
        none = np.zeros(len(keys))
        return pa.table(
            {
                "depth": np.concatenate([np.full(len(keys), WHOLE, np.int32), arcs["depth"]]),
                "key": np.concatenate([keys, arcs["key"]]).view(np.int64),
                "probability": np.concatenate([found, arcs["probability"]]),
                "escape": np.concatenate([none, arcs["escape"]]).astype(np.float32),
            }
        )

    ending = F.shiftright("key", 8).bitwiseAND(SHORT_GRAM)
    both = _stored(
        grams.select("key", "n", F.pmod(F.xxhash64(ending), F.lit(parts)).alias("part"))
        .groupBy("part")
        .applyInArrow(longer, "depth int, key long, probability double, escape float")
    )
    sent = both.where(F.col("depth") != WHOLE).toArrow()
    arcs = {name: np.concatenate([x, sent[name].to_numpy().astype(x.dtype)]) for name, x in short_arcs.items()}
    return both.where(F.col("depth") == WHOLE).select("key", F.log2("probability").alias("bits")), arcs


def _keys_and_counts(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    table = counts.select("key", "n").toArrow()
    keys = table["key"].to_numpy().view(np.uint64)
    return summed(keys, table["n"].to_numpy())


def _token_log2(symbols: np.ndarray, automaton: BackoffAutomaton) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log2-probability of each token by its bytes: what begins a row, then each word and what ends it.

    Bytes after contexts too rare for a state are left out; their grams are returned with the token of each.
    """
    begins = np.ones(len(symbols), bool)
    begins[1:] = (symbols[:-1] == END) | (symbols[:-1] == 32)
    token = np.cumsum(begins) - 1
    bits, final = automaton.read(symbols)
    open_ = np.flatnonzero(~final)
    return np.bincount(token, np.where(final, bits, 0.0)), grams_at(symbols, ORDER, open_), token[open_]


def score_texts(docs: DataFrame, training: Column, text: str = "text") -> DataFrame:
    """``docs``, but for the text, with the scores of each row's text, learning from the ``training`` rows.

    New columns (columns of these names are replaced):

    * ``n_tokens`` words of the text and its end; ``n_known`` those that occur in
      the training texts; ``train_tokens`` words and ends of all training texts
    * ``base_score`` log10-probability by add-one smoothed word counts
    * ``score`` log10-probability under the automaton

    Null text counts as empty, and empty text is an end alone. Without training
    rows every word is equally likely. Repeated rows are scored, and count in
    training, as often as they occur.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_tokens", "n_known", "train_tokens", "base_score", "score")
    taught = F.coalesce(training, F.lit(False))
    ends = docs.where(taught).count()
    counts = _stored(corpus_counts(docs.select(F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"), taught.alias("taught"))))
    by_kind = {r["is_word"]: r for r in counts.groupBy("is_word").agg(F.sum("n").alias("n"), F.count("*").alias("distinct"), F.count_if(F.col("n") == 1).alias("once")).collect()}
    words = by_kind[True] if True in by_kind else {"n": 0, "distinct": 0, "once": 0}
    grams = by_kind[False] if False in by_kind else {"n": 0, "distinct": 0}
    total, distinct = words["n"] + ends, words["distinct"] + (ends > 0)

    costs, arcs = smoothed_grams(
        counts.where(~F.col("is_word")), LEAST_ARC_SHARE * grams["n"], 1 + grams["distinct"] // PART_GRAMS
    )
    automaton = BackoffAutomaton(ORDER, **arcs)
    frequent = F.col("n") >= LEAST_WORD_SHARE * total
    common, common_n = _keys_and_counts(counts.where(F.col("is_word") & frequent))
    # One imagined new word and one imagined old one keep both shares above 0.
    unknown = float(np.log2((words["once"] + 1) / (words["n"] + 2)))
    known_word = float(np.log2(1 - (words["once"] + 1) / (words["n"] + 2)))
    denominator = float(np.log10(total + distinct + 1))

    @F.arrow_udf(
        "n_tokens long, n_common long, common_sum double, bits double, "
        "rare array<struct<word:long,bits:float>>, rare_grams array<struct<key:long,word:long>>"
    )
    def scored(texts: pa.Array) -> pa.Array:
        return in_slices(scores, texts, SLICE)

    def scores(texts: pa.Array) -> pa.Array:
        data, starts = text_bytes(texts)
        hashes, first = word_hashes(data, starts)
        place = np.minimum(np.searchsorted(common, hashes), max(len(common) - 1, 0))
        known = common[place] == hashes if len(common) else np.zeros(len(hashes), bool)
        part = np.where(known, np.log10(common_n[place] + 1.0), 0.0) if len(common) else np.zeros(len(hashes))
        upto = np.concatenate([[0.0], np.cumsum(part)])
        known_upto = np.concatenate([[0], np.cumsum(known)])
        rare_first = first - known_upto[first]
        bits, grams, token = _token_log2(spaced_words(data, starts, END)[0], automaton)
        is_word = np.ones(len(bits), bool)
        is_word[first[:-1] + np.arange(len(texts))] = False
        is_rare = is_word.copy()
        is_rare[is_word] = ~known
        rare_bits = bits[is_rare]
        bits = np.where(is_rare, 0.0, bits + known_word * is_word)
        bits_upto = np.concatenate([[0.0], np.cumsum(bits)])[first + np.arange(len(first))]
        rare = pa.StructArray.from_arrays([pa.array(hashes[~known].view(np.int64)), pa.array(rare_bits.astype(np.float32))], ["word", "bits"])
        # Each rare gram goes with its word, if that is rare too: unknown words don't count by their bytes.
        word = pa.array(hashes[np.maximum(np.cumsum(is_word)[token] - 1, 0)].view(np.int64) if len(hashes) else np.zeros(len(token), np.int64), mask=~is_rare[token])
        gram = pa.StructArray.from_arrays([pa.array(grams.view(np.int64)), word], ["key", "word"])
        gram_first = np.searchsorted(token, first + np.arange(len(first)))
        return pa.StructArray.from_arrays(
            [
                pa.array(np.diff(first) + 1),
                pa.array(np.diff(known_upto[first])),
                pa.array(np.diff(upto[first])),
                pa.array(np.diff(bits_upto)),
                pa.ListArray.from_arrays(pa.array(rare_first, pa.int32()), rare),
                pa.ListArray.from_arrays(pa.array(gram_first, pa.int32()), gram),
            ],
            ["n_tokens", "n_common", "common_sum", "bits", "rare", "rare_grams"],
        )

    others = [F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text]).alias("row")] if len(docs.columns) > 1 else []
    rows = _stored(
        docs.select(*others, scored(F.col(f"`{text}`")).alias("s")).select(
            *["row"][: len(others)], "s.*", F.monotonically_increasing_id().alias("row_id")
        )
    )
    gram_bits = (
        rows.select("row_id", F.inline("rare_grams"))
        .join(costs, "key")
        .groupBy("row_id", "word")
        .agg(F.sum("bits").cast("float").alias("bits"))
    )
    parts = rows.select("row_id", F.inline("rare"), F.lit(True).alias("is_word")).unionByName(
        gram_bits.withColumn("is_word", F.lit(False))
    )
    # Grams of common words have no word to look up; the row's number spreads them over the tasks.
    rare = (
        parts.withColumn("key", F.coalesce("word", "row_id"))
        .join(counts.where(F.col("is_word") & ~frequent).select("key", "n"), "key", "left")
        .groupBy("row_id")
        .agg(
            F.count(F.when(F.col("is_word"), F.col("n"))).alias("n_rare"),
            F.sum(F.when(F.col("is_word"), F.log10(F.col("n") + 1))).alias("rare_sum"),
            F.sum(
                F.when(F.col("word").isNotNull() & F.col("n").isNull(), F.when(F.col("is_word"), unknown).otherwise(0.0))
                .otherwise(F.col("bits") + F.when(F.col("is_word"), known_word).otherwise(0.0))
            ).alias("rare_bits"),
        )
    )
    end = float(np.log10(ends + 1))
    return rows.join(rare, "row_id", "left").select(
        *["row.*"][: len(others)],
        "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0)) + F.lit(int(ends > 0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (
            F.col("common_sum") + F.coalesce("rare_sum", F.lit(0.0)) + F.lit(end) - F.col("n_tokens") * F.lit(denominator)
        ).alias("base_score"),
        ((F.col("bits") + F.coalesce("rare_bits", F.lit(0.0))) * float(np.log10(2))).alias("score"),
    )
