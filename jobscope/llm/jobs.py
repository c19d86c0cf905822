"""Ready-made jobs over a folder of tables; each takes (spark, location)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.llm.dedup import near_duplicates
from jobscope.llm.language import identify_languages, learn_languages
from jobscope.llm.mixing import plan_mix
from jobscope.llm.neighbours import nearest
from jobscope.llm.personal import KINDS, find_personal, learn_spans, listed_spans
from jobscope.llm.pieces import encode_and_check
from jobscope.llm.quality import judge_texts
from jobscope.llm.scoring import score_texts
from jobscope.llm.secrets import KINDS as SECRETS
from jobscope.llm.secrets import listed, secret_spans


def read(spark: SparkSession, location: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{location.rstrip('/')}/{table}.parquet")


def _fold(parts: int) -> Column:
    """A steady number from 0 to ``parts - 1`` for each document."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    docs = read(spark, location, "documents")
    held_out = F.coalesce(_fold(5) == 0, F.lit(False))
    model = learn_languages(docs.where(~held_out))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_pieces(spark: SparkSession, location: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    docs = read(spark, location, "documents").select("doc_id", encode_and_check("text").alias("p"))
    return docs.select("doc_id", F.size("p.piece_ids").cast("long").alias("n_pieces"), "p.piece_ids", "p.round_trip")


def document_personal_data(spark: SparkSession, location: str) -> DataFrame:
    """Personal data in every document: counts of plain spans, and all spans listed."""
    docs = read(spark, location, "documents").select("doc_id", "text")
    found = find_personal(docs, learn_spans(docs))
    kinds = F.transform("plain", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{kind}") for k, kind in enumerate(KINDS)
    ]
    return found.select(
        "doc_id",
        *counts,
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2(listed_spans("plain"), 256).alias("base_sha256"),
        listed_spans("spans").alias("spans"),
    )


def document_scores(spark: SparkSession, location: str) -> DataFrame:
    """Log10-probability of every document, learned from six sevenths of them."""
    docs = read(spark, location, "documents").select("doc_id", "text")
    held_out = F.coalesce(_fold(7) == 2, F.lit(False))
    return score_texts(docs, ~held_out).withColumn("held_out", held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Line-first quality verdict on every document."""
    return judge_texts(read(spark, location, "documents").select("doc_id", "text")).drop("text", "clean_text")


def document_mix(spark: SparkSession, location: str) -> DataFrame:
    """How many words of every document the training mix takes, and when."""
    return plan_mix(read(spark, location, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "positions", "starts"
    )


def document_groups(spark: SparkSession, location: str) -> DataFrame:
    """The group of near-identical documents that each document belongs to."""
    return near_duplicates(read(spark, location, "documents"))


def nearest_vectors(spark: SparkSession, location: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest(read(spark, location, "embeddings"), F.col("vec_id") % 20 == 0)


def document_secrets(spark: SparkSession, location: str) -> DataFrame:
    """Secrets in every document: counts of plain ones, and all spans listed, decoded ones included."""
    found = read(spark, location, "documents").select("doc_id", secret_spans("text").alias("found"))
    counts = [F.size(F.filter("found.plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in SECRETS]
    return found.select(
        "doc_id", *counts, F.sha2(listed(F.col("found.plain")), 256).alias("base_sha256"), listed(F.col("found.spans")).alias("spans")
    )
