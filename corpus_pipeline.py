"""From raw documents to token ids in training order, in five stages.

``run(spark, location)`` reads ``documents.parquet`` below ``location`` and sends it
through ``STAGES``. Each stage takes (spark, docs, location) and its result is stored
as Parquet in the shared folder before the next one reads it, so a lost executor
never costs more than a stage. All but the last return the columns of the documents.
Spark reads stored files in any order, so the last stage says where each row stood:
sort by ``position`` to train.

Every stage accepts empty tables, nulls in any column and repeated rows; what it does
with them is said in the operator it calls.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.llm.dedup import near_duplicates
from jobscope.llm.jobs import read
from jobscope.llm.language import UNKNOWN, identify_languages, learn_languages
from jobscope.llm.mixing import mix_sources
from jobscope.llm.personal import find_personal, learn_spans, masked_text
from jobscope.llm.pieces import encode_pieces
from jobscope.llm.quality import spare_name
from jobscope.session import run_dir

#: A text stays if its language is at least this likely.
LEAST_CERTAINTY = 0.5


def known_language(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drops documents without letters or without a clear language."""
    rows = docs.select("text", F.struct("*").alias("row"))
    found = identify_languages(rows, learn_languages(docs))
    sure = (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_CERTAINTY)
    return found.where(sure).select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keeps one document of each group of near-identical ones.

    Rows are told apart by id and text, so different texts under one id are documents
    of their own, and rows equal in both count once.
    """
    key = F.xxhash64("doc_id", "text").alias("key")
    kept = near_duplicates(docs.select(key, "text"), "key").where("kept").select(F.col("doc_id").alias("key")).distinct()
    rows = docs.select(key, F.struct("*").alias("row"))
    return rows.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def without_personal_data(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Puts the kind of data, such as ``<email>``, in place of personal data."""
    found = find_personal(docs.select("text", F.struct("*").alias("row")), learn_spans(docs))
    masked = found.select("row.*", masked_text(F.col("text"), F.col("spans")).alias(spare_name(docs, "_masked")))
    masked_column = F.col(masked.columns[-1])
    new = {"text": masked_column, "n_chars": F.length(masked_column).cast("long")}
    return masked.select(*[new[c].alias(c) if c in new else F.col(f"`{c}`") for c in docs.columns])


def in_training_order(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Repeats or leaves out documents to meet the sources' weights, and sorts them."""
    return mix_sources(docs)


def as_pieces(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Token ids of each document, and its ``position`` in the order in which ``docs`` were written."""
    return docs.select("doc_id", "source", "lang", encode_pieces("text").alias("piece_ids"), written_place(docs).alias("position"))


def written_place(docs: DataFrame) -> Column:
    """Sorts the rows of stored files as they were when Spark wrote them.

    Spark numbers its files by task, and by file where a task writes several.
    Rows that come from no file stand in the order of their partitions.
    """
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        task, file, row = F.lit(0), F.lit(0), F.monotonically_increasing_id()
    else:
        name = F.col("_metadata.file_name")
        task, file = F.regexp_extract(name, r"^part-(\d+)", 1), F.regexp_extract(name, r"-c(\d+)\.", 1)
        row = F.col("_metadata.row_index")
    return F.struct(task.try_cast("long").alias("task"), file.try_cast("long").alias("file"), row.alias("row"))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("personal data", without_personal_data),
    ("source mix", in_training_order),
    ("pieces", as_pieces),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    docs = read(spark, location, "documents")
    folder = run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, location).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
