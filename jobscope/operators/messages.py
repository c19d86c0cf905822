"""Failure messages reduced to templates: names and numbers masked, text kept."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.operators.history import distinct_runs

# Masks applied in order: (pattern, replacement).
MASKS = [
    (r"\b[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}\b", "<guid>"),
    (r"\b0x[0-9A-Fa-f]+\b", "<hex>"),
    (r"\b[A-Za-z][A-Za-z0-9_.-]*\\[^\s'\".,;()\[\]]+", "<account>"),
    (r"'[^']*'", "'<name>'"),
    (r"\"[^\"]*\"", "\"<name>\""),
    (r"\((?!Error )[^()]*\)", "(<name>)"),
    (r"\d+", "<n>"),
    (r"\s+", " "),
]


def message_template(message: Column | str) -> Column:
    """The message with ids, accounts, quoted and parenthesised names and numbers masked."""
    text = F.col(message) if isinstance(message, str) else message
    for pattern, replacement in MASKS:
        text = F.regexp_replace(text, pattern, replacement)
    return F.trim(text)


def failure_message_clusters(history: DataFrame) -> DataFrame:
    """Failed runs (steps and whole jobs) per message template, with spread and an example."""
    failed = distinct_runs(
        history.where((F.col("run_status") == 0) & F.col("message").isNotNull())
    ).withColumn("template", message_template("message"))
    return failed.groupBy("template").agg(
        F.count(F.lit(1)).alias("failures"),
        F.countDistinct("message").alias("messages"),
        F.countDistinct("server", "job_id").alias("jobs"),
        F.countDistinct("server").alias("servers"),
        F.min(F.when(F.col("run_date") > 0, F.col("run_date"))).alias("first_date"),
        F.max("run_date").alias("last_date"),
        F.min("message").alias("example"),
    )
