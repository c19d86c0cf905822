"""Open-ended analyses: failure templates, failure risk and duration forecasts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.operators import messages, models
from jobscope.sources.catalog import load_catalog


def failure_message_clusters(spark: SparkSession, location: str) -> DataFrame:
    """Failures per message template (names and numbers masked), with spread and an example."""
    return messages.failure_message_clusters(load_catalog(spark, location).job_history)


def failure_risk_model(spark: SparkSession, location: str) -> DataFrame:
    """Probability that each enabled job's next run fails, from a model trained on history.

    The model is checked on the last two weeks of history, which it does not
    see while training; the held-out log loss and the loss of always predicting
    the training failure rate are attached to every row.
    """
    cat = load_catalog(spark, location)
    scores, ev = models.failure_risk(cat.job_history, cat.jobs, cat.job_steps)
    eps = 1e-12
    p = min(max(ev["train_base_rate"], eps), 1 - eps)
    rate = ev["base_rate"] or 0.0
    constant_loss = -(rate * math.log(p) + (1 - rate) * math.log(1 - p))
    return scores.withColumn("holdout_log_loss", F.lit(ev["log_loss"])).withColumn(
        "holdout_constant_log_loss", F.lit(constant_loss)
    )


def duration_forecast(spark: SparkSession, location: str) -> DataFrame:
    """Forecast of each job's next run duration in seconds, with recent spread."""
    return models.duration_forecast(load_catalog(spark, location).job_history)
