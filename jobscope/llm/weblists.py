"""Allow and block rules for URLs, applied by a sorted sweep.

A rule names a host and the beginning of a path; it fits that host and all its
subdomains. With the host's labels reversed, all URLs that a rule fits lie in one
interval of the sorted keys. So URLs (once for each host above them that rules
may name) and rules are sorted together, and a sweep keeps a stack of the rules
whose interval is open. The top of the stack is the longest rule that fits.

Rules and URLs may both be large tables. The rows of a host are dealt over
``SALTS`` groups by path, with the host's rules in each, so that no host is swept
in one task.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: URLs of one area of hosts that are swept together, give or take some.
TOGETHER = 100_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column | str) -> Column:
    """What stands between the first ``://`` and the path, in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def path_of(url: Column | str) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _reversed_labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def _sweep(batches):
    """Sorted (area, salt, path, row, action) to (row, rule length, area, path, action).

    Rows with an action are rules. The stack holds the rules that begin the
    current path, each of which begins the next.
    """
    group, stack = None, []
    for batch in batches:
        rows, areas, paths, actions = [], [], [], []
        for area, salt, path, row, action in zip(*(column.to_pylist() for column in batch.columns)):
            if group != (area, salt):
                group, stack = (area, salt), []
            while stack and not path.startswith(stack[-1][0]):
                stack.pop()
            if row is None:
                stack.append((path, action))
            elif stack:
                rows.append(row)
                areas.append(area)
                paths.append(stack[-1][0])
                actions.append(stack[-1][1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(rows, pa.int64()), *(pa.array(x, pa.string()) for x in (areas, paths, actions))],
            names=["row", "area", "rule_path", "action"],
        )


def judge_urls(
    pages: DataFrame, rules: DataFrame, page_id: str = "page_id", url: str = "url", default: str = "allow"
) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``action``. The longest rule (host and
    path together; of equal ones that with the longer host) decides; ``rule``
    shows it as host and path. Without a fitting rule, ``rule`` is null and
    ``verdict`` is ``default``. A URL that is null or has no ``://`` has an empty
    host and path, which no rule fits. A rule without a host is ignored, one
    without a path fits every path. If a rule comes with several actions, the
    last by name holds, so ``block`` beats ``allow``.
    """
    known = (
        rules.where(F.col("host") != "")
        .select(
            F.translate("host", UPPER, LOWER).alias("rule_host"), F.coalesce("path", F.lit("")).alias("path"), "action"
        )
        .groupBy("rule_host", "path")
        .agg(F.max("action").alias("action"))
        .withColumn("area", F.concat_ws(".", _reversed_labels(F.col("rule_host"))))
    )
    depth = known.agg(F.max(F.size(_reversed_labels(F.col("rule_host"))))).first()[0] or 0
    judged = pages.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(page_id).alias("page_id"),
        host_of(F.col(url)).alias("host"),
        path_of(F.col(url)).alias("path"),
    ).checkpoint()  # the numbers must stay, whatever order the rows come in
    salts = judged.count() // TOGETHER + 1
    labels = F.slice(_reversed_labels(F.col("host")), 1, max(depth, 1))
    areas = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.concat_ws(".", F.slice(labels, F.lit(1), n)))
    urls = judged.select(
        F.explode(areas).alias("area"), F.pmod(F.xxhash64("row"), F.lit(salts).cast("long")).alias("salt"), "path", "row",
        F.lit(None).cast("string").alias("action"),
    ).join(known.select("area").distinct(), "area", "left_semi")
    openers = known.select(
        "area", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))).alias("salt"), "path",
        F.lit(None).cast("long").alias("row"), "action",
    )
    fits = (
        urls.unionByName(openers)
        .repartition("area", "salt")
        .sortWithinPartitions("area", "salt", "path", F.col("row").asc_nulls_first())
        .mapInArrow(_sweep, "row long, area string, rule_path string, action string")
        .groupBy("row")
        .agg(
            F.max(
                F.struct(
                    (F.length("area") + F.length("rule_path")).alias("length"), F.length("area").alias("host_length"),
                    "area", "rule_path", "action",
                )
            ).alias("best")
        )
    )
    rule = F.concat(F.concat_ws(".", _reversed_labels(F.col("best.area"))), "best.rule_path")
    return judged.join(fits, "row", "left").select(
        "page_id",
        "host",
        "path",
        F.when(F.col("best").isNotNull(), rule).alias("rule"),
        F.coalesce("best.action", F.lit(default)).alias("verdict"),
    )
