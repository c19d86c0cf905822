"""Moving the jobs of all servers onto one new server, under ids that are unique there."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobscope.session import source_dir
from jobscope.sources.catalog import Catalog, load_catalog
from jobscope.sources.published import publish
from jobscope.sources.schemas import SCHEMAS

NEW_SERVER = "consolidated"
#: Tables whose equal entries become one, with their id and the columns that point to it.
SHARED = {"categories": "category_id", "operators": "id", "proxies": "proxy_id"}
GROUPS = 1024


def new_job_id() -> Column:
    """An id in the form of a GUID, worked out from the server and the old id alone.

    So references need no look-up, and those to missing jobs still match nothing.
    """
    digest = F.upper(F.md5(F.concat_ws("/", F.length("server").cast("string"), "server", "job_id")))
    return F.when(F.col("job_id").isNotNull(), F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"))


def numbered(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Adds ``name`` = 1, 2, ... over all rows, counted within groups and then over them."""
    sizes = rows.groupBy(group).agg(F.count(F.lit(1)).alias("_size"))
    before = F.sum("_size").over(Window.orderBy(group).rowsBetween(Window.unboundedPreceding, -1))
    sizes = sizes.withColumn("_before", F.coalesce(before, F.lit(0))).drop("_size")
    place = F.row_number().over(Window.partitionBy(group).orderBy(*order))
    return rows.withColumn("_place", place).join(sizes, group).withColumn(name, (F.col("_before") + F.col("_place")).cast("int")).drop("_before", "_place")


def new_ids(cat: Catalog, name: str) -> DataFrame:
    """``server, old_id, new_id`` for one table; equal categories, operators and proxies share an id."""
    if name == "schedules":
        return numbered(cat.schedules, "server", ["schedule_id"], "new_id").select("server", F.col("schedule_id").alias("old_id"), "new_id")
    key = SHARED[name]
    content = F.sha2(F.to_json(F.struct(*[c for c in SCHEMAS[name].names if c not in ("server", key)])), 256)
    rows = cat.table(name).select("server", F.col(key).alias("old_id"), content.alias("content"))
    distinct = rows.select("content").distinct().withColumn("_group", F.pmod(F.xxhash64("content"), F.lit(GROUPS)))
    return rows.join(numbered(distinct, "_group", ["content"], "new_id"), "content").select("server", "old_id", "new_id")


def consolidated(cat: Catalog, ids: dict[str, DataFrame], server: str = NEW_SERVER) -> Catalog:
    """The catalog and history of all servers as those of one.

    References follow their rows. One that matched nothing becomes a negative id, which no
    row has. Rows of history keep their order within each old server.
    """

    def pointed(rows: DataFrame, column: str, to: str, none: int | None = None) -> DataFrame:
        found = ids[to].select("server", F.col("old_id").alias(column), F.col("new_id").alias("_new"))
        new = F.coalesce("_new", -1 - F.abs(F.col(column)))
        kept = rows.join(found, ["server", column], "left")
        if none is not None:
            new = F.when(F.col(column) == none, F.col(column)).otherwise(new)
        return kept.withColumn(column, new.cast("int")).drop("_new")

    spans = cat.job_history.groupBy("server").agg(F.min("instance_id").alias("_low"), F.max("instance_id").alias("_high"))
    before = F.sum(F.col("_high") - F.col("_low") + 1).over(Window.orderBy("server").rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.select("server", (F.coalesce(before, F.lit(0)) + 1 - F.col("_low")).alias("_shift"))
    history = pointed(cat.job_history, "operator_id_emailed", "operators", 0).join(F.broadcast(spans), "server")
    moved = {
        "jobs": pointed(pointed(cat.jobs, "category_id", "categories"), "notify_email_operator_id", "operators", 0),
        "job_steps": pointed(cat.job_steps, "proxy_id", "proxies"),
        "job_schedules": pointed(cat.job_schedules, "schedule_id", "schedules"),
        "schedules": pointed(cat.schedules, "schedule_id", "schedules"),
        "job_history": history.withColumn("instance_id", F.col("instance_id") + F.col("_shift")).drop("_shift"),
    }
    for name, key in SHARED.items():
        moved[name] = pointed(cat.table(name), key, name).withColumn("server", F.lit(server)).distinct()
    for name, rows in moved.items():
        if "job_id" in rows.columns:
            rows = rows.withColumn("job_id", new_job_id())
        moved[name] = rows.withColumn("server", F.lit(server)).select(*SCHEMAS[name].fieldNames())
    return Catalog.of(**moved, principals=cat.principals)


def id_report(cat: Catalog, new: Catalog, ids: dict[str, DataFrame]) -> DataFrame:
    """One row per old entry: its new id, how many entries share that, and how many rows point to it."""
    jobs = cat.jobs.select("server", F.col("job_id").alias("old_id"), new_job_id().alias("new_id"))
    pointing = {
        "jobs": [new.job_steps.select("job_id"), new.job_schedules.select("job_id")],
        "schedules": [new.job_schedules.select("schedule_id")],
        "categories": [new.jobs.select("category_id")],
        "operators": [new.jobs.select("notify_email_operator_id")],
        "proxies": [new.job_steps.select("proxy_id")],
    }
    parts = []
    for name, references in pointing.items():
        rows = (jobs if name == "jobs" else ids[name]).withColumn("new_id", F.col("new_id").cast("string"))
        uses = reduce(DataFrame.union, references).toDF("new_id").groupBy(F.col("new_id").cast("string").alias("new_id")).agg(F.count(F.lit(1)).alias("uses"))
        shared = rows.groupBy("new_id").agg(F.count(F.lit(1)).alias("merged"))
        parts.append(
            rows.join(shared, "new_id").join(uses, "new_id", "left").select(
                F.lit(name).alias("table_name"), "server", F.col("old_id").cast("string").alias("old_id"), "new_id", "merged",
                F.coalesce("uses", F.lit(0)).cast("bigint").alias("uses"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def consolidate(spark: SparkSession, path: str, cat: Catalog) -> tuple[Catalog, DataFrame]:
    """Store the new server's catalog and history below ``path``; returns them with the report on ids."""
    names = ("schedules", *SHARED)
    ids = publish(spark, f"{path}/ids", {name: new_ids(cat, name) for name in names}, ())
    new = consolidated(cat, ids)
    stored = Catalog.of(**publish(spark, f"{path}/catalog", {name: new.table(name) for name in SCHEMAS}, ()))
    return stored, id_report(cat, stored, ids)


def server_consolidation(spark: SparkSession, location: str) -> DataFrame:
    """Move the jobs of all servers onto one new server; lists every old id with its new one."""
    return consolidate(spark, source_dir(spark, "consolidation", location), load_catalog(spark, location))[1]
