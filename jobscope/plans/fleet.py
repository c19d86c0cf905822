"""A fleet catalog kept as one table per catalog table, partitioned by server.

Each harvest of a server replaces that server's rows in every table; other
servers are untouched. Replacement is a dynamic partition overwrite, so
applying the same snapshot twice leaves the same catalog.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from jobscope.plans.reports import in_report_order, report_frames
from jobscope.sources.catalog import TABLE_NAMES, Catalog, check_schema, stored_schema
from jobscope.sources.published import publish
from jobscope.sources.schemas import SCHEMAS
from jobscope.sources.sinks import read_table_back, write_table

FLEET_TABLES = ("jobs", "job_steps", "schedules", "job_schedules", "categories", "operators", "proxies")

# Tells catalog rows from the row that a merge leaves for a server without any.
IS_ROW = "_is_row"


def store_fleet_catalog(cat: Catalog, path: str, tables: Iterable[str] = FLEET_TABLES) -> None:
    """Write a whole fleet catalog, replacing what was stored."""
    for name in tables:
        write_table(cat.table(name).withColumn(IS_ROW, F.lit(True)), f"{path}/{name}", ("server",), replace="all")


def read_fleet_catalog(spark: SparkSession, path: str, tables: Iterable[str] = FLEET_TABLES) -> Catalog:
    def stored(name: str) -> DataFrame:
        schema = StructType([*SCHEMAS[name].fields, StructField(IS_ROW, BooleanType())])
        return read_table_back(spark, f"{path}/{name}", schema).where(IS_ROW).drop(IS_ROW)

    return Catalog.of(**{name: stored(name) for name in tables})


def merge_snapshot(path: str, snapshot: Catalog, tables: Iterable[str] = FLEET_TABLES) -> None:
    """Replace, in every table, the rows of the servers present in ``snapshot``.

    Only those servers' partitions are written. Each also gets one marked row, so a
    server that has no rows left in some table still replaces its partition there.
    """
    tables = list(tables)
    servers = reduce(DataFrame.unionByName, [snapshot.table(name).select("server") for name in tables]).distinct()
    for name in tables:
        rows = snapshot.table(name).withColumn(IS_ROW, F.lit(True))
        marks = servers.withColumn(IS_ROW, F.lit(False))
        write_table(rows.unionByName(marks, allowMissingColumns=True), f"{path}/{name}", ("server",), replace="partitions")


def fleet_row_counts(spark: SparkSession, path: str, tables: Iterable[str] = FLEET_TABLES) -> DataFrame:
    """Rows per table and server of a stored fleet catalog."""
    stored = read_fleet_catalog(spark, path, tables)
    counts = [
        stored.table(name).groupBy("server").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "server", "rows")
        for name in tables
    ]
    return reduce(DataFrame.unionByName, counts)


def read_server_catalogs(spark: SparkSession, folder: str) -> Catalog:
    """One fleet catalog from the catalogs of single servers.

    Collectors put each server's tables below ``<table>/server=<name>``, without a column
    for the server. One scan per table reads those of all servers and stamps each row with
    the name of its folder, so the plan doesn't grow with the fleet. ``principals`` has no server.
    """

    def scan(name: str) -> DataFrame:
        harvested = StructType([field for field in SCHEMAS[name].fields if field.name != "server"])
        check_schema(name, stored_schema(spark, name, f"{folder}/{name}"), harvested)
        return read_table_back(spark, f"{folder}/{name}", SCHEMAS[name])

    return Catalog(opener=scan)


def combine_server_catalogs(spark: SparkSession, folder: str, path: str) -> dict[str, DataFrame]:
    """Store the fleet catalog of all servers below ``folder``, and publish the three reports over it.

    The tables are replaced as a whole, so they are stored without a folder for each server:
    with thousands of servers, opening and listing small files would take most of the time.
    """
    harvest = read_server_catalogs(spark, folder)
    stored = publish(spark, f"{path}/catalog", {name: harvest.table(name) for name in TABLE_NAMES}, partition_by=())
    return in_report_order(publish(spark, f"{path}/reports", report_frames(Catalog.of(**stored)), partition_by=()))
