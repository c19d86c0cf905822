"""Scanning the catalog tables with their declared schemas.

A ``Catalog`` is a set of lazily opened DataFrames, one per table. Opening a
table checks the stored column types against the declared schema first and
rejects a mismatch instead of casting silently; the scan itself is a plain
Parquet (or other format) read, so Catalyst prunes columns and pushes filters
into it.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobscope.sources.schemas import SCHEMAS

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)


class SchemaMismatch(ValueError):
    """A stored table whose columns cannot be read as the declared types."""


def table_path(location: str, name: str, fmt: str = "parquet") -> str:
    """Where table ``name`` lives below ``location``: ``name.parquet`` for Parquet."""
    base = location.rstrip("/")
    return f"{base}/{name}.{fmt}" if fmt == "parquet" else f"{base}/{name}"


def check_schema(name: str, found: StructType, declared: StructType) -> None:
    """Raise ``SchemaMismatch`` unless every declared column is stored with its type."""
    stored = {field.name: field.dataType for field in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"{field.name} is missing")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"{field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def stored_schema(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> StructType:
    """The column types that all part files of a table agree on.

    Spark reads the files' footers in parallel. A column that only some files have counts.
    """
    try:
        return spark.read.format(fmt).option("mergeSchema", "true").load(path).schema
    except Exception as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        raise SchemaMismatch(f"table {name}: part files differ in their column types: {error}") from error


def read_table(
    spark: SparkSession, location: str, name: str, fmt: str = "parquet"
) -> DataFrame:
    """Scan one table with its declared schema; reject stored types that differ."""
    declared = SCHEMAS[name]
    path = table_path(location, name, fmt)
    check_schema(name, stored_schema(spark, name, path, fmt), declared)
    return spark.read.format(fmt).schema(declared).load(path).select(*declared.fieldNames())


class Catalog:
    """The scheduler tables of one server or a whole fleet.

    Tables are opened on first use, so a job that needs three tables scans three.
    Build one from storage with ``load_catalog`` or from DataFrames with
    ``Catalog.of``.
    """

    def __init__(self, opener=None, frames: Mapping[str, DataFrame] | None = None):
        self._opener = opener
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def of(cls, **frames: DataFrame) -> "Catalog":
        unknown = set(frames) - set(TABLE_NAMES)
        if unknown:
            raise KeyError(f"unknown tables: {sorted(unknown)}")
        return cls(frames=frames)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name not in SCHEMAS:
                raise KeyError(name)
            if self._opener is None:
                raise KeyError(f"table {name} is not in this catalog")
            self._frames[name] = self._opener(name)
        return self._frames[name]

    def replace(self, **frames: DataFrame) -> "Catalog":
        """A catalog with some tables swapped for other DataFrames."""
        merged = Catalog(self._opener, self._frames)
        merged._frames.update(frames)
        return merged

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.table(name)


def load_catalog(spark: SparkSession, location: str, fmt: str = "parquet") -> Catalog:
    """Open the catalog stored below ``location``, one file or folder per table."""
    return Catalog(opener=lambda name: read_table(spark, location, name, fmt))


def tag_server(catalog: Catalog, server: str | Column, tables: Iterable[str] | None = None) -> Catalog:
    """Stamp every row of a single-server catalog with its server name.

    Tables that already carry a ``server`` column get it overwritten; the fleet-wide
    principal directory is left alone.
    """
    value = server if isinstance(server, Column) else F.lit(server)
    frames = {}
    for name in tables or TABLE_NAMES:
        if name == "principals":
            continue
        df = catalog.table(name)
        rest = [c for c in df.columns if c != "server"]
        frames[name] = df.select(value.cast("string").alias("server"), *rest)
    return catalog.replace(**frames)


def combine(catalogs: Iterable[Catalog], tables: Iterable[str] | None = None) -> Catalog:
    """One fleet catalog from several server catalogs (a union per table).

    Principals are a shared directory, so their union is de-duplicated by sid.
    """
    catalogs = list(catalogs)
    frames = {}
    for name in tables or TABLE_NAMES:
        parts = [c.table(name) for c in catalogs]
        merged = parts[0]
        for part in parts[1:]:
            merged = merged.unionByName(part)
        if name == "principals":
            merged = merged.dropDuplicates(["sid"])
        frames[name] = merged
    return Catalog(frames=frames)
