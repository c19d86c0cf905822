"""End-to-end jobs. Each public job is a function of ``(spark, location)``.

``location`` is the folder holding the catalog and history tables (one
``<table>.parquet`` per table). Jobs that store results write below the
session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from importlib import resources


def duckdb_sql(name: str) -> str:
    """The DuckDB statement that states what job ``name`` returns, used by the tests."""
    return resources.files("jobscope.plans").joinpath("duckdb", f"{name}.sql").read_text()


def duckdb_sql_names() -> list[str]:
    folder = resources.files("jobscope.plans").joinpath("duckdb")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


PLAN_MODULES = (
    "jobscope.plans.inventory",
    "jobscope.plans.reports",
    "jobscope.plans.health",
    "jobscope.plans.usage",
    "jobscope.plans.runs",
    "jobscope.plans.storage",
    "jobscope.plans.insights",
    "jobscope.plans.fleet",
    "jobscope.plans.planning",
    "jobscope.plans.refresh",
    "jobscope.plans.retention",
    "jobscope.plans.consolidation",
    "jobscope.streaming.history",
)


def find_job(name: str):
    """The job function called ``name`` in one of the plan modules."""
    from importlib import import_module

    for module_name in PLAN_MODULES:
        module = import_module(module_name)
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", None) == module_name:
            return fn
    raise KeyError(name)
