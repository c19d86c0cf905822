"""Differences between two harvests of the catalog, as an audit trail."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.sources.schemas import KEYS


def table_changes(name: str, earlier: DataFrame, later: DataFrame, ignored: str = "last_run_") -> DataFrame:
    """Rows added and removed, and one row per changed column, with both values as text.

    Rows match by the table's key. Columns whose name begins with ``ignored`` don't count.
    """
    keys = list(KEYS[name])
    columns = [c for c in earlier.columns if c not in keys and not c.startswith(ignored)]

    def side(rows: DataFrame, prefix: str) -> DataFrame:
        return rows.select(*keys, F.struct(*[F.col(c).cast("string").alias(c) for c in columns]).alias(prefix))

    def entry(change: str, column: str = "", old=F.lit(None), new=F.lit(None)):
        return F.struct(
            F.lit(column).alias("column_name"), F.lit(change).alias("change"),
            old.cast("string").alias("old_value"), new.cast("string").alias("new_value"),
        )

    old, new = F.col("_old"), F.col("_new")
    changed = F.array(
        *[F.when(~old[c].eqNullSafe(new[c]), entry("changed", c, old[c], new[c])) for c in columns]
    )
    entries = (
        F.when(old.isNull(), F.array(entry("added")))
        .when(new.isNull(), F.array(entry("removed")))
        .otherwise(F.array_compact(changed))
    )
    step = F.col("step_id") if "step_id" in keys else F.lit(0)
    return (
        side(earlier, "_old")
        .join(side(later, "_new"), keys, "full")
        .select("server", "job_id", step.alias("step_id"), F.inline(entries))
        .select(F.lit(name).alias("table_name"), "*")
    )


def catalog_changes(earlier, later) -> DataFrame:
    """Every added, removed or changed job and step between two catalogs; what steps ran last doesn't count."""
    return table_changes("jobs", earlier.jobs, later.jobs).unionByName(
        table_changes("job_steps", earlier.job_steps, later.job_steps)
    )
