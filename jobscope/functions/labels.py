"""Display labels for the scheduler's integer codes.

An unknown code gives NULL unless a default is named, exactly like a CASE
expression without ELSE. The spelling of each label is part of the output.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outcome of a whole job run (history rows with step_id 0).
JOB_RUN_STATUS = {0: "Failed", 1: "Succeded", 2: "Retry", 3: "Cancelled", 4: "In Progress"}

# Outcome of a step's last run (the step's own snapshot columns).
STEP_RUN_STATUS = {0: "Failed", 1: "Succeeded", 2: "Retry", 3: "Canceled", 5: "Unknown"}

# When a job sends e-mail.
NOTIFY_LEVELS = {
    0: "",
    1: "On Success",
    2: "On Failure",
    3: "On Completion (Success or Fail)",
}

# What a step does next on success or failure; action 4 also names its target.
STEP_ACTIONS = {
    1: "Quit the job reporting success",
    2: "Quit the job reporting failure",
    3: "Go to the next step",
}
GO_TO_STEP = 4

# Catalog placeholders shown as empty text in the job inventory.
UNCATEGORIZED = "[Uncategorized (Local)]"
NO_DESCRIPTION = "No description available."


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code_label(code: str | Column, labels: Mapping[int, str], default: str | None = None) -> Column:
    """Map an integer code to its label; other codes give ``default`` (NULL if None)."""
    c = _c(code)
    expr = None
    for key, text in labels.items():
        expr = (F.when if expr is None else expr.when)(c == key, F.lit(text))
    if default is not None:
        expr = expr.otherwise(F.lit(default))
    return expr


def yes_no(flag: str | Column) -> Column:
    """``Yes`` for 1, ``No`` for anything else including NULL."""
    return F.when(_c(flag) == 1, F.lit("Yes")).otherwise(F.lit("No"))


def count_text(n: str | Column) -> Column:
    """A count as decimal digits, or ``None`` when it is zero."""
    c = _c(n)
    return F.when(c == 0, F.lit("None")).otherwise(c.cast("string"))


def blank_if(value: str | Column, placeholder: str) -> Column:
    """Empty text where the value equals the placeholder exactly; NULL stays NULL."""
    v = _c(value)
    return F.when(v == placeholder, F.lit("")).otherwise(v)


def blank_null(value: str | Column) -> Column:
    return F.coalesce(_c(value), F.lit(""))


def branch_text(action: str | Column, target_id: str | Column, target_name: str | Column) -> Column:
    """Readable step branch; a jump names its target as ``Go to Step: [id] name``.

    A jump to a step that does not exist (NULL name) gives NULL.
    """
    a = _c(action)
    jump = F.concat(
        F.lit("Go to Step: ["), _c(target_id).cast("string"), F.lit("] "), _c(target_name)
    )
    return code_label(a, STEP_ACTIONS).when(a == GO_TO_STEP, jump)
