"""Declared schemas and keys of the scheduler catalog and run history.

Every catalog table carries a leading ``server`` column: ids other than job GUIDs
are local to a server, so every key includes it. ``principals`` is a fleet-wide
directory and has no server. Codes, dates (``yyyymmdd``) and times (``hhmmss``)
are integers; timestamps carry no zone.
"""

from __future__ import annotations

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

S, I, L, T = StringType(), IntegerType(), LongType(), TimestampNTZType()


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, StructType] = {
    "jobs": _schema(
        ("server", S), ("job_id", S), ("name", S), ("enabled", I), ("description", S),
        ("start_step_id", I), ("category_id", I), ("owner_sid", S),
        ("notify_level_email", I), ("notify_email_operator_id", I),
        ("notify_level_eventlog", I), ("date_created", T), ("date_modified", T),
        ("version_number", I),
    ),
    "job_steps": _schema(
        ("server", S), ("job_id", S), ("step_id", I), ("step_name", S), ("subsystem", S),
        ("command", S), ("database_name", S), ("proxy_id", I),
        ("on_success_action", I), ("on_success_step_id", I),
        ("on_fail_action", I), ("on_fail_step_id", I),
        ("retry_attempts", I), ("retry_interval", I), ("output_file_name", S),
        ("last_run_outcome", I), ("last_run_duration", I), ("last_run_retries", I),
        ("last_run_date", I), ("last_run_time", I),
    ),
    "job_history": _schema(
        ("server", S), ("instance_id", L), ("job_id", S), ("step_id", I), ("step_name", S),
        ("sql_message_id", I), ("sql_severity", I), ("message", S), ("run_status", I),
        ("run_date", I), ("run_time", I), ("run_duration", I), ("retries_attempted", I),
        ("operator_id_emailed", I), ("collected_at", T),
    ),
    "schedules": _schema(
        ("server", S), ("schedule_id", I), ("schedule_uid", S), ("name", S), ("owner_sid", S),
        ("enabled", I), ("freq_type", I), ("freq_interval", I), ("freq_subday_type", I),
        ("freq_subday_interval", I), ("freq_relative_interval", I),
        ("freq_recurrence_factor", I), ("active_start_date", I), ("active_end_date", I),
        ("active_start_time", I), ("active_end_time", I), ("date_created", T),
        ("date_modified", T), ("version_number", I),
    ),
    "job_schedules": _schema(
        ("server", S), ("job_id", S), ("schedule_id", I), ("next_run_date", I),
        ("next_run_time", I),
    ),
    "categories": _schema(
        ("server", S), ("category_id", I), ("category_class", I), ("category_type", I),
        ("name", S),
    ),
    "operators": _schema(
        ("server", S), ("id", I), ("name", S), ("enabled", I), ("email_address", S),
        ("pager_address", S),
    ),
    "proxies": _schema(
        ("server", S), ("proxy_id", I), ("name", S), ("enabled", I), ("credential_id", I),
        ("description", S),
    ),
    "principals": _schema(
        ("sid", S), ("name", S), ("type", S), ("is_disabled", I), ("create_date", T),
    ),
}

# Row identity per table. Rows that agree on these columns are copies of one another.
KEYS: dict[str, tuple[str, ...]] = {
    "jobs": ("server", "job_id"),
    "job_steps": ("server", "job_id", "step_id"),
    "job_history": ("server", "instance_id"),
    "schedules": ("server", "schedule_id"),
    "job_schedules": ("server", "job_id", "schedule_id"),
    "categories": ("server", "category_id"),
    "operators": ("server", "id"),
    "proxies": ("server", "proxy_id"),
    "principals": ("sid",),
}
