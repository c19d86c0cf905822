"""The three fleet reports: job inventory, step inventory and schedule listing.

Each report is one DataFrame plan over the catalog: the scheduler tables are
joined on keys that include ``server``, labels are native column expressions,
and only the job and step reports read history (for the latest run). The
``*_frame`` functions take a ``Catalog``; the jobs below them load the catalog,
write the report as a table partitioned by server and return it in display order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampNTZType

from jobscope.functions.labels import yes_no
from jobscope.operators import history as hist
from jobscope.operators import jobs as jb
from jobscope.operators import schedules as sc
from jobscope.operators import steps as stp
from jobscope.session import source_dir
from jobscope.sources.catalog import Catalog, load_catalog
from jobscope.sources.published import publish


def _schema(names_types):
    return StructType([StructField(n, t, True) for n, t in names_types])


_S, _I, _T = StringType(), IntegerType(), TimestampNTZType()

JOB_REPORT_SCHEMA = _schema(
    [
        ("server", _S), ("job_name", _S), ("job_enabled", _S), ("steps", _S), ("schedules", _S),
        ("enabled_schedules", _S), ("job_owner", _S), ("job_category", _S),
        ("job_description", _S), ("email_notify_level", _S), ("email_to_notify", _S),
        ("created_on", _T), ("last_modified_on", _T), ("last_run_at", _S),
        ("last_run_duration", _S), ("last_run_status", _S), ("last_run_message", _S),
    ]
)

STEP_REPORT_SCHEMA = _schema(
    [
        ("server", _S), ("job_name", _S), ("step_number", _I), ("step_name", _S),
        ("step_type", _S), ("run_as", _S), ("database_name", _S), ("command", _S),
        ("on_success", _S), ("retry_attempts", _I), ("retry_interval_minutes", _I),
        ("on_failure", _S), ("last_run_at", _S), ("last_run_duration", _S),
        ("last_run_status", _S), ("last_run_message", _S),
    ]
)

SCHEDULE_REPORT_SCHEMA = _schema(
    [
        ("server", _S), ("job_name", _S), ("schedule_name", _S), ("schedule_enabled", _S),
        ("frequency", _S), ("frequency_details", _S), ("time_of_day", _S),
    ]
)

# Display headings of the report columns.
HEADINGS = {
    "server": "Server",
    "job_name": "Job Name",
    "job_enabled": "Job Enabled",
    "steps": "Steps",
    "schedules": "Schedules",
    "enabled_schedules": "Enabled Schedules",
    "job_owner": "Job Owner",
    "owner": "Owner",
    "job_category": "Job Category",
    "job_description": "Job Description",
    "email_notify_level": "Email Notify Level",
    "email_to_notify": "Email to Notify",
    "created_on": "Created on",
    "last_modified_on": "Last Modified on",
    "last_run_at": "Last Run Date/Time",
    "last_run_duration": "Last Run Duration (hh:mm:ss)",
    "last_run_status": "Last Run Status",
    "last_run_message": "Last Run Message",
    "last_run_retries": "Last Run Retries",
    "step_number": "Step Number",
    "step_name": "Step Name",
    "step_type": "Step Type",
    "run_as": "Run As",
    "database_name": "Database",
    "command": "Command",
    "on_success": "On Success",
    "retry_attempts": "Retry Attempts",
    "retry_interval_minutes": "Retry Interval (minutes)",
    "on_failure": "On Failure",
    "scheduled": "Scheduled",
    "schedule_name": "Schedule Name",
    "schedule_enabled": "Schedule Enabled",
    "frequency": "Frequency",
    "frequency_details": "Frequency Details",
    "time_of_day": "Time Of Day",
}


def with_headings(report: DataFrame) -> DataFrame:
    """Rename report columns to their display headings (unknown columns keep their name)."""
    return report.select(*[F.col(c).alias(HEADINGS.get(c, c)) for c in report.columns])


def job_report_frame(cat: Catalog) -> DataFrame:
    """One row per job (repeated per tied latest run) with the 17 inventory columns."""
    jobs = jb.with_counts(cat.jobs, cat.job_steps, cat.job_schedules, cat.schedules)
    jobs = jb.with_owner(jobs, cat.principals)
    jobs = jb.with_category(jobs, cat.categories)
    jobs = jb.with_operator(jobs, cat.operators)
    jobs = hist.with_last_run(jobs, cat.job_history)
    return jobs.select(
        "server",
        F.col("name").alias("job_name"),
        yes_no("enabled").alias("job_enabled"),
        *jb.count_columns(),
        *[c for c in jb.profile_columns()[1:]],
        *jb.notify_columns(),
        F.col("date_created").alias("created_on"),
        F.col("date_modified").alias("last_modified_on"),
        *hist.LAST_RUN_COLUMNS,
    )


def step_report_frame(cat: Catalog, details: bool = False) -> DataFrame:
    """One row per step of an existing job (repeated per tied latest history row)."""
    job_cols = ("name", "enabled", "owner_sid", "category_id", "description") if details else ("name",)
    steps = stp.with_job(cat.job_steps, cat.jobs, job_cols)
    steps = stp.with_proxy(steps, cat.proxies)
    steps = stp.with_branch_targets(steps, cat.job_steps)
    steps = hist.with_step_last_run(steps, cat.job_history)
    extra_job, extra_run = [], []
    if details:
        steps = jb.with_category(jb.with_owner(steps, cat.principals), cat.categories)
        extra_job = jb.profile_columns(raw=True)
        extra_run = [F.col("last_run_retries")]
    return steps.select(
        "server",
        "job_name",
        *extra_job,
        F.col("step_id").alias("step_number"),
        "step_name",
        F.col("subsystem").alias("step_type"),
        F.coalesce("proxy_name", F.lit("")).alias("run_as"),
        F.coalesce("database_name", F.lit("")).alias("database_name"),
        "command",
        *stp.flow_columns()[:1],
        "retry_attempts",
        F.col("retry_interval").alias("retry_interval_minutes"),
        *stp.flow_columns()[1:],
        F.col("_at").alias("last_run_at"),
        F.col("_duration").alias("last_run_duration"),
        F.col("_status").alias("last_run_status"),
        *extra_run,
        "last_run_message",
    )


def schedule_report_rows(cat: Catalog, details: bool = False) -> DataFrame:
    """Each job's schedules in English, unordered, with the numeric ``frequency_code``.

    Only jobs whose category exists are listed. An unscheduled job, or a link to
    a missing schedule, gives one row with empty schedule columns.
    """
    jobs = jb.with_category(cat.jobs, cat.categories, how="inner")
    rows = sc.job_schedule_rows(jobs, cat.job_schedules, cat.schedules)
    extra = []
    if details:
        rows = jb.with_owner(rows, cat.principals)
        extra = [
            yes_no("enabled").alias("job_enabled"),
            yes_no("schedule_enabled_code").alias("scheduled"),
            F.col("owner_name").alias("owner"),
            F.col("category_name").alias("job_category"),
            F.col("description").alias("job_description"),
        ]
    return rows.select(
        "server",
        F.col("name").alias("job_name"),
        *extra,
        *sc.schedule_columns(),
        F.col("freq_type").alias("frequency_code"),
        F.col("schedule_name_raw").alias("_name_raw"),
    )


def schedule_report_frame(cat: Catalog, details: bool = False) -> DataFrame:
    """The schedule listing ordered by server, job, frequency code and schedule name."""
    rows = schedule_report_rows(cat, details)
    return rows.orderBy("server", "job_name", "frequency_code", "_name_raw").drop("frequency_code", "_name_raw")


def in_report_order(reports: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The stored job, step and schedule reports in the order in which people read them."""
    order = {
        "job_report": ["server", "job_name"],
        "step_report": ["server", "job_name", "step_number"],
        "schedule_report": ["server", "job_name", "frequency_code", "schedule_name"],
    }
    return {name: rows.orderBy(*order[name]).drop("frequency_code") for name, rows in reports.items()}


def report_frames(cat: Catalog) -> dict[str, DataFrame]:
    """The three reports as they are stored.

    The schedule report keeps the numeric frequency code, which gives its order.
    """
    return {
        "job_report": job_report_frame(cat),
        "step_report": step_report_frame(cat),
        "schedule_report": schedule_report_rows(cat).drop("_name_raw"),
    }


def _published(spark: SparkSession, location: str, name: str) -> DataFrame:
    report = {name: report_frames(load_catalog(spark, location))[name]}
    return in_report_order(publish(spark, source_dir(spark, f"reports/{name}", location), report))[name]


def job_report(spark: SparkSession, location: str) -> DataFrame:
    """Fleet job inventory, stored as a table partitioned by server, in server and job order."""
    return _published(spark, location, "job_report")


def step_report(spark: SparkSession, location: str) -> DataFrame:
    """Fleet step inventory, stored as a table partitioned by server, in job and step order."""
    return _published(spark, location, "step_report")


def schedule_report(spark: SparkSession, location: str) -> DataFrame:
    """Schedule listing, stored as a table partitioned by server, in report order."""
    return _published(spark, location, "schedule_report")


def step_report_details(spark: SparkSession, location: str) -> DataFrame:
    """Step report plus the job's enabled flag, owner, raw category and description and retries."""
    return step_report_frame(load_catalog(spark, location), details=True).orderBy(
        "server", "job_name", "step_number"
    )


def schedule_report_details(spark: SparkSession, location: str) -> DataFrame:
    """Schedule report plus job enabled flag, scheduled flag, owner, raw category and description."""
    return schedule_report_frame(load_catalog(spark, location), details=True)


def report_headings(spark: SparkSession, location: str) -> DataFrame:
    """The job inventory with display headings as column names."""
    return with_headings(job_report_frame(load_catalog(spark, location)))


def step_report_headings(spark: SparkSession, location: str) -> DataFrame:
    """The step inventory with display headings as column names."""
    return with_headings(step_report_frame(load_catalog(spark, location)))


def schedule_report_headings(spark: SparkSession, location: str) -> DataFrame:
    """The schedule listing with display headings as column names."""
    return with_headings(schedule_report_frame(load_catalog(spark, location)))
