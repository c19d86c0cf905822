"""How the catalog is used: jobs per owner and category, proxies, databases, schedules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.functions import schedule_text as st
from jobscope.functions.clock import hms_text, ymd_text
from jobscope.operators.jobs import schedule_counts


def _enabled():
    return F.col("enabled") == 1


def owner_job_counts(jobs: DataFrame, principals: DataFrame) -> DataFrame:
    """Jobs per owner sid with the owner's name (NULL when the directory lacks it)."""
    names = principals.select(F.col("sid").alias("owner_sid"), F.col("name").alias("owner"))
    counts = jobs.groupBy("owner_sid").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.count_if(_enabled()).alias("enabled_jobs"),
        F.countDistinct("server").alias("servers"),
    )
    return counts.join(names, ["owner_sid"], "left").select("owner_sid", "owner", "jobs", "enabled_jobs", "servers")


def category_job_counts(jobs: DataFrame, categories: DataFrame) -> DataFrame:
    """Jobs per category name; jobs whose category is missing form the NULL group."""
    names = categories.select("server", "category_id", F.col("name").alias("category"))
    return (
        jobs.join(names, ["server", "category_id"], "left")
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("jobs"),
            F.count_if(_enabled()).alias("enabled_jobs"),
            F.countDistinct("server").alias("servers"),
        )
    )


def proxy_usage(steps: DataFrame, proxies: DataFrame) -> DataFrame:
    """Steps and jobs per run-as proxy, including proxies that no longer exist."""
    info = proxies.select(
        "server", "proxy_id", F.col("name").alias("proxy_name"), F.col("enabled").alias("proxy_enabled")
    )
    return (
        steps.where(F.col("proxy_id").isNotNull())
        .groupBy("server", "proxy_id")
        .agg(F.count(F.lit(1)).alias("steps"), F.countDistinct("job_id").alias("jobs"))
        .join(info, ["server", "proxy_id"], "left")
        .select("server", "proxy_id", "proxy_name", "proxy_enabled", "steps", "jobs")
    )


def database_usage(steps: DataFrame) -> DataFrame:
    """Steps, jobs and step types per server and database (NULL is its own group)."""
    return steps.groupBy("server", "database_name").agg(
        F.count(F.lit(1)).alias("steps"),
        F.countDistinct("job_id").alias("jobs"),
        F.countDistinct("subsystem").alias("subsystems"),
    )


def shared_schedules(schedules: DataFrame, links: DataFrame) -> DataFrame:
    """Existing schedules linked from two or more distinct jobs."""
    sharing = (
        links.groupBy("server", "schedule_id")
        .agg(F.countDistinct("job_id").alias("jobs"))
        .where(F.col("jobs") >= 2)
    )
    return schedules.join(sharing, ["server", "schedule_id"], "inner").select(
        "server", "schedule_id", F.col("name").alias("schedule_name"), "enabled", "jobs"
    )


def unscheduled_enabled_jobs(jobs: DataFrame, links: DataFrame, schedules: DataFrame) -> DataFrame:
    """Enabled jobs that no existing, enabled schedule will start, with their link count."""
    counts = schedule_counts(links, schedules)
    return (
        jobs.where(_enabled())
        .join(counts, ["server", "job_id"], "left")
        .where(F.coalesce("enabled_count", F.lit(0)) == 0)
        .select(
            "server", "job_id", F.col("name").alias("job_name"),
            F.coalesce("schedule_count", F.lit(0)).alias("links"),
        )
    )


def next_scheduled_runs(jobs: DataFrame, links: DataFrame, schedules: DataFrame) -> DataFrame:
    """Each enabled job's earliest planned next run over its links to enabled, existing schedules.

    A link plans a run when its next run date is above 0 and its time is known.
    Jobs with no planned run keep one row with NULL date, time and text and
    ``planned_links`` 0. ``next_run_at`` is ``yyyy/MM/dd HH:mm:ss``.
    """
    live = schedules.where(_enabled()).select("server", "schedule_id")
    planned = (
        links.where((F.col("next_run_date") > 0) & F.col("next_run_time").isNotNull())
        .join(live, ["server", "schedule_id"], "left_semi")
        .groupBy("server", "job_id")
        .agg(
            F.min(F.struct("next_run_date", "next_run_time")).alias("_next"),
            F.count(F.lit(1)).alias("planned_links"),
        )
    )
    date, time = F.col("_next.next_run_date"), F.col("_next.next_run_time")
    return (
        jobs.where(_enabled())
        .join(planned, ["server", "job_id"], "left")
        .select(
            "server",
            "job_id",
            F.col("name").alias("job_name"),
            date.alias("next_run_date"),
            time.alias("next_run_time"),
            F.concat(ymd_text(date), F.lit(" "), hms_text(time)).alias("next_run_at"),
            F.coalesce("planned_links", F.lit(0)).alias("planned_links"),
        )
    )


# The folder of a file path: everything before its last backslash or slash.
FOLDER_PATTERN = r"^(.*)[\\/][^\\/]*$"


def step_output_files(steps: DataFrame) -> DataFrame:
    """Steps that write an output file, per server and folder of the file.

    The folder is the path before its last ``\\`` or ``/`` ('' for a bare file
    name). Blank names are not files. ``jobs`` counts distinct jobs.
    """
    named = steps.where(F.length(F.trim("output_file_name")) > 0)
    return named.groupBy(
        "server", F.regexp_extract("output_file_name", FOLDER_PATTERN, 1).alias("folder")
    ).agg(F.count(F.lit(1)).alias("steps"), F.countDistinct("job_id").alias("jobs"))


def schedule_active_windows(schedules: DataFrame, links: DataFrame, jobs: DataFrame, as_of: Column) -> DataFrame:
    """Enabled schedules that cannot fire on ``as_of`` (a ``yyyymmdd`` column) because of their active dates.

    ``window`` is ``ended`` when the active end date is before ``as_of`` and
    ``not started`` when the start date is after it. ``enabled_jobs`` counts
    the links from enabled jobs, which silently stop running or wait.
    """
    window = (
        F.when(F.col("active_end_date") < as_of, F.lit("ended"))
        .when(F.col("active_start_date") > as_of, F.lit("not started"))
    )
    idle = schedules.where(_enabled()).withColumn("window", window).where(F.col("window").isNotNull())
    live = jobs.where(_enabled()).select("server", "job_id").distinct()
    users = (
        links.join(live, ["server", "job_id"], "left_semi")
        .groupBy("server", "schedule_id")
        .agg(F.count(F.lit(1)).alias("enabled_jobs"))
    )
    return idle.join(users, ["server", "schedule_id"], "left").select(
        "server",
        "schedule_id",
        F.col("name").alias("schedule_name"),
        "active_start_date",
        "active_end_date",
        "window",
        F.coalesce("enabled_jobs", F.lit(0)).cast("bigint").alias("enabled_jobs"),
    )


def schedule_type_mix(schedules: DataFrame) -> DataFrame:
    """Schedules and enabled schedules per server and frequency label."""
    return schedules.groupBy("server", st.frequency().alias("frequency")).agg(
        F.count(F.lit(1)).alias("schedules"), F.count_if(_enabled()).alias("enabled_schedules")
    )


def weekday_schedule_load(schedules: DataFrame, links: DataFrame, jobs: DataFrame) -> DataFrame:
    """Enabled weekly schedule links of enabled jobs that fire on each weekday, per server."""
    weekly = schedules.where(_enabled() & (F.col("freq_type") == st.WEEKLY)).select(
        "server", "schedule_id", "freq_interval"
    )
    enabled_jobs = jobs.where(_enabled()).select("server", "job_id")
    days = F.array(
        *[
            F.when(F.col("freq_interval").bitwiseAND(bit) == bit, F.lit(day))
            for bit, day in st.WEEKDAY_BITS
        ]
    )
    return (
        links.select("server", "job_id", "schedule_id")
        .join(enabled_jobs, ["server", "job_id"], "left_semi")
        .join(weekly, ["server", "schedule_id"], "inner")
        .select("server", F.explode(days).alias("weekday"))
        .where(F.col("weekday").isNotNull())
        .groupBy("server", "weekday")
        .agg(F.count(F.lit(1)).alias("links"))
    )


def command_search(steps: DataFrame, phrase: str) -> DataFrame:
    """Steps whose command contains ``phrase`` ignoring case, with the number of occurrences.

    Occurrences are non-overlapping and counted from the left, which is what
    removing every occurrence and measuring the lost length counts.
    """
    needle = phrase.lower()
    if not needle:
        raise ValueError("phrase must not be empty")
    text = F.lower(F.col("command"))
    removed = F.length(text) - F.length(F.replace(text, F.lit(needle), F.lit("")))
    return (
        steps.where(text.contains(needle))
        .select(
            "server", "job_id", "step_id", "step_name",
            (removed / len(needle)).cast("bigint").alias("occurrences"),
        )
    )


def job_definitions(jobs: DataFrame, steps: DataFrame) -> DataFrame:
    """A fingerprint of each job's step list (step id, type, database, command) in step order.

    The list of one job is small (its steps), so it is gathered per job; the
    fingerprint is a SHA-256 of its JSON text with NULLs written out.
    """
    step = F.struct("step_id", "subsystem", "database_name", "command")
    per_job = steps.groupBy("server", "job_id").agg(F.array_sort(F.collect_list(step)).alias("_steps"))
    empty = F.sha2(F.lit("[]"), 256)
    return jobs.join(per_job, ["server", "job_id"], "left").select(
        "server",
        "job_id",
        "name",
        F.coalesce(
            F.sha2(F.to_json("_steps", {"ignoreNullFields": "false"}), 256), empty
        ).alias("definition"),
    )


def job_definition_drift(jobs: DataFrame, steps: DataFrame) -> DataFrame:
    """Job names deployed on several servers whose step definitions differ."""
    defs = job_definitions(jobs, steps)
    names = defs.groupBy("name").agg(
        F.countDistinct("server").alias("servers"), F.count(F.lit(1)).alias("_total")
    )
    variants = (
        defs.groupBy("name", "definition")
        .agg(F.count(F.lit(1)).alias("_jobs"))
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("definitions"), F.max("_jobs").alias("_top"))
    )
    return (
        names.join(variants, ["name"], "inner")
        .where((F.col("servers") >= 2) & (F.col("definitions") >= 2))
        .select(
            F.col("name").alias("job_name"),
            "servers",
            "definitions",
            (F.col("_top") / F.col("_total")).alias("most_common_share"),
        )
    )


# Tokens of step code: maximal runs of letters, digits and underscores.
TOKEN_PATTERN = r"[\p{L}\p{Nd}_]+"


def command_tokens(steps: DataFrame) -> DataFrame:
    """Distinct non-null commands with their lower-cased token sets: ``cid, command, tokens, n``."""
    commands = steps.where(F.col("command").isNotNull()).select("command").distinct()
    tokens = F.array_distinct(F.regexp_extract_all(F.lower("command"), F.lit(TOKEN_PATTERN), 0))
    return commands.select(
        F.unhex(F.sha2("command", 256)).alias("cid"), "command", tokens.alias("tokens")
    ).withColumn("n", F.size("tokens")).where(F.col("n") > 0)


def similar_commands(steps: DataFrame, threshold_tenths: int = 9) -> DataFrame:
    """Pairs of distinct commands whose token sets have Jaccard similarity >= threshold.

    Exact set-similarity join with prefix filtering: tokens are ranked from
    rarest to most common; two sets with similarity >= t must share a token
    among the first ``n - ceil(t * n) + 1`` tokens of each. Commands meet at the
    tokens of those short prefixes. Each brings hashes of all its tokens, so a pair
    is compared where it meets, at its first shared token only. Pairs that are not
    similar are never stored. The rest are verified with the tokens themselves.
    """
    t = threshold_tenths
    docs = command_tokens(steps)
    exploded = docs.select("cid", "n", F.explode("tokens").alias("token"))
    freq = exploded.groupBy("token").agg(F.count(F.lit(1)).alias("df"))
    ranked = exploded.join(freq, ["token"], "inner").groupBy("cid", "n").agg(
        F.array_sort(F.collect_list(F.struct("df", F.xxhash64("token").alias("token")))).alias("_ordered")
    )
    keep = F.col("n") - F.floor((F.col("n") * t + 9) / 10) + 1
    ranked = ranked.select("cid", "n", F.col("_ordered.token").alias("all")).withColumn("first", F.slice("all", 1, keep.cast("int")))
    prefixes = ranked.select("*", F.posexplode("first").alias("place", "token"))
    left, right = (prefixes.select("token", *[F.col(c).alias(f"{c}_{x}") for c in ("cid", "n", "all", "first", "place")]) for x in "ab")
    shared = F.size(F.array_intersect("all_a", "all_b"))
    # What two sets can share from their first common token on.
    most = F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b"))
    enough = lambda common: common * 10 >= (F.col("n_a") + F.col("n_b") - common) * t
    candidates = (
        left.join(right, ["token"], "inner")
        .where((F.col("cid_a") < F.col("cid_b")) & enough(most))
        .where(F.when(F.array_intersect("first_a", "first_b")[0] == F.col("token"), enough(shared)))
        .select("cid_a", "cid_b")
    )
    a = docs.select(F.col("cid").alias("cid_a"), F.col("command").alias("command_a"), F.col("tokens").alias("ta"))
    b = docs.select(F.col("cid").alias("cid_b"), F.col("command").alias("command_b"), F.col("tokens").alias("tb"))
    inter = F.size(F.array_intersect("ta", "tb"))
    union = F.size("ta") + F.size("tb") - inter
    return (
        candidates.join(a, ["cid_a"], "inner")
        .join(b, ["cid_b"], "inner")
        .withColumn("_inter", inter)
        .withColumn("_union", union)
        .where(F.col("_inter") * 10 >= F.col("_union") * t)
        .select(
            F.least("command_a", "command_b").alias("command_a"),
            F.greatest("command_a", "command_b").alias("command_b"),
            (F.col("_inter") / F.col("_union")).alias("jaccard"),
        )
    )


# The name after EXEC or EXECUTE; a return variable with its equals sign is skipped.
PROCEDURE = (
    r"""(?i)(?<![\p{L}\p{N}_])exec(?:ute)?(?=\s+(?:@[^\s'",;()=]+\s*=\s*)?+(?!@)([^\s'",;()]+))"""
)
# The server in a network path such as \\\\host\\share.
FILE_HOST = r"""\\\\(?=([\p{L}\p{N}._-]+)\\)"""


def command_dependencies(steps: DataFrame) -> DataFrame:
    """Stored procedures and file servers that each step's command names, with the number of uses.

    Procedures are looked for in T-SQL steps only. Comments and quoted text count.
    """

    def named(kind: str, pattern: str):
        found = F.regexp_extract_all("command", F.lit(pattern), F.lit(1))
        return F.transform(found, lambda name: F.struct(F.lit(kind).alias("kind"), F.lower(name).alias("reference")))

    procedures = F.when(F.col("subsystem") == "TSQL", named("procedure", PROCEDURE)).otherwise(F.array())
    return (
        steps.where(F.col("command").isNotNull())
        .select("server", "job_id", "step_id", F.explode(F.concat(procedures, named("host", FILE_HOST))).alias("_named"))
        .groupBy("server", "job_id", "step_id", "_named.kind", "_named.reference")
        .agg(F.count(F.lit(1)).alias("uses"))
    )
