"""Extract changed files from push events and match them to scheduled jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    when,
    xxhash64,
)

from loadwright.functions.text import extract_path_stem, split_list
from loadwright.jobs.lineage.catalog import read_catalog
from loadwright.operators.skew import salted_multiway_join
from loadwright.sources.tables import read_table

EVENTS_TABLE = "change_events"
EVENT_COLUMNS = """
    event_id bigint, received_at timestamp_ntz, changed_list string,
    commits array<struct<added: array<string>, modified: array<string>, removed: array<string>>>
"""
JOB_FILE_SUFFIX = ".py"
SCHEDULER = "scheduler"


def read_events(
    spark: SparkSession, source_dir: str, events_json: str | None = None
) -> DataFrame:
    """Read the change events table, or the JSON files at `events_json` if given, failing on malformed JSON.

    Raw push webhook payloads have no `event_id`, so one is derived by hashing the file path and content.
    """
    if events_json:
        events = spark.read.schema(EVENT_COLUMNS).json(
            events_json, multiLine=True, mode="FAILFAST"
        )
        derived_id = xxhash64("_metadata.file_path", "changed_list", "commits")
        return events.withColumn("event_id", coalesce("event_id", derived_id))
    return read_table(spark, source_dir, EVENTS_TABLE)


def extract_changed_paths(events: DataFrame) -> DataFrame:
    """Explode events into one row per path occurrence, with its `origin` and, for job files, its `stem`.

    A non-empty `changed_list` takes precedence over `commits`.
    """
    has_list = col("changed_list") != ""
    commit_paths = expr("""
        flatten(array_compact(flatten(transform(commits, c -> array(c.added, c.modified, c.removed)))))
    """)
    paths = when(has_list, split_list(col("changed_list"))).otherwise(commit_paths)
    origin = when(has_list, "list").otherwise("commits")
    return (
        events.select(
            "event_id", explode(paths).alias("file_path"), origin.alias("origin")
        )
        .where("file_path != ''")
        .withColumn("stem", extract_path_stem(col("file_path"), JOB_FILE_SUFFIX))
    )


def extract_changed_stems(events: DataFrame) -> DataFrame:
    """Return the distinct (`event_id`, `stem`) pairs for changed job files."""
    return (
        extract_changed_paths(events)
        .select("event_id", "stem")
        .where("stem IS NOT NULL")
        .distinct()
    )


def get_scheduled_jobs(assets: DataFrame) -> DataFrame:
    """Return the `job_id`, `stem` and `connection_id` of each scheduled job. A job's name is its file stem."""
    jobs = assets.where(
        col("is_job") & (col("connection_type") == SCHEDULER) & isnotnull("item_name")
    )
    return jobs.selectExpr("asset_id AS job_id", "item_name AS stem", "connection_id")


def match_events_to_jobs(events: DataFrame, assets: DataFrame) -> DataFrame:
    """Join events to scheduled jobs on file stem. Job names are not unique, so a stem may match several jobs."""
    matches = salted_multiway_join(
        [extract_changed_stems(events), get_scheduled_jobs(assets)], "stem"
    )
    return matches.select("event_id", "job_id", "stem", "connection_id")


def changed_files(
    spark: SparkSession, source_dir: str, *, events_json: str | None = None
) -> DataFrame:
    """Return the distinct paths and job file stems from each code change's path list or commits."""
    return extract_changed_paths(read_events(spark, source_dir, events_json)).distinct()


def changed_job_matches(
    spark: SparkSession, source_dir: str, *, events_json: str | None = None
) -> DataFrame:
    """Find the scheduled jobs whose files each code change touched."""
    return match_events_to_jobs(
        read_events(spark, source_dir, events_json), read_catalog(spark, source_dir)
    )
