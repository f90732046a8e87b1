"""Find the downstream assets affected by code changes.

A change's impact depends only on the job files it touches, so impacts are computed, counted and
rendered once per file stem and then joined to the events. Each file is traced once, regardless of
how often it changes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr, sort_array, struct

from loadwright.jobs.impact.changes import (
    EVENT_COLUMNS,
    EVENTS_TABLE,
    extract_changed_stems,
    read_events,
    get_scheduled_jobs,
)
from loadwright.jobs.impact.links import BASE_URL, build_asset_link, get_display_name
from loadwright.jobs.lineage.catalog import read_catalog
from loadwright.jobs.lineage.reach import find_downstream_assets
from loadwright.operators.partitioning import repartition_small_scan
from loadwright.operators.skew import lookup_join, salted_multiway_join
from loadwright.operators.versions import first_per_key
from loadwright.scratch import snapshot
from loadwright.streaming.dedup import deduplicate_stream
from loadwright.streaming.runner import Flow, StreamJob
from loadwright.warehouse import Warehouse

# Deduplication key for reported assets.
ASSET_KEY_COLUMNS = ("item_name", "connection_id", "asset_name")
# Sort order that determines which duplicate is kept. "direct" sorts before "indirect".
PRECEDENCE = ("kind", "job_id", "depth", "asset_id")
COLLAPSE_THRESHOLD = 20


def find_impacts_by_stem(
    jobs: DataFrame, assets: DataFrame, base_url: str | None = BASE_URL
) -> DataFrame:
    """For each `stem`, return the distinct assets up to three hops downstream of any of its jobs.

    A direct asset is dropped if the same job has an indirect asset with the same name.
    """
    downstream = find_downstream_assets(jobs.select("job_id", "stem"), assets)
    # A struct key makes the join null-safe, so null names match each other.
    join_key = struct("job_id", "item_name").alias("name_in_job")
    candidates = snapshot(
        downstream.select(
            "stem",
            *ASSET_KEY_COLUMNS,
            *PRECEDENCE,
            build_asset_link(base_url),
            join_key,
        )
    ).rows
    indirect = candidates.where("kind = 'indirect'")
    indirect_keys = indirect.select("name_in_job").distinct()
    direct = lookup_join(
        candidates.where("kind = 'direct'"), indirect_keys, ["name_in_job"], "left_anti"
    )
    deduped = first_per_key(
        direct.unionByName(indirect).drop("name_in_job"),
        ["stem", *ASSET_KEY_COLUMNS],
        PRECEDENCE,
    )
    return deduped.select(
        "stem", "asset_id", "kind", "depth", get_display_name(), "link"
    )


def count_impacts_by_stem(jobs: DataFrame, impacts: DataFrame) -> DataFrame:
    """Count jobs and direct and indirect impacts for each `stem` in `jobs`, including stems with no impacts."""
    return (
        jobs.selectExpr("stem", "'job' AS kind")
        .union(impacts.select("stem", "kind"))
        .groupBy("stem")
        .agg(
            expr("count_if(kind = 'job') AS jobs_matched"),
            expr("count_if(kind = 'direct') AS direct_count"),
            expr("count_if(kind = 'indirect') AS indirect_count"),
        )
    )


@dataclass(frozen=True)
class ChangeImpact:
    """Impact analysis result: change `events`, changed file `stems`, matching `jobs` and per-stem `impacts`."""

    events: DataFrame
    stems: DataFrame
    jobs: DataFrame
    impacts: DataFrame

    @classmethod
    def trace(
        cls, events: DataFrame, assets: DataFrame, base_url: str | None = BASE_URL
    ) -> ChangeImpact:
        stems = snapshot(extract_changed_stems(repartition_small_scan(events))).rows
        jobs = lookup_join(
            get_scheduled_jobs(assets), stems.select("stem").distinct(), ["stem"]
        )
        return cls(events, stems, jobs, find_impacts_by_stem(jobs, assets, base_url))

    def per_asset(self) -> DataFrame:
        """Return one row per event, stem and affected asset."""
        joined = salted_multiway_join([self.stems, snapshot(self.impacts).rows], "stem")
        return joined.select("event_id", *self.impacts.columns)

    def per_file(self, stem_summary: DataFrame | None = None) -> DataFrame:
        """Return one row per event and matched stem, joined to `stem_summary` (impact counts by default)."""
        stem_summary = (
            count_impacts_by_stem(self.jobs, self.impacts)
            if stem_summary is None
            else stem_summary
        )
        return lookup_join(self.stems, stem_summary, ["stem"]).select(
            "event_id", *stem_summary.columns
        )

    def per_event(self, file_impacts: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Aggregate `file_impacts` into totals and any `extra_aggs` per event, including unmatched events."""
        totals = file_impacts.groupBy("event_id").agg(
            F.sum("direct_count").alias("total_direct"),
            F.sum("indirect_count").alias("total_indirect"),
            count("*").alias("files_changed"),
            F.sum("jobs_matched").alias("jobs_matched"),
            *extra_aggs,
        )
        return (
            self.events.select("event_id")
            .distinct()
            .join(totals, "event_id", "left")
            .fillna(
                0, ["total_direct", "total_indirect", "files_changed", "jobs_matched"]
            )
            .withColumn(
                "collapsed",
                col("total_direct") + col("total_indirect") > COLLAPSE_THRESHOLD,
            )
        )

    def exposure(self) -> DataFrame:
        """Return each asset's total and direct event counts, stem count and latest impact time.

        Events that touch the same set of job files affect the same assets. They are pre-aggregated into one
        weighted cohort, so the cost scales with the number of distinct file sets rather than events.
        """
        impacts = snapshot(self.impacts.select("stem", "asset_id", "kind")).rows
        # An event's stems all come from one input row, which bounds the size of the collected set.
        stems_by_event = (
            lookup_join(self.stems, impacts.select("stem").distinct(), ["stem"])
            .groupBy("event_id")
            .agg(sort_array(collect_set("stem")).alias("stems"))
            .join(self.events.select("event_id", "received_at").distinct(), "event_id")
        )
        cohorts = stems_by_event.groupBy("stems").agg(
            F.min("event_id").alias("cohort"),
            count("*").alias("events"),
            F.max("received_at").alias("last_at"),
        )
        cohort_stems = snapshot(
            cohorts.selectExpr("explode(stems) AS stem", "cohort", "events", "last_at")
        ).rows
        event_metrics = (
            salted_multiway_join([cohort_stems, impacts], "stem")
            .groupBy("asset_id", "cohort", "events", "last_at")
            .agg(expr("bool_or(kind = 'direct') AS is_direct"))
            .groupBy("asset_id")
            .agg(
                F.sum("events").alias("event_count"),
                expr("sum(if(is_direct, events, 0)) AS direct_event_count"),
                F.max("last_at").alias("last_impacted_at"),
            )
        )
        return event_metrics.join(
            impacts.groupBy("asset_id").agg(count("*").alias("stem_count")), "asset_id"
        ).select(
            "asset_id",
            "event_count",
            "direct_event_count",
            "stem_count",
            "last_impacted_at",
        )


def trace_changes(
    spark: SparkSession,
    source_dir: str,
    events_json: str | None = None,
    base_url: str | None = None,
) -> ChangeImpact:
    return ChangeImpact.trace(
        read_events(spark, source_dir, events_json),
        read_catalog(spark, source_dir),
        base_url,
    )


def impact_analysis(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    events_json: str | None = None,
    base_url: str | None = BASE_URL,
) -> DataFrame:
    """List the directly and indirectly affected assets within three hops for each code change and job file."""
    target = Warehouse(spark, warehouse_dir).table("change_impacts")
    target.replace(trace_changes(spark, source_dir, events_json, base_url).per_asset())
    return target.read()


def impact_counts(
    spark: SparkSession, source_dir: str, *, events_json: str | None = None
) -> DataFrame:
    """Count the matched jobs and the direct and indirect impacts of each changed job file."""
    return trace_changes(spark, source_dir, events_json).per_file()


def impact_summary(
    spark: SparkSession, source_dir: str, *, events_json: str | None = None
) -> DataFrame:
    """Count the impacts, matched files and matched jobs of each code change."""
    impact = trace_changes(spark, source_dir, events_json)
    return impact.per_event(impact.per_file())


def asset_change_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count how often each asset was affected across the full change history, to identify the most exposed."""
    return trace_changes(spark, source_dir).exposure()


def stream_change_impacts(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Count impacts from a stream of code changes, deduplicating redelivered events.

    Counts for every job file are precomputed at startup, so each micro-batch needs only a lookup join.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    assets = read_catalog(spark, source_dir)
    job = StreamJob(warehouse, "change_impacts", every)
    target = warehouse.table("live_impact_counts")
    jobs = get_scheduled_jobs(assets)
    counts = snapshot(
        count_impacts_by_stem(jobs, find_impacts_by_stem(jobs, assets, base_url=None))
    )
    events = deduplicate_stream(
        job.read_table(source_dir, EVENTS_TABLE, EVENT_COLUMNS), ["event_id"]
    )

    def join_counts(batch: DataFrame) -> DataFrame:
        return (
            extract_changed_stems(batch)
            .join(counts.rows, "stem")
            .select("event_id", *counts.rows.columns)
        )

    target.create_if_missing(join_counts(events).schema)
    job.run(
        Flow(
            "events",
            events,
            job.rereading(
                lambda batch, load_id: target.insert(join_counts(batch), load_id)
            ),
        )
    )
    counts.discard()
    return target.read()
