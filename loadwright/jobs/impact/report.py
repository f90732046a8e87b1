"""Render the impact of a code change as a Markdown report for its pull request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    format_string,
    lit,
    sort_array,
    struct,
    when,
)

from loadwright.jobs.impact.analysis import (
    ChangeImpact,
    count_impacts_by_stem,
    trace_changes,
)
from loadwright.jobs.impact.links import BASE_URL
from loadwright.scratch import snapshot
from loadwright.warehouse import Warehouse

# Markdown templates for the report.
ASSET_LINE = "- [%s](%s)\n"
FILE_SECTION = (
    "### File: %1$s\n**Job:** %1$s\n\n"
    "#### Directly Impacted (%2$d)\n%3$s\n"
    "#### Indirectly Impacted (%4$d)\n%5$s\n\n"
)
COLLAPSED_BODY = (
    "<details>\n"
    "<summary><b>Impact Analysis (%d total impacts - %d files changed) - Click to expand</b></summary>\n\n"
    "%s\n</details>"
)
REPORT = (
    "## Impact Analysis Report\n\n%s\n## Summary of Impacts\n"
    "- **Total Directly Impacted:** %d\n"
    "- **Total Indirectly Impacted:** %d\n"
    "- **Files Changed:** %d\n"
    "- **Jobs Matched:** %d\n"
)


def render_markdown_reports(impact: ChangeImpact) -> DataFrame:
    """Render one `report` per event. No aggregation collects more than the text of a single report."""
    asset_line = format_string(ASSET_LINE, "display_name", "link")
    impacts = snapshot(impact.impacts).rows
    asset_lists = impacts.groupBy("stem").agg(
        *(
            _concat_ordered(
                asset_line, ["depth", "asset_id"], col("kind") == kind
            ).alias(kind)
            for kind in ("direct", "indirect")
        )
    )
    section = format_string(
        FILE_SECTION, "stem", "direct_count", "direct", "indirect_count", "indirect"
    )
    sections = (
        count_impacts_by_stem(impact.jobs, impacts)
        .join(asset_lists, "stem", "left")
        .fillna("", ["direct", "indirect"])
        .withColumn("section", section)
        .drop("direct", "indirect")
    )
    events = impact.per_event(
        impact.per_file(sections),
        _concat_ordered(col("section"), ["stem"]).alias("body"),
    )
    total_impacts = col("total_direct") + col("total_indirect")
    collapsed_body = format_string(
        COLLAPSED_BODY, total_impacts, "files_changed", "body"
    )
    body = when(col("collapsed"), collapsed_body).otherwise(coalesce("body", lit("")))
    report = format_string(
        REPORT, body, "total_direct", "total_indirect", "files_changed", "jobs_matched"
    )
    return events.select("event_id", report.alias("report"))


def impact_report(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    events_json: str | None = None,
    base_url: str | None = BASE_URL,
) -> DataFrame:
    """Write a Markdown report of the assets affected by each code change, with links and totals."""
    target = Warehouse(spark, warehouse_dir).table("impact_reports")
    target.replace(
        render_markdown_reports(trace_changes(spark, source_dir, events_json, base_url))
    )
    return target.read()


def _concat_ordered(
    text: Column, order: list[str], condition: Column | None = None
) -> Column:
    """Build an aggregate that concatenates `text` sorted by `order`, optionally filtered by `condition`."""
    entry = struct(*order, text.alias("text"))
    return array_join(
        sort_array(
            collect_list(entry if condition is None else when(condition, entry))
        )["text"],
        "",
    )
