"""Point-in-time filtering of web captures against the blocklists and allowlists in effect at fetch time.

A list entry's pattern is a host with an optional path, such as `example.org/forum`. It matches that host, its
subdomains, and any path that starts with the same complete segments. Scheme, credentials, port, query and fragment
are ignored, and host matching is case-insensitive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    least,
    lit,
    lower,
    max_by,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    when,
)

from loadwright.operators.ordering import OrderedGroups
from loadwright.operators.skew import get_skew_threshold, lookup_join
from loadwright.scratch import settle, snapshot

ENTRY_KEY = ("pattern", "list_name", "effect")
URL_PARTS_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://)?+(?:[^/?#\s]*@)?(\[[0-9A-Fa-f:.]+\]|[^\s/?#:@\[\]]+)(?::[0-9]*)?"
    r"(/[^?#]*?)?(?:[?#]|\s*$)"
)
MAX_DATE = "9999-12-31"


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert dated list entries to `pattern`, `list_name`, `effect`, `valid_from` and an exclusive `valid_to`.

    Each entry has a `list_name`, an `effect` (block or allow), a `pattern`, an `action` (add or remove), `dated_at`
    and an optional `expires_at`. An addition is valid until it expires or the list's next entry for that pattern
    supersedes it; otherwise `valid_to` is null. Among entries with the same timestamp, the addition that expires last
    takes precedence. Entries with a null date, an unparseable pattern or an unknown effect or action are ignored.
    A null list name is treated as an empty string.
    """
    host, path = _parse_host_and_path(col("pattern"))
    parsed_entries = entries.where(
        col("effect").isin("block", "allow") & col("action").isin("add", "remove")
    ).select(
        _build_pattern(host, path).alias("pattern"),
        coalesce("list_name", lit("")).alias("list_name"),
        "effect",
        col("dated_at").alias("valid_from"),
        expr(
            "struct(action = 'add' AS adds, expires_at IS NULL AS endless, expires_at) AS change"
        ),
    )
    changes = (
        parsed_entries.dropna()
        .groupBy(*ENTRY_KEY, "valid_from")
        .agg(F.max("change").alias("change"))
    )
    timeline = OrderedGroups.of(
        snapshot(changes).rows, ENTRY_KEY, ["valid_from"]
    ).with_next("next", col("valid_from"))
    additions = timeline.rows.where("change.adds").withColumn(
        "valid_to", least("next", "change.expires_at")
    )
    return additions.where("valid_to IS NULL OR valid_to > valid_from").select(
        *ENTRY_KEY, "valid_from", "valid_to"
    )


def classify_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each row of `captures` (`url`, `fetched_at`) as a `capture` struct, with its `verdict` and `kept` flag.

    The verdict is block, allow, unlisted or bad_url; `kept` is false for block and bad_url. Among matching entries
    valid at fetch time, precedence goes to the most host labels, then the most path segments, then allow over block,
    then the list name that sorts last. The selected entry's `pattern`, `list_name`, `valid_from` and `valid_to` are
    returned. Captures with a null fetch time are matched against open-ended entries. Duplicate rows are preserved.
    """
    fetch_time = coalesce(
        "fetched_at", lit(MAX_DATE).cast(captures.schema["fetched_at"].dataType)
    )
    keyed_captures = captures.select(
        struct("*").alias("capture"), "url", fetch_time.alias("moment")
    )

    def find_best_matches() -> DataFrame:
        intervals = snapshot(build_validity_intervals(entries)).rows
        active_matches = _as_of_join(
            _join_candidate_entries(
                keyed_captures.select("url", "moment").distinct(), intervals
            ),
            intervals,
        )
        precedence = struct("labels", "segments", col("effect") == "allow", "list_name")
        best_match = max_by(struct(*ENTRY_KEY, "valid_from", "valid_to"), precedence)
        return (
            active_matches.groupBy("url", "moment")
            .agg(best_match.alias("entry"))
            .select("url", "moment", "entry.*")
        )

    joined = keyed_captures.join(
        settle(captures.sparkSession, find_best_matches).rows, ["url", "moment"], "left"
    )
    verdict = coalesce(
        "effect",
        when(_parse_host_and_path(col("url"))[0].isNull(), "bad_url"),
        lit("unlisted"),
    )
    is_kept = col("verdict").isin("allow", "unlisted").alias("kept")
    entry_columns = "pattern", "list_name", "valid_from", "valid_to"
    return joined.withColumn("verdict", verdict).select(
        "capture", "verdict", is_kept, *entry_columns
    )


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the original rows that `classify_captures` marks as `kept`."""
    return classify_captures(captures, entries).where("kept").select("capture.*")


def _join_candidate_entries(fetches: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each fetch to the entries that match its URL at any time, using an equi-join on its candidate patterns."""
    entry_host, entry_path = _parse_host_and_path(col("pattern"))
    max_sizes = intervals.agg(F.max(size(entry_host)), F.max(size(entry_path))).first()
    max_labels = lit(max_sizes[0] or 1)
    max_segments = lit(max_sizes[1] or 0)

    host, path = _parse_host_and_path(col("url"))
    patterns = (
        fetches.withColumns({"host": host, "path": path})
        .where("host IS NOT NULL")
        .withColumn(
            "labels", explode(sequence(lit(1), least(size("host"), max_labels)))
        )
        .withColumn(
            "segments", explode(sequence(lit(0), least(size("path"), max_segments)))
        )
        .withColumn(
            "pattern",
            _build_pattern(
                expr("slice(host, -labels, labels)"), expr("slice(path, 1, segments)")
            ),
        )
    )
    return lookup_join(
        patterns.drop("host", "path"),
        intervals.select(*ENTRY_KEY).distinct(),
        ["pattern"],
    )


def _as_of_join(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the probe rows that fall within a validity interval of their entry, with its `valid_from` and `valid_to`.

    Both inputs are unioned into one timeline per entry, and the latest interval is forward-filled onto each probe.
    This processes n + m rows instead of n * m, and the timeline of a skewed host is split across many tasks.
    """
    starts = intervals.selectExpr(
        *ENTRY_KEY, "valid_from AS moment", "struct(valid_from, valid_to) AS span"
    )
    merged = snapshot(probes.unionByName(starts, allowMissingColumns=True))
    # Interval rows have a null URL, so they sort before probe rows with the same timestamp.
    timelines = OrderedGroups.of(
        merged.rows,
        ENTRY_KEY,
        ["moment", "url"],
        get_skew_threshold(probes.sparkSession, merged.count),
    )
    joined = timelines.with_latest("latest", col("span")).rows.select(
        *probes.columns, "latest.*"
    )
    return joined.where(
        "url IS NOT NULL AND valid_from IS NOT NULL AND (valid_to IS NULL OR moment < valid_to)"
    )


def _parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Parse a URL into its host labels (null if there is no host) and path segments."""
    labels = array_remove(
        split(lower(regexp_extract(url, URL_PARTS_PATTERN, 1)), r"\."), ""
    )
    return when(size(labels) > 0, labels), array_remove(
        split(regexp_extract(url, URL_PARTS_PATTERN, 2), "/"), ""
    )


def _build_pattern(host: Column, path: Column) -> Column:
    return when(host.isNotNull(), concat_ws("/", array_join(host, "."), path))
