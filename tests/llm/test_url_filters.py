"""Tests for URL list validity intervals and the as-of join. All hosts and lists are synthetic."""

import random
from datetime import datetime, timedelta

from loadwright.llm.url_filters import (
    filter_captures,
    classify_captures,
    build_validity_intervals,
)
from tests.support import make_df, sort_rows, collect_sorted_rows


def day_to_timestamp(day_offset):
    return (
        None
        if day_offset is None
        else datetime(2025, 1, 1) + timedelta(days=day_offset)
    )


def entries(spark, rows):
    columns = "list_name string, effect string, pattern string, action string"
    timestamp_columns = "dated_at timestamp_ntz, expires_at timestamp_ntz"
    return make_df(
        spark,
        f"{columns}, {timestamp_columns}",
        [
            (*row[:4], day_to_timestamp(row[4]), day_to_timestamp(row[5]))
            for row in rows
        ],
    )


def make_captures_df(spark, rows):
    return make_df(
        spark,
        "url string, fetched_at timestamp_ntz, verdict string",
        [(url, day_to_timestamp(day), verdict) for url, day, verdict in rows],
    )


def test_builds_validity_intervals_from_list_entries(spark):
    changes = [
        ("remove", 0, None),
        ("add", 1, None),
        ("add", 1, 2),
        ("remove", 1, None),
        ("remove", 5, None),
    ]
    changes += [
        ("add", 7, 9),
        ("add", 12, 30),
        ("add", 20, None),
        ("add", None, None),
        ("ignore", 25, None),
    ]
    rows = [(None, "block", "HTTPS://A.Test./x//y/", *change) for change in changes]
    rows += [
        ("l", "block", None, "add", 1, None),
        ("l", None, "b.test", "add", 1, None),
    ]
    intervals_df = build_validity_intervals(
        entries(spark, [*rows, ("l", "block", "b.test", "add", 4, 4)])
    )
    expected_intervals = [(1, 5), (7, 9), (12, 20), (20, None)]
    assert collect_sorted_rows(intervals_df) == [
        ("a.test/x/y", "", "block", day_to_timestamp(start), day_to_timestamp(end))
        for start, end in expected_intervals
    ]


def test_most_specific_active_entry_takes_precedence(spark):
    entry_rows = [
        ("spam", "block", "bad.test", "add", 10, None),
        ("spam", "block", "bad.test", "remove", 20, None),
        ("fine", "allow", "bad.test/docs", "add", 12, 15),
        ("spam", "block", "tie.test", "add", 0, None),
        ("fine", "allow", "tie.test", "add", 0, 50),
    ]
    cases = [
        ("http://bad.test/", 9, "unlisted"),
        *[("http://bad.test/", 10, "block")] * 2,
        ("http://bad.test/", 20, "unlisted"),
        (" HTTPS://user@WWW.Bad.Test.:8080?q=/docs ", 13, "block"),
        ("http://bad.test@good.test/bad.test", 13, "unlisted"),
        ("http://notbad.test/", 13, "unlisted"),
        ("bad.test/docs/page#top", 13, "allow"),
        ("http://bad.test/docs/page", 15, "block"),
        ("http://bad.test/docsearch", 13, "block"),
        ("http://" + "sub." * 2_000 + "bad.test" + "/deep" * 2_000, 13, "block"),
        ("http://[::1]/", 13, "unlisted"),
        ("http://tie.test", 1, "allow"),
        ("http://tie.test", None, "block"),
        *[(url, 13, "bad_url") for url in (None, "", "http://", "two words")],
    ]
    captures_df = make_captures_df(spark, cases)
    entries_df = entries(spark, entry_rows)
    expected = sort_rows(
        (url, day_to_timestamp(day), verdict) for url, day, verdict in cases
    )
    assert (
        collect_sorted_rows(
            classify_captures(captures_df, entries_df),
            "capture.url",
            "capture.fetched_at",
            "verdict",
        )
        == expected
    )
    assert collect_sorted_rows(filter_captures(captures_df, entries_df)) == [
        row for row in expected if row[2] in ("allow", "unlisted")
    ]


def test_hot_host_with_long_history_matches_sequential_replay(spark, tiny_tasks):
    rng = random.Random(0)
    history = {day: rng.choice(["add", "remove"]) for day in rng.sample(range(400), 12)}
    entry_rows = [
        ("spam", "block", "hot.test", action, day, None)
        for day, action in history.items()
    ]
    cases = []
    for day in range(400):
        last_change_day = max(
            (change_day for change_day in history if change_day <= day), default=None
        )
        cases.append(
            (
                f"http://hot.test/{day}",
                day,
                "block" if history.get(last_change_day) == "add" else "unlisted",
            )
        )
    verdicts = collect_sorted_rows(
        classify_captures(make_captures_df(spark, cases), entries(spark, entry_rows)),
        "capture.verdict",
        "verdict",
    )
    assert len(verdicts) == len(cases) and set(verdicts) == {
        ("block", "block"),
        ("unlisted", "unlisted"),
    }
