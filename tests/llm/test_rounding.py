"""Test that rounding with a priority histogram matches a full-sort reference implementation."""

import math
import random
from collections import Counter

from loadwright.llm.mixing.rounding import rounding_rules, with_rounded_up
from tests.support import make_df, collect_sorted_rows


def get_expected_rounded_up_ids(rows):
    """Return the IDs that receive an extra copy, given one group's (id, size, rate, draw) rows."""
    priorities = {
        n: draw * (1 - rate % 1) / ((1 - draw) * (rate % 1))
        for n, _, rate, draw in rows
        if rate % 1
    }
    size_by_priority = Counter()
    for n, size, _, _ in rows:
        if n in priorities:
            size_by_priority[priorities[n]] += size

    remaining = math.floor(sum(size * (rate % 1) for _, size, rate, _ in rows) + 0.5)
    selected = set()
    candidates = sorted(size_by_priority, reverse=True)
    while candidates and size_by_priority[candidates[-1]] <= remaining:
        remaining -= size_by_priority[candidates[-1]]
        selected.add(candidates.pop())
    for slack_factor in (1, 2):
        for priority in reversed(candidates):
            if (
                priority not in selected
                and size_by_priority[priority] <= slack_factor * remaining
            ):
                remaining -= size_by_priority[priority]
                selected.add(priority)
    return {n for n, priority in priorities.items() if priority in selected}


def test_histogram_rounding_matches_full_sort(spark):
    rng = random.Random(0)

    def make_documents(count, *rates):
        return [
            (int(rng.paretovariate(1.2) * 20), rng.choice(rates), rng.random())
            for _ in range(count)
        ]

    groups = {
        "hot": make_documents(30_000, 0.3137, 1.7219),
        "repeated": make_documents(300, 0.4513) + make_documents(1, 0.4513) * 150,
        "nearly all": make_documents(200, 3 - 1e-12),
        "nearly none": make_documents(200, 1 + 1e-12),
        "whole rates": make_documents(20, 0.0, 2.0),
        **{
            f"{count} documents": make_documents(count, rng.random())
            for count in range(1, 150, 4)
        },
        "one too long": make_documents(2_000, 0.3613) + [(200_000, 0.3613, 0.1)],
        "too long only together": make_documents(2_000, 0.3613)
        + [(100, 0.3613, 0.1), (100, 0.3613, 0.3)] * 2_000,
        "many too long": make_documents(500, 0.0113)
        + [(10**6 + n, 0.0013, rng.random() / 9) for n in range(500)],
    }
    groups_with_ids = {
        name: [(n, *row) for n, row in enumerate(rows)] for name, rows in groups.items()
    }
    records = [(name, *row) for name, rows in groups_with_ids.items() for row in rows]
    rates_df = make_df(
        spark, "source string, id long, size long, rate double, draw double", records
    )

    rounded_up_df = with_rounded_up(
        rates_df, rounding_rules(rates_df, "source"), "source"
    ).where("rounded_up")
    expected = [
        (name, n)
        for name, rows in groups_with_ids.items()
        for n in get_expected_rounded_up_ids(rows)
    ]
    assert collect_sorted_rows(rounded_up_df, "source", "id") == sorted(expected)
