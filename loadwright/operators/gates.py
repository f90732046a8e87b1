"""Data quality gates: threshold checks that block downstream processing on failure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnan, when

from loadwright.errors import QualityGateError

PASSED = "passed"


def evaluate_gate(metric: Column, comparison: Column, threshold: Column) -> Column:
    """Evaluate `metric <comparison> threshold` and return `no_metric`, `bad_rule`, `passed` or `failed`.

    The comparison must be exactly `<`, `>` or `=`. NaN is treated as missing because Spark orders it above
    every number, so it would otherwise pass any lower bound.
    """
    meets_threshold = (
        when(comparison == "<", metric < threshold)
        .when(comparison == ">", metric > threshold)
        .when(comparison == "=", metric == threshold)
    )
    return (
        when(metric.isNull() | isnan(metric), "no_metric")
        .when(meets_threshold.isNull() | isnan(threshold), "bad_rule")
        .when(meets_threshold, PASSED)
        .otherwise("failed")
    )


def require_passed(gate_results: DataFrame) -> None:
    """Raise `QualityGateError` unless `passed` is true in every row of `gate_results`."""
    first_failure = gate_results.where("passed IS NOT TRUE").first()
    if first_failure:
        raise QualityGateError(f"a quality gate failed: {first_failure.asDict()}")
