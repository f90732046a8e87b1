"""Derive per-group token targets from group weights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, least, lit, try_divide, when

from loadwright.operators.ordering import OrderedGroups
from loadwright.scratch import snapshot


def assign_cyclic_weights(groups: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Add a `weight` to each `group` by cycling through `pattern` in group order, with nulls last."""
    ordered = OrderedGroups.of(
        groups.withColumn("_is_null", isnull("group")), [], ["_is_null", "group"]
    )
    numbered = ordered.with_running_total("_number", lit(1)).rows
    weight = lit(list(pattern))[((col("_number") - 1) % len(pattern)).cast("int")]
    return numbered.select(*groups.columns, weight.alias("weight"))


def compute_capped_targets(
    groups: DataFrame, share: float = 1.0, max_epochs: float = 3
) -> DataFrame:
    """Add a `target` to `groups`, allocating `share` of their total `size` in proportion to `weight`.

    Each target is capped at `max_epochs` times its group's size, and the excess is redistributed by weight until no
    target exceeds its cap (water-filling). If every group is capped, the targets sum to less than requested.
    """
    materialized_groups = snapshot(groups).rows
    cap = max_epochs * col("size")
    weight = col("weight")
    scale = 0.0
    while True:
        is_capped = cap <= scale * weight
        remaining_budget = share * F.sum("size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_scale = materialized_groups.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return materialized_groups.withColumn("target", least(cap, scale * weight))
        scale = next_scale
