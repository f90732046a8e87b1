"""Round sampling rates to integer copy counts while preserving each group's expected token total.

Independent Bernoulli sampling would miss a small group's target by a wide margin. Instead, documents are rounded up
in random priority order while they fit in the group's token budget (`debt`). This needs no global sort: a histogram
of the priorities locates the bin where the budget runs out, and only documents near that boundary are sorted.

A document that exceeds the remaining budget is skipped, and the process repeats on those that still fit until none
do. One final document may then overshoot the target, provided the overshoot is no larger than the remaining shortfall.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    floor,
    lit,
    log,
    log1p,
    signum,
    sort_array,
    struct,
    try_divide,
    when,
)

from loadwright.scratch import snapshot

# Number of documents past the cutoff that each pass tries individually. Saves passes without affecting the result.
RESERVE_CANDIDATES = 64
# Bins start at this distance from priority 1 and widen outwards by 1/16 each, giving about 600 bins.
MIN_BIN_DISTANCE = 1e-6
BIN_GROWTH = 1 / 16


def rounding_rules(rated: DataFrame, group: str) -> DataFrame:
    """Compute which rates to round up: per group, one priority `cutoff` row and one row per priority `picked` past it.

    `rated` must have a positive `size`, a `rate` and a `draw` strictly between 0 and 1. Rows in a group with equal
    priority are rounded the same way.
    """
    fractional_tokens = (col("size") * (col("rate") % 1)).alias("owed")
    prioritized = rated.select(
        group, "size", fractional_tokens, _pareto_priority().alias("priority")
    ).where("priority IS NOT NULL")
    binned = snapshot(
        prioritized.withColumn("bin", _priority_bin(col("priority")))
    ).rows
    budgets = snapshot(
        binned.groupBy(group).agg(F.round(F.sum("owed")).cast("long").alias("debt"))
    ).rows
    candidates = binned.join(budgets, group)

    pass_outcome = _run_rounding_pass(candidates, group)
    rules = pass_outcome.select(group, "cutoff")
    past_cutoff = candidates.join(rules, group).where("priority > cutoff")
    pending = past_cutoff.groupBy(group, "debt", "bin", "priority").agg(
        F.sum("size").alias("size")
    )
    while True:
        evaluated = snapshot(
            _apply_pass_outcome(pending, pass_outcome, group),
            counting=expr("NOT taken AND size <= debt"),
        )
        selected = evaluated.rows.where("taken").select(
            group, col("priority").alias("picked")
        )
        rules = rules.unionByName(selected, allowMissingColumns=True)
        pending = evaluated.rows.where("NOT taken")
        if not evaluated.count:
            overshoot_rules = pending.groupBy(group).agg(
                F.min("priority").alias("picked")
            )
            return rules.unionByName(overshoot_rules, allowMissingColumns=True)
        pass_outcome = _run_rounding_pass(pending.where("size <= debt"), group)


def with_rounded_up(rated: DataFrame, rules: DataFrame, group: str) -> DataFrame:
    """Add a `rounded_up` flag by applying the output of `rounding_rules` to rows with a `rate` and a `draw`."""
    cutoffs = rules.where("cutoff IS NOT NULL").select(group, "cutoff")
    selected = rules.where("picked IS NOT NULL").select(
        group, "picked", col("picked").alias("priority")
    )
    prioritized = rated.withColumn("priority", _pareto_priority()).join(
        cutoffs, group, "left"
    )
    is_rounded_up = expr("(priority <= cutoff) IS TRUE OR picked IS NOT NULL")
    return prioritized.join(selected, [group, "priority"], "left").select(
        *rated.columns, is_rounded_up.alias("rounded_up")
    )


def _run_rounding_pass(candidates: DataFrame, group: str) -> DataFrame:
    """Run one selection pass against each group's token budget (`debt`).

    Returns the `cutoff` up to which all candidates fit, the reserve candidates `picked` past it, and the remaining
    budget as `gap`.
    """
    boundary_rows = candidates.join(
        snapshot(_find_boundary_bins(candidates, group)).rows, [group, "bin"]
    )
    priority_totals = boundary_rows.groupBy(
        group, "unspent", "settled", "priority"
    ).agg(F.sum("size").alias("size"))

    priority_window = Window.partitionBy(group).orderBy("priority")
    fits_budget = col("gap") >= 0
    with_gap = priority_totals.withColumn(
        "gap", col("unspent") - F.sum("size").over(priority_window)
    )
    ranked = with_gap.withColumn(
        "place", F.sum((~fits_budget).cast("int")).over(priority_window)
    )
    reserve_candidate = when(
        col("place").between(1, RESERVE_CANDIDATES), struct("priority", "size")
    )
    gap_at_cutoff = F.min(when(fits_budget, col("gap")).otherwise(col("unspent")))
    pass_outcome = ranked.groupBy(group).agg(
        F.max(when(fits_budget, col("priority")).otherwise(col("settled"))).alias(
            "cutoff"
        ),
        _fill_gap_greedily(
            sort_array(collect_list(reserve_candidate)), gap_at_cutoff
        ).alias("closing"),
    )
    return snapshot(pass_outcome.select(group, "cutoff", "closing.*")).rows


def _apply_pass_outcome(
    pending: DataFrame, pass_outcome: DataFrame, group: str
) -> DataFrame:
    """Flag selected rows as `taken`, update `debt`, and drop unselected rows too large to fit or to overshoot it."""
    is_selected = expr(
        "(size <= debt AND (priority <= cutoff OR array_contains(picked, priority))) IS TRUE"
    )
    evaluated = pending.join(pass_outcome, group, "left").select(
        group,
        "bin",
        "priority",
        "size",
        is_selected.alias("taken"),
        coalesce("gap", "debt").alias("debt"),
    )
    return evaluated.where("taken OR size <= 2 * debt")


def _pareto_priority() -> Column:
    """Return the Pareto sampling priority (Rosén, 1997).

    Selecting in this order rounds a document up with probability close to the fractional part of its rate.
    """
    fraction, draw = col("rate") % 1, col("draw")
    return try_divide(draw * (1 - fraction), (1 - draw) * fraction)


def _priority_bin(priority: Column) -> Column:
    """Map a priority to a histogram bin, with the narrowest bins around priority 1.

    For n documents, the budget runs out within about 1 / sqrt(n) of priority 1, so the boundary bin holds fewer than
    sqrt(n) documents.
    """
    distance = log(priority) / MIN_BIN_DISTANCE
    return floor(signum(distance) * log1p(F.abs(distance)) / BIN_GROWTH)


def _find_boundary_bins(candidates: DataFrame, group: str) -> DataFrame:
    """Return the last bin that each group's budget reaches, plus the following bins that hold reserve candidates.

    Each row includes the maximum priority before these bins (`settled`) and the budget left at that point (`unspent`).
    """
    totals = F.sum("size").alias("size"), count("*").alias("documents")
    bins = candidates.groupBy(group, "debt", "bin").agg(
        *totals, F.max("priority").alias("priority")
    )
    group_window = Window.partitionBy(group)

    def aggregate_preceding_bins(agg_expr: Column) -> Column:
        return coalesce(
            agg_expr.over(
                group_window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
            ),
            lit(0),
        )

    remaining_budget = col("debt") - aggregate_preceding_bins(F.sum("size"))
    bins_with_budget = bins.withColumns(
        {
            "unspent": remaining_budget,
            "settled": aggregate_preceding_bins(F.max("priority")),
        }
    )
    is_reached = col("unspent") >= 0
    annotated_bins = bins_with_budget.withColumns(
        {
            "last_reached": F.min(when(is_reached, struct("unspent", "settled"))).over(
                group_window
            ),
            "waiting": aggregate_preceding_bins(
                F.sum(when(~is_reached, col("documents")))
            ),
        }
    )
    is_boundary = (col("unspent") <= col("last_reached.unspent")) & (
        col("waiting") < RESERVE_CANDIDATES
    )
    return annotated_bins.where(is_boundary).select(group, "bin", "last_reached.*")


def _fill_gap_greedily(candidates: Column, gap: Column) -> Column:
    """Select each candidate that fits, in order, and return the `picked` priorities and the remaining `gap`."""

    def select_if_fits(acc: Column, candidate: Column) -> Column:
        selected = array_append(acc["picked"], candidate["priority"])
        updated_acc = struct(
            (acc["gap"] - candidate["size"]).alias("gap"), selected.alias("picked")
        )
        return when(candidate["size"] <= acc["gap"], updated_acc).otherwise(acc)

    return aggregate(
        candidates,
        struct(gap.alias("gap"), array().cast("array<double>").alias("picked")),
        select_if_fits,
    )
