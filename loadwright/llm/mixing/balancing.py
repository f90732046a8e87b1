"""Entropy balancing (Hainmueller, 2012): find the sampling rates closest to a prior that meet every token target.

Minimizing the token-weighted relative entropy of the rates, subject to the targets and to a cap, gives

    rate = min(cap, prior * exp(sum of the multipliers of the document's groups)).

The Lagrange multipliers minimize the convex dual. For each group, the gradient is the expected token count minus the
target, and the curvature is the expected token count from rates below the cap. Groups within a margin are disjoint,
so their Hessian is diagonal and a Newton step for all of them takes one aggregation and one join. Margins are updated
one at a time. Multipliers are never collected to the driver, so the number of groups is unbounded.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, least, lit, log1p, try_divide, when

from loadwright.errors import SpecError
from loadwright.operators.skew import lookup_join
from loadwright.scratch import snapshot

TOLERANCE = 1e-6
MAX_ITERATIONS = 100


def balance_sampling_rates(
    cells: DataFrame,
    targets: Mapping[str, DataFrame],
    cap: float,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Add a sampling `rate` to `cells`, which must have a positive `size` and `prior` and one column per margin.

    `targets` maps each margin to a DataFrame with that margin's column and a `target`. Groups without a target are
    unconstrained, and targets with no matching cell are ignored. Raises `SpecError` if the rates do not converge,
    as happens when the targets conflict with each other or with the cap.
    """
    rate = least(col("prior") * exp("tilt"), lit(cap))
    state = snapshot(cells.withColumn("tilt", lit(0.0)))
    for _ in range(max_iterations):
        unmet_count = 0
        for margin, margin_targets in targets.items():
            steps = _compute_newton_steps(
                state.rows.withColumn("rate", rate), margin, margin_targets, cap
            )
            cells_with_steps = lookup_join(
                state.rows.drop("unmet"), steps, [margin], "left"
            )
            updated_cells = cells_with_steps.withColumn(
                "tilt", expr("tilt + coalesce(step, 0)")
            ).drop("step")
            previous_state = state
            state = snapshot(updated_cells, counting=col("unmet"))
            previous_state.discard()
            unmet_count += state.count
        if not unmet_count:
            return state.rows.select(*cells.columns, rate.alias("rate"))
    raise SpecError(
        f"the targets are still not met after {max_iterations} iterations; can they be, within the cap?"
    )


def _compute_newton_steps(
    cells: DataFrame, margin: str, margin_targets: DataFrame, cap: float
) -> DataFrame:
    cell_tokens = col("size") * col("rate")
    group_tokens = col("taken")
    target = col("target")
    uncapped_tokens = when(col("rate") < cap, cell_tokens)
    group_totals = cells.groupBy(margin).agg(
        F.sum(cell_tokens).alias("taken"), F.sum(uncapped_tokens).alias("free")
    )
    newton_step = try_divide(
        target - group_tokens,
        when(col("free") > 0, col("free")).otherwise(group_tokens),
    )
    log_step = when(target > 0, _to_log_step(newton_step)).otherwise(float("-inf"))
    is_unmet = F.abs(target - group_tokens) > TOLERANCE * target
    return group_totals.join(margin_targets, margin).select(
        margin, log_step.alias("step"), is_unmet.alias("unmet")
    )


def _to_log_step(step: Column) -> Column:
    """Convert a relative Newton step on exp(multiplier) to an additive step on the multiplier.

    Expected tokens are linear in exp(multiplier) until a rate reaches the cap. A step that would make that factor
    zero or negative divides it by e instead.
    """
    return when(step > -1, log1p(step)).otherwise(-1.0)
