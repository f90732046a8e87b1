"""Graph traversal by message passing: shortest distances, nearest seeds and longest paths."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from loadwright.operators.partitioning import broadcast_if_small
from loadwright.operators.skew import allow_skew_split
from loadwright.scratch import snapshot

HOPS_PER_SNAPSHOT = 4


@dataclass(frozen=True)
class PropagationRule:
    """A message-passing rule: `sent` computes an edge's message from `value`, and `best` aggregates the messages.

    Values are tracked per `node` and combination of `keys`. A key that is also a column of `edges` becomes
    a join key, so values propagate only along matching edges.
    """

    edges: DataFrame
    sent: Column
    best: Callable[[Column], Column] = F.min
    keys: Sequence[str] = ()

    @cached_property
    def _joinable_edges(self) -> DataFrame:
        return broadcast_if_small(self.edges)

    def hop(self, frontier: DataFrame) -> DataFrame:
        """Propagate `frontier` exactly one hop and return the aggregated value for each destination node."""
        edge_keys = [key for key in self.keys if key in self.edges.columns]
        next_frontier = (
            self._joinable_edges.join(
                frontier.withColumnRenamed("node", "src"), ["src", *edge_keys]
            )
            .groupBy(*self.keys, "dst")
            .agg(self.best(self.sent).alias("value"))
            .withColumnRenamed("dst", "node")
        )
        # Filter nulls here, or the next join would add the filter to its own copy of the plan and prevent reuse.
        return allow_skew_split(next_frontier, ["node"]).where("node IS NOT NULL")

    def settle(self, seeds: DataFrame, max_hops: int | None = None) -> DataFrame:
        """Propagate `seeds` until convergence or `max_hops`, and return each node's best value.

        Only the frontier is propagated at each hop. The full state is shuffled once per snapshot.
        """
        values = frontier = seeds.select(*self.keys, "node", "value")
        remaining_hops = math.inf if max_hops is None else max_hops
        previous_state = None
        while remaining_hops > HOPS_PER_SNAPSHOT:
            state = snapshot(
                self._advance(values, frontier, HOPS_PER_SNAPSHOT),
                counting=col("unsent"),
            )
            if previous_state:
                previous_state.discard()
            values = state.rows.drop("unsent")
            frontier = state.rows.where("unsent").drop("unsent")
            if not state.count:
                return values
            remaining_hops = remaining_hops - HOPS_PER_SNAPSHOT
            previous_state = state
        return self._advance(values, frontier, remaining_hops).drop("unsent")

    def _advance(self, values: DataFrame, frontier: DataFrame, hops: int) -> DataFrame:
        """Return the best values after `hops` more hops, flagging those improved by the last hop as `unsent`."""
        messages = values.selectExpr("*", "value AS earlier")
        for hop in range(1, hops + 1):
            frontier = self.hop(frontier)
            messages = messages.union(
                frontier.selectExpr("*", "value" if hop < hops else "NULL")
            )
        best_value = self.best(col("value"))
        is_improved = ~best_value.eqNullSafe(self.best(col("earlier")))
        return messages.groupBy(*self.keys, "node").agg(
            best_value.alias("value"), is_improved.alias("unsent")
        )


def compute_shortest_distances(
    origins: DataFrame, edges: DataFrame, max_hops: int | None = None
) -> DataFrame:
    """Return the shortest `distance` from each origin to every other `node` reachable from it.

    The columns of `origins` other than `node` must uniquely identify the origin and are included in the result.
    """
    keys = [name for name in origins.columns if name != "node"]
    reached = PropagationRule(edges, col("value") + 1, keys=keys).settle(
        origins.withColumn("value", lit(0)), max_hops
    )
    return reached.where("value > 0").withColumnRenamed("value", "distance")


def find_nearest_seed(seeds: DataFrame, name_col: str, edges: DataFrame) -> DataFrame:
    """Return each reachable `node` with the `distance` and `name_col` of its nearest seed; ties go to the lowest name.

    Each node stores one value regardless of how many seeds reach it, so the cost is linear in the graph size.
    """
    initial_values = seeds.select(
        "node", struct(lit(0).alias("distance"), name_col).alias("value")
    )
    message = col("value").withField("distance", col("value.distance") + 1)
    return (
        PropagationRule(edges, message).settle(initial_values).select("node", "value.*")
    )


def compute_longest_paths(acyclic_edges: DataFrame) -> DataFrame:
    """Return each `node` that has an incoming edge, with the `length` of the longest path ending at it."""
    seeds = acyclic_edges.selectExpr("dst AS node", "1 AS value").distinct()
    converged = PropagationRule(acyclic_edges, col("value") + 1, F.max).settle(
        allow_skew_split(seeds, ["node"])
    )
    return converged.withColumnRenamed("value", "length")
