"""Multi-source reachability without materializing a row per (origin, node) pair."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bit_xor,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from loadwright.operators.graph.traversal import HOPS_PER_SNAPSHOT, PropagationRule
from loadwright.operators.skew import lookup_join
from loadwright.scratch import snapshot

BLOCK_SIZE = 64
# Each snapshot holds only new visits. In deep graphs, snapshots are merged periodically to keep query plans small.
SNAPSHOTS_PER_MERGE = 8


@dataclass(frozen=True)
class MultiSourceBFS:
    """Multi-source breadth-first search (Then et al., 2014).

    Origins are packed into blocks of 64, each stored as a bigint bitmask. Where their paths converge, such as
    downstream of a hub or in a large cycle, they share a single row. In each row of `arrivals`, the bitmask `value`
    identifies the origins in `block` whose shortest path to `node` has length `distance`.
    """

    origins: DataFrame
    arrivals: DataFrame

    @classmethod
    def search(
        cls, origins: DataFrame, edges: DataFrame, round_trips: bool = False
    ) -> MultiSourceBFS:
        """Traverse `edges` from each `node` in `origins` until no new nodes are reached.

        If `round_trips` is true, an origin on a cycle is also reported as reaching itself.
        """
        indexed_origins = snapshot(
            origins.withColumn("_origin", monotonically_increasing_id())
        ).rows
        frontier = indexed_origins.selectExpr(
            f"_origin div {BLOCK_SIZE} AS block",
            "node",
            f"shiftleft(1L, int(_origin % {BLOCK_SIZE})) AS value",
        )
        rule = PropagationRule(edges, col("value"), bit_or, ["block"])
        visited = frontier.where(lit(not round_trips)).withColumn("distance", lit(0))
        depth = 0
        while True:
            is_last_hop = col("hop") == HOPS_PER_SNAPSHOT
            # Finished blocks get no more updates, so exclude their visited rows from the shuffle.
            active_blocks = snapshot(frontier.select("block").distinct()).rows
            active_visited = visited.join(active_blocks, "block", "left_semi")
            discovered = snapshot(
                _expand_frontier(rule, active_visited, frontier), counting=is_last_hop
            )
            visited = visited.union(
                discovered.rows.withColumn("hop", col("hop") + depth)
            )
            if not discovered.count:
                return cls(indexed_origins.drop("node"), visited.where("distance > 0"))
            frontier = discovered.rows.where(is_last_hop).drop("hop")
            depth = depth + HOPS_PER_SNAPSHOT
            if depth % (SNAPSHOTS_PER_MERGE * HOPS_PER_SNAPSHOT) == 0:
                visited = snapshot(visited).rows

    def per_origin(self, packed_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Explode the `block` and `value` bitmasks into one row per origin, with `columns` and the origin's columns.

        This multiplies the row count, so filter or aggregate `arrivals` first.
        """
        set_bits_sql = (
            f"filter(sequence(0, {BLOCK_SIZE - 1}), bit -> getbit(value, bit) = 1)"
        )
        return (
            packed_df.withColumn("_bit", explode(F.expr(set_bits_sql)))
            .selectExpr(f"block * {BLOCK_SIZE} + _bit AS _origin", *columns)
            .join(self.origins, "_origin")
            .drop("_origin")
        )

    def distances_of(self, pairs: DataFrame, key: str) -> DataFrame:
        """Return the (origin `key`, `node`) pairs where the node is reachable from the origin, with the `distance`."""
        indexed_pairs = pairs.join(self.origins.select(key, "_origin"), key)
        return (
            indexed_pairs.withColumn("block", F.expr(f"_origin div {BLOCK_SIZE}"))
            .join(self.arrivals, ["block", "node"])
            .where(f"getbit(value, int(_origin % {BLOCK_SIZE})) = 1")
            .select(*pairs.columns, "distance")
        )


def group_by_successors(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Map each `node` that has successors to a `leader`: the lowest ID in `nodes` with the same successor set.

    With round trips included, such nodes reach the same nodes at the same distances, so one search covers the group.
    Successor sets are compared by a 128-bit hash, which requires `edges` to be deduplicated.
    """
    outgoing = edges.withColumnRenamed("src", "node").join(nodes, "node", "left_semi")
    hash_exprs = {
        f"half_{seed}": bit_xor(xxhash64(lit(seed), "dst")) for seed in range(2)
    }
    hashed_df = outgoing.groupBy("node").agg(
        *(expr.alias(name) for name, expr in hash_exprs.items())
    )
    leaders = hashed_df.groupBy(*hash_exprs).agg(F.min("node").alias("leader"))
    return lookup_join(hashed_df, leaders, list(hash_exprs)).select("node", "leader")


def _expand_frontier(
    rule: PropagationRule, visited: DataFrame, frontier: DataFrame
) -> DataFrame:
    """Advance `HOPS_PER_SNAPSHOT` hops and return, per hop, the origins that reach each node for the first time."""
    hops = range(1, HOPS_PER_SNAPSHOT + 1)
    messages = visited.selectExpr("block", "node", "value", "0 AS hop")
    for hop in hops:
        frontier = rule.hop(frontier)
        messages = messages.union(frontier.withColumn("hop", lit(hop)))
    hop_exprs = [
        f"struct(bit_or(if(hop = {n}, value, 0)) & ~bit_or(if(hop < {n}, value, 0)), {n})"
        for n in hops
    ]
    return (
        messages.groupBy("block", "node")
        .agg(F.expr(f"array({', '.join(hop_exprs)}) AS new"))
        .selectExpr("block", "node", "inline(new) AS (value, hop)")
        .where("value != 0")
    )
