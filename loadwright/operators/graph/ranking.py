"""PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from loadwright.operators.partitioning import broadcast_if_small
from loadwright.operators.skew import lookup_join
from loadwright.scratch import snapshot

ITERATIONS_PER_SNAPSHOT = 5


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return each `node` and its unnormalized `score`, initialized to 1. Dangling nodes do not redistribute rank."""
    out_degrees = edges.groupBy("src").agg(count("*").alias("degree"))
    # A self-loop with a null contribution keeps every node in the aggregation without an outer join.
    weighted_edges = lookup_join(edges, out_degrees, ["src"]).union(
        nodes.selectExpr("node", "node", "NULL")
    )
    weighted_edges = broadcast_if_small(snapshot(weighted_edges).rows)
    contribution_sum = coalesce(F.sum(col("score") / col("degree")), lit(0.0))
    new_score = round(1 - damping, 15) + damping * contribution_sum

    scores = nodes.selectExpr("node AS src", "1D AS score")
    previous_state = None
    for iteration in range(1, iterations + 1):
        scores = (
            lookup_join(weighted_edges, scores, ["src"])
            .groupBy("dst")
            .agg(new_score)
            .toDF("src", "score")
        )
        if iteration % ITERATIONS_PER_SNAPSHOT == 0 and iteration < iterations:
            state = snapshot(scores)
            if previous_state:
                previous_state.discard()
            scores, previous_state = state.rows, state
    return scores.withColumnRenamed("src", "node")
