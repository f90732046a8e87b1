"""Graph algorithms implemented as joins and aggregations over an edge table (`src`, `dst`).

Adjacency lists are never collected, so a high-degree node is just a hot join key. Iterative algorithms save their
state to the shared checkpoint directory every few hops, which bounds both query plan size and recomputation after
an executor is lost.
"""
