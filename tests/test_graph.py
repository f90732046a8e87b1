"""Tests for the graph algorithms against brute-force reference implementations."""

import random
from collections import defaultdict

import pytest

from loadwright.jobs.lineage.reach import compute_blast_radius
from loadwright.operators.graph.components import (
    connected_components,
    strong_components,
)
from loadwright.operators.graph.reach import MultiSourceBFS, group_by_successors
from loadwright.operators.graph.traversal import (
    compute_shortest_distances,
    compute_longest_paths,
    find_nearest_seed,
)
from loadwright.scratch import snapshot
from loadwright.session import scoped_settings
from tests.support import get_executed_plan, make_df, collect_sorted_rows


def make_random_edges(seed, num_nodes, num_edges):
    rng = random.Random(seed)
    return sorted(
        {(rng.randrange(num_nodes), rng.randrange(num_nodes)) for _ in range(num_edges)}
    )


def make_chain_edges(first, last):
    return [(n, n + 1) for n in range(first, last)]


def make_edges_df(spark, edges):
    return make_df(spark, "src bigint, dst bigint", edges)


def search(edges, origin):
    distances, frontier = {origin: 0}, {origin}
    while frontier:
        depth = distances[next(iter(frontier))] + 1
        frontier = {
            dst for src, dst in edges if src in frontier and dst not in distances
        }
        distances |= dict.fromkeys(frontier, depth)
    return distances


def find_strongly_connected_components(edges):
    reachable = {node: search(edges, node) for edge in edges for node in edge}
    components = {
        frozenset(other for other in reachable[node] if node in reachable[other])
        for node in reachable
    }
    return {component for component in components if len(component) > 1}


def group_nodes_by_label(labels_df):
    rows = labels_df.collect()
    nodes_by_label = defaultdict(set)
    for row in rows:
        nodes_by_label[repr(row.label)].add(row.node)
    assert len(rows) == len({row.node for row in rows})
    return set(map(frozenset, nodes_by_label.values()))


CYCLIC_GRAPH_EDGES = (
    make_random_edges(1, 40, 55) + make_chain_edges(39, 52) + [(52, 44)]
)


@pytest.mark.parametrize("max_hops", [1, 4, 6, None])
def test_shortest_distances_match_reference_bfs(spark, max_hops):
    origins_df = spark.range(0, 53, 3).selectExpr("id AS origin", "id AS node")
    expected = [
        (origin, node, distance)
        for origin in range(0, 53, 3)
        for node, distance in search(CYCLIC_GRAPH_EDGES, origin).items()
        if 0 < distance <= (max_hops or len(CYCLIC_GRAPH_EDGES))
    ]
    assert collect_sorted_rows(
        compute_shortest_distances(
            origins_df, make_edges_df(spark, CYCLIC_GRAPH_EDGES), max_hops
        )
    ) == sorted(expected)


def test_bfs_shares_rows_downstream_of_hub_and_expands_them_per_origin(spark):
    edges = CYCLIC_GRAPH_EDGES + [(n, 39) for n in range(100, 250)]
    origins_df = spark.range(250, numPartitions=2).selectExpr(
        "id AS origin", "id AS node"
    )
    expected = [
        (origin, *entry)
        for origin in range(250)
        for entry in search(edges, origin).items()
        if entry[1]
    ]
    bfs = MultiSourceBFS.search(origins_df, make_edges_df(spark, edges))
    distances_df = bfs.per_origin(bfs.arrivals, ["node", "distance"])
    assert collect_sorted_rows(distances_df, "origin", "node", "distance") == sorted(
        expected
    )
    assert bfs.arrivals.count() < len(expected) / 4


def test_bfs_has_no_depth_limit_and_terminates_on_long_cycle(spark):
    bfs = MultiSourceBFS.search(
        spark.range(1).selectExpr("id AS node"),
        make_edges_df(spark, make_chain_edges(0, 37) + [(37, 2)]),
    )
    assert collect_sorted_rows(bfs.arrivals, "node", "distance") == [
        (n, n) for n in range(1, 38)
    ]


def test_nodes_with_same_successors_share_one_representative(spark):
    edges = [(n, hub) for n in range(200) for hub in (500, 501)] + [
        (200, 500),
        (201, 501),
        (202, 501),
        (500, 0),
    ]
    representatives_df = group_by_successors(
        spark.range(204).toDF("node"), make_edges_df(spark, edges)
    )
    assert collect_sorted_rows(representatives_df) == [
        *((n, 0) for n in range(200)),
        (200, 200),
        (201, 201),
        (202, 201),
    ]


def test_blast_radius_counts_jobs_sharing_a_traversal_but_excludes_self(spark):
    adjacency = {
        "a": "h",
        "b": "h",
        "c": "h",
        "h": "ib",
        "i": "j",
        "j": "a",
        "s": "s",
        "t": "s",
        "z": "",
    }
    rows = [
        (name, name not in "hij", "report" if name in "aj" else None, list(successors))
        for name, successors in adjacency.items()
    ]
    assets_df = make_df(
        spark,
        "asset_id string, is_job boolean, asset_group string, downstream_ids array<string>",
        rows,
    )
    assert collect_sorted_rows(compute_blast_radius(assets_df)) == [
        ("a", 4, 0, 1, 3),
        ("b", 4, 1, 2, 4),
        ("c", 5, 1, 2, 4),
        ("s", 0, 0, 0, 0),
        ("t", 1, 0, 0, 1),
        ("z", 0, 0, 0, 0),
    ]


@pytest.mark.parametrize("broadcast_limit", ["10m", -1])
def test_every_hop_is_computed_once(spark, broadcast_limit):
    edges_df = snapshot(make_edges_df(spark, CYCLIC_GRAPH_EDGES)).rows
    origins_df = spark.range(53).selectExpr("id AS origin", "id AS node")
    with scoped_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        assert (
            get_executed_plan(
                compute_shortest_distances(snapshot(origins_df).rows, edges_df, 4)
            ).count("Join ")
            == 4
        )


def test_nearest_seed_breaks_ties_by_smallest_label(spark):
    seeds = {39: "b", 5: "a", 17: "c", 45: "d", 99: "alone"}
    expected = {}
    for seed, name in seeds.items():
        for node, distance in search(CYCLIC_GRAPH_EDGES, seed).items():
            expected[node] = min(expected.get(node, (distance, name)), (distance, name))
    nearest_df = find_nearest_seed(
        make_df(spark, "node bigint, name string", seeds.items()),
        "name",
        make_edges_df(spark, CYCLIC_GRAPH_EDGES),
    )
    assert collect_sorted_rows(nearest_df) == sorted(
        (node, *value) for node, value in expected.items()
    )


def test_longest_paths_ignore_shortcut_edges(spark):
    edges = make_chain_edges(0, 11) + [(0, 11), (0, 6), (5, 10), (20, 11)]
    assert collect_sorted_rows(compute_longest_paths(make_edges_df(spark, edges))) == [
        (n, n) for n in range(1, 12)
    ]


def test_connected_components_of_sparse_graph(spark):
    edges = make_random_edges(2, 120, 80)
    undirected_edges = edges + [edge[::-1] for edge in edges]
    assert group_nodes_by_label(
        connected_components(make_edges_df(spark, edges))
    ) == find_strongly_connected_components(undirected_edges)


def test_connected_components_of_long_chain_and_star(spark):
    edges = (
        make_chain_edges(0, 2000)
        + [(3000, n) for n in range(3000, 4000)]
        + [(5000, 5000)]
    )
    expected = {frozenset(range(2001)), frozenset(range(3000, 4000))}
    assert (
        group_nodes_by_label(connected_components(make_edges_df(spark, edges)))
        == expected
    )


@pytest.mark.parametrize(
    "edges",
    [
        CYCLIC_GRAPH_EDGES,
        make_chain_edges(0, 17) + [(n + 1, n) for n in range(0, 17, 3)],
        make_chain_edges(0, 25),
        [],
    ],
    ids=["tangle", "cycles in a row", "no cycle", "no edges"],
)
def test_strongly_connected_components_match_reference(spark, edges):
    assert group_nodes_by_label(
        strong_components(make_edges_df(spark, edges))
    ) == find_strongly_connected_components(edges)
