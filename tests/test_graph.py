"""Tests for graph algorithms on adversarial inputs: long chains, hubs, tied weights and even-length cycles."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from pairloom.columns import NODE
from pairloom.graph import (
    communities,
    connectivity,
    cores,
    messages,
    neighborhoods,
    pagerank,
    paths,
)
from pairloom.graph.messages import Graph
from tests import brute_force
from tests.frames import by_pair, make_links, get_operator_metrics

WHEEL_GRAPH = dict.fromkeys(
    [*((0, rim) for rim in range(1, 31)), *pairwise(range(1, 31)), (1, 30)], 1.0
)


def make_graph(spark, weights):
    return Graph.of(make_links(spark, weights), F.col("w"))


def test_connected_components_of_long_chains(spark):
    links = make_links(
        spark,
        dict.fromkeys([*pairwise(range(3000)), *pairwise(range(3000, 3010))], 1.0),
    )
    components = connectivity.connected_components(spark.range(3011).toDF(NODE), links)
    component_counts = components.groupBy("component_id", "component_size").count()
    assert sorted(component_counts.collect()) == [
        (0, 3000, 3000),
        (3000, 10, 10),
        (3010, 1, 1),
    ]


def test_spanning_forest_with_ties_and_one_deep_tree(spark):
    increasing_chain = {(node, node + 1): float(node) for node in range(100, 400)}
    weights = WHEEL_GRAPH | increasing_chain | {(100, 400): 0.5, (5, 100): 0.5}
    expected = brute_force.spanning_forest(
        sorted(weights, key=lambda pair: (-weights[pair], pair))
    )
    assert sorted(
        by_pair(connectivity.maximum_spanning_forest(make_links(spark, weights), "w"))
    ) == sorted(expected)


def test_split_hub_receives_messages_from_all_neighbors(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(messages, "HUB_DEGREE", 7)
    weights = WHEEL_GRAPH | {(30, 31): 1.0, (31, 32): 1.0}
    graph = make_graph(spark, weights)
    assert [row[NODE] for row in graph.hubs.table.collect()] == [0]
    assert dict(
        cores.core_numbers(graph).drop("degree").collect()
    ) == brute_force.core_numbers(weights)
    assert [
        row.triangles for row in sorted(neighborhoods.triangles(graph).collect())
    ] == [30, *[2] * 30, 0, 0]


@pytest.mark.parametrize("hub_degree", [7, 100], ids=["a split hub", "no hub"])
def test_message_passing_does_not_broadcast_edges_or_node_state(
    spark, monkeypatch, hub_degree
):
    monkeypatch.setattr(messages, "HUB_DEGREE", hub_degree)
    graph = make_graph(spark, WHEEL_GRAPH)
    state = graph.nodes.select(NODE, F.col(NODE).alias("largest"))
    for _ in range(2):
        state = (
            graph.send(state)
            .groupBy(messages.receiver())
            .agg(F.max("largest").alias("largest"))
        )
    assert dict(state.collect()) == dict.fromkeys(range(31), 30)
    assert (
        max(
            get_operator_metrics(state, "BroadcastExchange", "numOutputRows"), default=0
        )
        == graph.hubs.count
    )


def test_pagerank_converges_on_bipartite_graph(spark):
    weights = {(0, leaf): float(leaf**3) for leaf in range(1, 20)} | dict.fromkeys(
        pairwise(range(20, 40)), 1.0
    )
    matrix = brute_force.symmetric_matrix(range(40), weights)
    expected = np.linalg.solve(
        np.eye(40) - 0.85 * matrix / matrix.sum(axis=0), np.full(40, 0.15 / 40)
    )
    actual = [
        row.pagerank
        for row in sorted(pagerank.pagerank(make_graph(spark, weights)).collect())
    ]
    assert np.abs(actual - expected).sum() < 1e-8


def test_min_hops_and_min_distance_can_use_different_paths(spark):
    weights = dict.fromkeys(pairwise(range(13)), 0.5) | {
        (0, 12): 9.0,
        (12, 13): 0.0,
        (20, 21): 1.0,
    }
    actual = by_pair(paths.shortest_path_distances(make_graph(spark, weights), [0]))
    assert (actual[0, 0], actual[0, 12], actual[0, 13], len(actual)) == (
        (0, 0),
        (1, 6),
        (2, 6),
        14,
    )


def adversarial_community_graphs():
    rng = random.Random(4)
    return {
        "ever heavier chain": {(node, node + 1): 100.0 + node for node in range(60)},
        "no structure": {
            pair: 1.0 for pair in combinations(range(80), 2) if rng.random() < 0.1
        },
    }


@pytest.mark.parametrize("shape", adversarial_community_graphs())
def test_community_modularity_is_close_to_greedy_baseline(spark, shape):
    weights = adversarial_community_graphs()[shape]
    assignments = sorted(
        communities.detect_communities(make_graph(spark, weights)).collect()
    )
    matrix = brute_force.symmetric_matrix([row[NODE] for row in assignments], weights)
    modularity = brute_force.modularity(
        matrix, [row.community_id for row in assignments]
    )
    assert modularity > brute_force.greedy_modularity(matrix) - 0.05


def test_communities_do_not_depend_on_partitioning(spark, request):
    baseline = sorted(
        communities.detect_communities(make_graph(spark, WHEEL_GRAPH)).collect()
    )
    request.getfixturevalue("like_a_cluster")
    assert (
        sorted(
            communities.detect_communities(
                make_graph(spark, dict(reversed(WHEEL_GRAPH.items())))
            ).collect()
        )
        == baseline
    )
