"""Test that triangle algorithms shuffle only edges, since a dense graph has far more triangles than edges."""

from itertools import combinations

import numpy as np
import pytest

from pairloom.graph import neighborhoods
from pairloom.graph.messages import Graph
from tests import brute_force
from tests.frames import by_pair, make_links, get_operator_metrics

NODES = range(150)


@pytest.fixture(scope="module")
def weights():
    rng = np.random.default_rng(0)
    return {
        pair: rng.integers(1, 30) / 30
        for pair in combinations(NODES, 2)
        if rng.random() < 0.8
    }


def test_prune_indirect_links_does_not_shuffle_triangles(
    spark, like_a_cluster, weights
):
    matrix = brute_force.symmetric_matrix(NODES, weights)
    expected = {
        (x, y): w
        for (x, y), w in weights.items()
        if w >= 0.75 * np.minimum(matrix[x], matrix[y]).max()
    }
    pruned_df = neighborhoods.prune_indirect_links(
        make_links(spark, weights), "w", 0.25
    )
    assert by_pair(pruned_df) == expected
    assert sum(
        get_operator_metrics(pruned_df, "Exchange", "shuffleRecordsWritten")
    ) < 10 * len(weights)


def test_triangle_count_does_not_shuffle_adjacency_lists(
    spark, like_a_cluster, weights
):
    adjacency = (brute_force.symmetric_matrix(NODES, weights) > 0).astype(int)
    counts_df = neighborhoods.triangles(Graph.of(make_links(spark, weights)))
    assert [row.triangles for row in sorted(counts_df.collect())] == list(
        np.diag(adjacency @ adjacency @ adjacency) // 2
    )
    assert sum(get_operator_metrics(counts_df, "Exchange", "dataSize")) < 300 * len(
        weights
    )


def test_null_weight_link_is_retained_and_does_not_prune_other_links(spark):
    weights = {
        (1, 2): None,
        (2, 3): 1.0,
        (1, 3): 0.1,
        (4, 5): float("nan"),
        (5, 6): 1.0,
        (4, 6): 0.1,
    }
    assert set(weights) - set(
        by_pair(
            neighborhoods.prune_indirect_links(make_links(spark, weights), "w", 0.1)
        )
    ) == {(4, 6)}
    assert neighborhoods.prune_indirect_links(make_links(spark, {}), "w", 0.1).isEmpty()
