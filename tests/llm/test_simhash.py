"""Test that BK-trees and sharding find exactly the same links as a brute-force fingerprint comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pairloom.graph.stars import component_roots
from pairloom.llm import bk_trees, simhash
from pairloom.workspace import create_small_table
from tests.frames import get_physical_plan
from tests.llm import brute_force
from tests.llm.corpus import make_documents, generate_text


def clustered_fingerprints():
    """Return signed fingerprints: a dense cluster, a long chain with 3-bit steps, and unrelated random values."""
    rng = random.Random(7)
    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for _ in range(40):
        chain.append(chain[-1] ^ sum(1 << bit for bit in rng.sample(range(64), 3)))
    cluster = {
        centre ^ sum(1 << bit for bit in rng.sample(range(40, 64), rng.randint(2, 7)))
        for _ in range(300)
    }
    return np.array(
        [*cluster, *chain, *(rng.getrandbits(64) for _ in range(100))], np.uint64
    ).view(np.int64)


def test_build_trees_satisfies_bk_tree_invariant():
    values = clustered_fingerprints()
    parents = bk_trees.build_trees(values, np.zeros(len(values), int))
    edges = [
        (parent, bk_trees.hamming(values[node], values[parent]))
        for node, parent in enumerate(parents)
    ]
    assert len(set(edges)) == len(edges)
    for node in range(1, len(values)):
        ancestor = node
        while ancestor:
            ancestor, distance = edges[ancestor]
            assert bk_trees.hamming(values[node], values[ancestor]) == distance


@pytest.mark.parametrize("radius", [0, 3, 9])
def test_search_finds_all_matches_within_radius_in_same_tree(monkeypatch, radius):
    monkeypatch.setattr(bk_trees, "_VISITS_PER_STEP", 500)
    values = clustered_fingerprints()
    roots = np.arange(len(values)) // 200 * 200
    hits = bk_trees.search_trees(
        values, bk_trees.build_trees(values, roots), values, roots, radius
    )
    is_match = (bk_trees.hamming(values[:, None], values) <= radius) & (
        roots[:, None] == roots
    )
    assert sorted(pair for batch in hits for pair in zip(*batch)) == list(
        zip(*np.nonzero(is_match))
    )


def test_search_prunes_most_nodes(monkeypatch):
    values = np.random.default_rng(0).integers(-(2**63), 2**63, 5000)
    roots = np.zeros(5000, int)
    parents = bk_trees.build_trees(values, roots)
    hamming = bk_trees.hamming
    visits = []
    monkeypatch.setattr(
        bk_trees,
        "hamming",
        lambda left, right: visits.append(len(left)) or hamming(left, right),
    )
    list(bk_trees.search_trees(values, parents, values[:100], roots[:100], 3))
    assert sum(visits) < 0.35 * 100 * 5000


@pytest.mark.parametrize(("fingerprints", "masks"), [(0, 4), (10**9, 10), (10**12, 20)])
def test_any_three_bit_flips_leave_one_shard_key_unchanged(fingerprints, masks):
    actual = simhash.shard_masks(fingerprints, 3)
    assert len(actual) == masks
    assert all(
        any(not mask & sum(1 << bit for bit in bits) for mask in actual)
        for bits in combinations(range(64), 3)
    )


@pytest.mark.parametrize(
    "broadcast", [True, False], ids=["broadcast trees", "shuffled trees"]
)
def test_oversized_shards_preserve_all_links(
    spark, like_a_cluster, monkeypatch, broadcast
):
    monkeypatch.setattr(simhash, "TREE_SIZE", 8)
    monkeypatch.setattr(simhash, "MAX_BROADCAST_NODES", 10**6 if broadcast else 0)
    values = clustered_fingerprints().tolist()
    links = simhash.link_similar_fingerprints(
        create_small_table(spark, [(value,) for value in values], "fingerprint long"), 3
    )
    assert ("BroadcastExchange" in get_physical_plan(links)) == broadcast
    expected = brute_force.hamming_components(
        {value: value % 2**64 for value in values}, 3
    )
    assert dict(component_roots(links).collect()) == {
        value: root for value, root in expected.items() if value != root
    }


def test_dense_cluster_splits_into_bounded_shards_that_colocate_similar_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(simhash, "TREE_SIZE", 2)
    values = clustered_fingerprints()
    shards = simhash._shard_fingerprints(
        create_small_table(spark, values[:, None].tolist(), "fingerprint long"), 3
    )
    members = [
        sorted(shard)
        for _, shard in shards.groupBy("shard")
        .agg(F.collect_list("fingerprint"))
        .collect()
    ]
    assert max(map(len, members)) <= 2 * simhash.TREES_PER_SHARD and sum(
        map(len, members)
    ) > 4 * len(values)
    similar_pairs = {
        pair for pair in combinations(sorted(values), 2) if bk_trees.hamming(*pair) <= 3
    }
    assert similar_pairs <= {
        pair for shard in members for pair in combinations(shard, 2)
    }


def test_keeps_one_row_per_group_with_duplicate_rows_and_null_ids(
    spark, like_a_cluster
):
    text = generate_text(1, 3000)
    second_text = generate_text(2, 50)
    third_text = generate_text(3, 50)
    rows = [
        (None, text),
        (9, text + " more"),
        (5, text.replace("k", "K")),
        *[(5, second_text), (None, third_text)] * 2,
    ]
    deduplicated = simhash.drop_near_duplicates(make_documents(spark, rows))
    plan_nodes = re.findall(
        r"Exchange|Window \[|Join|LocalTableScan", get_physical_plan(deduplicated)
    )
    assert plan_nodes[:4] == [
        "Join",
        "Window [",
        "Exchange",
        "LocalTableScan",
    ], "the texts are shuffled more than once"
    actual = deduplicated.collect()
    assert len(actual) == 3 and {row[:2] for row in actual} == {
        rows[2],
        (5, second_text),
        (None, third_text),
    }
