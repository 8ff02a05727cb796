"""Check queries with no SQL equivalent against Python reference implementations or their error bounds."""

import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from pairloom.queries import sql
from pairloom.queries.terms import MINE_GRAPH_SQL
from tests import brute_force
from tests.brute_force import ReferenceCounts, query_rows
from tests.comparison import run_sql


@pytest.fixture(scope="module")
def concepts(folder):
    return ReferenceCounts.read(sql.CONCEPT_INCIDENCE, folder)


@pytest.fixture(scope="module")
def terms(folder):
    return ReferenceCounts.read(sql.TERM_INCIDENCE, folder)


@pytest.mark.query("significant_edges")
def test_significant_edges_follow_benjamini_hochberg(found, concepts):
    pairs = list(combinations(sorted(concepts.frequency), 2))
    p_values = {
        pair: math.erfc(math.sqrt(concepts.chi_squared(*pair) / 2)) for pair in pairs
    }
    pairs.sort(key=p_values.get)
    adjusted = (
        np.array([p_values[pair] for pair in pairs])
        * len(pairs)
        / np.arange(1, len(pairs) + 1)
    )
    expected = {
        pair: q
        for pair, q in zip(pairs, np.minimum.accumulate(adjusted[::-1])[::-1])
        if q <= 0.05
    }

    assert sorted(row[:2] for row in found) == sorted(expected)
    for x, y, statistic, is_positive, p_value, q_value in found:
        assert statistic == pytest.approx(concepts.chi_squared(x, y), abs=1e-9)
        assert is_positive == (
            concepts.joint[x, y] * concepts.cohort
            > concepts.frequency[x] * concepts.frequency[y]
        )
        assert (p_value, q_value) == pytest.approx(
            (p_values[x, y], expected[x, y]), rel=1e-9, abs=1e-300
        )


@pytest.mark.query("graph_core_numbers")
def test_core_numbers_match_k_core_decomposition(found, terms):
    cores = brute_force.core_numbers(terms.links())
    degrees = Counter(node for edge in terms.links() for node in edge)
    expected = sorted(
        (node, degrees[node], cores.get(node, 0)) for node in terms.frequency
    )
    assert sorted(found) == expected


@pytest.mark.query("graph_backbone")
def test_backbone_matches_kruskal(found, terms):
    edges = [pair for pair, fxy in terms.joint.items() if fxy >= 2]
    forest = brute_force.spanning_forest(
        sorted(edges, key=lambda pair: (-round(terms.ngd(*pair), 9), pair))
    )
    expected = [
        (*pair, terms.joint[pair], pytest.approx(terms.ngd(*pair)))
        for pair in sorted(forest)
    ]
    assert sorted(found) == expected


@pytest.mark.query("graph_communities")
def test_community_modularity_is_close_to_greedy_baseline(result, concepts):
    actual = result.sort_by("concept_id").to_pandas()
    assert list(actual.concept_id) == sorted(
        {node for edge in concepts.links() for node in edge}
    )
    matrix = brute_force.symmetric_matrix(actual.concept_id, concepts.links())
    members = actual.groupby("community_id").concept_id
    assert list(actual.strength) == list(matrix.sum(axis=1))
    assert list(actual.community_id) == list(members.transform("min"))
    assert list(actual.community_size) == list(members.transform("size"))
    assert (
        brute_force.modularity(matrix, actual.community_id.to_numpy())
        > brute_force.greedy_modularity(matrix) - 0.04
    )


@pytest.mark.query("stream_node_registry")
def test_registry_assigns_one_id_per_streamed_node(found, folder):
    select = "SELECT node_id, count(*), min(loaded_at) FROM term_mentions WHERE node_id IS NOT NULL GROUP BY node_id"
    expected = query_rows(select, folder)
    assert sorted(
        (row.node_id, row.encoded_rows, row.first_loaded_at) for row in found
    ) == sorted(expected)
    assert sorted(row.node_number for row in found) == list(range(1, len(expected) + 1))


@pytest.mark.query("approx_concept_frequency")
def test_frequency_estimates_are_within_five_percent(found, folder):
    select = """
        SELECT node, coalesce(year(day)::VARCHAR, 'all'), count(DISTINCT person_id) FROM facts WHERE day IS NOT NULL
        GROUP BY node, ROLLUP (year(day))"""
    exact = {
        row[:2]: row[2]
        for row in query_rows(sql.build_statement(sql.FACTS, select), folder)
    }
    assert sorted(row[:2] for row in found) == sorted(exact)
    assert all(
        abs(row.persons_estimate - exact[row[:2]]) <= max(2, 0.05 * exact[row[:2]])
        for row in found
    )


@pytest.mark.query("approx_overlapping_concepts")
def test_overlapping_concepts_meet_recall_and_jaccard_error_bounds(found, concepts):
    frequency = concepts.frequency
    exact_jaccard = {
        (x, y): fxy / (frequency[x] + frequency[y] - fxy)
        for (x, y), fxy in concepts.joint.items()
        if min(frequency[x], frequency[y]) >= 5
    }
    for x, y, fx, fy, estimate in found:
        assert (fx, fy) == (frequency[x], frequency[y])
        assert exact_jaccard[x, y] >= 0.2
        assert estimate == pytest.approx(exact_jaccard[x, y], abs=0.1)
    similar_pairs = {pair for pair, jaccard in exact_jaccard.items() if jaccard >= 0.4}
    assert len(similar_pairs & {row[:2] for row in found}) >= 0.98 * len(similar_pairs)


@pytest.mark.query("approx_score_quantiles")
def test_score_quantiles_are_within_rank_error_bound(found, folder):
    exact = run_sql(
        sql.build_statement(
            sql.COHORT_SCORES, f"SELECT {sql.SCORE_COLUMNS} FROM scaled WHERE fxy > 0"
        ),
        folder,
    )
    assert len({row[:2] for row in found}) == len(found) == 28
    for score, percentile, num_pairs, cutoff in found:
        values = exact[score].to_numpy()
        target_rank = percentile / 100 * num_pairs
        tolerance = 0.001 * num_pairs + 1
        assert num_pairs == len(values)
        assert (values < cutoff * (1 - 1e-6)).sum() <= target_rank + tolerance
        assert (values <= cutoff * (1 + 1e-6)).sum() >= target_rank - tolerance


@pytest.mark.query("sampled_pair_counts")
def test_sampled_counts_approximate_frequent_pair_counts(found, concepts):
    sampled = {row[:2]: row for row in found}
    assert all(
        0 < row.sample_fxy <= concepts.joint[pair] for pair, row in sampled.items()
    )
    assert all(row.fxy_estimate == 10 * row.sample_fxy for row in sampled.values())
    within_tolerance = [
        abs((sampled[pair].fxy_estimate if pair in sampled else 0) - fxy)
        <= 12 * math.sqrt(fxy)
        for pair, fxy in concepts.joint.items()
        if fxy >= 10
    ]
    assert sum(within_tolerance) >= 0.95 * len(within_tolerance)


@pytest.mark.query("approx_embedding_neighbors")
def test_approximate_neighbors_have_high_recall(found, folder):
    vectors_by_dim = defaultdict(dict)
    for node, embedding in query_rows(
        "SELECT vec_id, embedding FROM embeddings WHERE embedding IS NOT NULL", folder
    ):
        vector = np.array(embedding, dtype=float)
        if np.isfinite(vector).all() and vector.any():
            vectors_by_dim[len(vector)][node] = vector / np.linalg.norm(vector)
    neighbors_by_node = defaultdict(list)
    for node, rank, neighbor, cosine in sorted(found):
        neighbors_by_node[node].append((neighbor, cosine))
        assert rank == len(neighbors_by_node[node])

    hits = []
    for vectors in vectors_by_dim.values():
        matrix = np.array(list(vectors.values()))
        k = min(10, len(vectors) - 1)
        for node, vector in vectors.items():
            neighbors = dict(neighbors_by_node.pop(node, []))
            assert len(neighbors) == k and node not in neighbors
            assert list(neighbors.values()) == pytest.approx(
                [vector @ vectors[other] for other in neighbors], abs=1e-9
            )
            assert list(neighbors.values()) == sorted(neighbors.values(), reverse=True)
            threshold = np.sort(matrix @ vector)[-k - 1]
            hits += [cosine >= threshold - 1e-9 for cosine in neighbors.values()]
    assert not neighbors_by_node
    assert np.mean(hits) >= 0.9


@pytest.mark.query("similar_persons")
def test_similar_persons_have_high_recall(result, folder):
    facts = np.array(
        query_rows(
            sql.build_statement(
                sql.CONCEPT_INCIDENCE, "SELECT occurrence, node FROM incidence"
            ),
            folder,
        )
    )
    (persons, rows), (concepts, columns) = (
        np.unique(ids, return_inverse=True) for ids in facts.T
    )
    incidence = np.zeros((len(persons), len(concepts)), np.float32)
    incidence[rows, columns] = 1
    sizes = incidence.sum(axis=1, dtype=float)
    overlaps = incidence @ incidence.T
    hits = []
    neighbors_by_person = dict(
        iter(result.sort_by("place").to_pandas().groupby("person_id"))
    )
    for person, size, shared in zip(persons, sizes, overlaps):
        exact = shared / (size + sizes - shared) * (persons != person)
        if k := min(10, np.count_nonzero(exact)):
            neighbors = neighbors_by_person.pop(person)
            indices = np.searchsorted(persons, neighbors.neighbor_id)
            assert (
                list(neighbors.place) == list(range(1, k + 1))
                and len(set(indices)) == k
                and all(exact[indices])
            )
            assert list(neighbors.shared_concepts) == list(shared[indices])
            assert (
                list(neighbors.jaccard)
                == list(exact[indices])
                == sorted(neighbors.jaccard, reverse=True)
            )
            hits += list(neighbors.jaccard >= np.partition(exact, -k)[-k])
    assert not neighbors_by_person and np.mean(hits) >= 0.9


@pytest.mark.query("node_clusters")
def test_most_nodes_are_assigned_to_nearest_centroid(found, terms):
    nodes, profiles = terms.profiles()
    connected = profiles.any(axis=1)
    vectors = profiles[connected] / np.linalg.norm(
        profiles[connected], axis=1, keepdims=True
    )
    found.sort()
    assert [row.node_id for row in found] == [
        node for node, is_connected in zip(nodes, connected) if is_connected
    ]
    assert [row.partners for row in found] == list(np.count_nonzero(vectors, axis=1))

    cluster_ids, labels = np.unique(
        [row.cluster_id for row in found], return_inverse=True
    )
    assert len(cluster_ids) >= 15 and set(cluster_ids) <= set(range(20))
    centroids = [
        vectors[labels == cluster].mean(axis=0) for cluster in range(len(cluster_ids))
    ]
    distances = np.array(
        [np.linalg.norm(vectors - centroid, axis=1) for centroid in centroids]
    )
    assigned_distances = distances[labels, np.arange(len(labels))]
    assert [row.distance for row in found] == pytest.approx(
        assigned_distances, abs=1e-6
    )
    assert np.mean(assigned_distances <= distances.min(axis=0) + 1e-6) >= 0.97


@pytest.mark.query("low_rank_node_vectors")
def test_low_rank_vectors_are_orthonormal_and_near_optimal(found, concepts):
    nodes, profiles = concepts.profiles()
    found.sort()
    assert [row[:2] for row in found] == list(
        zip(nodes, np.count_nonzero(profiles, axis=1))
    )
    basis = np.array([row.embedding for row in found])
    assert basis.T @ basis == pytest.approx(np.eye(16), abs=1e-8)
    optimal_energy = np.sort(np.linalg.eigvalsh(profiles) ** 2)[-16:].sum()
    assert ((profiles @ basis) ** 2).sum() >= 0.98 * optimal_energy


@pytest.mark.query("shareable_count_release")
def test_count_release_contains_frequent_pairs_with_poisson_noise(found, concepts):
    assert sorted(row[:2] for row in found) == sorted(
        pair for pair, fxy in concepts.joint.items() if fxy > 10
    )
    node_counts = {(row[side], row[2 + side]) for row in found for side in (0, 1)}
    assert (
        len(node_counts) == len(dict(node_counts))
        and len({row.published_n for row in found}) == 1
    )
    pair_counts = [(row.published_fxy, concepts.joint[row[:2]]) for row in found]
    for samples in (
        pair_counts,
        [
            (published, concepts.frequency[concept])
            for concept, published in node_counts
        ],
    ):
        published, exact = np.array(samples).T
        z = (published - exact) / np.sqrt(exact)
        assert (
            abs(z.mean()) < 5 / len(z) ** 0.5
            and abs((z**2).mean() - 1) < 8 / len(z) ** 0.5
        )


@pytest.mark.query("similarity_model")
def test_similarity_model_beats_mean_baseline_on_held_out_edges(found, folder):
    edges = {row[:2]: row[-1] for row in query_rows(MINE_GRAPH_SQL, folder)}
    node_index = {
        node: index
        for index, node in enumerate(
            sorted({endpoint for pair in edges for endpoint in pair}), 1
        )
    }
    assert sorted(row[:2] for row in found) == sorted(edges)
    assert all(
        row.held_out == ((node_index[row.x_node] + node_index[row.y_node]) % 5 == 0)
        for row in found
    )
    y_true, held_out, y_pred = map(np.array, zip(*(row[2:] for row in found)))
    assert (
        y_true == pytest.approx([edges[row[:2]] for row in found], abs=1e-7)
        and np.isfinite(y_pred).all()
    )
    assert np.mean((y_pred - y_true)[held_out] ** 2) < 0.75 * np.mean(
        (y_true[held_out] - y_true[~held_out].mean()) ** 2
    )
