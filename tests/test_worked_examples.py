"""Test the analyses on small synthetic datasets against hand-computed results."""

import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from pairloom import NGD, Score, Tables, count_cooccurrence
from pairloom.analysis import (
    hierarchy,
    itemsets,
    local_structure,
    records,
    score_statistics,
    sizing,
    subgroups,
    temporal,
    treatments,
    validation,
)
from pairloom.columns import X, Y
from pairloom.graph import neighborhoods, pagerank, taxonomy
from pairloom.graph.messages import Graph
from pairloom.operators import baskets, incidence, pair_sums
from pairloom.operators.cooccurrence import pack_occurrences
from pairloom.operators.embeddings import neighbor_embeddings, pool_embeddings
from pairloom.plans.knowledge_graph import build_knowledge_graph
from pairloom.plans.mining import compare_releases
from pairloom.plans.release import CountRelease, poisson_quantiles
from pairloom.sources.clinical import FACT_TABLES
from pairloom.workspace import create_small_table
from tests.frames import by_pair, make_incidence, make_links


def incidence_from_occurrences(spark, occurrences):
    """Build an incidence DataFrame from each occurrence's nodes, assigning occurrence IDs from 0."""
    return make_incidence(
        spark,
        [
            (node, occurrence_id)
            for occurrence_id, nodes in enumerate(occurrences)
            for node in nodes
        ],
    )


def make_dated_incidence(spark, rows):
    dated_rows = [
        (node, person, date(2020, 1, 1) + timedelta(offset))
        for node, person, offset in rows
    ]
    return create_small_table(
        spark, dated_rows, "node_id int, occurrence_id int, day date"
    )


def test_pairs_within_days_window_is_inclusive(spark):
    between_two_visits = [(1, 2, 0), (1, 2, 62), (2, 2, 31)]
    incidence_df = make_dated_incidence(
        spark,
        [(1, 0, 0), (2, 0, 30), (1, 1, 31), (2, 1, 0), *between_two_visits, (3, 0, 61)],
    )
    assert by_pair(temporal.pairs_within_days(incidence_df, "day", 30)) == {
        (1, 2): (1, 3)
    }


def test_onset_order_interpolates_median_for_even_number_of_gaps(spark):
    onsets = [
        row
        for person, gap in enumerate([-4, 0, 3, 10])
        for row in ((1, person, 5), (2, person, 5 + gap))
    ]
    assert by_pair(
        temporal.onset_order(make_dated_incidence(spark, [*onsets, (1, 3, 99)]), "day")
    ) == {(1, 2): (2, 1, 1, 1.5)}


def test_yearly_drift_compares_only_consecutive_years(spark):
    rows = [
        (node, person, 366 * year)
        for year in (0, 1, 3)
        for node, person in ((1, 0), (2, 0), (3, 1))
    ]
    drift_df = temporal.yearly_drift(
        make_dated_incidence(spark, [*rows, (1, 1, 366)]), "day"
    ).filter(F.col(Y) == 2)
    assert sorted(drift_df.drop(X, Y, "fxy").collect()) == [
        (2020, 1.0, None),
        (2021, 0.5, -0.5),
        (2023, 1.0, None),
    ]


def test_stratum_without_cooccurrence_lowers_adjusted_odds_ratio(spark):
    # The two contingency tables are a=2, b=1, c=1, d=1 and a=0, b=1, c=2, d=1.
    incidence_df = incidence_from_occurrences(
        spark, [(1, 2), (1, 2), (1,), (2,), (), (1,), (2,), (2,), ()]
    )
    strata_df = create_small_table(
        spark,
        [(person, person >= 5) for person in range(9)],
        "occurrence_id bigint, old boolean",
    )
    crude = (2 * 2) / (2 * 3)
    adjusted = (2 * 1 / 5) / (1 * 1 / 5 + 1 * 2 / 4)
    assert by_pair(subgroups.odds_ratios(incidence_df, strata_df, "old", 2)) == {
        (1, 2): pytest.approx((2, crude, adjusted))
    }


def test_hierarchy_handles_cycles_and_multiple_parents(spark):
    links_df = create_small_table(
        spark,
        [(1, 10), (1, 20), (10, 11), (11, 10), (2, 20), (8, 9)],
        "source bigint, target bigint",
    )
    rollup_df = hierarchy.rollup_pair_counts(
        incidence_from_occurrences(spark, [(1, 2), (1,)]), links_df
    ).select(X, Y, "fxy")
    assert by_pair(rollup_df) == {
        (1, 2): 1,
        (2, 10): 1,
        (2, 11): 1,
        (10, 20): 2,
        (11, 20): 2,
    }
    expanded_df = hierarchy.with_ancestors(
        incidence_from_occurrences(spark, [(1,)]), links_df
    )
    assert sorted(node for (node,) in expanded_df.collect()) == [1, 10, 11, 20]
    assert sorted(
        hierarchy.map_to_successors(
            incidence_from_occurrences(spark, [(1, 5)]), links_df
        ).collect()
    ) == [(5, 0), (10, 0), (20, 0)]


def test_frequent_itemsets_and_association_rules(spark):
    incidence_df = incidence_from_occurrences(
        spark, [(1, 2, 3), (1, 2, 3), (1, 2), (4,)]
    )
    actual = {
        tuple(row.nodes): (row.occurrences, row.lift)
        for row in itemsets.frequent_itemsets(incidence_df, 0.5).collect()
    }
    expected = {
        (1, 2): (3, 4 / 3),
        (1, 3): (2, 4 / 3),
        (2, 3): (2, 4 / 3),
        (1, 2, 3): (2, 16 / 9),
    }
    assert actual == {
        nodes: pytest.approx(values) for nodes, values in expected.items()
    }
    rules = {
        (*row.given, row.node_id)
        for row in itemsets.association_rules(incidence_df, 0.5, 0.9).collect()
    }
    assert rules == {(1, 2), (2, 1), (3, 1), (3, 2), (1, 3, 2), (2, 3, 1)}


def test_only_treatments_are_paired_with_conditions(spark):
    facts = dict(
        zip(
            FACT_TABLES,
            ([(1, 10), (2, 10), (2, 11), (3, 11)], [(1, 20), (2, 20)], [(4, 30)]),
        )
    )
    domains = [(10, "Condition"), (11, "Condition"), (20, "Drug"), (30, "Procedure")]
    table_specs = {
        table.name: (rows, f"person_id long, {table.concept_column} long")
        for table, rows in facts.items()
    }
    table_specs["concept"] = (domains, "concept_id long, domain_id string")
    relationship_schema = "concept_id_1 long, concept_id_2 long, relationship_id string"
    table_specs["concept_relationship"] = ([(20, 10, "May treat")], relationship_schema)
    tables = Tables(spark, lambda name: create_small_table(spark, *table_specs[name]))

    assert treatments.typical_treatments(tables, 5).collect() == [
        (10, "drug", 20, 2, 1.0, 1)
    ]
    pairs_df = treatments.drug_condition_pairs(tables).select(
        X, Y, "fx", "fy", "fxy", "cohort_size", "label"
    )
    assert by_pair(pairs_df) == {
        (20, 10): (2, 2, 2, 4, True),
        (20, 11): (2, 2, 1, 4, False),
    }


def test_edge_evidence_returns_first_occurrences_containing_both_endpoints(spark):
    edges_df = make_links(spark, {(1, 2): 1.0, (1, 3): 1.0, (2, 3): 1.0})
    evidence_df = validation.sample_edge_evidence(
        edges_df,
        incidence_from_occurrences(spark, [(1,), (1, 2), (1, 3), (2, 1, 2), (1, 2)]),
        2,
    )
    assert sorted(evidence_df.collect()) == [(1, 2, 1, 1), (1, 2, 3, 2), (1, 3, 2, 1)]


def test_mutual_top_neighbors_and_node_recommendations(spark):
    incidence_df = incidence_from_occurrences(
        spark, [(1, 2), (1, 2), (1, 3), (4,), (4,)]
    )
    assert list(
        by_pair(
            local_structure.mutual_top_neighbors(
                count_cooccurrence(incidence_df), NGD, 1
            )
        )
    ) == [(1, 2)]
    edges_df = make_links(spark, {(1, 2): 9.0, (1, 5): 0.25, (2, 5): 0.5, (2, 6): 0.7})
    assert local_structure.recommend_nodes(
        incidence_from_occurrences(spark, [(1, 2)]), edges_df, "w", 1
    ).collect() == [(0, 5, 0.75, 2, 1)]


def test_rank_agreement_uses_average_rank_for_ties(spark):
    # Over the pairs (1, 2), (1, 3), (2, 3), the first score ranks 2.5, 2.5, 1 and the second 3, 1.5, 1.5.
    scores = [
        Score("pairs", lambda fx, fy, fxy, n: fx),
        Score("rank", lambda fx, fy, fxy, n: fy),
    ]
    counts = count_cooccurrence(
        incidence_from_occurrences(spark, [(1,), (1,), (1, 2), (2,), (3,)])
    )
    approx_half = pytest.approx(0.5)
    assert score_statistics.agreement(counts, 1, scores).collect() == [
        ("pairs", "rank", approx_half, approx_half, 2)
    ]


def test_run_size_summary_and_occurrence_size_distribution(spark):
    incidence_df = incidence_from_occurrences(
        spark, [(1, 2, 3, 3), (1, 2), (2, 4), (4,)]
    )
    cohort_df = create_small_table(
        spark, [(0,), (0,), (1,), (2,), (8,), (9,), (None,)], "person_id bigint"
    )
    assert sizing.run_size_summary(incidence_df, cohort_df).first() == (
        5,
        4,
        1,
        2,
        8,
        4,
        6,
    )
    assert sorted(sizing.occurrence_size_distribution(incidence_df).collect()) == [
        (1, 1, 0, 3, 1.0),
        (2, 2, 2, 1, 1.0),
        (3, 1, 3, 0, 0.6),
    ]


def test_weakest_triangle_edge_is_pruned_only_beyond_tolerance(spark):
    weights = {
        (1, 2): 1.0,
        (2, 3): 0.8,
        (1, 3): 0.7,
        (4, 5): 1.0,
        (5, 6): 0.8,
        (4, 6): 0.73,
        (3, 4): 0.1,
    }
    assert set(weights) - set(
        by_pair(
            neighborhoods.prune_indirect_links(make_links(spark, weights), "w", 0.1)
        )
    ) == {(1, 3)}


def test_predicts_links_for_non_cooccurring_nodes_with_two_common_neighbors(spark):
    edges = [(1, 2), (2, 3), (3, 4), (1, 4), (2, 5)]
    graph = Graph.of(make_links(spark, dict.fromkeys(edges, 1.0)))
    predictions_df = neighborhoods.predict_links(
        graph,
        count_cooccurrence(incidence_from_occurrences(spark, [*edges, (2, 4)])),
        2,
        5,
    )
    expected = pytest.approx((2, 1 / math.log(3) + 1 / math.log(2), 1))
    assert by_pair(predictions_df) == {(1, 3): expected, (3, 1): expected}


def test_personalized_pagerank_on_single_edge_assigns_two_thirds_to_seed(spark):
    graph = Graph.of(make_links(spark, {(1, 2): 1.0, (3, 4): 1.0}))
    expected = {(1, 1): 2 / 3, (1, 2): 1 / 3, (1, 3): 0, (1, 4): 0}
    assert by_pair(
        pagerank.personalized_pagerank(graph, [1], damping=0.5)
    ) == pytest.approx(expected, abs=1e-7)


def test_embedding_pooling_includes_zero_vectors_and_skips_missing_vectors(spark):
    embeddings_df = create_small_table(
        spark,
        [(1, [4.0, 2.0]), (2, [0.0, 0.0])],
        "node_id bigint, embedding array<double>",
    )
    pooled_df = pool_embeddings(
        incidence_from_occurrences(spark, [(1, 1, 2, 3), (3,)]), embeddings_df, 2
    )
    assert sorted(pooled_df.collect()) == [(0, 3, 2, [2.0, 1.0]), (1, 1, 0, None)]
    neighbor_means_df = neighbor_embeddings(
        make_links(spark, {(1, 3): 0.25, (2, 3): 0.75, (1, 4): 0.0}),
        "w",
        embeddings_df,
        2,
    )
    assert sorted(neighbor_means_df.collect()) == [
        (1, 2, None),
        (2, 1, None),
        (3, 2, [1.0, 0.5]),
        (4, 1, None),
    ]


def test_compare_releases_labels_added_dropped_and_kept_edges(spark):
    old_df, new_df = (
        make_links(spark, edges).withColumnRenamed("w", "sim_score")
        for edges in ({(1, 2): 0.5, (1, 3): 0.0}, {(1, 2): 0.25, (2, 3): -1.0})
    )
    expected = {
        (1, 2): ("kept", 0.5, 0.25),
        (1, 3): ("dropped", 0.0, None),
        (2, 3): ("added", None, -1.0),
    }
    assert by_pair(compare_releases(old_df, new_df)) == expected


def test_record_coherence_uses_leave_one_out_counts(spark):
    # Leaving out either record with nodes 1 and 2, they always co-occur in the other three records, so the pair scores 1.
    coherence_df = records.record_coherence(
        incidence_from_occurrences(spark, [(1, 2), (1, 2, 3), (3,), (4, 5)])
    )
    assert sorted(coherence_df.collect()) == [
        (0, 2, 0, 1.0),
        (1, 3, 2, 1 / 3),
        (2, 1, 0, None),
        (3, 2, 1, 0.0),
    ]


def test_sum_over_pairs_handles_multiple_bands_and_split_baskets(spark, monkeypatch):
    monkeypatch.setattr(baskets, "BLOCK_SIZE", 4)
    monkeypatch.setattr(pair_sums, "BAND_PAIRS", 9)
    monkeypatch.setattr(pair_sums, "_PAIRS_PER_STEP", 7)
    values = {(x, y): x + y / 16 for x in range(12) for y in range(x + 2, 12)}
    occurrences = [range(15), (3, 4, 9), (20, 21)]
    sums_df = pair_sums.sum_over_pairs(
        pack_occurrences(incidence_from_occurrences(spark, occurrences)),
        make_links(spark, values),
        "w",
    )
    assert sorted(sums_df.collect()) == [
        (0, len(values), sum(values.values())),
        (1, 2, 7 + 18 / 16),
        (2, 0, 0),
    ]


def test_direct_parents_applies_transitive_reduction(spark):
    chain = {(node, node + 1): 1.0 for node in range(6)}
    edges_df = make_links(
        spark, chain | {(0, 6): 0.9, (2, 4): 0.8, (0, 10): 0.85, (10, 6): 1.0}
    )
    expected = {(node, node + 1): (1.0, 6 - node, 6 - node) for node in range(1, 6)}
    expected |= {(0, 1): (1.0, 6, 7), (0, 10): (0.85, 6, 7), (10, 6): (1.0, 1, 1)}
    assert by_pair(taxonomy.direct_parents(edges_df)) == expected


def test_release_suppresses_counts_below_eleven_and_is_deterministic_per_seed(
    spark, tmp_path
):
    incidence_df = incidence_from_occurrences(
        spark, [(1, 2)] * 11 + [(2, 3)] * 10 + [(4,)] * 500
    )
    release = CountRelease.of(count_cooccurrence(incidence_df), "made-up secret").save(
        f"{tmp_path}/release"
    )
    assert list(by_pair(release.pair_counts())) == [(1, 2)] and sorted(
        dict(release.nodes.collect())
    ) == [1, 2, 4]
    assert {name for table in vars(release).values() for name in table.columns} == {
        X,
        Y,
        "node_id",
        "published_count",
    }
    recomputed_counts = count_cooccurrence(
        incidence_df.union(incidence_df).repartition(3)
    )
    same_seed_counts, other_seed_counts = (
        dict(CountRelease.of(recomputed_counts, seed).nodes.collect())
        for seed in ("made-up secret", 1)
    )
    assert same_seed_counts == dict(release.nodes.collect()) != other_seed_counts


@pytest.mark.parametrize("mean", [1, 11, 10**9])
def test_poisson_quantiles_match_expected_mean_variance_and_skewness(mean):
    samples = poisson_quantiles(
        np.full(200_000, mean), (np.arange(200_000) + 0.5) / 200_000
    )
    z = (samples - mean) / mean**0.5
    assert [np.mean(z**power) for power in (1, 2, 3)] == pytest.approx(
        [0, 1, mean**-0.5], abs=0.002
    )


def test_oversized_basket_is_counted_only_in_its_own_stratum_and_fold(
    spark, monkeypatch
):
    incidence_df = incidence_from_occurrences(
        spark,
        [
            range(30),
            range(10, 45),
            *((n % 7, 7 + n % 5, 12 + n % 3) for n in range(40)),
        ],
    )
    strata_df = create_small_table(
        spark,
        [(person, person % 3) for person in range(45)],
        "occurrence_id bigint, age int",
    )

    def run_analyses():
        result_dfs = subgroups.odds_ratios(
            incidence_df, strata_df, "age", 2
        ), validation.neighbor_stability(incidence_df, NGD, 2, 3)
        return tuple(map(by_pair, result_dfs))

    expected_odds, expected_stability = run_analyses()
    monkeypatch.setattr(baskets, "BLOCK_SIZE", 12)
    assert run_analyses() == (
        {pair: pytest.approx(values) for pair, values in expected_odds.items()},
        expected_stability,
    )


def test_top_neighbor_is_dropped_when_its_only_occurrence_is_held_out(spark):
    # With two folds, MD5 hashing assigns occurrences "0" and "1" to the first fold and "2" to the second.
    stability_df = validation.neighbor_stability(
        incidence_from_occurrences(spark, [(1, 2), (3, 4), (1, 2)]), NGD, n=1, folds=2
    )
    assert by_pair(stability_df.select(X, Y, "recounts_kept")) == {
        (1, 2): 2,
        (2, 1): 2,
        (3, 4): 1,
        (4, 3): 1,
    }


def test_precision_counts_only_nodes_with_a_curated_link(spark):
    rows = [
        (1, 5, 0.9, False),
        (1, 6, 0.8, True),
        (2, 5, 0.1, True),
        (3, 5, 1.0, False),
    ]
    labeled_df = create_small_table(
        spark, rows, f"{X} int, {Y} int, ngd_raw double, label boolean"
    )
    precision_df = validation.precision_by_score(labeled_df, [NGD], [1, 2])
    assert sorted(precision_df.collect()) == [
        ("ngd", 1, 2, 1, 0.5),
        ("ngd", 2, 3, 2, 2 / 3),
    ]


def test_distinctive_nodes_returns_only_overrepresented_nodes(spark):
    # Node 1 is in both of the site's occurrences and half of all occurrences, so its JLH score is (1 - 1/2) * 2. Node 2 is in half of each.
    members_df = create_small_table(
        spark, [(0, "north"), (1, "north")], "occurrence_id bigint, site string"
    )
    distinctive_df = subgroups.distinctive_nodes(
        incidence_from_occurrences(spark, [(1, 2), (1,), (2,)]),
        spark.range(4),
        members_df,
        "site",
        5,
    )
    assert distinctive_df.select("site", "node_id", "jlh_raw", "place").collect() == [
        ("north", 1, 1.0, 1)
    ]


def test_node_catalog_and_union_sources_deduplicate_rows(spark):
    rows = [
        ("a", "d1", "Zeta"),
        ("a", "d1", "alpha"),
        ("a", "d2", None),
        ("b", None, None),
        (None, "d1", "lost"),
    ]
    mentions_df = create_small_table(
        spark, rows, "node_id string, occurrence_id string, node_description string"
    )
    assert sorted(incidence.node_catalog(mentions_df).collect()) == [
        ("a", "Zeta", 2, 2),
        ("b", None, 0, 0),
    ]
    union_df = incidence.union_sources(
        mentions_df, make_incidence(spark, [("a", "d2"), ("c", "d2")], "string")
    )
    assert sorted(union_df.collect()) == [("a", "d1"), ("a", "d2"), ("c", "d2")]


def test_knowledge_graph_includes_ancestors_and_flags_edges_in_both_sources(spark):
    facts = dict(zip(FACT_TABLES, ([(1, 10), (2, 10)], [(1, 20), (2, 20)], [(3, 30)])))
    table_specs = {
        table.name: (rows, f"person_id long, {table.concept_column} long")
        for table, rows in facts.items()
    }
    table_specs["person"] = ([(person,) for person in range(5)], "person_id long")
    table_specs["concept"] = (
        [],
        "concept_id long, concept_name string, domain_id string",
    )
    relationships = [(20, 10, "May treat"), (10, 99, "Is a"), (30, 77, "Maps to")]
    table_specs["concept_relationship"] = (
        relationships,
        "concept_id_1 long, concept_id_2 long, relationship_id string",
    )
    graph = build_knowledge_graph(
        Tables(spark, lambda name: create_small_table(spark, *table_specs[name])),
        top_n=5,
    )
    assert sorted(graph.edges.drop("sim_score").collect()) == [
        ("curated", 10, "Is a", 99, False),
        ("curated", 20, "May treat", 10, True),
        ("mined", 10, "Associated with", 20, True),
    ]
