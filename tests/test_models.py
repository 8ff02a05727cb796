"""Tests for the ML models, evaluated on held-out rows or against known themes in the synthetic tables."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from pairloom import Cooccurrence, count_cooccurrence
from pairloom.columns import X, Y
from pairloom.models import clusters, link_prediction, matrices, topics, walks
from pairloom.models.similarity import SimilarityModel
from pairloom.operators import baskets
from pairloom.operators.association import AssociationMatrix
from pairloom.operators.incidence import node_frequency
from pairloom.operators.scoring import add_scores
from pairloom.queries import learning, sql
from pairloom.queries.inputs import concept_counts, concept_facts
from pairloom.workspace import create_small_table
from tests import made_up
from tests.brute_force import ReferenceCounts, area_under_roc, query_rows
from tests.comparison import run_sql
from tests.frames import by_pair, make_incidence, make_links


@pytest.fixture(params=["made_up", "given"])
def learnable_folder(request, made_up_folder, data_root):
    """Like ``folder``, but use sf0.01 in place of sf0.001, which is too small to train on."""
    scale = request.config.getoption("--scale", "sf0.001").replace("sf0.001", "sf0.01")
    return made_up_folder if request.param == "made_up" else str(data_root / scale)


def test_link_model_matches_best_single_score_on_held_out_drugs(
    spark, learnable_folder
):
    select_sql = f"""
        SELECT x, y, (x, y, 'May treat') IN (FROM concept_relationship) AS label, {sql.format_per_score("{}_raw")} FROM raw
        WHERE (x, 'Drug') IN (SELECT concept_id, domain_id FROM concept)
            AND (y, 'Condition') IN (SELECT concept_id, domain_id FROM concept)
        ORDER BY x, y"""
    statement = sql.build_statement(
        sql.CONCEPT_COUNTS, sql.scaled_ctes("observed_both_ways"), select_sql
    )
    pairs_pdf = run_sql(statement, learnable_folder).to_pandas()
    result_pdf = (
        learning.treatment_link_model(spark, learnable_folder).orderBy(1, 2).toPandas()
    )
    assert (
        result_pdf.iloc[:, :3].to_numpy().tolist()
        == pairs_pdf.iloc[:, :3].to_numpy().tolist()
    )
    assert list(result_pdf.held_out) == list(pairs_pdf.x % 5 == 0)
    assert result_pdf.probability.between(0, 1).all()

    labels = result_pdf.label[result_pdf.held_out]
    probabilities = result_pdf.probability[result_pdf.held_out]
    best_single_auc = max(
        area_under_roc(pairs_pdf[f"{name}_raw"][result_pdf.held_out], labels)
        for name in sql.SCORES
    )
    assert area_under_roc(probabilities, labels) >= best_single_auc - 0.01
    assert ((probabilities - labels) ** 2).mean() < (
        (result_pdf.label[~result_pdf.held_out].mean() - labels) ** 2
    ).mean()


@pytest.fixture(scope="module")
def scored_pairs(spark, made_up_folder):
    return add_scores(concept_counts(spark, made_up_folder).observed()).withColumn(
        "held_out", F.col(X) % 2 == 0
    )


def test_saved_link_model_ignores_held_out_labels(spark, scored_pairs, tmp_path):
    true_label = F.col("fxy") > 5
    baseline = link_prediction.predict_links(
        scored_pairs.withColumn("label", true_label), f"{tmp_path}/honest"
    )
    flipped_labels_df = scored_pairs.withColumn(
        "label", true_label != F.col("held_out")
    )
    flipped = link_prediction.predict_links(flipped_labels_df, f"{tmp_path}/flipped")
    assert (
        baseline.quality["area_under_roc"] > 0.99
        and flipped.quality["area_under_roc"] < 0.01
    )

    predictions_df = link_prediction.apply_link_model(
        PipelineModel.load(f"{tmp_path}/flipped/model"), scored_pairs
    )
    expected = {row[:2]: row.probability for row in baseline.pairs.collect()}
    assert {
        row[:2]: row.probability for row in predictions_df.collect()
    } == pytest.approx(expected, abs=1e-6)


def test_link_model_predicts_base_rate_without_positive_labels(scored_pairs, tmp_path):
    predictions = link_prediction.predict_links(
        scored_pairs.withColumn("label", F.lit(False)), str(tmp_path)
    )
    assert {row.probability for row in predictions.pairs.collect()} == {0.0}


def test_factor_suggestions_beat_popularity_baseline(spark, learnable_folder):
    select_sql = "SELECT DISTINCT day < DATE '2024-01-01', person_id, node FROM facts WHERE day IS NOT NULL"
    history, held_out = defaultdict(set), set()
    for is_before_cutoff, person, concept in query_rows(
        sql.build_statement(sql.FACTS, select_sql), learnable_folder
    ):
        if is_before_cutoff:
            history[person].add(concept)
        else:
            held_out.add((person, concept))
    popularity = Counter(concept for seen in history.values() for concept in seen)
    ranked_concepts = sorted(
        popularity, key=lambda concept: (-popularity[concept], concept)
    )

    suggestions = defaultdict(dict)
    for person, rank, concept, score in sorted(
        learning.person_factor_suggestions(spark, learnable_folder).collect()
    ):
        suggestions[person][concept] = score
        assert (
            rank == len(suggestions[person])
            and concept in popularity
            and concept not in history[person]
        )
    assert all(
        len(suggestions[person]) == min(10, len(ranked_concepts) - len(seen))
        for person, seen in history.items()
    )
    assert all(
        list(scores.values()) == sorted(scores.values(), reverse=True)
        for scores in suggestions.values()
    )

    baseline = {
        person: [
            concept
            for concept in ranked_concepts[: len(seen) + 10]
            if concept not in seen
        ][:10]
        for person, seen in history.items()
    }
    model_hits, baseline_hits = (
        sum((p, c) in held_out for p in recs for c in recs[p])
        for recs in (suggestions, baseline)
    )
    assert model_hits > 1.2 * baseline_hits


def test_topics_recover_synthetic_themes(spark, made_up_folder):
    result_pdf = learning.phenotype_topics(spark, made_up_folder).toPandas()
    themes = result_pdf[result_pdf.kind == "theme"]
    mixtures = result_pdf[result_pdf.kind == "mix"]
    assert themes.groupby("topic").size().to_dict() == dict.fromkeys(
        range(20), themes.concept_id.nunique()
    )
    assert themes.groupby("topic").weight.sum().to_numpy() == pytest.approx(1)
    assert mixtures.groupby("person_id").weight.sum().to_numpy() == pytest.approx(1)

    top_concepts = themes.loc[themes.groupby("topic").weight.idxmax()]
    theme_by_topic = {
        row.topic: made_up.get_theme(int(row.concept_id))
        for row in top_concepts.itertuples()
    }
    top_topics = mixtures.loc[mixtures.groupby("person_id").weight.idxmax()]
    assert (
        np.mean(
            [
                theme_by_topic[row.topic] == row.person_id % made_up.NUM_THEMES
                for row in top_topics.itertuples()
            ]
        )
        > 0.9
    )


def test_topics_count_every_fact_regardless_of_sharding(
    spark, made_up_folder, monkeypatch
):
    monkeypatch.setattr(topics, "FACTS_PER_SHARD", 500)
    monkeypatch.setattr(baskets, "BLOCK_SIZE", 8)
    facts_df = concept_facts(spark, made_up_folder)
    counts = {
        node: frequency + topics.NODE_PRIOR
        for node, frequency in node_frequency(facts_df).collect()
    }
    node_weights = dict(topics.fit_topics(facts_df, k=1).themes.drop("topic").collect())
    assert node_weights == pytest.approx(
        {node: count / sum(counts.values()) for node, count in counts.items()}
    )


def test_topics_and_mixtures_are_independent_of_block_size(
    spark, made_up_folder, monkeypatch
):
    monkeypatch.setattr(topics, "_INNER_STEPS", 3)
    facts_df = concept_facts(spark, made_up_folder)
    expected = [by_pair(df) for df in topics.fit_topics(facts_df, k=3, tolerance=10)]
    monkeypatch.setattr(baskets, "BLOCK_SIZE", 8)
    assert list(map(by_pair, topics.fit_topics(facts_df, k=3, tolerance=10))) == list(
        map(pytest.approx, expected)
    )


def test_similarity_model_handles_missing_features_and_empty_training_set(
    spark, tmp_path
):
    dictionary_df = spark.range(1, 41).selectExpr(
        "concat('term ', id) AS src_node_id", "id AS tgt_node_id"
    )
    embedding_rows = [("term 1", [1.0, 0.0]), ("other", [0.0, 1.0])]
    embeddings_df = create_small_table(
        spark, embedding_rows, "node_id string, embedding array<double>"
    )
    edges_df = make_links(
        spark, {(x, y): (x + y) / 80 for x in range(1, 39) for y in range(x + 1, 39, 3)}
    )
    edges_df = edges_df.withColumn("sim_score", F.col("w") * 2)
    unseen_df = make_links(spark, {(1, 3): 0, (30, 32): 0, (39, 40): 0})
    SimilarityModel.train(
        edges_df, ["w"], dictionary_df, embeddings_df, f"{tmp_path}/model"
    )
    predictions = by_pair(
        SimilarityModel.load(spark, f"{tmp_path}/model").predict(unseen_df.drop("w"))
    )
    assert predictions[1, 3] < 0.4 < 1.3 < predictions[30, 32] and np.isfinite(
        predictions[39, 40]
    )
    untrained_model = SimilarityModel.train(
        edges_df.limit(0), ["w"], dictionary_df, embeddings_df, f"{tmp_path}/untrained"
    )
    assert set(by_pair(untrained_model.predict(unseen_df.drop("w"))).values()) == {0}


def test_association_matrix_product_is_exact_without_expanding_large_occurrences(
    spark, monkeypatch
):
    monkeypatch.setattr(baskets, "BLOCK_SIZE", 20)
    monkeypatch.setattr(Cooccurrence, "_pairs_in_giants", None)
    rng = np.random.default_rng(1)
    large_occurrence_rows = [
        *((node, -1) for node in range(40)),
        *((node, -2) for node in range(25, 70)),
    ]
    rows = [*map(tuple, rng.integers(0, 60, (150, 2)).tolist()), *large_occurrence_rows]
    counts = count_cooccurrence(make_incidence(spark, rows))
    assert counts.giant_count == 2
    _, reference_matrix = ReferenceCounts.of(rows).profiles()
    dense = rng.normal(size=(len(reference_matrix), 3))

    matrix = AssociationMatrix.of(counts)
    product_df = matrix.times(
        create_small_table(
            spark, list(enumerate(dense.tolist(), 1)), "row long, vector array<double>"
        ),
        3,
    )
    assert np.array(
        [row.vector for row in sorted(product_df.collect())]
    ) == pytest.approx(reference_matrix @ dense)
    nonzero_counts_df = matrix.row_sums(
        "partners", lambda value: (value != 0).cast("double")
    )
    assert [row.partners for row in sorted(nonzero_counts_df.collect())] == list(
        np.count_nonzero(reference_matrix, axis=1)
    )


def test_empty_cluster_takes_farthest_row_without_emptying_another_cluster(spark):
    rows = [(1, 0, 0.1), (2, 0, 0.7), (3, 0, 0.2), (4, 2, 0.9)]
    distances_df = create_small_table(
        spark, rows, "row bigint, nearest int, nearest_squared double"
    )
    assignments_df, sizes = clusters._fill_empty_clusters(distances_df, {0: 3, 2: 1}, 3)
    assert dict(assignments_df.collect()) == {1: 0, 2: 1, 3: 0, 4: 2} and sizes == {
        0: 2,
        1: 1,
        2: 1,
    }


def test_subspace_iteration_runs_until_tolerance_is_met(spark, monkeypatch):
    # The two eigenvalues are close enough that convergence takes more than 30 iterations.
    monkeypatch.setattr(matrices, "EXTRA_DIRECTIONS", 0)
    entries_df = create_small_table(
        spark, [(1, 1, 1.0), (2, 2, 0.75)], "row bigint, column bigint, value double"
    )
    basis_df, _ = matrices.leading_subspace(entries_df, 2, 1, tolerance=1e-11)
    assert abs(dict(basis_df.collect())[2][0]) < 1e-5


def test_walk_embeddings_cluster_terms_by_theme(spark, made_up_folder):
    embeddings = dict(learning.random_walk_embeddings(spark, made_up_folder).collect())
    assert "hermit" not in embeddings
    assert np.linalg.norm(list(embeddings.values()), axis=1) == pytest.approx(1)
    vectors = np.array(
        [embeddings[term] for term in sorted(embeddings) if term.startswith("term-")]
    )
    nearest = (vectors @ vectors.T - 2 * np.eye(len(vectors))).argmax(axis=1)
    # Each theme consists of eight consecutively numbered terms.
    assert np.mean(np.abs(nearest - np.arange(len(vectors))) < 8) > 0.9


def test_walks_follow_edges_in_proportion_to_weight(spark):
    rows = [(1, 2, 3.0), (1, 3, 1.0), (1, 4, 0.0), (1, 5, None), (2, 1, 1.0)]
    edges_df = create_small_table(spark, rows, f"{X} bigint, {Y} bigint, weight double")
    walks_df = walks.random_walks(edges_df, "weight", walks_per_node=2000, steps=2)
    path_counts = Counter(tuple(row.path) for row in walks_df.collect())
    expected = {(1, 2, 1): 1500, (1, 3): 500, (2, 1, 2): 1500, (2, 1, 3): 500}
    assert path_counts == pytest.approx(expected, abs=80)


@pytest.mark.parametrize("size", [3, 40])
def test_basis_is_orthonormal_for_low_rank_matrix(spark, size):
    entries_df = create_small_table(
        spark, [(1, 2, 0.5), (2, 1, 0.5)], "row bigint, column bigint, value double"
    )
    basis_df, _ = matrices.leading_subspace(entries_df, size, 16)
    basis = np.array([row.vector for row in sorted(basis_df.collect())])
    assert basis.T @ basis == pytest.approx(
        np.diag(np.arange(16) < size) * 1.0, abs=1e-6
    )
    assert (basis[:2] ** 2).sum() == pytest.approx(2)
