"""Tests for the mining job on a synthetic cohort of ten persons, with independently computed expected results."""

import math
from dataclasses import replace

import pytest
from pyspark.ml.clustering import KMeans
from pyspark.sql import functions as F

from pairloom import (
    DEFAULT_SCORES,
    NGD,
    BigramEncoder,
    FusionModel,
    MinedGraph,
    MissingInputError,
    encode_ids,
    fit_fusion,
    fuse_scores,
    mine_graph,
    node_vectors,
)
from pairloom.columns import DESCRIPTION, NODE, X, Y
from pairloom.operators import vectors
from pairloom.plans.mining import NUMBER
from pairloom.workspace import create_small_table
from tests.frames import by_pair, make_incidence, make_links

PERSONS_BY_CONCEPT = {
    101: [1, 1, 2, 3, 4, 5],
    102: [5, 6, 7],
    201: [1, 2, 3, 4, None],
    202: [6, 7],
    301: [1, 6, 7, 8],
}

# The four scaled scores and the fused similarity for a cohort size of 10, keyed by pair of encoded node IDs.
EXPECTED_EDGES = {
    (1, 2): (0.943507, 0.775063, 0.994924, 1.000000, 1.470820),
    (1, 3): (0.481535, 0.331389, 0.000000, 0.000000, -1.291521),
    (1, 4): (0.764966, 0.586048, 0.898195, 0.596434, 0.429807),
    (1, 5): (0.615040, 0.445685, 0.000000, 0.000000, -1.170181),
    (2, 3): (0.662742, 0.520484, 0.000000, 0.000000, -1.110857),
    (2, 4): (0.402434, 0.183419, 0.832775, 0.306609, -0.053574),
    (2, 5): (0.191206, 0.071936, 0.603686, 0.000000, -0.923086),
    (3, 4): (0.238358, 0.095319, 0.567703, 0.000000, -0.861714),
    (3, 5): (1.000000, 1.000000, 1.000000, 0.626458, 4.119518),
    (4, 5): (0.481535, 0.246414, 0.524539, 0.000000, -0.609210),
}


@pytest.fixture(scope="module")
def mentions(spark):
    rows = [
        (concept, person)
        for concept, persons in PERSONS_BY_CONCEPT.items()
        for person in persons
    ]
    encoded_df, dictionaries = encode_ids(make_incidence(spark, rows), NODE, seed=123)
    assert dict(dictionaries[NODE].collect()) == {
        202: 1,
        102: 2,
        201: 3,
        301: 4,
        101: 5,
    }
    return encoded_df.withColumn(
        DESCRIPTION, F.when(F.col(NODE) > 1, F.concat(F.lit("concept "), NODE))
    )


@pytest.fixture(scope="module")
def graph(mentions):
    return mine_graph(mentions, cohort_size=10, encoder=BigramEncoder())


def test_scores_and_fusion(graph):
    assert by_pair(graph.edges) == {
        pair: pytest.approx(values, abs=1e-6) for pair, values in EXPECTED_EDGES.items()
    }
    assert graph.model.loadings == pytest.approx(
        [0.549858, 0.535541, 0.483914, 0.420333], abs=1e-6
    )
    assert graph.model.explained_share == pytest.approx(0.709958, abs=1e-6)


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, [(1, 2), (2, 3), (2, 4), (3, 5), (4, 5)]),
        ({"symmetric": True}, [(1, 2), (2, 1), (3, 5), (4, 1), (5, 3)]),
        ({"observed_only": True}, [(1, 2), (2, 4), (3, 5), (4, 5)]),
    ],
)
def test_keeps_edges_ranked_first_by_any_score(mentions, options, expected):
    assert (
        sorted(by_pair(mine_graph(mentions, 10, top_n=1, **options).edges)) == expected
    )


def test_vectors_decode_to_edges_and_work_as_ml_features(graph):
    features = {row.node_number: row.features for row in graph.vectors.collect()}
    indices_by_node = {node: list(vector.indices) for node, vector in features.items()}
    assert indices_by_node == {x: list(range(4 * x, 20)) for x in range(1, 5)}
    for (x, y), values in by_pair(graph.edges).items():
        assert tuple(features[x].toArray()[4 * y - 4 : 4 * y]) == values[:4]
    clustered_df = KMeans(k=2, maxIter=1).fit(graph.vectors).transform(graph.vectors)
    assert clustered_df.select("prediction").distinct().count() == 2


@pytest.mark.parametrize("top_n", [0, 4])
@pytest.mark.parametrize(
    "names", [["place", "jac", "jac_z", "best_rank"], ["fxy", "a", "a_raw", "a.b `c`"]]
)
def test_custom_score_names_do_not_affect_values(mentions, names, top_n):
    scores = [replace(score, name=name) for score, name in zip(DEFAULT_SCORES, names)]
    edges_df = mine_graph(mentions, 10, top_n, scores).edges
    assert edges_df.columns[2:] == [*names, "sim_score"]
    assert by_pair(edges_df) == {
        pair: pytest.approx(values, abs=1e-6) for pair, values in EXPECTED_EDGES.items()
    }


def test_rejects_score_name_that_collides_with_fused_score(mentions):
    with pytest.raises(ValueError, match="sim_score"):
        mine_graph(mentions, scores=[replace(NGD, name="SIM_score")])


def test_string_ids_are_saved_as_numbers_with_ml_ready_embeddings(
    spark, mentions, tmp_path
):
    string_ids_df = mentions.withColumn(NODE, F.concat(F.lit("term "), NODE))
    mine_graph(string_ids_df, 10, top_n=1, encoder=BigramEncoder()).save(
        f"{tmp_path}/graph"
    )
    loaded = MinedGraph.load(spark, f"{tmp_path}/graph")
    assert {dtype for _, dtype in loaded.numbered_edges.dtypes} == {"bigint", "double"}
    assert ("term 3", "term 5") in by_pair(loaded.edges)
    assert all(
        list(row.features) == row.embedding for row in loaded.embeddings.collect()
    )

    no_description_row = (
        loaded.neighborhood_embeddings("ngd").filter("node_number = 1").first()
    )
    assert no_description_row[:3] == (1, 1, None)
    assert no_description_row.neighbor_embedding.toArray() == pytest.approx(
        BigramEncoder()(["concept 2"])[0]
    )


def test_unpruned_vectors_are_split_into_bounded_blocks_that_sum_to_full_vector(
    mentions, graph, monkeypatch
):
    monkeypatch.setattr(vectors, "BLOCK_NEIGHBORS", 2)
    blocked_graph = mine_graph(mentions, cohort_size=10)
    full_vectors = dict(graph.vectors.select(NUMBER, "features").collect())
    blocks = blocked_graph.vectors.collect()
    assert sorted(row[:2] for row in blocks) == [
        (1, 0),
        (1, 1),
        (1, 2),
        (2, 1),
        (2, 2),
        (3, 1),
        (3, 2),
        (4, 2),
    ]
    assert all(
        {index // 8 for index in row.vector_indices} == {row.vector_block}
        for row in blocks
    )
    for node, full_vector in full_vectors.items():
        assert list(
            sum(row.features.toArray() for row in blocks if row[NUMBER] == node)
        ) == list(full_vector.toArray())

    decoded = by_pair(vectors.vectors_to_edges(blocked_graph.vectors, 4, NUMBER))
    assert decoded == {
        pair: pytest.approx(values[:4], abs=1e-6)
        for pair, values in EXPECTED_EDGES.items()
    }
    first_node_rows = (
        blocked_graph.node_features()
        .filter(F.col(NUMBER) == 1)
        .select("kept_edges", "vector_norm")
        .collect()
    )
    assert first_node_rows == [(4, pytest.approx(full_vectors[1].norm(2)))] * 3


def test_hashed_vectors_have_one_fixed_size_row_per_node_and_approximate_inner_products(
    spark,
):
    weight_col = F.sin(F.col("id") / 50 + F.col(X)).alias("w")
    edges_df = (
        spark.range(1, 20_001)
        .withColumn(X, F.explode(F.lit([1, 2])))
        .select(X, F.col("id").alias(Y), weight_col)
    )
    blocks_df = vectors.vector_blocks(edges_df, 20_000, ["w"])
    assert blocks_df.agg(F.count("*"), F.max(F.size("vector_values"))).first() == (
        10,
        vectors.BLOCK_NEIGHBORS,
    )
    first, second = (
        row.features for row in vectors.hashed_vectors(blocks_df, 4_096).collect()
    )
    assert first.size == 4_096 and first.dot(second) == pytest.approx(
        10_000 * math.cos(1), rel=0.1
    )


def test_rejects_vector_size_that_overflows_int32(spark):
    edges_df = make_links(spark, {(1, 2**31 - 1): None})
    assert node_vectors(edges_df, 2**31 - 1, ["w"]).first()[1:4] == (
        2**31 - 1,
        [2**31 - 2],
        [0.0],
    )
    with pytest.raises(ValueError, match="longest vector"):
        node_vectors(edges_df, 2**31, ["w"])


def test_saved_graph_round_trips_and_is_not_overwritten(spark, graph, tmp_path):
    graph.save(f"{tmp_path}/graph")
    loaded = MinedGraph.load(spark, f"{tmp_path}/graph")
    assert loaded.model == graph.model
    for table_name in ("dictionary", "edges", "vectors", "embeddings"):
        assert sorted(getattr(loaded, table_name).collect()) == sorted(
            getattr(graph, table_name).collect()
        )
    assert sorted(row[NODE] for row in loaded.embeddings.collect()) == [2, 3, 4, 5]
    with pytest.raises(FileExistsError):
        graph.save(f"{tmp_path}/graph")


@pytest.mark.parametrize(
    ("rows", "similarities"),
    [([], []), ([(1, 1)], []), ([(1, 1), (2, 1), (1, 2)], [0.0])],
)
def test_handles_too_few_nodes_for_fusion(spark, graph, rows, similarities):
    edges_df = mine_graph(make_incidence(spark, rows), top_n=5).edges
    assert edges_df.dtypes == graph.edges.dtypes
    assert [row.sim_score for row in edges_df.collect()] == similarities


def test_error_names_missing_columns(mentions):
    with pytest.raises(MissingInputError, match=DESCRIPTION):
        mine_graph(mentions.drop(DESCRIPTION), encoder=BigramEncoder())


def test_loading_signs_are_deterministic_for_anticorrelated_and_constant_scores(spark):
    rows = [(0.3, 0.2, 0.8), (0.3, 0.8, 0.2), (0.3, 0.5, 0.5)]
    edges_df = create_small_table(spark, rows, "flat double, up double, down double")
    assert fit_fusion(edges_df, ["flat", "up", "down"]).loadings == pytest.approx(
        [0, 0.5**0.5, -(0.5**0.5)]
    )
    assert {row.sim_score for row in fuse_scores(edges_df, ["flat"]).collect()} == {0.0}


def test_weighted_fit_matches_fit_on_repeated_rows(spark, tmp_path):
    weighted_df = create_small_table(
        spark,
        [(0.1, None, 3), (0.7, 0.4, 1), (1.0, 0.3, 2)],
        "a double, b double, times int",
    )
    expected = fit_fusion(
        weighted_df.withColumn("copy", F.explode(F.sequence(F.lit(1), "times"))),
        ["a", "b"],
    )
    fit_fusion(weighted_df, ["a", "b"], "times").save(spark, f"{tmp_path}/model.json")
    model = FusionModel.load(spark, f"{tmp_path}/model.json")
    for field in ("means", "stddevs", "loadings", "explained_share", "edges"):
        assert getattr(model, field) == pytest.approx(getattr(expected, field))
