"""Check pruned nearest-neighbor search over sparse rows against brute-force matrix multiplication."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pairloom.operators import sparse_search
from pairloom.operators.neighbors import ITEM, QUERY, SCORE
from pairloom.operators.ranking import PLACE
from pairloom.operators.sparse_search import SparseSearch
from pairloom.workspace import create_small_table


def make_sparse_entries(spark, matrix, columns):
    entries = [
        (int(row), int(columns[col]), float(matrix[row, col]))
        for row, col in zip(*matrix.nonzero())
    ]
    return create_small_table(spark, entries, "row bigint, column bigint, value double")


def assert_matches_exact_search(search, matrix, columns):
    dot_products = (matrix * np.sign(columns)) @ matrix.T
    norms = np.sqrt(
        np.where(dot_products.diagonal() > 1e-12, dot_products.diagonal(), np.inf)
    )
    cosines = dot_products / np.outer(norms, norms)
    expected = []
    for row, scores in enumerate(cosines):
        ranked = [
            item
            for item in np.argsort(-scores.round(9), kind="stable")
            if item != row and scores[item] > 1e-12
        ]
        expected += [
            (row, rank, item) for rank, item in enumerate(ranked[: search.n], 1)
        ]
    actual = sorted(search.nearest().select(QUERY, PLACE, ITEM, SCORE).collect())
    assert [row[:3] for row in actual] == expected
    assert [row[SCORE] for row in actual] == pytest.approx(
        [cosines[row, item] for row, _, item in expected]
    )


def test_clustered_rows_probe_few_blocks_despite_shared_hub_column(
    spark, like_a_cluster, monkeypatch, record_property
):
    monkeypatch.setattr(sparse_search, "TILE_ROWS", 50)
    rng = np.random.default_rng(0)
    num_topics = 80
    topic_width = 12
    matrix = np.zeros((2_000, num_topics * topic_width + 1))
    columns = np.arange(1, num_topics * topic_width + 2)
    for row, topic in enumerate(rng.integers(num_topics, size=len(matrix))):
        matrix[
            row, topic * topic_width + rng.choice(topic_width, 10, replace=False)
        ] = rng.uniform(0.5, 1, 10)
    matrix[:, -1] = rng.uniform(0.2, 0.6, len(matrix))

    search = SparseSearch.of(make_sparse_entries(spark, matrix, columns), 5)
    replicated_entries = search.visitors.agg(F.sum(F.size("entries"))).first()[0]
    probe_fraction = replicated_entries / (
        np.count_nonzero(matrix) * (search.blocks - 1)
    )
    record_property("share of visits made", probe_fraction)
    assert search.blocks == 40 and probe_fraction < 0.15
    assert_matches_exact_search(search, matrix, columns)


@pytest.mark.parametrize(
    "values", [[1.0], [-2.0, -0.5, 1.0, 3.0]], ids=["many ties", "both signs"]
)
def test_pruning_is_exact_with_ties_and_subtracted_columns_across_many_blocks(
    spark, monkeypatch, values
):
    monkeypatch.setattr(sparse_search, "TILE_ENTRIES", 40)
    monkeypatch.setattr(sparse_search, "SLAB_ROWS", 7)
    monkeypatch.setattr(sparse_search, "SLAB_COLUMNS", 4)
    rng = np.random.default_rng(len(values))
    columns = np.array([-2, -1, *range(1, 11)])
    matrix = (
        rng.choice(values, (150, 12))
        * (rng.random((150, 12)) < 0.25)
        * np.where(columns < 0, 0.4, 1)
    )
    search = SparseSearch.of(make_sparse_entries(spark, matrix, columns), 3)
    assert search.blocks > 8
    assert_matches_exact_search(search, matrix, columns)


@pytest.mark.parametrize("size", [0, 1, 6])
def test_rows_with_no_shared_columns_have_no_neighbors(spark, monkeypatch, size):
    monkeypatch.setattr(sparse_search, "TILE_ROWS", 2)
    assert (
        SparseSearch.of(
            make_sparse_entries(spark, np.eye(size), np.arange(1, size + 1)), 3
        )
        .nearest()
        .isEmpty()
    )
