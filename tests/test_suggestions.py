"""Test vote partitioning and edge-case input handling in node recommendations. All data is synthetic."""

import pytest

from pairloom.analysis import local_structure
from pairloom.analysis.local_structure import recommend_nodes
from pairloom.columns import X, Y
from pairloom.workspace import create_small_table
from tests.frames import by_pair, make_incidence, make_links, get_operator_metrics


@pytest.fixture(params=["10m", "-1"], ids=["broadcast", "shuffled"])
def joins(request, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": request.param})


def suggestions_from_many_votes(spark):
    records = make_incidence(
        spark,
        [
            ((person + offset) % 100, person)
            for person in range(500)
            for offset in range(4)
        ],
    )
    edges = make_links(
        spark,
        {
            (node, (node + offset) % 100): 1.0
            for node in range(100)
            for offset in range(1, 11)
        },
    )
    suggestions = recommend_nodes(records, edges, "w", 1)
    assert [row[2:] for row in suggestions.collect()] == [(4.0, 4, 1)] * 500
    return suggestions


def test_votes_are_not_shuffled_for_small_graph(spark):
    assert (
        max(
            get_operator_metrics(
                suggestions_from_many_votes(spark), "Exchange", "shuffleRecordsWritten"
            )
        )
        == 2000
    )


def test_shuffle_partitions_scale_with_vote_count(spark, joins, monkeypatch):
    monkeypatch.setattr(local_structure, "VOTES_PER_TASK", 500)
    num_partitions = max(40, spark.sparkContext.defaultParallelism)
    assert set(
        get_operator_metrics(
            suggestions_from_many_votes(spark), "Exchange", "numPartitions"
        )
    ) == {num_partitions}


def test_handles_skew_from_oversized_record_and_hot_node(spark, joins, monkeypatch):
    monkeypatch.setattr(local_structure, "VOTES_PER_TASK", 100)
    records = make_incidence(
        spark,
        [
            *((node, 0) for node in range(200)),
            *((0, person) for person in range(1, 200)),
        ],
    )
    edges = make_links(
        spark,
        {
            (node, neighbor): 0.5
            for node in range(200)
            for neighbor in (node + 1, 300 + node % 2)
        },
    )
    expected_oversized = {
        (0, 300): (50.0, 100, 1),
        (0, 301): (50.0, 100, 2),
        (0, 200): (0.5, 1, 3),
    }
    expected_others = {
        (person, node): (0.5, 1, rank)
        for person in range(1, 200)
        for node, rank in ((1, 1), (300, 2))
    }
    assert (
        by_pair(recommend_nodes(records, edges, "w", 3))
        == expected_oversized | expected_others
    )


def test_handles_nulls_duplicates_self_loops_and_empty_inputs(spark, joins):
    records = make_incidence(
        spark, [(1, 0), (1, 0), (2, 0), (None, 0), (1, None), (9, 1)]
    )
    edge_rows = [
        (1, 1, 9.0),
        (1, 2, 9.0),
        (1, 3, 1.0),
        (1, 3, 1.0),
        (1, 4, None),
        (1, None, 0.5),
        (None, 5, 9.0),
    ]
    edges = create_small_table(spark, edge_rows, f"{X} bigint, {Y} bigint, w double")
    expected = {(0, 3): (2.0, 2, 1), (0, None): (0.5, 1, 2), (0, 4): (None, 0, 3)}
    assert by_pair(recommend_nodes(records, edges, "w", 5)) == expected
    assert recommend_nodes(records.limit(0), edges, "w", 5).isEmpty()
    assert recommend_nodes(records, edges.limit(0), "w", 5).isEmpty()
