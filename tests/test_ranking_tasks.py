"""Test that ranking parallelism scales with edge count, regardless of input partitioning or session config."""

import pytest
from pyspark.sql import functions as F

from pairloom import workspace
from pairloom.columns import X, Y
from pairloom.operators import ranking


@pytest.fixture(autouse=True)
def small_sorts(like_a_cluster, monkeypatch):
    monkeypatch.setattr(workspace, "ROWS_PER_SORT", 4_000, raising=False)
    monkeypatch.setattr(ranking, "MAX_EDGES_PER_SORT", 500)


def make_single_partition_edges(spark, hub_edges):
    """Build one partition of 800 nodes with 50 edges each, plus a null-ID hub with `hub_edges` edges."""
    node = F.when(F.col("id") >= 0, F.col("id") % 800)
    edges = spark.range(-hub_edges, 40_000, 1, 1).select(
        node, "id", F.col("id") * 1.0, F.col("id") * -1.0
    )
    return edges.toDF(X, Y, "up", "down")


def max_partition_size(df):
    return max(size for _, size in df.groupBy(F.spark_partition_id()).count().collect())


@pytest.mark.parametrize("hub_edges", [0, 10_000])
def test_pruning_sorts_bounded_rows_per_task(spark, monkeypatch, hub_edges):
    max_sizes = []
    top_per_group = ranking.top_per_group

    def top_per_group_spy(df, *args):
        max_sizes.append(max_partition_size(df))
        return top_per_group(df, *args)

    monkeypatch.setattr(ranking, "top_per_group", top_per_group_spy)
    pruned_df = ranking.keep_top_n(
        make_single_partition_edges(spark, hub_edges), ["up", "down"], 2
    )

    neighbors = {node: range(node, 40_000, 800) for node in range(800)} | {
        None: range(-hub_edges, 0)
    }
    rank_by_index = {0: 1, 1: 2, -2: 2, -1: 1}
    expected = [
        (node, ids[i], rank)
        for node, ids in neighbors.items()
        if ids
        for i, rank in rank_by_index.items()
    ]
    assert pruned_df.select(X, Y, "best_rank").orderBy(Y).collect() == sorted(
        expected, key=lambda edge: edge[1]
    )
    assert max(max_sizes) < 8_000


@pytest.mark.parametrize("hub_edges", [0, 2_000])
def test_ranking_all_edges_sorts_bounded_rows_per_task(spark, hub_edges):
    ranked_df = ranking.rank_neighbors(
        make_single_partition_edges(spark, hub_edges), ["up", "down"]
    )
    actual = ranked_df.withColumn("task", F.spark_partition_id()).toPandas()
    non_hub = actual[actual[Y] >= 0]
    assert len(actual) == 40_000 + hub_edges
    assert all(non_hub.down_rank == non_hub[Y] // 800 + 1) and all(
        non_hub.up_rank == 51 - non_hub.down_rank
    )
    assert actual.task.value_counts().max() < 4_000
