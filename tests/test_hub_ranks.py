"""Tests that ranking a hub's edges is distributed across tasks and matches the result of a single sort."""

import math
import random

from pyspark.sql import functions as F

from pairloom.columns import X, Y
from pairloom.operators import ordering, ranking
from pairloom.operators.ranking import rank_neighbors
from pairloom.workspace import materialize, create_small_table


def test_hub_ranks_match_reference_with_ties_missing_scores_and_name_collisions(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(ranking, "MAX_EDGES_PER_SORT", 20)
    rng = random.Random(0)
    scores = [None, math.nan, -1.0, 0.0, 0.25, 0.25 + 1e-12, 0.5, math.inf]
    degrees = {"hub": 300, None: 90, "": 60, "small": 7, "leaf": 1}
    rows = [
        (x, f"{y:03}", *rng.choices(scores, k=2), y, "old")
        for x in degrees
        for y in range(degrees[x])
    ]
    edges = create_small_table(
        spark,
        rows,
        f"{X} string, {Y} string, score double, key double, serial int, key_rank string",
    )

    def expected_rank(edge, score_index):
        def sort_key(row):
            is_missing = row[score_index] is None or math.isnan(row[score_index])
            return is_missing, 0 if is_missing else -round(row[score_index], 9), row[1]

        return 1 + sum(
            sort_key(row) < sort_key(edge) for row in rows if row[0] == edge[0]
        )

    ranked = rank_neighbors(edges, ["score", "key"])
    assert ranked.columns == [*edges.columns, "score_rank"]
    actual = ranked.select(X, Y, "serial", "score_rank", "key_rank").collect()
    assert len(actual) == len(rows)
    assert set(map(tuple, actual)) == {
        (*row[:2], row[4], expected_rank(row, 2), expected_rank(row, 3)) for row in rows
    }


def test_hub_sort_is_balanced_across_tasks(
    spark, like_a_cluster, settings, monkeypatch
):
    settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    )
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(ranking, "MAX_EDGES_PER_SORT", 5_000)
    monkeypatch.setattr(ordering, "materialize", materialize_spy)
    node = F.when(F.col("id") < 60_000, 0).otherwise(F.col("id") % 1_000 + 1)
    edges = spark.range(180_000).select(
        node.alias(X), F.col("id").alias(Y), (-F.col("id")).cast("double").alias("w")
    )

    hub_edges = rank_neighbors(edges, ["w"]).filter(F.col(X) == 0)
    assert hub_edges.filter(F.col("w_rank") == F.col(Y) + 1).count() == 60_000
    [partitioned_df] = materialized_dfs
    partition_sizes = [
        size for _, size in partitioned_df.groupBy("_range").count().collect()
    ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 2 * 60_000 / 16


def test_empty_edge_table_gets_rank_columns(spark):
    ranked = rank_neighbors(
        create_small_table(spark, [], f"{X} bigint, {Y} bigint, w double"), ["w"]
    )
    assert ranked.dtypes[-1] == ("w_rank", "bigint") and ranked.isEmpty()
