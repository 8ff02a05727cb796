"""Test that lookups do not shuffle a large bucketed history, and that bucketing does not change job results."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pairloom.incremental.history import touched_in
from pairloom.queries.index import all_queries
from pairloom.sources import state
from pairloom.sources.state import StateStore
from pairloom.workspace import run_concurrently, create_small_table
from tests.comparison import assert_same_table, run_sql

NUM_PERSONS = 100_000


def make_store(spark, folder):
    return StateStore(spark, str(folder), sorted_by={"facts": "person"})


def total(plan, metric_name):
    """Sum a metric over all nodes of an executed plan."""
    node_metric = plan.metrics().get(metric_name)
    children = plan.children()
    children_total = sum(
        total(children.apply(index), metric_name) for index in range(children.size())
    )
    return children_total + (
        node_metric.get().value() if node_metric.isDefined() else 0
    )


@pytest.mark.parametrize("hot_rows", [0, 150_000], ids=["even", "a third in one key"])
def test_lookup_across_buckets_shuffles_only_batch_keys(
    spark, like_a_cluster, settings, tmp_path, monkeypatch, hot_rows
):
    settings(
        {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.enabled": "false"}
    )
    monkeypatch.setattr(state, "BUCKET_BYTES", 300_000)
    person = (
        F.when(F.col("id") < 0, 0)
        .otherwise(F.col("id") % NUM_PERSONS)
        .cast("int")
        .alias("person")
    )
    make_store(spark, tmp_path).commit(
        {"facts": spark.range(-hot_rows, 3 * NUM_PERSONS).select("id", person)}
    )

    [folder] = (tmp_path / "data").iterdir()
    row_counts = [pq.read_metadata(file).num_rows for file in folder.glob("*.parquet")]
    assert 4 < len(row_counts) < 40 and max(row_counts) < 1.5 * sum(row_counts) / len(
        row_counts
    )

    matched_df = touched_in(
        make_store(spark, tmp_path),
        "facts",
        spark.range(0, NUM_PERSONS, 100).toDF("person"),
    )
    assert sorted(row.id for row in matched_df.collect()) == [
        *range(-hot_rows, 0),
        *range(0, 3 * NUM_PERSONS, 100),
    ]
    assert (
        1_000
        <= total(
            matched_df._jdf.queryExecution().executedPlan(), "shuffleRecordsWritten"
        )
        < 1_200
    )


def test_unbucketed_and_bucketed_folders_are_read_and_compacted_together(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(state, "BUCKET_BYTES", 20_000)
    monkeypatch.setattr(state, "FOLDERS_PER_COMPACTION", 3)
    store = make_store(spark, tmp_path)
    batch_df = create_small_table(spark, [(7,), (7,), (None,), (-5,)], "person bigint")
    assert touched_in(store, "facts", batch_df).isEmpty()

    store.commit(
        {"facts": spark.range(20_000).selectExpr("id AS person", "id AS _salt")}
    )
    expected = [(7, 7)]
    for value in (8, 9):
        store.commit(
            {
                "facts": create_small_table(
                    spark, [(7, value), (None, value)], "person bigint, _salt bigint"
                )
            }
        )
        expected.append((7, value))
        assert len(store.by_layout("facts")[1]) == 1
        assert sorted(touched_in(store, "facts", batch_df).collect()) == expected
    assert (
        store.read("facts").count() == 20_004
        and touched_in(store, "facts", batch_df.limit(0)).isEmpty()
    )


def test_incremental_jobs_match_reference_sql_with_fully_bucketed_history(
    spark, made_up_folder, monkeypatch
):
    monkeypatch.setattr(state, "BUCKET_BYTES", 1)
    monkeypatch.setattr(state, "MAX_TASKS", 3)
    names = ["pair_counts_merge", "corrected_facts_upsert"]
    names += ["stream_node_frequency", "stream_monthly_pairs", "stream_care_episodes"]
    queries = [all_queries()[name] for name in names]
    jobs = (
        lambda query=query: query.run(spark, made_up_folder).toArrow()
        for query in queries
    )
    for query, actual in zip(queries, run_concurrently(spark, *jobs)):
        assert_same_table(actual, run_sql(query.sql, made_up_folder))
