"""Large upserts use all cores and avoid unnecessary sorts and comparisons."""

from pairloom.incremental import corrections
from pairloom.incremental.history import touched_in
from pairloom.sources import state
from pairloom.sources.state import StateStore, keep_latest_upsert
from pairloom.workspace import materialize, create_small_table
from tests.frames import by_pair, get_physical_plan


def test_large_table_has_bucket_per_core_and_join_reuses_sort_order(
    spark, like_a_cluster, tmp_path, monkeypatch
):
    monkeypatch.setattr(state, "BUCKET_BYTES", 300_000)
    records_df = spark.range(40_000).selectExpr(
        "string(id % 2)", "id div 2", "xxhash64(id)"
    )
    records_df = materialize(records_df.toDF("source", "record", "payload"))
    store = StateStore(
        spark, str(tmp_path), sorted_by={"records": ["source", "record"]}
    )
    store.commit({"records": records_df})

    [data_dir] = (tmp_path / "data").iterdir()
    assert len(list(data_dir.glob("*.parquet"))) >= min(
        100, spark.sparkContext.defaultParallelism
    )
    batch_df = records_df.filter("source = '1' AND record % 100 = 0")
    matched_df = touched_in(store, "records", batch_df)
    assert sorted(matched_df.collect()) == sorted(batch_df.collect())
    assert "Sort [record" in get_physical_plan(
        matched_df
    ) and "Sort [source" not in get_physical_plan(matched_df)


def test_upsert_breaks_version_ties_by_largest_value_with_nulls_last(spark):
    rows = [
        (1, 5, "a"),
        (1, 5, "b"),
        (1, 5, "b"),
        (1, 5, None),
        (1, 4, "z"),
        (2, None, "z"),
        (2, 0, None),
    ]
    df = create_small_table(
        spark,
        [*rows, (None, 1, "a"), (None, 2, "a")],
        "key int, version int, _age string",
    )
    latest_df = keep_latest_upsert(["key"], "version")(df)
    assert latest_df.orderBy("key").collect() == [
        (None, 2, "a"),
        (1, 5, "b"),
        (2, 0, None),
    ]


def test_merge_looks_up_only_batch_records_even_without_support_table(
    spark, tmp_path, monkeypatch
):
    def make_records(*rows):
        df = create_small_table(
            spark,
            [("t", *row) for row in rows],
            "a string, b long, c long, d long, e long",
        )
        return df.toDF(*corrections.RECORD_FIELDS)

    def spy_touched_in(store, name, batch_df, *args):
        lookups.append((name, batch_df.count()))
        return touched_in(store, name, batch_df, *args)

    lookups = []
    counts = corrections.CorrectedCounts(spark, str(tmp_path))
    pairs_df = create_small_table(
        spark, [(10, 20, 1)], "x_node_id long, y_node_id long, fxy long"
    )
    counts.store.commit(
        {
            "records": make_records((1, 0, 7, 10), (2, 0, 7, 20), (3, 0, 7, 20)),
            "pairs": pairs_df,
        }
    )
    monkeypatch.setattr(corrections, "touched_in", spy_touched_in)
    counts.merge(make_records((1, 1, 7, 30), (2, 1, None, 20)))
    assert by_pair(counts.pairs()) == {(20, 30): 1}
    assert [row_count for name, row_count in lookups if name == "records"] == [2]
