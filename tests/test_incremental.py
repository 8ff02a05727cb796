"""Tests for incremental state under replayed batches, corrections and failures. All records are synthetic."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from pairloom import BigramEncoder
from pairloom.incremental.corrections import CorrectedCounts
from pairloom.incremental.counts import StoredCounts
from pairloom.incremental.embeddings import StoredEmbeddings
from pairloom.incremental.episodes import StoredEpisodes
from pairloom.incremental.history import prefilter_by_keys, filter_to_batch_keys
from pairloom.incremental.registry import NodeRegistry
from pairloom.sources import state
from pairloom.sources.state import StateStore, sum_counts_upsert
from pairloom.workspace import create_small_table
from tests.frames import by_pair, make_incidence


def make_counts(spark, rows):
    return create_small_table(spark, rows, "key string, n bigint")


def make_count_store(spark, folder):
    return StateStore(spark, str(folder), {"tally": sum_counts_upsert(["key"], "n")})


def test_failed_commit_preserves_last_committed_state(spark, tmp_path):
    store = make_count_store(spark, tmp_path)
    df = make_counts(spark, [("a", 1)])
    store.commit({"tally": df})
    with pytest.raises(Exception, match="stopped"):
        store.commit(
            {
                "tally": df,
                "other": spark.range(1).filter(F.raise_error("stopped").isNull()),
            }
        )
    assert (
        make_count_store(spark, tmp_path).read("tally").collect()
        == store.read("tally").collect()
        == [("a", 1)]
    )


def test_commit_rejects_concurrent_write_and_schema_mismatch(spark, tmp_path):
    first_writer = make_count_store(spark, tmp_path)
    second_writer = make_count_store(spark, tmp_path)
    first_writer.commit({"tally": make_counts(spark, [("a", 1)])})
    with pytest.raises(FileExistsError):
        second_writer.commit({"tally": make_counts(spark, [("b", 1)])})
    with pytest.raises(ValueError, match="do not fit"):
        first_writer.commit({"tally": spark.range(1)})


def test_compaction_preserves_totals_and_deletes_only_current_run_folders(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(state, "FOLDERS_PER_COMPACTION", 2)
    monkeypatch.setattr(state, "READABLE_VERSIONS", 0)
    make_count_store(spark, tmp_path).commit(
        {"tally": make_counts(spark, [("gone", 7)])}
    )
    [previous_run_folder] = (tmp_path / "data").iterdir()
    store = make_count_store(spark, tmp_path)
    for _ in range(7):
        store.commit({"tally": make_counts(spark, [("gone", -1), ("kept", 2)])})
    assert store.read("tally").collect() == [("kept", 14)]
    assert (
        previous_run_folder.exists() and len(list((tmp_path / "data").iterdir())) == 2
    )


def test_unreferenced_folders_from_previous_runs_are_reported_as_expired(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(state, "READABLE_VERSIONS", 1)
    make_count_store(spark, tmp_path).commit(
        {"tally": make_counts(spark, [("lasting", 1)])}
    )
    for i in range(5):
        make_count_store(spark, tmp_path).commit(
            replacements={"latest": make_counts(spark, [("a", i)])}
        )
    expired = make_count_store(spark, tmp_path).expired_folders()
    assert sorted(spark.read.parquet(*expired).collect()) == [
        ("a", 0),
        ("a", 1),
        ("a", 2),
    ]


def test_small_batch_prunes_history_scan(spark, like_a_cluster, settings, tmp_path):
    settings(
        {"spark.sql.shuffle.partitions": "20", "spark.sql.adaptive.enabled": "false"}
    )
    store = StateStore(spark, str(tmp_path), sorted_by={"facts": "key"})
    store.commit(
        {
            "facts": spark.range(100_000).select(
                F.pmod(F.xxhash64("id"), 5_000).alias("key")
            )
        }
    )
    matched_df = filter_to_batch_keys(
        store.read("facts"),
        create_small_table(spark, [(17,), (4_000,), (None,)], "key bigint"),
        ["key"],
    )
    assert {row.key for row in matched_df.collect()} == {17, 4_000}
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 20_000


def test_merge_pairs_new_nodes_with_existing_nodes_and_is_idempotent(spark, tmp_path):
    stored = StoredCounts(spark, str(tmp_path))
    late_batch = make_incidence(spark, [(2, 10), (1, 10), (4, 10), (4, 11)])
    for batch in (
        make_incidence(spark, [(2, 10), (3, 10), (3, 11)]),
        late_batch,
        late_batch,
    ):
        stored.merge(batch)
    assert stored.store.version == 2
    assert by_pair(stored.pairs()) == {
        (1, 2): 1,
        (1, 3): 1,
        (1, 4): 1,
        (2, 3): 1,
        (2, 4): 1,
        (3, 4): 2,
    }
    assert by_pair(stored.counts().observed())[3, 4] == (2, 2, 2, 2)


def test_corrections_retract_pairs_unless_another_record_supports_them(spark, tmp_path):
    def make_records(*rows):
        schema = "source_table string, record_id int, loaded_at int, person_id int, concept_id int"
        return create_small_table(spark, rows, schema)

    stored = CorrectedCounts(spark, str(tmp_path))
    first_person_rows = [
        ("a", 1, 5, 1, 10),
        ("b", 1, 5, 1, 10),
        ("a", 2, 5, 1, 20),
        ("a", 3, 5, 1, 30),
    ]
    stored.merge(make_records(*first_person_rows, ("a", 4, 5, 2, 10)))
    unmapped = ("a", 1, 6, 1, 0)
    reassigned = ("a", 3, 6, 2, 30)
    stale = ("a", 2, 4, 1, 99)
    batch = make_records(unmapped, reassigned, stale)
    report = by_pair(stored.merge_and_report(batch))
    assert report == {
        (10, 20): (1, 1, 0, 0),
        (10, 30): (1, 1, 1, 1),
        (20, 30): (1, 0, 0, 1),
    }
    assert by_pair(stored.merge_and_report(batch)) == {
        (10, 20): (1, 1, 0, 0),
        (10, 30): (1, 1, 0, 0),
    }
    assert stored.store.version == 2 and stored.records().count() == 5

    # The record reassigned to person 2 must not pair with records added later for person 1.
    stored.merge(make_records(("a", 5, 7, 1, 40)))
    assert by_pair(stored.pairs()) == {
        (10, 20): 1,
        (10, 30): 1,
        (10, 40): 1,
        (20, 40): 1,
    }


def test_extending_dictionary_preserves_existing_ids(spark, tmp_path):
    for nodes in ([5, 9], [9, 7, 1, None], [9, 7, 1]):
        registry = NodeRegistry(spark, str(tmp_path))
        registry.extend(make_incidence(spark, [(node, 0) for node in nodes]))
    assert dict(registry.dictionary().collect()) == {5: 1, 9: 2, 1: 3, 7: 4}
    assert registry.store.version == 2


def test_refresh_encodes_only_new_and_changed_descriptions(spark, tmp_path):
    num_encoded = spark.sparkContext.accumulator(0)

    def counting_encoder(texts):
        num_encoded.add(len(texts))
        return BigramEncoder()(texts)

    counting_encoder.dimension = 64

    def refresh(descriptions):
        df = create_small_table(
            spark, list(descriptions.items()), "node_id int, node_description string"
        )
        rows = (
            StoredEmbeddings(spark, str(tmp_path), counting_encoder)
            .refresh(df)
            .collect()
        )
        assert all(
            row.embedding == list(BigramEncoder()([descriptions[row.node_id]])[0])
            for row in rows
        )
        return [row.status for row in sorted(rows)], num_encoded.value

    assert refresh({1: "same", 2: "old"}) == (["inserted", "inserted"], 2)
    assert refresh({1: "same", 2: "new", 3: ""}) == (
        ["unchanged", "updated", "inserted"],
        4,
    )
    assert refresh({1: "same", 2: "new", 3: ""}) == (["unchanged"] * 3, 4)


def test_late_arriving_row_merges_two_episodes(spark, tmp_path):
    def day(offset):
        return date(2020, 1, 1) + timedelta(offset)

    def make_facts(*rows):
        dated_rows = [(node, 1, day(offset)) for node, offset in rows]
        return create_small_table(
            spark, dated_rows, "node_id int, occurrence_id int, d date"
        )

    stored = StoredEpisodes(spark, str(tmp_path), "d", 30)
    stored.merge(make_facts((7, 0), (8, 60), (9, 91)))
    assert stored.episodes().count() == 3
    for _ in range(2):
        stored.merge(make_facts((8, 30)))
        assert sorted(stored.episodes().collect()) == [
            (1, day(0), day(60), [7, 8]),
            (1, day(91), day(91), [9]),
        ]


def test_prefilter_limits_shuffled_history_for_scattered_batch_keys(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr("pairloom.incremental.history.FILTER_WORDS", 200)
    history = spark.range(300_000).select(
        F.xxhash64(F.col("id") % 100_000).alias("person"), "id"
    )
    batch = spark.range(0, 100_000, 100).select(F.xxhash64("id").alias("person"))
    assert 3_000 <= prefilter_by_keys(history, batch).count() < 7_000
    assert filter_to_batch_keys(history, batch, ["person"]).count() == 3_000
