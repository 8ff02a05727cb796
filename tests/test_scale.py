"""Test physical plan properties and scratch storage behavior that only matter on a cluster."""

import re
from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from pairloom import (
    ClinicalEdgeJob,
    Cooccurrence,
    Tables,
    count_cooccurrence,
    encode_ids,
    score_pairs,
    workspace,
)
from pairloom.analysis.score_statistics import agreement, all_edges_with_model
from pairloom.columns import NODE, OCCURRENCE, X, Y
from pairloom.graph.messages import iterate_until_converged
from pairloom.operators.dictionary import build_dictionary
from pairloom.operators.lookup import lookup
from pairloom.operators.pruning import prune_pair_counts
from pairloom.operators.ranking import keep_top_n
from pairloom.operators.scoring import build_unpruned_edges
from pairloom.plans import clinical
from pairloom.queries.terms import SIMPLE_MATCHING
from pairloom.sources.clinical import person_incidence
from pairloom.sources.counts import load_counts, save_counts
from tests.frames import get_physical_plan


@pytest.fixture
def facts(spark, made_up_folder):
    return person_incidence(Tables.in_folder(spark, made_up_folder))


def test_fact_scans_prune_columns_and_push_down_filters(settings, facts):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(facts)
    assert "ReadSchema: struct<person_id:bigint,drug_concept_id:bigint>" in plan
    assert "Not(EqualTo(drug_concept_id,0))" in plan


def test_scoring_avoids_python_udfs_cross_joins_single_partitions_and_forced_broadcasts(
    like_a_cluster, facts
):
    plan = get_physical_plan(score_pairs(facts)) + get_physical_plan(
        build_dictionary(facts, NODE)
    )
    for operator in (
        "Python",
        "InArrow",
        "CartesianProduct",
        "Broadcast",
        "SinglePartition",
    ):
        assert operator not in plan


def test_pruning_limits_each_group_before_the_shuffle(spark):
    edges = (
        spark.range(100)
        .select(F.col("id") % 3, "id", F.sin("id"), F.cos("id"))
        .toDF(X, Y, "a", "b")
    )
    assert "5, Partial" in get_physical_plan(keep_top_n(edges, ["a", "b"], 5))


def partition_sizes(df):
    return [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]


@pytest.fixture
def without_help_for_skew(like_a_cluster, settings):
    settings(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.skewJoin.enabled": "false",
        }
    )


@pytest.mark.parametrize("hot", [0, None], ids=["a hot id", "many nulls"])
def test_hot_key_is_split_when_dictionary_is_too_large_to_broadcast(
    spark, without_help_for_skew, hot
):
    df = spark.range(60_000).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(hot), F.xxhash64("id")
    )
    encoded_df, _ = encode_ids(df.toDF(NODE, "payload"), NODE)
    sizes = partition_sizes(encoded_df)
    assert sum(sizes) == 60_000 and len(sizes) == 16 and max(sizes) < 1.6 * 60_000 / 16


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, like_a_cluster, how):
    df = spark.range(900).select(
        F.least(F.col("id") % 10, F.lit(4)).cast("int").alias("key"), "id"
    )
    lookup_df = workspace.create_small_table(
        spark, [(4, "a"), (4, "b"), (1, "c"), (None, "d")], "key bigint, _salt string"
    )
    joined_df = lookup(df, lookup_df, "key", how)
    assert "explode" in get_physical_plan(joined_df)
    assert Counter(joined_df.collect()) == Counter(
        df.join(lookup_df, "key", how).collect()
    )


def test_all_pairs_are_generated_once_and_after_the_last_shuffle(
    like_a_cluster, facts, monkeypatch
):
    counts = count_cooccurrence(facts)
    downstream_plan, generator, _ = get_physical_plan(
        build_unpruned_edges(counts)
    ).partition("Generate posexplode")
    assert (
        generator
        and "Exchange" not in downstream_plan
        and "Join" not in downstream_plan
    )

    all_pairs = Cooccurrence.all_pairs
    monkeypatch.setattr(
        Cooccurrence,
        "all_pairs",
        lambda self: all_pairs(self).filter(F.raise_error("early").isNull()),
    )
    build_unpruned_edges(counts)
    all_edges_with_model(counts)


def has_no_shuffle_or_join_after_generate(df):
    downstream_plan, generator, _ = get_physical_plan(df).partition(
        "Generate posexplode"
    )
    return (
        generator
        and "Exchange" not in downstream_plan
        and "Join" not in downstream_plan
    )


def test_clinical_job_has_no_shuffle_or_join_after_pair_generation(
    like_a_cluster, spark, made_up_folder, monkeypatch
):
    saved_dfs = []
    monkeypatch.setattr(
        clinical, "save_table", lambda edges, *args: saved_dfs.append(edges)
    )
    ClinicalEdgeJob(
        Tables.in_folder(spark, made_up_folder),
        workspace.new_scratch_path(spark, "job"),
    ).run()
    assert has_no_shuffle_or_join_after_generate(*saved_dfs)


def test_oversized_document_pairs_are_generated_once_and_after_the_last_shuffle(
    spark, like_a_cluster, monkeypatch
):
    document = F.when(F.col("id") < 3_000, -1).otherwise(F.col("id") % 100)
    counts = count_cooccurrence(
        spark.range(3_500)
        .select(F.col("id") * 7 % 3_100, document)
        .toDF(NODE, OCCURRENCE)
    )
    assert counts.giant_count == 1 and has_no_shuffle_or_join_after_generate(
        counts.observed()
    )

    observed = Cooccurrence.observed
    monkeypatch.setattr(
        Cooccurrence,
        "observed",
        lambda self: observed(self).filter(F.raise_error("early").isNull()),
    )
    build_unpruned_edges(counts, observed_only=True)
    all_edges_with_model(counts, observed_only=True)


def test_frequency_class_pairs_are_not_shuffled_between_join_and_sort(
    like_a_cluster, facts
):
    plan = get_physical_plan(
        prune_pair_counts(count_cooccurrence(facts), 3, [SIMPLE_MATCHING])
    ).splitlines()
    join_index = next(i for i, line in enumerate(plan) if "ShuffledHashJoin" in line)
    sort_index = max(
        i for i, line in enumerate(plan[:join_index]) if "+- Sort [band" in line
    )
    assert not any("Exchange" in line for line in plan[sort_index:join_index])


@pytest.fixture
def star(spark, settings, like_a_cluster):
    """Return counts for a star graph with one hub in all 40,000 pairs, with AQE off so Spark cannot mitigate skew."""
    settings(
        {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.enabled": "false"}
    )
    nodes = spark.range(40_001).selectExpr(
        "id node_id", "if(id = 20000, 40000L, 1L) frequency", "40000L cohort_size"
    )
    pairs = nodes.filter("frequency = 1").selectExpr(
        "least(node_id, 20000)", "greatest(node_id, 20000)", "frequency"
    )
    return Cooccurrence(*workspace.materialize_all(nodes, pairs.toDF(X, Y, "fxy")))


def test_hub_pairs_are_joined_to_counts_once_without_skew(star):
    sizes = partition_sizes(star.complete(star.listed))
    assert sum(sizes) == 40_000 and max(sizes) < 1.6 * 40_000 / 16
    assert (
        "Exchange" not in get_physical_plan(star.observed())
        and star.observed().inputFiles() == star.observed(2).inputFiles()
    )


def test_counts_remain_usable_after_scratch_scope_exits(spark, star):
    with workspace.scratch_scope(spark):
        star.observed()
    assert star.observed().count() == 40_000


def test_saved_counts_are_not_shuffled_on_read_or_lookup(spark, star, tmp_path):
    databases = spark.catalog.listDatabases()
    save_counts(star, f"{tmp_path}/it's counted")
    loaded = load_counts(spark, f"{tmp_path}/it's counted")
    assert spark.catalog.listDatabases() == databases
    assert "Exchange" not in get_physical_plan(
        loaded.with_cohort_size(50_000).observed()
    )
    sizes = [
        row["count"]
        for row in loaded.observed().groupBy(F.input_file_name()).count().collect()
    ]
    assert sum(sizes) == 40_000 and len(sizes) > 1 and max(sizes) < 1.1 * min(sizes)

    keys_df = workspace.create_small_table(
        spark, [(5, 20_000), (5, 6)], f"{X} long, {Y} long"
    )
    assert (
        get_physical_plan(keys_df.join(loaded.listed, [X, Y], "left")).count("Exchange")
        == 1
    )
    assert sorted(loaded.look_up(keys_df).collect()) == [
        (5, 6, 1, 1, 0, 40_000),
        (5, 20_000, 1, 40_000, 1, 40_000),
    ]


def test_pair_generation_uses_whole_stage_codegen(facts):
    pairs = count_cooccurrence(facts).all_pairs()
    pairs.collect()
    assert re.search(r"\*\(\d+\) Generate posexplode", get_physical_plan(pairs))


def test_score_agreement_does_not_enumerate_oversized_document_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(Cooccurrence, "_pairs_in_giants", None)
    document = F.when(F.col("id") < 30_000, -1).otherwise(F.col("id") % 2_000)
    mentions = (
        spark.range(36_000)
        .select(F.col("id") * 7 % 30_011, document)
        .toDF(NODE, OCCURRENCE)
    )
    rows = agreement(count_cooccurrence(mentions), 5).collect()
    assert len(rows) == 6 and all(-1 <= row.spearman <= 1 for row in rows)


def test_only_latest_iteration_is_kept_on_disk(spark):
    def decrement(state):
        return state.select(
            (F.col("id") - 1).alias("id"), (F.col("id") > 1).alias("changed")
        )

    with workspace.scratch_scope(spark):
        table_dir = Path(
            urlparse(
                iterate_until_converged(spark.range(5), decrement).inputFiles()[0]
            ).path
        ).parent
        assert list(table_dir.parent.iterdir()) == [table_dir]


def test_intermediate_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with workspace.scratch_scope(spark):
        [materialized_df] = workspace.materialize_all(spark.range(5))
        file = Path(urlparse(materialized_df.inputFiles()[0]).path)
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file.exists()


def test_release_deletes_scratch_tables_but_not_external_tables(spark, tmp_path):
    scratch_df = workspace.materialize(spark.range(5))
    external_df = workspace.write_and_read(spark.range(5), f"{tmp_path}/given")
    files = [
        Path(urlparse(df.inputFiles()[0]).path) for df in (scratch_df, external_df)
    ]
    workspace.release(scratch_df, external_df)
    assert [file.exists() for file in files] == [False, True]


def test_shared_folder_falls_back_to_warehouse_without_checkpoint_dir():
    context = SimpleNamespace(getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "hdfs:///warehouse/"}, sparkContext=context
    )
    assert workspace.shared_folder(session) == "hdfs:///warehouse/pairloom-scratch"


def test_shared_folder_rejects_local_warehouse_on_cluster():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="yarn")
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "file:/home/spark-warehouse"},
        sparkContext=context,
    )
    with pytest.raises(ValueError, match="set spark.checkpoint.dir"):
        workspace.shared_folder(session)
    context.master = "local[4]"
    assert (
        workspace.shared_folder(session)
        == "file:/home/spark-warehouse/pairloom-scratch"
    )
