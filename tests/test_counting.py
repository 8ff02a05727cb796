"""Tests for pair counting, using tiny block sizes so that small inputs exercise the large-input code paths."""

import random
from collections import Counter
from itertools import combinations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pairloom import count_cooccurrence, load_counts, save_counts
from pairloom.columns import NODE, OCCURRENCE, X, Y
from pairloom.operators import baskets, classes, cooccurrence, skew
from pairloom.workspace import create_small_table
from tests.brute_force import ReferenceCounts
from tests.frames import by_pair, make_incidence
from tests.made_up import EDGE_CASE_IDS

IDS = st.sampled_from([None, *EDGE_CASE_IDS])


@pytest.fixture
def tiny_blocks(monkeypatch):
    monkeypatch.setattr(baskets, "BLOCK_SIZE", 4)
    monkeypatch.setattr(baskets, "VOCABULARY_BLOCK_SIZE", 3)
    monkeypatch.setattr(cooccurrence, "STRANGER_BLOCK_SIZE", 5)
    monkeypatch.setattr(cooccurrence, "MAX_GIANTS", 3)


def skewed_rows():
    rng = random.Random(1)
    giant_rows = [(node, 0) for node in range(25)] * 8
    return giant_rows + [
        (int(rng.expovariate(0.08)), rng.randrange(90)) for _ in range(400)
    ]


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    rows=st.lists(
        st.tuples(IDS, st.sampled_from([None, "", "a", "A", "b"])),
        min_size=30,
        max_size=80,
    )
)
def test_all_pairs_match_brute_force(spark, tiny_blocks, rows):
    expected = ReferenceCounts.of(rows)
    assert by_pair(
        count_cooccurrence(make_incidence(spark, rows, "string")).all_pairs()
    ) == {
        (x, y): (
            expected.frequency[x],
            expected.frequency[y],
            expected.joint[x, y],
            expected.cohort,
        )
        for x, y in combinations(sorted(expected.frequency), 2)
    }


@pytest.mark.parametrize(
    "limit", [5000, 2], ids=["few large groups", "too many to collect or broadcast"]
)
def test_splitting_occurrences_does_not_drop_or_duplicate_pairs(
    spark, tiny_blocks, like_a_cluster, monkeypatch, limit
):
    monkeypatch.setattr(skew, "MAX_COLLECTED_GROUPS", limit)
    monkeypatch.setattr(skew, "MAX_BROADCAST_GROUPS", limit)
    rows = skewed_rows()
    packed = cooccurrence.pack_occurrences(make_incidence(spark, rows).repartition(5))
    assert (
        by_pair(cooccurrence.count_pairs(packed.pairs()))
        == ReferenceCounts.of(rows).joint
    )


@pytest.mark.parametrize("min_count", [1, 2, 4])
def test_giant_occurrence_counts_match_brute_force(spark, tiny_blocks, min_count):
    rows = skewed_rows()
    counts = count_cooccurrence(make_incidence(spark, rows))
    assert counts.giant_count == 3
    expected = {
        pair: fxy
        for pair, fxy in ReferenceCounts.of(rows).joint.items()
        if fxy >= min_count
    }
    assert by_pair(counts.observed(min_count).select(X, Y, "fxy")) == expected


def test_many_giant_occurrences_across_cohorts_match_brute_force(
    spark, tiny_blocks, monkeypatch
):
    monkeypatch.setattr(cooccurrence, "MAX_GIANTS", 130)
    rng = random.Random(2)
    rows = [
        (node, occurrence, occurrence % 2)
        for occurrence in range(140)
        for node in rng.sample(range(90), 12)
    ]
    counts = count_cooccurrence(
        create_small_table(spark, rows, f"{NODE} int, {OCCURRENCE} int, site int"),
        by=["site"],
    )
    assert counts.giant_count == 130
    refs_by_site = {
        site: ReferenceCounts.of(row[:2] for row in rows if row[2] == site)
        for site in (0, 1)
    }
    expected = [
        (site, *pair, *ref.of_pair(*pair))
        for site, ref in refs_by_site.items()
        for pair in ref.joint
    ]
    assert sorted(counts.observed().collect()) == sorted(expected)
    pooled = ReferenceCounts.of(row[:2] for row in rows)
    assert by_pair(counts.pooled().observed(3)) == {
        p: pooled.of_pair(*p) for p, fxy in pooled.joint.items() if fxy >= 3
    }


@pytest.mark.parametrize(
    "rows", [[], [(7, 1)], skewed_rows()], ids=["no node", "no pair", "giants"]
)
def test_multi_cohort_counts_round_trip_through_save_and_load(
    spark, tiny_blocks, tmp_path, rows
):
    counts = count_cooccurrence(
        make_incidence(spark, rows).withColumn("site", F.col(OCCURRENCE) % 2),
        by=["site"],
    )
    save_counts(counts, f"{tmp_path}/counts")
    loaded = load_counts(spark, f"{tmp_path}/counts")
    assert sorted(loaded.listed.collect()) == sorted(counts.listed.collect())
    assert sorted(loaded.observed().collect()) == sorted(counts.observed().collect())


def test_pairs_between_two_lists_in_split_group(spark, tiny_blocks):
    node = F.col(NODE)
    lists = {"even": F.when(node % 2 == 0, node), "odd": F.when(node % 2 == 1, node)}
    packed = baskets.pack_baskets(
        make_incidence(spark, [(node, 7) for node in range(20)]),
        [OCCURRENCE],
        NODE,
        lists,
    )
    assert packed.any_split
    expected_between = [(7, x, y) for x in range(0, 20, 2) for y in range(1, 20, 2)]
    assert sorted(packed.pairs_between("even", "odd").collect()) == expected_between
    expected_touching = [
        (7, x, y) for x, y in combinations(range(20), 2) if x * y % 2 == 0
    ]
    assert sorted(packed.pairs_touching("even", "odd").collect()) == expected_touching


@pytest.mark.parametrize(
    ("directed", "observed_only"), [(False, False), (True, False), (False, True)]
)
def test_count_profiles_cover_every_pair_exactly_once(
    spark, tiny_blocks, monkeypatch, directed, observed_only
):
    monkeypatch.setattr(classes, "BLOCK_CLASSES", 4)
    monkeypatch.setattr(classes, "RUN_NODES", 3)
    rows = skewed_rows()
    reference = ReferenceCounts.of(rows)
    actual = Counter()
    expected = Counter()
    profiles = count_cooccurrence(make_incidence(spark, rows)).profiles(
        directed, observed_only
    )
    for fx, fy, fxy, _, num_pairs in profiles.collect():
        actual[fx, fy, fxy] += num_pairs
    for (x, fx), (y, fy) in combinations(sorted(reference.frequency.items()), 2):
        fxy = reference.joint[x, y]
        expected[*((fx, fy) if directed or fxy else sorted([fx, fy])), fxy] += (
            fxy > 0 or not observed_only
        )
    assert actual == expected


def test_giant_occurrence_is_balanced_across_tasks(spark):
    giant_df = spark.range(18_000).select(
        (F.col("id") % 6000).alias(NODE), F.lit(0).alias(OCCURRENCE)
    )
    packed = baskets.pack_baskets(giant_df, [OCCURRENCE], NODE)
    assert (
        packed.blocks.agg(F.max(F.size(baskets.MEMBERS))).first()[0]
        < 2 * baskets.BLOCK_SIZE
    )
    pairs_per_task = [
        row["count"]
        for row in packed.pairs().groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(pairs_per_task) == 6000 * 5999 // 2
    assert max(pairs_per_task) < 3 * sum(pairs_per_task) / packed.tasks
