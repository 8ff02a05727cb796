"""Tests for stratified odds ratios: shuffle volume and edge cases. All patient data is synthetic."""

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from pairloom.analysis.subgroups import odds_ratios, subgroup_counts
from pairloom.columns import OCCURRENCE, X, Y
from pairloom.operators import baskets
from pairloom.workspace import create_small_table
from tests.frames import by_pair, make_incidence, get_operator_metrics


@pytest.fixture(autouse=True, params=["10m", "-1"], ids=["broadcast", "shuffled"])
def joins(request, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": request.param})


def make_strata(spark, rows):
    return create_small_table(spark, rows, f"{OCCURRENCE} bigint, age string")


def test_pairs_are_not_shuffled_once_per_stratum(spark):
    # Every node appears in all 20 strata, but the nodes co-occur in only one of them.
    single_node_rows = [(person % 40, person) for person in range(800)]
    incidence_df = make_incidence(
        spark, [*single_node_rows, *((node, 0) for node in range(40))]
    )
    odds_df = odds_ratios(
        incidence_df,
        make_strata(spark, [(person, str(person // 40)) for person in range(800)]),
        "age",
        1,
    )
    assert len(odds_df.collect()) == 780
    assert (
        max(get_operator_metrics(odds_df, "Exchange", "shuffleRecordsWritten")) <= 800
    )


def test_handles_nulls_duplicates_unmatched_rows_and_empty_input(spark):
    nodes_by_person = {
        0: (1, 2, 2),
        1: (1, None),
        2: (2,),
        4: (1, 2, 5),
        5: (3, 4),
        6: (1,),
        9: (1, 2),
        None: (1, 2),
    }
    incidence_df = make_incidence(
        spark,
        [(node, person) for person, nodes in nodes_by_person.items() for node in nodes],
    )
    strata_df = make_strata(
        spark, list(enumerate(["young", "young", "young", "young", None, "old", "old"]))
    )
    assert by_pair(odds_ratios(incidence_df, strata_df, "age", 1)) == {
        (1, 2): pytest.approx((2, 2, 1)),
        (3, 4): (1, None, None),
    }
    assert odds_ratios(incidence_df.limit(0), strata_df.limit(0), "age", 1).isEmpty()


def test_lookup_without_cohort_column_returns_counts_for_each_cohort_with_both_nodes(
    spark, monkeypatch
):
    monkeypatch.setattr(baskets, "BLOCK_SIZE", 12)
    nodes_by_person = [
        range(30),
        range(10, 45),
        *((n % 7, 7 + n % 5, 12 + n % 3) for n in range(40)),
    ]
    incidence_df = make_incidence(
        spark,
        [
            (node, person)
            for person, nodes in enumerate(nodes_by_person)
            for node in nodes
        ],
    )
    counts = subgroup_counts(
        incidence_df,
        make_strata(spark, [(person, str(person % 3)) for person in range(45)]),
        "age",
    )
    assert counts.giant_count == 2

    pairs_df = create_small_table(
        spark, list(combinations(range(47), 2)), f"{X} bigint, {Y} bigint"
    )
    cohort_pairs_df = pairs_df.withColumn("age", F.explode(F.lit(["0", "1", "2"])))
    assert sorted(counts.look_up(pairs_df).collect()) == sorted(
        counts.look_up(cohort_pairs_df).dropna().collect()
    )
