"""Tests for sketches and sampling on inputs large enough to make the results approximate."""

import pytest
from pyspark.sql import functions as F

from pairloom.analysis import sketches
from pairloom.columns import NODE, OCCURRENCE, X, Y
from pairloom.workspace import materialize, create_small_table
from tests.frames import by_pair


def make_range_incidence(spark, ranges):
    """Build an incidence table with one row per node and occurrence ID in its ``[start, stop)`` range."""
    df = create_small_table(
        spark,
        [(node, *bounds) for node, bounds in ranges.items()],
        f"{NODE} int, start long, stop long",
    )
    return df.select(
        NODE, F.explode(F.sequence("start", F.col("stop") - 1)).alias(OCCURRENCE)
    )


def test_jaccard_estimates_for_sets_much_larger_than_sketch_size(spark):
    ranges = {
        1: (0, 9000),
        2: (3000, 12_000),
        3: (0, 9000),
        4: (10_500, 20_000),
        5: (-900, 0),
        6: (-400, 0),
    }
    actual = sketches.overlapping_nodes(
        make_range_incidence(spark, ranges), min_overlap=0.3
    )
    expected = {(1, 2): 0.5, (1, 3): 1.0, (2, 3): 0.5, (5, 6): 4 / 9}
    assert by_pair(actual.select(X, Y, "jaccard_estimate")) == pytest.approx(
        expected, abs=0.06
    )


def test_stored_sketches_deduplicate_occurrences_across_periods(spark):
    yearly_df = make_range_incidence(
        spark, {2020: (0, 60_000), 2021: (40_000, 100_000)}
    ).toDF("year", OCCURRENCE)
    sketch_df = materialize(
        sketches.occurrence_sketches(yearly_df.withColumn(NODE, F.lit(1)), ["year"])
    )
    assert sketch_df.agg(F.max(F.length(sketches.SKETCH))).first()[0] < 9000
    assert sketches.estimate_frequency(sketch_df).first().estimate == pytest.approx(
        100_000, rel=0.04
    )


def test_sampling_keeps_all_rows_of_one_in_ten_occurrences(spark):
    sample = sketches.sample_pairs(
        make_range_incidence(spark, {1: (0, 20_000), 2: (5000, 20_000)}), one_in=10
    )
    sampled_ids = [row[OCCURRENCE] for row in sample.occurrences.collect()]
    joint_count = sum(occurrence >= 5000 for occurrence in sampled_ids)
    assert len(set(sampled_ids)) == len(sampled_ids) == pytest.approx(2000, rel=0.1)
    assert by_pair(sample.pairs) == {(1, 2): (joint_count, 10 * joint_count)}
