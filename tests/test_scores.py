"""Test score formulas and score scaling."""

import math
from itertools import product

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pairloom import DEFAULT_SCORES, JLH, NGD, CohortTooSmallError, Score, score_pairs
from pairloom.functions.scores import (
    JLH_LITERAL,
    MUTUAL_INFORMATION_LITERAL,
    excess_over_chance,
    validate_score_names,
)
from pairloom.functions.statistics import chi_squared_tail
from pairloom.operators.scoring import add_scores, scale_scores
from pairloom.queries.terms import JACCARD, POINTWISE_INFORMATION
from pairloom.workspace import create_small_table
from tests.frames import by_pair, make_incidence

COUNT_SCHEMA = "fx bigint, fy bigint, fxy bigint, cohort_size bigint"

# Maps (fx, fy, fxy, N) to the expected chi-squared, mutual information, NGD, JLH and the two literal variants.
WORKED_EXAMPLES = {
    (5, 4, 4, 10): (6.666667, 0.609987, 0.804163, 1, -1.382665, -0.08),
    (5, 4, 2, 10): (0, 0, 0.5, 0, -1.992651, -0.12),
    (5, 2, 0, 10): (2.5, 0.236453, 0, 0, -1.685370, 0),
    (5, 5, 5, 10): (10, 1, 1, 1, -1, 0),
    (2, 8, 2, 10): (0.625, 0.072906, 0.537244, 0.0625, -1.777794, 0),
    (8, 2, 2, 10): (0.625, 0.072906, 0.537244, 0.25, -1.777794, -0.15),
    (10, 4, 4, 10): (0, 0, 0.5, 0, -1.571964, -0.24),
    (10, 10, 10, 10): (0, 0, 0, 0, -1, 0),
    (1, 1, 1, 1): (0, 0, 0, 0, -1, 0),
    (300_000, 200_000, 100_000, 1_000_000): (
        47619.047619,
        0.032268,
        0.594316,
        0.333333,
        -1.834228,
        -0.066667,
    ),
}


def test_raw_scores_match_worked_examples(spark):
    counts = create_small_table(spark, list(WORKED_EXAMPLES), COUNT_SCHEMA)
    scored = add_scores(
        counts, [*DEFAULT_SCORES, MUTUAL_INFORMATION_LITERAL, JLH_LITERAL]
    ).collect()
    expected = {
        key: pytest.approx(values, abs=1e-6) for key, values in WORKED_EXAMPLES.items()
    }
    assert {row[:4]: row[4:] for row in scored} == expected


@pytest.mark.parametrize(
    "score",
    [*DEFAULT_SCORES, JACCARD, POINTWISE_INFORMATION],
    ids=lambda score: score.name,
)
def test_regular_scores_satisfy_shape_and_symmetry_invariants(spark, score):
    cohort_size = 24
    valid_counts = [
        (fx, fy, fxy, cohort_size)
        for fx, fy in product(range(1, cohort_size + 1), repeat=2)
        for fxy in range(max(0, fx + fy - cohort_size), min(fx, fy) + 1)
    ]
    scored = (
        add_scores(create_small_table(spark, valid_counts, COUNT_SCHEMA), [score])
        .orderBy("fy")
        .toPandas()
    )
    for (_, fxy), values in scored.groupby(["fx", "fxy"])[score.raw_name]:
        increases = values.diff() > 1e-12
        decreases = values.diff() < -1e-12
        assert not (decreases & (increases.cummax() | (fxy == 0))).any()
    disjoint_scores = (
        scored[scored.fxy == 0]
        .pivot(index="fx", columns="fy", values=score.raw_name)
        .to_numpy()
    )
    assert disjoint_scores == pytest.approx(abs(disjoint_scores.T), nan_ok=True)


def test_scores_handle_count_products_that_overflow_bigint(spark):
    counts = create_small_table(
        spark, [(5 * 10**11, 4 * 10**11, 4 * 10**11, 10**12)], COUNT_SCHEMA
    )
    assert add_scores(counts).first()[4:] == pytest.approx(
        (6.666667e11, 0.609987, 0.804163, 1), rel=1e-6
    )
    assert counts.select(excess_over_chance(lift=2)).first()[0] == 0


def test_chi_squared_tail_is_accurate_from_zero_to_extreme_values(spark):
    statistics = [
        0.0,
        *(10 ** (power / 8) for power in range(-120, 25)),
        78.95,
        78.96,
        1e9,
    ]
    actual_df = create_small_table(
        spark, [(value,) for value in statistics], "s double"
    ).select("s", chi_squared_tail(F.col("s")))
    expected = {
        statistic: math.erfc(math.sqrt(statistic / 2)) for statistic in statistics
    }
    assert dict(actual_df.collect()) == pytest.approx(expected, rel=1e-12, abs=0)


def test_invalid_raw_scores_become_null_and_do_not_affect_scaling(spark):
    values = [3.0, 1.0, 0.0, -0.5, None, math.nan, math.inf]
    scaled = scale_scores(
        create_small_table(spark, list(enumerate(values)), "id int, ngd_raw double"),
        [NGD],
    )
    assert [row.ngd for row in scaled.orderBy("id").collect()] == [
        1.0,
        0.5,
        0.0,
        None,
        None,
        None,
        None,
    ]


def test_score_accepts_pandas_udf(spark):
    @F.pandas_udf("double")
    def confidence(
        fx: pd.Series, fy: pd.Series, fxy: pd.Series, n: pd.Series
    ) -> pd.Series:
        return fxy / fx

    df = make_incidence(spark, [(1, 1), (2, 1), (2, 2), (3, 2)])
    scored = by_pair(score_pairs(df, scores=[Score("confidence", confidence)]))
    assert scored == pytest.approx({(1, 2): 1, (1, 3): 0, (2, 3): math.log2(1.5)})


@pytest.mark.parametrize("names", [[], ["jlh", "JLH"], ["x_node_id"], [""]])
def test_rejects_invalid_score_names(names):
    with pytest.raises(ValueError):
        validate_score_names([Score(name, JLH.formula) for name in names])


@pytest.mark.parametrize(
    "shared", [[], [(1, 9), (2, 9)]], ids=["never together", "together"]
)
def test_rejects_cohort_smaller_than_union_of_pair_occurrences(spark, shared):
    df = make_incidence(spark, [(1, 1), (1, 2), (1, 3), (2, 4), (3, 5), *shared])
    min_cohort_size = 5 if shared else 4
    assert score_pairs(df, min_cohort_size).count() == 3
    with pytest.raises(CohortTooSmallError):
        score_pairs(df, min_cohort_size - 1)


def test_nodes_present_in_every_occurrence_score_zero(spark):
    df = make_incidence(
        spark, [(node, occurrence) for node in range(3) for occurrence in range(4)]
    )
    assert set(by_pair(score_pairs(df)).values()) == {(0, 0, 0, 0)}
