"""Tests that analyses count the pairs in giant (oversized) occurrences exactly without enumerating them."""

import math
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pairloom import NGD, Cooccurrence, count_cooccurrence
from pairloom.analysis.score_statistics import score_quantiles
from pairloom.analysis.significance import significant_pairs
from pairloom.columns import NODE, OCCURRENCE
from pairloom.functions.scores import CHI_SQUARED
from pairloom.models.matrices import low_rank_vectors
from pairloom.operators import baskets
from pairloom.operators.scoring import (
    build_pair_table,
    build_scored_edges,
    build_unpruned_edges,
)
from tests.brute_force import ReferenceCounts
from tests.frames import by_pair, make_incidence


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    regular_rows = [
        (int(rng.expovariate(0.08)) * 37 % 101, rng.randrange(200)) for _ in range(700)
    ]
    return regular_rows + [
        (node, giant_id) for giant_id in (-1, -2) for node in rng.sample(range(101), 60)
    ]


@pytest.fixture(scope="module")
def expected(rows):
    return ReferenceCounts.of(rows)


@pytest.fixture(scope="module")
def counts(spark, rows):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(baskets, "BLOCK_SIZE", 20)
        result = count_cooccurrence(make_incidence(spark, rows))
    assert result.giant_count == 2
    return result


@pytest.fixture(autouse=True)
def giants_cannot_be_listed(monkeypatch):
    monkeypatch.setattr(Cooccurrence, "_pairs_in_giants", None)


def test_pairs_where_covers_unobserved_pairs_and_giant_occurrences(counts, expected):
    frequency = expected.frequency
    pairs = combinations(sorted(expected.frequency), 2)
    all_pairs = {
        (x, y): (frequency[x], frequency[y], expected.joint[x, y], expected.cohort)
        for x, y in pairs
    }
    actual = by_pair(counts.pairs_where(F.expr("(fx + fy + fxy) % 3 = 0")))
    assert actual == {
        pair: pair_counts
        for pair, pair_counts in all_pairs.items()
        if sum(pair_counts[:3]) % 3 == 0
    }


@pytest.mark.parametrize("symmetric", [False, True])
def test_scaling_on_count_profiles_equals_scaling_on_all_pairs(counts, symmetric):
    assert by_pair(build_unpruned_edges(counts, symmetric=symmetric)) == by_pair(
        build_scored_edges(build_pair_table(counts, symmetric))
    )


def test_significant_pairs_match_benjamini_hochberg(counts, expected):
    pairs = combinations(sorted(expected.frequency), 2)
    p_values, pairs = zip(
        *sorted(
            (math.erfc(math.sqrt(expected.chi_squared(*pair) / 2)), pair)
            for pair in pairs
        )
    )
    adjusted = np.array(p_values) * len(pairs) / np.arange(1, len(pairs) + 1)
    significant = {
        pair: q
        for pair, q in zip(pairs, np.minimum.accumulate(adjusted[::-1])[::-1])
        if q <= 0.05
    }
    actual = {
        pair: values[-1]
        for pair, values in by_pair(significant_pairs(counts, 0.05)).items()
    }
    assert significant and actual == pytest.approx(significant, rel=1e-9)


def test_score_quantiles_are_exact(counts, expected):
    percentiles = [0, 10, 50, 99, 100]
    actual = by_pair(score_quantiles(counts, percentiles, [NGD, CHI_SQUARED]))
    assert len(actual) == 10
    for name, score_fn in (
        ("ngd", expected.ngd),
        ("chi_squared", expected.chi_squared),
    ):
        log_scores = np.log1p([score_fn(*pair) for pair in expected.joint])
        cutoffs = np.percentile(
            log_scores / log_scores.max(), percentiles, method="inverted_cdf"
        )
        assert [actual[name, p] for p in percentiles] == [
            (len(log_scores), pytest.approx(cutoff)) for cutoff in cutoffs
        ]


def test_score_quantiles_cover_all_pairs_in_document_with_30k_terms(spark):
    mentions = spark.range(30_000).select("id", F.lit(0)).toDF(NODE, OCCURRENCE)
    assert {
        row.pairs
        for row in score_quantiles(count_cooccurrence(mentions), [50]).collect()
    } == {449_985_000}


def test_low_rank_vectors_approximate_svd_of_full_matrix(counts, expected):
    nodes, matrix = expected.profiles()
    ids, degrees, vectors = zip(*sorted(low_rank_vectors(counts, 4).collect()))
    assert (list(ids), list(degrees)) == (
        nodes,
        np.count_nonzero(matrix, axis=1).tolist(),
    )
    basis = np.array(vectors)
    top_singular_values = np.linalg.svd(matrix, compute_uv=False)[:4]
    assert basis.T @ basis == pytest.approx(np.eye(4), abs=1e-6)
    assert np.sum((matrix @ basis) ** 2) >= 0.99 * np.sum(top_singular_values**2)


@pytest.mark.parametrize("given", [[], [(7, 1)]], ids=["no node", "one node"])
def test_analyses_handle_input_with_no_pairs(spark, given):
    counts = count_cooccurrence(make_incidence(spark, given))
    assert (
        significant_pairs(counts, 0.05).collect()
        == score_quantiles(counts, [50]).collect()
        == []
    )
    assert build_unpruned_edges(counts).collect() == []
    assert [row[:2] for row in low_rank_vectors(counts, 2).collect()] == [
        (node, 0) for node, _ in given
    ]
