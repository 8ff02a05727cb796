"""Tests for top-N edge pruning. Optimizations that skip materializing pairs must match a ranking of all pairs."""

import math
import random
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pairloom import (
    DEFAULT_SCORES,
    Cooccurrence,
    IrregularScoreError,
    Score,
    count_cooccurrence,
    keep_top_n,
)
from pairloom.columns import NODE, OCCURRENCE, X, Y
from pairloom.functions.scores import CHI_SQUARED, validate_score_names
from pairloom.operators import baskets, contenders, cooccurrence, tiles
from pairloom.operators.pruning import prune_pair_counts, ranked_top_edges, top_edges
from pairloom.operators.ranking import (
    rank_neighbors,
    top_per_large_group,
    top_per_group,
)
from pairloom.operators.scoring import build_pair_table, build_scored_edges
from pairloom.queries.terms import (
    POINTWISE_INFORMATION,
    SIMPLE_MATCHING,
    SMOOTHED_ODDS_RATIO,
)
from pairloom.workspace import materialize, create_small_table
from tests.brute_force import ReferenceCounts
from tests.frames import by_pair, make_incidence, make_links

REGULAR_SCORES = [*DEFAULT_SCORES, POINTWISE_INFORMATION]
NON_REGULAR_SCORES = [replace(score, regular=False) for score in REGULAR_SCORES]
# The last score is non-monotonic in fx, fy and fxy, asymmetric, and often negative.
ARITHMETIC_SCORES = [
    SIMPLE_MATCHING,
    SMOOTHED_ODDS_RATIO,
    Score("erratic", lambda fx, fy, fxy, n: (3 * fx + 5 * fy + 2 * fxy) % 7 - 2),
]


def make_random_rows(seed, num_nodes, num_occurrences, num_rows):
    rng = random.Random(seed)
    return [
        (int(rng.expovariate(0.05)) * 37 % num_nodes, rng.randrange(num_occurrences))
        for _ in range(num_rows)
    ]


def make_large_occurrence_rows(num_occurrences, num_nodes, size):
    rng = random.Random(num_occurrences)
    return [
        (node, -1 - index)
        for index in range(num_occurrences)
        for node in rng.sample(range(num_nodes), size)
    ]


def rank_without_pruning(counts, n, scores, symmetric=False, observed_only=False):
    names = validate_score_names(scores)
    edges_df = build_scored_edges(
        materialize(build_pair_table(counts, symmetric, observed_only)), scores
    )
    return by_pair(
        rank_neighbors(edges_df, names).where(
            F.least(*(f"{name}_rank" for name in names)) <= n
        )
    )


def collect_ranks(edges_df):
    return by_pair(
        edges_df.select(
            X, Y, *(column for column in edges_df.columns if column.endswith("_rank"))
        )
    )


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(baskets, "BLOCK_SIZE", 20)
    monkeypatch.setattr(tiles, "BLOCK_NODES", 40)
    monkeypatch.setattr(tiles, "BAND_NODES", 2_000)
    monkeypatch.setattr(contenders, "_FIRST_SPAN", 4)


@pytest.fixture
def no_pair_is_generated(monkeypatch):
    monkeypatch.setattr(cooccurrence, "generate_pairs", None)
    monkeypatch.setattr(Cooccurrence, "profiles", None)


@pytest.mark.parametrize(
    ("giants", "symmetric", "cohort_size"),
    # In a huge cohort, unobserved pairs with different node frequencies tie at nine decimals and are ranked by ID.
    [
        (0, False, 300),
        (0, True, 300),
        (0, False, 10**9),
        (3, False, 303),
        (3, True, 10**9),
    ],
)
def test_pruned_edges_and_ranks_match_full_ranking(
    spark, small_tiles, giants, symmetric, cohort_size
):
    rows = make_random_rows(2, 101, 300, 700) + make_large_occurrence_rows(
        giants, 101, 60
    )
    counts = count_cooccurrence(make_incidence(spark, rows)).with_cohort_size(
        cohort_size
    )
    assert counts.giant_count == giants
    assert by_pair(
        ranked_top_edges(counts, 3, REGULAR_SCORES, symmetric)
    ) == rank_without_pruning(counts, 3, REGULAR_SCORES, symmetric)


@pytest.mark.parametrize(("symmetric", "observed_only"), [(False, False), (True, True)])
def test_pruned_edges_match_full_ranking_with_large_occurrences(
    spark, small_tiles, symmetric, observed_only
):
    counts = count_cooccurrence(
        make_incidence(
            spark,
            make_random_rows(5, 151, 60, 400) + make_large_occurrence_rows(3, 151, 90),
        )
    )
    assert counts.giant_count == 3
    reference_edges = rank_without_pruning(
        counts, 3, REGULAR_SCORES, symmetric, observed_only
    )
    expected = {
        pair: (*values[:5], min(values[5:])) for pair, values in reference_edges.items()
    }
    for scores in (REGULAR_SCORES, [*NON_REGULAR_SCORES[:3], *REGULAR_SCORES[3:]]):
        assert (
            by_pair(top_edges(counts, 3, scores, symmetric, observed_only)) == expected
        )


def test_prunes_many_large_occurrences_by_any_score_without_generating_pairs(
    spark, small_tiles, no_pair_is_generated
):
    rows = make_random_rows(7, 211, 150, 400) + make_large_occurrence_rows(200, 211, 40)
    rows = [
        (f"é{node}" if node % 2 else f"Z{node}", str(occurrence))
        for node, occurrence in rows
    ]
    counts = count_cooccurrence(make_incidence(spark, rows, "string"))
    assert counts.giant_count == 200 and counts.listed.count() < 1_000
    expected = ReferenceCounts.of(rows).top_ranks(
        [score.formula for score in ARITHMETIC_SCORES], 2
    )
    assert collect_ranks(ranked_top_edges(counts, 2, ARITHMETIC_SCORES)) == expected


def test_prunes_each_cohort_with_its_own_large_occurrences(
    spark, small_tiles, no_pair_is_generated
):
    rows_by_site = {
        site: make_random_rows(site, 70, 40, 150)
        + make_large_occurrence_rows(site, 70, 45)
        for site in (0, 1, 3)
    }
    rows = [
        (*row, site) for site, site_rows in rows_by_site.items() for row in site_rows
    ]
    counts = count_cooccurrence(
        create_small_table(spark, rows, f"{NODE} long, {OCCURRENCE} long, site int"),
        by=["site"],
    )
    assert counts.giant_count == 4
    edges_df = materialize(ranked_top_edges(counts, 2, ARITHMETIC_SCORES, True))
    formulas = [score.formula for score in ARITHMETIC_SCORES]
    for site, site_rows in rows_by_site.items():
        assert collect_ranks(
            edges_df.where(F.col("site") == site)
        ) == ReferenceCounts.of(site_rows).top_ranks(formulas, 2, symmetric=True)


def test_pandas_udf_score_prunes_like_column_expression(spark, no_pair_is_generated):
    @F.pandas_udf("double")
    def simple_matching_udf(
        fx: pd.Series, fy: pd.Series, fxy: pd.Series, n: pd.Series
    ) -> pd.Series:
        return (n - fx - fy + 2 * fxy) / n

    rows = make_random_rows(1, 60, 80, 300)
    edges_df = top_edges(
        count_cooccurrence(make_incidence(spark, rows)),
        2,
        [Score("matching", simple_matching_udf)],
    )
    expected = ReferenceCounts.of(rows).top_ranks([SIMPLE_MATCHING.formula], 2)
    assert collect_ranks(edges_df) == {pair: rank for pair, [rank] in expected.items()}


def test_ranks_are_exact_with_30k_node_occurrence(spark, no_pair_is_generated):
    rng, num_nodes = np.random.default_rng(4), 31_000
    incidence = np.zeros((201, num_nodes), bool)
    incidence[rng.integers(0, 200, 3_000), rng.zipf(1.3, 3_000) * 7_919 % num_nodes] = (
        True
    )
    incidence[np.arange(1_000) % 200, np.arange(0, num_nodes, 31)] = True
    incidence[200, np.arange(num_nodes) % 31 > 0] = True
    counts = count_cooccurrence(
        make_incidence(spark, np.argwhere(incidence.T).tolist())
    )
    assert incidence[200].sum() == 30_000 and counts.listed.count() < 30_000
    edges_pdf = ranked_top_edges(
        counts, 2, [CHI_SQUARED, SMOOTHED_ODDS_RATIO]
    ).toPandas()

    nodes = np.flatnonzero(incidence.any(axis=0))
    n = len(incidence)
    incidence, fy = incidence[:, nodes].astype(float), incidence[:, nodes].sum(axis=0)
    for idx in [*range(0, len(nodes), 997), *np.argsort(-fy)[:10], len(nodes) - 2]:
        fx, fxy, node_edges_pdf = (
            fy[idx],
            incidence[:, idx] @ incidence,
            edges_pdf[edges_pdf[X] == nodes[idx]].sort_values(Y),
        )
        chi_squared = (
            n * (n * fxy - fx * fy) ** 2 / np.maximum(fx * (n - fx) * fy * (n - fy), 1)
        )
        raw_scores = (
            raw[idx + 1 :].round(10)
            for raw in (chi_squared, SMOOTHED_ODDS_RATIO.formula(fx, fy, fxy, n))
        )
        ranks = np.array(
            [np.argsort(np.argsort(-raw, kind="stable")) + 1 for raw in raw_scores]
        )
        expected = np.vstack([nodes[idx + 1 :], ranks]).T[ranks.min(axis=0) <= 2]
        assert (
            node_edges_pdf[[Y, "chi_squared_rank", "odds_ratio_rank"]]
            .to_numpy()
            .tolist()
            == expected.tolist()
        )


def test_large_vocabulary_with_large_occurrence_yields_few_candidate_pairs(spark):
    occurrence_col = F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0)
    mentions_df = (
        spark.range(100_000)
        .select(F.pmod(F.xxhash64("id"), 20_000), occurrence_col)
        .toDF(NODE, OCCURRENCE)
    )
    scores = [*DEFAULT_SCORES, SIMPLE_MATCHING]
    assert (
        prune_pair_counts(count_cooccurrence(mentions_df), 5, scores).count()
        < 100 * 20_000
    )


@pytest.mark.parametrize(
    "formula",
    [lambda fx, fy, fxy, n: (n - fx - fy + 2 * fxy) / n, lambda fx, fy, fxy, n: fy],
    ids=["falls for strangers", "depends on direction"],
)
def test_rejects_irregular_score_declared_as_regular(spark, formula):
    counts = count_cooccurrence(
        make_incidence(spark, [(1, 1), (2, 2), (2, 3), (3, 4), (3, 5), (3, 6)])
    )
    with pytest.raises(IrregularScoreError, match="counts: mine;"):
        top_edges(
            counts, 1, [POINTWISE_INFORMATION, Score("mine", formula, regular=True)]
        )


def test_breaks_ties_by_smaller_id_and_ranks_missing_scores_last(spark):
    scores = {
        (1, 2): None,
        (1, 3): math.nan,
        (1, 4): 0.5,
        (1, 5): 0.5 + 1e-12,
        (1, 6): 0.0,
        (2, 3): None,
    }
    edges_df = make_links(spark, scores)
    assert {
        pair: values[1]
        for pair, values in by_pair(keep_top_n(edges_df, ["w"], 4)).items()
    } == {
        (1, 4): 1,
        (1, 5): 2,
        (1, 6): 3,
        (1, 2): 4,
        (2, 3): 1,
    }


def test_large_group_threshold_keeps_all_top_n_rows(spark):
    rng = random.Random(3)
    group_sizes = {1: 2000, 2: 6, 3: 2}
    scores = {
        (x, y): rng.choice([None, 0.5, rng.random()])
        for x, size in group_sizes.items()
        for y in range(size)
    }
    edges_df = make_links(spark, scores | {(4, y): None for y in range(50)})
    assert by_pair(top_per_large_group(edges_df, [X], "w", [Y], 5)) == by_pair(
        top_per_group(edges_df, [X], "w", [Y], 5)
    )
