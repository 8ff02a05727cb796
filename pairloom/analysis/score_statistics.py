"""Score statistics over all pairs, computed from count profiles rather than one row per pair."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import combinations
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairloom.columns import X, Y
from pairloom.functions.scaling import rank_key
from pairloom.functions.scores import (
    DEFAULT_SCORES,
    Score,
    with_positional_names,
    validate_score_names,
)
from pairloom.operators.cooccurrence import Cooccurrence
from pairloom.operators.fusion import FusionModel, fit_fusion
from pairloom.operators.lookup import lookup
from pairloom.operators.moments import compute_moments
from pairloom.operators.ordering import running_sum
from pairloom.operators.pruning import ScoredCandidates
from pairloom.operators.ranking import top_edges_per_score
from pairloom.operators.scoring import (
    add_scores,
    build_pair_table,
    build_count_profiles,
    scale_scores,
    compute_score_maxima,
    build_scored_edges,
)
from pairloom.workspace import run_concurrently, materialize, create_small_table

PAIRS = "pairs"


class _ScaledProfiles:
    """Scaled scores per count profile, with score columns named by ``with_positional_names``.

    ``rows`` contains each profile's scores and ``pairs`` count. ``observed`` is the subset for pairs that co-occur.
    """

    def __init__(
        self, counts: Cooccurrence, scores: Sequence[Score], observed_only: bool = False
    ):
        self._names = validate_score_names(scores)
        scores = with_positional_names(scores)
        profiles = materialize(
            build_count_profiles(counts, scores, observed_only=observed_only)
        )
        self.maxima = compute_score_maxima(profiles, scores)
        scaled = scale_scores(add_scores(profiles, scores), scores, maxima=self.maxima)
        self.rows = scaled.select(*validate_score_names(scores), PAIRS)
        self.observed = scaled.filter("fxy > 0").select(self.rows.columns)

    def fit_fusion(self) -> FusionModel:
        return replace(
            fit_fusion(self.rows, self.rows.columns[:-1], PAIRS), names=self._names
        )


def fit_fusion_on_all_pairs(
    counts: Cooccurrence,
    scores: Sequence[Score] = DEFAULT_SCORES,
    observed_only: bool = False,
) -> FusionModel:
    """Fit the fusion model for the unpruned edge table without building that table."""
    return _ScaledProfiles(counts, scores, observed_only).fit_fusion()


def all_edges_with_model(
    counts: Cooccurrence,
    scores: Sequence[Score] = DEFAULT_SCORES,
    observed_only: bool = False,
) -> tuple[DataFrame, FusionModel]:
    """Return the unpruned edge table and its fusion model. Neither scaling nor fitting scans the table."""
    pairs, profiles = run_concurrently(
        counts.nodes.sparkSession,
        lambda: build_pair_table(counts, observed_only=observed_only),
        lambda: _ScaledProfiles(counts, scores, observed_only),
    )
    edges, model = run_concurrently(
        pairs.sparkSession,
        lambda: build_scored_edges(pairs, scores, maxima=profiles.maxima),
        profiles.fit_fusion,
    )
    return edges, model


def score_quantiles(
    counts: Cooccurrence,
    percentiles: Sequence[int],
    scores: Sequence[Score] = DEFAULT_SCORES,
) -> DataFrame:
    """Return each score's ``cutoff`` at each percentile of the observed ``pairs``, scaled as in the full edge table.

    Cutoffs are exact: the smallest value whose cumulative share of pairs reaches the percentile. Pairs with a null
    score are excluded from the ranking.
    """
    observed = _ScaledProfiles(counts, scores).observed
    levels = _levels(observed, [F.col(name) for name in observed.columns[:-1]]).dropna(
        subset="key"
    )
    rank_ranges = levels.groupBy("index").agg(
        F.min(F.col("last") - F.col("tied")), F.sum("tied")
    )
    levels = levels.join(
        F.broadcast(rank_ranges.toDF("index", "before", "ranked")), "index"
    )

    scaled_rank = (F.col("last") - F.col("before")) * 100.0
    cutoffs = [
        F.struct(
            F.lit(percentile),
            F.min(
                F.when(scaled_rank >= F.col("ranked") * float(percentile), F.col("key"))
            ),
        )
        for percentile in percentiles
    ]
    quantiles = levels.groupBy("index").agg(F.array(*cutoffs).alias("cutoffs"))
    quantiles = quantiles.select(
        "index", F.inline("cutoffs").alias("percentile", "cutoff")
    )
    name = F.lit(validate_score_names(scores))[F.col("index")]
    pairs = observed.agg(F.sum(PAIRS)).scalar()
    return quantiles.select(
        name.alias("score"), "percentile", pairs.alias(PAIRS), "cutoff"
    )


def agreement(
    counts: Cooccurrence, top_n: int, scores: Sequence[Score] = DEFAULT_SCORES
) -> DataFrame:
    """Compare scores pairwise by ``pearson`` and ``spearman`` correlation over all pairs, and ``shared_top_edges``."""
    spark, scores = counts.nodes.sparkSession, sorted(scores, key=attrgetter("name"))
    names = validate_score_names(scores)
    score_cols = validate_score_names(with_positional_names(scores))
    index_pairs = list(combinations(range(len(names)), 2))
    profiles = _ScaledProfiles(counts, scores).rows
    values, ranks, shared = run_concurrently(
        spark,
        lambda: compute_moments(profiles, score_cols, PAIRS),
        lambda: compute_moments(_mean_ranks(profiles, score_cols), score_cols, PAIRS),
        lambda: _count_shared_top_edges(
            ScoredCandidates(counts, top_n, scores).pairs,
            score_cols,
            index_pairs,
            top_n,
        ),
    )
    rows = [
        (
            names[first],
            names[second],
            values.correlation(first, second),
            ranks.correlation(first, second),
            edges,
        )
        for (first, second), edges in zip(index_pairs, shared)
    ]
    schema = "first_score string, second_score string, pearson double, spearman double, shared_top_edges bigint"
    return create_small_table(spark, rows, schema)


def _levels(profiles: DataFrame, keys: list[Column]) -> DataFrame:
    """Return the pair count (``tied``) and running total (``last``) per ``index`` in ``keys`` and distinct ``key``."""
    values = profiles.select(PAIRS, F.posexplode(F.array(*keys)).alias("index", "key"))
    return running_sum(
        values.groupBy("index", "key").agg(F.sum(PAIRS).alias("tied")),
        ["index", "key"],
        "tied",
        "last",
    )


def _mean_ranks(profiles: DataFrame, names: list[str]) -> DataFrame:
    """Replace each score with its rank, assigning the average rank to ties.

    All scores are ranked consecutively in a single pass. This offsets each score's ranks by a constant, which does not
    affect correlations.
    """
    keys = [rank_key(F.col(name)) for name in names]
    mean_rank = F.col("last") - (F.col("tied") - 1) / 2
    levels = materialize(
        _levels(profiles, keys).select("index", "key", mean_rank.alias("rank"))
    )
    ranked = keyed = profiles.withColumns(dict(zip(names, keys)))
    for index, name in enumerate(names):
        ranks = levels.filter(F.col("index") == index).select(
            F.col("key").alias(name), "rank"
        )
        ranked = (
            lookup(ranked, ranks, name, "left", count_in=keyed)
            .withColumn(name, F.col("rank"))
            .drop("rank")
        )
    return materialize(ranked)


def _count_shared_top_edges(
    edges: DataFrame, names: list[str], index_pairs: list[tuple[int, int]], n: int
) -> list[int]:
    in_top_n = [
        F.max(F.col("score_index") == index).alias(name)
        for index, name in enumerate(names)
    ]
    flags = top_edges_per_score(edges, names, n).groupBy(X, Y).agg(*in_top_n)
    return flags.agg(
        F.array(
            *(F.count_if(F.col(names[i]) & F.col(names[j])) for i, j in index_pairs)
        )
    ).first()[0]
