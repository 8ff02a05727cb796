"""Select each node's top edges among all pairs, including pairs that never co-occur.

Each cohort is scaled and pruned independently.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pairloom.columns import X, Y
from pairloom.functions.scores import (
    DEFAULT_SCORES,
    Score,
    with_positional_names,
    validate_score_names,
)
from pairloom.operators.contenders import select_candidate_pairs
from pairloom.operators.cooccurrence import Cooccurrence, symmetrize_pairs
from pairloom.operators.rank_counting import compute_ranks_by_counting
from pairloom.operators.ranking import BEST_RANK, keep_top_n
from pairloom.operators.regularity import validate_score_regularity
from pairloom.operators.scoring import add_scores, compute_scale_divisors, scale_scores
from pairloom.workspace import materialize


def prune_pair_counts(
    counts: Cooccurrence,
    n: int,
    scores: Sequence[Score],
    symmetric: bool = False,
    observed_only: bool = False,
) -> DataFrame:
    """Return pair counts that include each ``x`` node's top ``n`` pairs under each score, and so the overall best.

    For any scores, the result has a few pairs per node, or just the listed pairs if no others are eligible.
    """
    if n < 1:
        raise ValueError(f"the number of edges to keep must be positive: {n}")
    if observed_only and not counts.giant_count:
        return _get_listed_pairs(counts, symmetric)
    validate_score_regularity(counts, [score for score in scores if score.regular])
    return select_candidate_pairs(
        counts,
        _get_listed_pairs(counts, symmetric),
        n,
        scores,
        symmetric,
        observed_only,
    )


def _get_listed_pairs(counts: Cooccurrence, symmetric: bool) -> DataFrame:
    listed_pairs = counts.listed_counts.select(counts.pair_columns)
    return symmetrize_pairs(listed_pairs) if symmetric else listed_pairs


class ScoredCandidates:
    """The output of ``prune_pair_counts``, scored and materialized once.

    ``pairs`` holds the ids, ``fx``, ``fy`` and scaled scores. The score columns use the positional ``names`` from
    ``with_positional_names``, and are scaled exactly as if no pair had been pruned.
    """

    def __init__(
        self,
        counts: Cooccurrence,
        n: int,
        scores: Sequence[Score],
        symmetric: bool = False,
        observed_only: bool = False,
    ):
        self._scores = with_positional_names(scores)
        self._by = counts.by
        self.names = validate_score_names(self._scores)
        endpoint_cols = [*counts.by, X, Y, "fx", "fy"]
        scored = add_scores(
            prune_pair_counts(counts, n, scores, symmetric, observed_only), self._scores
        )
        scored = materialize(
            scored.select(*endpoint_cols, *(score.raw_name for score in self._scores))
        )
        self._maxima = compute_scale_divisors(scored, self._scores, counts.by)
        self.pairs = scale_scores(scored, self._scores, counts.by, self._maxima).select(
            *endpoint_cols, *self.names
        )

    def add_scaled(self, pair_counts: DataFrame) -> DataFrame:
        """Add scores to another pair-count table, using the same scale as the candidates."""
        return scale_scores(
            add_scores(pair_counts, self._scores), self._scores, self._by, self._maxima
        )


def top_edges(
    counts: Cooccurrence,
    n: int,
    scores: Sequence[Score] = DEFAULT_SCORES,
    symmetric: bool = False,
    observed_only: bool = False,
) -> DataFrame:
    """Return the pairs in their ``x`` node's top ``n`` under any score, with scaled scores and ``best_rank``.

    Unless ``symmetric`` is set, each node ranks only nodes with a larger id. Pairs that never co-occur are included
    unless ``observed_only`` is set.
    """
    names = validate_score_names(scores, beside=[*counts.by, BEST_RANK])
    pairs = ScoredCandidates(counts, n, scores, symmetric, observed_only).pairs.drop(
        "fx", "fy"
    )
    return keep_top_n(pairs.toDF(*counts.by, X, Y, *names), names, n, counts.by)


def ranked_top_edges(
    counts: Cooccurrence,
    n: int,
    scores: Sequence[Score] = DEFAULT_SCORES,
    symmetric: bool = False,
) -> DataFrame:
    """Return ``top_edges`` with each edge's rank among all its node's pairs under every score, as ``<name>_rank``."""
    pair_keys = [*counts.by, X, Y]
    rank_cols = [f"{score.name}_rank" for score in scores]
    names = validate_score_names(scores, beside=[*counts.by, *rank_cols])
    candidates = ScoredCandidates(counts, n, scores, symmetric)
    top_pairs = materialize(
        keep_top_n(candidates.pairs, candidates.names, n, counts.by)
    )
    ranked = compute_ranks_by_counting(
        counts,
        top_pairs,
        _get_listed_pairs(counts, symmetric),
        candidates.names,
        candidates.add_scaled,
        symmetric,
    )
    return (
        top_pairs.select(*pair_keys, *candidates.names)
        .join(ranked, pair_keys)
        .toDF(*pair_keys, *names, *rank_cols)
    )
