"""Score pair-count tables and scale the scores to [0, 1]."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from pairloom.columns import X, Y
from pairloom.functions.scaling import log_scaled, null_if_unscalable
from pairloom.functions.scores import (
    DEFAULT_SCORES,
    Score,
    is_built_in,
    with_positional_names,
    validate_score_names,
)
from pairloom.operators.cooccurrence import (
    Cooccurrence,
    symmetrize_pairs,
    count_cooccurrence,
)
from pairloom.operators.lookup import lookup
from pairloom.workspace import run_concurrently, materialize


def log_max_name(score: Score) -> str:
    return f"{score.name}_log_max"


def add_scores(
    pair_counts: DataFrame, scores: Sequence[Score] = DEFAULT_SCORES
) -> DataFrame:
    """Add each unscaled score as a ``<name>_raw`` column."""
    validate_score_names(scores)
    return pair_counts.withColumns({score.raw_name: score.of() for score in scores})


def aggregate_log_maxima(
    scored: DataFrame, scores: Sequence[Score] = DEFAULT_SCORES, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the maximum ``ln(1 + raw)`` of every score as ``<name>_log_max``, in a single pass."""
    maxima = [
        F.log1p(F.max(null_if_unscalable(F.col(score.raw_name)))).alias(
            log_max_name(score)
        )
        for score in scores
    ]
    return scored.groupBy(*by).agg(*maxima)


def compute_scale_divisors(
    scored: DataFrame, scores: Sequence[Score], by: Sequence[str] = ()
) -> Row | DataFrame:
    """Evaluate ``aggregate_log_maxima``, returning a single row, or a materialized DataFrame if ``by`` is given."""
    maxima = aggregate_log_maxima(scored, scores, by)
    return materialize(maxima) if by else maxima.first()


def scale_scores(
    scored: DataFrame,
    scores: Sequence[Score] = DEFAULT_SCORES,
    by: Sequence[str] = (),
    maxima: Row | DataFrame | None = None,
) -> DataFrame:
    """Add each score, scaled to [0, 1], as a ``<name>`` column. Negative or undefined raw scores become null.

    Unless ``maxima`` is given, the divisors are computed from ``scored`` within each ``by`` group.
    """
    validate_score_names(scores, beside=[*scored.columns, *map(log_max_name, scores)])
    maxima = compute_scale_divisors(scored, scores, by) if maxima is None else maxima
    if isinstance(maxima, DataFrame):
        scored = lookup(scored, maxima, by, "left")
    else:
        scored = scored.withColumns(
            {
                name: F.lit(log_max).cast("double")
                for name, log_max in maxima.asDict().items()
            }
        )
    return scored.withColumns(
        {
            score.name: log_scaled(
                null_if_unscalable(F.col(score.raw_name)), F.col(log_max_name(score))
            )
            for score in scores
        }
    )


def build_scored_edges(
    pair_counts: DataFrame,
    scores: Sequence[Score] = DEFAULT_SCORES,
    by: Sequence[str] = (),
    keep: Sequence[str] = (),
    maxima: Row | None = None,
) -> DataFrame:
    """Build an edge table with each pair, the count columns in ``keep``, and the scaled scores in the order given.

    Passing ``maxima`` from ``compute_score_maxima`` saves a pass over the pairs.
    """
    names = validate_score_names(scores, beside=[*by, *keep])
    scores = with_positional_names(scores)
    scaled = scale_scores(add_scores(pair_counts, scores), scores, by, maxima)
    return scaled.select(*by, X, Y, *keep, *validate_score_names(scores)).toDF(
        *by, X, Y, *keep, *names
    )


def build_unpruned_edges(
    counts: Cooccurrence,
    scores: Sequence[Score] = DEFAULT_SCORES,
    symmetric: bool = False,
    observed_only: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build the edge table for all pairs from ``build_pair_table``.

    If there are unlisted pairs, the scale divisors come from count profiles, so those pairs are generated only once.
    """
    all_pairs_listed = observed_only and not counts.giant_count
    pairs, maxima = run_concurrently(
        counts.nodes.sparkSession,
        lambda: build_pair_table(counts, symmetric, observed_only),
        lambda: (
            None
            if all_pairs_listed
            else compute_score_maxima(
                build_count_profiles(counts, scores, symmetric, observed_only), scores
            )
        ),
    )
    return build_scored_edges(pairs, scores, keep=keep, maxima=maxima)


def compute_score_maxima(profiles: DataFrame, scores: Sequence[Score]) -> Row:
    """Compute the divisors for ``build_scored_edges`` from any table with the same count combinations as its pairs."""
    return aggregate_log_maxima(
        add_scores(profiles, with_positional_names(scores)),
        with_positional_names(scores),
    ).first()


def build_count_profiles(
    counts: Cooccurrence,
    scores: Sequence[Score] = DEFAULT_SCORES,
    symmetric: bool = False,
    observed_only: bool = False,
) -> DataFrame:
    """Build count profiles on which ``scores`` take the same values as on the output of ``build_pair_table``.

    Built-in scores are symmetric in ``x`` and ``y`` for pairs that never co-occur. Custom scores may not be.
    """
    profiles = counts.profiles(
        not (symmetric or all(map(is_built_in, scores))), observed_only
    )
    return symmetrize_pairs(profiles) if symmetric else profiles


def build_pair_table(
    counts: Cooccurrence, symmetric: bool = False, observed_only: bool = False
) -> DataFrame:
    """Build the pair-count table of all pairs or only co-occurring ones, with ``x < y`` or in both directions."""
    pairs = counts.observed() if observed_only else counts.all_pairs()
    return symmetrize_pairs(pairs) if symmetric else pairs


def counts_for_cohort(incidence: DataFrame, cohort_size: int = 0) -> Cooccurrence:
    """Count co-occurrences in ``incidence`` and validate them against ``cohort_size``. Pass 0 to infer the size."""
    if cohort_size < 0:
        raise ValueError(f"the cohort size cannot be negative: {cohort_size}")
    counts = count_cooccurrence(incidence)
    return counts.with_cohort_size(cohort_size).checked() if cohort_size else counts


def score_pairs(
    incidence: DataFrame,
    cohort_size: int = 0,
    scores: Sequence[Score] = DEFAULT_SCORES,
    *,
    observed_only: bool = False,
    symmetric: bool = False,
) -> DataFrame:
    """Score every node pair ``x < y`` in ``incidence``. A ``cohort_size`` of 0 uses the number of occurrences.

    The output is quadratic in the number of nodes, so use ``observed_only`` for large vocabularies. This also changes
    the scaling, because unsigned scores can peak on pairs that never co-occur. ``symmetric`` returns each pair in both
    directions.
    """
    validate_score_names(scores)
    return build_unpruned_edges(
        counts_for_cohort(incidence, cohort_size), scores, symmetric, observed_only
    )
