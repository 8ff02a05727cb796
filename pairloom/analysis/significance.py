"""Test every pair for association, controlling the false discovery rate (Benjamini and Hochberg, 1995)."""

import math
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairloom.columns import X, Y
from pairloom.functions.scores import CHI_SQUARED, excess_over_chance
from pairloom.functions.statistics import chi_squared_tail
from pairloom.operators.cooccurrence import Cooccurrence
from pairloom.operators.lookup import lookup
from pairloom.operators.ordering import running_min, running_sum
from pairloom.operators.scoring import add_scores
from pairloom.workspace import materialize

_STATISTIC = CHI_SQUARED.raw_name


def significant_pairs(counts: Cooccurrence, fdr: float) -> DataFrame:
    """Return pairs whose ``q_value`` over all pairs is at most ``fdr``. ``attracts`` is false for negative association.

    The correction is computed on the distinct values of the statistic, weighted by their pair counts. Pairs that never
    co-occur, or co-occur only in oversized occurrences, are generated only when their counts are significant.
    """
    profiles = add_scores(counts.profiles(), [CHI_SQUARED]).withColumn(
        "p_value", chi_squared_tail(F.col(_STATISTIC))
    )
    # A q-value is never below its p-value, so p-values above the FDR can neither pass nor make another pair pass.
    profiles = materialize(profiles.filter(F.col(_STATISTIC) >= _critical_value(fdr)))
    num_tests = math.comb(counts.node_count, 2)
    significant = materialize(
        _q_values(profiles, num_tests).filter(F.col("q_value") <= fdr)
    )

    min_statistic = significant.agg(
        F.coalesce(F.min(_STATISTIC), F.lit(math.inf))
    ).first()[0]
    pairs = materialize(counts.pairs_where(CHI_SQUARED.of() >= min_statistic))
    tested = lookup(add_scores(pairs, [CHI_SQUARED]), significant, _STATISTIC)
    return tested.select(
        X,
        Y,
        _STATISTIC,
        (excess_over_chance() > 0).alias("attracts"),
        "p_value",
        "q_value",
    )


def _critical_value(alpha: float) -> float:
    """Return a value just below the chi-squared statistic whose p-value is ``alpha``."""
    return NormalDist().inv_cdf(alpha / 2) ** 2 * (1 - 1e-9)


def _q_values(profiles: DataFrame, num_tests: int) -> DataFrame:
    pair_counts = profiles.groupBy(_STATISTIC, "p_value").agg(
        F.sum("pairs").alias("pairs")
    )
    ranked = running_sum(pair_counts, [F.desc(_STATISTIC)], "pairs", "position")
    adjusted = ranked.withColumn(
        "adjusted", F.col("p_value") * num_tests / F.col("position")
    )
    return running_min(adjusted, [_STATISTIC], "adjusted", "q_value").select(
        _STATISTIC, "p_value", "q_value"
    )
