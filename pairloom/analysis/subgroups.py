"""Associations within and across subgroups of a cohort, such as care sites or age bands.

A membership table has distinct rows of ``occurrence_id`` and a non-null subgroup column. It lists all members,
including those with no nodes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairloom.columns import COHORT, NODE, OCCURRENCE, X, Y
from pairloom.functions.scores import JLH, excess_over_chance
from pairloom.operators.cooccurrence import (
    Cooccurrence,
    count_baskets,
    pack_occurrences,
)
from pairloom.operators.dictionary import build_dictionary, encode
from pairloom.operators.incidence import deduplicate
from pairloom.operators.ranking import top_per_group
from pairloom.operators.scoring import add_scores
from pairloom.workspace import materialize, materialize_all


def subgroup_counts(
    incidence: DataFrame, membership: DataFrame, subgroup: str
) -> Cooccurrence:
    """Count co-occurrences, treating each subgroup as a separate cohort.

    No step partitions the data by subgroup alone, so uneven subgroup sizes do not cause skew.
    """
    counts = count_baskets(pack_occurrences(incidence).within(membership))
    return counts.with_cohort_size(_group_sizes(membership, subgroup, COHORT))


def distinctive_nodes(
    incidence: DataFrame,
    cohort: DataFrame,
    membership: DataFrame,
    subgroup: str,
    n: int,
) -> DataFrame:
    """Return the ``n`` most over-represented nodes per subgroup, ranked by JLH against the single-column ``cohort``.

    ``fxy`` is the number of subgroup members with the node, and ``fx`` is the number of cohort members with it.
    """
    cohort, membership = materialize_all(cohort.toDF(OCCURRENCE).distinct(), membership)
    cohort_incidence = materialize(
        deduplicate(incidence).join(cohort, OCCURRENCE, "left_semi")
    )
    counts = (
        cohort_incidence.join(membership, OCCURRENCE)
        .groupBy(subgroup, NODE)
        .agg(F.count("*").alias("fxy"))
        .join(_group_sizes(cohort_incidence, NODE, "fx"), NODE, "left")
        .join(_group_sizes(membership, subgroup, "fy"), subgroup, "left")
        .withColumn(COHORT, F.lit(cohort.count()))
    )
    return top_per_group(
        add_scores(counts.filter(excess_over_chance() > 0), [JLH]),
        [subgroup],
        JLH.raw_name,
        [NODE],
        n,
    )


def odds_ratios(
    incidence: DataFrame, membership: DataFrame, stratum: str, min_count: int
) -> DataFrame:
    """Compute crude and Mantel-Haenszel odds ratios for pairs that co-occur in at least ``min_count`` members.

    Strata must not overlap. A ratio is null if its denominator is 0. Strata that lack either node contribute nothing
    to either sum and are skipped.
    """
    membership = materialize(membership)
    # Each pair stores its counts in maps keyed by stratum. Dictionary encoding keeps them small even for long labels.
    encoded_membership = encode(
        membership, build_dictionary(membership, stratum), stratum
    )
    stratum_counts = subgroup_counts(incidence, encoded_membership, stratum)
    pooled = (
        stratum_counts.pooled().with_cohort_size(membership.count()).observed(min_count)
    )

    concordant, discordant = _cross_products()
    crude = materialize(
        pooled.select(X, Y, "fxy", F.try_divide(concordant, discordant)).toDF(
            X, Y, "total", "crude"
        )
    )
    by_stratum = stratum_counts.look_up(crude)
    return by_stratum.groupBy(
        X, Y, F.col("total").alias("fxy"), F.col("crude").alias("crude_odds_ratio")
    ).agg(
        F.try_divide(F.sum(concordant), F.sum(discordant)).alias("adjusted_odds_ratio")
    )


def _cross_products() -> tuple[Column, Column]:
    """Return the two diagonal products of a pair's 2x2 contingency table, each divided by the table total."""
    fx, fy, fxy, n = (
        F.col(name).cast("double") for name in ("fx", "fy", "fxy", COHORT)
    )
    return fxy * (n - fx - fy + fxy) / n, (fx - fxy) * (fy - fxy) / n


def _group_sizes(df: DataFrame, key: str, count_col: str) -> DataFrame:
    return df.groupBy(key).agg(F.count("*").alias(count_col))
