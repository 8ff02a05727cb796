"""Filters that select graph links from pair counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairloom.columns import X
from pairloom.functions.scores import excess_over_chance
from pairloom.operators.cooccurrence import Cooccurrence, symmetrize_pairs


def filter_by_lift(counts: Cooccurrence, min_count: int, min_lift: int) -> DataFrame:
    """Return the counts of pairs with at least ``min_count`` co-occurrences and a lift of at least ``min_lift``."""
    return counts.observed(min_count).filter(excess_over_chance(min_lift) >= 0)


def filter_by_overlap(counts: Cooccurrence, min_count: int, one_in: int) -> DataFrame:
    """Return the counts of pairs with at least ``min_count`` co-occurrences and Jaccard similarity >= ``1 / one_in``."""
    fxy = F.col("fxy")
    return counts.observed(min_count).filter(
        one_in * fxy >= F.col("fx") + F.col("fy") - fxy
    )


def most_frequent_nodes(links: DataFrame, n: int) -> list:
    """Return the ids of the ``n`` most frequent linked nodes, breaking ties by smaller id."""
    node_frequencies = symmetrize_pairs(links).select(X, "fx").distinct()
    return [row[X] for row in node_frequencies.orderBy(F.desc("fx"), X).take(n)]
