"""Frequent itemset mining. An itemset is never more frequent than its subsets, so rare subsets are pruned first."""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairloom.columns import FREQUENCY, NODE, OCCURRENCE
from pairloom.operators.baskets import PAIRS_PER_TASK
from pairloom.operators.cooccurrence import count_pairs, pack_occurrences
from pairloom.operators.incidence import deduplicate
from pairloom.workspace import materialize, task_count

_WORD_BITS = 64


class _FrequentNodes:
    """Nodes that meet the minimum support ``share`` (a fraction of all occurrences), and their incidence rows.

    Regardless of vocabulary size, there are at most (mean nodes per occurrence) / ``share`` such nodes.
    """

    def __init__(self, incidence: DataFrame, share: float, min_count: int):
        if not 0 < share <= 1:
            raise ValueError(f"the share must be above 0 and at most 1: {share}")
        deduped = materialize(deduplicate(incidence))
        self.cohort_size = deduped.select(OCCURRENCE).distinct().count()
        self.threshold = max(
            min_count, math.ceil(Fraction(str(share)) * self.cohort_size)
        )
        frequencies = deduped.groupBy(NODE).agg(F.count("*").alias(FREQUENCY))
        self.nodes = materialize(frequencies.filter(F.col(FREQUENCY) >= self.threshold))
        self.incidence = deduped.join(self.nodes, NODE, "left_semi")


def frequent_pairs(incidence: DataFrame, share: float) -> DataFrame:
    """Return pairs with support of at least ``share`` and their exact ``fxy``. Only frequent nodes are paired."""
    frequent = _FrequentNodes(incidence, share, 1)
    return count_pairs(pack_occurrences(frequent.incidence).pairs()).filter(
        F.col("fxy") >= frequent.threshold
    )


def frequent_itemsets(
    incidence: DataFrame, share: float, min_count: int = 1
) -> DataFrame:
    """Return itemsets of two or more ``nodes`` with at least ``share`` support and ``min_count`` occurrences.

    ``lift`` is the itemset's support divided by the product of its members' supports.
    """
    frequent = _FrequentNodes(incidence, share, min_count)
    itemsets = _mine_itemsets(frequent).select(
        "nodes", F.size("nodes").alias("set_size"), "occurrences"
    )
    members = itemsets.withColumn(NODE, F.explode("nodes")).join(
        frequent.nodes, NODE, "left"
    )
    expected_count = frequent.cohort_size * F.product(
        F.col(FREQUENCY) / frequent.cohort_size
    )
    return members.groupBy(itemsets.columns).agg(
        (F.col("occurrences") / expected_count).alias("lift")
    )


def association_rules(
    incidence: DataFrame, share: float, min_confidence: float, min_count: int = 1
) -> DataFrame:
    """Return the rules ``given`` -> ``node_id`` from the frequent itemsets that meet ``min_confidence``.

    ``lift`` is the rule's ``confidence`` divided by the support of its consequent, ``node_id``.
    """
    frequent = _FrequentNodes(incidence, share, min_count)
    itemsets = _mine_itemsets(frequent)
    antecedents = itemsets.union(frequent.nodes.select(F.array(NODE), FREQUENCY)).toDF(
        "given", "cases"
    )
    confidence = F.col("occurrences") / F.col("cases")
    lift = confidence * frequent.cohort_size / F.col(FREQUENCY)
    return (
        itemsets.withColumn(NODE, F.explode("nodes"))
        .withColumn("given", F.array_remove("nodes", F.col(NODE)))
        .join(antecedents, "given")
        .filter(confidence >= min_confidence)
        .join(frequent.nodes, NODE)
        .select(
            "given",
            NODE,
            "occurrences",
            confidence.alias("confidence"),
            lift.alias("lift"),
        )
    )


def _mine_itemsets(frequent: _FrequentNodes) -> DataFrame:
    """Return the sorted ``nodes`` and ``occurrences`` count of each itemset that meets the support threshold.

    Itemsets are extended one node at a time by intersecting their occurrence bitmaps (Zaki, 2000). Each row stores one
    64-bit word of a bitmap, so even the most frequent itemset is distributed across the cluster.
    """
    estimated_pairs = (
        frequent.cohort_size / _WORD_BITS * frequent.nodes.count() ** 2 / 2
    )
    tasks = task_count(frequent.nodes.sparkSession, estimated_pairs, PAIRS_PER_TASK)
    bitmaps, levels = _node_bitmaps(frequent), []
    while not (levels and levels[-1].isEmpty()):
        candidates = _extend_itemsets(
            materialize(bitmaps).repartition(tasks, "stem", "word")
        )
        support_counts = candidates.groupBy("stem", NODE).agg(
            F.sum(F.bit_count("bits")).alias("occurrences")
        )
        levels.append(
            materialize(
                support_counts.filter(F.col("occurrences") >= frequent.threshold)
            )
        )
        bitmaps = candidates.join(levels[-1], ["stem", NODE], "left_semi")
    nodes = F.sort_array(F.array_append("stem", F.col(NODE)))
    return reduce(DataFrame.union, levels).select(nodes.alias("nodes"), "occurrences")


def _node_bitmaps(frequent: _FrequentNodes) -> DataFrame:
    """Build each frequent node's occurrence bitmap as ``bits`` per ``word``, with an empty prefix (``stem``)."""
    baskets = frequent.incidence.groupBy(OCCURRENCE).agg(
        F.collect_list(NODE).alias("nodes")
    )
    # Materialize so that each occurrence keeps its position if a downstream task is retried.
    indexed = materialize(
        baskets.select("nodes", F.monotonically_increasing_id().alias("position"))
    )
    members = indexed.select(
        "position", F.slice("nodes", 1, 0).alias("stem"), F.explode("nodes").alias(NODE)
    )
    word = F.expr(f"position div {_WORD_BITS}")
    bit = F.expr(f"shiftleft(1L, int(position % {_WORD_BITS}))")
    return members.groupBy("stem", word.alias("word"), NODE).agg(
        F.bit_or(bit).alias("bits")
    )


def _extend_itemsets(bitmaps: DataFrame) -> DataFrame:
    """Generate candidates by merging each pair of itemsets that differ only in their last node."""
    siblings = bitmaps.select("stem", "word", NODE, "bits").toDF(
        "stem", "word", "earlier", "earlier_bits"
    )
    pairs = bitmaps.join(siblings.hint("merge"), ["stem", "word"]).filter(
        F.col("earlier") < F.col(NODE)
    )
    merged = {
        "stem": F.array_append("stem", F.col("earlier")),
        "bits": F.col("bits").bitwiseAND(F.col("earlier_bits")),
    }
    return (
        pairs.withColumns(merged)
        .select("stem", "word", NODE, "bits")
        .filter(F.col("bits") != 0)
    )
