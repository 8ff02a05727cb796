"""Similarity search and leave-one-out coherence scoring for whole occurrences, such as patient records."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairloom.analysis.sorted_search import (
    CELL_SIZE,
    TRIAL,
    assign_buckets,
    match_in_buckets,
    search_until_recall,
)
from pairloom.columns import COUNTS, NEIGHBOR, NODE, OCCURRENCE, X, Y
from pairloom.functions.scores import NGD, Score
from pairloom.functions.statistics import choose_two
from pairloom.operators.baskets import MEMBERS
from pairloom.operators.cooccurrence import count_baskets, pack_occurrences
from pairloom.operators.incidence import deduplicate
from pairloom.operators.lookup import lookup
from pairloom.operators.neighbors import ITEM, QUERY, SCORE, top_n_per_row
from pairloom.operators.pair_sums import sum_over_pairs
from pairloom.operators.ranking import PLACE, top_per_group
from pairloom.workspace import materialize, sort_task_count, task_count

_MINHASHES = 4
_NODES_PER_BLOCK = 4_096
_COMPARISONS_PER_TASK = 50_000_000


def record_coherence(incidence: DataFrame, score: Score = NGD) -> DataFrame:
    """Score how strongly each occurrence's ``nodes`` are associated across all other occurrences.

    ``coherence`` is the mean leave-one-out raw ``score`` over the occurrence's pairs, or null if it has only one node.
    Pairs found in no other occurrence (``sole_pairs``) contribute 0. A low value indicates an atypical record or two
    incorrectly merged records.
    """
    baskets = pack_occurrences(incidence).stored()
    # Leaving out any occurrence that contains a pair decrements all four of the pair's counts by one.
    leave_one_out = score.of(*(F.col(count) - 1 for count in COUNTS))
    pair_scores = materialize(
        count_baskets(baskets)
        .observed(min_count=2)
        .select(X, Y, leave_one_out.alias(SCORE))
    )
    totals = sum_over_pairs(baskets, pair_scores, SCORE).toDF(
        OCCURRENCE, "supported", SCORE
    )

    sizes = baskets.blocks.groupBy(OCCURRENCE).agg(
        F.sum(F.size(MEMBERS)).alias("nodes")
    )
    scored = sizes.join(totals, OCCURRENCE, "left").fillna(0, ["supported", SCORE])
    pairs = choose_two(F.col("nodes"))
    sole = (pairs - F.col("supported")).alias("sole_pairs")
    coherence = F.try_divide(SCORE, pairs).alias("coherence")
    return scored.select(OCCURRENCE, "nodes", sole, coherence)


def similar_occurrences(
    incidence: DataFrame, n: int, recall: float = 0.92
) -> DataFrame:
    """Return each occurrence's approximate ``n`` nearest neighbors by Jaccard similarity, ranked most similar first.

    Neighbors must share a node; if fewer than ``n`` do, all are returned. ``shared_nodes`` and ``jaccard`` are exact,
    and about ``recall`` of the rows are true nearest neighbors. Candidates come from sorting by MinHash signature, so a
    node present in every occurrence does not cause an all-pairs comparison. Each occurrence's distinct nodes are
    collected into one row, which suits a bounded vocabulary such as clinical concepts.
    """
    deduped = materialize(deduplicate(incidence).toDF(NODE, ITEM))
    sets = materialize(deduped.groupBy(ITEM).agg(F.collect_list(NODE).alias(MEMBERS)))
    count = sets.count()

    def run_trials(trials: range, thresholds: DataFrame | None) -> DataFrame:
        exploded = sets.withColumns(
            {"family": F.lit(0), TRIAL: F.explode(F.lit(list(trials)))}
        )
        buckets = assign_buckets(
            materialize(
                exploded.withColumn("hash", _minhash_signature()).drop(MEMBERS)
            ),
            count * len(trials),
        )
        tasks = task_count(
            sets.sparkSession, count * len(trials) * CELL_SIZE, _COMPARISONS_PER_TASK
        )
        return match_in_buckets(
            buckets,
            sets,
            thresholds,
            lambda bucket: _match_sets_in_bucket(bucket, n),
            tasks,
        )

    matches = search_until_recall(recall, n, count, run_trials)
    pairs = materialize(
        matches.select(QUERY, ITEM)
        .union(_backfill_candidates(deduped, matches, n))
        .distinct()
    )
    # Each candidate row carries its full node set, so size the sort by query on the total node count.
    candidates = lookup(pairs, sets, ITEM).repartition(
        sort_task_count(sets.sparkSession, deduped.count() * n), QUERY
    )
    pairs = lookup(
        candidates, sets.toDF(QUERY, "own"), QUERY, spread_by=[ITEM], count_in=pairs
    )
    shared = F.col("shared_nodes")
    scored = pairs.withColumn(
        "shared_nodes", F.size(F.array_intersect("own", MEMBERS)).cast("long")
    )
    scored = scored.withColumn(
        "jaccard", shared / (F.size("own") + F.size(MEMBERS) - shared)
    )
    top_n = top_per_group(
        scored.select(QUERY, ITEM, shared, "jaccard"),
        [QUERY],
        None,
        [F.desc("jaccard"), ITEM],
        n,
    )
    return top_n.select(
        F.col(QUERY).alias(OCCURRENCE),
        PLACE,
        F.col(ITEM).alias(NEIGHBOR),
        shared,
        "jaccard",
    )


def _minhash_signature() -> Column:
    def minhash(seed: Column) -> Column:
        return F.array_min(
            F.transform(MEMBERS, lambda node: F.xxhash64(TRIAL, seed, node))
        )

    return F.transform(F.lit(list(range(_MINHASHES))), minhash)


def _backfill_candidates(incidence: DataFrame, matches: DataFrame, n: int) -> DataFrame:
    """Generate candidates for queries with fewer than ``n`` matches. The first ``n + 1`` items per node suffice."""
    underfilled = incidence.join(
        matches.filter(F.col(PLACE) == n).select(F.col(QUERY).alias(ITEM)),
        ITEM,
        "left_anti",
    )
    items_per_node = materialize(
        top_per_group(incidence, [NODE], None, [ITEM], n + 1).drop(PLACE)
    )
    candidates = lookup(
        underfilled.withColumnRenamed(ITEM, QUERY), items_per_node, NODE
    )
    return candidates.filter(F.col(QUERY) != F.col(ITEM)).select(QUERY, ITEM)


def _match_sets_in_bucket(bucket: pa.Table, n: int) -> pa.Table:
    """Find each set's top ``n`` Jaccard matches in a bucket by multiplying the indicator matrix by its transpose."""
    bucket = bucket.sort_by(ITEM)
    members = bucket[MEMBERS].combine_chunks()
    rows = np.asarray(pc.list_parent_indices(members))
    columns = np.asarray(members.flatten().dictionary_encode().indices)
    shared = np.zeros((len(bucket), len(bucket)))
    for start in range(0, columns.max() + 1, _NODES_PER_BLOCK):
        in_block = columns // _NODES_PER_BLOCK == start // _NODES_PER_BLOCK
        indicator = np.zeros(
            (len(bucket), columns[in_block].max() - start + 1), np.float32
        )
        indicator[rows[in_block], columns[in_block] - start] = 1
        shared += indicator @ indicator.T
    sizes = shared.diagonal().copy()
    np.fill_diagonal(shared, 0)
    jaccard = np.where(shared > 0, shared / (sizes[:, None] + sizes - shared), -np.inf)
    queries, items = top_n_per_row(jaccard, n)
    return pa.table(
        {
            QUERY: bucket[ITEM].take(queries),
            ITEM: bucket[ITEM].take(items),
            SCORE: jaccard[queries, items],
        }
    )
