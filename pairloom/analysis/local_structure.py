"""Analyses based on each node's top-scoring neighbors among the nodes it co-occurs with."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairloom.columns import NODE, OCCURRENCE, X, Y
from pairloom.functions.scores import Score
from pairloom.operators.cooccurrence import Cooccurrence
from pairloom.operators.incidence import deduplicate
from pairloom.operators.lookup import HotKeys, lookup, will_be_broadcast
from pairloom.operators.pruning import prune_pair_counts
from pairloom.operators.ranking import PLACE, keep_top_n, top_per_group
from pairloom.operators.scoring import add_scores
from pairloom.workspace import (
    ROWS_PER_SORT,
    materialize,
    materialize_all,
    shuffle_partitions,
    task_count,
)

# A task buffers its votes up to three times: in the partial and final aggregations, and in the ranking sort.
VOTES_PER_TASK = ROWS_PER_SORT // 3

_SALT = "_vote_salt"


def top_neighbors(
    directed: DataFrame, score: Score, n: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return each ``x`` node's top ``n`` neighbors by raw score with their ``place``, from symmetric pair counts."""
    scored = add_scores(directed, [score]).select(*by, X, Y, score.raw_name)
    return top_per_group(scored, [X, *by], score.raw_name, [Y], n)


def top_neighbors_by_any_score(
    counts: Cooccurrence, scores: Sequence[Score], n: int
) -> DataFrame:
    """Return the neighbors in each ``x`` node's top ``n`` by any raw score, with their ``best_rank``."""
    names = [score.raw_name for score in scores]
    directed = prune_pair_counts(counts, n, scores, symmetric=True, observed_only=True)
    if counts.giant_count:
        directed = materialize(directed)
    return keep_top_n(
        add_scores(directed, scores).select(X, Y, "fxy", *names), names, n
    )


def mutual_top_neighbors(counts: Cooccurrence, score: Score, n: int) -> DataFrame:
    """Return pairs whose nodes are in each other's top ``n``, which caps every node's degree at ``n``."""
    forward = F.col(X) < F.col(Y)
    directed = prune_pair_counts(counts, n, [score], symmetric=True, observed_only=True)
    pairs = top_neighbors(directed, score, n).groupBy(
        F.least(X, Y).alias("low"), F.greatest(X, Y).alias("high")
    )
    ranked = pairs.agg(
        F.max(F.when(forward, F.col(score.raw_name))).alias(score.raw_name),
        F.max(F.when(forward, F.col(PLACE))).alias("rank_at_x"),
        F.max(F.when(~forward, F.col(PLACE))).alias("rank_at_y"),
    )
    return ranked.dropna(subset=["rank_at_x", "rank_at_y"]).withColumnsRenamed(
        {"low": X, "high": Y}
    )


def recommend_nodes(
    incidence: DataFrame, edges: DataFrame, weight: str, n: int
) -> DataFrame:
    """Recommend the top ``n`` new nodes for each occurrence, based on the outgoing ``edges`` of its existing nodes.

    Each such edge is a vote for its target: ``score`` sums the votes' ``weight`` and ``supporters`` counts them. Votes
    far outnumber the input rows, so they are repartitioned by occurrence into bounded tasks for aggregation and ranking.
    """
    held, edges = materialize_all(
        deduplicate(incidence), edges.select(F.col(X).alias(NODE), Y, weight)
    )
    votes_per_edge = held.groupBy(NODE).count().join(edges, NODE, "left")
    tasks = task_count(
        held.sparkSession,
        votes_per_edge.agg(F.sum("count")).first()[0] or 0,
        VOTES_PER_TASK,
    )

    if will_be_broadcast(edges):
        # Votes per occurrence are bounded by the broadcast table's row count, so no salting is needed.
        held = held.repartition(tasks, OCCURRENCE)
        keys = [OCCURRENCE]
        votes = _union_votes_with_existing(lookup(held, edges, NODE), held, weight)
    else:
        votes = _union_votes_with_existing(
            _repartition_and_join_edges(held, edges, tasks), held, weight
        )
        keys = [OCCURRENCE]
        hot_keys = HotKeys.of(held, [OCCURRENCE], tasks)
        if hot_keys.salts is not None:
            votes = hot_keys.spread(votes, _SALT, spread_by=[NODE])
            keys = [OCCURRENCE, _SALT]
        votes = votes.repartition(tasks, *keys)

    candidates = votes.groupBy(*keys, NODE).agg(
        F.sum(weight).alias("score"),
        F.count(weight).alias("supporters"),
        F.max("held").alias("held"),
    )
    return top_per_group(
        candidates.filter(~F.col("held")).drop("held", _SALT),
        [OCCURRENCE],
        "score",
        [NODE],
        n,
    )


def _repartition_and_join_edges(
    held: DataFrame, edges: DataFrame, tasks: int
) -> DataFrame:
    """Join ``edges`` using ``tasks`` partitions, since Spark would size them by input rather than output rows."""
    # Salt hot keys at least as finely as ``lookup`` would, so that it does not need another shuffle.
    hot_keys = HotKeys.of(
        held, [NODE], max(tasks, shuffle_partitions(held.sparkSession))
    )
    keys = [NODE]
    if hot_keys.salts is not None:
        held, edges, keys = (
            hot_keys.spread(held, _SALT),
            hot_keys.copies(edges, held, _SALT),
            [NODE, _SALT],
        )
    return lookup(
        held.repartition(tasks, *keys),
        edges.repartition(tasks, *keys),
        keys,
        count_in=held,
    )


def _union_votes_with_existing(
    joined_edges: DataFrame, held: DataFrame, weight: str
) -> DataFrame:
    """Union the votes from ``joined_edges`` with null-weight marker rows for the existing nodes in ``held``."""
    votes = joined_edges.select(
        OCCURRENCE, F.col(Y).alias(NODE), weight, F.lit(False).alias("held")
    )
    return votes.unionByName(
        held.withColumn("held", F.lit(True)), allowMissingColumns=True
    )
