"""Rank rows within groups by descending score (rounded to nine decimals, nulls last), breaking ties by ascending id."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairloom.columns import X, Y, quoted
from pairloom.functions.hashing import hash_bucket
from pairloom.functions.scaling import rank_key
from pairloom.operators.lookup import lookup, will_be_broadcast
from pairloom.operators.ordering import add_row_numbers
from pairloom.operators.skew import BLOCK, BLOCKS, estimate_group_sizes
from pairloom.workspace import materialize, sort_task_count

PLACE = "place"
BEST_RANK = "best_rank"
MAX_EDGES_PER_SORT = 1_000_000


def _row_number_by_score(
    group: Sequence[str], score: str | None, ties: Sequence[str]
) -> Column:
    score_order = [rank_key(F.col(score)).desc_nulls_last()] if score else []
    return F.row_number().over(Window.partitionBy(*group).orderBy(*score_order, *ties))


def top_per_group(
    rows: DataFrame,
    group: Sequence[str],
    score: str | None,
    ties: Sequence[str],
    n: int,
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their 1-based rank in ``place``.

    Without a ``score``, rows are ordered by ``ties`` alone. Spark also applies the limit in each task before the
    shuffle, so a skewed group is never sent to a single task in full.
    """
    top_rows = rows.withColumn(PLACE, _row_number_by_score(group, score, ties)).filter(
        F.col(PLACE) <= n
    )
    return top_rows.withColumn(PLACE, F.col(PLACE).cast("long"))


def top_per_large_group(
    rows: DataFrame, group: Sequence[str], score: str, ties: Sequence[str], n: int
) -> DataFrame:
    """Compute ``top_per_group`` for groups far larger than ``n``, scanning ``rows`` twice to prefilter the sort input.

    Each group is hashed into ``n`` buckets. At least ``n`` rows score as high as the smallest bucket maximum, so rows
    below that threshold cannot be in the top ``n``.
    """
    key = F.coalesce(rank_key(F.col(score)), F.lit(-math.inf))
    bucket_maxima = rows.groupBy(*group, hash_bucket(n, *ties)).agg(
        F.max(key).alias("_best")
    )
    thresholds = bucket_maxima.groupBy(*group).agg(
        F.when(F.count("*") == n, F.min("_best")).alias("_bar")
    )
    candidates = rows.join(materialize(thresholds), list(group), "left").filter(
        F.col("_bar").isNull() | (key >= F.col("_bar"))
    )
    return top_per_group(candidates.select(rows.columns), group, score, ties, n)


def top_edges_per_score(
    edges: DataFrame, names: Sequence[str], n: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return each node's top ``n`` edges per score: one row per edge and ``score_index``, ranked in ``place``."""
    edges = _repartition_for_sort(edges, [X, *by], len(names))
    # Pre-sorting by node is cheap and halves the time of the larger sort that follows.
    exploded = edges.sortWithinPartitions(X).select(
        "*", F.posexplode(F.array(*names)).alias("score_index", "_score")
    )
    return top_per_group(exploded, [X, *by, "score_index"], "_score", [Y], n).drop(
        "_score"
    )


def _repartition_for_sort(
    edges: DataFrame, group: list[str], sort_count: int
) -> DataFrame:
    """Repartition by group into enough tasks to sort every edge ``sort_count`` times, salting skewed groups.

    The input partitions are sized by compressed bytes and can hold tens of millions of rows.
    """
    if will_be_broadcast(edges):
        return edges
    keyed = edges.withColumn("_group", F.struct(*group))
    large_groups, _ = estimate_group_sizes(keyed, ["_group"], Y, MAX_EDGES_PER_SORT)
    num_partitions = sort_task_count(
        edges.sparkSession, large_groups.total * sort_count
    )
    if not large_groups.count:
        return edges.repartition(num_partitions, *group)
    return (
        large_groups.spread(keyed)
        .repartition(num_partitions, *group, BLOCK)
        .drop("_group", BLOCK, BLOCKS)
    )


def keep_top_n(
    edges: DataFrame, names: Sequence[str], n: int, by: Sequence[str] = ()
) -> DataFrame:
    """Keep edges in their ``x`` node's top ``n`` under any named score, adding the minimum rank as ``best_rank``.

    Edges are ranked separately for each value of the ``by`` columns. A large table is scanned twice, the first time
    to choose the partition count.
    """
    if BEST_RANK in map(str.lower, edges.columns):
        raise ValueError(f"the edges already have a column {BEST_RANK}")
    # Use positional aliases so that temporary columns cannot overwrite the caller's columns.
    aliases = {
        name: name if name in (X, Y) else f"column{position}"
        for position, name in enumerate(edges.columns)
    }
    names, by = ([aliases[name] for name in columns] for columns in (names, by))
    top_edges = top_edges_per_score(edges.toDF(*aliases.values()), names, n, by)
    return (
        top_edges.groupBy(*aliases.values())
        .agg(F.min(PLACE))
        .toDF(*edges.columns, BEST_RANK)
    )


def rank_neighbors(edges: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add a ``<name>_rank`` column per score, holding each edge's rank among the edges of its ``x`` node.

    A node's edges are normally sorted in one task. Hubs, nodes with more than about ``MAX_EDGES_PER_SORT`` edges, use
    a range-partitioned sort that gives the same ranks. A task holds its edges once per score, so the partition count
    scales with both the number of edges and the number of scores.
    """
    rank_columns = {
        f"{name}_rank": _row_number_by_score([X], name, [Y]).cast("long")
        for name in names
    }
    # Structs make the join on id null-safe and keep the caller's columns from colliding with temporary ones.
    wrapped = edges.select(
        F.struct(X).alias("node"),
        F.col(Y).alias("partner"),
        F.struct("*").alias("edge"),
    )
    hubs, _ = estimate_group_sizes(wrapped, ["node"], "partner", MAX_EDGES_PER_SORT)
    num_partitions = sort_task_count(edges.sparkSession, hubs.total * len(names))
    if not hubs.count:
        return edges.repartition(num_partitions, X).withColumns(rank_columns)
    salted = hubs.spread(
        materialize(wrapped.withColumn("serial", F.monotonically_increasing_id()))
    )
    non_hub_edges = (
        salted.filter(F.col(BLOCKS) == 1)
        .select("edge.*")
        .repartition(num_partitions, X)
        .withColumns(rank_columns)
    )
    return non_hub_edges.union(_rank_in_ranges(salted.filter(F.col(BLOCKS) > 1), names))


def _rank_in_ranges(wrapped: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rank edges with one global sort by node, score and value.

    An edge's rank is the 1-based offset of its row number within its (node, score) group.
    """
    sort_keys = F.posexplode(
        F.array(*(rank_key(F.col("edge")[name]) for name in names))
    ).alias("score", "key")
    order = ["node", "score", F.desc_nulls_last("key"), "partner"]
    numbered = add_row_numbers(
        wrapped.select("node", "partner", "serial", sort_keys), order, "number"
    )
    group_starts = materialize(
        numbered.groupBy("node", "score").agg(F.min("number").alias("start"))
    )
    rank = F.col("number") - F.col("start") + 1
    ranks = F.array(
        *(F.max(F.when(F.col("score") == index, rank)) for index in range(len(names)))
    )
    with_starts = lookup(
        numbered, group_starts, ["node", "score"], spread_by=["serial"]
    )

    edge = F.col("edge")
    for index, name in enumerate(names):
        edge = edge.withField(quoted(f"{name}_rank"), F.col("ranks")[index])
    ranked = wrapped.join(
        with_starts.groupBy("serial").agg(ranks.alias("ranks")), "serial"
    )
    return ranked.select(edge.alias("edge")).select("edge.*")
