"""Common-neighbour algorithms: triangle counting, indirect link pruning and link prediction."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairloom.columns import NEIGHBOR, NODE, X, Y
from pairloom.functions.statistics import choose_two
from pairloom.graph.messages import Graph, is_self_message
from pairloom.graph.triangle_tiles import map_link_tiles, enumerate_triangles
from pairloom.operators.baskets import pack_baskets
from pairloom.operators.cooccurrence import Cooccurrence, symmetrize_pairs
from pairloom.operators.lookup import lookup, join_pair_endpoints
from pairloom.operators.ranking import top_per_group
from pairloom.workspace import materialize


def triangles(graph: Graph) -> DataFrame:
    """Return each linked node's ``degree``, ``triangles`` count and local ``clustering`` coefficient."""

    def count_per_link(tile: pa.Table) -> pa.Table:
        counts = np.zeros(len(tile), np.int64)
        for link_indices in enumerate_triangles(tile):
            np.add.at(counts, link_indices.ravel(), 1)
        return pa.table({X: tile[X], Y: tile[Y], "triangles": counts}).filter(
            counts > 0
        )

    links = (
        graph.arcs.filter(F.col(NODE) < F.col(NEIGHBOR))
        .select(NODE, NEIGHBOR)
        .toDF(X, Y)
    )
    link_counts = map_link_tiles(
        links, count_per_link, links.schema.toNullable().add("triangles", "long")
    )
    # Each node of a triangle is incident to two of its links, so the per-node sum is halved.
    endpoint_counts = link_counts.select(
        F.explode(F.array(X, Y)).alias(NODE), "triangles"
    )
    node_counts = endpoint_counts.groupBy(NODE).agg(
        F.expr("sum(triangles) div 2").alias("triangles")
    )
    node_stats = graph.nodes.select(NODE, "degree").join(node_counts, NODE, "left")
    clustering = F.try_divide("triangles", choose_two(F.col("degree")))
    return node_stats.withColumn("clustering", clustering).fillna(
        0, ["triangles", "clustering"]
    )


def prune_indirect_links(links: DataFrame, score: str, tolerance: float) -> DataFrame:
    """Remove links ``x < y`` that are explained by a common neighbour, as in ARACNE (Margolin et al., 2006).

    If two nodes are associated only through a third, their link is the weakest in the triangle. It is dropped when
    its ``score`` is below ``1 - tolerance`` times both of the other scores.
    """

    def find_indirect_links(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([(name, "ascending") for name in ("score", X, Y)])
        scores = tile["score"].to_numpy()
        is_indirect = np.zeros(len(tile), bool)
        for link_indices in enumerate_triangles(tile):
            weakest = link_indices.min(axis=0)
            middle = link_indices.sum(axis=0) - weakest - link_indices.max(axis=0)
            is_indirect[weakest[scores[weakest] < (1 - tolerance) * scores[middle]]] = (
                True
            )
        return pa.table({X: tile[X], Y: tile[Y]}).filter(is_indirect)

    links = materialize(links)
    scored = links.filter((F.col(X) < F.col(Y)) & F.col(score).isNotNull())
    # Coerce both endpoints to a common type, and treat NaN as the highest score to match Spark's sort order.
    scored = scored.select(
        F.least(X, Y),
        F.greatest(X, Y),
        F.nanvl(F.col(score).cast("double"), F.lit(math.inf)),
    )
    scored = scored.toDF(X, Y, "score")
    indirect_links = map_link_tiles(
        scored, find_indirect_links, scored.select(X, Y).schema.toNullable()
    )
    return links.join(indirect_links.hint("merge"), [X, Y], "left_anti")


def predict_links(
    graph: Graph, counts: Cooccurrence, min_bridges: int, n: int
) -> DataFrame:
    """Return each node's top ``n`` candidates: nodes with no co-occurrence but at least ``min_bridges`` common neighbours.

    ``bridges`` counts the common neighbours. ``score`` sums 1 / ln(degree) over them (Adamic and Adar, 2003), which
    down-weights hubs.

    Two nodes with several common neighbours share at least one that is not the highest-degree neighbour of either.
    Each node's highest-degree neighbour is therefore excluded from candidate generation and checked afterwards, which
    avoids enumerating all pairs of a hub's neighbours.
    """
    if min_bridges < 2:
        raise ValueError(f"candidates need at least two bridges: {min_bridges}")
    adjacency = (
        graph.send(graph.nodes)
        .filter(~is_self_message())
        .select(NEIGHBOR, F.struct("degree", NODE).alias("bridge"))
    )
    adjacency = materialize(adjacency)
    top_neighbors = materialize(
        adjacency.groupBy(NEIGHBOR).agg(F.max("bridge").alias("largest"))
    )
    pruned_adjacency = lookup(adjacency, top_neighbors, NEIGHBOR, "left").filter(
        F.col("bridge") < F.col("largest")
    )
    partial_scores = (
        pack_baskets(
            pruned_adjacency.select(NEIGHBOR, "bridge.*"), [NODE, "degree"], NEIGHBOR
        )
        .pairs()
        .groupBy(F.col("x").alias(X), F.col("y").alias(Y))
        .agg(F.count("*").alias("bridges"), F.sum(1 / F.log("degree")).alias("score"))
    )

    # Only the smaller of the two excluded neighbours can be shared, so check whether the other node is adjacent to it.
    other_node = F.when(F.col("x_largest") < F.col("y_largest"), F.col(Y)).otherwise(
        F.col(X)
    )
    unobserved_pairs = materialize(
        counts.look_up(partial_scores)
        .filter(F.col("fxy") == 0)
        .select(partial_scores.columns)
    )
    probes = join_pair_endpoints(
        unobserved_pairs,
        top_neighbors.toDF(X, "x_largest"),
        top_neighbors.toDF(Y, "y_largest"),
    )
    probes = probes.withColumns(
        {"bridge": F.least("x_largest", "y_largest"), NEIGHBOR: other_node}
    )
    joined = lookup(
        probes, adjacency.withColumn("shared", F.lit(1)), ["bridge", NEIGHBOR], "left"
    ).fillna({"shared": 0})
    shared = F.col("shared")
    totals = joined.select(
        X,
        Y,
        F.col("bridges") + shared,
        F.col("score") + shared / F.log("bridge.degree"),
    )
    candidates = totals.toDF(X, Y, "bridges", "score").filter(
        F.col("bridges") >= min_bridges
    )
    return top_per_group(symmetrize_pairs(candidates), [X], "score", [Y], n)
