"""Community detection using a parallel variant of the Louvain method (Blondel et al., 2008).

Each node moves to the neighbouring community with the highest modularity gain, then the communities are contracted
into the nodes of a coarser graph. Because all nodes move simultaneously, each sweep allows moves in one direction only
(towards higher or lower total community strength) and skips a small sample of nodes. Otherwise neighbours could keep
swapping communities or following each other without ever merging.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairloom.columns import NEIGHBOR, NODE, X, Y
from pairloom.functions.hashing import uniform
from pairloom.graph.messages import WEIGHT, Graph, is_self_message, receiver
from pairloom.graph.partitions import (
    PART,
    coarsen,
    compose_levels,
    with_part_id_and_size,
)
from pairloom.operators.lookup import lookup
from pairloom.workspace import materialize

SWEEPS_PER_LEVEL = 3
MOVE_PROBABILITY = 0.85


def detect_communities(graph: Graph, tolerance: float = 0.01) -> DataFrame:
    """Return each linked node's ``strength``, community id (the smallest member id) and community size.

    The result is deterministic. Iteration stops once no merging of communities could increase modularity by more
    than ``tolerance``.
    """
    total_strength = graph.nodes.agg(F.sum("strength")).first()[0]
    levels: list[DataFrame] = []
    coarse_graph = _with_strengths(graph)
    while (
        total_strength
        and _modularity_gain_bound(coarse_graph, total_strength) > tolerance
    ):
        parts = coarse_graph.nodes.select(NODE, "strength", F.col(NODE).alias(PART))
        for sweep in range(SWEEPS_PER_LEVEL):
            parts = materialize(
                _local_move_sweep(
                    coarse_graph,
                    parts,
                    total_strength,
                    sweep % 2 == 0,
                    len(levels) * SWEEPS_PER_LEVEL + sweep,
                )
            )
        levels.append(parts)
        # Arcs list each link in both directions, so every level doubles all weights. Modularity is scale-invariant.
        links = coarsen(
            coarse_graph.arcs.select(NODE, NEIGHBOR, WEIGHT).toDF(X, Y, WEIGHT), parts
        )
        coarse_graph = _with_strengths(Graph.of(links, F.col(WEIGHT).cast("double")))
        total_strength = 2.0 * total_strength
    return graph.nodes.select(NODE, "strength").join(
        with_part_id_and_size(compose_levels(graph.nodes, levels), "community"), NODE
    )


def _with_strengths(graph: Graph) -> Graph:
    """Add the receiving node's strength to every arc as ``own_strength``."""
    strengths = graph.nodes.select(NODE, "strength").toDF(NEIGHBOR, "own_strength")
    return replace(
        graph, arcs=materialize(lookup(graph.arcs, strengths, NEIGHBOR, "left"))
    )


def _modularity_gain_bound(graph: Graph, total_strength: float) -> float:
    """Return an upper bound on the remaining modularity gain: the sum of all positive pairwise merge gains."""
    gain = F.col(WEIGHT) / total_strength - (F.col("strength") / total_strength) * (
        F.col("own_strength") / total_strength
    )
    return (
        graph.send(graph.nodes)
        .filter(~is_self_message() & (gain > 0))
        .agg(F.sum(gain))
        .first()[0]
        or 0.0
    )


def _local_move_sweep(
    graph: Graph,
    parts: DataFrame,
    total_strength: float,
    move_to_larger: bool,
    seed: int,
) -> DataFrame:
    community_strengths = materialize(
        parts.groupBy(PART).agg(F.sum("strength").alias("mass"))
    )
    candidates = (
        graph.send(lookup(parts, community_strengths, PART, "left"))
        .groupBy(receiver(), "own_strength", PART, "mass")
        .agg(
            F.sum(F.when(is_self_message(), 0).otherwise(F.col(WEIGHT))).alias("pull"),
            F.max(is_self_message()).alias("home"),
        )
    )
    strength = F.col("own_strength")
    is_current = F.col("home")
    gain = F.col("pull") - strength / total_strength * (
        F.col("mass") - F.when(is_current, strength).otherwise(0)
    )
    community = F.struct("mass", uniform(seed, PART).alias("lot"), PART)
    best = F.max(F.struct(gain, is_current, community.alias("community")))["community"]
    current = F.max(F.when(is_current, community))
    should_move = (best > current if move_to_larger else best < current) & (
        uniform(~seed, NODE) < MOVE_PROBABILITY
    )
    new_community = F.when(should_move, best).otherwise(current)
    return candidates.groupBy(NODE, strength.alias("strength")).agg(
        new_community[PART].alias(PART)
    )
