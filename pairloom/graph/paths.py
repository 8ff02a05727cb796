"""Shortest paths from a small set of source nodes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairloom.columns import NODE
from pairloom.graph.messages import (
    CHANGED,
    WEIGHT,
    Graph,
    is_self_message,
    own,
    receiver,
    iterate_until_converged,
)

SOURCE = "source_id"


def shortest_path_distances(graph: Graph, sources: Sequence) -> DataFrame:
    """Return the minimum ``hops`` and minimum weighted ``distance`` from each source to each reachable node.

    The two minima may come from different paths. Weights must be non-negative. Only nodes whose distance improved in
    the previous step send messages to their neighbours.
    """
    distance = F.min(F.col("distance") + F.col(WEIGHT))
    agg_exprs = [
        F.min(F.col("hops") + (~is_self_message()).cast("long")).alias("hops"),
        distance.alias("distance"),
        (~distance.eqNullSafe(own("distance"))).alias(CHANGED),
    ]
    initial_state = graph.nodes.filter(F.col(NODE).isin(list(sources))).select(
        F.col(NODE).alias(SOURCE),
        NODE,
        F.lit(0).alias("hops"),
        F.lit(0.0).alias("distance"),
        F.lit(True).alias(CHANGED),
    )

    def relax(state: DataFrame) -> DataFrame:
        return (
            graph.send(state)
            .filter(F.col(CHANGED) | is_self_message())
            .groupBy(SOURCE, receiver())
            .agg(*agg_exprs)
        )

    return iterate_until_converged(initial_state, relax, steps_per_write=5)
