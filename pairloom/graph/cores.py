"""K-core decomposition by iterating the h-index of each node's neighbouring estimates (Montresor et al., 2013)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairloom.columns import NODE
from pairloom.graph.messages import (
    CHANGED,
    Graph,
    is_self_message,
    own,
    receiver,
    iterate_until_converged,
)

CORE = "core_number"


def core_numbers(graph: Graph) -> DataFrame:
    """Return each linked node's ``degree`` and core number, the largest k for which it belongs to the k-core.

    Estimates are aggregated by value first, so a hub's window partition has only one row per distinct estimate.
    """
    agg_exprs = [F.count_if(~is_self_message()).alias("votes"), own(CORE).alias("own")]
    cumulative_count = F.sum("votes").over(
        Window.partitionBy(NODE).orderBy(F.desc(CORE))
    )
    h_index = F.max(F.least(CORE, "at_least"))

    def update_estimates(state: DataFrame) -> DataFrame:
        histogram = (
            graph.send(state)
            .groupBy(receiver(), CORE)
            .agg(*agg_exprs)
            .withColumn("at_least", cumulative_count)
        )
        return histogram.groupBy(NODE).agg(
            h_index.alias(CORE), (h_index < F.max("own")).alias(CHANGED)
        )

    cores = iterate_until_converged(
        graph.nodes.select(NODE, F.col("degree").alias(CORE)),
        update_estimates,
        steps_per_write=4,
    )
    return graph.nodes.join(cores, NODE).select(NODE, "degree", CORE)
