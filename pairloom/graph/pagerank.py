"""PageRank and personalized PageRank: the stationary distribution of a weighted random walk with restarts.

On an undirected graph the transition matrix has real eigenvalues, so Chebyshev acceleration applies (Golub and Varga,
1961). It needs less than a third as many steps as power iteration, and the step count is known in advance.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairloom.columns import NODE
from pairloom.graph.messages import WEIGHT, Graph, own, receiver
from pairloom.workspace import LoopState

SEED = "seed_id"

_CHECKPOINT_INTERVAL = 6


def pagerank(graph: Graph, damping: float = 0.85, tolerance: float = 1e-8) -> DataFrame:
    """Return each node's ``degree``, ``strength`` and ``pagerank``. The L1 error is at most ``tolerance``."""
    initial_state = graph.nodes.withColumn(
        "restart", F.lit(1 / max(1, graph.nodes.count()))
    )
    ranks = _iterate_pagerank(graph, initial_state, [], damping, tolerance)
    return graph.nodes.join(ranks.withColumnRenamed("share", "pagerank"), NODE)


def personalized_pagerank(
    graph: Graph, seeds: Sequence, damping: float = 0.85, tolerance: float = 1e-7
) -> DataFrame:
    """Return each node's ``relevance`` to each of a few linked seeds, using a walk that always restarts at that seed."""
    seed_ids = F.lit(list(seeds)).cast(
        f"array<{graph.nodes.schema[NODE].dataType.simpleString()}>"
    )
    initial_state = graph.nodes.withColumn(SEED, F.explode(seed_ids))
    initial_state = initial_state.withColumn(
        "restart", (F.col(NODE) == F.col(SEED)).cast("double")
    )
    return _iterate_pagerank(
        graph, initial_state, [SEED], damping, tolerance
    ).withColumnRenamed("share", "relevance")


def _iterate_pagerank(
    graph: Graph,
    initial_state: DataFrame,
    group_cols: list[str],
    damping: float,
    tolerance: float,
) -> DataFrame:
    if not 0 < damping < 1:
        raise ValueError(f"the damping must lie between 0 and 1: {damping}")
    factors = _relaxation_factors(
        damping, tolerance / _initial_error_bound(initial_state, group_cols)
    )
    power_step = damping * F.sum(F.col("share") * F.col(WEIGHT) / F.col("strength")) + (
        1 - damping
    ) * own("restart")
    agg_exprs = [
        (
            own("previous")
            + F.lit(factors)[own("step")] * (power_step - own("previous"))
        ).alias("share"),
        own("share").alias("previous"),
        (own("step") + 1).alias("step"),
        own("restart").alias("restart"),
        own("strength").alias("strength"),
    ]
    state = initial_state.withColumns(
        {"share": F.col("restart"), "previous": F.col("restart"), "step": F.lit(0)}
    )
    checkpoint = LoopState()
    for step in range(1, len(factors) + 1):
        state = graph.send(state).groupBy(*group_cols, receiver()).agg(*agg_exprs)
        if step % _CHECKPOINT_INTERVAL == 0 or step == len(factors):
            state = checkpoint.replace(state)
    return state.select(
        *group_cols, NODE, F.greatest("share", F.lit(0.0)).alias("share")
    )


def _initial_error_bound(initial_state: DataFrame, group_cols: list[str]) -> float:
    """Bound the initial L1 error using the strength-weighted norm, in which the iteration is known to contract."""
    bound = F.sqrt(F.sum("strength") * F.sum(F.col("restart") ** 2 / F.col("strength")))
    return (
        initial_state.groupBy(*group_cols)
        .agg(bound.alias("bound"))
        .agg(F.max("bound"))
        .first()[0]
        or 1.0
    )


def _relaxation_factors(damping: float, reduction: float) -> list[float]:
    """Return the over-relaxation factor for each step needed to scale the error by ``reduction``."""
    num_steps = math.ceil(math.acosh(max(1.0, 1 / reduction)) / math.acosh(1 / damping))
    factors = [1.0, 1 / (1 - damping**2 / 2)]
    while len(factors) < num_steps:
        factors.append(1 / (1 - damping**2 * factors[-1] / 4))
    return factors
