"""Pregel-style message passing: each step sends node state to neighbours with one join and one aggregation."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairloom.columns import NEIGHBOR, NODE, X, Y
from pairloom.operators.skew import BLOCKS, LargeGroups
from pairloom.workspace import LoopState, materialize

WEIGHT = "weight"
CHANGED = "changed"
HUB_DEGREE = 500_000


@dataclass(frozen=True)
class Graph:
    """An undirected, weighted graph prepared for message passing.

    ``arcs`` holds each link in both directions; ``nodes`` holds each linked node's ``degree`` and ``strength``.

    Every node also has a self-loop, which delivers its previous state along with its neighbours' messages. A step
    therefore reads the state only once, so several steps can be chained in one query plan.
    """

    nodes: DataFrame
    arcs: DataFrame
    hubs: LargeGroups

    @classmethod
    def of(cls, links: DataFrame, weight: Column | None = None) -> "Graph":
        """Build a graph from links. Weights default to 1, are summed over duplicates and count twice for self-loops."""
        weighted = links.select(
            X, Y, (F.lit(1) if weight is None else weight).alias(WEIGHT)
        )
        arc_specs = [
            (X, Y, F.col(WEIGHT)),
            (Y, X, F.col(WEIGHT)),
            (X, X, F.lit(0)),
            (Y, Y, F.lit(0)),
        ]
        arc_array = F.array(
            *(
                F.struct(
                    F.col(src).alias(NODE), F.col(dst).alias(NEIGHBOR), w.alias(WEIGHT)
                )
                for src, dst, w in arc_specs
            )
        )
        arcs = materialize(
            weighted.select(F.inline(arc_array))
            .groupBy(NODE, NEIGHBOR)
            .agg(F.sum(WEIGHT).alias(WEIGHT))
        )
        nodes = materialize(
            arcs.groupBy(NODE).agg(
                (F.count("*") - 1).alias("degree"), F.sum(WEIGHT).alias("strength")
            )
        )
        num_blocks = F.ceil(F.col("degree") / HUB_DEGREE).cast("int")
        hubs = nodes.filter(F.col("degree") > HUB_DEGREE).select(
            NODE, num_blocks.alias(BLOCKS)
        )
        num_hubs = hubs.count()
        return cls(
            nodes,
            arcs,
            LargeGroups(
                materialize(hubs) if num_hubs else hubs, num_hubs, [NODE], NEIGHBOR
            ),
        )

    def send(self, state: DataFrame) -> DataFrame:
        """Join each row of ``state`` to its node's arcs. A hub's arcs are split across tasks to limit skew."""
        return self.hubs.join(state, self.arcs)


def is_self_message() -> Column:
    """Return whether a message carries the receiver's own state."""
    return F.col(NODE) == F.col(NEIGHBOR)


def own(column: str) -> Column:
    """Return an aggregate that extracts the receiver's own value of ``column`` from its messages."""
    return F.max(F.when(is_self_message(), F.col(column)))


def receiver() -> Column:
    """Return the grouping key for messages: the receiver, aliased as the node id of the next state."""
    return F.col(NEIGHBOR).alias(NODE)


def iterate_until_converged(
    state: DataFrame, step: Callable[[DataFrame], DataFrame], steps_per_write: int = 1
) -> DataFrame:
    """Apply ``step`` until no row is marked ``changed``, checkpointing the state periodically to truncate lineage."""
    checkpoint = LoopState()
    while True:
        for _ in range(steps_per_write):
            state = step(state)
        state = checkpoint.replace(state)
        if state.filter(CHANGED).isEmpty():
            return state.drop(CHANGED)
