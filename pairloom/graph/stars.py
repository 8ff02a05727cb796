"""Contract each connected component into a star rooted at its smallest node id.

Implements the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Arcs
point from larger to smaller ids. The number of arcs never grows, and path lengths halve in every round. Each step is
an aggregation and a lookup join, so no single task has to hold all the arcs of a hub.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairloom.columns import NODE, X, Y
from pairloom.graph.partitions import PART
from pairloom.operators.lookup import lookup
from pairloom.workspace import LoopState, task_count

_ARCS_PER_TASK = 2_000_000
_MIN_TARGET = "least"
_MOVED = "moved"


def component_roots(links: DataFrame) -> DataFrame:
    """Map each linked node to its component's root (smallest node id) as ``part``. Roots themselves are omitted."""
    oriented = links.filter(F.col(X) != F.col(Y)).select(
        F.greatest(X, Y).alias(NODE), F.least(X, Y).alias(PART)
    )
    checkpoint = LoopState()
    arcs = checkpoint.replace(oriented.distinct())
    num_partitions = task_count(links.sparkSession, arcs.count(), _ARCS_PER_TASK)
    unchanged_steps = 0
    while True:
        for step in (_relink_to_min_target, _shortcut_arcs):
            arcs = checkpoint.replace(
                step(arcs)
                .groupBy(NODE, PART)
                .agg(F.max(_MOVED).alias(_MOVED))
                .coalesce(num_partitions)
            )
            unchanged_steps = (
                unchanged_steps + 1 if arcs.filter(_MOVED).isEmpty() else 0
            )
            if unchanged_steps == 2:
                return arcs.drop(_MOVED)


def _with_min_target(arcs: DataFrame, endpoint: str) -> DataFrame:
    """Add the smallest target of each arc's ``endpoint``, or null if that node has no outgoing arcs."""
    min_targets = arcs.groupBy(F.col(NODE).alias(endpoint)).agg(
        F.min(PART).alias(_MIN_TARGET)
    )
    return lookup(arcs.select(NODE, PART), min_targets, endpoint, "left")


def _relink_to_min_target(arcs: DataFrame) -> DataFrame:
    """Keep each node's arc to its smallest target, and relink its other targets to that one."""
    moved = F.col(PART) != F.col(_MIN_TARGET)
    source = F.when(moved, F.col(PART)).otherwise(F.col(NODE))
    return _with_min_target(arcs, NODE).select(
        source.alias(NODE), F.col(_MIN_TARGET).alias(PART), moved.alias(_MOVED)
    )


def _shortcut_arcs(arcs: DataFrame) -> DataFrame:
    """Redirect each arc to the smallest target of its current target, if there is one (pointer jumping)."""
    target = F.coalesce(_MIN_TARGET, PART).alias(PART)
    return _with_min_target(arcs, PART).select(
        NODE, target, F.col(_MIN_TARGET).isNotNull().alias(_MOVED)
    )
