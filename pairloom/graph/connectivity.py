"""Connected components, and spanning forests using Borůvka's algorithm.

In each phase, every node selects its best link and the resulting trees are contracted into the nodes of the next
phase. The node count at least halves each time, so the number of phases is logarithmic even for long paths.
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairloom.columns import NODE, X, Y
from pairloom.functions.scaling import rank_key
from pairloom.graph.messages import CHANGED, iterate_until_converged
from pairloom.graph.partitions import (
    PART,
    coarsen,
    compose_levels,
    with_part_id_and_size,
)
from pairloom.graph.stars import component_roots
from pairloom.operators.cooccurrence import symmetrize_pairs
from pairloom.operators.lookup import lookup
from pairloom.workspace import materialize_all

_HOPS_PER_CHECKPOINT = 5


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return each node with its ``component_id`` (the smallest member id) and ``component_size``."""
    return with_part_id_and_size(
        compose_levels(nodes, [component_roots(links)]), "component"
    )


def maximum_spanning_forest(links: DataFrame, score: str) -> DataFrame:
    """Return the links of the maximum spanning forest by ``score``, with all columns. Smaller ids break ties."""
    link_struct = F.struct(
        -rank_key(F.col(score)), X, Y, F.struct(links.columns).alias("row")
    )
    ranked = links.select(X, Y, link_struct.alias("link"))
    forest = reduce(
        DataFrame.union, _boruvka_phases(ranked), ranked.select("link").limit(0)
    )
    return forest.select("link.row.*").distinct()


def _boruvka_phases(links: DataFrame) -> Iterator[DataFrame]:
    """Yield the links selected in each phase. ``links`` has both endpoints and a ``link`` struct, sorting best first."""
    while True:
        best_link = F.min(F.struct("link", F.col(Y).alias(PART)))
        best_per_node = (
            symmetrize_pairs(links)
            .groupBy(F.col(X).alias(NODE))
            .agg(best_link.alias("best"))
        )
        links, selected = materialize_all(links, best_per_node.select(NODE, "best.*"))
        if selected.isEmpty():
            return
        trees = iterate_until_converged(selected.select(NODE, PART), _follow_pointers)
        yield selected.select("link")
        cross_links = coarsen(links, trees).filter(F.col(X) != F.col(Y))
        links = cross_links.groupBy(
            F.least(X, Y).alias(X), F.greatest(X, Y).alias(Y)
        ).agg(F.min("link").alias("link"))


def _follow_pointers(pointers: DataFrame) -> DataFrame:
    """Advance each parent pointer by several hops. Every path ends in a 2-cycle, whose smaller node is the root."""
    path = pointers.select(NODE, F.col(PART).alias("hop0"))
    for hop in range(_HOPS_PER_CHECKPOINT):
        targets = pointers.select(NODE, PART).toDF(f"hop{hop}", f"hop{hop + 1}")
        path = lookup(path, targets, f"hop{hop}", "left", spread_by=[NODE])
    third_last, second_last, last = (
        F.col(f"hop{_HOPS_PER_CHECKPOINT - offset}") for offset in (2, 1, 0)
    )
    converged = last == third_last
    pointer = F.when(converged, F.least(second_last, last)).otherwise(last)
    return path.select(NODE, pointer.alias(PART), (~converged).alias(CHANGED))
