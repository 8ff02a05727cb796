"""Derive a subsumption hierarchy from co-occurrence counts (Sanderson and Croft, 1999)."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairloom.columns import NODE, X, Y
from pairloom.operators.cooccurrence import symmetrize_pairs
from pairloom.operators.lookup import lookup
from pairloom.workspace import LoopState, materialize


def subsumption_edges(links: DataFrame, min_coverage: Fraction) -> DataFrame:
    """Build an edge from ``x`` to each more frequent ``y`` whose ``coverage`` is at least ``min_coverage``.

    ``links`` holds pair counts, and ``coverage`` is ``fxy / fx``. Frequency strictly increases along each edge, so the
    result is acyclic.
    """
    fx, fy, fxy = map(F.col, ("fx", "fy", "fxy"))
    edges = symmetrize_pairs(links).filter(
        (fy > fx) & (fxy * min_coverage.denominator >= fx * min_coverage.numerator)
    )
    return edges.select(X, Y, (fxy / fx).alias("coverage"))


def direct_parents(edges: DataFrame) -> DataFrame:
    """Return the transitive reduction of a DAG's ``edges``, as ``node_id`` and ``parent_id``.

    ``depth`` is the length of the longest path from the node, and ``ancestors`` is the number of nodes it can reach.
    """
    edges = materialize(edges)
    paths = longest_path_lengths(edges)
    node_stats = paths.groupBy(X).agg(
        F.max("length").alias("depth"), F.count("*").alias("ancestors")
    )
    direct_edges = edges.join(paths.filter("length = 1"), [X, Y], "left_semi")
    return lookup(
        direct_edges, materialize(node_stats), X, count_in=edges
    ).withColumnsRenamed({X: NODE, Y: "parent_id"})


def longest_path_lengths(edges: DataFrame) -> DataFrame:
    """Return the ``length`` of the longest path from each ``x`` to each reachable ``y``, using path doubling."""
    checkpoint, max_length = LoopState(), 1
    paths = edges.select(X, Y, F.lit(1).cast("long").alias("length"))
    # Any longest path that exceeds max_length starts with a longest path of exactly max_length.
    while not (frontier := paths.filter(F.col("length") == max_length)).isEmpty():
        extended = lookup(
            frontier.select(X, Y).toDF(X, "middle"),
            paths.toDF("middle", Y, "length"),
            "middle",
        )
        combined = paths.union(extended.select(X, Y, F.col("length") + max_length))
        paths = checkpoint.replace(
            combined.groupBy(X, Y).agg(F.max("length").alias("length"))
        )
        max_length = 2 * max_length
    return paths
