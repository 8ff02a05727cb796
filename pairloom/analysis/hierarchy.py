"""Apply curated node links before counting. Link tables have ``source`` and ``target`` columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairloom.columns import NODE, OCCURRENCE, X, Y
from pairloom.operators.cooccurrence import count_cooccurrence
from pairloom.operators.incidence import deduplicate, vocabulary
from pairloom.operators.lookup import lookup
from pairloom.workspace import materialize, materialize_all

_CHECKPOINT_INTERVAL = 4


def map_to_successors(incidence: DataFrame, links: DataFrame) -> DataFrame:
    """Replace each source node with all of its direct targets. Nodes without outgoing links are unchanged."""
    mapped = lookup(incidence, links.withColumnRenamed("source", NODE), NODE, "left")
    return mapped.select(F.coalesce("target", NODE).alias(NODE), OCCURRENCE)


def ancestor_closure(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return the reflexive transitive closure of ``links`` from ``nodes`` as ``(node_id, ancestor)`` rows.

    Supports any depth, multiple parents and cycles: each iteration expands only the pairs found by the previous one.
    """
    visited = frontier = materialize(nodes.select(NODE, F.col(NODE).alias("ancestor")))
    while not frontier.isEmpty():
        with_parents = lookup(frontier, links.toDF("ancestor", "parent"), "ancestor")
        expanded = (
            with_parents.select(NODE, F.col("parent").alias("ancestor"))
            .dropna()
            .distinct()
        )
        frontier = materialize(expanded.join(visited, [NODE, "ancestor"], "left_anti"))
        visited = visited.union(frontier)
    return visited


def with_ancestors(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return the distinct input ``nodes`` and every node reachable from them, once each. Supports cycles."""
    visited = frontier = materialize(nodes.select(NODE))
    while not frontier.isEmpty():
        expanded = frontier
        for _ in range(_CHECKPOINT_INTERVAL):
            with_parents = expanded.join(links.toDF(NODE, "parent"), NODE, "left")
            expanded = (
                with_parents.select(F.explode(F.array(NODE, "parent")).alias(NODE))
                .dropna()
                .distinct()
            )
        frontier = materialize(expanded.join(visited, NODE, "left_anti"))
        visited = visited.union(frontier)
    return visited


def rollup_pair_counts(incidence: DataFrame, links: DataFrame) -> DataFrame:
    """Count pairs after adding all ancestors of each occurrence's nodes, excluding node-ancestor pairs.

    ``links`` point from child to parent.
    """
    deduped, links = materialize_all(deduplicate(incidence), links)
    closure = ancestor_closure(
        vocabulary(deduped).union(links.select("target")).distinct(), links
    )
    counts = count_cooccurrence(
        lookup(deduped, closure, NODE).select(F.col("ancestor").alias(NODE), OCCURRENCE)
    )
    ancestor_pairs = closure.select(
        F.least(NODE, "ancestor").alias(X), F.greatest(NODE, "ancestor").alias(Y)
    )
    return counts.observed().join(ancestor_pairs, [X, Y], "left_anti")
