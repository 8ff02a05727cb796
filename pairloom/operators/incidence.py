"""Incidence tables, in which each row records that a node appears in an occurrence.

Duplicate rows are allowed and do not affect counts: the counting operators deduplicate in their first shuffle.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairloom.columns import DESCRIPTION, FREQUENCY, NODE, OCCURRENCE


def drop_unmapped(
    facts: DataFrame, column: str, unmapped: int | str | None = None
) -> DataFrame:
    """Drop rows whose ``column`` is null or the ``unmapped`` placeholder. Both filters are pushed down to the scan."""
    non_null = facts.filter(F.col(column).isNotNull())
    return non_null if unmapped is None else non_null.filter(F.col(column) != unmapped)


def from_facts(
    facts: DataFrame,
    node: str = NODE,
    occurrence: str = OCCURRENCE,
    *extra_cols: str,
    unmapped: int | str | None = None
) -> DataFrame:
    """Select two columns as node and occurrence, plus ``extra_cols``, dropping rows that lack either id."""
    valid_facts = drop_unmapped(facts, node, unmapped).filter(
        F.col(occurrence).isNotNull()
    )
    return valid_facts.select(
        F.col(node).alias(NODE), F.col(occurrence).alias(OCCURRENCE), *extra_cols
    )


def cast_ids_to_string(incidence: DataFrame) -> DataFrame:
    """Cast both id columns to string, so that sources with different key types can be unioned."""
    return incidence.withColumns(
        {column: F.col(column).cast("string") for column in (NODE, OCCURRENCE)}
    )


def deduplicate(incidence: DataFrame) -> DataFrame:
    """Return one row per node and occurrence."""
    return from_facts(incidence).distinct()


def union_sources(*sources: DataFrame) -> DataFrame:
    """Union and deduplicate incidence tables. They share one id space, so equal ids refer to the same node."""
    return deduplicate(
        reduce(
            DataFrame.unionByName,
            (source.select(NODE, OCCURRENCE) for source in sources),
        )
    )


def vocabulary(incidence: DataFrame) -> DataFrame:
    """Return the distinct nodes."""
    return from_facts(incidence).select(NODE).distinct()


def node_frequency(incidence: DataFrame) -> DataFrame:
    """Count the distinct occurrences that contain each node."""
    return deduplicate(incidence).groupBy(NODE).agg(F.count("*").alias(FREQUENCY))


def node_descriptions(mentions: DataFrame) -> DataFrame:
    """Return one description for each node that has any, choosing the minimum so the result is deterministic."""
    # The minimum of strings needs a sort aggregate, so deduplicate with a hash aggregate first.
    descriptions = mentions.select(NODE, DESCRIPTION).dropna().distinct()
    return descriptions.groupBy(NODE).agg(
        F.min_by(DESCRIPTION, DESCRIPTION).alias(DESCRIPTION)
    )


def node_catalog(mentions: DataFrame) -> DataFrame:
    """Return one row per node with its minimum description, its count of ``descriptions`` and its frequency."""
    descriptions = (
        mentions.filter(F.col(NODE).isNotNull()).select(NODE, DESCRIPTION).distinct()
    )
    nodes = descriptions.groupBy(NODE).agg(
        F.min(DESCRIPTION).alias(DESCRIPTION),
        F.count(DESCRIPTION).alias("descriptions"),
    )
    return nodes.join(node_frequency(mentions), NODE, "left").fillna({FREQUENCY: 0})
