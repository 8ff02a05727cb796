"""Graph partitions, represented as tables of ``node_id`` and ``part``. Each part is identified by a node id."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairloom.columns import NODE, X, Y
from pairloom.operators.lookup import lookup
from pairloom.workspace import materialize

PART = "part"


def coarsen(links: DataFrame, parts: DataFrame) -> DataFrame:
    """Replace both endpoints of each link with their part ids."""
    joined = links
    for endpoint in (X, Y):
        joined = lookup(
            joined,
            parts.select(NODE, PART).toDF(endpoint, f"{endpoint}_part"),
            endpoint,
            "left",
            count_in=links,
        )
    return joined.withColumns(
        {endpoint: F.col(f"{endpoint}_part") for endpoint in (X, Y)}
    ).drop(f"{X}_part", f"{Y}_part")


def compose_levels(nodes: DataFrame, levels: Sequence[DataFrame]) -> DataFrame:
    """Return each node's final part. Each level merges parts of the previous one; unmatched parts are unchanged."""
    parts = nodes.select(NODE, F.col(NODE).alias(PART))
    for level in levels:
        parts = lookup(
            parts, level.select(NODE, PART).toDF(PART, "merged"), PART, "left"
        )
        parts = parts.select(NODE, F.coalesce("merged", PART).alias(PART))
    return materialize(parts)


def with_part_id_and_size(parts: DataFrame, prefix: str) -> DataFrame:
    """Replace ``part`` with its smallest node id as ``<prefix>_id`` and its node count as ``<prefix>_size``."""
    summary = parts.groupBy(PART).agg(
        F.min(NODE).alias(f"{prefix}_id"), F.count("*").alias(f"{prefix}_size")
    )
    return lookup(parts, materialize(summary), PART, "left").drop(PART)
