"""Mitigate data skew by salting oversized groups into blocks of bounded size. Other groups are not split."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairloom.functions.hashing import hash_bucket, every_bucket
from pairloom.workspace import materialize

BLOCK = "_block"
BLOCKS = "_blocks"
MAX_COLLECTED_GROUPS = 5_000
MAX_BROADCAST_GROUPS = 500_000

_PROBES_PER_BLOCK = 64
_PROBE_SEED = 17


@dataclass(frozen=True)
class LargeGroups:
    """The groups that exceed the block size.

    ``table`` lists the ``count`` large groups with the number of blocks each needs. ``total`` is the approximate
    combined size of all groups, including small ones, when set by ``estimate_group_sizes``.
    """

    table: DataFrame
    count: int
    group: list[str]
    member: str
    total: float = 0

    def spread(self, rows: DataFrame) -> DataFrame:
        """Add each row's block number (the salt) and its group's block count. Rows may be deduplicated."""
        if not self.count:
            return rows.withColumns({BLOCKS: F.lit(1), BLOCK: F.lit(0)})
        return self._with_blocks(rows, hash_bucket(F.col(BLOCKS), self.member))

    def join(self, per_group: DataFrame, rows: DataFrame) -> DataFrame:
        """Join two deduplicated tables on the group columns, salted so each block of ``rows`` has its own join key.

        Neither side is broadcast, because an iterative job would send it through the driver on every iteration.
        """
        if not self.count:
            return per_group.hint("shuffle_hash").join(rows, self.group)
        replicated = self._with_blocks(per_group, every_bucket(F.col(BLOCKS))).drop(
            BLOCKS
        )
        return (
            replicated.hint("shuffle_hash")
            .join(self.spread(rows), [*self.group, BLOCK])
            .drop(BLOCK, BLOCKS)
        )

    def _with_blocks(self, rows: DataFrame, block: Column) -> DataFrame:
        if self.count <= MAX_BROADCAST_GROUPS:
            return (
                rows.join(F.broadcast(self.table), self.group, "left")
                .fillna({BLOCKS: 1})
                .withColumn(BLOCK, block)
            )
        # This join shuffles by group, so deduplicate before it and repartition by block after it.
        with_block_counts = (
            rows.distinct().join(self.table, self.group, "left").fillna({BLOCKS: 1})
        )
        return with_block_counts.withColumn(BLOCK, block).repartition(
            *self.group, BLOCK
        )


def estimate_group_sizes(
    rows: DataFrame, group: Sequence[str], member: str, block_size: int
) -> tuple[LargeGroups, float]:
    """Return the groups with more than about ``block_size`` distinct members, and the estimated total pair count.

    The pair count covers the within-group pairs of all groups. Sizes are estimated from a hash-based sample of the
    members, so this pass shuffles little data. The estimate affects only partitioning and task counts; every row is
    still processed.
    """
    sample_factor = max(1, block_size // _PROBES_PER_BLOCK)
    sampled = rows.filter(
        hash_bucket(sample_factor, F.lit(_PROBE_SEED), *group, member) == 0
    )
    sizes = sampled.groupBy(*group).agg(
        (F.approx_count_distinct(member, 0.15) * float(sample_factor)).alias("_size")
    )

    # Aggregate to one row per large group, plus a single row for all other groups.
    size = F.col("_size")
    large_group_keys = [
        F.when(size > block_size, F.col(column)).alias(column) for column in group
    ]
    block_count = F.ceil(size / block_size).cast("int").alias(BLOCKS)
    sums = F.sum(size * (size - sample_factor) / 2).alias("_pairs"), F.sum(size).alias(
        "_total"
    )
    summary = sizes.groupBy(*large_group_keys, block_count).agg(*sums)

    is_large = F.col(BLOCKS) > 1
    collected = summary.limit(MAX_COLLECTED_GROUPS + 1).toArrow()
    if len(collected) > MAX_COLLECTED_GROUPS:
        summary = materialize(summary)
        count, pair_count, total = summary.agg(
            F.count_if(is_large), F.sum("_pairs"), F.sum("_total")
        ).first()
    else:
        summary = rows.sparkSession.createDataFrame(collected, summary.schema)
        count = sum(block_count > 1 for block_count in collected[BLOCKS].to_pylist())
        pair_count, total = (
            sum(collected[name].to_pylist()) for name in ("_pairs", "_total")
        )
    return (
        LargeGroups(
            summary.filter(is_large).drop("_pairs", "_total"),
            count,
            list(group),
            member,
            total,
        ),
        pair_count,
    )
