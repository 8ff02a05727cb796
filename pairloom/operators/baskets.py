"""Generate the member pairs of each group, with bounded work per task regardless of group size.

A group's members are collected into one array, and its pairs are generated from that array inside whole-stage codegen,
feeding directly into the caller's partial aggregate; individual pairs are never shuffled. A group too large for one
array is split into blocks, and each pair of blocks forms a *tile* that any task can explode into pairs.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairloom.functions.hashing import hash_bucket, every_bucket
from pairloom.operators.skew import BLOCK, BLOCKS, estimate_group_sizes
from pairloom.workspace import materialize, sort_task_count, task_count

MEMBERS = "members"
BLOCK_SIZE = 1024
VOCABULARY_BLOCK_SIZE = 256
PAIRS_PER_TASK = 10_000_000

_OTHER_BLOCK = "_other_block"


@dataclass(frozen=True)
class Baskets:
    """Group members collected into arrays of bounded size.

    ``blocks`` has one row per group and block, with the block's members in one or more array columns. The pair methods
    take the name of such a column, or an expression over them, and return the group columns with the two members of
    each pair as ``x`` and ``y``.
    """

    blocks: DataFrame
    group: list[str]
    any_split: bool
    tasks: int
    is_stored: bool = False

    def stored(self) -> "Baskets":
        """Materialize the baskets if needed, for callers that read them more than once."""
        return (
            self
            if self.is_stored
            else replace(self, blocks=materialize(self.blocks), is_stored=True)
        )

    def within(self, membership: DataFrame) -> "Baskets":
        """Repeat each group per matching ``membership`` row, adding that table's other columns to the group key."""
        extra_keys = [
            column for column in membership.columns if column not in self.group
        ]
        return replace(
            self,
            blocks=self.blocks.join(membership, self.group),
            group=extra_keys + self.group,
            is_stored=False,
        )

    def only(self, condition: Column) -> "Baskets":
        """Filter the groups by ``condition`` and recompute the task count for the remaining pairs."""
        blocks = self.blocks.filter(condition)
        max_blocks, num_pairs = blocks.agg(
            F.max(BLOCKS), F.sum(F.size(MEMBERS) ** 2 * F.col(BLOCKS) / 2)
        ).first()
        num_tasks = task_count(blocks.sparkSession, num_pairs or 0, PAIRS_PER_TASK)
        return replace(
            self, blocks=blocks, any_split=(max_blocks or 1) > 1, tasks=num_tasks
        )

    def sized_for_sorting(self) -> "Baskets":
        """Set the task count so that each task's pairs fit in memory. Scans the baskets once to estimate the pairs."""
        num_pairs = self.blocks.agg(
            F.sum(F.size(MEMBERS) ** 2 * F.col(BLOCKS) / 2)
        ).first()[0]
        return replace(
            self, tasks=sort_task_count(self.blocks.sparkSession, num_pairs or 0)
        )

    def groups(self) -> DataFrame:
        """Return one row per group."""
        unsplit = self.blocks.filter(F.col(BLOCKS) == 1).select(self.group)
        return (
            unsplit.union(self._split().select(self.group).distinct())
            if self.any_split
            else unsplit
        )

    def number_largest(self, n: int, name: str) -> tuple["Baskets", int]:
        """Index up to ``n`` multi-block groups from 0, largest first. Return the baskets and the number indexed."""
        if not self.any_split:
            return self, 0
        largest = (
            self._split()
            .select(*self.group, BLOCKS)
            .distinct()
            .orderBy(F.desc(BLOCKS), *self.group)
            .limit(n)
        )
        table = largest.toArrow().drop_columns(BLOCKS)
        table = table.append_column(name, pa.array(range(len(table)), pa.int32()))
        index_df = largest.sparkSession.createDataFrame(
            table, largest.withColumnRenamed(BLOCKS, name).schema
        )
        return replace(
            self, blocks=self.blocks.join(F.broadcast(index_df), self.group, "left")
        ), len(table)

    def members(self, name: str, members: Column | str = MEMBERS) -> DataFrame:
        """Explode to one row per group and member, with the member in column ``name``."""
        return self.blocks.select(*self.group, F.explode(members).alias(name))

    def pairs(self, members: Column | str = MEMBERS) -> DataFrame:
        """Return each unordered pair of members in a group once, with ``x < y``."""
        sorted_blocks = self._balanced(F.sort_array(members).alias("xs"))
        later_members = F.slice("xs", F.col("position") + 2, F.size("xs"))
        intra_block = sorted_blocks.select(
            *self.group, "xs", F.posexplode("xs").alias("position", "x")
        )
        intra_block = intra_block.select(
            *self.group, "x", F.explode(later_members).alias("y")
        )
        if not self.any_split:
            return intra_block
        cross_block = self._expand(
            self._tiles(members, members, F.col(BLOCK) < F.col(_OTHER_BLOCK))
        )
        return intra_block.union(canonicalize_pairs(cross_block))

    def pairs_between(self, left: Column | str, right: Column | str) -> DataFrame:
        """Return the cross product of each group's ``left`` members, as ``x``, and ``right`` members, as ``y``."""
        return self._expand(self.tiles_between(left, right))

    def tiles_between(self, left: Column | str, right: Column | str) -> DataFrame:
        """Return the unexploded tiles of ``pairs_between``: rows of two bounded arrays, ``xs`` and ``ys``."""
        tiles = self._balanced(
            _to_column(left).alias("xs"), _to_column(right).alias("ys")
        )
        return (
            tiles.union(self._tiles(left, right, F.col(BLOCK) != F.col(_OTHER_BLOCK)))
            if self.any_split
            else tiles
        )

    def pairs_touching(
        self, changed: Column | str, unchanged: Column | str
    ) -> DataFrame:
        """Return the pairs ``x < y`` with at least one ``changed`` member. The two arrays must be disjoint."""
        return self.pairs(changed).union(
            canonicalize_pairs(self.pairs_between(changed, unchanged))
        )

    def _split(self) -> DataFrame:
        return self.blocks.filter(F.col(BLOCKS) > 1)

    def _balanced(self, *arrays: Column) -> DataFrame:
        return (
            self.blocks.select(*self.group, BLOCK, *arrays)
            .repartition(self.tasks, *self.group, BLOCK)
            .drop(BLOCK)
        )

    def _tiles(
        self, left: Column | str, right: Column | str, tile_filter: Column
    ) -> DataFrame:
        split_blocks = self._split()
        tile_keys = [*self.group, BLOCK, _OTHER_BLOCK]

        def replicate_blocks(
            members: Column, block_col: str, other_block_col: str
        ) -> DataFrame:
            tile_coords = [
                F.col(BLOCK).alias(block_col),
                every_bucket(F.col(BLOCKS)).alias(other_block_col),
            ]
            replicated = split_blocks.select(*self.group, members, *tile_coords)
            return replicated.filter(tile_filter).repartition(self.tasks, *tile_keys)

        left_df = replicate_blocks(_to_column(left).alias("xs"), BLOCK, _OTHER_BLOCK)
        right_df = replicate_blocks(_to_column(right).alias("ys"), _OTHER_BLOCK, BLOCK)
        return left_df.join(right_df.hint("merge"), tile_keys).select(
            *self.group, "xs", "ys"
        )

    def _expand(self, tiles: DataFrame) -> DataFrame:
        x_exploded = tiles.select(*self.group, "ys", F.explode("xs").alias("x"))
        return x_exploded.select(*self.group, "x", F.explode("ys").alias("y"))


def pack_baskets(
    rows: DataFrame,
    group: Sequence[str],
    member_col: str,
    array_exprs: Mapping[str, Column] | None = None,
) -> Baskets:
    """Collect the distinct values of ``member_col`` per group into baskets. Group columns must not be null.

    ``array_exprs`` maps output column names to expressions to collect instead, such as a struct with extra member
    attributes, or an expression that is null for members to exclude from that array. ``rows`` is scanned twice, so
    materialize it first if it is expensive to compute.
    """
    large_groups, num_pairs = estimate_group_sizes(rows, group, member_col, BLOCK_SIZE)
    array_aggs = [
        F.collect_set(expr).alias(name)
        for name, expr in (array_exprs or {MEMBERS: F.col(member_col)}).items()
    ]
    blocks = large_groups.spread(rows).groupBy(*group, BLOCKS, BLOCK).agg(*array_aggs)
    num_tasks = task_count(rows.sparkSession, num_pairs, PAIRS_PER_TASK)
    baskets = Baskets(blocks, list(group), large_groups.count > 0, num_tasks)
    return baskets.stored() if baskets.any_split else baskets


def generate_all_pairs(
    rows: DataFrame, member: Column | str, size: int, block_size: int | None = None
) -> DataFrame:
    """Generate each unordered pair of ``size`` distinct rows once, as ``x < y``, tile by tile."""
    num_blocks = max(1, math.ceil(size / (block_size or VOCABULARY_BLOCK_SIZE)))
    blocks = rows.groupBy(hash_bucket(num_blocks, member).alias(BLOCK)).agg(
        F.collect_list(member).alias(MEMBERS)
    )
    num_tasks = task_count(rows.sparkSession, size * size / 2, PAIRS_PER_TASK)
    return Baskets(
        blocks.withColumn(BLOCKS, F.lit(num_blocks)), [], num_blocks > 1, num_tasks
    ).pairs()


def canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    """Swap ``x`` and ``y`` where needed so that ``x <= y``."""
    return pairs.withColumns({"x": F.least("x", "y"), "y": F.greatest("x", "y")})


def _to_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column
