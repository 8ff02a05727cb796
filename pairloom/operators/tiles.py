"""Partition the node-pair space into bounded tiles, so unlisted pairs can be evaluated without materializing them.

The counts of an unlisted pair depend only on its two frequencies and its *level*, the number of giant baskets its nodes
share. A task therefore needs only a *block* of the vocabulary, a *band* of query nodes, and their listed partners in
that block. Together these form a *tile*, which Spark shuffles to one task. Where scores are needed, Spark computes them
per frequency class instead of per node: n incidence rows have fewer than sqrt(2n) distinct frequencies, and so fewer
than 2n class pairs.
"""

import math
from collections.abc import Callable, Iterator
from functools import cache, partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pairloom.columns import COHORT, FREQUENCY, NODE, X, Y
from pairloom.functions.arrays import to_matrix
from pairloom.functions.bitsets import decode_bitset, sets_with
from pairloom.functions.hashing import hash_bucket, every_bucket
from pairloom.operators.cooccurrence import GIANTS, Cooccurrence
from pairloom.workspace import run_concurrently, task_count

BLOCK_NODES = 262_144
BAND_NODES = 16_384
TILE_PARTNERS = 4_000_000
TILE_CLASS_PAIRS = 2_000_000

# The array column holding one value per score, and the sentinel for a missing score.
VALUES = "values"
MISSING = -1.0

_PIECES_PER_PART = 8
_MEMBER, _ASKER, _PARTNER, _EDGE = range(4)


def map_tiles(
    counts: Cooccurrence,
    work: Callable[["Tile"], dict],
    fields: str,
    partners: DataFrame,
    edges: DataFrame | None = None,
    add_values: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Apply ``work`` to every tile and add the cohort key columns to its output.

    ``work`` returns a dict of columns: both node ids, plus those in the DDL string ``fields``. ``partners`` are pairs
    with ``fx`` and ``fy``, each routed to one tile; ``edges`` are replicated to every block. Both have a ``values``
    column. ``add_values`` adds that column to a table of counts, and is applied to each tile's frequency class pairs.
    """
    grid = _TileGrid(counts, with_classes=add_values is not None)
    tile_keys = [*counts.by, "band", "block"]
    nodes = counts.nodes.withColumn(GIANTS, counts.giant_bits())
    every_block = every_bucket(grid.blocks)
    inputs_by_role = {
        _MEMBER: (
            nodes.withColumnRenamed(NODE, Y),
            every_bucket(grid.bands),
            grid.block(FREQUENCY, Y),
        ),
        _ASKER: (
            nodes.withColumnRenamed(NODE, X),
            grid.band(FREQUENCY, X),
            every_block,
        ),
        _PARTNER: (partners, grid.band("fx", X), grid.block("fy", Y)),
        _EDGE: (edges, grid.band("fx", X), every_block),
    }
    tagged_inputs = (
        table.withColumns({"role": F.lit(role), "band": band, "block": block}).drop(
            "fx", "fy"
        )
        for role, (table, band, block) in inputs_by_role.items()
        if table is not None
    )
    rows = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_inputs
    )
    # Replace nulls with empty arrays: Spark's Arrow writer takes quadratic time on consecutive null arrays.
    rows = rows.withColumns(
        {name: F.coalesce(name, F.array()) for name in (GIANTS, VALUES)}
    )
    tiles = rows.repartition(grid.tasks, *tile_keys).groupBy(*tile_keys)
    schema = StructType(
        [
            *partners.select(*counts.by, X, Y).schema.toNullable(),
            *StructType.fromDDL(fields),
        ]
    )
    process = partial(_process_tile, work, to_arrow_schema(schema), counts.by)
    if add_values is None:
        return tiles.applyInArrow(lambda tile_rows: process(tile_rows, None), schema)
    classes = add_values(_class_pairs(counts, grid)).select(
        *tile_keys, "fx", "fy", "fxy", VALUES
    )
    # toDF assigns new attribute ids, avoiding self-join ambiguity when both sides derive from the same table.
    cogrouped = tiles.cogroup(classes.toDF(*classes.columns).groupBy(*tile_keys))
    return cogrouped.applyInArrow(
        lambda tile_rows, class_scores: process(tile_rows, class_scores), schema
    )


class _TileGrid:
    """Hash-partitions nodes into bands and blocks by frequency, so each class spans few. Large classes are salted."""

    def __init__(self, counts: Cooccurrence, with_classes: bool):
        spark, by = counts.nodes.sparkSession, counts.by
        class_stats, partner_count = run_concurrently(
            spark, lambda: counts.class_sizes, lambda: counts.most_listed
        )
        node_count, class_count, level_count = (
            sum(row[name] for row in class_stats)
            for name in ("nodes", "frequencies", "levels")
        )
        class_pair_count = (
            class_count * (class_count + level_count) if with_classes else 0
        )
        self._shares = {row.magnitude: row.largest / node_count for row in class_stats}
        self.blocks = max(1, math.ceil(node_count / BLOCK_NODES))
        tiles_per_block = (
            max(partner_count / TILE_PARTNERS, class_pair_count / TILE_CLASS_PAIRS)
            / self.blocks
        )
        self.bands = task_count(spark, max(node_count / BAND_NODES, tiles_per_block), 1)
        self.tasks = (
            task_count(spark, self.bands * self.blocks, 1)
            if self.blocks > 1 or by
            else self.bands
        )

    def band(self, frequency: str, node: str) -> Column:
        return self._part(self.bands, frequency, node)

    def block(self, frequency: str, node: str) -> Column:
        return self._part(self.blocks, frequency, node)

    def _part(self, parts: int, frequency: str, node: str) -> Column:
        shares = [
            self._shares.get(magnitude, 0)
            for magnitude in range(max(self._shares, default=0) + 1)
        ]
        salt_counts = F.expr(
            f"array({', '.join(str(int(share * parts * _PIECES_PER_PART) + 1) for share in shares)})"
        )
        return hash_bucket(
            parts,
            frequency,
            hash_bucket(salt_counts[F.log2(frequency).cast("int")], node),
        )


def _class_pairs(counts: Cooccurrence, grid: _TileGrid) -> DataFrame:
    """Enumerate the possible counts of each tile's unlisted pairs, generating them within the tile's own partition."""
    tile_keys = [*counts.by, "band", "block"]
    max_level = F.max(counts.giant_sets.size(counts.giant_bits())).alias("top")

    def replicate_classes(partition_col: Column, replica_col: Column) -> DataFrame:
        grouped = counts.nodes.groupBy(
            *counts.by, COHORT, FREQUENCY, partition_col
        ).agg(max_level)
        return grouped.select("*", replica_col).repartition(grid.tasks, *tile_keys)

    x_classes = replicate_classes(
        grid.band(FREQUENCY, NODE).alias("band"),
        every_bucket(grid.blocks).alias("block"),
    )
    y_classes = replicate_classes(
        grid.block(FREQUENCY, NODE).alias("block"),
        every_bucket(grid.bands).alias("band"),
    )
    y_classes = y_classes.drop(COHORT).withColumnsRenamed(
        {FREQUENCY: "fy", "top": "y_top"}
    )
    pairs = x_classes.withColumnRenamed(FREQUENCY, "fx").join(
        y_classes.hint("shuffle_hash"), tile_keys
    )
    return pairs.withColumn("fxy", every_bucket(F.least("top", "y_top") + 1)).where(
        f"fx + fy - fxy <= {COHORT}"
    )


def _process_tile(
    work: Callable[["Tile"], dict],
    schema: pa.Schema,
    by: tuple[str, ...],
    rows: pa.Table,
    classes: pa.Table | None,
) -> pa.Table:
    members, queries, partners, edges = (
        rows.filter(pc.equal(rows["role"], role)) for role in range(_EDGE + 1)
    )
    if not (len(members) and len(queries)):
        return schema.empty_table()
    columns = work(Tile(members, queries, partners, edges, classes))
    cohort_columns = {name: pa.repeat(rows[name][0], len(columns[X])) for name in by}
    return pa.table(cohort_columns | columns, schema)


class QueryNodeGroup(NamedTuple):
    """Query nodes that belong to the same set of giant baskets.

    ``by_frequency`` maps each frequency to the query nodes' row indices. ``sharers`` holds the positions of the block
    nodes that share a giant basket with them, and ``levels`` the number of baskets each one shares.
    """

    by_frequency: dict[int, np.ndarray]
    sharers: np.ndarray
    levels: np.ndarray

    def fields(self) -> dict[int, np.ndarray]:
        """Return ``sharers`` grouped by level."""
        return {
            level: self.sharers[self.levels == level]
            for level in np.unique(self.levels).tolist()
        }


class Tile:
    """A vocabulary block (``members``) and a band of query nodes (``askers``), each sorted by id.

    Block nodes are referenced by position.
    """

    def __init__(
        self,
        members: pa.Table,
        queries: pa.Table,
        partners: pa.Table,
        edges: pa.Table,
        classes: pa.Table | None,
    ):
        self.members = members.sort_by(Y)
        self.askers = queries.sort_by(X)
        self.partners, self.edges = partners, edges
        self.frequencies, self.class_of = np.unique_inverse(
            self.members[FREQUENCY].to_numpy()
        )
        self.partner_positions = pc.index_in(partners[Y], self.members[Y]).to_numpy()
        self.partners_of, self.edges_of = self._by_asker(partners), self._by_asker(
            edges
        )
        self._ids = self.members[Y].to_numpy()
        self.own_starts, self.own_ends = self.around(self.askers[X])
        if classes is not None:
            self._classes = classes.sort_by("fx").combine_chunks()
            self._class_fx = self._classes["fx"].to_numpy()

    def around(self, nodes: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the left and right insertion points of ``nodes`` in the block's sorted ids."""
        ids = nodes.to_numpy()
        return self._ids.searchsorted(ids), self._ids.searchsorted(ids, side="right")

    def not_unlisted(self, query_index: int) -> np.ndarray:
        """Return the positions of a query node's listed partners, followed by its own if it is in the block."""
        own_position = np.arange(
            self.own_starts[query_index], self.own_ends[query_index]
        )
        return np.concatenate(
            [self.partner_positions[self.partners_of[query_index]], own_position]
        )

    def askers_by_giants(self) -> Iterator[QueryNodeGroup]:
        """Yield the query nodes grouped by their set of giant baskets.

        Each group costs one scan of its baskets' members, regardless of how many query nodes it has.
        """
        query_bitsets, member_bitsets = (
            to_matrix(side[GIANTS], np.int64) for side in (self.askers, self.members)
        )
        members_of = cache(partial(sets_with, member_bitsets))
        frequencies = self.askers[FREQUENCY].to_numpy()
        unique_bitsets, group_ids = np.unique(
            query_bitsets, axis=0, return_inverse=True
        )
        for bitset, rows in zip(
            unique_bitsets, _group_row_indices(group_ids, len(unique_bitsets))
        ):
            distinct, class_ids = np.unique_inverse(frequencies[rows])
            by_frequency = dict(
                zip(
                    distinct.tolist(),
                    (
                        rows[indices]
                        for indices in _group_row_indices(class_ids, len(distinct))
                    ),
                )
            )
            member_positions = np.concatenate(
                [
                    np.empty(0, np.int64),
                    *map(members_of, decode_bitset(bitset).tolist()),
                ]
            )
            yield QueryNodeGroup(
                by_frequency, *np.unique(member_positions, return_counts=True)
            )

    def class_values(
        self, frequency: int, max_level: int, score_count: int
    ) -> np.ndarray:
        """Return the values of a query node's unlisted pairs, indexed by level, frequency class and score."""
        start, end = self._class_fx.searchsorted([frequency, frequency + 1])
        rows = self._classes.slice(start, end - start)
        levels = rows["fxy"].to_numpy()
        classes = self.frequencies.searchsorted(rows["fy"].to_numpy())
        values = np.full((max_level + 1, len(self.frequencies), score_count), MISSING)
        mask = levels <= max_level
        values[levels[mask], classes[mask]] = get_value_matrix(rows, score_count)[mask]
        return values

    def _by_asker(self, pairs: pa.Table) -> list[np.ndarray]:
        return _group_row_indices(
            pc.index_in(pairs[X], self.askers[X]).to_numpy(), len(self.askers)
        )


def get_value_matrix(rows: pa.Table, score_count: int) -> np.ndarray:
    return to_matrix(rows[VALUES]) if len(rows) else np.empty((0, score_count))


def _group_row_indices(group_ids: np.ndarray, group_count: int) -> list[np.ndarray]:
    """Return the row indices for each group id in ``range(group_count)``."""
    return np.split(
        np.argsort(group_ids, kind="stable"),
        np.cumsum(np.bincount(group_ids, minlength=group_count))[:-1],
    )
