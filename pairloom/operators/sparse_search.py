"""Exact cosine nearest-neighbour search over the rows of a sparse matrix, without an all-pairs comparison.

A single dense column makes nearly every cosine positive, so a join on shared columns would emit billions of products.
Instead, blocks of rows are multiplied as matrices, and a row is compared only with blocks that could improve its top n:

1. Rows are sorted by weighted MinHash signature and split into blocks, so that similar rows share a block.
2. Each row searches its own block. Its n-th best cosine there is a *threshold* that any other neighbour must reach.
3. A block's *envelope*, the value range of each column, bounds the cosine between any query and the block's rows.
4. Each row is routed to the blocks whose upper bound reaches its threshold.

The row order affects only how many blocks are pruned, never the result.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from pairloom.functions.hashing import hash_bucket, every_bucket, uniform
from pairloom.functions.scaling import RANK_PRECISION
from pairloom.operators.association import COLUMN, ROW, VALUE
from pairloom.operators.neighbors import ITEM, QUERY, SCORE, top_n_per_row, match_schema
from pairloom.operators.ordering import running_sum
from pairloom.operators.ranking import top_per_group
from pairloom.workspace import materialize

TILE_ROWS = 65_536
TILE_ENTRIES = 4_000_000
SLAB_ROWS = 1024
SLAB_COLUMNS = 4096

_NOISE = 1e-12
_SORT_HASHES = 3
_MATCHES = match_schema(LongType(), LongType())
_ENVELOPES = f"block long, {COLUMN} long, low double, high double, longest double"
_VISITS = f"{ROW} long, target long"


@dataclass(frozen=True)
class SparseSearch:
    """A search for the ``n`` nearest neighbours of each row.

    ``pieces`` holds the matrix rows, split into segments by column range, with their assigned ``block``.
    """

    pieces: DataFrame
    blocks: int
    n: int

    @classmethod
    def of(cls, entries: DataFrame, n: int) -> "SparseSearch":
        """Build a search from non-zero ``entries`` keyed by ``row`` and ``column``.

        Products in columns with a negative id are subtracted from the dot product.
        """
        entries = materialize(entries)
        # Weighted MinHash: two rows select the same column with a probability close to their weighted overlap.
        hashes = (
            F.try_divide(-F.log1p(-uniform(seed, COLUMN)), F.col(VALUE) ** 2)
            for seed in range(_SORT_HASHES)
        )
        signature = F.array(*(F.min_by(COLUMN, hash_value) for hash_value in hashes))
        rows = materialize(
            entries.groupBy(ROW).agg(
                signature.alias("sketch"), F.count("*").alias("size")
            )
        )
        row_count = rows.count()

        # Use the largest blocks that fit in a task while still keeping all cores busy.
        target_blocks = math.sqrt(entries.sparkSession.sparkContext.defaultParallelism)
        block_rows = min(
            TILE_ROWS, max(SLAB_ROWS, math.ceil(row_count / target_blocks))
        )
        rows = rows.withColumn(
            "size", F.greatest("size", F.lit(math.ceil(TILE_ENTRIES / block_rows)))
        )
        assignments = running_sum(rows, ["sketch", ROW], "size", "end")
        assignments = assignments.selectExpr(
            ROW, f"(`end` - size) div {TILE_ENTRIES} AS block"
        )

        column_chunk = F.floor(F.col(COLUMN) / SLAB_COLUMNS).alias("slab")
        pieces = entries.groupBy(ROW, column_chunk).agg(
            F.collect_list(F.struct(COLUMN, VALUE)).alias("entries")
        )
        pieces = materialize(pieces.drop("slab").join(assignments, ROW))
        return cls(pieces, pieces.select("block").distinct().count(), n)

    def nearest(self) -> DataFrame:
        """Return each ``query`` row's nearest other rows with a positive cosine, as ``item``, ``score``, ``place``."""
        matches = self._at_home
        if self.blocks > 1:
            tiles = _cogroup_with_blocks(
                self.pieces, self.visitors, ROW, F.size("entries")
            )
            matches = matches.union(_match_routed_queries(tiles, self.n))
        return top_per_group(matches, [QUERY], SCORE, [ITEM], self.n)

    @cached_property
    def visitors(self) -> DataFrame:
        """Each row's segments, replicated to every other ``block`` that may contain one of its nearest neighbours."""
        envelopes = materialize(
            self.pieces.groupBy("block").applyInArrow(_compute_block_bounds, _ENVELOPES)
        )
        target_envelopes = envelopes.select("block", COLUMN).join(
            envelopes.withColumnRenamed("block", "target"), COLUMN
        )
        thresholds = (
            self._at_home.groupBy(QUERY)
            .agg(F.when(F.count("*") == self.n, F.min(SCORE)))
            .toDF(ROW, "bar")
        )
        queries = self.pieces.join(thresholds, ROW, "left").fillna({"bar": 0.0})
        cogrouped = _cogroup_with_blocks(
            queries, target_envelopes.where("block != target"), "target", F.lit(1)
        )
        routes = (
            cogrouped.applyInArrow(_filter_by_upper_bound, _VISITS)
            .groupBy(ROW)
            .agg(F.collect_list("target").alias("trip"))
        )
        return materialize(self.pieces.join(routes, ROW)).select(
            ROW, "entries", F.explode("trip").alias("block")
        )

    @cached_property
    def _at_home(self) -> DataFrame:
        n, blocks = self.n, self.pieces.groupBy("block")
        return materialize(
            blocks.applyInArrow(lambda block: _match_tile(block, block, n), _MATCHES)
        )


def _cogroup_with_blocks(
    pieces: DataFrame, routed_rows: DataFrame, batch_key: str, size: Column
) -> PandasCogroupedOps:
    """Cogroup each block with the rows routed to it, hashed into batches of about ``TILE_ENTRIES`` entries."""
    batch_counts = materialize(
        routed_rows.groupBy("block").agg(
            F.ceil(F.sum(size) / TILE_ENTRIES).alias("turns")
        )
    )
    replicated = pieces.join(batch_counts, "block").withColumn(
        "turn", every_bucket(F.col("turns"))
    )
    batched = routed_rows.join(batch_counts, "block").withColumn(
        "turn", hash_bucket(F.col("turns"), batch_key)
    )
    # toDF assigns new attribute ids, avoiding self-join ambiguity when both sides derive from the same table.
    return replicated.groupBy("block", "turn").cogroup(
        batched.toDF(*batched.columns).groupBy("block", "turn")
    )


def _match_routed_queries(tiles: PandasCogroupedOps, n: int) -> DataFrame:
    return tiles.applyInArrow(
        lambda block, queries: _match_tile(queries, block, n), _MATCHES
    )


def _compute_block_bounds(block: pa.Table) -> pa.Table:
    """Return each column's value range, extended to include 0, and the maximum row norm as ``longest``.

    The norm exceeds 1 only if the block has columns with a negative id.
    """
    normalized = _NormalizedRows(block)
    columns, starts = np.unique(normalized.columns, return_index=True)
    max_norm = math.sqrt(np.bincount(normalized.rows, normalized.values**2).max())
    envelope = {
        "block": pa.repeat(block["block"][0], len(columns)),
        COLUMN: columns,
        "low": np.minimum.reduceat(normalized.values, starts).clip(max=0),
        "high": np.maximum.reduceat(normalized.values, starts).clip(min=0),
        "longest": np.full(len(columns), max_norm),
    }
    return pa.table(envelope)


def _filter_by_upper_bound(block: pa.Table, envelopes: pa.Table) -> pa.Table:
    """Pair each row with the target blocks whose per-column and Cauchy-Schwarz bounds both reach its threshold."""
    queries, envelopes = _NormalizedRows(block), envelopes.sort_by("target")
    # Lower the thresholds slightly, because a tied cosine can still win the tie-break with a smaller id.
    thresholds = (
        block["bar"].to_numpy()[np.unique(block[ROW].to_numpy(), return_index=True)[1]]
        - 2 / RANK_PRECISION
    )
    columns, lows, highs, max_norms = (
        envelopes[name].to_numpy() for name in (COLUMN, "low", "high", "longest")
    )
    targets, starts = np.unique(envelopes["target"].to_numpy(), return_index=True)
    routes = [pa.table({ROW: queries.ids[:0], "target": targets[:0]})]
    for target, (start, end) in zip(targets, pairwise([*starts, len(columns)])):
        entry_starts, entry_ends = (
            queries.columns.searchsorted(columns[start:end], side)
            for side in ("left", "right")
        )
        column_offsets = np.repeat(np.arange(end - start), entry_ends - entry_starts)
        entry_indices = (entry_ends - np.cumsum(entry_ends - entry_starts))[
            column_offsets
        ] + np.arange(len(column_offsets))
        rows = queries.rows[entry_indices]
        values = queries.values[entry_indices] * np.sign(queries.columns[entry_indices])
        products = np.maximum(
            values * lows[start + column_offsets],
            values * highs[start + column_offsets],
        )
        norm_bounds = (
            np.sqrt(np.bincount(rows, values**2, len(thresholds))) * max_norms[start]
        )
        bounds = np.minimum(np.bincount(rows, products, len(thresholds)), norm_bounds)
        routed_ids = queries.ids[(bounds > 0) & (bounds >= thresholds)]
        routes.append(
            pa.table({ROW: routed_ids, "target": np.full(len(routed_ids), target)})
        )
    return pa.concat_tables(routes).combine_chunks()


class _NormalizedRows:
    """The rows of one block, normalized to unit length and stored in coordinate (COO) format, sorted by column."""

    def __init__(self, pieces: pa.Table):
        entries = pieces["entries"].combine_chunks()
        self.ids, rows = np.unique(pieces[ROW].to_numpy(), return_inverse=True)
        rows = rows[pc.list_parent_indices(entries).to_numpy()]
        columns, values = (field.to_numpy() for field in entries.flatten().flatten())
        squared_norms = np.bincount(rows, np.sign(columns) * values * values)
        values = (
            values
            / np.sqrt(np.where(squared_norms > _NOISE, squared_norms, np.inf))[rows]
        )
        order = np.argsort(columns, kind="stable")
        self.rows = rows[order]
        self.columns = columns[order]
        self.values = values[order]

    def dense(self, columns: np.ndarray) -> np.ndarray:
        """Return the given columns, which must be in ascending order, as a dense matrix."""
        span = slice(*np.searchsorted(self.columns, [columns[0], columns[-1] + 1]))
        positions = np.searchsorted(columns, self.columns[span])
        mask = columns[positions] == self.columns[span]
        matrix = np.zeros((len(self.ids), len(columns)))
        matrix[self.rows[span][mask], positions[mask]] = self.values[span][mask]
        return matrix


def _match_tile(band: pa.Table, block: pa.Table, n: int) -> pa.Table:
    top_matches = []
    item_chunks = _split_into_chunks(block)
    for queries in _split_into_chunks(band):
        candidates = pa.concat_tables(
            _match_chunks(queries, items, n) for items in item_chunks
        )
        query_ids, item_ids, cosines = (
            candidates[name].to_numpy() for name in (QUERY, ITEM, SCORE)
        )
        order = np.lexsort((item_ids, -np.rint(cosines * RANK_PRECISION), query_ids))
        top_matches.append(
            candidates.take(
                order[
                    np.arange(len(order))
                    - query_ids[order].searchsorted(query_ids[order])
                    < n
                ]
            )
        )
    return pa.concat_tables(top_matches).combine_chunks()


def _split_into_chunks(pieces: pa.Table) -> list[_NormalizedRows]:
    chunk_ids = np.unique_inverse(pieces[ROW].to_numpy()).inverse_indices // SLAB_ROWS
    return [
        _NormalizedRows(pieces.filter(chunk_ids == chunk_id))
        for chunk_id in range(chunk_ids.max(initial=0) + 1)
    ]


def _match_chunks(queries: _NormalizedRows, items: _NormalizedRows, n: int) -> pa.Table:
    shared_columns = np.intersect1d(queries.columns, items.columns)
    cosines = np.zeros((len(queries.ids), len(items.ids)))
    for start in range(0, len(shared_columns), SLAB_COLUMNS):
        columns = shared_columns[start : start + SLAB_COLUMNS]
        cosines += (np.sign(columns) * queries.dense(columns)) @ items.dense(columns).T
    cosines[(cosines <= _NOISE) | (queries.ids[:, None] == items.ids)] = -np.inf
    rows, columns = top_n_per_row(cosines, n)
    return pa.table(
        {
            QUERY: queries.ids[rows],
            ITEM: items.ids[columns],
            SCORE: cosines[rows, columns],
        }
    )
