"""Compute the exact ranks of selected edges by counting the pairs that outrank them, without generating those pairs.

Every other node is first counted as if it never co-occurred with the edge's ``x`` node. The count is then corrected
for the nodes at each level (the number of giant baskets shared with ``x``), and finally for the listed partners.
Within a level, the frequencies that outrank an edge form a few intervals, so the nodes with such a frequency and an id
in a given range can be counted in logarithmic time.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairloom.columns import X, Y
from pairloom.functions.arrays import from_matrix
from pairloom.functions.scaling import rank_key
from pairloom.operators.cooccurrence import Cooccurrence
from pairloom.operators.tiles import MISSING, VALUES, Tile, map_tiles, get_value_matrix

# Hypothetical counts that no pair has can scale above 1. Cap their sort keys here, above those of all real pairs.
_MAX_SORT_KEY = 2.0**30


def compute_ranks_by_counting(
    counts: Cooccurrence,
    edges: DataFrame,
    listed_pairs: DataFrame,
    names: Sequence[str],
    add_scaled: Callable[[DataFrame], DataFrame],
    symmetric: bool = False,
) -> DataFrame:
    """Return the ids of ``edges`` with their rank under each named score, as ``<name>_rank``.

    ``edges`` must have ``fx``, ``fy`` and the scaled scores. ``add_scaled`` adds those scores to any pair-count table,
    such as ``listed_pairs``. Unless ``symmetric`` is set, each node ranks only nodes with a larger id.
    """
    keys = (
        F.least(F.coalesce(rank_key(F.col(name)), F.lit(MISSING)), F.lit(_MAX_SORT_KEY))
        for name in names
    )
    pair_keys = [*counts.by, X, Y]
    values = F.array(*keys).alias(VALUES)
    partners, edges = (
        df.select(*pair_keys, "fx", "fy", values)
        for df in (add_scaled(listed_pairs), edges)
    )
    tile_fn = partial(_count_outranking_in_tile, len(names), symmetric)
    output_fields = "ahead array<long>"
    outranking = map_tiles(
        counts,
        tile_fn,
        output_fields,
        partners,
        edges,
        lambda df: add_scaled(df).select("*", values),
    )
    ranks = (
        (F.sum(F.col("ahead")[i]) + 1).alias(f"{name}_rank")
        for i, name in enumerate(names)
    )
    return outranking.groupBy(*pair_keys).agg(*ranks)


def _count_outranking_in_tile(width: int, symmetric: bool, tile: Tile) -> dict:
    """For each edge and score, count the block's nodes with a higher sort key, or an equal key and a smaller id."""
    keys, partner_keys = (
        get_value_matrix(pairs, width).astype(np.int64)
        for pairs in (tile.edges, tile.partners)
    )
    size, (y_starts, y_ends) = len(tile.members), tile.around(tile.edges[Y])
    range_starts = (
        np.zeros_like(y_starts) if symmetric else tile.around(tile.edges[X])[1]
    )
    # Nodes between the first two bounds win ties; nodes between the last two need a strictly higher key.
    bounds = np.column_stack([range_starts, y_starts, np.full(len(keys), size)])

    block_counter = _RangeCounter(tile, np.arange(size))
    levels = np.zeros(size, np.int64)
    outranking = np.zeros_like(keys)
    for query_group in tile.askers_by_giants():
        levels[query_group.sharers] = query_group.levels
        level_counters = {
            level: _RangeCounter(tile, positions)
            for level, positions in query_group.fields().items()
        }
        for frequency, rows in query_group.by_frequency.items():
            class_keys = tile.class_values(
                frequency, max(level_counters, default=0), width
            ).astype(np.int64)
            edge_idx = np.concatenate([tile.edges_of[row] for row in rows])
            count_by_class = partial(
                _count_outranking_by_class, bounds[edge_idx], keys[edge_idx]
            )
            outranking[edge_idx] = count_by_class(block_counter, class_keys[0])
            for level, counter in level_counters.items():
                outranking[edge_idx] += count_by_class(
                    counter, class_keys[level]
                ) - count_by_class(counter, class_keys[0])

            for row in rows:
                row_edges = tile.edges_of[row]
                partners = tile.partners_of[row]
                excluded = (
                    tile.not_unlisted(row)
                    if symmetric
                    else tile.partner_positions[partners]
                )
                count_at = partial(
                    _count_outranking_at_positions,
                    size,
                    keys[row_edges],
                    y_starts[row_edges] + y_ends[row_edges],
                )
                outranking[row_edges] += count_at(
                    partner_keys[partners], tile.partner_positions[partners]
                )
                outranking[row_edges] -= count_at(
                    class_keys[levels[excluded], tile.class_of[excluded]], excluded
                )
        levels[query_group.sharers] = 0
    return {X: tile.edges[X], Y: tile.edges[Y], "ahead": from_matrix(outranking)}


def _count_outranking_by_class(
    bounds: np.ndarray, keys: np.ndarray, field: "_RangeCounter", class_keys: np.ndarray
) -> np.ndarray:
    """For each edge and score, count the outranking nodes in ``field``, giving each its frequency class's key."""
    outranking = np.zeros_like(keys)
    local_bounds = field.positions.searchsorted(bounds)
    for score_idx, score_keys in enumerate(class_keys[field.classes].T):
        for interval in _class_ranges_at_threshold(
            score_keys, keys[:, score_idx, None] + [0, 1]
        ):
            at_least_low, at_least_high = field.at_least(
                local_bounds[:, :-1], local_bounds[:, 1:], interval
            )
            outranking[:, score_idx] += (at_least_low - at_least_high).sum(axis=1)
    return outranking


def _class_ranges_at_threshold(
    keys: np.ndarray, thresholds: np.ndarray
) -> Iterator[np.ndarray]:
    """For each monotonic run of ``keys``, yield the start and end indices of the keys at or above each threshold."""
    change_points = np.flatnonzero(np.diff(keys))
    turning_points = (
        change_points[1:][np.diff(keys[change_points + 1] > keys[change_points])] + 1
    )
    for start, end in pairwise([0, *turning_points, len(keys)]):
        run = keys[start:end]
        if run[0] <= run[-1]:
            yield np.array(
                [start + run.searchsorted(thresholds), np.full_like(thresholds, end)]
            )
        else:
            yield np.array(
                [
                    np.full_like(thresholds, start),
                    end - run[::-1].searchsorted(thresholds),
                ]
            )


def _count_outranking_at_positions(
    size: int,
    keys: np.ndarray,
    doubled_places: np.ndarray,
    rival_keys: np.ndarray,
    positions: np.ndarray,
) -> np.ndarray:
    """For each edge and score, count the nodes at ``positions`` that outrank the edge.

    Positions are doubled because an edge's ``y`` endpoint may fall between two nodes of the block.
    """
    stride = 2 * size + 1
    outranking = np.empty_like(keys)
    for score_idx, score_keys in enumerate(rival_keys.T):
        composite_keys = np.sort(2 * positions + 1 - score_keys * stride)
        outranking[:, score_idx] = composite_keys.searchsorted(
            doubled_places - keys[:, score_idx] * stride
        )
    return outranking


class _RangeCounter:
    """A wavelet matrix (Claude and Navarro, 2012) over the frequency classes of selected block nodes, in id order."""

    def __init__(self, tile: Tile, positions: np.ndarray):
        self.positions, self._levels = positions, []
        self.classes, ranks = np.unique_inverse(tile.class_of[positions])
        for bit in reversed(range(len(self.classes).bit_length())):
            is_zero = (ranks >> bit) & 1 == 0
            self._levels.append((bit, np.concatenate([[0], np.cumsum(is_zero)])))
            ranks = np.concatenate([ranks[is_zero], ranks[~is_zero]])

    def at_least(
        self, starts: np.ndarray, ends: np.ndarray, ranks: np.ndarray
    ) -> np.ndarray:
        """Count the nodes in each range ``[start, end)`` whose index in ``classes`` is at least the given rank."""
        counts = np.zeros_like(ranks) + ends - starts
        for bit, zeros in self._levels:
            is_one = (ranks >> bit) & 1 == 1
            counts -= is_one * (zeros[ends] - zeros[starts])
            starts, ends = (
                np.where(is_one, zeros[-1] + idx - zeros[idx], zeros[idx])
                for idx in (starts, ends)
            )
        return counts
