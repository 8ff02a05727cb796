"""Select each node's top-n candidate pairs without enumerating all unlisted pairs or sorting the listed ones by score."""

import sys
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairloom.columns import COHORT, COUNTS, FREQUENCY, X, Y
from pairloom.functions.scores import Score
from pairloom.operators.cooccurrence import Cooccurrence
from pairloom.operators.tiles import VALUES, Tile, map_tiles, get_value_matrix

_UNDEFINED = -sys.float_info.max
# Raw scores that differ by more than this relative tolerance cannot tie at nine decimals under any scaling.
_MAY_TIE = 1e-6
_FIRST_SPAN = 256
_NOTHING = np.empty(0, np.int64)


def select_candidate_pairs(
    counts: Cooccurrence,
    listed: DataFrame,
    n: int,
    scores: Sequence[Score],
    symmetric: bool,
    observed_only: bool,
) -> DataFrame:
    """Return a pair-count table with a few candidates per node, including its top ``n`` under every score.

    The ``listed`` pairs are scored directly. An unlisted pair is pruned only if ``n`` others have a smaller id and an
    equal or higher *rank key*, since those outrank it regardless of score scaling and tie-breaking. For ``regular``
    scores, the rank key of a non-co-occurring node is its frequency; among nodes that share the same number of giant
    occurrences, negated frequency is a second key. Any other score is computed for all pairs of frequency classes and
    serves as its own rank key.
    """

    def add_raw_scores(selected_scores: Sequence[Score], pairs: DataFrame) -> DataFrame:
        return pairs.withColumn(
            VALUES, F.array(*(score.of() for score in selected_scores))
        )

    irregular = [score for score in scores if not score.regular]
    select_fn = partial(
        _select_tile_candidates,
        n,
        len(scores),
        len(irregular),
        symmetric,
        observed_only,
    )
    fields_ddl = ", ".join(f"{name} long" for name in COUNTS)
    scored_pairs = add_raw_scores(scores, listed).drop(COHORT)
    return map_tiles(
        counts,
        select_fn,
        fields_ddl,
        scored_pairs,
        add_values=partial(add_raw_scores, irregular) if irregular else None,
    )


def _select_tile_candidates(
    n: int,
    scores: int,
    irregular: int,
    symmetric: bool,
    observed_only: bool,
    tile: Tile,
) -> dict:
    unlisted = _top_unlisted_candidates(
        tile, n, irregular < scores, irregular, symmetric, observed_only
    )
    rows, positions, fxy = map(
        np.concatenate, zip(*_top_listed_candidates(tile, n, scores), *unlisted)
    )
    xs = tile.askers.select([X, FREQUENCY, COHORT]).take(rows)
    ys = tile.members.select([Y, FREQUENCY]).take(positions)
    return {X: xs[X], Y: ys[Y]} | dict(
        zip(COUNTS, (xs[FREQUENCY], ys[FREQUENCY], fxy, xs[COHORT]))
    )


def _merits(raw_scores: np.ndarray) -> np.ndarray:
    return np.where(np.isfinite(raw_scores), raw_scores, _UNDEFINED)


def _top_listed_candidates(
    tile: Tile, n: int, scores: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each query node's row, with the positions and ``fxy`` of listed partners that may reach or tie its top n."""
    all_rank_keys = _merits(get_value_matrix(tile.partners, scores))
    fxy = tile.partners["fxy"].to_numpy()
    for row, partner_rows in enumerate(tile.partners_of):
        if len(partner_rows) > n:
            partner_rows = partner_rows[
                np.argsort(tile.partner_positions[partner_rows])
            ]
            rank_keys = all_rank_keys[partner_rows]
            cutoff = np.partition(rank_keys, -n, axis=0)[-n]
            may_tie = rank_keys + _MAY_TIE * (1 + np.abs(cutoff)) >= cutoff
            is_candidate = (
                (rank_keys > cutoff)
                | may_tie & (np.cumsum(rank_keys >= cutoff, axis=0) <= n)
            ).any(axis=1)
            # Scaling makes all negative scores tie, and ties are broken in favour of the smallest ids.
            is_candidate[:n] = True
            partner_rows = partner_rows[is_candidate]
        yield np.full(len(partner_rows), row), tile.partner_positions[
            partner_rows
        ], fxy[partner_rows]


def _top_unlisted_candidates(
    tile: Tile,
    n: int,
    any_regular: bool,
    irregular: int,
    symmetric: bool,
    observed_only: bool,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each query node's row, with the positions and ``fxy`` of its unlisted candidates in the block.

    Unless ``symmetric``, a node considers only larger ids.
    """
    full_pool = _CandidatePool(tile, np.arange(len(tile.members)))
    is_excluded = np.zeros(len(tile.members), bool)
    node_levels = np.zeros(len(tile.members), np.int64)
    for query_group in tile.askers_by_giants():
        node_levels[query_group.sharers] = query_group.levels
        pools = {
            level: _CandidatePool(tile, positions)
            for level, positions in query_group.fields().items()
        }
        if not observed_only:
            # If few nodes share a giant, skipping them during the scan is cheaper than building a pool without them.
            needs_filtered_pool = 4 * len(query_group.sharers) > len(node_levels)
            pools[0] = (
                _CandidatePool(tile, np.flatnonzero(node_levels == 0))
                if needs_filtered_pool
                else full_pool
            )
        frequency_rankings = [
            _ClassRanking(pool, level, sign * tile.frequencies)
            for level, pool in pools.items()
            for sign in ((1, -1) if level else (1,))
            if any_regular
        ]
        for frequency, rows in query_group.by_frequency.items():
            rankings = list(frequency_rankings)
            if irregular:
                rank_keys = _merits(
                    tile.class_values(frequency, max(pools, default=0), irregular)
                )
                rankings += [
                    _ClassRanking(pool, level, keys)
                    for level, pool in pools.items()
                    for keys in rank_keys[level].T
                ]
            for row in rows:
                first, excluded_positions = (
                    0 if symmetric else tile.own_ends[row]
                ), tile.not_unlisted(row)
                is_excluded[excluded_positions] = True
                per_ranking = [
                    ranking.unbeaten(first, is_excluded, node_levels, n)
                    for ranking in rankings
                ]
                is_excluded[excluded_positions] = False
                candidates = np.unique(np.concatenate([_NOTHING, *per_ranking]))
                yield np.full(len(candidates), row), candidates, node_levels[candidates]
        node_levels[query_group.sharers] = 0


class _CandidatePool:
    """A subset of a block's nodes, indexed both in id order and by frequency class."""

    def __init__(self, tile: Tile, positions: np.ndarray):
        self.positions = positions
        self.classes, _, self.class_of, self.sizes = np.unique_all(
            tile.class_of[positions]
        )
        self._by_class, self._ends = np.argsort(self.class_of), np.cumsum(self.sizes)

    def members(self, classes: np.ndarray) -> np.ndarray:
        sizes = self.sizes[classes]
        offsets = np.repeat(self._ends[classes] - sizes.cumsum(), sizes)
        return self._by_class[offsets + np.arange(len(offsets))]


class _ClassRanking:
    """Ranks a pool's nodes at one level (number of shared giants) by the rank key of their frequency class."""

    def __init__(self, pool: _CandidatePool, level: int, rank_keys: np.ndarray):
        self._field = pool
        self._level = level
        self._merits = rank_keys[pool.classes]
        self._by_merit = np.argsort(self._merits)
        self._ascending = self._merits[self._by_merit]
        self._nodes_from = np.append(
            np.cumsum(pool.sizes[self._by_merit][::-1])[::-1], 0
        )

    def unbeaten(
        self, first: int, is_excluded: np.ndarray, node_levels: np.ndarray, n: int
    ) -> np.ndarray:
        """Scan from ``first``, selecting ``n`` positions at a time whose rank key exceeds the ``n``-th best so far.

        This cutoff rises quickly. Spans are scanned sequentially only until it is cheaper to merge the classes above
        the cutoff, so a scan costs about the square root of the block size.
        """
        pool = self._field
        selected = _NOTHING
        cutoff = -np.inf
        span = _FIRST_SPAN
        start = pool.positions.searchsorted(first)
        end = len(pool.positions)
        while start < end:
            num_pruned_classes = self._ascending.searchsorted(cutoff, side="right")
            if self._nodes_from[num_pruned_classes] <= span:
                above_cutoff = pool.members(self._by_merit[num_pruned_classes:])
                pending = np.sort(above_cutoff[above_cutoff >= start])
                start = end
            else:
                pending = start + np.flatnonzero(
                    self._merit(slice(start, start + span)) > cutoff
                )
                start = start + span
            positions = pool.positions[pending]
            pending = pending[
                ~is_excluded[positions] & (node_levels[positions] == self._level)
            ]
            span = 4 * span
            while len(pending):
                selected = np.concatenate([selected, pending[:n]])
                pending = pending[n:]
                cutoff = (
                    np.sort(self._merit(selected))[-n] if len(selected) >= n else cutoff
                )
                pending = pending[self._merit(pending) > cutoff]
        return pool.positions[selected]

    def _merit(self, nodes: np.ndarray | slice) -> np.ndarray:
        return self._merits[self._field.class_of[nodes]]
