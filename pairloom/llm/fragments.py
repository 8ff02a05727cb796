"""Represent the alignment of two tokenizations over a byte range of a text as a monoid element.

A *cut* is a byte offset where both tokenizations have a token boundary, and the tokens between two cuts form a *group*.
Tokens are encoded as ``2 * id`` for side A and ``2 * id + 1`` for side B. An array of closed groups stores each group's
A tokens followed by its B tokens, so a new group starts wherever an A token follows a B token.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

LINKS_AT_A_TIME = 1 << 19

_NOTHING = np.empty(0, np.int32)
_LOW_HALF = (1 << 32) - 1


@dataclass(frozen=True)
class Fragment:
    """The tokens that end in a byte range, split into a ``prefix``, ``closed`` groups and a ``suffix``.

    The prefix (up to the first cut) and suffix (after the last cut) stay open until merged with adjacent ranges. A
    range without a cut has only a prefix, and its suffix is None. ``faithful`` is true if both tokenizations reproduce
    the text; any sum that includes an unfaithful fragment is unfaithful.
    """

    prefix: np.ndarray
    closed: np.ndarray
    suffix: np.ndarray | None
    faithful: bool = True

    @classmethod
    def of(
        cls,
        a_ids: np.ndarray,
        a_ends: np.ndarray,
        b_ids: np.ndarray,
        b_ends: np.ndarray,
    ) -> "Fragment":
        """Build a fragment from each side's token ids and their ascending end offsets in bytes."""
        codes = np.concatenate([2 * a_ids, 2 * b_ids + 1]).astype(np.int32)
        ends = np.concatenate([a_ends, b_ends])
        order = np.argsort(ends, kind="stable")
        codes = codes[order]
        cuts = np.flatnonzero(np.diff(ends[order]) == 0) + 2
        if not len(cuts):
            return cls(codes, _NOTHING, None)
        groups = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
        return cls(
            codes[: cuts[0]],
            _sort_by_group_and_side(codes[cuts[0] : cuts[-1]], groups),
            codes[cuts[-1] :],
        )

    @classmethod
    def of_groups(cls, closed: np.ndarray) -> "Fragment":
        """Build a fragment from the groups of a range that ends at a cut. The first group becomes the open prefix."""
        if not len(closed):
            return EMPTY
        first_cut = (closed & 1).astype(np.uint8).tobytes().find(
            b"\x01\x00"
        ) + 1 or len(closed)
        return cls(closed[:first_cut], closed[first_cut:], _NOTHING)

    def __add__(self, other: "Fragment") -> "Fragment":
        """Merge with the fragment of the next range. The operation is associative, with ``EMPTY`` as its identity."""
        if not (self.faithful and other.faithful):
            return UNFAITHFUL
        if self.suffix is None:
            return Fragment(
                np.concatenate([self.prefix, other.prefix]), other.closed, other.suffix
            )
        middle = np.concatenate([self.suffix, other.prefix])
        if other.suffix is None:
            return Fragment(self.prefix, self.closed, middle)
        return Fragment(
            self.prefix,
            np.concatenate(
                [self.closed, _sort_by_group_and_side(middle), other.closed]
            ),
            other.suffix,
        )


EMPTY = Fragment(_NOTHING, _NOTHING, None)
UNFAITHFUL = Fragment(_NOTHING, _NOTHING, None, faithful=False)
# The cut at offset 0. Adding a whole text's fragment to it closes all groups.
TEXT_START = Fragment(_NOTHING, _NOTHING, _NOTHING)


def _sort_by_group_and_side(
    codes: np.ndarray, groups: np.ndarray | int = 0
) -> np.ndarray:
    return codes[np.argsort(2 * groups + (codes & 1), kind="stable")]


def side_sizes(closed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of A tokens and the number of B tokens in each group."""
    is_b = np.concatenate([[True], closed & 1 == 1, [False]])
    [transitions] = (is_b[1:] != is_b[:-1]).nonzero()
    return transitions[1::2] - transitions[:-1:2], transitions[2::2] - transitions[1::2]


def count_links(
    closed: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield bounded batches of the distinct (A id, B id) pairs that share a group, with their token pair counts."""
    (a_sizes, b_sizes), ids = side_sizes(closed), (closed >> 1).astype(np.int64)
    pairs_per_group = a_sizes * b_sizes
    group_ids = np.arange(len(a_sizes))
    if pairs_per_group.sum() <= LINKS_AT_A_TIME:
        groups = group_ids.repeat(pairs_per_group)
        b_starts = (a_sizes + b_sizes).cumsum() - b_sizes
        a_offsets, b_offsets = np.divmod(
            np.arange(len(groups)) - pairs_per_group.cumsum()[groups], b_sizes[groups]
        )
        pair_b_starts = b_starts[groups]
        pair_keys, link_counts = np.unique_counts(
            ids[pair_b_starts + a_offsets] << 32 | ids[pair_b_starts + b_offsets]
        )
        yield pair_keys >> 32, pair_keys & _LOW_HALF, link_counts
        return

    # Pre-aggregate duplicate tokens within each group before pairing, so a long range without a cut stays cheap.
    a_keys, a_counts = np.unique_counts(
        ids[closed & 1 == 0] << 32 | group_ids.repeat(a_sizes)
    )
    b_keys, b_counts = np.unique_counts(
        group_ids.repeat(b_sizes) << 32 | ids[closed & 1 == 1]
    )
    a_ids = a_keys >> 32
    a_groups = a_keys & _LOW_HALF
    b_ids = b_keys & _LOW_HALF
    b_sizes = np.bincount(b_keys >> 32)
    # All entries of an A id go into the same batch, so no id pair is yielded twice.
    id_starts = np.flatnonzero(np.diff(a_ids, prepend=-1))
    batch_ids = np.cumsum(b_sizes[a_groups])[id_starts] // LINKS_AT_A_TIME
    for start, end in pairwise(
        [*id_starts[np.diff(batch_ids, prepend=-1) > 0], len(a_ids)]
    ):
        a_indices, b_indices = _cross_join_within_groups(a_groups[start:end], b_sizes)
        pair_keys, inverse = np.unique_inverse(
            a_ids[start + a_indices] << 32 | b_ids[b_indices]
        )
        link_counts = np.zeros(len(pair_keys), np.int64)
        np.add.at(
            link_counts, inverse, a_counts[start + a_indices] * b_counts[b_indices]
        )
        yield pair_keys >> 32, pair_keys & _LOW_HALF, link_counts


def _cross_join_within_groups(
    a_groups: np.ndarray, b_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs of all A and B entries that share a group. B entries must be ordered by group."""
    fanout = b_sizes[a_groups]
    a_indices = np.repeat(np.arange(len(a_groups)), fanout)
    return a_indices, (b_sizes.cumsum()[a_groups] - fanout.cumsum())[
        a_indices
    ] + np.arange(len(a_indices))
