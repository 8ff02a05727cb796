"""BK-trees over 64-bit fingerprints (Burkhard and Keller, "Some approaches to best-match file searching", 1973).

A node's children are keyed by their Hamming distance to it. By the triangle inequality, if a query is at distance
``d`` from a node, only the subtrees under edges ``d - radius`` to ``d + radius`` can contain matches. Construction and
search are vectorized with NumPy and process many trees at once, level by level.
"""

from collections.abc import Iterator

import numpy as np

_EDGE_KEYS = 256
_VISITS_PER_STEP = 1 << 17


def hamming(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def build_trees(fingerprints: np.ndarray, roots: np.ndarray) -> np.ndarray:
    """Return each node's parent index, given the index of its tree's root. A root is its own parent."""
    parents = roots.astype(np.int64)
    pending = np.flatnonzero(parents != np.arange(len(parents)))
    while len(pending):
        edge_keys = _edge_keys(fingerprints, parents, pending)
        _, first_indices, inverse = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        # The first node with a given edge key becomes the child; colliding nodes descend into its subtree.
        edge_children = pending[first_indices][inverse]
        has_collision = edge_children != pending
        pending = pending[has_collision]
        parents[pending] = edge_children[has_collision]
    return parents


def search_trees(
    fingerprints: np.ndarray,
    parents: np.ndarray,
    queries: np.ndarray,
    roots: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of (query indices, node indices) for matches within ``radius`` under each query's root."""
    children = np.flatnonzero(parents != np.arange(len(parents)))
    edge_keys = _edge_keys(fingerprints, parents, children)
    order = np.argsort(edge_keys)
    edge_keys = edge_keys[order]
    children = children[order]

    stack = [(np.arange(len(queries)), roots.astype(np.int64))]
    while stack:
        query_indices, nodes = stack.pop()
        if len(nodes) > _VISITS_PER_STEP:
            stack.append((query_indices[_VISITS_PER_STEP:], nodes[_VISITS_PER_STEP:]))
            query_indices = query_indices[:_VISITS_PER_STEP]
            nodes = nodes[:_VISITS_PER_STEP]
        distance = hamming(queries[query_indices], fingerprints[nodes])
        yield query_indices[distance <= radius], nodes[distance <= radius]

        search_keys = nodes * _EDGE_KEYS + distance
        starts = np.searchsorted(edge_keys, search_keys - radius)
        counts = np.searchsorted(edge_keys, search_keys + radius, side="right") - starts
        if counts.any():
            edge_indices = np.repeat(
                starts - np.cumsum(counts) + counts, counts
            ) + np.arange(counts.sum())
            stack.append((np.repeat(query_indices, counts), children[edge_indices]))


def _edge_keys(
    fingerprints: np.ndarray, parents: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """Pack each node's parent index and distance to that parent into one integer key."""
    return parents[nodes] * _EDGE_KEYS + hamming(
        fingerprints[nodes], fingerprints[parents[nodes]]
    )
