"""Enumerate a graph's triangles without materializing a row per triangle (Suri and Vassilvitskii, 2011).

Nodes are coloured by hash, and each colour triple defines a *tile*. A link is replicated to every tile that contains
its endpoints' colours, so all three links of a triangle are co-located in one task. Only links are shuffled, once per
colour, and a hub's links are partitioned by the colour of their other endpoint.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pairloom.columns import X, Y
from pairloom.functions.hashing import hash_bucket, every_bucket
from pairloom.workspace import task_count

LINKS_PER_TILE = 1_000_000

_MIN_COLORS = 4
_TASKS_PER_TILE = 4
_PATHS_PER_BATCH = 100_000


def map_link_tiles(
    links: DataFrame, func: Callable[[pa.Table], pa.Table], schema: StructType
) -> DataFrame:
    """Apply ``func`` to each tile of ``links``. The links must be distinct with ``x < y``, and are scanned twice."""
    num_links = links.count()
    # A tile with three distinct colours holds 6 / num_colors**2 of the links.
    num_colors = max(_MIN_COLORS, math.ceil(math.sqrt(6 * num_links / LINKS_PER_TILE)))
    color_triple = F.sort_array(
        F.array(hash_bucket(num_colors, X), hash_bucket(num_colors, Y), "third_color")
    )
    tile_cols = {f"color{index}": color_triple[index] for index in range(3)}
    replicated = links.withColumn("third_color", every_bucket(num_colors)).withColumns(
        tile_cols
    )
    num_partitions = task_count(
        links.sparkSession, num_links * num_colors, LINKS_PER_TILE / _TASKS_PER_TILE
    )
    return (
        replicated.repartition(num_partitions, *tile_cols)
        .groupBy(*tile_cols)
        .applyInArrow(func, schema)
    )


def enumerate_triangles(tile: pa.Table) -> Iterator[np.ndarray]:
    """Yield the tile's triangles in bounded batches, as 3 x n arrays with one triangle's link row indices per column.

    Links are oriented towards the higher-degree endpoint, which bounds every out-degree, including a hub's, by the
    square root of twice the number of links. A triangle is found as a two-link path closed by a third link.
    """
    encoded_ids = (
        pa.chunked_array([*tile[X].chunks, *tile[Y].chunks])
        .combine_chunks()
        .dictionary_encode()
    )
    endpoints = np.asarray(encoded_ids.indices)
    num_nodes = len(encoded_ids.dictionary)
    src, dst = np.sort(
        np.bincount(endpoints).argsort().argsort()[endpoints].reshape(2, -1), axis=0
    )
    sort_order = np.argsort(src * num_nodes + dst)
    src, dst = src[sort_order], dst[sort_order]
    keys = src * num_nodes + dst
    offsets = np.searchsorted(src, np.arange(num_nodes + 1))
    path_counts = np.diff(offsets)[dst]
    third_colors = tile["third_color"].to_numpy()
    color_sum = sum(tile[f"color{index}"][0].as_py() for index in range(3))

    for batch in np.split(
        np.arange(len(tile)),
        np.flatnonzero(np.diff(path_counts.cumsum() // _PATHS_PER_BATCH)) + 1,
    ):
        sizes = path_counts[batch]
        first = np.repeat(batch, sizes)
        second = np.repeat(offsets[dst[batch] + 1] - sizes.cumsum(), sizes) + np.arange(
            len(first)
        )
        closing_keys = src[first] * num_nodes + dst[second]
        third = batch[0] + np.searchsorted(
            keys[batch[0] : offsets[src[batch[-1]] + 1] - 1], closing_keys
        )
        closed = np.flatnonzero(keys[third] == closing_keys)
        link_indices = sort_order[
            np.stack([first[closed], second[closed], third[closed]])
        ]
        # A tile with a repeated colour also contains that colour's monochromatic triangles. Drop them to avoid double
        # counting, since they have their own tile.
        yield link_indices.compress(
            third_colors[link_indices].sum(axis=0) == color_sum, axis=1
        )
