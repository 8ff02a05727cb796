"""Sum a pair table's values over the pairs within each basket, without creating a row per basket and pair.

The table is hash-partitioned into bands by ``x``. Each basket is replicated to every band that contains one of its
nodes, where its pairs are generated, looked up and summed.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pairloom.columns import X, Y
from pairloom.functions.hashing import hash_bucket, every_bucket
from pairloom.operators.baskets import MEMBERS, Baskets
from pairloom.operators.skew import BLOCKS
from pairloom.workspace import task_count

BAND_PAIRS = 4_000_000
SHARD_MEMBERS = 16_000_000
_PAIRS_PER_STEP = 1_000_000


def sum_over_pairs(baskets: Baskets, pairs: DataFrame, value_col: str) -> DataFrame:
    """Count each group's pairs ``x < y`` that are ``found`` in the materialized table, and sum their ``total``."""
    num_bands = max(1, math.ceil(pairs.count() / BAND_PAIRS))
    group = baskets.group
    tile_keys = ["band", "shard"]
    # A hub node can send every basket to its band, so size the shard count for that worst case.
    num_members = (
        baskets.blocks.agg(F.sum(F.size(MEMBERS).cast("long") * F.col(BLOCKS))).first()[
            0
        ]
        or 0
    )
    num_shards = task_count(pairs.sparkSession, num_members, SHARD_MEMBERS)

    basket_bands = F.array_distinct(
        F.transform("xs", lambda node: hash_bucket(num_bands, node))
    )
    tiles = baskets.tiles_between(MEMBERS, MEMBERS).withColumn(
        "shard", hash_bucket(num_shards, *group, "xs", "ys")
    )
    tiles = tiles.withColumn("band", F.explode(basket_bands))
    tiles = tiles.withColumn(
        "xs", F.filter("xs", lambda node: hash_bucket(num_bands, node) == F.col("band"))
    )
    banded = pairs.select(
        X,
        Y,
        value_col,
        hash_bucket(num_bands, X).alias("band"),
        every_bucket(num_shards).alias("shard"),
    )

    num_tasks = task_count(pairs.sparkSession, num_bands * num_shards, 1)
    left, right = (
        df.repartition(num_tasks, *tile_keys).groupBy(*tile_keys)
        for df in (tiles, banded)
    )
    schema = StructType(
        [*tiles.select(group).schema, *StructType.fromDDL("found long, total double")]
    )
    partial_sums = left.cogroup(right).applyInArrow(
        lambda rows, band: _sum_tile(rows, band, group, value_col), schema
    )
    return partial_sums.groupBy(*group).agg(
        F.sum("found").alias("found"), F.sum("total").alias("total")
    )


def _sum_tile(
    rows: pa.Table, band: pa.Table, group: list[str], value_col: str
) -> pa.Table:
    nodes = pa.chunked_array([*band[X].chunks, *band[Y].chunks], band[X].type).unique()

    def encode_ids(ids: pa.ChunkedArray) -> np.ndarray:
        return np.int64(pc.index_in(ids, nodes).fill_null(len(nodes)))

    keys = encode_ids(band[X]) * (len(nodes) + 1) + encode_ids(band[Y])
    order = np.argsort(keys)
    keys = np.append(keys[order], np.iinfo(np.int64).max)
    values = band[value_col].fill_null(0).to_numpy()[order]

    xs, ys = (encode_ids(pc.list_flatten(rows[column])) for column in ("xs", "ys"))
    row_idx = pc.list_parent_indices(rows["xs"]).to_numpy()
    y_sizes = pc.list_value_length(rows["ys"]).to_numpy()
    pairs_per_x = y_sizes[row_idx]
    y_ends = np.cumsum(y_sizes)[row_idx]
    match_counts = np.zeros(len(rows), np.int64)
    totals = np.zeros(len(rows))
    for start, end in pairwise(
        [
            *np.unique(np.cumsum(pairs_per_x) // _PAIRS_PER_STEP, return_index=True)[1],
            len(xs),
        ]
    ):
        sizes = pairs_per_x[start:end]
        x_idx = np.repeat(np.arange(start, end), sizes)
        y_idx = np.repeat(y_ends[start:end] - np.cumsum(sizes), sizes) + np.arange(
            len(x_idx)
        )
        probe_keys = xs[x_idx] * (len(nodes) + 1) + ys[y_idx]
        positions = keys.searchsorted(probe_keys)
        is_match = keys[positions] == probe_keys
        np.add.at(match_counts, row_idx[x_idx[is_match]], 1)
        np.add.at(totals, row_idx[x_idx[is_match]], values[positions[is_match]])
    return (
        rows.select(group)
        .append_column("found", [match_counts])
        .append_column("total", [totals])
    )
