"""Exact top-n vector search, implemented as a block matrix product.

Queries are partitioned into bands and items into blocks. Spark shuffles each (band, block) tile to a task, which
multiplies the two and keeps only each query's top matches, so there is never a row per pair. The compute cost still
grows with queries times items, so use ``pairloom.analysis.vector_index`` when both are very large.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StructType

from pairloom.columns import EMBEDDING, NEIGHBOR, NODE
from pairloom.functions.arrays import to_matrix, l2_normalize
from pairloom.functions.hashing import hash_bucket, every_bucket
from pairloom.functions.scaling import RANK_PRECISION
from pairloom.operators.ranking import PLACE, top_per_group
from pairloom.workspace import run_concurrently, materialize, task_count

QUERY = "query"
ITEM = "item"
VECTOR = "vector"
SKIP = "skip"
SCORE = "score"
TILE_VALUES = 2_000_000
PRODUCTS_PER_TASK = 200_000_000

_PRODUCTS_PER_STEP = 500_000


def find_top_matches(
    queries: DataFrame, items: DataFrame, n: int, excluded: DataFrame | None = None
) -> DataFrame:
    """Return each query's top ``n`` items by inner product, as ``query``, ``item``, ``score`` and ``place``.

    ``queries`` and ``items`` are materialized tables of ``(query, vector)`` and ``(item, vector)``. ``excluded`` lists
    ``(query, item)`` pairs to skip; if it is omitted, each query skips the item with its own id.
    """
    spark = queries.sparkSession
    item_stats = items.agg(F.count("*"), F.coalesce(F.max(F.size(VECTOR)), F.lit(0)))
    query_count, (item_count, dimension) = run_concurrently(
        spark, queries.count, item_stats.first
    )
    num_blocks = max(1, math.ceil(item_count * dimension / TILE_VALUES))
    num_tasks = task_count(spark, query_count * item_count, PRODUCTS_PER_TASK)
    num_bands = math.ceil(
        max(query_count * dimension / TILE_VALUES, num_tasks / num_blocks)
    )

    query_rows = queries.select(
        "*",
        hash_bucket(num_bands, QUERY).alias("band"),
        every_bucket(num_blocks).alias("block"),
    )
    if excluded is None:
        query_rows = query_rows.withColumn(SKIP, F.array(QUERY))
    else:
        item = F.col(ITEM).cast(items.schema[ITEM].dataType)
        skips = excluded.groupBy(
            QUERY, hash_bucket(num_blocks, item).alias("block")
        ).agg(F.collect_list(item).alias(SKIP))
        query_rows = query_rows.join(skips, [QUERY, "block"], "left").withColumn(
            SKIP, F.coalesce(SKIP, F.array())
        )
    item_rows = items.select(
        "*",
        hash_bucket(num_blocks, ITEM).alias("block"),
        every_bucket(num_bands).alias("band"),
    )
    return match_in_tiles(query_rows, item_rows, ["band", "block"], n, num_tasks)


def match_in_tiles(
    query_rows: DataFrame,
    item_rows: DataFrame,
    tile_keys: list[str],
    n: int,
    tasks: int,
) -> DataFrame:
    """Return each query's top ``n`` items among those that share a tile with it and are not in its ``skip`` list."""
    schema = match_schema(
        query_rows.schema[QUERY].dataType, item_rows.schema[ITEM].dataType
    )
    queries = (
        query_rows.select(*tile_keys, QUERY, VECTOR, SKIP)
        .repartition(tasks, *tile_keys)
        .groupBy(*tile_keys)
    )
    # Aliasing assigns new expression ids, which avoids ambiguous columns when both sides come from the same table.
    items = item_rows.select(
        *(F.col(name).alias(name) for name in (*tile_keys, ITEM, VECTOR))
    )
    tiles = queries.cogroup(items.repartition(tasks, *tile_keys).groupBy(*tile_keys))
    matches = tiles.applyInArrow(
        lambda band, block: _match_tile(band, block, n), schema
    )
    return top_per_group(matches, [QUERY], SCORE, [ITEM], n)


def nearest_neighbors(embeddings: DataFrame, n: int) -> DataFrame:
    """Return each node's ``n`` nearest neighbors by ``cosine`` similarity. All-zero vectors are excluded."""
    return find_top_matches(*prepare_search_vectors(embeddings, n), n).toDF(
        NODE, NEIGHBOR, "cosine", PLACE
    )


def prepare_search_vectors(
    embeddings: DataFrame, n: int
) -> tuple[DataFrame, DataFrame]:
    """L2-normalize the valid embeddings and return them as the queries and items of a search for ``n`` neighbors.

    Every node is a query. Among nodes with identical vectors, only the ``n + 1`` with the smallest ids are kept as
    items: for any query, the rest would lose the tie-break to at least ``n`` of those.
    """
    queries = materialize(
        embeddings.select(NODE, l2_normalize(F.col(EMBEDDING)))
        .toDF(QUERY, VECTOR)
        .dropna()
    )
    duplicate_rank = F.row_number().over(
        Window.partitionBy(F.xxhash64(VECTOR), VECTOR).orderBy(ITEM)
    )
    items = (
        queries.toDF(ITEM, VECTOR)
        .withColumn("copy", duplicate_rank)
        .filter(F.col("copy") <= n + 1)
    )
    return queries, materialize(items.drop("copy"))


def match_schema(query_type: DataType, item_type: DataType) -> StructType:
    return (
        StructType()
        .add(QUERY, query_type)
        .add(ITEM, item_type)
        .add(SCORE, DoubleType())
    )


def top_n_per_row(scores: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top ``n`` finite scores.

    Scores are compared at nine decimal places, and ties go to the lowest column index.
    """
    if scores.shape[1] <= n:
        return np.nonzero(np.isfinite(scores))
    threshold = np.partition(scores, -n, axis=1)[:, -n, None]
    rows, columns = np.nonzero(
        scores > threshold - 2 * np.maximum(1, np.abs(threshold)) / RANK_PRECISION
    )
    order = np.lexsort(
        (columns, -np.rint(scores[rows, columns] * RANK_PRECISION), rows)
    )
    top_idx = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < n]
    return rows[top_idx], columns[top_idx]


def _match_tile(queries: pa.Table, items: pa.Table, n: int) -> pa.Table:
    results = [
        pa.table({QUERY: queries[QUERY][:0], ITEM: items[ITEM][:0], SCORE: np.empty(0)})
    ]
    if not len(items):
        return results[0]
    items = items.sort_by(ITEM)
    item_vectors = to_matrix(items[VECTOR]).T
    for batch in queries.to_batches(max(1, _PRODUCTS_PER_STEP // len(items))):
        if not len(batch):
            continue
        scores = to_matrix(batch[VECTOR]) @ item_vectors
        skip_columns = pc.index_in(batch[SKIP].flatten(), items[ITEM])
        skip_rows = np.repeat(np.arange(len(batch)), batch[SKIP].value_lengths())
        scores[
            skip_rows[np.asarray(skip_columns.is_valid())],
            skip_columns.drop_null().to_numpy(),
        ] = -np.inf
        rows, columns = top_n_per_row(scores, n)
        matches = {
            QUERY: batch[QUERY].take(rows),
            ITEM: items[ITEM].take(columns),
            SCORE: scores[rows, columns],
        }
        results.append(pa.table(matches))
    return pa.concat_tables(results).combine_chunks()
