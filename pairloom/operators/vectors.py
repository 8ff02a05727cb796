"""Build sparse node feature vectors from edge scores.

Score ``i`` of the edge to node number ``n`` is stored at index ``(n - 1) * len(names) + i``. Zeros are stored
explicitly and missing scores become 0, so a vector decodes to exactly its node's edges.

After pruning, a node's vector fits in one row. Without pruning a node can have an edge to every other node, so its
vector is split into *blocks*: one row per fixed range of neighbours. The blocks sum to the full vector.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairloom.columns import X, Y, quoted
from pairloom.functions.arrays import dot, sparse_vector
from pairloom.functions.hashing import hash_bucket, every_bucket

VECTOR_PARTS = SIZE, INDICES, VALUES = (
    "vector_size",
    "vector_indices",
    "vector_values",
)
FEATURES = "features"
VECTOR_BLOCK = "vector_block"
BLOCK_NEIGHBORS = 4_096
MAX_VECTOR_SIZE = 2**31 - 1


def node_vectors(edges: DataFrame, node_count: int, names: Sequence[str]) -> DataFrame:
    """Build a vector of length ``node_count * len(names)`` for each ``x`` node of a pruned edge table.

    ``y`` must hold 1-based node numbers. The vector is returned both as plain columns and as ``features``, a
    ``pyspark.ml`` sparse vector.
    """
    return _assemble_vectors(edges, node_count, names, [])


def vector_blocks(
    edges: DataFrame,
    node_count: int,
    names: Sequence[str],
    neighbors: int | None = None,
) -> DataFrame:
    """Build ``node_vectors`` for any edge table, with one row per node and non-empty ``vector_block``.

    A block spans ``neighbors`` node numbers, and each row is a full-length vector with no entries outside its block.
    Row sizes and shuffle group sizes are therefore bounded regardless of node degree.
    """
    neighbors = BLOCK_NEIGHBORS if neighbors is None else neighbors
    if neighbors < 1:
        raise ValueError(f"a block needs at least one neighbour: {neighbors}")
    return _assemble_vectors(
        edges,
        node_count,
        names,
        [F.expr(f"int(({Y} - 1) div {neighbors})").alias(VECTOR_BLOCK)],
    )


def vectors_to_edges(
    vectors: DataFrame, score_count: int, node_col: str = X
) -> DataFrame:
    """Decode full vectors or blocks into one row per edge: the node, the neighbour's number ``y``, and ``scores``."""
    entries = vectors.select(
        node_col,
        INDICES,
        VALUES,
        every_bucket(F.size(INDICES) / score_count).alias("slot"),
    )
    start = F.col("slot") * score_count
    scores = F.array(*(F.col(VALUES)[start + offset] for offset in range(score_count)))
    return entries.select(
        node_col,
        (F.col(INDICES)[start] / score_count + 1).cast("long").alias(Y),
        scores.alias("scores"),
    )


def vector_totals(vectors: DataFrame, node_col: str = X) -> DataFrame:
    """Return each node's entry count (``entries``) and L2 norm (``vector_norm``), from full vectors or blocks."""
    norm = F.sqrt(F.sum(dot(F.col(VALUES), F.col(VALUES))))
    return vectors.groupBy(node_col).agg(
        F.sum(F.size(VALUES)).alias("entries"), norm.alias("vector_norm")
    )


def hashed_vectors(vectors: DataFrame, size: int, node_col: str = X) -> DataFrame:
    """Feature-hash each node's blocks into one vector of length ``size``, for models that need one row per node.

    Each index is hashed to a bucket and a sign (Weinberger et al., 2009), preserving inner products in expectation.
    """
    entries = vectors.select(node_col, F.inline(F.arrays_zip(INDICES, VALUES))).filter(
        F.col(VALUES) != 0
    )
    signed_value = F.when(F.xxhash64(INDICES) < 0, -F.col(VALUES)).otherwise(
        F.col(VALUES)
    )
    bucket_sums = entries.groupBy(
        node_col, hash_bucket(size, INDICES).alias("index")
    ).agg(F.sum(signed_value).alias("value"))
    hashed = bucket_sums.groupBy(node_col).agg(
        F.sort_array(F.collect_list(F.struct("index", "value"))).alias("slots")
    )
    return _with_vector(hashed, size, F.col("slots.index"), F.col("slots.value"))


def _assemble_vectors(
    edges: DataFrame, node_count: int, names: Sequence[str], block: list[Column]
) -> DataFrame:
    score_count = len(names)
    if node_count * score_count > MAX_VECTOR_SIZE:
        raise ValueError(
            f"{node_count} nodes with {score_count} scores exceed the longest vector, {MAX_VECTOR_SIZE}"
        )
    values = F.array(*(F.coalesce(quoted(name), F.lit(0.0)) for name in names))
    slots = F.struct(
        ((F.col(Y) - 1) * score_count).cast("int").alias("start"),
        values.alias("values"),
    )
    rows = edges.groupBy(X, *block).agg(
        F.sort_array(F.collect_list(slots)).alias("slots")
    )
    indices = F.transform(
        "slots.start", lambda start: F.sequence(start, start + (score_count - 1))
    )
    return _with_vector(
        rows, node_count * score_count, F.flatten(indices), F.flatten("slots.values")
    )


def _with_vector(
    rows: DataFrame, size: int, indices: Column, values: Column
) -> DataFrame:
    with_parts = rows.withColumns(
        dict(zip(VECTOR_PARTS, (F.lit(size), indices, values)))
    ).drop("slots")
    return with_parts.withColumn(FEATURES, sparse_vector(*map(F.col, VECTOR_PARTS)))
