"""Approximate nearest neighbour search over embeddings, using two levels of random projections.

Each trial sorts the vectors by the signs of random projections and shuffles them into buckets. Within a task, several
random projection trees recursively bisect each bucket, and only vectors in the same leaf are compared. Small leaves
find the most neighbours per comparison, and building many trees amortizes the cost of each shuffle.

Every bucket boundary separates some neighbours, and only another shuffle can bring them together. Larger inputs
therefore get larger buckets with more trees, rather than more buckets, up to the size limit for a single task.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairloom.analysis.sorted_search import (
    TRIAL,
    assign_buckets,
    match_in_buckets,
    search_until_recall,
)
from pairloom.columns import EMBEDDING, NEIGHBOR, NODE
from pairloom.functions.arrays import from_matrix, to_matrix, l2_normalize
from pairloom.functions.scaling import RANK_PRECISION, round_for_ranking
from pairloom.operators.neighbors import ITEM, QUERY, SCORE, VECTOR
from pairloom.operators.ranking import PLACE
from pairloom.workspace import materialize, task_count

SMALL_CELL = 4_096
CELL_VECTORS = 65_536
CELL_VALUES = 8_000_000
TREES = 12
# Each extra split keeps about 2 ** -0.75 of distant neighbours together, so the tree count grows to compensate.
_TREE_GROWTH = 0.75
_CELLS_PER_TRIAL = 5
_HASH_BITS = 62
_VECTORS_PER_TASK = 8_192


def approximate_neighbors(
    embeddings: DataFrame, n: int, recall: float = 0.92
) -> DataFrame:
    """Find ``n`` approximate nearest neighbours per node, with their exact ``cosine`` similarity.

    ``recall`` is the target fraction of results that are true nearest neighbours. Only vectors of the same dimension
    are compared, and vectors that cannot be L2-normalized are excluded. The cost is proportional to the number of
    vectors times the number of trees that their distribution requires.
    """
    if not 0 < 2 * n < SMALL_CELL:
        raise ValueError(
            f"the number of neighbours must lie between 0 and {SMALL_CELL // 2}: {n}"
        )
    # Normalize inside the tasks, so that float vectors are shuffled as floats, at half the size of doubles.
    dtype = (
        "array<float>"
        if embeddings.select(EMBEDDING).dtypes[0][1] == "array<float>"
        else "array<double>"
    )
    valid_embeddings = embeddings.filter(l2_normalize(F.col(EMBEDDING)).isNotNull())
    vectors = materialize(
        valid_embeddings.select(NODE, F.col(EMBEDDING).cast(dtype))
        .toDF(ITEM, VECTOR)
        .dropna()
    )
    count = vectors.count()
    target_size = F.least(
        F.ceil(F.col("items") / _CELLS_PER_TRIAL), CELL_VALUES / F.col("family")
    )
    size = F.least(F.greatest(target_size, F.lit(SMALL_CELL)), F.lit(CELL_VECTORS))

    def run_trials(trials: range, cutoffs: DataFrame | None) -> DataFrame:
        hashes = materialize(
            vectors.select(
                ITEM, F.size(VECTOR).alias("family"), _signs(trials).alias("hashes")
            )
        )
        hashes = hashes.select(
            ITEM, "family", F.posexplode("hashes").alias(TRIAL, "hash")
        )
        buckets = assign_buckets(
            hashes.withColumn(TRIAL, F.col(TRIAL) + trials.start),
            count * len(trials),
            size,
        )
        tasks = task_count(vectors.sparkSession, count * len(trials), _VECTORS_PER_TASK)
        return match_in_buckets(
            buckets,
            vectors,
            cutoffs,
            lambda bucket: _match_vectors_in_bucket(bucket, n),
            tasks,
        )

    neighbors = search_until_recall(recall, n, count, run_trials, min_growth=0.125)
    return neighbors.withColumn(SCORE, round_for_ranking(F.col(SCORE))).toDF(
        NODE, NEIGHBOR, "cosine", PLACE
    )


def _match_vectors_in_bucket(bucket: pa.Table, n: int) -> pa.Table:
    bucket = bucket.sort_by(ITEM)
    vectors = to_matrix(bucket[VECTOR])
    rng = np.random.default_rng([bucket[TRIAL][0].as_py(), 1])
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    neighbors = np.full((len(bucket), n), -1)
    scores = np.full((len(bucket), n), -np.inf)
    for _ in range(math.ceil(TREES * max(1, len(bucket) / SMALL_CELL) ** _TREE_GROWTH)):
        candidates, cosines = _compare_in_leaves(
            vectors, _build_tree_leaves(vectors, 4 * (n + 1), rng)
        )
        cosines[candidates == np.arange(len(bucket))[:, None]] = -np.inf
        rows = np.flatnonzero(cosines.max(axis=1) >= scores[:, -1] - 1 / RANK_PRECISION)
        combined = np.hstack([neighbors[rows], candidates[rows]]), np.hstack(
            [scores[rows], cosines[rows]]
        )
        neighbors[rows], scores[rows] = _top_n_distinct(*combined, n, len(bucket))
    rows, columns = np.nonzero(neighbors >= 0)
    items = bucket[ITEM].take(neighbors[rows, columns])
    return pa.table(
        {QUERY: bucket[ITEM].take(rows), ITEM: items, SCORE: scores[rows, columns]}
    )


def _top_n_distinct(
    indices: np.ndarray, cosines: np.ndarray, n: int, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top ``n`` distinct ``indices`` and their cosine similarities.

    Indices must be less than ``size``. Ties are broken by the smaller index, and -1 marks an empty slot.
    """
    index_order = np.argsort(indices, axis=1)
    indices = np.take_along_axis(indices, index_order, 1)
    cosines = np.take_along_axis(cosines, index_order, 1)
    cosines[np.diff(indices, prepend=-1) == 0] = -np.inf
    top_n = np.argsort(indices - np.rint(cosines * RANK_PRECISION) * size, axis=1)[
        :, :n
    ]
    indices = np.take_along_axis(indices, top_n, 1)
    cosines = np.take_along_axis(cosines, top_n, 1)
    return np.where(np.isfinite(cosines), indices, -1), cosines


def _build_tree_leaves(
    vectors: np.ndarray, max_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Build a random projection tree with median splits, and return the row indices in each leaf.

    Some indices appear twice to pad the leaves to equal size.
    """
    depth = max(0, math.ceil(math.log2(len(vectors) / max_size)))
    projections = vectors @ rng.standard_normal((vectors.shape[1], depth))
    leaves = np.resize(
        rng.permutation(len(vectors)), (1, math.ceil(len(vectors) / 2**depth) << depth)
    )
    for projection in projections.T:
        leaves = np.take_along_axis(
            leaves, np.argsort(projection[leaves], axis=1), 1
        ).reshape(2 * len(leaves), -1)
    return leaves


def _compare_in_leaves(
    vectors: np.ndarray, leaves: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each vector, return the row indices in its leaf and its cosine similarity to each of them."""
    leaf_index, offset = np.divmod(
        np.unique(leaves, return_index=True)[1], leaves.shape[1]
    )
    leaf_vectors = vectors[leaves]
    return leaves[leaf_index], (leaf_vectors @ leaf_vectors.mT)[leaf_index, offset]


def _signs(trials: range) -> Column:
    """Compute one random-hyperplane hash (SimHash) per trial for each vector.

    Each task generates the hyperplanes locally, using the trial number as the seed.
    """

    @F.arrow_udf("array<long>")
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        lengths = np.asarray(vectors.value_lengths())
        hashes = np.zeros((len(vectors), len(trials)), np.int64)
        for length in np.unique(lengths):
            matrix = to_matrix(vectors.filter(lengths == length))
            for column, trial in enumerate(trials):
                planes = np.random.default_rng(trial).standard_normal(
                    (length, _HASH_BITS)
                )
                hashes[lengths == length, column] = (matrix @ planes > 0) @ (
                    1 << np.arange(_HASH_BITS)
                )
        return from_matrix(hashes)

    return hash_vectors(VECTOR)
