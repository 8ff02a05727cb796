"""Low-rank approximation of distributed sparse matrices."""

from collections.abc import Callable
from functools import partial
from itertools import count

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairloom.columns import EMBEDDING, NODE
from pairloom.functions.arrays import array_literal, dot, weighted_sum
from pairloom.functions.hashing import uniform
from pairloom.operators.association import (
    COLUMN,
    ROW,
    VALUE,
    AssociationMatrix,
    multiply,
)
from pairloom.operators.cooccurrence import Cooccurrence
from pairloom.operators.dictionary import decode
from pairloom.operators.neighbors import VECTOR
from pairloom.workspace import LoopState

EXTRA_DIRECTIONS = 16
TOLERANCE = 0.02

_SHIFT_SHARE = 1e-3


def leading_subspace(
    entries: DataFrame, size: int, rank: int, tolerance: float = TOLERANCE
) -> tuple[DataFrame, np.ndarray]:
    """Return the leading orthonormal singular vectors and values of a symmetric matrix with rows 1 to ``size``.

    Runs randomized subspace iteration (Halko et al., 2011), with no iteration limit, until the relative increase in
    the sum of squared singular values is at most ``tolerance``. Only a small Gram matrix is collected to the driver.
    If ``size`` is less than ``rank``, the result is padded with zero columns.
    """
    totals = entries.groupBy(ROW).agg(F.sum(F.abs(VALUE)).alias("total"))
    shifted = entries.union(_diagonal_regularizer(totals, size))
    return _run_subspace_iteration(
        entries.sparkSession,
        partial(multiply, shifted, height=size),
        size,
        rank,
        tolerance,
    )


def _diagonal_regularizer(row_totals: DataFrame, size: int) -> DataFrame:
    """Return a small diagonal shift that keeps the basis linearly independent for a rank-deficient matrix."""
    shift = _SHIFT_SHARE * (row_totals.agg(F.max("total")).first()[0] or 1.0)
    return (
        row_totals.sparkSession.range(1, size + 1)
        .select("id", "id", F.lit(shift))
        .toDF(ROW, COLUMN, VALUE)
    )


def _run_subspace_iteration(
    spark: SparkSession,
    times: Callable[[DataFrame, int], DataFrame],
    size: int,
    rank: int,
    tolerance: float,
) -> tuple[DataFrame, np.ndarray]:
    """Compute ``leading_subspace`` for a matrix given by its product function, ``times(dense, width)``."""
    if tolerance <= 0:
        raise ValueError(f"the tolerance must be positive: {tolerance}")
    width = max(1, min(size, rank + EXTRA_DIRECTIONS))
    rows = spark.range(1, size + 1).toDF(ROW)
    random_vector = F.transform(
        F.sequence(F.lit(1), F.lit(width)), lambda index: uniform(0, ROW, index) - 0.5
    )
    basis = rows.withColumn(VECTOR, random_vector)
    values = np.zeros(width)
    state = LoopState()
    for iteration in count() if size else ():
        previous_energy = np.sum(values[:rank] ** 2)
        basis, values = _orthonormalize(state.replace(times(basis, width)), width)
        # The first iteration's singular values reflect the random initialization, so don't compare against them.
        if (
            iteration > 1
            and np.sum(values[:rank] ** 2) <= (1 + tolerance) * previous_energy
        ):
            break
    padded = F.concat(
        F.slice(VECTOR, 1, rank), F.array_repeat(F.lit(0.0), max(0, rank - width))
    )
    return basis.withColumn(VECTOR, padded), np.pad(
        values[:rank], (0, max(0, rank - width))
    )


def _orthonormalize(dense: DataFrame, width: int) -> tuple[DataFrame, np.ndarray]:
    """Return the left singular vectors and singular values of a tall-and-skinny matrix, largest value first."""
    cells = dense.select(VECTOR, F.posexplode(VECTOR).alias("index", VALUE))
    gram_rows = cells.groupBy("index").agg(weighted_sum(VECTOR, VALUE, width))
    gram = np.array([entries for _, entries in sorted(gram_rows.collect())])
    _, eigenvalues, eigenvectors = np.linalg.svd(gram, hermitian=True)
    values = np.sqrt(np.maximum(eigenvalues, eigenvalues[0] * np.finfo(float).eps))
    signs = np.sign(eigenvectors[np.arange(width), np.abs(eigenvectors).argmax(axis=1)])
    projection = array_literal(eigenvectors * (signs / values)[:, None])
    return (
        dense.withColumn(
            VECTOR,
            F.transform(projection, lambda direction: dot(direction, F.col(VECTOR))),
        ),
        values,
    )


def low_rank_vectors(counts: Cooccurrence, rank: int) -> DataFrame:
    """Return each node's number of ``partners``, and its profile reduced to a ``rank``-dimensional ``embedding``.

    Pairs within a giant occurrence are accounted for through node classes, and are never enumerated.
    """
    profiles = AssociationMatrix.of(counts)
    size = counts.node_count
    shifted = profiles.plus(
        _diagonal_regularizer(profiles.row_sums("total", F.abs), size)
    )
    basis, _ = _run_subspace_iteration(
        counts.nodes.sparkSession, shifted.times, size, rank, TOLERANCE
    )
    partners = profiles.row_sums("partners", lambda value: (value != 0).cast("double"))
    nodes = basis.join(partners, ROW, "left").select(
        ROW, F.coalesce("partners", F.lit(0)).cast("long"), VECTOR
    )
    return decode(nodes, profiles.dictionary, ROW).toDF(NODE, "partners", EMBEDDING)
