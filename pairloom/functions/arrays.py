"""Spark expressions for vectors stored as array columns, and Arrow/NumPy conversions for use on executors."""

import json
import math

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def array_literal(values: np.ndarray) -> Column:
    """Convert a small vector or matrix of finite numbers to a single literal; ``lit`` would build one per element."""
    return F.from_json(
        F.lit(json.dumps(values.tolist())),
        "array<" * values.ndim + "double" + ">" * values.ndim,
    )


def weighted_sum(vector_col: str, weight_col: str, dimension: int) -> Column:
    """Aggregate short vectors into their element-wise weighted sum, using expressions that support codegen."""
    return F.expr(
        f"array({', '.join(f'sum({vector_col}[{index}] * {weight_col})' for index in range(dimension))})"
    )


def dot(left: Column, right: Column) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )


def norm(vector: Column) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))


def l2_normalize(vector: Column) -> Column:
    """Scale ``vector`` to unit length; return null if it is null, empty or all zero, or has a null/non-finite value."""
    vector = vector.cast("array<double>")

    def rescale(sum_sq: Column) -> Column:
        return F.when(
            (sum_sq > 0) & (sum_sq < math.inf),
            F.transform(vector, lambda x: x / F.sqrt(sum_sq)),
        )

    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x, rescale)


def cosine(left: Column, right: Column) -> Column:
    """Return the cosine similarity, or null if either vector is null or all zero."""
    return F.try_divide(dot(left, right), norm(left) * norm(right))


def sparse_vector(size: Column, indices: Column, values: Column) -> Column:
    """Build a ``pyspark.ml`` sparse vector from ascending ``indices`` and their ``values``.

    Spark cannot cast to the vector type, but its JSON parser can build one without the overhead of a Python UDF.
    """
    fields = F.struct(
        F.lit(0).alias("type"),
        size.alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    return F.from_json(
        F.to_json(F.struct(fields.alias("vector"))),
        StructType().add("vector", VectorUDT()),
    )["vector"]


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length vectors to a matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return np.asarray(vectors.flatten(), dtype=dtype).reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )
