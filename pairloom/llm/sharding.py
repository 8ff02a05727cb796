"""Shard documents along a Hilbert curve over their metadata, so that filters on any dimension can skip files.

A plain sort only clusters by its first column. The curve visits every cell of the metadata grid in unit steps,
so each contiguous range has a compact bounding box in all dimensions. Only built-in Spark functions are used.
"""

from collections.abc import Sequence
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairloom.llm.ranges import range_index
from pairloom.llm.text import document_key
from pairloom.operators.lookup import unique_column_name
from pairloom.operators.ordering import add_row_numbers
from pairloom.workspace import run_concurrently, materialize

CURVE_INDEX = "curve_index"
MAX_INDEX_BITS = 63
MAX_AXIS_BITS = 16


def hilbert_shards(
    documents: DataFrame,
    dimensions: Sequence[Column | str],
    shards: int,
    bits: int = 8,
    ties: Sequence[Column | str] = (),
) -> DataFrame:
    """Add each row's ``curve_index``, ``shard`` and ``slot`` (its consecutive, zero-based position in the shard).

    Each dimension, of any sortable type, is binned into ``2 ** bits`` equal-frequency cells, nulls first. Shards are
    contiguous ranges of the curve whose row counts differ by at most one. Rows within a cell are ordered by ``ties``
    (id and text by default), so even a heavily skewed cell is spread across tasks and shards. Duplicate rows get
    adjacent slots. If there are fewer rows than shards, the last shards are empty.
    """
    if (
        shards < 1
        or not dimensions
        or not 1 <= bits <= min(MAX_AXIS_BITS, MAX_INDEX_BITS // len(dimensions))
    ):
        raise ValueError(
            f"need a shard, a dimension, and 1 to {MAX_AXIS_BITS} bits each, {MAX_INDEX_BITS} in all"
        )
    position_col = unique_column_name("position", documents)
    indexed_df = documents.withColumn(
        CURVE_INDEX,
        hilbert_index(_quantize_dimensions(documents, dimensions, bits), bits),
    )
    ordered_df = add_row_numbers(
        indexed_df, [CURVE_INDEX, *(ties or [document_key()])], position_col, first=0
    )
    return ordered_df.withColumns(
        _assign_shard_slots(F.col(position_col), ordered_df.count(), shards)
    ).drop(position_col)


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write one directory per shard. Each file covers a contiguous curve range, keeping Parquet min/max stats tight."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)


def hilbert_index(cells: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert index of a grid cell, following Skilling, "Programming the Hilbert curve" (2004)."""
    levels, axes = zip(*product(reversed(range(bits)), range(len(cells))))
    steps = F.arrays_zip(
        F.lit(list(levels)).alias("level"), F.lit(list(axes)).alias("axis")
    )

    def orient(point: Column, step: Column) -> Column:
        """Invert the first axis's lower bits if the current axis has this level's bit set; otherwise swap theirs."""
        low_mask = F.call_function("shiftleft", F.lit(1), step["level"]) - 1
        coordinate = point[step["axis"]]
        should_invert = F.getbit(coordinate, step["level"]) == 1
        xor_mask = F.when(should_invert, low_mask).otherwise(
            point[0].bitwiseXOR(coordinate).bitwiseAND(low_mask)
        )

        def update_coordinate(value: Column, axis: Column) -> Column:
            is_affected = (axis == 0) | (~should_invert & (axis == step["axis"]))
            return F.when(is_affected, value.bitwiseXOR(xor_mask)).otherwise(value)

        return F.transform(point, update_coordinate)

    def decode_gray(point: Column) -> Column:
        """Interleave the bits of all axes and decode the result as a Gray code."""

        def append_bit(index: Column, step: Column) -> Column:
            return (
                index * 2 + (index + F.getbit(point[step["axis"]], step["level"])) % 2
            )

        return F.aggregate(steps, F.lit(0).cast("long"), append_bit)

    return F.aggregate(steps, F.array(*cells).cast("array<int>"), orient, decode_gray)


def _quantize_dimensions(
    documents: DataFrame, dimensions: Sequence[Column | str], bits: int
) -> list[Column]:
    axis_cols = {
        f"axis{i}": F.col(dim) if isinstance(dim, str) else dim
        for i, dim in enumerate(dimensions)
    }
    counts = materialize(
        documents.groupBy(*(col.alias(name) for name, col in axis_cols.items())).count()
    )
    quantizers = (
        partial(range_index, counts.select(name, "count"), col, 2**bits)
        for name, col in axis_cols.items()
    )
    return run_concurrently(documents.sparkSession, *quantizers)


def _assign_shard_slots(
    position: Column, num_rows: int, shards: int
) -> dict[str, Column]:
    """Map a global position to its ``shard`` and ``slot``. The first ``num_rows % shards`` shards get one extra row."""
    base_size, remainder = divmod(num_rows, shards)
    in_larger_shard = position < remainder * (base_size + 1)
    shard = F.when(in_larger_shard, _int_divide(position, base_size + 1)).otherwise(
        _int_divide(position - remainder, max(base_size, 1))
    )
    return {
        "shard": shard.cast("int"),
        "slot": position - shard * base_size - F.least(shard, F.lit(remainder)),
    }


def _int_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend.cast("long"), F.lit(divisor))
