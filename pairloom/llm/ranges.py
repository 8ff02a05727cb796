"""Exact, deterministic range partitioning of a table into sorted ranges of equal weight.

Spark's built-in range partitioning samples the rows, so its boundaries vary between runs.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from pairloom.llm.text import let
from pairloom.operators.lookup import unique_column_name
from pairloom.workspace import materialize


def with_prefix_sums(
    df: DataFrame,
    order_by: Sequence[str],
    values: Mapping[str, Column],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add a column for each entry in ``values`` with its exclusive prefix sum (over preceding rows) within the group.

    Groups of any size are range partitioned, and only the per-partition totals are combined in a single task.
    ``order_by`` must be unique within a group, and the group columns and values must not be null.
    """
    partition_col = unique_column_name("range", df)
    offset_cols = {name: unique_column_name(f"carried_{name}", df) for name in values}
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            partition_col, F.spark_partition_id()
        )
    )

    def sum_preceding(value: Column, window) -> Column:
        return F.coalesce(
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        )

    totals = partitioned.groupBy(partition_col, *group_by).agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    global_window = Window.partitionBy(*group_by).orderBy(partition_col)
    local_window = Window.partitionBy(partition_col, *group_by).orderBy(*order_by)
    offsets = totals.select(
        partition_col,
        *group_by,
        *(
            sum_preceding(F.col(name), global_window).alias(offset_cols[name])
            for name in values
        ),
    )
    sums = {
        name: F.col(offset_cols[name]) + sum_preceding(value, local_window)
        for name, value in values.items()
    }
    return (
        partitioned.join(offsets, [partition_col, *group_by])
        .withColumns(sums)
        .drop(partition_col, *offset_cols.values())
    )


def range_index(weights: DataFrame, key: Column, ranges: int) -> Column:
    """Return the index of the range containing ``key``, from 0 to ``ranges - 1``. Null keys sort first.

    ``weights`` has two columns: keys and their positive integer weights. Each key is assigned to the range where its
    cumulative weight starts, so a skewed key can leave the following ranges empty. Only the first key of each range
    is collected to the driver.
    """
    key_weights = (
        weights.toDF("value", "weight")
        .groupBy(F.struct("value").alias("key"))
        .agg(F.sum("weight").alias("weight"))
    )
    total = weights.agg(F.sum(weights[1])).first()[0]
    if not total or ranges == 1:
        return F.lit(0)
    cumulative = with_prefix_sums(key_weights, ["key"], {"before": F.col("weight")})
    index = F.least(F.floor(F.col("before") / total * ranges), F.lit(ranges - 1)).cast(
        "int"
    )
    boundaries = cumulative.groupBy(index.alias("index")).agg(F.min("key").alias("key"))
    boundary_rows = sorted(
        boundaries.select("index", F.to_json(F.struct("*"))).collect()
    )
    boundary_array = F.from_json(
        F.lit(f"[{','.join(row[1] for row in boundary_rows)}]"),
        ArrayType(boundaries.schema),
    )
    return let(
        F.struct(key.alias("value")),
        lambda search_key: _floor_lookup(
            boundary_array, len(boundary_rows), search_key
        )["index"],
    )


def _floor_lookup(entries: Column, size: int, search_key: Column) -> Column:
    """Binary search an array sorted by ``key`` for the last entry at or below ``search_key``, or else the first entry."""

    def advance(position: Column, step: Column) -> Column:
        return F.when(
            F.get(entries, position + step)["key"] <= search_key, position + step
        ).otherwise(position)

    steps = F.lit([1 << power for power in reversed(range(size.bit_length()))])
    return entries[F.aggregate(steps, F.lit(0), advance)]
