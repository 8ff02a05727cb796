"""Global row numbers and running aggregates, computed without moving the table to a single partition.

The table is range-partitioned. Each partition is processed independently and then offset by the totals of the
preceding partitions. Only those totals, one per partition, are collected to the driver.
"""

import math
import operator
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairloom.operators.lookup import unique_column_name
from pairloom.workspace import materialize

_RANGE = "_range"


def add_row_numbers(
    rows: DataFrame,
    order: Sequence[Column | str],
    name: str,
    first: int = 1,
    tasks: int | None = None,
) -> DataFrame:
    """Add consecutive row numbers starting at ``first``. They are deterministic if ``order`` has no ties.

    ``tasks`` is the number of partitions to sort in, and defaults to the session configuration.
    """
    partition_col = unique_column_name("range", rows)
    id_col = unique_column_name("serial", rows)
    temp_cols = {
        partition_col: F.spark_partition_id(),
        id_col: F.monotonically_increasing_id(),
    }
    ordered = (
        rows.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
        if tasks
        else rows.orderBy(*order)
    )
    ranges = materialize(ordered.withColumns(temp_cols))
    offsets = {}
    for partition_id, min_id, size in sorted(
        ranges.groupBy(partition_col).agg(F.min(id_col), F.count("*")).collect()
    ):
        offsets[partition_id] = first - min_id
        first += size
    return ranges.withColumn(
        name, F.col(id_col) + _range_lookup_array(offsets, 0)[F.col(partition_col)]
    ).drop(*temp_cols)


def running_sum(
    rows: DataFrame, order: Sequence[Column | str], value_col: str, name: str
) -> DataFrame:
    """Add the cumulative sum of ``value_col``, including the current row. ``order`` must have no ties."""
    return _running_aggregate(
        rows, order, F.sum(value_col), name, operator.add, operator.add, 0
    )


def running_min(
    rows: DataFrame, order: Sequence[Column | str], value_col: str, name: str
) -> DataFrame:
    """Add the cumulative minimum of ``value_col``, including the current row. ``order`` must have no ties."""
    return _running_aggregate(
        rows, order, F.min(value_col), name, min, F.least, math.inf
    )


def _running_aggregate(
    rows: DataFrame,
    order: Sequence[Column | str],
    aggregate: Column,
    name: str,
    combine_values: Callable[[float, float], float],
    combine_columns: Callable[[Column, Column], Column],
    identity: float,
) -> DataFrame:
    ranges = materialize(
        rows.repartitionByRange(*order).withColumn(_RANGE, F.spark_partition_id())
    )
    totals = dict(sorted(ranges.groupBy(_RANGE).agg(aggregate).collect()))
    prefix_totals = dict(
        zip(totals, accumulate(totals.values(), combine_values, initial=identity))
    )
    window = (
        Window.partitionBy(_RANGE)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prefix_total = _range_lookup_array(prefix_totals, identity)[F.col(_RANGE)]
    return ranges.withColumn(
        name, combine_columns(aggregate.over(window), prefix_total)
    ).drop(_RANGE)


def _range_lookup_array(values: dict[int, float], fill_value: float) -> Column:
    return F.lit(
        [values.get(index, fill_value) for index in range(max(values, default=0) + 1)]
    )
