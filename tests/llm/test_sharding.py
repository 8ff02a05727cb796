"""Tests for the Hilbert curve index, exact range quantization of its dimensions, and file skipping."""

from collections import Counter
from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pairloom.llm.ranges import range_index, with_prefix_sums
from pairloom.llm.sharding import hilbert_index, hilbert_shards, write_shards
from pairloom.workspace import create_small_table


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_is_bijective_with_unit_steps_and_contiguous_subcubes(
    spark, axes, bits
):
    coordinates = [F.shiftright("id", axis * bits) % 2**bits for axis in range(axes)]
    points = np.array(
        sorted(
            spark.range(2 ** (axes * bits))
            .select(hilbert_index(coordinates, bits), *coordinates)
            .collect()
        )
    )
    assert points[:, 0].tolist() == list(range(len(points)))
    assert set(np.abs(np.diff(points[:, 1:], axis=0)).sum(axis=1)) == {1}
    for level in range(1, bits):
        assert np.all(
            np.ptp(points[:, 1:].reshape(-1, 2 ** (axes * level), axes), axis=1)
            == 2**level - 1
        )


def test_ranges_have_equal_weight_with_nulls_first(spark, like_a_cluster):
    days = [None, *(date(2024, 1, day) for day in range(1, 6))]
    weights_df = create_small_table(
        spark, list(zip(days, [1, 1, 4, 1, 1, 2])), "day date, weight int"
    )
    range_by_day = dict(
        weights_df.select("day", range_index(weights_df, F.col("day"), 5)).collect()
    )
    assert [range_by_day[day] for day in days] == [0, 0, 1, 3, 3, 4]


def test_prefix_sums_reset_per_group_and_carry_across_ranges(spark, like_a_cluster):
    df = spark.range(200).withColumn("large", F.col("id") >= 10)
    sums_df = with_prefix_sums(df, ["id"], {"total": F.col("id")}, ["large"]).select(
        "id", "total"
    )
    assert dict(sums_df.collect()) == {
        n: sum(range(10 if n >= 10 else 0, n)) for n in range(200)
    }


def test_filter_on_either_dimension_skips_most_files(spark, tmp_path):
    grid_df = spark.range(4096).select(
        "id", (F.col("id") % 64).alias("a"), F.exp(F.shiftright("id", 6)).alias("b")
    )
    write_shards(
        hilbert_shards(grid_df, ["a", "b"], shards=16, bits=6, ties=["id"]),
        f"{tmp_path}/shards",
        64,
    )
    row_groups = [
        pq.read_metadata(path).row_group(0) for path in tmp_path.rglob("*.parquet")
    ]
    assert sum(row_group.num_rows for row_group in row_groups) == 4096
    for column_index, filter_value in ((1, 20), (2, np.exp(20))):
        column_stats = [
            row_group.column(column_index).statistics for row_group in row_groups
        ]
        assert (
            0
            < sum(stats.min <= filter_value <= stats.max for stats in column_stats)
            <= len(row_groups) / 6
        )


@pytest.mark.parametrize("rows", [3, 1003])
def test_rows_in_a_single_cell_are_sharded_evenly(spark, like_a_cluster, rows):
    sharded_rows = (
        hilbert_shards(spark.range(rows), [F.lit("same")], shards=8, ties=["id"])
        .orderBy("id")
        .collect()
    )
    sizes = Counter(row.shard for row in sharded_rows)
    assert [sizes[shard] for shard in range(8)] == [rows // 8 + 1] * 3 + [rows // 8] * 5
    assert [(row.shard, row.slot) for row in sharded_rows] == [
        (s, slot) for s in range(8) for slot in range(sizes[s])
    ]


def test_rejects_index_that_overflows_long(spark):
    with pytest.raises(ValueError):
        hilbert_shards(spark.range(1), ["id"] * 8, shards=2, bits=8)
