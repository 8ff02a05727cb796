"""Sparse matrix entries are never broadcast, no matter how well their files compress."""

import pytest
from pyspark.sql import functions as F

from pairloom.operators.association import AssociationMatrix
from pairloom.workspace import materialize
from tests.frames import get_operator_metrics


@pytest.mark.parametrize(("threshold", "broadcast_rows"), [("10m", 200), ("100k", 0)])
def test_matrix_product_never_broadcasts_sparse_side(
    spark, settings, threshold, broadcast_rows
):
    settings({"spark.sql.autoBroadcastJoinThreshold": threshold})
    entries_df = spark.range(0, 40_000, 1, 1).selectExpr(
        "id % 200", "id div 200", "0.5D", "0D"
    )
    rows_df = materialize(spark.range(200).toDF("row"))
    matrix = AssociationMatrix(
        rows_df, materialize(entries_df.toDF("row", "column", "value", "implied"))
    )
    dense_df = rows_df.join(
        materialize(rows_df.withColumn("vector", F.array_repeat(F.lit(2.0), 64))).hint(
            "merge"
        ),
        "row",
    )

    product_df = matrix.times(dense_df, 64)
    assert dict(product_df.collect()) == dict.fromkeys(range(200), [200.0] * 64)
    assert (
        sum(get_operator_metrics(product_df, "BroadcastExchange", "numOutputRows"))
        == broadcast_rows
    )
