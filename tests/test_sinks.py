"""Test the save modes of the table and dictionary sinks when the target already exists."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from pairloom.sources.sinks import (
    export_dictionary,
    import_dictionary,
    save_table,
    latest_saved_location,
)
from pairloom.sources.tables import create_scratch_database


def ids(df):
    return sorted(row[0] for row in df.collect())


def make_frame_with_failing_last_task(spark):
    """Return a DataFrame whose last task fails after the other tasks have written their files."""
    return spark.range(0, 40, 1, 4).select(
        F.expr("if(id < 39, id, raise_error('lost the disk')) AS id")
    )


@pytest.mark.parametrize("in_folder", [False, True], ids=["managed", "in a folder"])
def test_table_sink_save_modes(spark, tmp_path, in_folder):
    table = f"{create_scratch_database(spark)}.edges"
    folder = f"{tmp_path}/the edges" if in_folder else None
    assert save_table(spark.range(2), table, folder, "overwrite") is None
    with pytest.raises(FileExistsError):
        save_table(spark.range(5), table, folder)
    save_table(spark.range(5), table, folder, "ignore")
    save_table(spark.range(7, 8), table, folder, "append")
    with pytest.raises(Exception, match="lost the disk"):
        save_table(make_frame_with_failing_last_task(spark), table, folder, "overwrite")
    with pytest.raises(ValueError, match="do not fit"):
        save_table(spark.range(2).toDF("other"), table, folder, "overwrite")
    assert ids(spark.table(table)) == [0, 1, 7]

    previous_path = save_table(
        spark.table(table).selectExpr("id + 10 AS id"), table, folder, "overwrite"
    )
    assert (
        ids(spark.table(table)) == ids(spark.newSession().table(table)) == [10, 11, 17]
    )
    assert ids(spark.read.parquet(previous_path)) == [0, 1, 7]
    assert not in_folder or ids(
        spark.read.parquet(latest_saved_location(spark, folder))
    ) == [10, 11, 17]


def test_table_sink_rejects_partitioned_table_and_unknown_mode(spark):
    table = f"{create_scratch_database(spark)}.edges"
    df = spark.range(2).withColumn("part", F.lit(1))
    df.write.partitionBy("part").saveAsTable(table)
    with pytest.raises(ValueError, match="not a plain Parquet table"):
        save_table(df, table, mode="overwrite")
    with pytest.raises(ValueError, match="the mode must be"):
        save_table(df, table, mode="replace")


def test_dictionary_sink_save_modes(spark, tmp_path):
    path = f"{tmp_path}/dictionary"

    def export(df, **options):
        return export_dictionary(
            df.select("id", (F.col("id") + 1).alias("number")), path, **options
        )

    export(spark.range(2))
    with pytest.raises(FileExistsError):
        export(spark.range(5))
    export(spark.range(5), mode="ignore")
    export(spark.range(2, 3), mode="append")
    with pytest.raises(Exception, match="lost the disk"):
        export(make_frame_with_failing_last_task(spark), mode="overwrite")
    assert ids(import_dictionary(spark, path, LongType())) == [0, 1, 2]

    previous_path = export(spark.range(5, 7), mode="overwrite")
    assert ids(import_dictionary(spark, path, LongType())) == [5, 6]
    assert ids(import_dictionary(spark, previous_path, LongType())) == [0, 1, 2]
