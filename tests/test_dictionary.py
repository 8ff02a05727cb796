"""Tests for dense ID encoding and the dictionary's CSV round trip."""

from itertools import accumulate

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pairloom import encode_ids
from pairloom.columns import NODE
from pairloom.operators.dictionary import build_dictionary, decode
from pairloom.operators.ordering import running_min, running_sum
from pairloom.sources.sinks import export_dictionary, import_dictionary
from pairloom.workspace import create_small_table
from tests.made_up import EDGE_CASE_IDS


@pytest.mark.parametrize("partitions", [1, 7])
def test_ids_are_contiguous_regardless_of_partitioning(
    spark, like_a_cluster, settings, partitions
):
    settings({"spark.sql.shuffle.partitions": str(partitions)})
    df = spark.range(0, 3000, 1, partitions).select(
        (F.col("id") * 7 % 1000 * 3).alias(NODE)
    )
    assert dict(build_dictionary(df, NODE).collect()) == {
        3 * index: index + 1 for index in range(1000)
    }


def test_running_aggregates_carry_across_partitions(spark, like_a_cluster):
    values = [float((index * 37 + 90) % 101) for index in range(200)]
    df = create_small_table(spark, list(enumerate(values)), "id int, value double")
    result_df = running_min(
        running_sum(df, ["id"], "value", "total"), [F.desc("id")], "value", "least"
    )
    _, _, totals, minimums = zip(*sorted(result_df.collect()))
    assert list(totals) == list(accumulate(values))
    assert list(minimums) == [min(values[index:]) for index in range(200)]


def test_encoding_preserves_other_columns_duplicates_and_nulls(spark):
    rows = [(1, "b", "x"), (1, "b", "x"), (2, "", "y"), (3, None, "z")]
    df = create_small_table(spark, rows, "n int, code string, note string")
    encoded, dictionaries = encode_ids(df, "code")
    assert sorted(encoded.collect()) == [
        (1, 2, "x"),
        (1, 2, "x"),
        (2, 1, "y"),
        (3, None, "z"),
    ]
    assert sorted(decode(encoded, dictionaries["code"], "code").collect()) == sorted(
        df.collect()
    )
    with pytest.raises(SparkRuntimeException, match="the dictionary lacks the n 3"):
        decode(encoded, dictionaries["code"], "n").collect()


def test_csv_export_round_trips_special_characters(spark, tmp_path):
    chars = ['"', "\\", ",", "\r", "\n", " ", "\0", "a"]
    ids = {
        *EDGE_CASE_IDS,
        *(a + b + c for a in chars for b in ["", *chars] for c in ["", *chars]),
    }
    dictionary = build_dictionary(
        create_small_table(spark, [(text,) for text in ids], f"{NODE} string"), NODE
    )
    export_dictionary(dictionary, f"{tmp_path}/ids")
    assert len(list(tmp_path.glob("ids/*.csv"))) == 1
    assert sorted(
        import_dictionary(spark, f"{tmp_path}/ids", StringType()).collect()
    ) == [(text, dense_id) for dense_id, text in enumerate(sorted(ids), 1)]
    with pytest.raises(FileExistsError):
        export_dictionary(dictionary, f"{tmp_path}/ids")
