"""Bucketed Parquet datasets, so that a join on the bucket key shuffles only the other side.

Spark gets bucketing metadata only from a catalog, so the dataset is temporarily registered in a scratch database while
it is written or opened.
"""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pairloom.columns import quoted
from pairloom.sources.files import SharedPath
from pairloom.sources.tables import create_scratch_database, quote_sql_string

# Spark's readers ignore files whose names start with an underscore.
_LAYOUT_FILE = "_layout.json"


def write_bucketed(
    df: DataFrame,
    path: str,
    key: Sequence[str],
    num_buckets: int,
    order: str | None = None,
) -> None:
    """Write ``df`` to a new directory, with one file per non-empty bucket, sorted by ``order`` if given."""
    output_dir = SharedPath(df.sparkSession, path)
    output_dir.require_absent()
    with _temporary_table(df.sparkSession) as table:
        writer = df.repartition(num_buckets, *key).write.bucketBy(num_buckets, *key)
        (writer.sortBy(order) if order else writer).saveAsTable(
            table, "parquet", path=output_dir.uri
        )
    layout = {
        "schema": df.schema.toNullable().jsonValue(),
        "key": key,
        "buckets": num_buckets,
    }
    (output_dir / _LAYOUT_FILE).publish_text(json.dumps(layout))


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """Read a dataset written by ``write_bucketed``, preserving its bucketing."""
    input_dir = SharedPath(spark, path)
    layout = json.loads((input_dir / _LAYOUT_FILE).read_text())
    with _temporary_table(spark) as table:
        spark.sql(
            f"CREATE TABLE {table} ({StructType.fromJson(layout['schema']).toDDL()}) USING parquet"
            f" CLUSTERED BY ({', '.join(map(quoted, layout['key']))}) INTO {layout['buckets']:d} BUCKETS"
            f" LOCATION {quote_sql_string(input_dir.uri)}"
        )
        return spark.table(table)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    """Yield a name for a temporary external table. The table is dropped on exit, but its files are kept."""
    database = create_scratch_database(spark)
    try:
        yield f"{database}.buckets"
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")
