"""Datasets that support looking up any number of keys without shuffling the stored rows.

Rows are bucketed by key, so only the lookup keys are shuffled. Hot keys with too many rows for one bucket are salted
across several buckets and recorded in a metadata file for readers.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairloom.operators.lookup import HotKeys, unique_column_name
from pairloom.sources.buckets import read_bucketed, write_bucketed
from pairloom.sources.files import SharedPath
from pairloom.workspace import create_small_table

_KEYS_FILE = "_keys.json"
_PROBES_PER_BUCKET = 10_000


def write_keyed(
    df: DataFrame, path: str, key_cols: Sequence[str], num_buckets: int
) -> None:
    """Write the materialized ``df`` to a new directory, bucketed by ``key_cols`` and sorted by the last of them."""
    # A sort-merge join sorts by the bucket columns in order, which is cheap if rows are already sorted by the first.
    key_cols = list(reversed(key_cols))
    # A hot key fills at least half a bucket, so a sample detects it. Sampling only affects placement; no rows are lost.
    sample_df = df.sample(
        min(1.0, num_buckets * _PROBES_PER_BUCKET / max(1, df.count())), seed=0
    )
    hot_keys = HotKeys.of(sample_df, key_cols, num_buckets)
    salt_col = unique_column_name("salt", df)
    if hot_keys.salts is None:
        write_bucketed(df, path, key_cols, num_buckets, order=key_cols[0])
    else:
        write_bucketed(
            hot_keys.spread(df, salt_col),
            path,
            [*key_cols, salt_col],
            num_buckets,
            order=key_cols[0],
        )
    metadata = {
        "key": list(key_cols),
        "salt": salt_col,
        "hot": [] if hot_keys.salts is None else hot_keys.salts.collect(),
    }
    (SharedPath(df.sparkSession, path) / _KEYS_FILE).publish_text(json.dumps(metadata))


def read_by_keys(
    path: str, keys_df: DataFrame, pushdown_filter: Column | None = None
) -> DataFrame:
    """Read the rows matching ``keys_df``. ``pushdown_filter`` lets Parquet skip pages and must hold for every match.

    ``keys_df`` should be materialized: if it is already partitioned by the key, Spark may shuffle the stored rows to
    match it instead.
    """
    spark = keys_df.sparkSession
    metadata = json.loads((SharedPath(spark, path) / _KEYS_FILE).read_text())
    key_cols, salt_col, df = (
        metadata["key"],
        metadata["salt"],
        read_bucketed(spark, path),
    )
    if pushdown_filter is not None:
        df = df.filter(pushdown_filter)
    # Cast the lookup keys explicitly; an implicit cast on the stored side would disable the bucketed join.
    keys_df = keys_df.select(
        *(
            F.col(field.name).try_cast(field.dataType)
            for field in df.select(key_cols).schema
        )
    ).toDF(*key_cols)
    if not metadata["hot"]:
        return df.join(keys_df, key_cols, "left_semi").select(df.columns)
    hot_keys = HotKeys(
        key_cols,
        create_small_table(spark, metadata["hot"], "key_hash long, salts long"),
    )
    return df.join(
        hot_keys.copies(keys_df, df, salt_col), [*key_cols, salt_col], "left_semi"
    ).select(df.drop(salt_col).columns)
