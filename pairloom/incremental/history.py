"""Look up a small batch's keys in a large history table without shuffling the history.

Predicate pushdown skips files and pages that cannot contain the batch's keys, but prunes little when the keys are
scattered. The keys are then routed to the buckets of the large folders, and the small folders are prefiltered with a
Bloom filter.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairloom.operators.lookup import unique_column_name, will_be_broadcast
from pairloom.sources.keyed import read_by_keys
from pairloom.sources.state import StateStore
from pairloom.workspace import materialize

KEY_RANGES = 128
# Maximum number of 64-bit words in the broadcast Bloom filter. The false positive rate is 1% at ten million keys.
FILTER_WORDS = 2_000_000
_BITS_PER_KEY = 5


def touched_in(
    store: StateStore,
    table_name: str,
    batch_df: DataFrame,
    like: DataFrame | None = None,
) -> DataFrame:
    """Return the rows of a ``store`` table whose key appears in ``batch_df``, without applying the table's upsert rule.

    Before the table's first commit, the result is empty and has the schema of ``like``, or of ``batch_df`` by default.
    """
    key_cols = store.keys[table_name]
    unbucketed_df, bucketed_paths = store.by_layout(
        table_name, batch_df if like is None else like
    )
    matched_df = filter_to_batch_keys(unbucketed_df, batch_df, key_cols)
    if not bucketed_paths:
        return matched_df
    keys_df = materialize(batch_df.select(*key_cols).distinct())
    range_predicate = _key_range_predicate(keys_df, key_cols[-1])
    return reduce(
        DataFrame.unionByName,
        (read_by_keys(path, keys_df, range_predicate) for path in bucketed_paths),
        matched_df,
    )


def filter_to_batch_keys(
    history: DataFrame, batch_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Semi-join ``history``, which is stored sorted by the last of ``key_cols``, with the keys of ``batch_df``."""
    keys_df = batch_df.select(*key_cols).distinct()
    if not will_be_broadcast(history):
        history = history.filter(_key_range_predicate(batch_df, key_cols[-1]))
        if not will_be_broadcast(keys_df):
            history = prefilter_by_keys(history, keys_df)
    return history.join(keys_df, list(key_cols), "left_semi")


def prefilter_by_keys(history: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter ``history`` with a Bloom filter of ``keys_df``, keeping all matching rows and a few false positives."""
    key_schema = history.select(keys_df.columns).schema
    key_hash = F.xxhash64(
        *(F.col(field.name).try_cast(field.dataType) for field in key_schema)
    )
    one = F.lit(1).cast("long")
    bit_positions = (
        F.pmod(F.shiftright(key_hash, 6 * n), 64) for n in range(_BITS_PER_KEY)
    )
    key_bits = reduce(
        lambda a, b: a.bitwiseOR(b),
        (F.call_function("shiftleft", one, pos.cast("int")) for pos in bit_positions),
    )
    word_index = F.pmod(F.shiftright(key_hash, 6 * _BITS_PER_KEY), FILTER_WORDS)

    word_col = unique_column_name("word", history)
    mask_col = unique_column_name("mask", history)
    bloom_df = keys_df.groupBy(word_index.alias(word_col)).agg(
        F.bit_or(key_bits).alias(mask_col)
    )
    return history.join(
        F.broadcast(bloom_df),
        (word_index == F.col(word_col))
        & (key_bits.bitwiseAND(F.col(mask_col)) == key_bits),
        "semi",
    )


def _key_range_predicate(batch_df: DataFrame, column: str) -> Column:
    """Build a Parquet pushdown predicate from ranges covering the batch's values, one per value if there are few."""
    partitioned_df = (
        batch_df.select(column)
        .dropna()
        .distinct()
        .repartitionByRange(KEY_RANGES, column)
    )
    bounds = (
        partitioned_df.groupBy(F.spark_partition_id())
        .agg(F.min(column), F.max(column))
        .collect()
    )
    return reduce(
        operator.or_,
        (F.col(column).between(low, high) for _, low, high in bounds),
        F.lit(False),
    )
