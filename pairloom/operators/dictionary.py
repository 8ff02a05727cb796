"""Dictionary-encode ids as dense integer codes. A dictionary has the columns ``src_<column>`` and ``tgt_<column>``."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairloom.columns import quoted
from pairloom.operators.lookup import lookup, unique_column_name
from pairloom.operators.ordering import add_row_numbers
from pairloom.workspace import run_concurrently


def build_dictionary(
    rows: DataFrame, column: str, seed: int | None = None, first: int = 1
) -> DataFrame:
    """Assign consecutive integer codes to the distinct non-null ids, starting at ``first``.

    The codes depend only on the set of ids. They preserve id order, so ``x < y`` means the same before and after
    encoding, or follow a deterministic pseudorandom order if a ``seed`` is given.
    """
    source_col = f"src_{column}"
    ids = (
        rows.select(F.col(column).alias(source_col))
        .filter(F.col(source_col).isNotNull())
        .distinct()
    )
    hash_sort_keys = (
        []
        if seed is None
        else [F.md5(F.concat(F.lit(f"{seed}:"), F.col(source_col).cast("string")))]
    )
    return add_row_numbers(ids, [*hash_sort_keys, source_col], f"tgt_{column}", first)


def encode(
    rows: DataFrame, dictionary: DataFrame, *columns: str, skewed: bool = True
) -> DataFrame:
    """Replace the ids in ``columns`` with their numbers. Nulls stay; an id that the dictionary lacks is an error.

    Hot ids are spread over tasks, which takes a pass to count them. Rows that are not ``skewed`` can do without.
    """
    return _map_ids(rows, dict.fromkeys(columns, dictionary), skewed)


def decode(
    rows: DataFrame, dictionary: DataFrame, *columns: str, skewed: bool = True
) -> DataFrame:
    """The inverse of ``encode``. A number that the dictionary lacks is an error."""
    return _map_ids(
        rows,
        dict.fromkeys(columns, dictionary.select(dictionary.columns[::-1])),
        skewed,
    )


def encode_ids(
    rows: DataFrame, *columns: str, seed: int | None = None
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Dictionary-encode ``columns``, leaving the others unchanged. Return the rows and each column's dictionary."""
    builders = (partial(build_dictionary, rows, column, seed) for column in columns)
    dictionaries = dict(zip(columns, run_concurrently(rows.sparkSession, *builders)))
    return _map_ids(rows, dictionaries, skewed=True), dictionaries


def _map_ids(
    rows: DataFrame, dictionaries: Mapping[str, DataFrame], skewed: bool
) -> DataFrame:
    mapped_col = unique_column_name("found", rows)
    result = rows
    for column, dictionary in dictionaries.items():
        mapping_df = dictionary.toDF(column, mapped_col)
        key = F.col(column)
        join_fn = partial(lookup, count_in=rows) if skewed else DataFrame.join
        error_message = F.concat(
            F.lit(f"the dictionary lacks the {column} "), key.cast("string")
        )
        mapped_value = F.coalesce(
            mapped_col, F.when(key.isNotNull(), F.raise_error(error_message))
        )
        result = (
            join_fn(result, mapping_df, column, "left")
            .withColumn(column, mapped_value)
            .drop(mapped_col)
        )
    return result.select(*map(quoted, rows.columns))
