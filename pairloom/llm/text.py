"""Column names and Spark expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairloom.operators.lookup import unique_column_name

DOC_ID = "doc_id"
TEXT = "text"

# A word is a sequence of characters other than ASCII whitespace, matching the behaviour of ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = TEXT) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def utf8_bytes(column: str = TEXT) -> Column:
    """Return the text as binary, so that Python tasks do not fail on malformed UTF-8."""
    return text_or_empty(column).cast("binary")


def words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def document_key() -> Column:
    """Build a non-null join key that distinguishes documents with the same id. It sorts by id, nulls last."""
    return F.struct(
        F.col(DOC_ID).isNull().alias("unnamed"),
        DOC_ID,
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark re-evaluates an expression inside an array lambda for every element, and may inline a column there.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def apply_preserving_columns(
    documents: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` and return its rows and texts with exactly the columns of ``documents``.

    Added columns are dropped. Overwritten columns, other than the text, are restored to their original values.
    """
    backup_col = unique_column_name("original", documents)
    result = transform(
        documents.withColumn(backup_col, F.struct("*").withField(TEXT, F.lit(0)))
    )
    return result.select(
        F.col(backup_col).withField(TEXT, F.col(TEXT)).alias(backup_col)
    ).select(f"{backup_col}.*")
