"""Resolve input tables by name from a catalog or a directory of Parquet tables."""

import uuid
from collections.abc import Callable, Iterable
from functools import cache, partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from pairloom.sources.files import SharedPath
from pairloom.workspace import run_concurrently, new_scratch_path

_NOT_FOUND_ERRORS = ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND", "SCHEMA_NOT_FOUND")


class MissingInputError(LookupError):
    """Raised when a required table or column does not exist."""


def require_columns(
    df: DataFrame, columns: Iterable[str], input_name: str = "the input"
) -> None:
    """Raise ``MissingInputError`` listing any ``columns`` missing from ``df``. Case-insensitive, as in Spark."""
    present = {column.lower() for column in df.columns}
    missing = [column for column in columns if column.lower() not in present]
    if missing:
        raise MissingInputError(
            f"{input_name} lacks the column(s) {', '.join(missing)}; it has {', '.join(df.columns)}"
        )


def parquet_path(folder: str, name: str) -> str:
    return f"{str(folder).rstrip('/')}/{name}.parquet"


class Tables:
    """A reader for a job's input tables. ``open_table`` maps a table name to a DataFrame."""

    def __init__(self, spark: SparkSession, open_table: Callable[[str], DataFrame]):
        self.spark = spark
        self._open_table = cache(open_table)

    @classmethod
    def in_catalog(cls, spark: SparkSession, database: str | None = None) -> "Tables":
        """Create a reader for the tables and views in ``database``, which defaults to the current database."""
        return cls(
            spark, lambda name: spark.table(f"{database}.{name}" if database else name)
        )

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> "Tables":
        """Create a reader for tables stored as ``<folder>/<name>.parquet``."""
        return cls(spark, lambda name: spark.read.parquet(parquet_path(folder, name)))

    def read(self, name: str, *columns: str) -> DataFrame:
        """Read the given columns of a table, or all columns if none are given."""
        try:
            df = self._open_table(name)
        except AnalysisException as error:
            if error.getCondition() in _NOT_FOUND_ERRORS:
                raise MissingInputError(
                    f"the table {name} does not exist: {error.getMessage()}"
                ) from None
            raise
        require_columns(df, columns, f"the table {name}")
        return df.select(*columns) if columns else df


def quote_sql_string(text: str) -> str:
    """Quote ``text`` as a SQL string literal, for statements that do not support parameter markers."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_scratch_database(spark: SparkSession) -> str:
    """Create an empty catalog database located in the scratch directory, and return its name."""
    name = f"pairloom_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {name} LOCATION {quote_sql_string(new_scratch_path(spark, 'database'))}"
    )
    return name


def register_tables(
    spark: SparkSession, folder: str, names: Iterable[str], database: str
) -> None:
    """Register the named Parquet tables in ``folder`` as external tables in ``database``. No data is copied."""

    def register(name: str) -> None:
        location = SharedPath(spark, parquet_path(folder, name)).uri
        spark.catalog.createTable(f"{database}.{name}", path=location, source="parquet")

    run_concurrently(spark, *(partial(register, name) for name in names))
