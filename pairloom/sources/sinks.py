"""Sinks for the id dictionary and the edge table.

Both take a save ``mode`` for when the target exists: ``error`` (the default), ``ignore``, ``append`` or ``overwrite``.
Overwriting writes all new files first and never deletes the old ones. It returns their location, so that in-flight
readers can finish and your own retention job can clean them up.
"""

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StringType, StructType

from pairloom.columns import NODE
from pairloom.sources.files import OwnFolder, SharedPath, published_folder
from pairloom.sources.tables import quote_sql_string

MODES = ("error", "ignore", "append", "overwrite")
DICTIONARY_FOLDER = "node_id_mappings"
_FINISHED = "finished"

# RFC 4180 quoting without whitespace trimming. A fixed line separator preserves carriage returns inside ids.
_CSV_OPTIONS = {
    "header": False,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_dictionary(
    dictionary: DataFrame, path: str, num_files: int = 1, mode: str = "error"
) -> str | None:
    """Write ``(source id, numeric id)`` as headerless CSV. A new directory becomes visible only once it is complete.

    One file is enough for a node vocabulary; increase ``num_files`` for large dictionaries such as occurrence ids.
    Overwriting keeps the previous export as a sibling backup directory. The target is briefly missing between the two
    renames, but never contains a mix of old and new files.
    """
    _validate_mode(mode)
    spark = dictionary.sparkSession
    has_string_ids = isinstance(dictionary.schema[0].dataType, StringType)
    writer = dictionary.repartition(num_files).write.options(
        **_CSV_OPTIONS, quoteAll=has_string_ids
    )
    target = SharedPath(spark, path)
    if mode == "error" or not target.exists():
        with published_folder(spark, path) as staging_dir:
            writer.csv(staging_dir)
    elif mode == "append":
        writer.csv(path, mode)
    elif mode == "overwrite":
        staging_dir = OwnFolder(spark, target.parent, "_draft")
        backup_dir = SharedPath(spark, f"{target.uri}.old-{uuid.uuid4().hex}")
        try:
            writer.csv(str(staging_dir))
            target.move_to(backup_dir)
            staging_dir.move_to(target)
        finally:
            if not target.exists():
                backup_dir.move_to(target)
            staging_dir.remove()
        return backup_dir.uri
    return None


def import_dictionary(
    spark: SparkSession, path: str, key_type: DataType, column: str = NODE
) -> DataFrame:
    """Read an exported dictionary as ``src_<column>`` of ``key_type`` and ``tgt_<column>``."""
    source_col = f"src_{column}"
    schema = StructType().add(source_col, key_type).add(f"tgt_{column}", LongType())
    has_string_ids = isinstance(key_type, StringType)
    dictionary = spark.read.options(
        **_CSV_OPTIONS, multiLine=has_string_ids, mode="FAILFAST"
    ).csv(path, schema)
    # The CSV reader parses empty fields as null. Dictionary ids are never null, so restore the empty string.
    return (
        dictionary.withColumn(source_col, F.coalesce(source_col, F.lit("")))
        if has_string_ids
        else dictionary
    )


def save_table(
    df: DataFrame, table: str, folder: str | None = None, mode: str = "error"
) -> str | None:
    """Save ``df`` as a Parquet catalog table, which is registered only after all its files are written.

    With a ``folder``, each attempt writes to a new subdirectory, so files from a failed attempt neither block nor
    corrupt the next one, and a commit marker records the completed location. Without one, the table is managed.

    Overwriting swaps the table location in a single catalog operation, so readers see either all old rows or all new
    rows even if the job fails, and ``df`` may read from the table. Both overwrite and append require a matching schema.
    """
    _validate_mode(mode)
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        if folder is None:
            df.write.saveAsTable(table, "parquet")
        elif mode != "overwrite" and latest_saved_location(spark, folder):
            raise FileExistsError(
                f"{folder} already has a finished table, though the catalog lacks {table}"
            )
        else:
            spark.catalog.createTable(
                table, _write_and_commit(df, folder), "parquet", df.schema
            )
    elif mode == "error":
        raise FileExistsError(f"the table {table} already exists")
    elif mode != "ignore":
        metadata = _get_compatible_table_metadata(spark, table, df.schema)
        if mode == "append":
            df.write.insertInto(table)
        elif folder is None:
            output_dir = OwnFolder(
                spark,
                spark.catalog.getDatabase(metadata["schema_name"]).locationUri,
                metadata["table_name"],
            )
            df.write.parquet(str(output_dir))
            return point_table_at(spark, table, output_dir.uri)
        else:
            return point_table_at(spark, table, _write_and_commit(df, folder))
    return None


def point_table_at(spark: SparkSession, table: str, location: str) -> str:
    """Point an existing table at the Parquet files in ``location``, and return its previous location."""
    metadata = _get_compatible_table_metadata(
        spark, table, spark.read.parquet(location).schema
    )
    spark.sql(
        f"ALTER TABLE IDENTIFIER(:table) SET LOCATION {quote_sql_string(location)}",
        {"table": table},
    )
    return metadata["location"]


def latest_saved_location(spark: SparkSession, folder: str) -> str | None:
    """Return the last location that ``save_table`` committed under ``folder``, if any, without using the catalog."""
    markers = _list_commit_markers(SharedPath(spark, folder))
    return (
        (SharedPath(spark, folder) / markers[-1].read_text()).uri if markers else None
    )


def _validate_mode(mode: str) -> None:
    if mode not in MODES:
        raise ValueError(f"the mode must be one of {', '.join(MODES)}: {mode}")


def _get_compatible_table_metadata(
    spark: SparkSession, table: str, schema: StructType
) -> dict:
    """Return catalog metadata for ``table``, which must be unpartitioned, unbucketed Parquet matching ``schema``."""
    metadata = json.loads(
        spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(:table) AS JSON", {"table": table}
        ).first()[0]
    )
    if (
        metadata.get("provider", "").lower() != "parquet"
        or metadata.get("partition_columns")
        or metadata.get("bucket_columns")
    ):
        raise ValueError(f"{table} is not a plain Parquet table")
    if (new_schema := schema.simpleString()) != (
        table_schema := spark.table(table).schema.simpleString()
    ):
        raise ValueError(
            f"rows of type {new_schema} do not fit the table {table}, which has {table_schema}"
        )
    return metadata


def _write_and_commit(df: DataFrame, folder: str) -> str:
    base_dir = SharedPath(df.sparkSession, folder)
    attempt_dir = OwnFolder(df.sparkSession, folder, "table")
    version = len(_list_commit_markers(base_dir))
    df.write.parquet(str(attempt_dir))
    (
        base_dir / (f"{_FINISHED}_{version:06d}.txt" if version else f"{_FINISHED}.txt")
    ).publish_text(attempt_dir.name)
    return attempt_dir.uri


def _list_commit_markers(folder: SharedPath) -> list[SharedPath]:
    return [
        folder / name
        for name in folder.children()
        if name.startswith(_FINISHED) and name.endswith(".txt")
    ]
