"""Streaming Parquet file sources for the input tables."""

from pyspark.sql import DataFrame, SparkSession

from pairloom.sources.clinical import FACT_TABLES, RECORD
from pairloom.sources.tables import Tables

MENTIONS = "term_mentions"

# Read schema for each table that can be streamed. Source files may contain additional columns.
SCHEMAS = {
    MENTIONS: (
        "node_id string, occurrence_id string, node_description string, section_name string, char_offset int, "
        "noted_at timestamp_ntz, loaded_at timestamp_ntz"
    ),
    **{
        table.name: (
            f"{table.column(RECORD)} bigint, person_id bigint, {table.concept_column} bigint, "
            f"{table.date_column} date, visit_occurrence_id bigint, loaded_at timestamp_ntz"
        )
        for table in FACT_TABLES
    },
}


def streaming_tables(
    spark: SparkSession, folder: str, max_files_per_batch: int | None = None
) -> Tables:
    """Return tables that stream Parquet files recursively from ``<folder>/<name>``."""
    options = {"recursiveFileLookup": "true"}
    if max_files_per_batch:
        options["maxFilesPerTrigger"] = str(max_files_per_batch)

    def read_stream(name: str) -> DataFrame:
        return (
            spark.readStream.schema(SCHEMAS[name])
            .options(**options)
            .parquet(f"{folder}/{name}")
        )

    return Tables(spark, read_stream)
