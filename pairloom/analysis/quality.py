"""Validate clinical facts before mining and quarantine unusable rows."""

from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairloom.operators.lookup import lookup
from pairloom.sources.clinical import (
    CONCEPT,
    FACT_TABLES,
    PERSON,
    RECORD,
    SOURCE_TABLE,
    UNMAPPED,
    FactTable,
    read_roster_rows,
)
from pairloom.sources.tables import Tables, require_columns
from pairloom.workspace import run_concurrently, materialize

AUDIT_STATUS = "verdict"
DESTINATION = "destination"
QUARANTINE = "quarantine"
USABLE = "usable"
QUARANTINE_STATUSES = ("null_person", "null_concept", "unmapped")


def audit_facts(tables: Tables, folder: str) -> DataFrame:
    """Write every fact row with all its columns and an audit status, and return status counts per table.

    Each row is written once, to ``<folder>/<table>/destination=usable`` or ``destination=quarantine``. Rows with only
    warnings (person not in the roster; unknown, wrong-domain or retired concept) remain usable. A missing table or
    column fails the job before anything is written.
    """
    facts = {table: tables.read(table.name) for table in FACT_TABLES}
    for table, rows in facts.items():
        require_columns(
            rows,
            map(table.column, (RECORD, PERSON, CONCEPT)),
            f"the table {table.name}",
        )
    concepts = tables.read("concept", CONCEPT, "domain_id", "invalid_reason").toDF(
        "_concept", "_domain", "_retired"
    )
    roster = materialize(read_roster_rows(tables).distinct().toDF("_listed"))

    audited = {
        table: _with_audit_status(rows, table, roster, concepts)
        for table, rows in facts.items()
    }
    writes = [
        partial(_write_by_destination, rows, table, folder)
        for table, rows in audited.items()
    ]
    written = reduce(DataFrame.union, run_concurrently(tables.spark, *writes))
    summary = written.groupBy(SOURCE_TABLE, AUDIT_STATUS).agg(
        F.count("*").alias("row_count"), F.count_distinct(RECORD).alias("records")
    )
    return summary.withColumn(
        "share",
        F.col("row_count") / F.sum("row_count").over(Window.partitionBy(SOURCE_TABLE)),
    )


def _with_audit_status(
    rows: DataFrame, table: FactTable, roster: DataFrame, concepts: DataFrame
) -> DataFrame:
    person = F.col(PERSON)
    concept = F.col(table.concept_column)
    status = (
        F.when(person.isNull(), "null_person")
        .when(concept.isNull(), "null_concept")
        .when(concept == UNMAPPED, "unmapped")
        .when(F.col("_listed").isNull(), "off_roster")
        .when(F.col("_concept").isNull(), "unknown_concept")
        .when(~F.col("_domain").eqNullSafe(table.domain), "wrong_domain")
        .when(F.col("_retired").isNotNull(), "retired")
        .otherwise("ok")
    )
    enriched = rows
    for join_key, dimension in ((PERSON, roster), (table.concept_column, concepts)):
        lookup_df = dimension.withColumn(join_key, dimension[0])
        enriched = lookup(
            enriched,
            lookup_df,
            join_key,
            "left",
            spread_by=[table.column(RECORD)],
            count_in=rows,
        )
    return enriched.select(*rows.columns, status.alias(AUDIT_STATUS))


def _write_by_destination(rows: DataFrame, table: FactTable, folder: str) -> DataFrame:
    """Write the rows partitioned by destination in a single pass, then read back their audit statuses."""
    path = f"{folder}/{table.name}"
    routed = rows.withColumn(
        DESTINATION,
        F.when(F.col(AUDIT_STATUS).isin(*QUARANTINE_STATUSES), QUARANTINE).otherwise(
            USABLE
        ),
    )
    routed.write.partitionBy(DESTINATION).parquet(path)
    written = rows.sparkSession.read.schema(routed.schema).parquet(path)
    return written.select(
        F.lit(table.name).alias(SOURCE_TABLE),
        AUDIT_STATUS,
        F.col(table.column(RECORD)).alias(RECORD),
    )
