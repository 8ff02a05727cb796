"""Shared query inputs and helpers that rename node columns for output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairloom.columns import NODE, OCCURRENCE, X, Y
from pairloom.operators.cooccurrence import Cooccurrence, count_cooccurrence
from pairloom.plans.clinical import roster_counts
from pairloom.sources.clinical import (
    CONCEPT,
    FACT_TABLES,
    LOADED_AT,
    PERSON,
    person_incidence,
)
from pairloom.sources.tables import Tables, register_tables, create_scratch_database

# Queries that compare a historical snapshot with current data use January 1 of this year as the cutoff.
CUTOFF_YEAR = 2024


def is_before_cutoff(column: str = LOADED_AT) -> Column:
    """Return a predicate that is true when the date or timestamp column is before the cutoff."""
    return F.col(column) < f"{CUTOFF_YEAR}-01-01"


def mentions(spark: SparkSession, folder: str) -> DataFrame:
    return Tables.in_folder(spark, folder).read("term_mentions")


def term_counts(spark: SparkSession, folder: str) -> Cooccurrence:
    """Count term co-occurrences across documents."""
    return count_cooccurrence(mentions(spark, folder))


def create_clinical_catalog(
    spark: SparkSession, folder: str, *extra_tables: str
) -> str:
    """Register the folder's person, fact and extra tables in a new catalog database and return its name."""
    database = create_scratch_database(spark)
    register_tables(
        spark,
        folder,
        ["person", *(table.name for table in FACT_TABLES), *extra_tables],
        database,
    )
    return database


def concept_facts(spark: SparkSession, folder: str) -> DataFrame:
    return person_incidence(Tables.in_folder(spark, folder))


def concept_counts(spark: SparkSession, folder: str) -> Cooccurrence:
    """Count concept co-occurrences across persons with at least one fact."""
    return count_cooccurrence(concept_facts(spark, folder))


def cohort_counts(spark: SparkSession, folder: str) -> Cooccurrence:
    """Count concept co-occurrences with the person table as the cohort, and validate the counts against its size."""
    return roster_counts(Tables.in_folder(spark, folder)).checked()


def rename_term_columns(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed({X: "x_node", Y: "y_node"})


def rename_concept_columns(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed(
        {X: "x_concept_id", Y: "y_concept_id", NODE: CONCEPT, OCCURRENCE: PERSON}
    )
