"""Readers for OMOP clinical tables that standardize their column names."""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairloom.operators.incidence import from_facts
from pairloom.sources.tables import Tables
from pairloom.workspace import run_concurrently

PERSON = "person_id"
CONCEPT = "concept_id"
DATE = "fact_date"
RECORD = "record_id"
VISIT = "visit_occurrence_id"
SITE = "care_site_id"
LOADED_AT = "loaded_at"
SOURCE_TABLE = "source_table"
UNMAPPED = 0


@dataclass(frozen=True)
class FactTable:
    """An OMOP fact table: its name, concept domain, and source column names for the standard fields."""

    name: str
    domain: str
    concept_column: str
    date_column: str

    def column(self, field: str) -> str:
        return {
            RECORD: f"{self.name}_id",
            CONCEPT: self.concept_column,
            DATE: self.date_column,
        }.get(field, field)

    def read(self, tables: Tables, *fields: str) -> DataFrame:
        """Read ``fields``, filling ``source_table`` with the table name if requested. Other columns need not exist."""
        source_fields = [field for field in fields if field != SOURCE_TABLE]
        df = tables.read(self.name, *map(self.column, source_fields)).toDF(
            *source_fields
        )
        return (
            df.withColumn(SOURCE_TABLE, F.lit(self.name))
            if SOURCE_TABLE in fields
            else df
        )


CONDITIONS = FactTable(
    "condition_occurrence", "Condition", "condition_concept_id", "condition_start_date"
)
DRUGS = FactTable(
    "drug_exposure", "Drug", "drug_concept_id", "drug_exposure_start_date"
)
PROCEDURES = FactTable(
    "procedure_occurrence", "Procedure", "procedure_concept_id", "procedure_date"
)
FACT_TABLES = (CONDITIONS, DRUGS, PROCEDURES)


def read_fact_rows(tables: Tables, *fields: str) -> DataFrame:
    """Read ``fields`` from the three fact tables and union the results."""
    fact_dfs = run_concurrently(
        tables.spark, *(partial(table.read, tables, *fields) for table in FACT_TABLES)
    )
    return reduce(DataFrame.unionByName, fact_dfs)


def is_usable() -> Column:
    """Return a predicate for fact rows with a non-null person id and a mapped concept."""
    return (
        F.col(PERSON).isNotNull()
        & F.col(CONCEPT).isNotNull()
        & (F.col(CONCEPT) != UNMAPPED)
    )


def person_incidence(tables: Tables, *extra_cols: str) -> DataFrame:
    """Return one row per valid fact, with concepts as nodes and persons as occurrences, plus ``extra_cols``."""
    return from_facts(
        read_fact_rows(tables, CONCEPT, PERSON, *extra_cols),
        CONCEPT,
        PERSON,
        *extra_cols,
        unmapped=UNMAPPED,
    )


def dated_incidence(tables: Tables) -> DataFrame:
    """Return ``person_incidence`` with a ``fact_date`` column, dropping rows where the date is null."""
    return person_incidence(tables, DATE).filter(F.col(DATE).isNotNull())


def visit_incidence(tables: Tables) -> DataFrame:
    """Return incidence rows with concepts as nodes and visits as occurrences."""
    return from_facts(
        read_fact_rows(tables, CONCEPT, VISIT), CONCEPT, VISIT, unmapped=UNMAPPED
    )


def read_roster_rows(tables: Tables, *fields: str) -> DataFrame:
    """Read the ``person`` table, dropping null person ids. A person may have multiple rows."""
    return tables.read("person", PERSON, *fields).filter(F.col(PERSON).isNotNull())


def roster_size(tables: Tables) -> int:
    """Count the distinct persons in the ``person`` table, including those without facts."""
    return read_roster_rows(tables).distinct().count()


def site_members(tables: Tables) -> DataFrame:
    """Return distinct non-null ``(person_id, care_site_id)`` pairs. A person may belong to multiple sites."""
    return read_roster_rows(tables, SITE).filter(F.col(SITE).isNotNull()).distinct()


def demographic_strata(tables: Tables) -> DataFrame:
    """Assign each person a ``stratum`` from their minimum gender id and birth decade. Null is its own category."""
    by_person = read_roster_rows(tables, "gender_concept_id", "year_of_birth").groupBy(
        PERSON
    )
    agg_exprs = (F.min("gender_concept_id"), F.floor(F.min("year_of_birth") / 10))
    labels = [F.coalesce(expr.cast("string"), F.lit("missing")) for expr in agg_exprs]
    return by_person.agg(F.concat_ws("/", *labels).alias("stratum"))


def concept_links(tables: Tables, relationship: str) -> DataFrame:
    """Return distinct ``(source, target)`` concept pairs for one curated relationship type, such as ``Is a``."""
    relationships_df = tables.read(
        "concept_relationship", "concept_id_1", "concept_id_2", "relationship_id"
    )
    filtered_df = relationships_df.filter(F.col("relationship_id") == relationship)
    return (
        filtered_df.select("concept_id_1", "concept_id_2")
        .toDF("source", "target")
        .distinct()
    )
