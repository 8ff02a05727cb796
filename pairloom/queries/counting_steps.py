"""One query per pipeline step from fact tables to pair counts, for inspecting a run or feeding downstream tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from pairloom.analysis import sizing
from pairloom.columns import COHORT, FREQUENCY, NODE, OCCURRENCE, X, Y
from pairloom.operators import incidence
from pairloom.operators.baskets import generate_all_pairs
from pairloom.operators.cooccurrence import pack_occurrences
from pairloom.operators.dictionary import build_dictionary, encode
from pairloom.queries import sql
from pairloom.queries.inputs import (
    rename_concept_columns,
    rename_term_columns,
    create_clinical_catalog,
    concept_counts,
    concept_facts,
    mentions,
)
from pairloom.sources.clinical import (
    CONCEPT,
    FACT_TABLES,
    PERSON,
    SOURCE_TABLE,
    UNMAPPED,
    read_fact_rows,
    read_roster_rows,
)
from pairloom.sources.sinks import export_dictionary, import_dictionary
from pairloom.sources.tables import Tables
from pairloom.workspace import materialize, new_output_path

SHUFFLE_SEED = 123


def catalog_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the person and concept of every row in the three fact tables through the catalog."""
    return read_fact_rows(
        Tables.in_catalog(spark, create_clinical_catalog(spark, folder)),
        PERSON,
        CONCEPT,
        SOURCE_TABLE,
    )


CATALOG_SCAN_SQL = sql.build_statement(
    sql.FACTS, "SELECT person_id, node AS concept_id, source_table FROM fact_rows"
)


def unmapped_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fact rows whose concept is neither null nor the unmapped placeholder."""
    return incidence.drop_unmapped(
        read_fact_rows(Tables.in_folder(spark, folder), PERSON, CONCEPT),
        CONCEPT,
        UNMAPPED,
    )


UNMAPPED_FILTER_SQL = sql.build_statement(
    sql.FACTS, "SELECT person_id, node AS concept_id FROM fact_rows WHERE node <> 0"
)


def incidence_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Project valid fact rows to string node and occurrence IDs, keeping duplicates."""
    return incidence.cast_ids_to_string(concept_facts(spark, folder))


INCIDENCE_PROJECTION_SQL = sql.build_statement(
    sql.FACTS,
    "SELECT node::VARCHAR AS node_id, person_id::VARCHAR AS occurrence_id FROM facts",
)


def incidence_union(spark: SparkSession, folder: str) -> DataFrame:
    """Read the three fact tables as separate sources and union them into one deduplicated incidence table."""
    tables = Tables.in_folder(spark, folder)
    fact_dfs = (table.read(tables, CONCEPT, PERSON) for table in FACT_TABLES)
    return incidence.union_sources(
        *(
            incidence.from_facts(df, CONCEPT, PERSON, unmapped=UNMAPPED)
            for df in fact_dfs
        )
    )


INCIDENCE_UNION_SQL = sql.build_statement(
    sql.CONCEPT_INCIDENCE,
    "SELECT node AS node_id, occurrence AS occurrence_id FROM incidence",
)


def incidence_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate mentions to one row per term and document."""
    return incidence.deduplicate(mentions(spark, folder))


INCIDENCE_DISTINCT_SQL = sql.build_statement(
    sql.TERM_INCIDENCE,
    "SELECT node AS node_id, occurrence AS occurrence_id FROM incidence",
)


def cohort_size_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Count the distinct persons on the roster."""
    return sizing.distinct_count(
        read_roster_rows(Tables.in_folder(spark, folder)), PERSON, COHORT
    )


COHORT_SIZE_ROSTER_SQL = "SELECT count(DISTINCT person_id) AS cohort_size FROM person"


def cohort_size_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """Count the documents that contain at least one term, which is the default cohort size."""
    return sizing.distinct_count(
        incidence.from_facts(mentions(spark, folder)), OCCURRENCE, COHORT
    )


COHORT_SIZE_INFERRED_SQL = sql.build_statement(
    sql.TERM_INCIDENCE, sql.INFERRED_COHORT, "SELECT n AS cohort_size FROM cohort"
)


def node_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct terms that appear in at least one document."""
    return incidence.vocabulary(mentions(spark, folder))


NODE_VOCABULARY_SQL = sql.build_statement(
    sql.TERM_INCIDENCE, "SELECT DISTINCT node AS node_id FROM incidence"
)


def node_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Count the distinct persons per concept."""
    return rename_concept_columns(
        incidence.node_frequency(concept_facts(spark, folder))
    )


NODE_FREQUENCY_SQL = sql.build_statement(
    sql.CONCEPT_COUNTS, "SELECT node AS concept_id, f AS frequency FROM nodes"
)


def id_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Assign the concepts sequential IDs from 1 in a deterministic pseudorandom order."""
    return build_dictionary(concept_facts(spark, folder), NODE, SHUFFLE_SEED)


_SHUFFLED_SQL = f"""{sql.FACTS},
shuffled AS (
    SELECT node, row_number() OVER (ORDER BY md5('{SHUFFLE_SEED}:' || node), node) AS number FROM facts GROUP BY node
)"""

ID_DICTIONARY_SQL = sql.build_statement(
    _SHUFFLED_SQL, "SELECT node AS src_node_id, number AS tgt_node_id FROM shuffled"
)


def dictionary_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid fact rows with each concept replaced by its ID from ``id_dictionary``."""
    return encode(concept_facts(spark, folder), id_dictionary(spark, folder), NODE)


DICTIONARY_JOIN_SQL = sql.build_statement(
    _SHUFFLED_SQL,
    "SELECT number AS node_id, person_id AS occurrence_id FROM facts JOIN shuffled USING (node)",
)


def dictionary_csv_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Export ``id_dictionary`` as a single headerless CSV file and read it back."""
    path = new_output_path(spark, "concept_dictionary")
    export_dictionary(id_dictionary(spark, folder), path)
    return import_dictionary(spark, path, LongType())


DICTIONARY_CSV_SINK_SQL = ID_DICTIONARY_SQL


def candidate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return all unordered term pairs, whether or not they co-occur."""
    nodes = materialize(node_vocabulary(spark, folder))
    return rename_term_columns(
        generate_all_pairs(nodes, NODE, nodes.count()).toDF(X, Y)
    )


CANDIDATE_PAIRS_SQL = sql.build_statement(
    sql.TERM_COUNTS, "SELECT x AS x_node, y AS y_node FROM all_pairs"
)


def cooccurrence_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return the co-occurrences before aggregation: one row per document and term pair it contains."""
    cooccurrences = pack_occurrences(mentions(spark, folder)).pairs()
    return rename_term_columns(cooccurrences.toDF(OCCURRENCE, X, Y))


COOCCURRENCE_JOIN_SQL = sql.build_statement(
    sql.TERM_INCIDENCE,
    """SELECT occurrence AS occurrence_id, a.node AS x_node, b.node AS y_node
    FROM incidence a JOIN incidence b USING (occurrence) WHERE a.node < b.node""",
)


def pair_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Count the distinct persons per co-occurring concept pair."""
    return rename_concept_columns(
        concept_counts(spark, folder).observed().select(X, Y, "fxy")
    )


PAIR_FREQUENCY_SQL = sql.build_statement(
    sql.CONCEPT_COUNTS, "SELECT x AS x_concept_id, y AS y_concept_id, fxy FROM observed"
)


def pair_marginals(spark: SparkSession, folder: str) -> DataFrame:
    """Return all unordered term pairs with the document frequency of each term."""
    nodes = materialize(incidence.node_frequency(mentions(spark, folder)))
    pairs = generate_all_pairs(nodes, F.struct(NODE, FREQUENCY), nodes.count())
    endpoint_cols = (
        F.col(endpoint)[field] for field in (NODE, FREQUENCY) for endpoint in "xy"
    )
    return rename_term_columns(pairs.select(*endpoint_cols).toDF(X, Y, "fx", "fy"))


PAIR_MARGINALS_SQL = sql.build_statement(
    sql.TERM_COUNTS, "SELECT x AS x_node, y AS y_node, fx, fy FROM all_pairs"
)
