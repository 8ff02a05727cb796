"""Queries that build stored results from the initial loads, then update them incrementally with later loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairloom.columns import COHORT, NODE, X, Y
from pairloom.functions.encoders import BigramEncoder
from pairloom.incremental.corrections import RECORD_FIELDS, CorrectedCounts
from pairloom.incremental.counts import StoredCounts
from pairloom.incremental.embeddings import StoredEmbeddings, latest_descriptions
from pairloom.incremental.registry import NodeRegistry
from pairloom.queries import sql
from pairloom.queries.inputs import rename_concept_columns, is_before_cutoff, mentions
from pairloom.sources.clinical import LOADED_AT, read_fact_rows, person_incidence
from pairloom.sources.tables import Tables
from pairloom.workspace import materialize, new_output_path


def pair_counts_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge loads into the concept pair counts one year at a time, and return the final and initial counts."""
    facts = person_incidence(Tables.in_folder(spark, folder), LOADED_AT)
    store = StoredCounts(spark, new_output_path(spark, "pair_counts"))
    store.merge(facts.filter(is_before_cutoff()))
    initial = materialize(store.pairs().withColumnRenamed("fxy", "fxy_before"))

    years = sorted(
        year
        for (year,) in facts.filter(~is_before_cutoff())
        .select(F.year(LOADED_AT))
        .distinct()
        .collect()
    )
    # Merge the last load twice to simulate a scheduler retrying a job that already succeeded.
    for year in years + years[-1:]:
        store.merge(
            facts.filter(
                (F.col(LOADED_AT) >= f"{year}-01-01")
                & (F.col(LOADED_AT) < f"{year + 1}-01-01")
            )
        )
    return rename_concept_columns(
        store.counts()
        .observed()
        .drop(COHORT)
        .join(initial, [X, Y], "left")
        .fillna({"fxy_before": 0})
    )


PAIR_COUNTS_MERGE_SQL = sql.build_statement(
    sql.CONCEPT_COUNTS,
    f"early AS (SELECT DISTINCT person_id, node FROM facts WHERE {sql.BEFORE_CUTOFF})",
    """early_pairs AS (
        SELECT a.node AS x, b.node AS y, count(*) AS persons
        FROM early a JOIN early b USING (person_id) GROUP BY ALL)""",
    """SELECT x AS x_concept_id, y AS y_concept_id, fx, fy, fxy, coalesce(persons, 0) AS fxy_before
    FROM observed LEFT JOIN early_pairs USING (x, y)""",
)


def corrected_facts_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert new and corrected records into the stored facts and counts; return persons gained and lost per pair."""
    records = read_fact_rows(Tables.in_folder(spark, folder), *RECORD_FIELDS)
    store = CorrectedCounts(spark, new_output_path(spark, "corrected_records"))
    store.merge(records.filter(is_before_cutoff()))
    return rename_concept_columns(
        store.merge_and_report(records.filter(~is_before_cutoff()))
    )


CORRECTED_FACTS_UPSERT_SQL = sql.build_statement(
    sql.FACTS,
    f"versions AS (SELECT *, unnest(if({sql.BEFORE_CUTOFF}, ['before', 'after'], ['after'])) AS state FROM fact_rows)",
    """held AS (
        SELECT DISTINCT state, person_id, node FROM versions
        QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY state, source_table, record))""",
    """support AS (
        SELECT a.node AS x, b.node AS y, person_id, bool_or(state = 'before') AS had, bool_or(state = 'after') AS has
        FROM held a JOIN held b USING (state, person_id) WHERE a.node < b.node AND a.node <> 0 AND b.node <> 0
        GROUP BY ALL)""",
    """SELECT x AS x_concept_id, y AS y_concept_id, count(*) FILTER (had) AS fxy_before,
        count(*) FILTER (has) AS fxy_after, count(*) FILTER (has AND NOT had) AS persons_gained,
        count(*) FILTER (had AND NOT has) AS persons_lost
    FROM support GROUP BY x, y""",
)


def dictionary_extend(spark: SparkSession, folder: str) -> DataFrame:
    """Add new terms to a saved dictionary, and return each term's numeric id before and after the update."""
    mentions_df = mentions(spark, folder)
    path = new_output_path(spark, "term_registry")
    NodeRegistry(spark, path).extend(mentions_df.filter(is_before_cutoff()))
    registry = NodeRegistry(spark, path)
    initial_ids = registry.dictionary().toDF(NODE, "old_number")
    registry.extend(mentions_df.filter(~is_before_cutoff()))
    joined_ids = (
        registry.dictionary().toDF(NODE, "node_number").join(initial_ids, NODE, "left")
    )
    return joined_ids.select(
        NODE, F.col("old_number").isNull().alias("is_new"), "old_number", "node_number"
    )


DICTIONARY_EXTEND_SQL = sql.build_statement(
    f"""numbered AS (
        SELECT node_id, NOT bool_or({sql.BEFORE_CUTOFF}) AS is_new,
            row_number() OVER (ORDER BY is_new, node_id) AS node_number
        FROM term_mentions WHERE node_id IS NOT NULL GROUP BY node_id)""",
    "SELECT node_id, is_new, if(is_new, NULL, node_number) AS old_number, node_number FROM numbered",
)


def embeddings_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh a stored embedding table, encoding only new and changed descriptions, and return the result."""
    mentions_df = mentions(spark, folder)
    store = StoredEmbeddings(
        spark, new_output_path(spark, "term_embeddings"), BigramEncoder()
    )
    store.refresh(
        latest_descriptions(mentions_df.filter(is_before_cutoff()), LOADED_AT)
    )
    return store.refresh(latest_descriptions(mentions_df, LOADED_AT))


EMBEDDINGS_REFRESH_SQL = sql.build_statement(
    f"""descriptions AS (
        SELECT node_id AS node,
            first(m.node_description ORDER BY loaded_at DESC, m.node_description) AS node_description,
            first(m.node_description ORDER BY loaded_at DESC, m.node_description) FILTER ({sql.BEFORE_CUTOFF}) AS stored
        FROM term_mentions m WHERE node_id IS NOT NULL AND m.node_description IS NOT NULL GROUP BY node_id)""",
    sql.EMBEDDED,
    """SELECT node AS node_id, node_description,
        CASE WHEN stored IS NULL THEN 'inserted' WHEN stored <> node_description THEN 'updated' ELSE 'unchanged' END
            AS status,
        embedding
    FROM descriptions JOIN embedded USING (node, node_description)""",
)
