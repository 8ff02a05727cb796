"""Queries that backfill a streaming job from stored tables in several batches and return its final stored result."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairloom.columns import NODE
from pairloom.incremental.episodes import NODES
from pairloom.queries import sql
from pairloom.queries.inputs import rename_concept_columns, rename_term_columns
from pairloom.sources.clinical import FACT_TABLES, LOADED_AT, roster_size
from pairloom.sources.tables import Tables
from pairloom.streaming import jobs
from pairloom.streaming.backfill import backfill
from pairloom.streaming.jobs import Result, StreamingJob
from pairloom.streaming.sources import MENTIONS
from pairloom.workspace import new_scratch_path


def _backfill_mentions(
    job: Callable[[Tables, str], StreamingJob[Result]], spark: SparkSession, folder: str
) -> Result:
    return backfill(
        job,
        Tables.in_folder(spark, folder),
        [MENTIONS],
        new_scratch_path(spark, "stream"),
    )


def _backfill_facts(
    job: Callable[[Tables, str], StreamingJob[Result]], spark: SparkSession, folder: str
) -> Result:
    table_names = [table.name for table in FACT_TABLES]
    return backfill(
        job,
        Tables.in_folder(spark, folder),
        table_names,
        new_scratch_path(spark, "stream"),
    )


def stream_node_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally compute exact document and mention counts per term from the mention stream."""
    return _backfill_mentions(jobs.node_frequency_job, spark, folder).nodes()


STREAM_NODE_FREQUENCY_SQL = """
SELECT node_id, count(DISTINCT occurrence_id) AS frequency, count(*) AS mentions, max(noted_at) AS last_noted_at
FROM term_mentions WHERE node_id IS NOT NULL AND occurrence_id IS NOT NULL GROUP BY node_id"""


def stream_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally compute term pair counts from the mention stream."""
    return rename_term_columns(
        _backfill_mentions(jobs.pair_count_job, spark, folder).pairs()
    )


STREAM_PAIR_COUNTS_SQL = sql.build_statement(
    sql.TERM_COUNTS, "SELECT x AS x_node, y AS y_node, fxy FROM observed"
)


def stream_monthly_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Count term pairs per event-time month, updating past months when mentions arrive late."""
    return rename_term_columns(
        _backfill_mentions(jobs.monthly_pair_job, spark, folder).pairs()
    )


STREAM_MONTHLY_PAIRS_SQL = sql.build_statement(
    """monthly AS (
        SELECT DISTINCT date_trunc('month', noted_at)::DATE AS month_start, occurrence_id, node_id
        FROM term_mentions)""",
    """SELECT month_start, a.node_id AS x_node, b.node_id AS y_node, count(*) AS fxy
    FROM monthly a JOIN monthly b USING (month_start, occurrence_id) WHERE a.node_id < b.node_id GROUP BY ALL""",
)


def stream_node_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stable surrogate key assigned to each streamed term, with its encoded row count and first load time."""
    registry = _backfill_mentions(jobs.node_registry_job, spark, folder)
    grouped_by_key = registry.encoded().groupBy(F.col(NODE).alias("node_number"))
    stats_df = grouped_by_key.agg(
        F.count("*").alias("encoded_rows"), F.min(LOADED_AT).alias("first_loaded_at")
    )
    dictionary_df = registry.dictionary().toDF(NODE, "node_number")
    return dictionary_df.join(stats_df, "node_number", "left").select(
        NODE, *stats_df.columns
    )


def stream_omop_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally score co-occurring concept pairs from the three fact streams, using a fixed cohort size."""
    job = partial(
        jobs.clinical_edge_job, cohort_size=roster_size(Tables.in_folder(spark, folder))
    )
    return rename_concept_columns(_backfill_facts(job, spark, folder).edges())


STREAM_OMOP_EDGES_SQL = sql.build_statement(
    sql.COHORT_COUNTS,
    sql.scaled_ctes("observed"),
    f"SELECT x AS x_concept_id, y AS y_concept_id, {sql.SCORE_COLUMNS} FROM scaled",
)


def stream_care_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally sessionize each person's facts into care episodes, splitting on gaps longer than 30 days."""
    episodes_df = _backfill_facts(jobs.care_episode_job, spark, folder).episodes()
    return rename_concept_columns(episodes_df.withColumnRenamed(NODES, "concept_ids"))


STREAM_CARE_EPISODES_SQL = sql.build_statement(
    sql.FACTS,
    """steps AS (
        SELECT person_id, day, node, day - lag(day) OVER (PARTITION BY person_id ORDER BY day) AS gap
        FROM facts WHERE day IS NOT NULL)""",
    """numbered AS (
        SELECT *, count(*) FILTER (gap > 30) OVER (PARTITION BY person_id ORDER BY day) AS episode FROM steps)""",
    """SELECT person_id, min(day) AS first_date, max(day) AS last_date, list_sort(list(DISTINCT node)) AS concept_ids
    FROM numbered GROUP BY person_id, episode""",
)
