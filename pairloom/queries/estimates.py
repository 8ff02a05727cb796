"""Queries that avoid counting every pair by using frequent itemsets, sketches and sampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairloom.analysis import itemsets, score_statistics, sketches
from pairloom.columns import NODE
from pairloom.queries import sql
from pairloom.queries.inputs import (
    rename_concept_columns,
    rename_term_columns,
    cohort_counts,
    concept_facts,
    mentions,
)
from pairloom.sources.clinical import DATE, dated_incidence
from pairloom.sources.tables import Tables
from pairloom.workspace import new_output_path, write_and_read


def frequent_concept_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Mine frequent concept itemsets with a minimum support of both five persons and 2% of the cohort."""
    frequent_sets = itemsets.frequent_itemsets(
        concept_facts(spark, folder), share=0.02, min_count=5
    )
    return frequent_sets.withColumnsRenamed(
        {"nodes": "concept_ids", "occurrences": "persons"}
    )


_SETS_SQL = f"""{sql.CONCEPT_COUNTS},
shares AS (SELECT node, occurrence, (SELECT n FROM cohort) AS n, f FROM incidence JOIN nodes USING (node)),
held(ids, occurrence, persons, by_chance) AS (
    SELECT [node], occurrence, f, f::DOUBLE FROM shares
    UNION ALL
    SELECT list_append(ids, node), occurrence, count(*) OVER (PARTITION BY ids, node) AS holders, by_chance * f / n
    FROM held JOIN shares USING (occurrence) WHERE node > ids[-1] QUALIFY holders >= 5 AND 50 * holders >= n
),
sets AS (SELECT DISTINCT ids, persons, by_chance FROM held)"""

FREQUENT_CONCEPT_SETS_SQL = sql.build_statement(
    _SETS_SQL,
    """SELECT ids AS concept_ids, len(ids)::INTEGER AS set_size, persons, persons / by_chance AS lift
    FROM sets WHERE len(ids) > 1""",
)


def concept_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Mine association rules with at least 90% confidence from frequent concept itemsets, to detect gaps in records."""
    rules = itemsets.association_rules(
        concept_facts(spark, folder), share=0.02, min_confidence=0.9, min_count=5
    )
    return rename_concept_columns(
        rules.withColumnsRenamed(
            {"given": "given_concept_ids", "occurrences": "persons"}
        )
    )


CONCEPT_RULES_SQL = sql.build_statement(
    _SETS_SQL,
    "conclusions AS (SELECT ids, persons, unnest(ids) AS node FROM sets)",
    """SELECT sets.ids AS given_concept_ids, node AS concept_id, c.persons, c.persons / sets.persons AS confidence,
        confidence * (SELECT n FROM cohort) / f AS lift
    FROM conclusions c JOIN nodes USING (node) JOIN sets ON sets.ids = [id FOR id IN c.ids IF id <> node]
    WHERE confidence >= 0.9""",
)


def approx_frequent_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the term pairs that appear in at least 1% of documents.

    Terms below that support are pruned before pairing, and the resulting counts are exact.
    """
    pairs = itemsets.frequent_pairs(mentions(spark, folder), share=0.01)
    return rename_term_columns(pairs.withColumnRenamed("fxy", "fxy_estimate"))


APPROX_FREQUENT_PAIRS_SQL = sql.build_statement(
    sql.TERM_COUNTS,
    "SELECT x AS x_node, y AS y_node, fxy AS fxy_estimate FROM observed WHERE 100 * fxy >= n",
)


def approx_concept_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct persons per concept, by year and overall, from one stored sketch per concept and year."""
    facts = dated_incidence(Tables.in_folder(spark, folder)).withColumn(
        "year", F.year(DATE)
    )
    yearly_sketches = write_and_read(
        sketches.occurrence_sketches(facts, ["year"]),
        new_output_path(spark, "concept_sketches"),
    )
    period_sketches = yearly_sketches.withColumn(
        "period", F.explode(F.array(F.col("year").cast("string"), F.lit("all")))
    )
    return rename_concept_columns(
        sketches.estimate_frequency(period_sketches, ["period"]).toDF(
            NODE, "period", "persons_estimate"
        )
    )


def approx_overlapping_concepts(spark: SparkSession, folder: str) -> DataFrame:
    """Find concept pairs whose sets of persons largely overlap.

    The 0.32 threshold allows for estimation error when separating overlaps of 0.2 from overlaps of 0.4.
    """
    return rename_concept_columns(
        sketches.overlapping_nodes(
            concept_facts(spark, folder), min_overlap=0.32, min_frequency=5
        )
    )


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of each score over co-occurring concept pairs, to help choose pruning thresholds."""
    return score_statistics.score_quantiles(
        cohort_counts(spark, folder), [10, 25, 50, 75, 90, 95, 99]
    )


def sampled_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the concept pair counts on a 10% sample of persons, and save the sampled person IDs."""
    sample = sketches.sample_pairs(concept_facts(spark, folder), one_in=10)
    rename_concept_columns(sample.occurrences).write.parquet(
        new_output_path(spark, "sampled_persons")
    )
    return rename_concept_columns(sample.pairs)
