"""Queries that help curators review mined edges for inclusion in a knowledge graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairloom.analysis import treatments, validation
from pairloom.columns import COUNTS, X, Y
from pairloom.functions.scores import DEFAULT_SCORES, NGD
from pairloom.operators.pruning import top_edges
from pairloom.plans.release import CountRelease
from pairloom.queries import sql
from pairloom.queries.inputs import (
    rename_concept_columns,
    rename_term_columns,
    concept_counts,
    concept_facts,
    mentions,
    term_counts,
)
from pairloom.sources.counts import load_counts, save_counts
from pairloom.sources.tables import Tables
from pairloom.workspace import materialize, new_output_path


def edge_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Return up to three documents containing both terms of each mined edge, for curator review."""
    edges = materialize(top_edges(term_counts(spark, folder), 5))
    return rename_term_columns(
        validation.sample_edge_evidence(edges, mentions(spark, folder), 3)
    )


EDGE_EVIDENCE_SQL = sql.build_statement(
    sql.TERM_SCORES,
    sql.kept(5),
    """SELECT x AS x_node, y AS y_node, a.occurrence AS occurrence_id,
        row_number() OVER (PARTITION BY x, y ORDER BY a.occurrence) AS place
    FROM kept JOIN incidence a ON a.node = x JOIN incidence b ON b.node = y AND b.occurrence = a.occurrence
    QUALIFY place <= 3""",
)


def edge_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Return each concept's top ten neighbors by NGD and how many of five leave-one-fold-out runs retain each."""
    return rename_concept_columns(
        validation.neighbor_stability(concept_facts(spark, folder), NGD, n=10, folds=5)
    )


EDGE_STABILITY_SQL = sql.build_statement(
    sql.FACTS,
    """incidence AS (
        SELECT DISTINCT part, node, person_id AS occurrence FROM (SELECT *, unnest(range(-1, 5)) AS part FROM facts)
        WHERE ('0x' || md5(person_id::VARCHAR)[:8])::BIGINT % 5 <> part)""",
    "cohort AS (SELECT part, count(DISTINCT occurrence) AS n FROM incidence GROUP BY part)",
    sql.COUNTS_BY_PART,
    f"""directed AS (SELECT part, unnest([x, y]) AS a, unnest([y, x]) AS b, {sql.NGD} AS ngd FROM observed)""",
    f"""best AS (SELECT *, {sql.place("part, a", "ngd", "b")} AS position FROM directed QUALIFY position <= 10)""",
    """SELECT a AS x_concept_id, b AS y_concept_id, max(ngd) FILTER (part < 0) AS ngd_raw,
        max(position) FILTER (part < 0) AS place, count(*) FILTER (part >= 0) AS recounts_kept
    FROM best GROUP BY a, b HAVING place IS NOT NULL""",
)


def curated_link_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each score's precision at 1, 5 and 10 for ranking the conditions a drug is known to treat."""
    pairs = treatments.drug_condition_pairs(Tables.in_folder(spark, folder))
    return validation.precision_by_score(pairs, DEFAULT_SCORES, [1, 5, 10])


CURATED_LINK_PRECISION_SQL = sql.build_statement(
    sql.CONCEPT_COUNTS,
    sql.scaled_ctes("observed_both_ways"),
    """labeled AS (
        SELECT raw.*, (x, y, 'May treat') IN (FROM concept_relationship) AS label
        FROM raw JOIN concept a ON a.concept_id = x JOIN concept b ON b.concept_id = y
        WHERE a.domain_id = 'Drug' AND b.domain_id = 'Condition')""",
    f"""long AS (
        SELECT x, y, label, unnest([{sql.format_per_score("'{}'")}]) AS score, unnest([{sql.format_per_score("{}_raw")}]) AS v
        FROM labeled WHERE x IN (SELECT x FROM labeled WHERE label))""",
    f"""placed AS (SELECT *, {sql.place("score, x", "v", "y")} AS place, unnest([1, 5, 10]) AS depth FROM long)""",
    """SELECT score, depth, count(*) AS edges, count(*) FILTER (label) AS curated, curated / edges AS precision
    FROM placed WHERE place <= depth GROUP BY score, depth""",
)


def curated_link_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Save the concept counts for reuse, then look up each curated pair whose concepts both appear in the data."""
    path = new_output_path(spark, "concept_counts")
    endpoint_cols = ["concept_id_1", "concept_id_2"]
    save_counts(concept_counts(spark, folder), path)
    links = Tables.in_folder(spark, folder).read("concept_relationship", *endpoint_cols)
    pairs = (
        links.select(F.least(*endpoint_cols), F.greatest(*endpoint_cols))
        .toDF(X, Y)
        .filter(F.col(X) < F.col(Y))
        .distinct()
    )
    return rename_concept_columns(
        load_counts(spark, path).look_up(pairs).dropna(subset=COUNTS)
    )


CURATED_LINK_COUNTS_SQL = sql.build_statement(
    sql.CONCEPT_COUNTS,
    """SELECT x AS x_concept_id, y AS y_concept_id, fx, fy, fxy, n AS cohort_size FROM all_pairs
    SEMI JOIN concept_relationship
        ON x = least(concept_id_1, concept_id_2) AND y = greatest(concept_id_1, concept_id_2)""",
)


def shareable_count_release(
    spark: SparkSession, folder: str, seed: int | str | None = None
) -> DataFrame:
    """Save the concept counts with small counts suppressed and noise added to the rest; return the published pairs.

    Set a secret ``seed``, either as an argument or via ``spark.pairloom.release.secret``, before sharing a release.
    """
    seed = (
        spark.conf.get("spark.pairloom.release.secret", "0") if seed is None else seed
    )
    release = CountRelease.of(concept_counts(spark, folder), seed, max_withheld=10)
    return rename_concept_columns(
        release.save(new_output_path(spark, "count_release")).pair_counts()
    )
