"""Queries that mine the co-occurrence of clinical concepts in person records."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairloom.analysis import (
    local_structure,
    quality,
    records,
    score_statistics,
    significance,
    sizing,
)
from pairloom.columns import NODE, X, Y
from pairloom.functions.encoders import BigramEncoder
from pairloom.functions.scores import (
    DEFAULT_SCORES,
    JLH_LITERAL,
    MUTUAL_INFORMATION,
    MUTUAL_INFORMATION_LITERAL,
    NGD,
    validate_score_names,
)
from pairloom.operators.cooccurrence import symmetrize_pairs, count_cooccurrence
from pairloom.operators.dictionary import build_dictionary, decode, encode
from pairloom.operators.fusion import SIMILARITY
from pairloom.operators.incidence import cast_ids_to_string, deduplicate
from pairloom.operators.pruning import ranked_top_edges, top_edges
from pairloom.operators.scoring import add_scores
from pairloom.operators.vectors import VECTOR_PARTS, node_vectors
from pairloom.plans.clinical import (
    ClinicalEdgeJob,
    mine_clinical_graph,
    roster_counts,
    top_edges_by_domain,
    with_concept_field,
)
from pairloom.plans.knowledge_graph import build_knowledge_graph
from pairloom.plans.mining import EdgeOptions
from pairloom.queries import sql
from pairloom.queries.inputs import (
    rename_concept_columns,
    create_clinical_catalog,
    cohort_counts,
    concept_counts,
    concept_facts,
)
from pairloom.sources.clinical import CONCEPT, person_incidence, read_roster_rows
from pairloom.sources.tables import Tables, create_scratch_database
from pairloom.workspace import (
    run_concurrently,
    materialize,
    new_output_path,
    write_and_read,
)


def _build_edge_job(spark: SparkSession, folder: str) -> ClinicalEdgeJob:
    database = create_clinical_catalog(spark, folder)
    path = new_output_path(spark, "clinical_edges")
    return ClinicalEdgeJob(
        Tables.in_catalog(spark, database), path, f"{database}.edges"
    )


def omop_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Save all scored concept pairs as a catalog table and export their dictionary; return the saved edges."""
    job = _build_edge_job(spark, folder)
    job.run()
    return job.edges()


OMOP_EDGES_SQL = sql.build_statement(
    sql.COHORT_SCORES,
    f"""SELECT x AS x_concept_id, y AS y_concept_id, a.number AS x_node_id, b.number AS y_node_id, {sql.SCORE_COLUMNS}
    FROM scaled JOIN nodes a ON a.node = x JOIN nodes b ON b.node = y""",
)


def omop_edges_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Stop the edge job between its two writes and resume it twice; return each concept's node IDs and edge totals."""
    job = _build_edge_job(spark, folder)
    job.export_dictionary()
    initial_dictionary = materialize(job.dictionary().toDF(CONCEPT, "first_node_id"))
    for _ in range(2):
        # Simulate a process restart: the job has no cached state and its table is missing from the catalog.
        job = replace(job, edge_table=f"{create_scratch_database(spark)}.edges")
        job.resume()

    score_names = validate_score_names(job.scores)
    endpoints = spark.table(job.edge_table).withColumn(NODE, F.explode(F.array(X, Y)))
    totals = endpoints.groupBy(NODE).agg(
        F.count("*").alias("edges"),
        *(F.sum(name).alias(f"{name}_sum") for name in score_names),
    )
    node_ids = (
        job.dictionary().toDF(CONCEPT, NODE).join(initial_dictionary, CONCEPT, "left")
    )
    return (
        node_ids.join(totals, NODE, "left")
        .fillna(0, totals.columns)
        .select(*initial_dictionary.columns, *totals.columns)
    )


OMOP_EDGES_RESUME_SQL = sql.build_statement(
    sql.COHORT_SCORES,
    "ends AS (SELECT unnest([x, y]) AS node, * FROM scaled)",
    f"""SELECT node AS concept_id, number AS first_node_id, number AS node_id, count(x) AS edges,
        {sql.format_per_score("coalesce(fsum({0}), 0) AS {0}_sum")}
    FROM nodes LEFT JOIN ends USING (node) GROUP BY node, number""",
)


def named_edge_report(spark: SparkSession, folder: str) -> DataFrame:
    """Save the edge table and dictionary; return the top 50 edges for each pair of domains, with concept names."""
    job = _build_edge_job(spark, folder)
    job.run()
    return top_edges_by_domain(
        job.edges(), Tables.in_folder(spark, folder), MUTUAL_INFORMATION.name, 50
    )


NAMED_EDGE_REPORT_SQL = sql.build_statement(
    sql.COHORT_SCORES,
    """named AS (
        SELECT node, concept_name, coalesce(domain_id, 'Unknown') AS domain
        FROM nodes LEFT JOIN concept ON concept_id = node)""",
    f"""SELECT x AS x_concept_id, y AS y_concept_id, a.concept_name AS x_name, b.concept_name AS y_name,
        least(a.domain, b.domain) AS first_domain, greatest(a.domain, b.domain) AS second_domain,
        {sql.place("first_domain, second_domain", "mutual_information", "x, y")} AS place, mutual_information
    FROM scaled JOIN named a ON a.node = x JOIN named b ON b.node = y QUALIFY place <= 50""",
)


def omop_mine_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Mine and save the concept graph with its dictionary, vectors and name embeddings; return the named edges."""
    tables = Tables.in_catalog(spark, create_clinical_catalog(spark, folder, "concept"))
    graph = mine_clinical_graph(tables, EdgeOptions(top_n=10), BigramEncoder())
    saved_graph = graph.save(new_output_path(spark, "concept_graph"))
    named_edges = with_concept_field(
        rename_concept_columns(saved_graph.edges), tables, "concept_name", "name"
    )
    return named_edges.select(
        "x_concept_id", "y_concept_id", "x_name", "y_name", SIMILARITY
    )


OMOP_MINE_GRAPH_SQL = sql.build_statement(
    sql.COHORT_SCORES,
    sql.kept(10),
    sql.fusion_ctes("kept"),
    """SELECT x AS x_concept_id, y AS y_concept_id, a.concept_name AS x_name, b.concept_name AS y_name, sim_score
    FROM fused LEFT JOIN concept a ON a.concept_id = x LEFT JOIN concept b ON b.concept_id = y""",
)


def knowledge_graph_export(spark: SparkSession, folder: str) -> DataFrame:
    """Save mined and curated concept links as one graph; return its edges, flagging those found in both sources."""
    graph = build_knowledge_graph(Tables.in_folder(spark, folder), top_n=10)
    return graph.save(new_output_path(spark, "knowledge_graph")).named_edges()


KNOWLEDGE_GRAPH_EXPORT_SQL = sql.build_statement(
    sql.COHORT_SCORES,
    sql.kept(10),
    sql.fusion_ctes("kept"),
    """stated AS (
        SELECT DISTINCT concept_id_1 AS x, relationship_id AS relation, concept_id_2 AS y FROM concept_relationship
        WHERE x <> 0 AND y <> 0)""",
    """members AS (
        WITH RECURSIVE reached(node) AS (
            SELECT node FROM nodes UNION SELECT y FROM reached JOIN stated ON x = node AND relation = 'Is a')
        FROM reached)""",
    """published AS (
        SELECT 'curated' AS origin, x, relation, y, NULL::DOUBLE AS sim_score FROM stated
        WHERE x IN (FROM members) AND y IN (FROM members)
        UNION ALL
        SELECT 'mined', x, 'Associated with', y, sim_score FROM fused JOIN observed o USING (x, y)
        WHERE o.fxy * o.n > o.fx * o.fy)""",
    """SELECT origin, x AS subject_id, relation, y AS object_id, a.concept_name AS subject_name,
        b.concept_name AS object_name, sim_score,
        count(DISTINCT origin) OVER (PARTITION BY least(x, y), greatest(x, y)) = 2 AS corroborated
    FROM published LEFT JOIN concept a ON a.concept_id = x LEFT JOIN concept b ON b.concept_id = y""",
)


def omop_incidence(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the three fact tables into (node, occurrence) rows, with both IDs cast to strings."""
    return cast_ids_to_string(deduplicate(concept_facts(spark, folder)))


OMOP_INCIDENCE_SQL = sql.build_statement(
    sql.CONCEPT_INCIDENCE,
    "SELECT node::VARCHAR AS node_id, occurrence::VARCHAR AS occurrence_id FROM incidence",
)


def cohort_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize a clinical run's size: cohort size by roster and by facts, vocabulary size, and candidate pairs."""
    tables = Tables.in_folder(spark, folder)
    return sizing.run_size_summary(person_incidence(tables), read_roster_rows(tables))


COHORT_SIZES_SQL = sql.build_statement(
    sql.CONCEPT_INCIDENCE,
    "listed AS (SELECT DISTINCT person_id FROM person WHERE person_id IS NOT NULL)",
    """SELECT (SELECT count(*) FROM listed) AS roster_size, count(DISTINCT occurrence) AS inferred_size,
        (SELECT count(*) FROM (SELECT occurrence FROM incidence EXCEPT FROM listed)) AS off_roster,
        (SELECT count(*) FROM (FROM listed EXCEPT SELECT occurrence FROM incidence)) AS without_facts,
        count(*) AS facts, count(DISTINCT node) AS nodes, nodes * (nodes - 1) // 2 AS candidate_pairs
    FROM incidence""",
)


def fact_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Split the fact rows into valid and quarantined sets, and count them by source table and validation result."""
    return quality.audit_facts(
        Tables.in_folder(spark, folder), new_output_path(spark, "fact_audit")
    )


FACT_QUALITY_AUDIT_SQL = sql.build_statement(
    sql.FACTS,
    """verdicts AS (
        SELECT source_table, record, CASE
            WHEN person_id IS NULL THEN 'null_person' WHEN node IS NULL THEN 'null_concept'
            WHEN node = 0 THEN 'unmapped'
            WHEN person_id NOT IN (SELECT person_id FROM person WHERE person_id IS NOT NULL) THEN 'off_roster'
            WHEN concept_id IS NULL THEN 'unknown_concept' WHEN domain_id <> domain THEN 'wrong_domain'
            WHEN invalid_reason IS NOT NULL THEN 'retired' ELSE 'ok' END AS verdict
        FROM fact_rows LEFT JOIN concept ON concept_id = node)""",
    """SELECT source_table, verdict, count(*) AS row_count, count(DISTINCT record) AS records,
        count(*) / sum(count(*)) OVER (PARTITION BY source_table) AS share
    FROM verdicts GROUP BY source_table, verdict""",
)


def pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the four counts underlying every score for all concept pairs, as input for custom scores."""
    return rename_concept_columns(
        roster_counts(Tables.in_folder(spark, folder)).all_pairs()
    )


PAIR_COUNTS_SQL = sql.build_statement(
    sql.COHORT_COUNTS,
    "SELECT x AS x_concept_id, y AS y_concept_id, fx, fy, fxy, n AS cohort_size FROM all_pairs",
)


def raw_pair_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the four raw (unscaled) scores for all concept pairs."""
    scored_pairs = add_scores(cohort_counts(spark, folder).all_pairs())
    return rename_concept_columns(
        scored_pairs.select(X, Y, *(score.raw_name for score in DEFAULT_SCORES))
    )


RAW_PAIR_SCORES_SQL = sql.build_statement(
    sql.COHORT_SCORES,
    f"SELECT x AS x_concept_id, y AS y_concept_id, {sql.format_per_score('{}_raw')} FROM raw",
)


def literal_pair_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the non-standard variants of mutual information and JLH, unscaled, for all concept pairs."""
    score_cols = (
        score.of().alias(score.name)
        for score in (MUTUAL_INFORMATION_LITERAL, JLH_LITERAL)
    )
    return rename_concept_columns(
        cohort_counts(spark, folder).all_pairs().select(X, Y, *score_cols)
    )


LITERAL_PAIR_SCORES_SQL = sql.build_statement(
    sql.COHORT_COUNTS,
    f"""SELECT x AS x_concept_id, y AS y_concept_id,
        {sql.sum_over_cells("if({o} > 0, {o} / n * log2({o} / ({r} + {c})), 0)")} AS mutual_information_literal,
        ((fxy - fx) / n) * (fxy / fx) AS jlh_literal
    FROM all_pairs""",
)


def top_n_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return each concept's top 5 edges by any score, with per-score ranks showing why each edge was retained."""
    return rename_concept_columns(ranked_top_edges(cohort_counts(spark, folder), 5))


TOP_N_EDGES_SQL = sql.build_statement(
    sql.COHORT_SCORES,
    sql.kept(5),
    f"SELECT x AS x_concept_id, y AS y_concept_id, {sql.SCORE_COLUMNS}, {sql.format_per_score('{}_rank')} FROM kept",
)


def symmetric_top_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each concept's top 5 neighbors by any score among all other concepts, not only those with larger IDs."""
    return rename_concept_columns(
        top_edges(cohort_counts(spark, folder), 5, symmetric=True)
    )


SYMMETRIC_TOP_NEIGHBORS_SQL = sql.build_statement(
    sql.COHORT_COUNTS,
    sql.scaled_ctes("all_both_ways"),
    sql.kept(5),
    f"SELECT x AS x_concept_id, y AS y_concept_id, {sql.SCORE_COLUMNS}, best_rank FROM kept",
)


def node_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Save a sparse score vector per concept from its top 5 edges by any score; return its size, indices and values."""
    counts = cohort_counts(spark, folder)
    edges, dictionary = run_concurrently(
        spark,
        lambda: top_edges(counts, 5),
        lambda: build_dictionary(counts.nodes, NODE),
    )
    vectors = node_vectors(
        encode(edges, dictionary, X, Y),
        counts.node_count,
        validate_score_names(DEFAULT_SCORES),
    )
    concept_vectors = decode(vectors.withColumn(CONCEPT, F.col(X)), dictionary, CONCEPT)
    saved_vectors = write_and_read(
        concept_vectors, new_output_path(spark, "concept_vectors")
    )
    return saved_vectors.select(CONCEPT, F.col(X).alias("node_number"), *VECTOR_PARTS)


NODE_FEATURE_VECTORS_SQL = sql.build_statement(
    sql.COHORT_SCORES,
    sql.kept(5),
    sql.VECTORS,
    """SELECT node AS concept_id, number AS node_number, vector_size, vector_indices, vector_values
    FROM vectors JOIN nodes USING (node)""",
)


def fusion_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the fusion model on all concept pairs and save it; return a summary with each score's loading."""
    model = score_statistics.fit_fusion_on_all_pairs(cohort_counts(spark, folder))
    model.save(spark, new_output_path(spark, "concept_fusion_model"))
    return model.summary(spark)


FUSION_MODEL_SQL = sql.build_statement(
    sql.COHORT_SCORES,
    sql.fusion_ctes("scaled"),
    """explained AS (
        SELECT sum(a.loading * v * b.loading) / sum(v) FILTER (i = j) AS share
        FROM correlations JOIN loadings a ON a.name = i JOIN loadings b ON b.name = j)""",
    """SELECT name AS score, mean AS logit_mean, deviation AS logit_stddev, coalesce(loading, 0) AS loading,
        coalesce((SELECT share FROM explained), 0) AS explained_share
    FROM spread LEFT JOIN loadings USING (name) WHERE edges > 1""",
)


def significant_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the concept pairs whose association is significant at a 5% false discovery rate over all pairs."""
    return rename_concept_columns(
        significance.significant_pairs(concept_counts(spark, folder), 0.05)
    )


def person_concept_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend for each person the top 5 related concepts that are not already in their record."""
    facts = concept_facts(spark, folder)
    frequent_pairs = symmetrize_pairs(count_cooccurrence(facts).observed(min_count=3))
    neighbors = local_structure.top_neighbors(frequent_pairs, NGD, 10)
    suggestions = local_structure.recommend_nodes(facts, neighbors, NGD.raw_name, 5)
    return rename_concept_columns(
        suggestions.withColumnRenamed("supporters", "supporting_concepts")
    )


PERSON_CONCEPT_SUGGESTIONS_SQL = sql.build_statement(
    sql.CONCEPT_COUNTS,
    f"""best AS (
        SELECT x, y, {sql.NGD} AS ngd FROM observed_both_ways WHERE fxy >= 3
        QUALIFY {sql.place("x", "ngd", "y")} <= 10)""",
    """candidates AS (
        SELECT occurrence, y AS node, sum(ngd) AS score, count(*) AS supporting_concepts
        FROM incidence JOIN best ON x = node GROUP BY occurrence, y)""",
    f"""SELECT occurrence AS person_id, node AS concept_id, score, supporting_concepts,
        {sql.place("occurrence", "score", "node")} AS place
    FROM candidates ANTI JOIN incidence USING (occurrence, node) QUALIFY place <= 5""",
)


def record_coherence(spark: SparkSession, folder: str) -> DataFrame:
    """Score the leave-one-out coherence of each person's concepts, to detect atypical or merged charts."""
    return rename_concept_columns(
        records.record_coherence(concept_facts(spark, folder)).withColumnRenamed(
            "nodes", "concepts"
        )
    )


RECORD_COHERENCE_SQL = sql.build_statement(
    sql.CONCEPT_COUNTS,
    "others AS (SELECT x, y, fx - 1 AS fx, fy - 1 AS fy, fxy - 1 AS fxy, n - 1 AS n FROM observed)",
    f"""judged AS (
        SELECT occurrence, count(*) FILTER (fxy = 0) AS sole_pairs, avg({sql.NGD}) AS coherence
        FROM incidence a JOIN incidence b USING (occurrence) JOIN others ON x = a.node AND y = b.node GROUP BY ALL)""",
    """SELECT occurrence AS person_id, count(*) AS concepts, coalesce(sole_pairs, 0) AS sole_pairs, coherence
    FROM incidence LEFT JOIN judged USING (occurrence) GROUP BY occurrence, sole_pairs, coherence""",
)


def similar_persons(spark: SparkSession, folder: str) -> DataFrame:
    """Find 10 persons with similar records for each person, without an all-pairs comparison."""
    similar_pairs = records.similar_occurrences(concept_facts(spark, folder), 10)
    return rename_concept_columns(
        similar_pairs.withColumnRenamed("shared_nodes", "shared_concepts")
    )
