"""Queries that mine term co-occurrence in documents."""

from functools import partial

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pairloom.analysis import local_structure, profiles, score_statistics, sizing
from pairloom.columns import NODE, OCCURRENCE, X, Y
from pairloom.functions.encoders import BigramEncoder
from pairloom.functions.scores import DEFAULT_SCORES, NGD, Score, validate_score_names
from pairloom.operators import dictionary, incidence
from pairloom.operators.cooccurrence import count_cooccurrence
from pairloom.operators.fusion import SIMILARITY, FusionModel
from pairloom.operators.pruning import ranked_top_edges
from pairloom.operators.scoring import score_pairs, build_unpruned_edges
from pairloom.operators.vectors import FEATURES, vector_blocks
from pairloom.plans import mining
from pairloom.queries import sql
from pairloom.queries.inputs import (
    rename_term_columns,
    is_before_cutoff,
    mentions,
    term_counts,
)
from pairloom.sources.sinks import export_dictionary, import_dictionary
from pairloom.workspace import run_concurrently, new_output_path, write_and_read

TOP_N = 5

# Both scores decrease as fy increases. For terms that never co-occur, Jaccard is always 0 and PMI is undefined.
JACCARD = Score("jaccard", lambda fx, fy, fxy, n: fxy / (fx + fy - fxy), regular=True)
POINTWISE_INFORMATION = Score(
    "pmi", lambda fx, fy, fxy, n: F.log2(fxy * n / (fx * fy)), regular=True
)
# With these two scores, a rare term's top neighbors can be other rare terms that it never co-occurs with.
SIMPLE_MATCHING = Score("matching", lambda fx, fy, fxy, n: (n - fx - fy + 2 * fxy) / n)
SMOOTHED_ODDS_RATIO = Score(
    "odds_ratio",
    lambda fx, fy, fxy, n: (fxy + 0.5)
    * (n - fx - fy + fxy + 0.5)
    / ((fx - fxy + 0.5) * (fy - fxy + 0.5)),
)


def score_term_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the four association scores for every term pair, scaled to [0, 1]."""
    return rename_term_columns(score_pairs(mentions(spark, folder)))


SCORE_TERM_PAIRS_SQL = sql.build_statement(
    sql.TERM_SCORES, f"SELECT x AS x_node, y AS y_node, {sql.SCORE_COLUMNS} FROM scaled"
)


def observed_term_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Score and scale over co-occurring term pairs only, for vocabularies too large to score every pair."""
    return rename_term_columns(
        build_unpruned_edges(
            term_counts(spark, folder), observed_only=True, keep=["fxy"]
        )
    )


OBSERVED_TERM_EDGES_SQL = sql.build_statement(
    sql.TERM_COUNTS,
    sql.scaled_ctes("observed"),
    f"SELECT x AS x_node, y AS y_node, fxy, {sql.SCORE_COLUMNS} FROM scaled",
)


def fused_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Fuse the four scores of every term pair into a single similarity score."""
    edges_df, model = score_statistics.all_edges_with_model(term_counts(spark, folder))
    return rename_term_columns(model.transform(edges_df).select(X, Y, SIMILARITY))


FUSED_SIMILARITY_SQL = sql.build_statement(
    sql.TERM_SCORES,
    sql.fusion_ctes("scaled"),
    "SELECT x AS x_node, y AS y_node, sim_score FROM fused",
)


def _mine_term_graph(spark: SparkSession, folder: str) -> mining.MinedGraph:
    return mining.mine_graph(
        mentions(spark, folder), top_n=TOP_N, encoder=BigramEncoder()
    )


def mine_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Mine and save the term graph with its dictionary, vectors and embeddings; return the saved edges."""
    return rename_term_columns(
        _mine_term_graph(spark, folder).save(new_output_path(spark, "term_graph")).edges
    )


MINE_GRAPH_SQL = sql.build_statement(
    sql.TERM_GRAPH,
    f"SELECT x AS x_node, y AS y_node, {sql.SCORE_COLUMNS}, sim_score FROM fused",
)


def mine_graph_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Run the mining job through the count stage, resume from its work folder in a new job, and return the edges."""
    mentions_df = mentions(spark, folder)
    work_folder = new_output_path(spark, "term_graph_work")
    mining.MiningJob(mentions_df, work_folder=work_folder).count()
    return rename_term_columns(
        mining.mine_graph(
            mentions_df, top_n=TOP_N, encoder=BigramEncoder(), work_folder=work_folder
        ).edges
    )


MINE_GRAPH_RESUME_SQL = MINE_GRAPH_SQL


def node_vector_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each term's unpruned score vector over all co-occurring terms, in blocks of at most 128 neighbors."""
    job = mining.MiningJob(mentions(spark, folder))
    edges_df = build_unpruned_edges(job.count(), symmetric=True, observed_only=True)
    blocks_df = vector_blocks(
        edges_df,
        job.dictionary.count(),
        validate_score_names(DEFAULT_SCORES),
        neighbors=128,
    )
    return dictionary.decode(
        blocks_df.drop(FEATURES), job.dictionary, X, skewed=False
    ).withColumnRenamed(X, NODE)


NODE_VECTOR_BLOCKS_SQL = sql.build_statement(
    sql.TERM_COUNTS,
    sql.scaled_ctes("observed_both_ways"),
    f"""SELECT x AS node_id, ((number - 1) // 128)::INTEGER AS vector_block,
        (4 * (SELECT count(*) FROM nodes))::INTEGER AS vector_size,
        flatten(list(range(4 * number - 4, 4 * number) ORDER BY number))::INTEGER[] AS vector_indices,
        flatten(list([{sql.SCORE_COLUMNS}] ORDER BY number)) AS vector_values
    FROM scaled JOIN nodes ON node = y GROUP BY x, vector_block""",
)


def mine_graph_node_features(spark: SparkSession, folder: str) -> DataFrame:
    """Save each term's encoded ID, score vector and description embedding with the graph, and read them back."""
    path = new_output_path(spark, "term_graph")
    return write_and_read(
        _mine_term_graph(spark, folder).save(path).node_features(), f"{path}/nodes"
    )


MINE_GRAPH_NODE_FEATURES_SQL = sql.build_statement(
    sql.TERM_SCORES,
    sql.kept(TOP_N),
    sql.VECTORS,
    sql.DESCRIPTIONS,
    sql.EMBEDDED,
    """SELECT node AS node_id, number AS node_number, coalesce(kept_edges, 0) AS kept_edges, vector_size,
        sqrt(list_sum([v * v FOR v IN vector_values])) AS vector_norm, vector_indices, vector_values,
        node_description, embedding
    FROM nodes LEFT JOIN vectors USING (node) LEFT JOIN embedded USING (node)""",
)


def neighborhood_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Save each term's embedding and NGD-weighted mean neighbor embedding as ML vectors; return them as arrays."""
    path = new_output_path(spark, "term_graph")
    _mine_term_graph(spark, folder).save(path)
    graph = mining.MinedGraph.load(spark, path)
    embeddings_df = write_and_read(
        graph.neighborhood_embeddings(NGD.name), f"{path}/neighborhoods"
    )
    array_columns = {
        name: F.when(F.col(name).isNotNull(), vector_to_array(F.col(name)))
        for name in embeddings_df.columns[2:]
    }
    decoded_df = graph.dictionary.toDF(NODE, mining.NUMBER).join(
        embeddings_df.withColumns(array_columns), mining.NUMBER
    )
    return decoded_df.select(NODE, *embeddings_df.columns)


NEIGHBORHOOD_EMBEDDINGS_SQL = sql.build_statement(
    sql.TERM_SCORES,
    sql.kept(TOP_N),
    sql.DESCRIPTIONS,
    sql.EMBEDDED,
    "ends AS (SELECT unnest([x, y]) AS own, unnest([y, x]) AS node, ngd FROM kept)",
    """pooled AS (
        SELECT own, j, sum(ngd * v) / sum(ngd) AS v FROM (
            SELECT own, ngd, unnest(range(64)) AS j, unnest(embedding) AS v FROM ends JOIN embedded USING (node))
        WHERE ngd > 0 GROUP BY own, j)""",
    """SELECT node AS node_id, number AS node_number, (SELECT count(*) FROM ends WHERE own = nodes.node) AS degree,
        embedding, (SELECT list(v ORDER BY j) FROM pooled WHERE own = nodes.node) AS neighbor_embedding
    FROM nodes LEFT JOIN embedded USING (node)""",
)


def edge_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Save and return the mined edges with their fused similarity and the cosine similarity of their descriptions."""
    return write_and_read(
        rename_term_columns(_mine_term_graph(spark, folder).edge_features()),
        new_output_path(spark, "edge_features"),
    )


EDGE_FEATURE_TABLE_SQL = sql.build_statement(
    sql.TERM_GRAPH,
    sql.DESCRIPTIONS,
    sql.EMBEDDED,
    """SELECT x AS x_node, y AS y_node, a.node_description AS x_description, b.node_description AS y_description,
        sim_score, if(a.length * b.length > 0, list_dot_product(a.embedding, b.embedding), NULL) AS description_cosine
    FROM fused LEFT JOIN embedded a ON a.node = x LEFT JOIN embedded b ON b.node = y""",
)


def custom_score_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Scale, prune and fuse two custom scores: Jaccard and PMI, the latter often negative or undefined."""
    options = mining.EdgeOptions(top_n=3, scores=[JACCARD, POINTWISE_INFORMATION])
    edges_df, _ = mining.mine_edges(term_counts(spark, folder), options)
    return rename_term_columns(edges_df)


CUSTOM_SCORE_GRAPH_SQL = sql.build_statement(
    sql.TERM_COUNTS,
    sql.scaled_ctes(
        "all_pairs",
        {
            "jaccard": "fxy / (fx + fy - fxy)",
            "pmi": "if(fxy * n >= fx * fy, log2(fxy * n / (fx * fy)), NULL)",
        },
    ),
    sql.kept(3, ["jaccard", "pmi"]),
    sql.fusion_ctes("kept", names=["jaccard", "pmi"]),
    "SELECT x AS x_node, y AS y_node, jaccard, pmi, sim_score FROM fused",
)


def ranked_term_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each term's neighbors that rank in the top 5 on any score, with exact ranks among all other terms."""
    return rename_term_columns(
        ranked_top_edges(term_counts(spark, folder), TOP_N, symmetric=True)
    )


RANKED_TERM_NEIGHBORS_SQL = sql.build_statement(
    sql.TERM_COUNTS,
    sql.scaled_ctes("all_both_ways"),
    sql.kept(TOP_N),
    f"SELECT x AS x_node, y AS y_node, {sql.SCORE_COLUMNS}, {sql.format_per_score('{}_rank')} FROM kept",
)


def custom_score_top_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return each term's top 3 edges, with ranks, for two custom scores that are not declared ``regular``."""
    return rename_term_columns(
        ranked_top_edges(
            term_counts(spark, folder), 3, [SIMPLE_MATCHING, SMOOTHED_ODDS_RATIO]
        )
    )


CUSTOM_SCORE_TOP_EDGES_SQL = sql.build_statement(
    sql.TERM_COUNTS,
    sql.scaled_ctes(
        "all_pairs",
        {
            "matching": "(n - fx - fy + 2 * fxy) / n",
            "odds_ratio": "(2 * fxy + 1) * (2 * (n - fx - fy + fxy) + 1) / (2 * (fx - fxy) + 1) / (2 * (fy - fxy) + 1)",
        },
    ),
    sql.kept(3, ["matching", "odds_ratio"]),
    "SELECT x AS x_node, y AS y_node, matching, odds_ratio, matching_rank, odds_ratio_rank FROM kept",
)


def edge_release_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Diff the pre-cutoff and current term graphs: added, dropped and kept edges with old and new similarity."""
    mentions_df = mentions(spark, folder)

    def build_release_edges(snapshot_df: DataFrame) -> DataFrame:
        return mining.mine_edges(
            count_cooccurrence(snapshot_df), mining.EdgeOptions(TOP_N)
        )[0]

    old_df, new_df = run_concurrently(
        spark,
        lambda: build_release_edges(mentions_df.filter(is_before_cutoff())),
        lambda: build_release_edges(mentions_df),
    )
    return rename_term_columns(mining.compare_releases(old_df, new_df))


def _release_sql(condition: str) -> str:
    count_ctes = [sql.term_incidence_cte(condition), sql.INFERRED_COHORT, sql.COUNTS]
    ctes = [
        *count_ctes,
        sql.scaled_ctes("all_pairs"),
        sql.kept(TOP_N),
        sql.fusion_ctes("kept"),
    ]
    return sql.build_statement(
        *ctes, "SELECT x AS x_node, y AS y_node, sim_score FROM fused"
    )


EDGE_RELEASE_DIFF_SQL = f"""
SELECT x_node, y_node,
    CASE WHEN a.sim_score IS NULL THEN 'added' WHEN b.sim_score IS NULL THEN 'dropped' ELSE 'kept' END AS status,
    a.sim_score AS old_sim_score, b.sim_score AS new_sim_score
FROM ({_release_sql(sql.BEFORE_CUTOFF)}) a FULL JOIN ({_release_sql("true")}) b USING (x_node, y_node)"""


def fusion_model_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Apply a saved fusion model fitted on pre-cutoff edges to current observed edges, keeping similarities comparable."""
    mentions_df = mentions(spark, folder)
    score_names = validate_score_names(DEFAULT_SCORES)
    path = new_output_path(spark, "term_fusion_model")

    def fit_and_save_baseline_model() -> None:
        counts = count_cooccurrence(mentions_df.filter(is_before_cutoff()))
        score_statistics.fit_fusion_on_all_pairs(counts, observed_only=True).save(
            spark, path
        )

    _, edges_df = run_concurrently(
        spark,
        fit_and_save_baseline_model,
        lambda: score_pairs(mentions_df, observed_only=True),
    )
    return rename_term_columns(
        FusionModel.load(spark, path)
        .transform(edges_df, keep_z=True)
        .drop(*score_names)
    )


_EARLIER_EDGES_SQL = sql.build_statement(
    sql.term_incidence_cte(sql.BEFORE_CUTOFF),
    sql.INFERRED_COHORT,
    sql.COUNTS,
    sql.scaled_ctes("observed"),
    "SELECT * FROM scaled",
)
FUSION_MODEL_APPLY_SQL = sql.build_statement(
    f"earlier AS ({_EARLIER_EDGES_SQL})",
    sql.TERM_COUNTS,
    sql.scaled_ctes("observed"),
    sql.fusion_ctes("earlier", "scaled"),
    f"""SELECT x AS x_node, y AS y_node, {sql.format_per_score("max(z) FILTER (name = '{0}') AS {0}_z")}, sim_score
    FROM z JOIN fused USING (x, y) GROUP BY ALL""",
)


def encode_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Dictionary-encode both string IDs of each mention as dense integers, keep the originals, and save the dictionaries."""
    id_columns = [NODE, OCCURRENCE]
    mentions_df = (
        mentions(spark, folder)
        .dropna(subset=id_columns)
        .withColumns({f"src_{column}": F.col(column) for column in id_columns})
    )
    encoded_df, dictionaries = dictionary.encode_ids(mentions_df, *id_columns)
    path = new_output_path(spark, "mention_dictionaries")
    run_concurrently(
        spark,
        *(
            partial(dictionaries[column].write.parquet, f"{path}/{column}")
            for column in id_columns
        ),
    )
    return encoded_df


ENCODE_IDS_SQL = """
SELECT * REPLACE (
        dense_rank() OVER (ORDER BY m.node_id) AS node_id,
        dense_rank() OVER (ORDER BY m.occurrence_id) AS occurrence_id),
    m.node_id AS src_node_id, m.occurrence_id AS src_occurrence_id
FROM term_mentions m WHERE m.node_id IS NOT NULL AND m.occurrence_id IS NOT NULL"""


def dictionary_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the dictionary of free-text term IDs as CSV and read it back."""
    path = new_output_path(spark, "term_dictionary")
    export_dictionary(dictionary.build_dictionary(mentions(spark, folder), NODE), path)
    return import_dictionary(spark, path, StringType())


DICTIONARY_CSV_EXPORT_SQL = """
SELECT node_id AS src_node_id, row_number() OVER (ORDER BY node_id) AS tgt_node_id
FROM term_mentions WHERE node_id IS NOT NULL GROUP BY node_id"""


def node_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per term with a single description and its distinct description and document counts."""
    return incidence.node_catalog(mentions(spark, folder))


NODE_CATALOG_SQL = """
SELECT node_id, min(node_description) AS node_description, count(DISTINCT node_description) AS descriptions,
    count(DISTINCT occurrence_id) AS frequency
FROM term_mentions WHERE node_id IS NOT NULL GROUP BY node_id"""


def occurrence_size_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile document size skew, showing the share of generated pairs that comes from the largest documents."""
    return sizing.occurrence_size_distribution(mentions(spark, folder))


OCCURRENCE_SIZE_PROFILE_SQL = sql.build_statement(
    sql.TERM_INCIDENCE,
    "sizes AS (SELECT occurrence, count(*) AS nodes FROM incidence GROUP BY occurrence)",
    """SELECT nodes, count(*) AS occurrences, count(*) * nodes * (nodes - 1) // 2 AS pairs,
        min(occurrence) AS example_occurrence,
        sum(pairs) OVER (ORDER BY nodes DESC) / nullif(sum(pairs) OVER (), 0) AS share_from_here
    FROM sizes GROUP BY nodes""",
)


def mutual_top_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return term pairs that are mutual top-10 neighbors by NGD, so that hubs do not dominate."""
    return rename_term_columns(
        local_structure.mutual_top_neighbors(term_counts(spark, folder), NGD, 10)
    )


MUTUAL_TOP_EDGES_SQL = sql.build_statement(
    sql.TERM_COUNTS,
    f"""best AS (
        SELECT x, y, {sql.NGD} AS ngd_raw, {sql.place("x", "ngd_raw", "y")} AS place
        FROM observed_both_ways QUALIFY place <= 10)""",
    """SELECT a.x AS x_node, a.y AS y_node, a.ngd_raw, a.place AS rank_at_x, b.place AS rank_at_y
    FROM best a JOIN best b ON a.x = b.y AND a.y = b.x WHERE a.x < a.y""",
)


def profile_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each term's 5 nearest neighbors by co-occurrence profile, which finds synonyms that never co-occur."""
    return profiles.similar_profiles(term_counts(spark, folder), 5)


PROFILE_NEIGHBORS_SQL = sql.build_statement(
    sql.TERM_COUNTS,
    f"entries AS (SELECT x, y, {sql.NGD} AS v FROM observed_both_ways)",
    "unit AS (SELECT x, y, v / sqrt(sum(v * v) OVER (PARTITION BY x)) AS v FROM entries WHERE v > 0)",
    """cosines AS (
        SELECT a.x, b.x AS y, sum(a.v * b.v) AS cosine FROM unit a JOIN unit b ON a.y = b.y AND a.x <> b.x
        GROUP BY a.x, b.x)""",
    f"""SELECT x AS node_id, y AS neighbor_id, cosine, coalesce(fxy, 0) AS fxy, {sql.place("x", "cosine", "y")} AS place
    FROM cosines LEFT JOIN joint USING (x, y) QUALIFY place <= 5""",
)


def score_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Measure pairwise correlation and top-edge overlap of the four scores, to help choose which are worth computing."""
    return score_statistics.agreement(term_counts(spark, folder), TOP_N)


SCORE_AGREEMENT_SQL = sql.build_statement(
    sql.TERM_SCORES,
    f"""long AS (SELECT x, y, unnest([{sql.format_per_score("'{}'")}]) AS name, unnest([{sql.SCORE_COLUMNS}]) AS v FROM scaled)""",
    f"""ranks AS (
        SELECT *, {sql.place("name, x", "v", "y")} <= {TOP_N} AS is_top,
            rank() OVER (PARTITION BY name ORDER BY round(v, 9))
                + (count(*) OVER (PARTITION BY name, round(v, 9)) - 1) / 2 AS mean_rank
        FROM long)""",
    f"""couples AS (
        SELECT *, unnest([{sql.format_per_score("'{}'")}]) AS second_score
        FROM (SELECT unnest([{sql.format_per_score("'{}'")}]) AS first_score))""",
    """measures AS (
        SELECT a.name AS first_score, b.name AS second_score, nullif(corr(a.v, b.v), 'nan') AS pearson,
            nullif(corr(a.mean_rank, b.mean_rank), 'nan') AS spearman, count(*) FILTER (a.is_top AND b.is_top) AS shared
        FROM ranks a JOIN ranks b USING (x, y) GROUP BY ALL)""",
    """SELECT first_score, second_score, pearson, spearman, coalesce(shared, 0) AS shared_top_edges
    FROM couples LEFT JOIN measures USING (first_score, second_score) WHERE first_score < second_score""",
)
