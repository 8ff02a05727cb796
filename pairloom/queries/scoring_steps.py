"""One query for each step of the scoring pipeline, from term pair counts to fused similarity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairloom.analysis.score_statistics import all_edges_with_model
from pairloom.columns import X, Y
from pairloom.functions.scores import (
    CHI_SQUARED,
    DEFAULT_SCORES,
    JLH,
    MUTUAL_INFORMATION,
    NGD,
    Score,
    validate_score_names,
)
from pairloom.operators import fusion, scoring
from pairloom.operators.cooccurrence import count_cooccurrence
from pairloom.operators.pruning import top_edges
from pairloom.operators.ranking import rank_neighbors
from pairloom.queries import sql
from pairloom.queries.inputs import (
    rename_concept_columns,
    rename_term_columns,
    concept_facts,
    is_before_cutoff,
    mentions,
    term_counts,
)
from pairloom.sources.clinical import roster_size
from pairloom.sources.sinks import save_table
from pairloom.sources.tables import Tables, create_scratch_database

NAMES = validate_score_names(DEFAULT_SCORES)
OCHIAI = Score("ochiai", lambda fx, fy, fxy, n: fxy / F.sqrt(fx * fy))


def _raw(spark: SparkSession, folder: str, score: Score) -> DataFrame:
    return rename_term_columns(
        scoring.add_scores(term_counts(spark, folder).all_pairs(), [score]).select(
            X, Y, score.raw_name
        )
    )


def _scored_term_edges(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.score_pairs(mentions(spark, folder))


def _per_pair_sql(columns: str, source: str = "scaled", *steps: str) -> str:
    return sql.build_statement(
        sql.TERM_SCORES,
        *steps,
        f"SELECT x AS x_node, y AS y_node, {columns} FROM {source}",
    )


def score_chi_squared(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the chi-squared statistic for each term pair."""
    return _raw(spark, folder, CHI_SQUARED)


SCORE_CHI_SQUARED_SQL = _per_pair_sql("chi_squared_raw")


def score_mutual_information(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mutual information of each term pair, in bits."""
    return _raw(spark, folder, MUTUAL_INFORMATION)


SCORE_MUTUAL_INFORMATION_SQL = _per_pair_sql("mutual_information_raw")


def score_ngd(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each term pair's similarity based on normalized Google distance (NGD)."""
    return _raw(spark, folder, NGD)


SCORE_NGD_SQL = _per_pair_sql("ngd_raw")


def score_jlh(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each pair's JLH score: how overrepresented the first term is in documents containing the second."""
    return _raw(spark, folder, JLH)


SCORE_JLH_SQL = _per_pair_sql("jlh_raw")


def custom_heuristic(spark: SparkSession, folder: str) -> DataFrame:
    """Score each term pair with a custom score, the Ochiai coefficient, scaled like the built-in scores."""
    return rename_term_columns(
        scoring.score_pairs(mentions(spark, folder), scores=[OCHIAI])
    )


CUSTOM_HEURISTIC_SQL = sql.build_statement(
    sql.TERM_COUNTS,
    sql.scaled_ctes("all_pairs", {"ochiai": "fxy / sqrt(fx * fy)"}),
    "SELECT x AS x_node, y AS y_node, ochiai FROM scaled",
)


def score_log_max(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each score's scaling divisor: the maximum ``ln(1 + raw)`` over all term pairs."""
    return scoring.aggregate_log_maxima(
        scoring.add_scores(scoring.build_count_profiles(term_counts(spark, folder)))
    )


SCORE_LOG_MAX_SQL = sql.build_statement(
    sql.TERM_SCORES,
    f"SELECT {sql.format_per_score('max(ln(1 + {0}_raw)) AS {0}_log_max')} FROM raw",
)


def scale_log_max(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw and scaled scores for each term pair."""
    counts = term_counts(spark, folder)
    maxima = scoring.aggregate_log_maxima(
        scoring.add_scores(scoring.build_count_profiles(counts))
    ).first()
    scaled_df = scoring.scale_scores(
        scoring.add_scores(counts.all_pairs()), maxima=maxima
    )
    return rename_term_columns(
        scaled_df.select(X, Y, *(score.raw_name for score in DEFAULT_SCORES), *NAMES)
    )


SCALE_LOG_MAX_SQL = _per_pair_sql(
    f"{sql.format_per_score('{}_raw')}, {sql.SCORE_COLUMNS}"
)


def score_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Score and scale all concept pairs with an explicit cohort size, taken from the person table."""
    return rename_concept_columns(
        scoring.score_pairs(
            concept_facts(spark, folder), roster_size(Tables.in_folder(spark, folder))
        )
    )


SCORE_PAIRS_SQL = sql.build_statement(
    sql.COHORT_SCORES,
    f"SELECT x AS x_concept_id, y AS y_concept_id, {sql.SCORE_COLUMNS} FROM scaled",
)


def edge_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Return co-occurring term pairs as an edge table with node IDs and scaled scores, without counts."""
    return scoring.score_pairs(mentions(spark, folder), observed_only=True)


EDGE_PROJECTION_SQL = sql.build_statement(
    sql.TERM_COUNTS,
    sql.scaled_ctes("observed"),
    f"SELECT x AS x_node_id, y AS y_node_id, {sql.SCORE_COLUMNS} FROM scaled",
)


def edge_table_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Save ``edge_projection`` as a managed catalog table and read it back."""
    table_name = f"{create_scratch_database(spark)}.edges"
    save_table(edge_projection(spark, folder), table_name)
    return spark.table(table_name)


EDGE_TABLE_SINK_SQL = EDGE_PROJECTION_SQL


def edge_table_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Save the pre-cutoff top edges as a table, overwrite it with the current top edges, and read it back."""
    mentions_df = mentions(spark, folder)
    table_name = f"{create_scratch_database(spark)}.edges"
    for snapshot_df in (mentions_df.filter(is_before_cutoff()), mentions_df):
        save_table(
            top_edges(count_cooccurrence(snapshot_df), 5, observed_only=True),
            table_name,
            mode="overwrite",
        )
    return spark.table(table_name)


EDGE_TABLE_REPLACE_SQL = sql.build_statement(
    sql.TERM_COUNTS,
    sql.scaled_ctes("observed"),
    sql.kept(5),
    f"SELECT x AS x_node_id, y AS y_node_id, {sql.SCORE_COLUMNS}, best_rank FROM kept",
)


def neighbor_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank term pairs by each score, partitioned by the first term."""
    return rename_term_columns(
        rank_neighbors(_scored_term_edges(spark, folder), NAMES).drop(*NAMES)
    )


NEIGHBOR_RANK_SQL = _per_pair_sql(
    sql.format_per_score("{}_rank"), "ranked", sql.kept(1)
)


def scale_logit(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each term pair's scaled scores to clipped logits."""
    return rename_term_columns(
        fusion.add_logits(_scored_term_edges(spark, folder), NAMES).drop(*NAMES)
    )


_LOGIT_SQL = "ln(least(greatest({0}, 1e-6), 1 - 1e-6) / (1 - least(greatest({0}, 1e-6), 1 - 1e-6)))"

SCALE_LOGIT_SQL = _per_pair_sql(sql.format_per_score(_LOGIT_SQL + " AS {0}_logit"))


def feature_assemble(spark: SparkSession, folder: str) -> DataFrame:
    """Assemble each term pair's logits into a feature vector, in score order."""
    return rename_term_columns(
        _scored_term_edges(spark, folder).select(
            X, Y, F.array(*fusion.logit_columns(NAMES)).alias("features")
        )
    )


FEATURE_ASSEMBLE_SQL = _per_pair_sql(
    f"[{sql.format_per_score(_LOGIT_SQL)}] AS features"
)


def feature_standardize(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize each score's logits across term pairs to mean 0 and sample standard deviation 1."""
    edges_df, model = all_edges_with_model(term_counts(spark, folder))
    return rename_term_columns(model.standardize(edges_df).drop(*NAMES))


_Z_SQL = sql.format_per_score("max(z) FILTER (name = '{0}') AS {0}_z")

FEATURE_STANDARDIZE_SQL = _per_pair_sql(
    _Z_SQL, "z GROUP BY ALL", sql.fusion_ctes("scaled")
)


def pca_component(spark: SparkSession, folder: str) -> DataFrame:
    """Project the standardized logits of each ``edge_projection`` row onto the first principal component."""
    edges_df, model = all_edges_with_model(
        term_counts(spark, folder), observed_only=True
    )
    return rename_term_columns(model.transform(edges_df).drop(*NAMES))


PCA_COMPONENT_SQL = sql.build_statement(
    sql.TERM_COUNTS,
    sql.scaled_ctes("observed"),
    sql.fusion_ctes("scaled"),
    "SELECT x AS x_node, y AS y_node, sim_score FROM fused",
)
