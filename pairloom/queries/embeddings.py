"""Queries for term description embeddings and nearest-neighbor search."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairloom.analysis.vector_index import approximate_neighbors
from pairloom.columns import DESCRIPTION, EMBEDDING, NEIGHBOR, NODE
from pairloom.functions.encoders import BigramEncoder
from pairloom.operators.embeddings import embed_descriptions, pool_embeddings
from pairloom.operators.incidence import node_descriptions, vocabulary
from pairloom.operators.lookup import lookup
from pairloom.operators.neighbors import nearest_neighbors
from pairloom.operators.ranking import PLACE
from pairloom.plans.clinical import lookup_concept_names
from pairloom.queries import sql
from pairloom.queries.inputs import rename_concept_columns, is_before_cutoff, mentions
from pairloom.sources.clinical import person_incidence
from pairloom.sources.replies import TEXT_HASH, RecordedEncoder, text_hash
from pairloom.sources.tables import Tables
from pairloom.workspace import materialize, new_output_path

ENCODER = BigramEncoder()


def description_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the description and its embedding for each term that has a description."""
    return embed_descriptions(node_descriptions(mentions(spark, folder)), ENCODER)


DESCRIPTION_EMBEDDINGS_SQL = sql.build_statement(
    sql.DESCRIPTIONS,
    sql.EMBEDDED,
    "SELECT node AS node_id, node_description, embedding FROM embedded",
)


def node_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embed the name of every concept recorded for at least one person, saving the encoder responses."""
    tables = Tables.in_folder(spark, folder)
    names = lookup_concept_names(tables, vocabulary(person_incidence(tables)))
    embedded = embed_descriptions(
        names, ENCODER, reply_folder=new_output_path(spark, "concept_name_replies")
    )
    return rename_concept_columns(embedded.select(NODE, EMBEDDING))


NODE_EMBEDDINGS_SQL = sql.build_statement(
    sql.FACTS,
    """descriptions AS (
        SELECT concept_id AS node, concept_name AS node_description FROM concept
        WHERE concept_id IN (SELECT node FROM facts))""",
    sql.EMBEDDED,
    "SELECT node AS concept_id, embedding FROM embedded",
)


def wording_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embed every distinct description of each term, flagging those already cached from mentions before the cutoff."""
    all_mentions = mentions(spark, folder)
    cache_path = new_output_path(spark, "wording_replies")

    def embed_mentions(df: DataFrame) -> DataFrame:
        descriptions = df.select(NODE, DESCRIPTION).dropna().distinct()
        return materialize(
            embed_descriptions(descriptions, ENCODER, reply_folder=cache_path)
        )

    embed_mentions(all_mentions.filter(is_before_cutoff()))
    cached_hashes = (
        RecordedEncoder.in_folder(spark, ENCODER, cache_path)
        .replies(spark)
        .select(TEXT_HASH)
        .distinct()
    )
    embedded = embed_mentions(all_mentions).withColumn(
        TEXT_HASH, text_hash(DESCRIPTION)
    )
    return (
        lookup(
            embedded, cached_hashes.withColumn("reused", F.lit(True)), TEXT_HASH, "left"
        )
        .fillna(False)
        .drop(TEXT_HASH)
    )


WORDING_EMBEDDINGS_SQL = sql.build_statement(
    "wordings AS (FROM term_mentions WHERE node_id IS NOT NULL AND node_description IS NOT NULL)",
    "descriptions AS (SELECT DISTINCT node_id AS node, node_description FROM wordings)",
    sql.EMBEDDED,
    f"""SELECT node AS node_id, node_description, embedding,
        node_description IN (SELECT node_description FROM wordings WHERE {sql.BEFORE_CUTOFF}) AS reused
    FROM embedded""",
)


def description_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each term's five nearest neighbors by description embedding, to detect duplicates and related terms."""
    return nearest_neighbors(description_embeddings(spark, folder), 5)


DESCRIPTION_NEIGHBORS_SQL = sql.build_statement(
    sql.DESCRIPTIONS,
    sql.EMBEDDED,
    f"""SELECT a.node AS node_id, b.node AS neighbor_id, list_dot_product(a.embedding, b.embedding) AS cosine,
        {sql.place("a.node", "cosine", "b.node")} AS place
    FROM embedded a JOIN embedded b ON a.node <> b.node WHERE a.length > 0 AND b.length > 0 QUALIFY place <= 5""",
)


def occurrence_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an embedding for each document by mean-pooling its term embeddings."""
    embedded = materialize(description_embeddings(spark, folder))
    return pool_embeddings(mentions(spark, folder), embedded, ENCODER.dimension)


OCCURRENCE_EMBEDDINGS_SQL = sql.build_statement(
    sql.TERM_INCIDENCE,
    sql.DESCRIPTIONS,
    sql.EMBEDDED,
    """entries AS (
        SELECT occurrence, j, avg(v) AS v FROM (
            SELECT occurrence, unnest(range(64)) AS j, unnest(embedding) AS v FROM incidence JOIN embedded USING (node))
        GROUP BY occurrence, j)""",
    "means AS (SELECT occurrence, list(v ORDER BY j) AS embedding FROM entries GROUP BY occurrence)",
    """SELECT occurrence AS occurrence_id, count(*) AS nodes, count(length) AS embedded_nodes, means.embedding
    FROM incidence LEFT JOIN embedded USING (node) LEFT JOIN means USING (occurrence) GROUP BY ALL""",
)


def approx_embedding_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Find ten approximate nearest neighbors for each precomputed model embedding without comparing all pairs."""
    vectors = (
        Tables.in_folder(spark, folder)
        .read("embeddings", "vec_id", EMBEDDING)
        .toDF(NODE, EMBEDDING)
    )
    return (
        approximate_neighbors(vectors, 10)
        .select(NODE, PLACE, NEIGHBOR, "cosine")
        .withColumnRenamed(NODE, "vec_id")
    )
