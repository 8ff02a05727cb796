"""Queries that train models on the clinical facts and the term graph."""

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairloom.analysis.treatments import drug_condition_pairs
from pairloom.columns import X, Y
from pairloom.functions.encoders import BigramEncoder, Encoder
from pairloom.functions.scores import NGD
from pairloom.models import (
    clusters,
    factors,
    link_prediction,
    matrices,
    similarity,
    topics,
    walks,
)
from pairloom.operators.association import AssociationMatrix
from pairloom.operators.dictionary import decode
from pairloom.operators.fusion import SIMILARITY
from pairloom.plans.mining import EdgeOptions, mine_edges, mine_graph
from pairloom.queries.inputs import (
    rename_concept_columns,
    rename_term_columns,
    concept_counts,
    concept_facts,
    is_before_cutoff,
    mentions,
    term_counts,
)
from pairloom.sources.clinical import CONCEPT, DATE, PERSON, dated_incidence
from pairloom.sources.files import SharedPath
from pairloom.sources.tables import Tables
from pairloom.workspace import materialize, new_output_path

logger = logging.getLogger(__name__)


def treatment_link_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the curated links and predict the probability that each drug treats each co-occurring condition."""
    pairs_df = drug_condition_pairs(Tables.in_folder(spark, folder))
    # Split by drug so that the holdout metrics measure performance on drugs with no training labels.
    examples_df = pairs_df.withColumn(link_prediction.HELD_OUT, F.col(X) % 5 == 0)
    predictions = link_prediction.predict_links(
        examples_df, new_output_path(spark, "link_model")
    )
    logger.info("treatment link model on held-out drugs: %s", predictions.quality)
    return predictions.pairs.withColumnsRenamed(
        {X: "drug_concept_id", Y: "condition_concept_id"}
    )


def node_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group terms into 20 clusters by their co-occurrence profiles."""
    return clusters.cluster_profiles(
        AssociationMatrix.of(term_counts(spark, folder)), 20
    )


def low_rank_node_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Reduce each concept's sparse association vector to 16 dimensions."""
    return rename_concept_columns(
        matrices.low_rank_vectors(concept_counts(spark, folder), 16)
    )


def person_factor_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend the 10 most likely new concepts for each person, using ALS on facts dated before the cutoff."""
    history_df = dated_incidence(Tables.in_folder(spark, folder)).filter(
        is_before_cutoff(DATE)
    )
    return rename_concept_columns(factors.recommend_with_als(history_df, 10))


def phenotype_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Fit 20 clinical topics and return topic-concept weights (``kind`` 'theme') and person-topic weights ('mix')."""
    topic_model = topics.fit_topics(concept_facts(spark, folder), 20)
    topic_concepts_df = topic_model.themes.withColumn("kind", F.lit("theme"))
    weights_df = topic_concepts_df.unionByName(
        topic_model.mixes.withColumn("kind", F.lit("mix")), allowMissingColumns=True
    )
    return rename_concept_columns(weights_df).select(
        "kind", topics.TOPIC, CONCEPT, PERSON, topics.WEIGHT
    )


def random_walk_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embed each connected term in 32 dimensions, using NGD-weighted random walks over each term's top edges."""
    edges_df, _ = mine_edges(
        term_counts(spark, folder),
        EdgeOptions(top_n=10, observed_only=True, symmetric=True),
    )
    return walks.walk_embeddings(edges_df, NGD.name)


def similarity_model(
    spark: SparkSession, folder: str, encoder: Encoder = BigramEncoder()
) -> DataFrame:
    """Train and save a model, then predict each mined term edge's similarity from its node features alone."""
    graph = mine_graph(mentions(spark, folder), top_n=5, encoder=encoder)
    edges_df = graph.numbered_edges.withColumn(
        link_prediction.HELD_OUT, (F.col(X) + F.col(Y)) % 5 == 0
    )
    train_df = edges_df.filter(~F.col(link_prediction.HELD_OUT))
    path = new_output_path(spark, "similarity_model")
    model = similarity.SimilarityModel.train(
        train_df, graph.model.names, graph.dictionary, graph.embeddings, path
    )

    predictions_df = materialize(
        model.predict(edges_df.select(X, Y, SIMILARITY, link_prediction.HELD_OUT))
    )
    metrics = similarity.evaluate_predictions(predictions_df, link_prediction.HELD_OUT)
    SharedPath(spark, f"{path}/quality.json").publish_text(
        json.dumps(metrics, indent=2)
    )
    logger.info("similarity model on held-out edges: %s", metrics)
    return rename_term_columns(decode(predictions_df, graph.dictionary, X, Y))
