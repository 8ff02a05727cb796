"""Publish mined associations and curated relationships as a single knowledge graph of clinical concepts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairloom.analysis.hierarchy import with_ancestors
from pairloom.columns import NODE, X, Y
from pairloom.functions.scores import excess_over_chance
from pairloom.operators.fusion import SIMILARITY
from pairloom.operators.lookup import lookup
from pairloom.plans.clinical import roster_counts
from pairloom.plans.mining import EdgeOptions, mine_edges
from pairloom.sources.clinical import CONCEPT, UNMAPPED
from pairloom.sources.files import published_folder
from pairloom.sources.tables import Tables
from pairloom.workspace import (
    run_concurrently,
    materialize,
    materialize_all,
    write_and_read,
)

SUBJECT = "subject_id"
OBJECT = "object_id"
ASSOCIATION = "Associated with"


@dataclass(frozen=True)
class KnowledgeGraph:
    """The node and edge tables of a concept graph.

    ``nodes`` has one row per concept, with its name and domain if it is in the vocabulary.

    ``edges`` has each edge's ``origin`` (mined or curated), ``subject_id``, ``relation`` and ``object_id``, plus
    ``sim_score`` for mined edges. ``corroborated`` is true if an edge of the other origin connects the same concepts
    in either direction.
    """

    nodes: DataFrame
    edges: DataFrame

    def save(self, folder: str) -> "KnowledgeGraph":
        """Write both tables to a new folder, publishing it only if every edge endpoint exists in the node table."""
        spark = self.nodes.sparkSession
        with published_folder(spark, folder) as staging_dir:
            nodes, edges = run_concurrently(
                spark,
                lambda: write_and_read(self.nodes, f"{staging_dir}/nodes"),
                lambda: write_and_read(self.edges, f"{staging_dir}/edges"),
            )
            endpoints = edges.select(
                F.explode(F.array(SUBJECT, OBJECT)).alias(CONCEPT)
            ).distinct()
            if missing := endpoints.join(nodes, CONCEPT, "left_anti").first():
                raise ValueError(
                    f"an edge ends at the concept {missing[CONCEPT]}, which the node table lacks"
                )
        return KnowledgeGraph.load(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "KnowledgeGraph":
        return cls(
            spark.read.parquet(f"{folder}/nodes"), spark.read.parquet(f"{folder}/edges")
        )

    def named_edges(self) -> DataFrame:
        """Return the edges with ``subject_name`` and ``object_name`` added."""
        edges = self.edges
        concept_names = self.nodes.select(CONCEPT, "concept_name")
        for id_col, name_col in ((SUBJECT, "subject_name"), (OBJECT, "object_name")):
            edges = lookup(
                edges,
                concept_names.toDF(id_col, name_col),
                id_col,
                "left",
                count_in=self.edges,
            )
        key_cols = ("origin", SUBJECT, "relation", OBJECT)
        return edges.select(
            *key_cols, "subject_name", "object_name", SIMILARITY, "corroborated"
        )


def build_knowledge_graph(tables: Tables, top_n: int) -> KnowledgeGraph:
    """Build a graph of the observed concepts and all their ancestors, with curated links and mined associations.

    A mined association is an edge that ranks in a concept's ``top_n`` by any score and whose endpoints co-occur more
    often than expected by chance.
    """
    counts = roster_counts(tables).checked()
    links = tables.read(
        "concept_relationship", "concept_id_1", "concept_id_2", "relationship_id"
    )
    links = links.toDF(X, Y, "relation").filter(
        (F.col(X) != UNMAPPED) & (F.col(Y) != UNMAPPED)
    )
    links = materialize(links.distinct())
    (pruned_edges, _), nodes = run_concurrently(
        tables.spark,
        lambda: mine_edges(counts, EdgeOptions(top_n)),
        lambda: with_ancestors(
            counts.nodes.select(NODE),
            links.filter(F.col("relation") == "Is a").select(X, Y),
        ),
    )

    curated = links
    for endpoint_col in (X, Y):
        curated = lookup(
            curated, nodes.toDF(endpoint_col), endpoint_col, "left_semi", count_in=links
        )
    positive_associations = counts.look_up(
        pruned_edges.select(X, Y, SIMILARITY)
    ).filter(excess_over_chance() > 0)
    mined, curated = materialize_all(
        positive_associations.select(
            X, Y, F.lit(ASSOCIATION).alias("relation"), SIMILARITY
        ),
        curated.withColumn(SIMILARITY, F.lit(None).cast("double")),
    )
    edges = _to_graph_edges("mined", mined, curated).union(
        _to_graph_edges("curated", curated, mined)
    )
    vocabulary = tables.read("concept", CONCEPT, "concept_name", "domain_id")
    return KnowledgeGraph(nodes.toDF(CONCEPT).join(vocabulary, CONCEPT, "left"), edges)


def _to_graph_edges(
    origin: str, origin_edges: DataFrame, other_edges: DataFrame
) -> DataFrame:
    undirected_key = F.sort_array(F.array(X, Y))
    other_pairs = other_edges.select(
        undirected_key.alias("ends"), F.lit(True).alias("corroborated")
    ).distinct()
    edges = (
        origin_edges.withColumn("ends", undirected_key)
        .join(other_pairs, "ends", "left")
        .fillna({"corroborated": False})
    )
    edges = edges.withColumn("origin", F.lit(origin)).withColumnsRenamed(
        {X: SUBJECT, Y: OBJECT}
    )
    return edges.select(
        "origin", SUBJECT, "relation", OBJECT, SIMILARITY, "corroborated"
    )
