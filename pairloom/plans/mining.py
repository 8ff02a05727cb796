"""End-to-end mining pipeline: count, score, prune, fuse, and build a score vector and an embedding for each node."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairloom.columns import COUNTS, DESCRIPTION, EMBEDDING, NODE, OCCURRENCE, X, Y
from pairloom.functions.arrays import cosine
from pairloom.functions.encoders import Encoder
from pairloom.functions.scores import (
    DEFAULT_SCORES,
    Score,
    with_positional_names,
    validate_score_names,
)
from pairloom.operators.cooccurrence import Cooccurrence, count_cooccurrence
from pairloom.operators.dictionary import build_dictionary, decode, encode
from pairloom.operators.embeddings import (
    NEIGHBOR_EMBEDDING,
    as_vector,
    embed_descriptions,
    neighbor_embeddings,
)
from pairloom.operators.fusion import SIMILARITY, FusionModel, fit_fusion
from pairloom.operators.incidence import from_facts, node_descriptions
from pairloom.operators.lookup import lookup
from pairloom.operators.pruning import top_edges
from pairloom.operators.ranking import BEST_RANK
from pairloom.operators.scoring import build_unpruned_edges
from pairloom.operators.vectors import (
    FEATURES,
    VECTOR_BLOCK,
    node_vectors,
    vector_blocks,
    vector_totals,
)
from pairloom.sources.counts import load_counts, save_counts
from pairloom.sources.files import SharedPath, published_folder
from pairloom.sources.stages import Stages, fingerprint
from pairloom.sources.tables import require_columns
from pairloom.workspace import run_concurrently, materialize, create_small_table

NUMBER = "node_number"

_MODEL_FILE = "fusion_model.json"
_TRIAL_COUNTS = [
    (1, 1, 0, 2),
    (1, 1, 1, 9),
    (7, 3, 2, 50),
    (40, 900, 0, 5_000),
    (300, 8_000, 250, 1_000_000),
]
_TABLES = ("dictionary", "numbered_edges", "vectors", "embeddings")


@dataclass(frozen=True)
class EdgeOptions:
    """Options for scoring and pruning a graph's edges.

    Each node keeps its ``top_n`` edges by each of the ``scores``; 0 or less disables pruning. ``observed_only``
    excludes pairs that never co-occur. ``symmetric`` ranks all other nodes for each node, not only those with a
    larger ID.
    """

    top_n: int = 0
    scores: Sequence[Score] = DEFAULT_SCORES
    observed_only: bool = False
    symmetric: bool = False

    def __post_init__(self) -> None:
        validate_score_names(self.scores, beside=[SIMILARITY])


@dataclass(frozen=True)
class MinedGraph:
    """The output of a mining job, keyed by the node numbers 1..V that ``dictionary`` assigns in ID order.

    ``numbered_edges`` has both endpoints' numbers, the scaled scores and the ``sim_score`` fused by ``model``.
    ``vectors`` has a sparse vector for each ``node_number`` with edges. If the job had an encoder, ``embeddings`` has
    the text and embedding of each ``node_id`` with a description. Both expose a ``features`` column for ``pyspark.ml``.

    If the edges were not pruned, each node's vector is split into one row per ``vector_block`` of neighbors.
    """

    dictionary: DataFrame
    numbered_edges: DataFrame
    model: FusionModel
    vectors: DataFrame
    embeddings: DataFrame | None = None

    @cached_property
    def edges(self) -> DataFrame:
        """The edges decoded to the original node IDs."""
        return decode(self.numbered_edges, self.dictionary, X, Y)

    def save(self, folder: str) -> "MinedGraph":
        """Write all outputs atomically to a new folder and return the saved graph."""
        spark = self.dictionary.sparkSession
        tables = {
            name: getattr(self, name)
            for name in _TABLES
            if getattr(self, name) is not None
        }
        with published_folder(spark, folder) as staging_dir:
            run_concurrently(
                spark,
                partial(self.model.save, spark, f"{staging_dir}/{_MODEL_FILE}"),
                *(
                    partial(table.write.parquet, f"{staging_dir}/{name}")
                    for name, table in tables.items()
                ),
            )
        saved = {
            name: spark.read.schema(table.schema).parquet(f"{folder}/{name}")
            for name, table in tables.items()
        }
        return replace(self, **saved)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "MinedGraph":
        existing_names = SharedPath(spark, folder).children()
        tables = {
            name: spark.read.parquet(f"{folder}/{name}")
            for name in _TABLES
            if name in existing_names
        }
        return cls(model=FusionModel.load(spark, f"{folder}/{_MODEL_FILE}"), **tables)

    def node_features(self) -> DataFrame:
        """Return one row per node (or vector block) with its number, edge count, vector, description and embedding."""
        totals = self.dictionary.toDF(NODE, NUMBER).join(
            vector_totals(self.vectors, NUMBER), NUMBER, "left"
        )
        edge_count = (
            F.coalesce(F.col("entries") / len(self.model.names), F.lit(0))
            .cast("long")
            .alias("kept_edges")
        )
        block_cols = [VECTOR_BLOCK] if VECTOR_BLOCK in self.vectors.columns else []
        columns = (
            NODE,
            NUMBER,
            *block_cols,
            edge_count,
            "vector_size",
            "vector_norm",
            "vector_indices",
            "vector_values",
        )
        features = totals.join(self.vectors, NUMBER, "left").select(*columns)
        return (
            features
            if self.embeddings is None
            else features.join(self._described(), NODE, "left")
        )

    def edge_features(self) -> DataFrame:
        """Return each edge's fused similarity, endpoint descriptions, and the cosine similarity of their embeddings."""
        edges = self.edges
        for endpoint_col, side in ((X, "x"), (Y, "y")):
            endpoint_embeddings = self._described().toDF(
                endpoint_col, f"{side}_description", f"{side}_embedding"
            )
            edges = lookup(
                edges,
                endpoint_embeddings,
                endpoint_col,
                "left",
                spread_by=(X, Y),
                count_in=self.edges,
            )
        cosine_similarity = cosine(F.col("x_embedding"), F.col("y_embedding")).alias(
            "description_cosine"
        )
        return edges.select(
            X, Y, "x_description", "y_description", SIMILARITY, cosine_similarity
        )

    def neighborhood_embeddings(self, weight: str) -> DataFrame:
        """Return the ``degree``, ``embedding`` and weighted mean neighbor embedding for each ``node_number``.

        ``weight`` names the score column to weight by. Both embeddings are dense ``pyspark.ml`` vectors, or null when
        there is no data to compute them from.
        """
        nodes = self.dictionary.toDF(NODE, NUMBER)
        node_embeddings = materialize(
            self._described()
            .join(nodes, NODE)
            .select(F.col(NUMBER).alias(NODE), EMBEDDING)
        )
        dimension = node_embeddings.agg(F.max(F.size(EMBEDDING))).first()[0] or 1
        pooled = neighbor_embeddings(
            self.numbered_edges, weight, node_embeddings, dimension
        )
        joined = (
            nodes.select(F.col(NUMBER).alias(NODE))
            .join(node_embeddings, NODE, "left")
            .join(pooled, NODE, "left")
        )
        vector_cols = (
            as_vector(name).alias(name) for name in (EMBEDDING, NEIGHBOR_EMBEDDING)
        )
        return joined.fillna({"degree": 0}).select(
            F.col(NODE).alias(NUMBER), "degree", *vector_cols
        )

    def _described(self) -> DataFrame:
        if self.embeddings is None:
            raise ValueError("this needs a graph that was mined with an encoder")
        return self.embeddings.select(NODE, DESCRIPTION, EMBEDDING)


def mine_edges(
    counts: Cooccurrence, options: EdgeOptions
) -> tuple[DataFrame, FusionModel]:
    """Return the retained edges with their scaled scores and ``sim_score``, and the fusion model fitted on them.

    Scores are scaled before pruning; the fusion model is fitted after pruning.
    """
    score_names = validate_score_names(options.scores)
    scores = with_positional_names(options.scores)
    if options.top_n > 0:
        edges = top_edges(
            counts, options.top_n, scores, options.symmetric, options.observed_only
        ).drop(BEST_RANK)
    else:
        edges = build_unpruned_edges(
            counts, scores, options.symmetric, options.observed_only
        )
    edges = materialize(edges).toDF(X, Y, *score_names)
    model = fit_fusion(edges, score_names)
    return model.transform(edges), model


def mine_graph(
    mentions: DataFrame,
    cohort_size: int = 0,
    top_n: int = 0,
    scores: Sequence[Score] = DEFAULT_SCORES,
    encoder: Encoder | None = None,
    *,
    observed_only: bool = False,
    symmetric: bool = False,
    work_folder: str | None = None,
) -> MinedGraph:
    """Mine a graph from rows of ``node_id``, ``occurrence_id`` and, given an ``encoder``, ``node_description``.

    If ``cohort_size`` is 0, it is inferred from the number of occurrences. See ``EdgeOptions`` and ``MiningJob`` for
    the other arguments.
    """
    if cohort_size < 0:
        raise ValueError(f"the cohort size cannot be negative: {cohort_size}")
    options = EdgeOptions(top_n, scores, observed_only, symmetric)
    require_columns(
        mentions,
        [NODE, OCCURRENCE] if encoder is None else [NODE, OCCURRENCE, DESCRIPTION],
    )
    descriptions = None if encoder is None else node_descriptions(mentions)
    return MiningJob(mentions, cohort_size or None, work_folder).graph(
        options, descriptions, encoder
    )


class MiningJob:
    """Dictionary-encodes the nodes of an incidence table, counts co-occurrences, and mines graphs from the counts.

    Encoding runs first, so pairs are generated, shuffled and ranked as integers regardless of ID length. If
    ``cohort_size`` is omitted, it is inferred from the number of occurrences.

    With a ``work_folder``, the dictionary, counts, edges and encoder responses are checkpointed across applications.
    A later run on the same input resumes after the last completed stage, and a run with different options reuses the
    unaffected stages. Fingerprinting the input costs one scan.
    """

    def __init__(
        self,
        incidence: DataFrame,
        cohort_size: int | None = None,
        work_folder: str | None = None,
    ):
        self._spark = incidence.sparkSession
        self._incidence = from_facts(incidence)
        self._cohort_size = cohort_size
        self._stages = Stages(
            self._spark,
            work_folder,
            {"rows": work_folder and fingerprint(self._incidence)},
        )
        self._reply_folder = work_folder and f"{work_folder}/replies"

    @cached_property
    def dictionary(self) -> DataFrame:
        return self._stages.run(
            "dictionary",
            lambda: build_dictionary(self._incidence, NODE),
            _save_table,
            _load_table,
        )

    def count(self) -> Cooccurrence:
        """Return the dictionary-encoded co-occurrence counts, validated against the cohort size if one was given."""

        def compute_counts() -> Cooccurrence:
            return count_cooccurrence(encode(self._incidence, self.dictionary, NODE))

        counts = self._stages.run("counts", compute_counts, save_counts, load_counts)
        return (
            counts
            if self._cohort_size is None
            else counts.with_cohort_size(self._cohort_size).checked()
        )

    def graph(
        self,
        options: EdgeOptions,
        descriptions: DataFrame | None = None,
        encoder: Encoder | None = None,
    ) -> MinedGraph:
        """Mine a graph. Given an ``encoder``, embed the ``descriptions`` (one per ``node_id``) concurrently."""

        def compute_embeddings() -> DataFrame:
            embedded = embed_descriptions(
                descriptions, encoder, reply_folder=self._reply_folder
            )
            return materialize(embedded).withColumn(FEATURES, as_vector(EMBEDDING))

        score_signatures = self._stages.folder and _score_signatures(
            self._spark, options.scores
        )
        stages = self._stages.given(
            cohort_size=self._cohort_size,
            **vars(options) | {"scores": score_signatures},
        )
        (edges, model), node_count, embeddings = run_concurrently(
            self._spark,
            lambda: stages.run(
                "edges",
                lambda: mine_edges(self.count(), options),
                _save_edges,
                _load_edges,
            ),
            self.dictionary.count,
            lambda: None if encoder is None else compute_embeddings(),
        )
        vectors = (node_vectors if options.top_n > 0 else vector_blocks)(
            edges, node_count, model.names
        )
        return MinedGraph(
            self.dictionary,
            edges,
            model,
            vectors.withColumnRenamed(X, NUMBER),
            embeddings,
        )


def _score_signatures(spark: SparkSession, scores: Sequence[Score]) -> list[list[str]]:
    """Return each score's name, expression and values on sample counts. The values distinguish same-named UDFs."""
    sample_counts = create_small_table(
        spark, _TRIAL_COUNTS, ", ".join(f"{count_col} long" for count_col in COUNTS)
    )
    values_per_score = zip(
        *sample_counts.select(*(score.of() for score in scores)).collect()
    )
    return [
        [score.name, repr(score.of()), repr(values)]
        for score, values in zip(scores, values_per_score)
    ]


def _save_table(table: DataFrame, path: str) -> None:
    table.write.parquet(path)


def _load_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def _save_edges(mined: tuple[DataFrame, FusionModel], folder: str) -> None:
    edges, model = mined
    edges.write.parquet(f"{folder}/edges")
    model.save(edges.sparkSession, f"{folder}/{_MODEL_FILE}")


def _load_edges(spark: SparkSession, folder: str) -> tuple[DataFrame, FusionModel]:
    return spark.read.parquet(f"{folder}/edges"), FusionModel.load(
        spark, f"{folder}/{_MODEL_FILE}"
    )


def compare_releases(old_edges: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Diff two fused edge tables, returning each pair's ``status`` (added, dropped or kept) and both similarities."""
    old_col = f"old_{SIMILARITY}"
    new_col = f"new_{SIMILARITY}"
    joined = old_edges.select(X, Y, F.col(SIMILARITY).alias(old_col)).join(
        new_edges.select(X, Y, F.col(SIMILARITY).alias(new_col)), [X, Y], "full"
    )
    status = (
        F.when(F.col(old_col).isNull(), "added")
        .when(F.col(new_col).isNull(), "dropped")
        .otherwise("kept")
    )
    return joined.select(X, Y, status.alias("status"), old_col, new_col)
