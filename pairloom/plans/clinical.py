"""Mining jobs for OMOP clinical tables, with concepts as nodes and the person roster as the cohort."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairloom.columns import DESCRIPTION, NODE, X, Y
from pairloom.functions.encoders import Encoder
from pairloom.functions.scores import DEFAULT_SCORES, Score
from pairloom.operators.cooccurrence import Cooccurrence, count_cooccurrence
from pairloom.operators.dictionary import build_dictionary, decode
from pairloom.operators.ranking import PLACE, top_per_large_group
from pairloom.operators.scoring import (
    build_count_profiles,
    compute_score_maxima,
    build_scored_edges,
)
from pairloom.plans.mining import NUMBER, EdgeOptions, MinedGraph, MiningJob
from pairloom.sources.clinical import CONCEPT, person_incidence, roster_size
from pairloom.sources.files import SharedPath
from pairloom.sources.sinks import (
    DICTIONARY_FOLDER,
    export_dictionary,
    import_dictionary,
    point_table_at,
    save_table,
    latest_saved_location,
)
from pairloom.sources.tables import Tables
from pairloom.workspace import run_concurrently

UNKNOWN_DOMAIN = "Unknown"


def roster_counts(tables: Tables) -> Cooccurrence:
    """Count concept co-occurrences, using the roster size as the cohort size. Off-roster persons are still counted."""
    counts, cohort_size = run_concurrently(
        tables.spark,
        lambda: count_cooccurrence(person_incidence(tables)),
        lambda: roster_size(tables),
    )
    return counts.with_cohort_size(cohort_size)


@dataclass(frozen=True)
class ClinicalEdgeJob:
    """Scores all concept pairs, writes them to the catalog table ``edge_table``, and exports the node ID dictionary.

    Both outputs are stored under ``folder`` and are immutable. Each is published atomically, the dictionary first.
    Progress is tracked entirely in the folder, so the job can be resumed with an empty catalog.

    To publish a new release, pass a new folder and set ``replace_table``. The table then switches atomically from the
    old edges to the new ones, and the matching dictionary is always stored alongside its data files.
    """

    tables: Tables
    folder: str
    edge_table: str = "edges"
    scores: Sequence[Score] = DEFAULT_SCORES
    replace_table: bool = False

    def run(self) -> None:
        """Run the full job, raising ``FileExistsError`` if either output already exists."""
        spark = self.tables.spark
        if (
            self._dictionary_path.exists()
            or self._is_in_the_way()
            or latest_saved_location(spark, self._edge_folder)
        ):
            raise FileExistsError(
                f"{self.folder} has results, or the table {self.edge_table} exists"
            )
        self._save(before=self.export_dictionary)

    def resume(self) -> None:
        """Run the remaining steps of an earlier attempt on the same input. No files change if it already completed."""
        spark = self.tables.spark
        location = latest_saved_location(self.tables.spark, self._edge_folder)
        if not self._dictionary_path.exists():
            if location or self._is_in_the_way():
                raise FileNotFoundError(
                    f"the table {self.edge_table} exists without {self._dictionary_path}"
                )
            self.run()
        elif not location:
            self.save_edges()
        elif not spark.catalog.tableExists(self.edge_table):
            spark.catalog.createTable(self.edge_table, path=location, source="parquet")
        elif self.replace_table:
            point_table_at(spark, self.edge_table, location)

    def export_dictionary(self) -> None:
        """Step 1: assign a node ID to each concept and export the dictionary."""
        export_dictionary(
            build_dictionary(self._counts.nodes, NODE), str(self._dictionary_path)
        )

    def save_edges(self) -> None:
        """Step 2: score all pairs and save them, encoded with the exported dictionary."""
        self._save()

    def dictionary(self) -> DataFrame:
        """Read the exported dictionary."""
        concept_type = person_incidence(self.tables).schema[NODE].dataType
        return import_dictionary(
            self.tables.spark, str(self._dictionary_path), concept_type
        )

    def edges(self) -> DataFrame:
        """Read the saved edges, prepending the concept ID of each endpoint."""
        saved_edges = self.tables.spark.table(self.edge_table)
        encoded_edges = saved_edges.select(
            F.col(X).alias("x_concept_id"), F.col(Y).alias("y_concept_id"), "*"
        )
        return decode(
            encoded_edges,
            self.dictionary(),
            "x_concept_id",
            "y_concept_id",
            skewed=False,
        )

    def _save(self, before: Callable[[], None] = lambda: None) -> None:
        """Score all pairs and save the edges.

        The counts are encoded with the exported dictionary, so the two outputs are consistent and the pairs are
        generated with their final IDs.
        """
        counts = self._counts

        def build_encoded_pairs() -> DataFrame:
            before()
            return counts.encoded(self.dictionary()).all_pairs()

        # Score maxima do not depend on node IDs, so they can be computed without waiting for the dictionary.
        pairs, maxima = run_concurrently(
            self.tables.spark,
            build_encoded_pairs,
            lambda: compute_score_maxima(
                build_count_profiles(counts, self.scores), self.scores
            ),
        )
        edges = build_scored_edges(pairs, self.scores, maxima=maxima)
        save_table(
            edges,
            self.edge_table,
            self._edge_folder,
            "overwrite" if self.replace_table else "error",
        )

    @cached_property
    def _counts(self) -> Cooccurrence:
        return roster_counts(self.tables).checked()

    @property
    def _dictionary_path(self) -> SharedPath:
        return SharedPath(self.tables.spark, self.folder) / DICTIONARY_FOLDER

    @property
    def _edge_folder(self) -> str:
        return f"{self.folder}/edges"

    def _is_in_the_way(self) -> bool:
        return not self.replace_table and self.tables.spark.catalog.tableExists(
            self.edge_table
        )


def mine_clinical_graph(
    tables: Tables,
    options: EdgeOptions,
    encoder: Encoder | None = None,
    work_folder: str | None = None,
) -> MinedGraph:
    """Run a full ``MiningJob`` with concept names as descriptions. Concepts without a name get no embedding."""
    job = MiningJob(person_incidence(tables), roster_size(tables), work_folder)
    concept_names = (
        None
        if encoder is None
        else lookup_concept_names(tables, job.dictionary.toDF(NODE, NUMBER))
    )
    return job.graph(options, concept_names, encoder)


def lookup_concept_names(tables: Tables, nodes: DataFrame) -> DataFrame:
    """Return the concept name, as ``node_description``, for each of ``nodes`` found in the vocabulary."""
    return (
        tables.read("concept", CONCEPT, "concept_name")
        .toDF(NODE, DESCRIPTION)
        .join(nodes, NODE, "left_semi")
    )


def with_concept_field(
    edges: DataFrame, tables: Tables, field: str, name: str
) -> DataFrame:
    """Add the vocabulary ``field`` for ``x_concept_id`` and ``y_concept_id`` as ``x_<name>`` and ``y_<name>``."""
    concepts = tables.read("concept", CONCEPT, field)
    input_cols = edges.columns
    for side in ("x", "y"):
        edges = edges.join(
            concepts.toDF(f"{side}_concept_id", f"{side}_{name}"),
            f"{side}_concept_id",
            "left",
        )
    return edges.select(*input_cols, f"x_{name}", f"y_{name}")


def top_edges_by_domain(
    edges: DataFrame, tables: Tables, score_col: str, n: int
) -> DataFrame:
    """Return the ``n`` highest-scoring edges for each pair of domains, with concept names."""
    id_cols = ["x_concept_id", "y_concept_id"]
    domains = {
        "first_domain": F.least("x_domain", "y_domain"),
        "second_domain": F.greatest("x_domain", "y_domain"),
    }
    domain_edges = with_concept_field(
        edges.select(*id_cols, score_col), tables, "domain_id", "domain"
    )
    domain_edges = domain_edges.fillna(
        UNKNOWN_DOMAIN, ["x_domain", "y_domain"]
    ).withColumns(domains)
    top_n_edges = top_per_large_group(
        domain_edges.select(*id_cols, *domains, score_col),
        list(domains),
        score_col,
        id_cols,
        n,
    )
    named_edges = with_concept_field(top_n_edges, tables, "concept_name", "name")
    return named_edges.select(*id_cols, "x_name", "y_name", *domains, PLACE, score_col)
