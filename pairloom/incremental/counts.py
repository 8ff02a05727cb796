"""Incrementally maintained node and pair counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairloom.columns import COHORT, FREQUENCY, NODE, OCCURRENCE, X, Y
from pairloom.functions.scores import DEFAULT_SCORES, Score
from pairloom.incremental.history import touched_in
from pairloom.operators.baskets import pack_baskets
from pairloom.operators.cooccurrence import Cooccurrence, count_pairs
from pairloom.operators.incidence import from_facts
from pairloom.operators.scoring import build_scored_edges
from pairloom.sources.state import StateStore, sum_counts_upsert
from pairloom.workspace import materialize, scratch_scope


class StoredCounts:
    """Persisted, deduplicated ``facts`` with their ``nodes`` and ``pairs`` counts, grouped by the ``by`` columns."""

    def __init__(self, spark: SparkSession, folder: str, by: Sequence[str] = ()):
        self.by = tuple(by)
        upserts = {
            "nodes": sum_counts_upsert([*by, NODE], FREQUENCY),
            "pairs": sum_counts_upsert([*by, X, Y], "fxy"),
        }
        self.store = StateStore(
            spark, folder, upserts, sorted_by={"facts": [*by, OCCURRENCE]}
        )

    def merge(self, incidence: DataFrame, batch: int | None = None) -> None:
        """Pair each new node with all nodes of its occurrence across all batches. Already stored facts are ignored."""
        group_cols = [*self.by, OCCURRENCE]
        with scratch_scope(self.store.spark):
            batch_df = materialize(
                from_facts(incidence, NODE, OCCURRENCE, *self.by)
                .select(*group_cols, NODE)
                .distinct()
            )
            existing_df = (
                materialize(touched_in(self.store, "facts", batch_df))
                if self.store.version
                else batch_df.limit(0)
            )
            combined_df = batch_df.withColumn("stored", F.lit(False)).unionByName(
                existing_df.withColumn("stored", F.lit(True))
            )
            list_exprs = {
                "listed": F.col(NODE),
                "held": F.when(F.col("stored"), F.col(NODE)),
            }
            baskets = pack_baskets(combined_df, group_cols, NODE, list_exprs).stored()
            new_nodes = F.array_except("listed", "held")
            new_facts = baskets.members(NODE, new_nodes)
            if self.store.version and new_facts.isEmpty():
                return
            node_counts = new_facts.groupBy(*self.by, NODE).agg(
                F.count("*").alias(FREQUENCY)
            )
            pair_counts = count_pairs(
                baskets.pairs_touching(new_nodes, "held"), self.by
            )
            self.store.commit(
                {"facts": new_facts, "nodes": node_counts, "pairs": pair_counts},
                batch=batch,
            )

    def pairs(self) -> DataFrame:
        """Return the co-occurring pairs with their count ``fxy``."""
        return self.store.read("pairs")

    def counts(self, cohort_size: int | DataFrame | None = None) -> Cooccurrence:
        """Return the stored counts for scoring. ``cohort_size`` defaults to the number of distinct occurrences."""
        if cohort_size is None:
            occurrences = (
                self.store.read("facts").select(*self.by, OCCURRENCE).distinct()
            )
            cohort_sizes = occurrences.groupBy(*self.by).agg(F.count("*").alias(COHORT))
            cohort_size = cohort_sizes if self.by else cohort_sizes.first()[COHORT]
        return Cooccurrence(
            materialize(self.store.read("nodes")), self.pairs(), self.by
        ).with_cohort_size(cohort_size)


class StoredEdges:
    """A scored table of co-occurring pairs, fully overwritten after each batch because any score can change."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        cohort_size: int,
        scores: Sequence[Score] = DEFAULT_SCORES,
    ):
        self.store = StateStore(spark, folder)
        self._counts = StoredCounts(spark, f"{folder}/counts")
        self._cohort_size = cohort_size
        self._scores = scores

    def merge(self, incidence: DataFrame, batch: int | None = None) -> None:
        """Update the counts, then the edges. If the job fails between the two, retrying the batch updates the edges."""
        self._counts.merge(incidence, batch)
        with scratch_scope(self.store.spark):
            counts = self._counts.counts(self._cohort_size).checked()
            edges = build_scored_edges(materialize(counts.observed()), self._scores)
            self.store.commit(replacements={"edges": edges}, batch=batch)

    def edges(self) -> DataFrame:
        return self.store.read("edges")


class StoredFrequencies:
    """Per-node statistics: exact ``frequency``, ``mentions`` count including duplicates, and latest ``noted_at``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.store = StateStore(
            spark,
            folder,
            {"nodes": self._per_node},
            sorted_by={"facts": [NODE, OCCURRENCE]},
        )

    def merge(self, mentions: DataFrame, batch: int | None = None) -> None:
        """Merge a batch. Duplicate rows count as mentions, so retries are idempotent only with a ``batch`` id."""
        if self.store.has_batch(batch):
            return
        with scratch_scope(self.store.spark):
            agg_exprs = [
                F.count("*").alias("mentions"),
                F.max("noted_at").alias("last_noted_at"),
            ]
            incidence = from_facts(mentions, NODE, OCCURRENCE, "noted_at")
            batch_df = materialize(incidence.groupBy(NODE, OCCURRENCE).agg(*agg_exprs))
            batch_keys = batch_df.select(NODE, OCCURRENCE)
            new_facts = materialize(
                batch_keys.join(
                    touched_in(self.store, "facts", batch_keys),
                    batch_keys.columns,
                    "left_anti",
                )
            )
            deltas = batch_df.withColumn(FREQUENCY, F.lit(0)).unionByName(
                new_facts.withColumn(FREQUENCY, F.lit(1)), True
            )
            self.store.commit(
                {"facts": new_facts, "nodes": self._per_node(deltas)}, batch=batch
            )

    def nodes(self) -> DataFrame:
        return self.store.read("nodes")

    @staticmethod
    def _per_node(df: DataFrame) -> DataFrame:
        sum_exprs = [F.sum(name).alias(name) for name in (FREQUENCY, "mentions")]
        return df.groupBy(NODE).agg(
            *sum_exprs, F.max("last_noted_at").alias("last_noted_at")
        )
