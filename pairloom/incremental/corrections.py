"""Incremental pair counts over correctable records, where an update can retract support as well as add it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairloom.columns import X, Y
from pairloom.incremental.history import touched_in
from pairloom.operators.baskets import pack_baskets
from pairloom.sources.clinical import (
    CONCEPT,
    LOADED_AT,
    PERSON,
    RECORD,
    SOURCE_TABLE,
    is_usable,
)
from pairloom.sources.state import StateStore, sum_counts_upsert, keep_latest_upsert
from pairloom.workspace import materialize, scratch_scope

RECORD_FIELDS = (SOURCE_TABLE, RECORD, LOADED_AT, PERSON, CONCEPT)

_KEY = [SOURCE_TABLE, RECORD]
# Spark sorts on a prefix of the first column, so leading with the low-cardinality table name would tie most rows.
_SORT_KEY = [RECORD, SOURCE_TABLE]
_merge_latest = keep_latest_upsert(_SORT_KEY, LOADED_AT)
_merge_support = sum_counts_upsert([PERSON, CONCEPT], "records")


class CorrectedCounts:
    """Maintain the latest version of each clinical record and the resulting person count for each concept pair.

    The ``support`` table counts the current records per person and concept. A person's concepts are read from it, so
    a load only has to look up its own record keys.
    """

    def __init__(self, spark: SparkSession, folder: str):
        upserts = {
            "records": _merge_latest,
            "support": _merge_support,
            "pairs": sum_counts_upsert([X, Y], "fxy"),
        }
        self.store = StateStore(
            spark, folder, upserts, sorted_by={"records": _KEY, "support": PERSON}
        )

    def merge(self, records: DataFrame, batch: int | None = None) -> None:
        """Upsert rows of ``RECORD_FIELDS`` by table and record id. A version no newer than the stored one is ignored.

        A version without a person or a mapped concept adds no support, but still supersedes older versions. Only
        persons referenced by an old or new version are reprocessed.
        """
        with scratch_scope(self.store.spark):
            if self.store.version and not self.store.has_table("support"):
                # One-time backfill for stores created before the support table existed.
                current = (
                    self.records().filter(is_usable()).withColumn("records", F.lit(1))
                )
                self.store.commit({"support": _merge_support(current)})
            incoming = materialize(_merge_latest(records.select(*RECORD_FIELDS)))
            existing = _merge_latest(touched_in(self.store, "records", incoming))
            previous = existing.select(
                *_KEY, F.struct(LOADED_AT, PERSON, CONCEPT).alias("old")
            )
            is_newer = F.coalesce(
                F.col(LOADED_AT) > F.col("old")[LOADED_AT], F.lit(True)
            )
            accepted = incoming.join(previous, _SORT_KEY, "left").filter(is_newer)
            # On the initial load every row is accepted, and the input is already materialized.
            if self.store.version and (accepted := materialize(accepted)).isEmpty():
                return
            support_deltas = materialize(_support_deltas(accepted))
            pair_deltas = materialize(
                _pair_count_deltas(self.store, support_deltas).withColumn(
                    "version", F.lit(self.store.version + 1)
                )
            )
            net_deltas = pair_deltas.select(
                X, Y, (F.col("gained") - F.col("lost")).alias("fxy")
            ).filter(F.col("fxy") != 0)
            changes = {
                "records": accepted.select(*RECORD_FIELDS),
                "support": support_deltas,
                "pairs": net_deltas,
            }
            self.store.commit(changes, {"shifts": pair_deltas}, batch)

    def records(self) -> DataFrame:
        return self.store.read("records")

    def pairs(self) -> DataFrame:
        """Return the pairs that currently occur for at least one person, with their count ``fxy``."""
        return self.store.read("pairs")

    def merge_and_report(self, records: DataFrame) -> DataFrame:
        """Merge a load and report, for each pair present before or after, both counts and persons gained and lost."""
        previous_version = self.store.version
        self.merge(records)
        pair_deltas = self.store.read("shifts").filter(
            F.col("version") > previous_version
        )
        pairs = (
            self.pairs()
            .join(pair_deltas, [X, Y], "full")
            .fillna(0, ["fxy", "gained", "lost"])
        )
        report = pairs.select(
            X,
            Y,
            F.col("fxy") - F.col("gained") + F.col("lost"),
            "fxy",
            "gained",
            "lost",
        )
        return report.toDF(
            X, Y, "fxy_before", "fxy_after", "persons_gained", "persons_lost"
        )


def _support_deltas(accepted: DataFrame) -> DataFrame:
    """Return non-zero support deltas per person and concept: +1 per accepted version, -1 per ``old`` version."""
    addition = F.struct(PERSON, CONCEPT, F.lit(1).alias("records"))
    retraction = F.struct(
        *(F.col("old")[name].alias(name) for name in (PERSON, CONCEPT)),
        F.lit(-1).alias("records"),
    )
    return _merge_support(
        accepted.select(F.inline(F.array(addition, retraction))).filter(is_usable())
    )


def _pair_count_deltas(store: StateStore, support_deltas: DataFrame) -> DataFrame:
    """Count, per pair, the persons who have it only after (``gained``) or only before (``lost``) the support deltas."""
    if store.version:
        existing = touched_in(store, "support", support_deltas).withColumn(
            "before", F.col("records")
        )
        by_person_concept = existing.unionByName(
            support_deltas.withColumn("before", F.lit(0))
        ).groupBy(PERSON, CONCEPT)
        presence = materialize(
            by_person_concept.agg(
                (F.sum("before") > 0).alias("was"), (F.sum("records") > 0).alias("is")
            )
        )
    else:
        presence = support_deltas.withColumns({"was": F.lit(False), "is": F.lit(True)})
    concept_lists = {
        state: F.when(F.col(state), F.col(CONCEPT)) for state in ("was", "is")
    }
    baskets = pack_baskets(presence, [PERSON], CONCEPT, concept_lists).stored()

    def get_changed_pairs(changed_concepts: Column, is_gain: bool) -> DataFrame:
        return baskets.pairs_touching(
            changed_concepts, F.array_intersect("was", "is")
        ).withColumn("gain", F.lit(is_gain))

    pairs = get_changed_pairs(F.array_except("is", "was"), True).union(
        get_changed_pairs(F.array_except("was", "is"), False)
    )
    by_pair = pairs.groupBy(F.col("x").alias(X), F.col("y").alias(Y))
    return by_pair.agg(
        F.count_if("gain").alias("gained"), F.count_if(~F.col("gain")).alias("lost")
    )
