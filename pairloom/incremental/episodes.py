"""Sessionize each occurrence's dated rows into episodes, which can be used as finer-grained occurrences."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairloom.columns import NODE, OCCURRENCE
from pairloom.incremental.history import touched_in
from pairloom.sources.state import StateStore, sum_counts_upsert
from pairloom.workspace import materialize, scratch_scope

FIRST_DATE = "first_date"
LAST_DATE = "last_date"
NODES = "nodes"

_EPISODE_COLUMNS = [OCCURRENCE, FIRST_DATE, LAST_DATE, NODES]
_merge_episode_counts = sum_counts_upsert(_EPISODE_COLUMNS, "copies")


class StoredEpisodes:
    """Persisted episodes per occurrence. A gap of more than ``max_gap_days`` between dates starts a new episode."""

    def __init__(
        self, spark: SparkSession, folder: str, date_col: str, max_gap_days: int
    ):
        self.store = StateStore(
            spark,
            folder,
            {"episodes": _merge_episode_counts},
            sorted_by={"episodes": OCCURRENCE},
        )
        self._date = date_col
        self._max_gap_days = max_gap_days

    def merge(self, incidence: DataFrame, batch: int | None = None) -> None:
        """Merge dated rows, replacing any stored episodes they extend or bridge. Rows may arrive arbitrarily late."""
        with scratch_scope(self.store.spark):
            event_date = F.col(self._date)
            batch_df = incidence.select(
                OCCURRENCE,
                event_date.alias(FIRST_DATE),
                event_date.alias(LAST_DATE),
                NODE,
            )
            batch_df = materialize(batch_df.dropna().distinct())
            affected_df = materialize(self._within_reach(batch_df))
            intervals = batch_df.union(
                affected_df.select(OCCURRENCE, FIRST_DATE, LAST_DATE, F.explode(NODES))
            )
            deltas = (
                self._unite(intervals)
                .withColumn("copies", F.lit(1))
                .union(affected_df.withColumn("copies", F.lit(-1)))
            )
            self.store.commit({"episodes": _merge_episode_counts(deltas)}, batch=batch)

    def episodes(self) -> DataFrame:
        """Return one row per episode, with its first and last date and its distinct ``nodes`` in ascending order."""
        return self.store.read("episodes").select(_EPISODE_COLUMNS)

    def _within_reach(self, batch_df: DataFrame) -> DataFrame:
        """Return the stored episodes within ``max_gap_days`` of the batch's date range for their occurrence."""
        template_df = batch_df.withColumns({NODES: F.array(NODE), "copies": F.lit(1)})
        existing_df = _merge_episode_counts(
            touched_in(self.store, "episodes", batch_df, template_df)
        ).select(_EPISODE_COLUMNS)
        date_ranges = batch_df.groupBy(F.col(OCCURRENCE).alias("loaded")).agg(
            F.date_sub(F.min(FIRST_DATE), self._max_gap_days).alias("since"),
            F.date_add(F.max(LAST_DATE), self._max_gap_days).alias("until"),
        )
        overlaps = [
            F.col(OCCURRENCE) == F.col("loaded"),
            F.col(LAST_DATE) >= F.col("since"),
            F.col(FIRST_DATE) <= F.col("until"),
        ]
        return existing_df.join(date_ranges, overlaps, "left_semi")

    def _unite(self, intervals: DataFrame) -> DataFrame:
        """Merge intervals into episodes. Only distinct date spans are sorted, which bounds skewed window partitions."""
        window = Window.partitionBy(OCCURRENCE).orderBy(FIRST_DATE, LAST_DATE)
        gap_days = F.datediff(
            FIRST_DATE,
            F.max(LAST_DATE).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        spans = (
            intervals.select(OCCURRENCE, FIRST_DATE, LAST_DATE)
            .distinct()
            .withColumn("opens", gap_days > self._max_gap_days)
        )
        numbered_spans = spans.withColumn("episode", F.count_if("opens").over(window))
        by_episode = intervals.join(
            numbered_spans, [OCCURRENCE, FIRST_DATE, LAST_DATE]
        ).groupBy(OCCURRENCE, "episode")
        episodes = by_episode.agg(
            F.min(FIRST_DATE).alias(FIRST_DATE),
            F.max(LAST_DATE).alias(LAST_DATE),
            F.sort_array(F.collect_set(NODE)).alias(NODES),
        )
        return episodes.select(_EPISODE_COLUMNS)
