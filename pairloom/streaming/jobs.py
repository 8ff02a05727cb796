"""Structured Streaming job definitions.

Rows can arrive years late and must still be counted, so no watermark could safely evict keys from Spark's state store.
State is persisted in tables instead. Each micro-batch is committed atomically with its batch ID, and Spark retries an
incomplete batch with the same ID, so rows are processed exactly once across restarts.
"""

from dataclasses import dataclass
from typing import Generic, Protocol, TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pairloom.incremental.counts import StoredCounts, StoredEdges, StoredFrequencies
from pairloom.incremental.episodes import StoredEpisodes
from pairloom.incremental.registry import NodeRegistry
from pairloom.sources.clinical import DATE, dated_incidence, person_incidence
from pairloom.sources.state import StateStore
from pairloom.sources.tables import Tables
from pairloom.streaming.sources import MENTIONS

MONTH = "month_start"


class Mergeable(Protocol):
    """A persisted result whose ``merge`` is idempotent for a given batch ID."""

    store: StateStore

    def merge(self, batch_df: DataFrame, batch_id: int | None = None, /) -> None: ...


Result = TypeVar("Result", bound=Mergeable)


@dataclass(frozen=True)
class StreamingJob(Generic[Result]):
    """A streaming DataFrame, ``rows``, and the persisted ``result`` it is merged into."""

    rows: DataFrame
    result: Result

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query, triggering at ``interval`` (e.g. ``"5 minutes"``) or, if unset, until caught up.

        The checkpoint is stored alongside the result, since neither is usable without the other.
        """
        writer = self.rows.writeStream.foreachBatch(self.result.merge)
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return writer.option(
            "checkpointLocation", f"{self.result.store.folder}/progress"
        ).start()

    def catch_up(self) -> Result:
        """Process all available files, then stop and return the result."""
        self.start().awaitTermination()
        return self.result


def node_frequency_job(streams: Tables, folder: str) -> StreamingJob[StoredFrequencies]:
    """Build a job that incrementally updates per-term counts."""
    return StreamingJob(
        streams.read(MENTIONS), StoredFrequencies(streams.spark, folder)
    )


def pair_count_job(streams: Tables, folder: str) -> StreamingJob[StoredCounts]:
    """Build a job that updates term pair counts, pairing late-arriving terms with a document's existing terms."""
    return StreamingJob(streams.read(MENTIONS), StoredCounts(streams.spark, folder))


def monthly_pair_job(streams: Tables, folder: str) -> StreamingJob[StoredCounts]:
    """Build a job that updates term pair counts by calendar month of ``noted_at``; late rows update their own month."""
    monthly_df = (
        streams.read(MENTIONS)
        .withColumn(MONTH, F.trunc(F.to_date("noted_at"), "month"))
        .dropna(subset=[MONTH])
    )
    return StreamingJob(monthly_df, StoredCounts(streams.spark, folder, by=[MONTH]))


def node_registry_job(streams: Tables, folder: str) -> StreamingJob[NodeRegistry]:
    """Build a job that assigns each new term a stable integer ID and stores the encoded mentions."""
    return StreamingJob(streams.read(MENTIONS), NodeRegistry(streams.spark, folder))


def clinical_edge_job(
    streams: Tables, folder: str, cohort_size: int
) -> StreamingJob[StoredEdges]:
    """Build a job that updates a scored edge table from the three fact streams, for a fixed cohort size."""
    return StreamingJob(
        person_incidence(streams), StoredEdges(streams.spark, folder, cohort_size)
    )


def care_episode_job(
    streams: Tables, folder: str, max_gap_days: int = 30
) -> StreamingJob[StoredEpisodes]:
    """Build a job that updates each person's episodes of care from the three fact streams."""
    return StreamingJob(
        dated_incidence(streams),
        StoredEpisodes(streams.spark, folder, DATE, max_gap_days),
    )
