"""Test that the memory usage of sorted search does not grow with the number of trials."""

import numpy as np
from pyspark.sql import functions as F

from pairloom import workspace
from pairloom.analysis import sorted_search
from pairloom.analysis.records import similar_occurrences
from tests.frames import make_incidence


def test_later_trials_merge_only_top_n_candidates_in_bounded_partitions(
    spark, monkeypatch
):
    candidate_counts = []
    max_partition_sizes = []
    original_merge = sorted_search._merged

    def merge_spy(matches, *args):
        matches = workspace.materialize(matches)
        candidate_counts.append(matches.select("query", "item").distinct().count())
        merged_df = original_merge(matches, *args)
        max_partition_sizes.append(
            max(
                size
                for _, size in merged_df.groupBy(F.spark_partition_id())
                .count()
                .collect()
            )
        )
        return merged_df

    monkeypatch.setattr(sorted_search, "_merged", merge_spy)
    monkeypatch.setattr(workspace, "ROWS_PER_SORT", 24_000, raising=False)
    incidence = np.random.default_rng(0).random((4_000, 60)).argsort(axis=1) < 8
    facts = make_incidence(spark, np.argwhere(incidence.T).tolist())
    actual = similar_occurrences(facts, 5).orderBy("occurrence_id", "place").toPandas()

    overlaps = incidence.astype(np.float32) @ incidence.T
    assert (
        np.mean(
            actual.shared_nodes.to_numpy().reshape(4_000, 5)
            >= np.sort(overlaps, axis=1)[:, -6, None]
        )
        >= 0.9
    )
    assert (
        max(candidate_counts[1:]) < 1.5 * len(actual)
        and max(max_partition_sizes) < len(actual) / 6
    )
