"""Tests for onset order: shuffle volume and edge cases. All records are synthetic."""

from datetime import date, timedelta
from itertools import combinations
from statistics import median

import pytest

from pairloom import workspace
from pairloom.analysis.temporal import onset_order
from pairloom.columns import NODE, OCCURRENCE
from pairloom.operators import baskets
from tests.frames import by_pair, get_operator_metrics

NODES, PERSONS = range(20), range(100)
ONSETS = {
    (node, person): (node + 3) * (person + 7) ** 2 % 997
    for node in NODES
    for person in PERSONS
}


def compute_onset_order(spark, rows):
    dated_rows = [
        (node, person, None if day is None else date(2020, 1, 1) + timedelta(day))
        for node, person, day in rows
    ]
    return onset_order(
        workspace.create_small_table(
            spark, dated_rows, f"{NODE} int, {OCCURRENCE} int, day date"
        ),
        "day",
    )


def summary(x, y):
    gaps = [ONSETS[y, person] - ONSETS[x, person] for person in PERSONS]
    return (
        sum(gap > 0 for gap in gaps),
        sum(gap < 0 for gap in gaps),
        gaps.count(0),
        median(gaps),
    )


@pytest.mark.parametrize(
    "block_size", [baskets.BLOCK_SIZE, 8], ids=["whole records", "split records"]
)
def test_counts_and_medians_are_exact(spark, monkeypatch, block_size):
    monkeypatch.setattr(baskets, "BLOCK_SIZE", block_size)
    order_df = compute_onset_order(spark, [(*key, day) for key, day in ONSETS.items()])
    assert by_pair(order_df) == {
        pair: summary(*pair) for pair in combinations(NODES, 2)
    }


def test_pairs_are_not_shuffled_once_per_gap(spark):
    order_df = compute_onset_order(spark, [(*key, day) for key, day in ONSETS.items()])
    assert len(order_df.collect()) == 190
    assert (
        max(get_operator_metrics(order_df, "Exchange", "shuffleRecordsWritten"))
        == 190 * workspace.MIN_TASKS
    )


def test_sort_partitions_scale_with_gap_count(spark, monkeypatch):
    monkeypatch.setattr(workspace, "ROWS_PER_SORT", 500)
    order_df = compute_onset_order(spark, [(*key, day) for key, day in ONSETS.items()])
    assert len(order_df.collect()) == 190
    assert (
        max(get_operator_metrics(order_df, "Exchange", "numPartitions"))
        >= 190 * len(PERSONS) / 500
    )


def test_handles_null_dates_null_ids_and_duplicate_rows(spark):
    one_null_gap_rows = [
        row
        for person, gap in enumerate([None, 2, 5, 9])
        for row in ((1, person, 0), (2, person, gap))
    ]
    half_null_gap_rows = [(3, 4, 0), (4, 4, None), (3, 5, 7), (4, 5, 0)]
    edge_case_rows = [
        (1, 1, 0),
        (1, 1, None),
        (5, 6, None),
        (6, 6, 0),
        (None, 7, 0),
        (7, 7, 3),
        (8, None, 1),
        (9, None, 1),
    ]
    assert by_pair(
        compute_onset_order(
            spark, one_null_gap_rows + half_null_gap_rows + edge_case_rows
        )
    ) == {
        (1, 2): (3, 0, 0, 3.5),
        (3, 4): (0, 1, 0, -7),
        (5, 6): (0, 0, 0, None),
        (None, 7): (1, 0, 0, 3),
        (8, 9): (0, 0, 1, 0),
    }
    assert compute_onset_order(spark, []).isEmpty()
