"""Test that streaming jobs process rows exactly once when they fail around a state commit. All data is synthetic."""

from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from pairloom import score_pairs
from pairloom.sources.state import StateStore
from pairloom.streaming import jobs
from pairloom.streaming.sources import streaming_tables
from tests.frames import by_pair, make_incidence
from tests.made_up import write_table

INPUT_BATCHES = [[(2, 10), (2, 10), (3, 10)], [(1, 10), (2, 10), (2, 11), (4, 12)]]
NOW = datetime(2024, 5, 1)


def write_input_batch(folder, batch_index):
    rows = INPUT_BATCHES[batch_index]
    facts = [
        (0, occurrence, node, date(2024, 1, 1), None, NOW) for node, occurrence in rows
    ]
    tables = {
        "term_mentions": [
            (str(node), str(occurrence), None, None, None, NOW, NOW)
            for node, occurrence in rows
        ],
        "condition_occurrence": facts,
        "drug_exposure": facts[:1],
        "procedure_occurrence": [],
    }
    for name, table_rows in tables.items():
        write_table(
            folder / "arrivals" / name / f"{batch_index}.parquet", name, table_rows
        )


@pytest.fixture
def interrupted(spark, tmp_path, monkeypatch):
    """Return a function that runs a job over both input batches with an injected failure.

    The job fails in the second batch after the given number of state commits and is then restarted.
    """

    def run(job_factory, commits_before_failure, **options):
        def catch_up():
            return job_factory(
                streaming_tables(spark, f"{tmp_path}/arrivals"),
                f"{tmp_path}/result",
                **options,
            ).catch_up()

        original_commit = StateStore.commit
        completed_commits = []

        def commit_then_fail(*args, **kwargs):
            if len(completed_commits) < commits_before_failure:
                completed_commits.append(original_commit(*args, **kwargs))
            if len(completed_commits) == commits_before_failure:
                raise RuntimeError("power cut")

        write_input_batch(tmp_path, 0)
        catch_up()
        write_input_batch(tmp_path, 1)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(StateStore, "commit", commit_then_fail)
            catch_up()
        return catch_up()

    return run


@pytest.mark.parametrize(
    "commits", [0, 1], ids=["stopped before the commit", "stopped after the commit"]
)
def test_mentions_are_counted_exactly_once(interrupted, commits):
    nodes = interrupted(jobs.node_frequency_job, commits).nodes()
    assert sorted(nodes.collect()) == [
        ("1", 1, 1, NOW),
        ("2", 2, 4, NOW),
        ("3", 1, 1, NOW),
        ("4", 1, 1, NOW),
    ]


def test_pairs_are_counted_exactly_once(interrupted):
    assert by_pair(interrupted(jobs.pair_count_job, 1).pairs()) == {
        ("1", "2"): 1,
        ("1", "3"): 1,
        ("2", "3"): 1,
    }


def test_monthly_pairs_are_counted_exactly_once(interrupted):
    pairs = interrupted(jobs.monthly_pair_job, 1).pairs()
    assert sorted(pairs.collect()) == [
        (NOW.date(), *pair, 1) for pair in (("1", "2"), ("1", "3"), ("2", "3"))
    ]


def test_episodes_are_extended_exactly_once(interrupted):
    episodes = (
        interrupted(jobs.care_episode_job, 1)
        .episodes()
        .select("occurrence_id", "nodes")
    )
    assert sorted(episodes.collect()) == [(10, [1, 2, 3]), (11, [2]), (12, [4])]


def test_registry_ids_are_stable_and_rows_are_written_exactly_once(interrupted):
    registry = interrupted(jobs.node_registry_job, 1)
    assert dict(registry.dictionary().collect()) == {"2": 1, "3": 2, "1": 3, "4": 4}
    assert sorted(row.node_id for row in registry.encoded().collect()) == [
        1,
        1,
        1,
        1,
        2,
        3,
        4,
    ]


def test_edges_recover_from_failure_between_counting_and_publishing(spark, interrupted):
    edges = interrupted(jobs.clinical_edge_job, 1, cohort_size=9).edges()
    assert by_pair(edges) == by_pair(
        score_pairs(
            make_incidence(spark, sum(INPUT_BATCHES, [])), 9, observed_only=True
        )
    )
