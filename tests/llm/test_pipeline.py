"""End-to-end tests of the corpus pipeline, from raw documents to shards, checking each stage against its own input."""

from collections import Counter
from itertools import pairwise

import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpus import read_rows


@pytest.fixture(scope="module")
def stages(spark, made_up_corpus):
    """Run the pipeline once and return the (input rows, output rows) of each stage, keyed by stage name."""
    snapshots = []

    def capture_input(stage):
        def wrapper(session, docs, folder):
            snapshots.append(docs.collect())
            return stage(session, docs, folder)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            corpus_pipeline,
            "STAGES",
            [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
        )
        snapshots.append(corpus_pipeline.run(spark, made_up_corpus).collect())
    assert all(
        rows[0].__fields__ == snapshots[0][0].__fields__ for rows in snapshots[:-1]
    )
    return dict(zip(dict(corpus_pipeline.STAGES), pairwise(snapshots)))


def test_quality_rules_drop_failed_documents_and_boilerplate_but_keep_clean_prose(
    stages,
):
    input_rows, output_rows = stages["quality_rules"]
    passing = {
        row.doc_id: row.text
        for row in input_rows
        if not brute_force.quality_metrics(row.text)["base_failed"]
    }
    assert {row.doc_id for row in output_rows} == set(passing)
    assert not any("About us" in row.text for row in output_rows if row.source == "hot")
    assert all(row.n_chars == len(row.text) for row in output_rows)


def test_deduplication_keeps_first_document_of_each_near_duplicate_group(stages):
    input_rows, output_rows = stages["near_duplicates"]
    components = brute_force.hamming_components(
        {row.doc_id: brute_force.simhash(row.text) for row in input_rows}, 3
    )
    assert (
        sorted(output_rows)
        == sorted(row for row in input_rows if components[row.doc_id] == row.doc_id)
        != sorted(input_rows)
    )


def test_decontamination_removes_contaminated_documents(stages, made_up_corpus):
    input_rows, output_rows = stages["decontamination"]
    items = [
        (row["item_id"], row["text"]) for row in read_rows(made_up_corpus, "benchmark")
    ]
    scans = brute_force.contamination([row.text for row in input_rows], items)
    assert (
        sorted(output_rows)
        == sorted(row for row, (_, n_hit, _) in zip(input_rows, scans) if not n_hit)
        != sorted(input_rows)
    )


def test_mixing_upsamples_some_documents_and_drops_others(stages):
    input_rows, output_rows = stages["mixing"]
    assert set(output_rows) < set(input_rows) and max(
        Counter(output_rows).values()
    ) in (2, 3)


def test_sharding_assigns_each_row_a_unique_shard_and_slot(stages):
    input_rows, output_rows = stages["sharding"]
    assert Counter(row[:5] for row in output_rows) == Counter(map(tuple, input_rows))
    sizes = Counter(row.shard for row in output_rows)
    assert (
        set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    )
    assert {(row.shard, row.slot) for row in output_rows} == {
        (shard, n) for shard in sizes for n in range(sizes[shard])
    }
