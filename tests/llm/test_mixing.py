"""Tests for source mixing: per-source targets, copy counts and inclusion probabilities."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pairloom.llm.mixing import mix_sources, explode_copies
from tests.llm.corpus import make_documents


def test_excess_of_capped_sources_is_redistributed_until_all_are_within_cap(spark):
    counts = {"tiny": 1, "small": 9, None: 40, "large": 45, "unlisted": 5}
    sources = [source for source, count in counts.items() for _ in range(count)]
    documents = make_documents(
        spark,
        [
            *((n, "w " * 10, source) for n, source in enumerate(sources)),
            (-1, None, "mute"),
        ],
    )
    mixed_df = mix_sources(
        documents, {"tiny": 5, "small": 3, None: 3, "large": 1, "mute": 7}
    )

    stats_df = mixed_df.groupBy("source").agg(
        F.max("target"), F.sum("taken"), F.min("copies"), F.max("copies")
    )
    actual = {row.source: row[1:] for row in stats_df.collect()}
    assert {
        source: actual[source] for source in ("tiny", "small", "unlisted", "mute")
    } == {
        "tiny": (30, 30, 3, 3),
        "small": (270, 270, 3, 3),
        "unlisted": (0, 0, 0, 0),
        "mute": (0, 0, 0, 0),
    }
    assert actual[None] == (pytest.approx(525), pytest.approx(525, abs=5), 1, 2)
    assert actual["large"] == (pytest.approx(175), pytest.approx(175, abs=5), 0, 1)
    assert explode_copies(mixed_df).groupBy().sum("size").first()[0] == sum(
        taken for _, taken, _, _ in actual.values()
    )


@pytest.fixture(scope="module")
def sample(spark):
    """Return a function that samples 40% of one source with four preference weights; the highest guarantees inclusion."""
    documents = spark.range(8000).select(
        F.col("id").alias("doc_id"), F.lit("a b").alias("text"), F.lit("web")
    )
    preference = F.lit([1, 2, 3, 1000])[(F.col("doc_id") % 4).cast("int")]

    def draw_sample(partitions, seed):
        df = documents.toDF("doc_id", "text", "source").repartition(partitions)
        return (
            mix_sources(df, {"web": 1}, preference, total_share=0.4, seed=seed)
            .orderBy("doc_id")
            .toPandas()
        )

    return draw_sample


@pytest.fixture(scope="module")
def first_sample(sample):
    return sample(partitions=2, seed=0)


def test_sample_has_exact_size_and_follows_inclusion_probabilities(first_sample):
    groups = first_sample.groupby(first_sample.doc_id % 4)
    assert first_sample.copies.sum() == 3200
    assert groups.inclusion.mean().tolist() == pytest.approx([0.1, 0.2, 0.3, 1.0])
    assert groups.copies.mean().tolist() == pytest.approx(
        [0.1, 0.2, 0.3, 1.0], abs=0.025
    )
    assert groups.copies.min()[3] == 1


def test_sample_depends_on_seed_but_not_partitioning(
    sample, first_sample, like_a_cluster
):
    assert sample(partitions=7, seed=0).equals(first_sample)
    assert np.mean(sample(partitions=2, seed=1).copies != first_sample.copies) > 0.1
