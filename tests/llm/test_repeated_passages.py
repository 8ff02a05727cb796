"""Tests for substring deduplication on texts with overlapping repeats within and across documents."""

import random
from collections import Counter

import pytest

from pairloom.llm import repeated_passages
from pairloom.llm.repeated_passages import remove_repeated_passages
from pairloom.operators import skew
from tests.frames import get_physical_plan
from tests.llm import brute_force
from tests.llm.corpus import make_documents


def make_overlapping_texts(vocabulary):
    """Generate texts spliced from earlier ones. With a small vocabulary, windows also repeat by chance and self-overlap."""
    rng = random.Random(len(vocabulary))
    word_lists = []
    for _ in range(150):
        words = rng.choices(vocabulary, k=rng.randrange(25))
        for earlier in rng.sample(word_lists, min(2, len(word_lists))):
            start = rng.randint(0, len(earlier))
            words += earlier[start : start + rng.randrange(30)] * rng.randint(
                1, 2
            ) + rng.choices(vocabulary, k=2)
        word_lists.append(words)
    return [
        "".join(word + rng.choice([" ", " ", "\n", "\t "]) for word in words)
        for words in word_lists
    ]


@pytest.mark.parametrize(("window", "alphabet"), [(2, 40), (5, 4), (12, 2), (20, 300)])
def test_removes_later_occurrences_across_shards_and_automata(
    spark, monkeypatch, window, alphabet
):
    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", 1500)
    monkeypatch.setattr(repeated_passages, "AUTOMATON_CHARS", 300)
    monkeypatch.setattr(repeated_passages, "SHARDS_PER_AUDIENCE", 3)
    texts = make_overlapping_texts(["a", "aa", *(f"é{n}" for n in range(alphabet - 2))])
    cleaned_df = remove_repeated_passages(
        make_documents(spark, list(enumerate(texts))[::-1]), window
    )
    actual = [brute_force.words(row.text) for row in sorted(cleaned_df.collect())]
    assert actual == brute_force.without_repeats(texts, window)


def test_duplicate_rows_are_spread_across_shards_and_deduplicated(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", 4000)
    texts = make_overlapping_texts([f"w{n}" for n in range(50)])
    rows = [
        row
        for n, text in enumerate(texts)
        for row in [(n, text)] * (400 if n == 70 else 1)
    ]
    rows += [(200, "too short")] * 600 + [
        (None, f"a row without any id at all {texts[90]}")
    ] * 300
    documents = make_documents(spark, rows[::-1])

    sharded_df, _ = repeated_passages._assign_shards(documents)
    shard_sizes_df = (
        sharded_df.selectExpr("shard", "length(body) AS size")
        .groupBy("shard")
        .sum("size")
    )
    assert (
        max(size for _, size in shard_sizes_df.collect())
        < 2 * repeated_passages.SHARD_BYTES
        < 400 * len(texts[70])
    )
    cleaned_rows = remove_repeated_passages(documents, window=5).collect()
    expected = brute_force.without_repeats([text for _, text in rows], 5)
    actual = Counter((row.doc_id, *brute_force.words(row.text)) for row in cleaned_rows)
    assert actual == Counter(
        (doc_id, *kept_words) for (doc_id, _), kept_words in zip(rows, expected)
    )


@pytest.mark.parametrize("broadcast_groups", [skew.MAX_BROADCAST_GROUPS, 0])
def test_hot_passage_is_split_into_blocks_and_deduplicated(
    spark, like_a_cluster, monkeypatch, broadcast_groups
):
    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", 600)
    monkeypatch.setattr(repeated_passages, "PROBE_STRIDE", 2)
    monkeypatch.setattr(repeated_passages, "PROBED_SHARDS_PER_BLOCK", 3)
    monkeypatch.setattr(skew, "MAX_BROADCAST_GROUPS", broadcast_groups)
    notice = "all rights are reserved by the owner of this page"
    texts = [
        f"{text} {notice}"
        for text in make_overlapping_texts([f"w{n}" for n in range(50)])
    ]
    documents = make_documents(spark, list(enumerate(texts))[::-1])

    sharded_df, shard_count = repeated_passages._assign_shards(documents)
    hot_anchors, hot_windows = repeated_passages._find_hot_keys(
        sharded_df, shard_count, 5
    )
    candidates = hot_windows.spread(
        repeated_passages._candidate_windows(
            sharded_df.groupBy("shard"), 5, hot_anchors
        )
    ).collect()
    max_block_size = max(
        Counter((row.hash, row[skew.BLOCK]) for row in candidates).values()
    )
    assert 3 * max_block_size < max(Counter(row.hash for row in candidates).values())

    cleaned_df = remove_repeated_passages(documents, window=5)
    actual = [brute_force.words(row.text) for row in sorted(cleaned_df.collect())]
    assert actual == brute_force.without_repeats(texts, 5)
    plan_lines = get_physical_plan(cleaned_df).partition("Initial Plan")[0].splitlines()
    assert (
        sum("TableScan" in line and skew.BLOCKS not in line for line in plan_lines) == 1
    ), "the texts are read again"
    assert (
        sum(
            "FlatMapCoGroupsInArrow" in line and "continues#" in line
            for line in plan_lines
        )
        == 1
    ), "windows are relisted"


def test_removed_spans_use_original_offsets_and_whitespace_is_preserved(spark):
    rows = [
        (None, "one two three"),
        (2, "Größe 😀\n\none\ttwo  three\nend"),
        (1, "one two three"),
        (3, "One two three"),
    ]
    cleaned_df = remove_repeated_passages(
        make_documents(spark, [*rows, *[(4, "x y z")] * 2]), window=3
    )
    actual = sorted(
        ((row.doc_id or 9, row.text, row.removed_spans) for row in cleaned_df.collect())
    )
    assert actual == [
        (1, "one two three", []),
        (2, "Größe 😀\n\n\nend", [(9, 23)]),
        (3, "One two three", []),
        (4, "", [(0, 5)]),
        (4, "x y z", []),
        (9, "", [(0, 13)]),
    ]
    final_plan = get_physical_plan(cleaned_df).partition("Initial Plan")[0]
    assert final_plan.count("TableScan") == 1, "the texts are shuffled more than once"
