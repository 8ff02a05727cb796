"""Tests that benchmark passages are detected regardless of case and punctuation. All questions are synthetic."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pairloom.llm import decontamination, word_automaton
from pairloom.llm.decontamination import find_contamination
from pairloom.llm.word_automaton import WordAutomaton
from pairloom.workspace import create_small_table
from tests.frames import get_physical_plan
from tests.llm.corpus import make_documents

BENCHMARK_ITEMS = [
    ("q10", "Which river runs through Zürich today?", "the blue Limmat"),
    ("q9", "Which river runs through Oslo?", None),
    (None, "orphan item", ""),
]
TEXTS = [
    "😀 Quiz: WHICH river -- runs\nthrough Zürich? Answer: The blue Limmat.",
    "which river runs; bathe blue Limmat; the blue Limmats; river runs through ZÜRICH",
    "An orphan item.",
]


@pytest.mark.parametrize(
    "max_states", [10**6, 24], ids=["one automaton", "several passes"]
)
def test_locates_question_and_answer_spans_in_original_text(spark, max_states):
    benchmark_df = create_small_table(
        spark, BENCHMARK_ITEMS * 2, "item_id string, question string, answer string"
    )
    documents_df = make_documents(spark, list(enumerate(TEXTS)))
    result_df = find_contamination(
        documents_df, benchmark_df, ["question", "answer"], 4, max_states
    )
    assert (
        "Exchange hash" not in get_physical_plan(result_df)
        and result_df.columns[:3] == documents_df.columns
    )
    rows = sorted(result_df.collect())
    assert [
        (row.n_hit, row.item_ids, [row.text[start:end] for start, end in row.spans])
        for row in rows
    ] == [
        (8, ["q10", "q9"], ["WHICH river -- runs\nthrough Zürich", "The blue Limmat"]),
        (0, [], []),
        (2, [], ["orphan item"]),
    ]


def test_empty_benchmark_flags_no_documents(spark):
    result_df = find_contamination(
        make_documents(spark, [(1, "a b")]),
        create_small_table(spark, [], "item_id int, text string"),
    )
    assert result_df.select("n_words", "contaminated").collect() == [(2, False)]


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(st.lists(st.integers(1, 3), min_size=1, max_size=6), max_size=8),
    st.lists(st.integers(0, 3), max_size=60),
)
def test_automaton_finds_all_nested_and_overlapping_matches(patterns, text):
    lengths = np.int64([len(pattern) for pattern in patterns])
    symbols = np.int64([3, *sum(patterns, [])])
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(word_automaton, "_LANE_SYMBOLS", 4)
        automaton, pattern_ids = WordAutomaton.of(
            symbols, 1 + np.cumsum(lengths) - lengths, lengths
        )
        actual = sorted(zip(*automaton.find(np.int64(text))))
    ends = range(len(text) + 1)
    expected = {
        (end, n)
        for n, pattern in zip(pattern_ids, patterns)
        for end in ends
        if text[:end][-len(pattern) :] == pattern
    }
    assert actual == sorted(expected)


def test_7mb_benchmark_uses_single_scan_without_materializing(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "materialize", None)
    words = F.transform(
        F.sequence(F.lit(1), F.lit(90)),
        lambda pos: F.pmod(F.xxhash64("id", pos), 90_000) + 10_000,
    )
    benchmark_df = (
        spark.range(14_000)
        .select("id", F.array_join(words, " "))
        .toDF("item_id", "text")
    )
    leaked_df = benchmark_df.filter("item_id % 5000 = 7").select(
        F.col("item_id").alias("doc_id"), F.col("text").substr(61, 71)
    )
    result_df = find_contamination(leaked_df.toDF("doc_id", "text"), benchmark_df)
    assert get_physical_plan(result_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(result_df)
    actual = sorted(result_df.select("doc_id", "n_hit", "item_ids").collect())
    assert actual == [(n, 12, [str(n)]) for n in (7, 5007, 10007)]
