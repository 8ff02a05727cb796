"""Test that merging byte-range fragments reproduces the alignment of the full text. All texts are synthetic."""

from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pairloom.llm import fragments, token_alignment
from pairloom.llm.fragments import EMPTY, TEXT_START, count_links
from pairloom.llm.token_alignment import align_tokenizers
from pairloom.llm.tokenizer_pair import TokenizerPair, byte_ranges
from tests.llm import brute_force
from tests.llm.corpus import make_documents, edge_case_texts, generate_text

EDGE_CASE_FRAGMENTS = [
    *"ab Z09'.\t\n\x1c\x85\xa0 　é😀語",
    "  ",
    " the",
    "'ll",
    "xxxxxxxxx",
    "<|endoftext|>",
    "<s>",
]


@pytest.fixture(scope="module")
def files(tokenizer_folder):
    return (
        tokenizer_folder / "byte_bpe_50k.json",
        tokenizer_folder / "piece_bpe_32k.model",
    )


@pytest.fixture(scope="module")
def pair(files):
    return TokenizerPair(files[0].read_text(encoding="utf-8"), files[1].read_bytes())


@pytest.fixture(scope="module")
def groups_of(tokenizer_folder):
    return brute_force.make_token_grouper(tokenizer_folder)


def encode_groups(groups):
    return [
        2 * token_id + side
        for group in groups
        for side, ids in enumerate(group)
        for token_id in ids
    ]


@settings(max_examples=400, deadline=None, derandomize=True)
@given(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), min_size=1, max_size=30).map("".join)
    | st.text(min_size=1),
    st.integers(1, 12),
    st.randoms(use_true_random=False),
)
def test_fragment_merge_is_associative_and_matches_full_text_alignment(
    pair, groups_of, text, range_bytes, rng
):
    contexts, starts, ends = map(
        list, zip(*byte_ranges(f" {text}".encode(), range_bytes))
    )
    parts = [TEXT_START, *pair.fragments(contexts, starts, ends)]
    parts.insert(rng.randint(0, len(parts)), EMPTY)
    while len(parts) > 1:
        index = rng.randrange(len(parts) - 1)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    assert parts[0].closed.tolist() == encode_groups(groups_of(text))


def test_word_spanning_many_ranges_is_tokenized_at_most_twice():
    text = b" short " + b"x" * 10_000 + b" end"
    assert sum(len(context) for context, _, _ in byte_ranges(text, 100)) < 2 * len(text)


def test_counts_links_in_batches_without_duplicate_pairs(monkeypatch):
    monkeypatch.setattr(fragments, "LINKS_AT_A_TIME", 50)
    rng = np.random.default_rng(0)
    groups = [
        [rng.integers(0, 30, rng.integers(1, 40)).tolist() for _ in "AB"]
        for _ in range(20)
    ]
    batches = list(count_links(np.int32(encode_groups(groups))))
    actual = sorted(((a, b), count) for batch in batches for a, b, count in zip(*batch))
    assert len(batches) > 10 and actual == sorted(
        Counter(link for group in groups for link in product(*group)).items()
    )


def test_deep_merge_tree_and_shuffled_counts_match_brute_force(
    spark, files, groups_of, monkeypatch, like_a_cluster
):
    monkeypatch.setattr(token_alignment, "MAX_BROADCAST_PAIRS", 60)
    long_text = generate_text("long", 1_500)
    texts = [
        *edge_case_texts()[:-1],
        long_text,
        long_text,
        f"{long_text} a marker ▁ reads as a space",
        *EDGE_CASE_FRAGMENTS,
    ]
    # Both copies of the long text share an ID but still count as two documents.
    ids = [texts.index(text) for text in texts]
    alignment = align_tokenizers(
        make_documents(spark, list(zip(ids, texts))), *files, range_bytes=200, fan_in=4
    )

    expected = list(map(groups_of, texts))
    groups = [
        (doc_id, index, *group)
        for doc_id, doc_groups in zip(ids, expected)
        for index, group in enumerate(doc_groups)
    ]
    assert sorted(row[1:] for row in alignment.groups().collect()) == sorted(groups)
    support = (
        alignment.table.select("document", "doc_id")
        .join(alignment.support(), "document")
        .drop("document")
    )
    totals = [
        (doc_id, *sums)
        for doc_id, sums in zip(ids, brute_force.link_support(expected))
        if sums[0]
    ]
    assert sorted(support.collect()) == sorted(totals)


def test_rejects_non_byte_level_tokenizer(files, tokenizer_folder):
    with pytest.raises(ValueError, match="byte-level"):
        TokenizerPair(
            (tokenizer_folder / "word_bpe_49k.json").read_text(encoding="utf-8"),
            files[1].read_bytes(),
        )
