"""Test the online run detector against a brute-force comparison of a text with all its shifts. All texts are synthetic."""

from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pairloom.llm import square_catchers
from pairloom.llm.periodic_runs import collapse_periodic_runs
from pairloom.llm.square_catchers import find_periodic_runs
from tests.frames import get_physical_plan
from tests.llm import brute_force
from tests.llm.corpus import make_documents, generate_text

# Nested repetitions, truncated so that they can start or end mid-period.
NESTED_REPEATS = st.recursive(
    st.text("abc", min_size=1, max_size=4),
    lambda inner: st.builds(
        lambda parts, repeats, offset: ("".join(parts) * repeats)[offset:400],
        st.lists(inner, min_size=1, max_size=3),
        st.integers(1, 9),
        st.integers(0, 3),
    ),
)


def find_sorted_runs(letters, min_length=12):
    return sorted(
        find_periodic_runs((letter.encode() for letter in letters), min_length),
        key=lambda run: (run[0], run[2]),
    )


def fibonacci_word(length):
    previous, word = "a", "ab"
    while len(word) < length:
        previous, word = word, word + previous
    return word[:length]


@pytest.mark.parametrize("min_length", [2, 5, 12])
def test_all_short_binary_sequences_match_brute_force(min_length):
    for letters in product("ab", repeat=13):
        assert find_sorted_runs(letters, min_length) == brute_force.runs(
            letters, min_length
        )


@settings(max_examples=500, deadline=None, derandomize=True)
@given(
    st.lists(NESTED_REPEATS, max_size=4).map("".join),
    st.sampled_from([2, 3, 12, 12, 33]),
)
def test_nested_and_overlapping_repetitions(letters, min_length):
    assert find_sorted_runs(letters, min_length) == brute_force.runs(
        letters, min_length
    )


ADVERSARIAL_TEXTS = {
    "one word": lambda length: "a" * length,
    "two long runs": lambda length: ("a" * (length // 2) + "b") * 2,
    "a slipped loop": lambda length: ("ab" * (length // 4) + "a") * 2,
    "fibonacci": fibonacci_word,
}


@pytest.mark.parametrize("name", ADVERSARIAL_TEXTS)
def test_adversarial_texts_need_at_most_n_log_n_comparisons(name, monkeypatch):
    assert find_sorted_runs(ADVERSARIAL_TEXTS[name](3_000)) == brute_force.runs(
        ADVERSARIAL_TEXTS[name](3_000)
    )
    comparisons = []
    original_recurs = square_catchers._RollingHashText.recurs
    monkeypatch.setattr(
        square_catchers._RollingHashText,
        "recurs",
        lambda *args: comparisons.append(1) or original_recurs(*args),
    )
    find_sorted_runs(ADVERSARIAL_TEXTS[name](2**15))
    assert len(comparisons) < 2 * 15 * 2**15


def test_run_is_yielded_at_first_mismatch():
    words = iter([b"start", *[b"tick", b"tock"] * 7, b"stop", b"unread"])
    assert next(find_periodic_runs(words, 12)) == (1, 14, 2)
    assert list(words) == [b"unread"]


def test_runs_are_listed_and_collapsed_to_their_first_period(spark):
    passage = generate_text("passage", 700)
    texts = [
        "Go:\n" + "on and " * 6 + "\ton\n\nEnd.",
        "no " * 11,
        "x " * 12 + "y " * 12,
        f"{passage}\n{passage}",
        None,
    ]
    collapsed_df = collapse_periodic_runs(make_documents(spark, list(enumerate(texts))))
    assert "Exchange" not in get_physical_plan(collapsed_df)
    assert [
        (row.text, row.n_dropped, row.runs, row.longest_run)
        for row in sorted(collapsed_df.collect())
    ] == [
        ("Go:\non and\n\nEnd.", 11, [(1, 13, 2)], (1, 13, 2)),
        (texts[1], 0, [], None),
        ("x y ", 22, [(0, 12, 1), (12, 12, 1)], (0, 12, 1)),
        (passage, 700, [(0, 1400, 700)], (0, 1400, 700)),
        (None, 0, [], None),
    ]
