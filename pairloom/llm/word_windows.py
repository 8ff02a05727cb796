"""Sliding word windows (n-grams) over one shard of documents, as NumPy arrays.

A word's position (``places`` in attribute names) is its index within the shard.
"""

from collections.abc import Iterator
from functools import cached_property
from typing import Any, NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from pairloom.llm.spans import word_bounds

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class DistinctWindows(NamedTuple):
    """Each distinct window's hash, first position and count, and whether it and its predecessor always co-occur."""

    hashes: np.ndarray
    places: np.ndarray
    counts: np.ndarray
    continues: np.ndarray


class WordWindows:
    """All sliding windows of ``window`` consecutive words in ``texts``. Windows never cross a text boundary."""

    def __init__(self, texts: list[bytes], window: int):
        self._window = window
        hashes_per_text = [
            np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)
            for text in texts
        ]
        self._word_hashes = np.concatenate(
            [*hashes_per_text, np.zeros(window, np.uint64)]
        )
        self._word_counts = np.array(
            [len(hashes) for hashes in hashes_per_text], np.int64
        )

    @cached_property
    def places(self) -> np.ndarray:
        """The start position of each window."""
        text_ends = np.repeat(np.cumsum(self._word_counts), self._word_counts)
        return np.flatnonzero(np.arange(len(text_ends)) + self._window <= text_ends)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(np.cumsum(self._word_counts), positions, side="right")

    def anchors(self) -> np.ndarray:
        """Return the anchor of each window: the minimum hash among its n-grams of half the window length.

        Identical windows have the same anchor, and neighbouring windows often share one (Schleimer et al., "Winnowing").
        """
        ngram_size = (self._window + 1) // 2
        ngram_hashes = self._run_hashes(ngram_size)
        num_words = len(self._word_hashes) - self._window
        min_hashes = ngram_hashes[:num_words].copy()
        for shift in range(1, self._window - ngram_size + 1):
            np.minimum(
                min_hashes, ngram_hashes[shift : shift + num_words], out=min_hashes
            )
        return min_hashes[self.places]

    def anchor_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct anchors and the number of occurrences of each anchor's n-gram."""
        anchors = self.anchors()
        distinct_anchors = np.unique_counts(
            anchors[np.diff(anchors, prepend=anchors[:1] - 1) != 0]
        ).values
        sorted_hashes = np.sort(self._run_hashes((self._window + 1) // 2))
        return distinct_anchors, np.searchsorted(
            sorted_hashes, distinct_anchors, side="right"
        ) - np.searchsorted(sorted_hashes, distinct_anchors)

    def distinct_with(self, anchors: np.ndarray) -> DistinctWindows:
        """Return the distinct windows whose anchor is in ``anchors``."""
        positions = self.places[np.asarray(pc.is_in(self.anchors(), pa.array(anchors)))]
        hashes, first_indices, window_ids, counts = np.unique_all(
            self._run_hashes(self._window)[positions]
        )
        prev_ids = np.where(
            np.diff(positions, prepend=-2) == 1, np.roll(window_ids, 1), -1
        )
        expected_prev_ids = prev_ids[first_indices]
        mismatch_counts = np.bincount(
            window_ids[prev_ids != expected_prev_ids[window_ids]], minlength=len(hashes)
        )
        is_continuation = (
            (expected_prev_ids >= 0)
            & (mismatch_counts == 0)
            & (counts[expected_prev_ids] == counts)
        )
        return DistinctWindows(
            hashes, positions[first_indices], counts, is_continuation
        )

    def _run_hashes(self, ngram_size: int) -> np.ndarray:
        """Return the hash of the ``ngram_size`` words starting at each position."""
        num_ngrams = len(self._word_hashes) - ngram_size + 1
        hashes = np.zeros(num_ngrams, np.uint64)
        for shift in range(ngram_size):
            hashes += self._word_hashes[shift : shift + num_ngrams]
            hashes *= _HASH_MULTIPLIER
        return hashes.view(np.int64)


class WordStream:
    """Whitespace-normalized concatenation of ``texts``, with a newline after each so that no match spans two texts."""

    def __init__(self, texts: list[bytes]):
        self._bytes = b"".join(b" %b \n" % b" ".join(text.split()) for text in texts)
        self._starts, self._ends = word_bounds(self._bytes)
        newline_offsets = np.flatnonzero(
            np.frombuffer(self._bytes, np.uint8) == ord("\n")
        )
        self.text_ends = np.searchsorted(self._starts, newline_offsets)

    def quote(self, positions: np.ndarray, max_words: int) -> list[bytes]:
        """Extract up to ``max_words`` words starting at each position, joined by single spaces."""
        ends = self._ends[np.minimum(positions + max_words, len(self._ends)) - 1]
        return [
            b" ".join(self._bytes[start:end].split())
            for start, end in zip(self._starts[positions], ends)
        ]

    @staticmethod
    def pattern(phrase: bytes) -> str:
        """Convert a phrase to an automaton key: one character per byte, space-padded so that only whole words match."""
        return f" {phrase.decode('latin-1')} "

    def matches(self, automaton: ahocorasick.Automaton) -> Iterator[tuple[int, Any]]:
        """Yield the exclusive end position of each match and the matched pattern's value in ``automaton``."""
        for end_index, value in automaton.iter(self._bytes.decode("latin-1")):
            yield int(self._ends.searchsorted(end_index)) + 1, value
