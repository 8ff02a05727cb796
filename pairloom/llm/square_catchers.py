"""Detect periodic runs in a word stream online, using catchers over power-of-two blocks (based on Kosolobov, 2015).

A *square* of period q is the shortest span that counts as a repetition: max(2q, min_length) words in which words q
positions apart are equal. A *run* is a square extended as far as its period holds.

The part of a square that repeats q words later contains an aligned block whose size is given by ``_block_size``. Each
completed block gets a *catcher*, which checks the next four block lengths for a suffix that matches the block. Only
four catchers of each size are active at a time, so n words take O(n log n) comparisons in the worst case.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from xxhash import xxh3_128_intdigest

# Longer spans are compared by Karp-Rabin fingerprints, with a collision probability of 10^-29 for a billion words.
_DIRECT_COMPARE_WORDS = 32
_HASH_MODULUS = 2**127 - 1
_HASH_BASE = 0x5851F42D4C957F2D14057B7EF767814F


class PeriodicRun(NamedTuple):
    """A run of ``length`` words beginning at word index ``start``, with its smallest ``period``."""

    start: int
    length: int
    period: int


def find_periodic_runs(
    words: Iterable[bytes], min_length: int
) -> Iterator[PeriodicRun]:
    """Yield each run of at least ``min_length`` words and two periods, as soon as it or the input ends."""
    text = _RollingHashText()
    seen = text.words
    min_block_size = _block_size(min_length // 2, min_length)
    # Catchers as (block end, block size), keyed by the block's last word.
    catchers: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
    # Candidate squares as (period, start), keyed by the input length at which they would be complete.
    candidates: dict[int, list[tuple[int, int]]] = defaultdict(list)
    # Keyed by period: each open run's start, and the catchers suspended because they would only rediscover that run.
    run_starts: dict[int, int] = {}
    suspended: dict[int, list[tuple[int, int]]] = defaultdict(list)

    for length, word in enumerate(words, 1):
        seen.append(word)
        for period in [period for period in run_starts if word != seen[-1 - period]]:
            start = run_starts.pop(period)
            yield PeriodicRun(start, length - 1 - start, period)
            for end, size in suspended.pop(period, ()):
                catchers[seen[end - 1]].append((end, size))

        if word in catchers:
            catchers[word] = [
                (end, size) for end, size in catchers[word] if length - end < 4 * size
            ]
            for end, size in catchers[word]:
                period = length - end
                if (
                    size == _block_size(period, min_length)
                    and (start := text.catch(end, size, period)) is not None
                ):
                    candidates[start + max(2 * period, min_length)].append(
                        (period, start)
                    )

        if length in candidates:
            for period, start in sorted(candidates.pop(length)):
                # An open run with the same start means that the square has a smaller period.
                if start not in run_starts.values() and text.recurs(
                    length - period, length - period - start, period
                ):
                    run_starts[period] = start

        size = min_block_size
        while length % size == 0:
            enclosing_periods = [
                period
                for period, start in run_starts.items()
                if period <= size <= length - start
            ]
            (
                suspended[enclosing_periods[0]] if enclosing_periods else catchers[word]
            ).append((length, size))
            size *= 2

    yield from (
        PeriodicRun(start, len(seen) - start, period)
        for period, start in run_starts.items()
    )


def _block_size(period: int, min_length: int) -> int:
    """Return the largest size for which the repeating part of a square is guaranteed to contain an aligned block."""
    repeat_length = max(period, min_length - period)
    return 1 << ((repeat_length + 1).bit_length() - 2)


class _RollingHashText:
    """The words read so far, with rolling hashes for comparing any two spans in constant time."""

    def __init__(self) -> None:
        self.words: list[bytes] = []
        self._prefixes, self._powers = [0], [1]

    def catch(self, end: int, size: int, period: int) -> int | None:
        """Return the index at which ``period`` starts to hold.

        Return None unless the block ending at ``end`` is the first of its size to repeat with that period.
        """
        if not self.recurs(end, size, period) or self.recurs(end - size, size, period):
            return None
        start = end - size
        while size := size // 2:
            start -= size * self.recurs(start, size, period)
        return start

    def recurs(self, end: int, count: int, period: int) -> bool:
        """Return whether the ``count`` words before ``end`` exist and repeat ``period`` words later."""
        start = end - count
        tail_start = end - min(count, _DIRECT_COMPARE_WORDS)
        if (
            start < 0
            or self.words[tail_start:end]
            != self.words[tail_start + period : end + period]
        ):
            return False
        return start == tail_start or self._fingerprint(
            start, count
        ) == self._fingerprint(start + period, count)

    def _fingerprint(self, start: int, count: int) -> int:
        for word in self.words[len(self._prefixes) - 1 :]:
            self._prefixes.append(
                (self._prefixes[-1] * _HASH_BASE + xxh3_128_intdigest(word))
                % _HASH_MODULUS
            )
            self._powers.append(self._powers[-1] * _HASH_BASE % _HASH_MODULUS)
        return (
            self._prefixes[start + count] - self._prefixes[start] * self._powers[count]
        ) % _HASH_MODULUS
