"""Bitsets of small integers, stored as arrays of longs sized to fit and manipulated with codegen expressions."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Leave the sign bit unused so that arithmetic on a word cannot overflow.
WORD_BITS = 63


@dataclass(frozen=True)
class BitSets:
    """Column expressions for bitsets of integers below ``capacity``. Each bitset is an array of ``width`` words."""

    capacity: int

    @property
    def width(self) -> int:
        return -(-self.capacity // WORD_BITS)

    def empty(self) -> Column:
        return F.array_repeat(F.lit(0).cast("long"), self.width)

    def collect(self, number: str) -> Column:
        """Aggregate the values of the integer column ``number`` into a bitset, ignoring nulls."""
        mask = f"shiftleft(1L, {number} % {WORD_BITS})"
        return F.array(
            [
                F.expr(f"bit_or(if({number} div {WORD_BITS} = {i}, {mask}, 0L))")
                for i in range(self.width)
            ]
        )

    def union(self, sets: Column) -> Column:
        """Aggregate a column of bitsets into their union."""
        return F.array([F.bit_or(sets[i]) for i in range(self.width)])

    def without(self, left: Column, right: Column) -> Column:
        return F.array(
            [left[i].bitwiseAND(F.bitwise_not(right[i])) for i in range(self.width)]
        )

    def numbers(self, bitset: Column) -> Column:
        """Decode a bitset into an array of its members."""

        def decode_word(word: Column, i: Column) -> Column:
            candidates = F.sequence(i * WORD_BITS, i * WORD_BITS + (WORD_BITS - 1))
            members = F.filter(
                candidates, lambda number: F.getbit(word, number % WORD_BITS) == 1
            )
            return F.when(word != 0, members).otherwise(F.array())

        return F.flatten(F.transform(bitset, decode_word))

    def size(self, bitset: Column) -> Column:
        return self.shared(bitset, bitset)

    def shared(self, left: Column, right: Column) -> Column:
        """Return the size of the intersection of two bitsets."""
        return sum(map(F.bit_count, self._common(left, right)), F.lit(0))

    def first_shared(self, left: Column, right: Column) -> Column:
        """Return the smallest member of the intersection of two bitsets, or null if they are disjoint."""
        lowest_set_bits = (
            F.when(
                word != 0,
                i * WORD_BITS + F.bit_count((word - 1).bitwiseAND(F.bitwise_not(word))),
            )
            for i, word in enumerate(self._common(left, right))
        )
        return F.coalesce(*lowest_set_bits, F.lit(None).cast("int"))

    def _common(self, left: Column, right: Column) -> list[Column]:
        return [left[i].bitwiseAND(right[i]) for i in range(self.width)]


def decode_bitset(words: np.ndarray) -> np.ndarray:
    """Return the members of a single bitset. For use in NumPy code on executors."""
    return np.flatnonzero(words[:, None] >> np.arange(WORD_BITS) & 1)


def sets_with(sets: np.ndarray, number: int) -> np.ndarray:
    """Return the indices of the rows of a bitset matrix that contain ``number``. For use in NumPy code on executors."""
    word_index, bit_index = divmod(number, WORD_BITS)
    return np.flatnonzero(sets[:, word_index] >> bit_index & 1)
