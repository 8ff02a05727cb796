"""An Aho-Corasick automaton for matching word windows (n-grams), stored in flat arrays.

Symbols are word ids and each state takes 13 bytes, so indexing a benchmark takes about 20 times its size in memory.
States are numbered in breadth-first order, which keeps the transitions sorted so that a lookup is a binary search.
"""

from dataclasses import dataclass

import numpy as np

# Symbol for out-of-vocabulary words and for the separator between texts. It resets the automaton to the root.
OTHER = 0
_ROOT = 0
_LANE_SYMBOLS = 128


@dataclass(frozen=True)
class WordAutomaton:
    """Array-backed automaton. ``transitions[s]`` encodes the edge into state ``s`` as ``parent * alphabet + symbol``.

    ``failures`` holds each state's failure link (the state of its longest proper suffix), and ``matching`` is true if
    the state or any of its suffixes is a complete window. ``terminals`` lists the states of complete windows. A
    window's id is its index in ``terminals``, and ``lengths`` holds its length in words.
    """

    alphabet: int
    transitions: np.ndarray
    failures: np.ndarray
    matching: np.ndarray
    terminals: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(
        cls, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple["WordAutomaton", np.ndarray]:
        """Build an automaton from the given windows of ``symbols``, and return it with the id of each window."""
        alphabet_size = int(symbols.max(initial=OTHER)) + 1
        states = np.full(len(starts), _ROOT, np.int64)
        levels, level_ends = [np.array([-1])], [1]
        for depth in range(lengths.max(initial=0)):
            is_active = lengths > depth
            level, level_indices = np.unique_inverse(
                states[is_active] * alphabet_size + symbols[starts[is_active] + depth]
            )
            states[is_active] = level_ends[-1] + level_indices
            levels.append(level)
            level_ends.append(level_ends[-1] + len(level))

        terminals, first_indices, window_ids, _ = np.unique_all(states)
        failures = np.full(level_ends[-1], _ROOT, np.int32)
        matching = np.zeros(level_ends[-1], bool)
        matching[terminals] = True
        automaton = cls(
            alphabet_size,
            np.concatenate(levels),
            failures,
            matching,
            terminals,
            lengths[first_indices],
        )
        for level, start, end in zip(levels[2:], level_ends[1:], level_ends[2:]):
            failures[start:end] = automaton._advance(
                failures[level // alphabet_size], level % alphabet_size
            )
            matching[start:end] |= matching[failures[start:end]]
        return automaton, window_ids

    def find(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the exclusive end position and window id of every match in ``symbols``.

        The input is scanned in one vectorized pass over parallel lanes. Each lane overlaps the previous one by the
        longest window length minus one, so that it is in the correct state when it reaches its own symbols.
        """
        overlap = int(self.lengths.max(initial=1)) - 1
        num_lanes = -(-len(symbols) // _LANE_SYMBOLS)
        padded = np.pad(
            symbols,
            (overlap, num_lanes * _LANE_SYMBOLS - len(symbols)),
            constant_values=OTHER,
        )
        states = np.full(num_lanes, _ROOT)
        state_history = np.empty((overlap + _LANE_SYMBOLS, num_lanes), np.int32)
        for step in range(len(state_history)):
            states = state_history[step] = self._advance(
                states, padded[step::_LANE_SYMBOLS][:num_lanes]
            )

        states = state_history[overlap:].T.ravel()
        positions = np.arange(len(states))
        matches = [np.empty((2, 0), np.int64)]
        while (has_match := self.matching[states]).any():
            positions = positions[has_match]
            states = states[has_match]
            window_ids, is_terminal = _search_sorted(self.terminals, states)
            matches.append(
                np.array([positions[is_terminal] + 1, window_ids[is_terminal]])
            )
            states = self.failures[states]
        return tuple(np.hstack(matches))

    def _advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Advance each state by one symbol, following failure links until a transition matches."""
        next_states = np.full(len(states), _ROOT)
        pending = np.flatnonzero(symbols != OTHER)
        states = states[pending]
        while len(pending):
            targets, has_transition = _search_sorted(
                self.transitions,
                states.astype(np.int64) * self.alphabet + symbols[pending],
            )
            next_states[pending[has_transition]] = targets[has_transition]
            should_retry = ~has_transition & (states != _ROOT)
            pending = pending[should_retry]
            states = self.failures[states[should_retry]]
        return next_states


def _search_sorted(
    sorted_array: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(sorted_array.searchsorted(values), len(sorted_array) - 1)
    return indices, sorted_array[indices] == values
