"""An Aho-Corasick automaton over word ids, stored in flat arrays using 13 bytes per state."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# The input is split into lanes of this many words, scanned in lockstep to vectorize transitions.
_LANE_WORDS = 128


@dataclass(frozen=True)
class AhoCorasickAutomaton:
    """A pattern trie with failure links. State 0 is the root, and no pattern contains word id 0.

    Attributes:
        edges: Incoming edge of each state, encoded as ``parent << 32 | word_id``. States are
            numbered breadth-first, so the array is sorted and supports binary search.
        failures: Failure link of each state, pointing to the state of its longest proper suffix.
        reports: Whether each state is a match state: a pattern ends in it or in any suffix state.
        depth: Length of the longest pattern, in words.
    """

    edges: np.ndarray
    failures: np.ndarray
    reports: np.ndarray
    depth: int

    @classmethod
    def build(
        cls, word_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[AhoCorasickAutomaton, np.ndarray]:
        """Build an automaton from slices of ``word_ids``. Also return each pattern's end state."""
        states = np.zeros(len(starts), np.int64)
        levels = [np.zeros(1, np.int64)]
        bounds = [1]
        for depth in range(lengths.max(initial=0)):
            (active,) = np.nonzero(lengths > depth)
            edge_keys = states[active] << 32 | word_ids[starts[active] + depth]
            level, inverse = np.unique(edge_keys, return_inverse=True)
            states[active] = bounds[-1] + inverse
            levels.append(level)
            bounds.append(bounds[-1] + len(level))
        failures = np.zeros(bounds[-1], np.int32)
        is_match = np.zeros(bounds[-1], bool)
        automaton = cls(np.concatenate(levels), failures, is_match, len(bounds) - 1)
        is_match[states] = True
        for level, level_slice in zip(levels[2:], map(slice, bounds[1:], bounds[2:])):
            failures[level_slice] = automaton._step(
                failures[level >> 32], level & 0xFFFFFFFF
            )
            is_match[level_slice] |= is_match[failures[level_slice]]
        return automaton, states

    def scan(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of word positions and the match states that end at them.

        A state depends only on the last ``depth`` words, so each lane starts that many words early.
        """
        n_lanes = max(math.ceil(len(word_ids) / _LANE_WORDS), 1)
        padded = np.zeros(self.depth + n_lanes * _LANE_WORDS, np.int64)
        padded[self.depth : self.depth + len(word_ids)] = word_ids
        states, visited = np.zeros(n_lanes, np.int64), []
        for step in range(self.depth + _LANE_WORDS):
            states = self._step(states, padded[step::_LANE_WORDS][:n_lanes])
            visited.append(states)

        states = np.stack(visited[self.depth :], axis=1).ravel()
        positions, matches = np.arange(len(states)), []
        while len(positions):
            positions = positions[self.reports[states]]
            states = states[self.reports[states]]
            matches.append((positions, states))
            states = self.failures[states]
        return tuple(map(np.concatenate, zip(*matches)))

    def _step(self, states: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Advance each state by one word, following failure links on a mismatch."""
        next_states, (lanes,) = np.zeros(len(states), np.int64), np.nonzero(word_ids)
        states = states[lanes].astype(np.int64)
        while len(lanes):
            edge_keys = states << 32 | word_ids[lanes]
            targets = np.searchsorted(self.edges, edge_keys, "right") - 1
            has_edge = self.edges[targets] == edge_keys
            next_states[lanes[has_edge]] = targets[has_edge]
            needs_fallback = ~has_edge & (states > 0)
            lanes = lanes[needs_fallback]
            states = self.failures[states[needs_fallback]].astype(np.int64)
        return next_states
