"""Generalized suffix automaton for substring matching over sequences (Blumer et al., 1987)."""

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np

ROOT = 0

# Out-of-vocabulary token, also used as the separator between token streams.
UNKNOWN = -1

# Minimum ratio of a lane's length to its warm-up prefix, which overlaps the previous lane.
_WARMUPS_PER_LANE = 8


class SuffixAutomaton:
    """A suffix automaton, in which a state represents substrings with the same end positions.

    These are the suffixes of the state's longest substring, with lengths ranging from
    ``lengths[links[state]] + 1`` to ``lengths[state]``. ``links`` holds the suffix links and
    ``moves`` holds the transitions.
    """

    def __init__(self, sequences: Iterable[Iterable[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.links = [-1]
        self.lengths = [0]
        for sequence in sequences:
            state = ROOT
            for token in sequence:
                state = self._extend(state, token)

    def window_states(self, sequence: Iterable[int], size: int) -> Iterator[int]:
        """Yield the state of each sliding window of ``size`` tokens in an indexed sequence."""
        state = ROOT
        for end, token in enumerate(sequence, start=1):
            state = self.moves[state][token]
            if self.lengths[self.links[state]] >= size:
                state = self.links[state]
            if end >= size:
                yield state

    def _add_state(self, length: int, link: int, transitions: dict[int, int]) -> int:
        self.moves.append(transitions)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.moves) - 1

    def _extend(self, last_state: int, token: int) -> int:
        if token in self.moves[last_state]:
            return self._exact_target(last_state, token)
        new_state = self._add_state(self.lengths[last_state] + 1, ROOT, {})
        state = last_state
        while state >= ROOT and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.links[state]
        if state >= ROOT:
            self.links[new_state] = self._exact_target(state, token)
        return new_state

    def _exact_target(self, state: int, token: int) -> int:
        """Return the target state for ``token``, cloned if it also represents longer substrings."""
        target = self.moves[state][token]
        length = self.lengths[state] + 1
        if self.lengths[target] == length:
            return target
        clone = self._add_state(length, self.links[target], dict(self.moves[target]))
        self.links[target] = clone
        while state >= ROOT and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.links[state]
        return clone


class FlatAutomaton:
    """A read-only automaton over zero-based token IDs, stored in arrays to reduce memory use."""

    def __init__(self, automaton: SuffixAutomaton, n_tokens: int):
        self.links = np.array(automaton.links, np.int32)
        self.lengths = np.array(automaton.lengths, np.int32)
        root_transitions, *transitions = automaton.moves
        self._from_root = np.full(n_tokens + 1, ROOT, np.int32)
        self._from_root[list(root_transitions)] = list(root_transitions.values())

        sources = np.repeat(
            np.arange(1, len(transitions) + 1), list(map(len, transitions))
        )
        keys = sources << 32 | np.fromiter(chain.from_iterable(transitions), np.int64)
        targets = np.fromiter(
            chain.from_iterable(map(dict.values, transitions)), np.int32
        )
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._targets = targets[order]

    def longest_matches(
        self, tokens: np.ndarray, limit: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and length of the longest match, up to ``limit``, ending at each token.

        A match depends only on the last ``limit`` tokens, so the stream is split into lanes, each
        with a warm-up prefix of ``limit - 1`` tokens. Each vectorized step advances all lanes.
        """
        warmup = limit - 1
        lane_width = max(min(_WARMUPS_PER_LANE * limit, len(tokens)), 1)
        n_lanes = -(-len(tokens) // lane_width)
        padded = np.pad(tokens, (warmup, lane_width), constant_values=UNKNOWN)
        states, lengths = np.zeros((2, warmup + lane_width + 1, n_lanes), np.int32)
        for step in range(warmup + lane_width):
            next_tokens = padded[step::lane_width][:n_lanes]
            state, length = self._advance(states[step], lengths[step], next_tokens)
            state[length > limit] = self.shortened(state[length > limit], limit)
            states[step + 1], lengths[step + 1] = state, np.minimum(length, limit)
        return tuple(
            lanes[limit:].T.ravel()[: len(tokens)] for lanes in (states, lengths)
        )

    def shortened(self, states: np.ndarray, size: int) -> np.ndarray:
        """Return the states for the ``size``-token suffixes of matches at least that long."""
        while (is_longer := self.lengths[self.links[states]] >= size).any():
            states = np.where(is_longer, self.links[states], states)
        return states

    def _advance(
        self, states: np.ndarray, lengths: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend each match by its token, following suffix links until a transition exists."""
        next_states = self._from_root[tokens]
        next_lengths = (next_states != ROOT).astype(np.int32)
        active_lanes = np.flatnonzero((states != ROOT) & (next_states != ROOT))
        states = states[active_lanes]
        lengths = lengths[active_lanes]
        while len(active_lanes):
            keys = states.astype(np.int64) << 32 | tokens[active_lanes]
            indices = self._keys.searchsorted(keys)
            has_transition = self._keys[indices] == keys
            next_states[active_lanes[has_transition]] = self._targets[
                indices[has_transition]
            ]
            next_lengths[active_lanes[has_transition]] = lengths[has_transition] + 1
            states = self.links[states]
            needs_fallback = ~has_transition & (states != ROOT)
            active_lanes = active_lanes[needs_fallback]
            states = states[needs_fallback]
            lengths = self.lengths[states]
        return next_states, next_lengths
