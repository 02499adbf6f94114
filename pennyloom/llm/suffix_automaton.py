"""Minimal automaton that accepts every substring of a set of token sequences (Blumer et al., 1987)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

_ROOT = 0


class SuffixAutomaton:
    """A generalized suffix automaton with fewer than two states per input token."""

    def __init__(self, sequences: Sequence[Sequence[int]]) -> None:
        self._moves: list[dict[int, int]] = [{}]
        self._links, self._lengths = [-1], [0]
        self._prefix_ends: dict[int, list[tuple[int, int]]] = {}
        self.final_states = []
        for sequence_index, sequence in enumerate(sequences):
            state = _ROOT
            for end, token in enumerate(sequence, 1):
                state = self._extend(state, token)
                self._prefix_ends.setdefault(state, []).append((sequence_index, end))
            self.final_states.append(state)
        self._linked_from: list[list[int]] = [[] for _ in self._links]
        for state, suffix_link in enumerate(self._links[1:], 1):
            self._linked_from[suffix_link].append(state)

    def __len__(self) -> int:
        return len(self._moves)

    def matching_statistics(self, tokens: Iterable[int]) -> tuple[list[int], list[int]]:
        """Return the length and state of the longest matching substring ending at each token."""
        transitions = self._moves
        suffix_links = self._links
        max_lengths = self._lengths
        lengths, states = [], []
        state, length = _ROOT, 0
        for token in tokens:
            while state and token not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            if token in transitions[state]:
                state = transitions[state][token]
                length = length + 1
            lengths.append(length)
            states.append(state)
        return lengths, states

    def states_ending_in(self, state: int) -> list[int]:
        """Return ``state`` and all its descendants in the suffix link tree."""
        subtree = [state]
        for parent in subtree:
            subtree.extend(self._linked_from[parent])
        return subtree

    def occurrences(self, state: int) -> list[tuple[int, int]]:
        """Return the sequence index and end position of every occurrence of the substrings represented by ``state``."""
        return [
            occurrence
            for descendant in self.states_ending_in(state)
            for occurrence in self._prefix_ends.get(descendant, ())
        ]

    def _new_state(
        self, length: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self._lengths.append(length)
        self._links.append(suffix_link)
        self._moves.append(transitions)
        return len(self) - 1

    def _extend(self, state: int, token: int) -> int:
        if token in self._moves[state]:
            return self._exact_target(state, token)
        new_state = self._new_state(self._lengths[state] + 1, _ROOT, {})
        while state >= 0 and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._links[state]
        if state >= 0:
            self._links[new_state] = self._exact_target(state, token)
        return new_state

    def _exact_target(self, state: int, token: int) -> int:
        """Return the transition's target state, splitting off a clone if it also represents longer substrings."""
        target = self._moves[state][token]
        if self._lengths[target] == self._lengths[state] + 1:
            return target
        clone = self._new_state(
            self._lengths[state] + 1, self._links[target], dict(self._moves[target])
        )
        self._links[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._links[state]
        return clone
