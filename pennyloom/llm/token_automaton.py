"""A deterministic finite automaton (DFA) over tokens that accepts exactly the sequences that BPE produces.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024). It starts
with one state that loops on every byte. The gadget for a merge of ``u`` and ``v`` adds an arc ``uv`` alongside every
path ``u, v``, and redirects the arcs ``u`` to a copy of their target without the arc ``v``. All arcs of one token
therefore share a target, and a state is fully described by its set of missing arcs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np

from pennyloom.llm.arrays import sizes_to_offsets, ranges

# Sentinel for the last entry of each token-indexed table. It has zero length and targets the start state.
NO_TOKEN = -1

_END_OF_WORD = 256

# With fewer words than this, vectorized operations are slower than a plain loop.
_SMALL_BATCH_WORDS = 24


class Merge(NamedTuple):
    """A BPE merge rule: the ids of the two input tokens and of the merged token."""

    left: int
    right: int
    made: int


def _arc_columns(
    byte_tokens: Sequence[int], merges: Sequence[Merge], size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's transition table column and the column range that each merge's gadget removes.

    A state without the arc ``v`` never gains one for a token that later merges build by extending ``v`` to the right.
    Placing those tokens after ``v``, latest first, makes them contiguous. Tokens that no range distinguishes share a
    column.
    """
    subtree_sizes = [1] * size
    offsets = []
    widths = []
    for left, right, merged in reversed(merges):
        offsets.append(subtree_sizes[left])
        subtree_sizes[left] += subtree_sizes[merged]
        widths.append(subtree_sizes[right])
    positions = np.zeros(size, np.int64)
    positions[byte_tokens] = sizes_to_offsets(np.take(subtree_sizes, byte_tokens))[:-1]
    for (left, _, merged), offset in zip(merges, reversed(offsets), strict=True):
        positions[merged] = positions[left] + offset
    starts = positions[[merge.right for merge in merges]]
    removed_ranges = np.stack(
        [starts, starts + np.array(widths[::-1], np.int64)], axis=1
    )
    boundaries = np.unique(removed_ranges)
    return np.searchsorted(boundaries, positions, "right"), np.searchsorted(
        boundaries, removed_ranges, "right"
    )


def _apply_gadgets(
    byte_tokens: Sequence[int], merges: Sequence[Merge], removed_ranges: np.ndarray
) -> dict[int, int]:
    """Map every token that has arcs to its target state, encoded as a bitset of that state's missing columns."""
    missing_arcs = dict.fromkeys(byte_tokens, 0)
    for (left, right, merged), (low, high) in zip(
        merges, removed_ranges.tolist(), strict=True
    ):
        if (
            left in missing_arcs
            and right in missing_arcs
            and not missing_arcs[left] >> low & 1
        ):
            missing_arcs[merged] = missing_arcs[right]
            missing_arcs[left] |= (1 << high) - (1 << low)
    return missing_arcs


class _LabelTrie:
    """A trie of token labels that finds the tokens matching at a byte position, longest first."""

    def __init__(self, tokens: Mapping[bytes, int], size: int) -> None:
        prefixes = sorted(
            sorted(
                {label[:end] for label in tokens for end in range(1, len(label) + 1)}
            ),
            key=len,
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        parents = np.array([nodes[prefix[:-1]] for prefix in prefixes[256:]], np.int64)
        child_counts = np.bincount(parents, minlength=len(nodes))
        self._before_children = sizes_to_offsets(child_counts) + 255
        self._child_ranks = np.zeros(
            (len(nodes), _END_OF_WORD + 1), np.min_scalar_type(child_counts.max())
        )
        self._child_ranks[parents, [prefix[-1] for prefix in prefixes[256:]]] = ranges(
            1, child_counts
        )

        longest = {b"": NO_TOKEN}
        for prefix in prefixes:
            longest[prefix] = tokens.get(prefix, longest[prefix[:-1]])
        self._longest = np.array([longest[prefix] for prefix in prefixes])
        self.next_shorter = np.full(size, NO_TOKEN)
        self.next_shorter[list(tokens.values())] = [
            longest[label[:-1]] for label in tokens
        ]

    def longest_tokens(self, data: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
        """Return the longest token that starts at each byte and does not cross a word boundary."""
        symbols = np.pad(data.astype(np.uint16), (0, 1))
        symbols[word_offsets] = _END_OF_WORD
        deepest = nodes = data.astype(np.int64)
        starts = np.arange(len(data))
        while len(starts):
            symbols = symbols[1:]
            ranks = self._child_ranks.take(nodes * (_END_OF_WORD + 1) + symbols[starts])
            active = np.flatnonzero(ranks > 0)
            starts = starts[active]
            nodes = self._before_children[nodes[active]] + ranks[active]
            deepest[starts] = nodes
        return self._longest[deepest]


class TokenAutomaton:
    """DFA transition tables built from the ``labels`` of all token ids and from ``merges`` in priority order."""

    def __init__(self, labels: Sequence[bytes], merges: Sequence[Merge]) -> None:
        size = len(labels) + 1
        byte_tokens = [token for token, label in enumerate(labels) if len(label) == 1]
        columns, removed_ranges = _arc_columns(byte_tokens, merges, size)
        targets = _apply_gadgets(byte_tokens, merges, removed_ranges)

        row_bytes = int(max(columns.max(), removed_ranges.max(initial=0))) // 8 + 1
        row_offsets = {
            state: index * row_bytes
            for index, state in enumerate(dict.fromkeys([0, *targets.values()]))
        }
        self._lacking = np.frombuffer(
            b"".join(state.to_bytes(row_bytes, "little") for state in row_offsets),
            np.uint8,
        )
        self._target_rows = np.zeros(size, np.int64)
        self._target_rows[list(targets)] = [
            row_offsets[state] for state in targets.values()
        ]
        self._column_bytes = columns // 8
        self._column_bits = (1 << columns % 8).astype(np.uint8)
        self._lengths = np.array([*map(len, labels), 0])
        self._trie = _LabelTrie({labels[token]: token for token in targets}, size)

    def has_arc(self, previous: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return whether the target state of each ``previous`` token has an arc for the corresponding next token."""
        return (
            self._lacking[self._target_rows[previous] + self._column_bytes[tokens]]
            & self._column_bits[tokens]
            == 0
        )

    def encode(
        self, data: np.ndarray, word_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize ``data``, split into words at ``word_offsets``, and return the tokens and per-word token offsets.

        Each word has exactly one accepting path. All words are searched in lockstep: each tries its longest match
        first and backtracks one arc when no candidates remain. No position is reached twice, so the number of steps
        is linear in the number of bytes.
        """
        longest = np.append(self._trie.longest_tokens(data, word_offsets), NO_TOKEN)
        token_by_end = np.full(len(data) + 1, NO_TOKEN)
        pos = word_offsets[:-1]
        start = word_offsets[:-1]
        end = word_offsets[1:]
        tokens = longest[pos]
        while len(pos) > _SMALL_BATCH_WORDS:
            previous = np.where(pos == start, NO_TOKEN, token_by_end[pos])
            exhausted = np.flatnonzero(tokens == NO_TOKEN)
            accepted = self.has_arc(previous, tokens)
            accepted[exhausted] = False
            pos = pos + self._lengths[tokens] * accepted
            token_by_end[pos[accepted]] = tokens[accepted]

            token_by_end[pos[exhausted]] = NO_TOKEN
            tokens[exhausted] = previous[exhausted]
            pos[exhausted] -= self._lengths[tokens[exhausted]]

            tokens = np.where(accepted, longest[pos], self._trie.next_shorter[tokens])
            active = np.flatnonzero(pos < end)
            pos = pos[active]
            start = start[active]
            end = end[active]
            tokens = tokens[active]
        for search_state in np.stack([pos, start, end, tokens], axis=1).tolist():
            self._finish_alone(
                *search_state, memoryview(longest), memoryview(token_by_end)
            )
        token_ends = np.flatnonzero(token_by_end != NO_TOKEN)
        return token_by_end[token_ends], np.searchsorted(
            token_ends, word_offsets, "right"
        )

    def _finish_alone(
        self,
        pos: int,
        start: int,
        end: int,
        token: int,
        longest: memoryview,
        token_by_end: memoryview,
    ) -> None:
        """Finish the search with a scalar loop for one of the remaining words, which may be very long."""
        tables = (
            self._target_rows,
            self._column_bytes,
            self._column_bits,
            self._lengths,
            self._trie.next_shorter,
        )
        missing_arcs, rows, column_bytes, column_bits, lengths, next_shorter = map(
            memoryview, (self._lacking, *tables)
        )
        while pos < end:
            previous = NO_TOKEN if pos == start else token_by_end[pos]
            if token == NO_TOKEN:
                token_by_end[pos] = NO_TOKEN
                pos = pos - lengths[previous]
                token = next_shorter[previous]
            elif (
                missing_arcs[rows[previous] + column_bytes[token]] & column_bits[token]
            ):
                token = next_shorter[token]
            else:
                pos += lengths[token]
                token_by_end[pos], token = token, longest[pos]
