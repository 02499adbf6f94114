"""Detect licence names and notices in documents, so that a corpus can be filtered by licence.

All templates share one suffix automaton. Each text is streamed through it once to compute its matching statistics.
Licence names are read directly from those statistics. Long matches are chained in template order to find the spans of
a notice that the text covers, so a notice is detected even when it is rewrapped, commented out or lightly reworded.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pennyloom.llm.licence_templates import NAME_TEMPLATES, NOTICE_TEMPLATES, Template
from pennyloom.llm.suffix_automaton import SuffixAutomaton
from pennyloom.llm.tasks import Columns, select_id_and_text, map_texts
from pennyloom.llm.words import LOWER_ALPHANUMERIC, Words

FINDINGS_SCHEMA = """doc_id long, n_words long, names array<struct<label: string, first_word: long>>,
    notices array<struct<label: string, first_word: long, end_word: long, coverage: double,
                         template_spans: array<struct<start: int, end: int>>>>"""

# The automaton is broadcast; this limit keeps it to about 100 MB of memory per worker.
MAX_TEMPLATE_WORDS = 200_000

_UNKNOWN = -1


class _Match(NamedTuple):
    """An exact match of ``length`` words, identified by its end positions in a text and a template."""

    end_word: int
    template_end: int
    length: int


@dataclass(frozen=True)
class _Chain:
    """A sequence of matches ordered in both the text and the template, with the template spans they cover."""

    first_word: int
    end_word: int
    spans: tuple[tuple[int, int], ...]
    covered: int

    @classmethod
    def of(cls, match: _Match) -> _Chain:
        span = match.template_end - match.length, match.template_end
        return cls(match.end_word - match.length, match.end_word, (span,), match.length)

    def continued(self, match: _Match, max_gap: int) -> _Chain | None:
        """Return this chain extended by the match, or None if it adds no words or the gap exceeds ``max_gap``."""
        advances = (
            match.end_word - self.end_word,
            match.template_end - self.spans[-1][1],
        )
        added_words = min(match.length, *advances)
        if added_words <= 0 or max(advances) - added_words > max_gap:
            return None
        span = match.template_end - added_words, match.template_end
        return _Chain(
            self.first_word,
            match.end_word,
            (*self.spans, span),
            self.covered + added_words,
        )


def _best_chains(matches: Iterable[_Match], max_gap: int) -> Iterator[_Chain]:
    """Yield the highest-coverage chain ending at each match, given one template's matches in text order."""
    active_chains: list[_Chain] = []
    for match in matches:
        new_chain = _Chain.of(match)
        active_chains = [
            chain
            for chain in active_chains
            if chain.end_word >= new_chain.first_word - max_gap
        ]
        extended_chains = filter(
            None, (chain.continued(match, max_gap) for chain in active_chains)
        )
        active_chains.append(
            max([new_chain, *extended_chains], key=lambda chain: chain.covered)
        )
        yield active_chains[-1]


class _Scanner:
    """Licence matcher backed by one suffix automaton over all templates, with names indexed before notices."""

    def __init__(
        self,
        names: Sequence[Template],
        notices: Sequence[Template],
        min_match: int,
        max_gap: int,
    ) -> None:
        self._templates = [*names, *notices]
        self._name_count = len(names)
        self._max_gap = max_gap
        words = Words.of(
            pa.array([template.text.encode() for template in self._templates]),
            LOWER_ALPHANUMERIC,
        )
        if len(words) > MAX_TEMPLATE_WORDS or not words.counts.all():
            raise ValueError(
                f"each template needs a word, and all together may have {MAX_TEMPLATE_WORDS}"
            )
        tokens = words.to_arrow().dictionary_encode()
        self._vocabulary = tokens.dictionary
        self._sizes = words.counts.tolist()
        sequences = np.split(tokens.indices.to_numpy(), words.offsets[1:-1])
        self._automaton = SuffixAutomaton([sequence.tolist() for sequence in sequences])
        self._long_enough = [min(min_match, size) for size in self._sizes]

    def scan(self, chunk: pa.RecordBatch) -> Columns:
        """Return the licence names and notices found in each text."""
        words = Words.of(chunk["text"], LOWER_ALPHANUMERIC)
        statistics = self._matching_statistics(words)
        names = [[] for _ in range(len(chunk))]
        notices = [[] for _ in range(len(chunk))]
        for text_idx, first_word, label in sorted(self._names(statistics)):
            names[text_idx].append({"label": label, "first_word": first_word})
        for text_idx, matches in self._long_matches(statistics).items():
            notices[text_idx] = self._notices(matches)
        return {
            "doc_id": chunk["doc_id"],
            "n_words": words.counts,
            "names": names,
            "notices": notices,
        }

    def _matching_statistics(self, words: Words) -> np.ndarray:
        """Return the longest match at each in-vocabulary word as four rows: text index, end, length and state."""
        tokens = (
            pc.index_in(words.to_arrow(), self._vocabulary)
            .fill_null(_UNKNOWN)
            .to_numpy()
        )
        known = np.flatnonzero(tokens != _UNKNOWN)
        text_indices = np.searchsorted(words.offsets, known, "right") - 1
        # A single unknown token resets the automaton, so insert one per run of unknown words or text boundary.
        stream = np.insert(
            tokens[known],
            np.flatnonzero(np.diff(known + text_indices) > 1) + 1,
            _UNKNOWN,
        )
        statistics = np.array(
            self._automaton.matching_statistics(stream.tolist()), np.int64
        )
        lengths, states = statistics[:, stream != _UNKNOWN]
        return np.stack(
            [text_indices, known + 1 - words.offsets[text_indices], lengths, states]
        )

    def _names(self, statistics: np.ndarray) -> Iterator[tuple[int, int, str]]:
        *_, lengths, states = statistics
        for template_idx, final_state in enumerate(
            self._automaton.final_states[: self._name_count]
        ):
            size, label = self._sizes[template_idx], self._templates[template_idx].label
            ends_in_name = (lengths >= size) & np.isin(
                states, self._automaton.states_ending_in(final_state)
            )
            yield from (
                (text_idx, end - size, label)
                for text_idx, end in statistics[:2, ends_in_name].T.tolist()
            )

    def _long_matches(
        self, statistics: np.ndarray
    ) -> dict[int, dict[int, list[_Match]]]:
        """Return the maximal matches that meet the minimum length, grouped by text and notice template."""
        lengths = statistics[2]
        is_maximal = np.diff(lengths, append=0) <= 0
        is_long = lengths >= min(
            self._long_enough[self._name_count :], default=MAX_TEMPLATE_WORDS
        )
        matches = defaultdict(lambda: defaultdict(list))
        for text_idx, end, length, state in statistics[
            :, is_maximal & is_long
        ].T.tolist():
            for template_idx, template_end in self._automaton.occurrences(state):
                if (
                    template_idx >= self._name_count
                    and length >= self._long_enough[template_idx]
                ):
                    matches[text_idx][template_idx].append(
                        _Match(end, template_end, length)
                    )
        return matches

    def _notices(self, matches: dict[int, list[_Match]]) -> list[dict]:
        """Greedily select non-overlapping notices, ranked by matched word count times template coverage."""
        chains = [
            (idx, chain)
            for idx, group in matches.items()
            for chain in _best_chains(group, self._max_gap)
        ]
        chains.sort(
            key=lambda pair: (-(pair[1].covered ** 2) / self._sizes[pair[0]], pair[0])
        )
        is_assigned = np.zeros(max(chain.end_word for _, chain in chains), bool)
        notices = []
        for template_idx, chain in chains:
            passage_mask = is_assigned[chain.first_word : chain.end_word]
            if not passage_mask.any():
                passage_mask[:] = True
                notices.append(
                    {
                        "label": self._templates[template_idx].label,
                        "first_word": chain.first_word,
                        "end_word": chain.end_word,
                        "coverage": chain.covered / self._sizes[template_idx],
                        "template_spans": chain.spans,
                    }
                )
        return sorted(notices, key=lambda notice: notice["first_word"])


def scan_licences(
    documents: DataFrame,
    names: Sequence[Template] = NAME_TEMPLATES,
    notices: Sequence[Template] = NOTICE_TEMPLATES,
    min_match: int = 4,
    max_gap: int = 20,
) -> DataFrame:
    """Find every licence name and every passage matching a notice template in each document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased, indexed from 0. A passage
    chains matches of at least ``min_match`` words (or an entire shorter notice) at most ``max_gap`` words apart. Its
    ``template_spans`` are the matched word ranges of the notice, and ``coverage`` is the fraction of the notice they
    cover. If several notices match a passage equally well, the first is used.

    Each row is scanned in full and independently, without a shuffle, so duplicate rows and null ids are preserved. A
    null or empty text has no words and no findings. Other columns are ignored, and empty input produces no rows.
    """
    scanner = documents.sparkSession.sparkContext.broadcast(
        _Scanner(names, notices, min_match, max_gap)
    )
    return map_texts(
        select_id_and_text(documents),
        lambda chunk: scanner.value.scan(chunk),
        FINDINGS_SCHEMA,
    )
