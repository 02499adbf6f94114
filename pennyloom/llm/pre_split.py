r"""Pre-tokenization for byte-level BPE: split texts into the words within which merges are applied.

The splits match ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``, but are computed for
a whole batch at once by comparing the classes of adjacent characters.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Collection
from functools import cache
from itertools import pairwise

import numpy as np
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from pennyloom.llm.words import SPACE

OTHER, LETTER, NUMBER, BLANK = range(4)

# Suffixes that form a single word with the preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_PLANE = 1 << 16


@cache
def character_classes() -> np.ndarray:
    """Return the class of every code point, using the tokenizers library's Unicode version rather than Python's."""
    class_table = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for plane_start in range(0, len(class_table), _PLANE):
        plane = (
            "".join(map(chr, range(plane_start, plane_start + _PLANE)))
            .encode(errors="replace")
            .decode()
        )
        for char_class, pattern in (
            (LETTER, r"\p{L}+"),
            (NUMBER, r"\p{N}+"),
            (BLANK, r"\s+"),
        ):
            for _, (start, end) in Split(
                Regex(pattern), "removed", invert=True
            ).pre_tokenize_str(plane):
                class_table[plane_start + start : plane_start + end] = char_class
    return class_table


def word_bounds(
    data: np.ndarray,
    offsets: np.ndarray,
    class_table: np.ndarray,
    special_tokens: Collection[bytes],
) -> np.ndarray:
    """Return the word start offsets in valid UTF-8 texts, plus the final end offset. A special token is one word."""
    content = data.tobytes()
    classes = _classify_bytes(content, class_table)
    special_spans = _find_spans(special_tokens, content, offsets)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[special_spans] = True

    is_start = is_boundary.copy()
    is_start[1:-1] |= classes[1:] != classes[:-1]
    _split_last_whitespace(data, classes, is_boundary, is_start)
    _merge_contractions(data, is_boundary, is_start)
    for start, end in special_spans:
        is_start[start + 1 : end] = False
    return np.flatnonzero(is_start)


def _classify_bytes(content: bytes, class_table: np.ndarray) -> np.ndarray:
    data = np.frombuffer(content, np.uint8)
    classes = np.frombuffer(
        bytearray(content.translate(class_table[:256].tobytes())), np.uint8
    )
    non_ascii = np.flatnonzero(data > 127)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    classes[non_ascii] = np.repeat(
        class_table[code_points], 2 + (code_points > 0x7FF) + (code_points > 0xFFFF)
    )
    return classes


def _find_spans(
    tokens: Collection[bytes], content: bytes, offsets: np.ndarray
) -> np.ndarray:
    present_tokens = sorted(
        (token for token in tokens if token in content), key=len, reverse=True
    )
    pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
    text_spans = pairwise(offsets.tolist()) if present_tokens else ()
    return np.array(
        [
            match.span()
            for span in text_spans
            for match in pattern.finditer(content, *span)
        ],
        np.int64,
    )


def _split_last_whitespace(
    data: np.ndarray, classes: np.ndarray, is_boundary: np.ndarray, is_start: np.ndarray
) -> None:
    """Split off the last whitespace character before a word: a space prefixes the word, any other is its own word."""
    is_last = (classes[:-1] == BLANK) & (classes[1:] != BLANK) & ~is_boundary[1:-1]
    is_prefix_space = is_last & (data[:-1] == SPACE)
    is_start[1:-1] &= ~is_prefix_space
    is_start[:-2] |= is_prefix_space
    standalone_starts = np.flatnonzero(is_last & ~is_prefix_space)
    while (is_continuation := data[standalone_starts] >> 6 == 0b10).any():
        standalone_starts -= is_continuation
    is_start[standalone_starts] = True


def _merge_contractions(
    data: np.ndarray, is_boundary: np.ndarray, is_start: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
