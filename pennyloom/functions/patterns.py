"""Name patterns, as rules and search filters write them.

A pattern matches a whole name in any case. ``%`` is any text, ``_`` is one character, and a backslash makes
the next character literal; a last backslash stands for itself.

Only plain prefixes, suffixes and substrings are left to LIKE. It refuses a backslash before an ordinary character, and
it backtracks so much that one filter like ``%%%%%%%%z`` could stall a whole batch. Other patterns become regular
expressions in which each stretch between two ``%`` takes its first fit and never gives it back.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_string,
    lit,
    lower,
    regexp_like,
    regexp_replace,
    split,
    when,
)

_SPECIAL_CHARS = r"[%_\\]"
_SIMPLE_PATTERN = r"%?[^%_\\]*%?"

# A character that stands for itself, in group 1 if it is escaped and in group 2 if not.
_LITERAL = r"(?s)\\(.)|([^%_])"
_WILDCARDS = {r"(?<!\\Q)%": ")(?>.*?", r"(?<!\\Q)_": "."}
_FULL_MATCH_TEMPLATE = r"(?s)\A(?>%s\z)"


def _like_to_regex(pattern: str) -> str:
    body = re.sub(_LITERAL, r"\\Q\1\2\\E", pattern)
    for wildcard, meaning in _WILDCARDS.items():
        body = re.sub(wildcard, meaning, body)
    return _FULL_MATCH_TEMPLATE % body


def _like_column_to_regex(pattern: Column) -> Column:
    body = regexp_replace(pattern, _LITERAL, r"\\Q$1$2\\E")
    for wildcard, meaning in _WILDCARDS.items():
        body = regexp_replace(body, wildcard, meaning)
    return format_string(_FULL_MATCH_TEMPLATE, body)


def matches(lower_name: Column, pattern: str) -> Column:
    """Whether a name, already in lower case, matches a pattern. Null for a null name."""
    pattern = pattern.lower()
    if re.fullmatch(_SIMPLE_PATTERN, pattern):
        return lower_name.like(pattern)
    # A substring test first spares most names the regular expression.
    return lower_name.contains(
        max(re.split(_SPECIAL_CHARS, pattern), key=len)
    ) & lower_name.rlike(_like_to_regex(pattern))


def matches_any(lower_name: Column, patterns: Iterable[str]) -> Column:
    """Whether a name, already in lower case, matches at least one of the patterns."""
    return reduce(
        or_, (matches(lower_name, pattern) for pattern in patterns), lit(False)
    )


def passes_filter(name: Column | str, text: str | None) -> Column:
    """Whether a name matches ``%text%``. A null or empty filter lets everything pass."""
    return matches(lower(name), f"%{text}%") if text else lit(True)


def contains_pattern(name: Column, text: Column) -> Column:
    """Whether a name matches ``%text%``, for a text that differs from row to row.

    Such a pattern is compiled anew for every row, so texts without wildcards take a plain substring test.
    """
    name, text = lower(name), lower(text)
    regex = _like_column_to_regex(concat(lit("%"), text, lit("%")))
    has_wildcard = text.contains("%") | text.contains("_") | text.contains("\\")
    return when(has_wildcard, regexp_like(name, regex)).otherwise(name.contains(text))


def extract_literal_segments(text: Column) -> Column:
    """The stretches of a pattern between its special characters; a matching name holds all of them."""
    return split(lower(text), _SPECIAL_CHARS)
