"""Text normalization helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
)

# The left and right single quotation marks that phone keyboards insert for an apostrophe.
CURLY_APOSTROPHES = "‘’"

# The lookbehind keeps matching linear-time on strings with long runs of internal whitespace.
_OUTER_WHITE_SPACE = r"(?U)\A\s++|(?<!\s)\s++\z"


def normalize_apostrophes(text: Column) -> Column:
    """Replace curly apostrophes with ASCII apostrophes."""
    for apostrophe in CURLY_APOSTROPHES:
        text = replace(text, lit(apostrophe), lit("'"))
    return text


def strip_white_space(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` removes only ASCII spaces."""
    return regexp_replace(text, _OUTER_WHITE_SPACE, "")


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase sequences of letters."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}]+"), 0)
