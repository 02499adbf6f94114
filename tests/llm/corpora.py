"""Small test corpora. All texts, pages, labels and vectors here are synthetic."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Mapping
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.samples import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two WORDS",
    "ÉCLAIR éclair İstanbul 漢字 🙂🙂 no\N{NO-BREAK SPACE}break next\x85line unit\x1fseparator",
    "nul\0inside and a very" + "long" * 300 + " word",
    "  padded\n\n\nlines \t ",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "fingerprint component_id node score shard positions variant carried key digest vector n_words a.b".split()


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple] | Mapping
) -> DataFrame:
    """Build a documents DataFrame coalesced to three partitions, with extra columns to expose name collisions."""
    rows = rows.items() if isinstance(rows, Mapping) else rows
    return with_conflicting_columns(make_df(spark, "doc_id long, text string", rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))).coalesce(3)


def random_text(rng: Random, num_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def split_words(text: str | None, lower: bool = False) -> list[str]:
    encoded = (text or "").encode()
    return re.findall(
        r"[^\x20\x09-\x0D]+", (encoded.lower() if lower else encoded).decode()
    )


def in_fold_zero(doc_id: int, num_folds: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % num_folds == 0


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component, using naive set merging."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}
