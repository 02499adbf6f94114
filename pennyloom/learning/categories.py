"""Suggest a category from the payee name.

Each transaction has five features, from most to least specific: the payee name within its budget, the last word
of that name ("market", "clinic") within its budget, both of those across all budgets, and a constant fallback.
The model stores the most frequent category for each observed feature. A transaction gets the category of the
feature with the highest weighted confidence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    inline,
    lit,
    struct,
    try_element_at,
)

from pennyloom.functions.text import words
from pennyloom.operators.joins import join_per_group
from pennyloom.operators.ranking import top_name_by

UNCATEGORIZED = "Uncategorized"

_PAYEE_KEYS = ["budget_id", "payee_name"]

# Pseudocount added to each feature's total to account for unseen categories.
_SMOOTHING_COUNT = 0.25


def is_labelled() -> Column:
    """Check whether a row's category is a usable label: not empty, uncategorized or a split."""
    return ~col("category_name").isin("", UNCATEGORIZED, "Split")


def _build_feature(text: Column, trust: float, *, own_budget: bool) -> Column:
    scope = col("budget_id") if own_budget else lit(None).cast("long")
    return struct(
        struct(scope.alias("budget_id"), text.alias("text")).alias("clue"),
        lit(trust).alias("trust"),
    )


def _explode_features(payees: DataFrame) -> DataFrame:
    """Explode payees into one row per feature (``clue``) with its weight (``trust``).

    Budget-scoped features get more weight because category names differ between budgets.
    """
    full_name = concat(lit("name:"), array_join("words", " "))
    last_word = concat_ws("", lit("trade:"), try_element_at("words", lit(-1)))
    features = array(
        _build_feature(full_name, trust=1.0, own_budget=True),
        _build_feature(last_word, trust=0.9, own_budget=True),
        _build_feature(full_name, trust=0.7, own_budget=False),
        _build_feature(last_word, trust=0.6, own_budget=False),
        _build_feature(lit(""), trust=0.1, own_budget=False),
    )
    return payees.withColumn("words", words("payee_name")).select("*", inline(features))


def train_category_model(labelled: DataFrame) -> DataFrame:
    """Compute each feature's most frequent category and its share of the rows, smoothed to discount rare features."""
    features = _explode_features(
        labelled.groupBy(*_PAYEE_KEYS, "category_name").count()
    )
    category_counts = features.groupBy("clue", "category_name").agg(
        F.sum("count").alias("votes")
    )
    top_category = top_name_by(col("category_name"), col("votes"))
    return category_counts.groupBy("clue").agg(
        top_category["name"].alias("suggested_category"),
        (top_category["figure"] / (F.sum("votes") + _SMOOTHING_COUNT)).alias(
            "confidence"
        ),
    )


def suggest_categories(model: DataFrame, df: DataFrame) -> DataFrame:
    """Add ``suggested_category`` and ``confidence`` columns, based only on each row's budget and payee."""
    candidates = _explode_features(df.select(*_PAYEE_KEYS).distinct()).join(
        model, "clue"
    )
    ranking_key = struct(
        (col("trust") * col("confidence")).alias("weight"),
        "suggested_category",
        "confidence",
    )
    best = candidates.groupBy(*_PAYEE_KEYS).agg(F.max(ranking_key).alias("best"))
    return join_per_group(
        df,
        best.select(*_PAYEE_KEYS, "best.suggested_category", "best.confidence"),
        _PAYEE_KEYS,
        "left",
    )
