"""Find spelling variants of the same payee as candidates for new rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    length,
    lower,
    posexplode,
    struct,
)

from pennyloom.functions.status import is_not_deleted
from pennyloom.operators.columns import mark_for_shuffle_reuse
from pennyloom.operators.components import connected_components
from pennyloom.operators.joins import join_per_group
from pennyloom.operators.near_names import find_fuzzy_pairs
from pennyloom.operators.ranking import top_name_by
from pennyloom.sources.scratch import materialize

MIN_NAME_LENGTH = 6


def _links(usage_counts: DataFrame) -> DataFrame:
    """Build edges between names that share a value. Each links to the minimum name, keeping the edge count linear."""
    name = col("payee_name")
    join_keys = ["budget_id", "kind", "value"]
    identifier_cols = posexplode(array("payee_id", "import_payee_name")).alias(
        "kind", "value"
    )
    identifiers = usage_counts.select("budget_id", name, identifier_cols).filter(
        col("value") != ""
    )
    edges = join_per_group(
        identifiers,
        identifiers.groupBy(*join_keys).agg(F.min(name).alias("parent")),
        join_keys,
    )
    return edges.filter(name != col("parent")).select(
        "budget_id", name.alias("node"), "parent"
    )


def group_aliases(ledger: DataFrame) -> DataFrame:
    """Group each budget's raw payee names into connected components linked by payee ids or bank names.

    The most frequent name in each group is its ``canonical_name``.
    """
    name = col("payee_name")
    named_df = ledger.filter(is_not_deleted() & (name != ""))
    usage_counts = materialize(
        named_df.groupBy("budget_id", name, "payee_id", "import_payee_name").count(),
        "payee-uses",
    )
    components = connected_components(_links(usage_counts), ["budget_id"])

    names = mark_for_shuffle_reuse(
        usage_counts.groupBy("budget_id", name)
        .agg(F.sum("count").alias("name_rows"))
        .join(
            components.withColumnRenamed("node", "payee_name"),
            ["budget_id", "payee_name"],
            "left",
        )
        .withColumn("root", coalesce("parent", name))
    )
    groups = names.groupBy("budget_id", "root").agg(
        top_name_by(name, col("name_rows"))["name"].alias("canonical_name"),
        count("*").alias("group_names"),
        F.sum("name_rows").alias("group_rows"),
    )
    return join_per_group(names, groups, ["budget_id", "root"]).select(
        "budget_id", name, "canonical_name", "name_rows", "group_names", "group_rows"
    )


def find_similar_names(staged_df: DataFrame) -> DataFrame:
    """For each lowercased payee name, find the closest more frequent name in its budget within two edits."""
    lowercase_names = staged_df.select("budget_id", lower("payee_name").alias("name"))
    name_counts = lowercase_names.groupBy("budget_id", "name").agg(
        count("*").alias("rows")
    )
    names = materialize(
        name_counts.filter(length("name") >= MIN_NAME_LENGTH), "payee-names"
    )

    # A name that occurs once is never more frequent than another, so it cannot be a target.
    pairs = find_fuzzy_pairs(names, names.filter(col("rows") > 1), ["budget_id"])
    best_match = F.min(
        struct(
            "distance",
            (-col("target.rows")).alias("rank"),
            "target.name",
            "target.rows",
        )
    )
    suggestions = (
        pairs.filter(col("target.rows") > col("probe.rows"))
        .groupBy("probe")
        .agg(best_match.alias("best"))
    )
    return suggestions.select(
        "probe.budget_id",
        "probe.name",
        col("best.name").alias("suggestion"),
        "best.distance",
        col("probe.rows").alias("name_rows"),
        col("best.rows").alias("suggestion_rows"),
    )
