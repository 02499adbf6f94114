"""Analyse the effects of payee rules on a ledger. Rules are evaluated per distinct name, not per row."""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    lower,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from pennyloom.functions.patterns import matches
from pennyloom.functions.text import normalize_apostrophes
from pennyloom.operators.columns import union_all
from pennyloom.rules import PayeeRules

_OUTCOME_SCHEMA = pa.schema(
    {
        "corrected": pa.string(),
        "status": pa.string(),
        "final_name": pa.string(),
        "more_passes": pa.int32(),
    }
)


def _normalise_payee_names(ledger: DataFrame) -> DataFrame:
    named_df = ledger.filter(col("payee_name").isNotNull())
    return named_df.select(
        "budget_id", normalize_apostrophes(col("payee_name")).alias("payee_name")
    )


def _matching_rules(lower_name: Column, rules: PayeeRules) -> Column:
    """Return all rules that match a name, in evaluation order."""
    rule_matches = (
        when(
            matches(lower_name, rule.pattern),
            struct(lit(rule.rule_id), lit(rule.corrected_name)),
        )
        for rule in rules.rules
    )
    return array_compact(
        array(*rule_matches).cast("array<struct<rule_id:bigint,corrected_name:string>>")
    )


def rule_coverage(ledger: DataFrame, rules: PayeeRules) -> DataFrame:
    """Count each rule's matches and first matches, and label it ``unused``, ``shadowed`` or ``active``."""
    matched_df = (
        _normalise_payee_names(ledger)
        .groupBy("budget_id", "payee_name")
        .count()
        .withColumn("lower_name", lower("payee_name"))
        .select(
            "*",
            posexplode(_matching_rules(col("lower_name"), rules)).alias("turn", "rule"),
        )
        .select(
            "budget_id",
            "payee_name",
            "count",
            "rule.*",
            (col("turn") == 0).alias("won"),
        )
    )
    rule_ids = lit([rule.rule_id for rule in rules.rules]).cast("array<bigint>")
    all_rules_df = ledger.sparkSession.range(1, numPartitions=1).select(
        explode(rule_ids).alias("rule_id")
    )

    is_first_match = col("won")
    row_count = col("count")
    is_changed = is_first_match & (col("payee_name") != col("corrected_name"))
    counts = (
        union_all([matched_df, all_rules_df])
        .groupBy("rule_id")
        .agg(
            zeroifnull(F.sum(row_count)).alias("matched_rows"),
            zeroifnull(F.sum(when(is_first_match, row_count))).alias("won_rows"),
            zeroifnull(F.sum(when(is_changed, row_count))).alias("changed_rows"),
            count_distinct(when(is_first_match, col("payee_name"))).alias("won_names"),
            count_distinct(when(is_first_match, col("budget_id"))).alias("won_budgets"),
        )
    )
    status = (
        when(col("matched_rows") == 0, "unused")
        .when(col("won_rows") == 0, "shadowed")
        .otherwise("active")
    )
    return counts.select("rule_id", status.alias("status"), *counts.columns[1:])


def _build_successor_map(spark: SparkSession, rules: PayeeRules) -> dict[str, str]:
    """Map each name the rules can produce (at most two per rule) to its value after one more pass."""
    corrected_name = explode(
        lit([rule.corrected_name for rule in rules.rules]).cast("array<string>")
    )
    names = spark.range(1, numPartitions=1).select(corrected_name.alias("name"))
    variants = names.select(
        explode(array("name", normalize_apostrophes(col("name")))).alias("name")
    )
    return dict(rules.correct(variants.withColumn("payee_name", col("name"))).collect())


def _resolve_outcome(name: str, successors: Mapping[str, str]) -> dict[str, object]:
    """Follow a corrected name until it enters a cycle or reaches a fixed point, counting the passes to the latter."""
    path = [name]
    while (next_name := successors[path[-1]]) not in path:
        path.append(next_name)
    if next_name == path[-1]:
        return {
            "corrected": name,
            "status": "settled",
            "final_name": next_name,
            "more_passes": len(path) - 1,
        }
    return {
        "corrected": name,
        "status": "cycle",
        "final_name": min(path[path.index(next_name) :]),
    }


def resolve_corrections(ledger: DataFrame, rules: PayeeRules) -> DataFrame:
    """Resolve each payee name under repeated rule application to a fixed point (``settled``) or a ``cycle``.

    After one pass, a name either matches no rule or is one of the rules' corrected names. Ledger names
    therefore need only a single pass, and later passes can be derived from the rules alone.
    """
    spark = ledger.sparkSession
    successors = _build_successor_map(spark, rules)
    outcomes = spark.createDataFrame(
        pa.Table.from_pylist(
            [_resolve_outcome(name, successors) for name in successors], _OUTCOME_SCHEMA
        )
    )

    name = col("payee_name")
    corrected_name = col("corrected")
    name_counts = (
        _normalise_payee_names(ledger)
        .groupBy(name)
        .agg(count("*").alias("row_count"), name.alias("corrected"))
    )
    first_pass = (corrected_name != name).cast("int")
    return (
        rules.correct(name_counts, "corrected")
        .join(outcomes, "corrected", "left")
        .select(
            name,
            coalesce("status", lit("settled")).alias("status"),
            coalesce("final_name", name).alias("final_name"),
            when(col("status").isNull(), 0)
            .otherwise(first_pass + col("more_passes"))
            .alias("passes"),
            "row_count",
        )
    )
