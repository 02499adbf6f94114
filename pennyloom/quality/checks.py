"""The ``unique`` and ``not_null`` data quality checks. A check passes when it returns no rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    map_from_arrays,
    when,
    xxhash64,
    zeroifnull,
)

from pennyloom.functions.dates import year_month
from pennyloom.models.periods import monthly_flows
from pennyloom.models.transactions import is_income, is_spend
from pennyloom.operators.columns import union_all
from pennyloom.operators.joins import bloom_filter_by_keys

# Derived tables to check, each mapped to the column that must be unique and non-null within a budget.
MODEL_KEYS = {
    "enrich_transactions": "id",
    "income_rows": "id",
    "spend_rows": "id",
    "monthly_income": "year_month",
    "monthly_spend": "year_month",
    "monthly_savings": "year_month",
}
CHECKS = ["unique", "not_null"]


def check_unique(
    df: DataFrame, column: str, group_by: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Return the duplicate non-null values of ``column`` per group, with ``n_rows`` and any extra aggregates."""
    grouped = df.filter(col(column).isNotNull()).groupBy(*group_by, column)
    return grouped.agg(count("*").alias("n_rows"), *extra_aggs).filter(
        col("n_rows") > 1
    )


def check_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Return each row once per null value in ``columns``, with ``column_name`` identifying the null column."""
    return union_all(
        df.filter(col(name).isNull()).withColumn("column_name", lit(name))
        for name in columns
    )


def prefilter_key_failures(df: DataFrame, key_column: str) -> DataFrame:
    """Prefilter stored rows for ``count_key_failures``, shuffling only key hashes.

    All rows with a null or duplicate key are retained.
    """
    hashed = df.withColumn("_key_hash", xxhash64("budget_id", key_column))
    is_candidate = (count("*") > 1) | bool_or(isnull(key_column))
    candidate_hashes = (
        hashed.groupBy("_key_hash")
        .agg(is_candidate.alias("is_suspect"))
        .filter("is_suspect")
    )
    return bloom_filter_by_keys(hashed, candidate_hashes, ["_key_hash"]).drop(
        "_key_hash"
    )


def count_key_failures(
    df: DataFrame, key_column: str, model_filters: Mapping[str, Column]
) -> DataFrame:
    """Return one row per budget and ``model`` whose ``key_column`` fails a check, with a count for each of ``CHECKS``.

    ``model_filters`` maps each table to the predicate that selects its rows from ``df``, so tables derived from the
    same input are checked in a single pass.
    """
    key = col(key_column)
    occurrences = col("copies")
    key_counts = df.groupBy("budget_id", key).agg(
        count("*").alias("rows"),
        *(
            count_if(predicate).alias(model)
            for model, predicate in model_filters.items()
        ),
    )
    candidate_failures = key_counts.filter(key.isNull() | (col("rows") > 1))
    max_occurrences = key.isNotNull().cast("int")
    violations = candidate_failures.unpivot(
        ["budget_id", key_column], list(model_filters), "model", "copies"
    ).filter(occurrences > max_occurrences)
    return violations.groupBy("budget_id", "model").agg(
        count(key).alias("unique"),
        F.sum(when(key.isNull(), occurrences).otherwise(0)).alias("not_null"),
    )


def report_failures(failures: DataFrame, budgets: DataFrame) -> DataFrame:
    """Unpivot ``count_key_failures`` output to one row per budget, table and check, including passing checks."""
    budget_models = budgets.select(
        "budget_id", explode(lit(list(MODEL_KEYS))).alias("model")
    )
    key_by_model = map_from_arrays(
        lit(list(MODEL_KEYS)), lit(list(MODEL_KEYS.values()))
    )
    return (
        union_all([budget_models, failures])
        .groupBy("budget_id", "model")
        .agg(*(zeroifnull(F.sum(check)).alias(check) for check in CHECKS))
        .withColumn("column_name", key_by_model[col("model")])
        .unpivot(
            ["budget_id", "model", "column_name"], CHECKS, "check_name", "failures"
        )
        .withColumn("passed", col("failures") == 0)
    )


def quality_report(enriched: DataFrame, budgets: DataFrame) -> DataFrame:
    """Run both checks per budget for each table in ``MODEL_KEYS``, without building the tables."""
    transaction_filters = {
        "enrich_transactions": lit(True),
        "income_rows": is_income(),
        "spend_rows": is_spend(),
    }
    monthly_filters = {
        "monthly_income": col("has_income"),
        "monthly_spend": col("has_spend"),
        "monthly_savings": col("has_income"),
    }
    monthly_totals = monthly_flows(enriched).withColumn(
        "year_month", year_month("first_day_of_month")
    )
    failures = count_key_failures(enriched, "id", transaction_filters).unionByName(
        count_key_failures(monthly_totals, "year_month", monthly_filters)
    )
    return report_failures(failures, budgets)
