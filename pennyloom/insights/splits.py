"""Allocate split transactions to the categories of their line items.

An *allocation* is an unrounded dollar amount assigned to one category. A split produces one per line item, plus one
for any remainder of the parent amount, so totals are preserved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from pennyloom.functions import json_values as js
from pennyloom.functions.dates import month_start, year_month
from pennyloom.functions.money import UNROUNDED_TYPE, dollars_spent
from pennyloom.models.transactions import is_spend, transaction_type
from pennyloom.operators.columns import with_computed_once


def _build_allocation(category: Column, dollars: Column, *, is_line: bool) -> Column:
    return struct(
        category.alias("category_name"),
        dollars.cast(UNROUNDED_TYPE).alias("dollars"),
        lit(is_line).alias("is_line"),
    )


def _parse_line_allocations(subtransactions: Column) -> Column:
    """Parse a split's valid, non-deleted line items into allocations. Malformed JSON yields an empty array."""

    def is_valid_line(line: Column) -> Column:
        deleted = js.is_json_type(
            js.get_member(line, "deleted"), js.BOOLEAN
        ) & js.get_member(line, "deleted", "boolean")
        return js.is_json_type(
            js.get_member(line, "amount"), js.INTEGER
        ) & ~deleted.eqNullSafe(True)

    def to_allocation(line: Column) -> Column:
        category = coalesce(
            js.get_member(line, "category_name", "string"), "category_name"
        )
        return _build_allocation(
            category,
            dollars_spent(js.get_member(line, "amount", "bigint")),
            is_line=True,
        )

    lines = when(
        subtransactions != "[]",
        js.get_array_elements(js.parse_document(subtransactions)),
    )
    return coalesce(transform(F.filter(lines, is_valid_line), to_allocation), array())


def _explode_allocations(spend: DataFrame) -> DataFrame:
    """Explode each transaction into one row per allocation, with its budget and month."""
    lines, remainder = col("lines"), col("rest")
    parent_amount = dollars_spent(zeroifnull("amount"))
    remainder_expr = aggregate(
        lines,
        parent_amount,
        lambda acc, line: (acc - line["dollars"]).cast(UNROUNDED_TYPE),
    )
    parsed = with_computed_once(
        spend, "lines", _parse_line_allocations(col("subtransactions"))
    ).withColumn("rest", remainder_expr)

    needs_parent = (remainder != 0) | (size(lines) == 0)
    parent_allocation = array_repeat(
        _build_allocation(col("category_name"), remainder, is_line=False),
        needs_parent.cast("int"),
    )
    return parsed.select(
        "budget_id",
        month_start("date").alias("month"),
        inline(concat(lines, parent_allocation)),
    )


def split_category_spend(staged: DataFrame) -> DataFrame:
    """Sum unrounded monthly spending by category, allocating split transactions to their line items' categories."""
    spend = staged.withColumn("transaction_type", transaction_type()).filter(
        is_spend() & col("date").isNotNull()
    )
    grouped = _explode_allocations(spend).groupBy("budget_id", "month", "category_name")
    totals = grouped.agg(
        F.sum("dollars").cast(UNROUNDED_TYPE).alias("total_dollars"),
        count("*").alias("pieces"),
        count_if("is_line").alias("split_pieces"),
    )
    return totals.withColumn("month", year_month("month")).withColumnRenamed(
        "month", "year_month"
    )
