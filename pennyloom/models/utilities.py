"""Utility bill trends per payee."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lower, year

from pennyloom.functions.dates import month_start
from pennyloom.functions.money import safe_divide
from pennyloom.functions.patterns import matches_any
from pennyloom.operators.series import range_bucket_id_if_large, with_lags
from pennyloom.rules import CategoryRules

BILLS_PER_YEAR = 12


def filter_utility_bills(enriched: DataFrame, rules: CategoryRules) -> DataFrame:
    """Return the transactions in a utility category, regardless of type or sign."""
    return enriched.filter(matches_any(lower("category_name"), rules.utilities)).select(
        "budget_id",
        "id",
        "date",
        "amount_spent",
        "payee_name",
        "category_name",
        "account_name",
    )


def utility_trends(enriched: DataFrame, rules: CategoryRules) -> DataFrame:
    """Compare each bill with the same payee's bills at lags 1 and 12.

    Lags count bills rather than calendar months, so a missing or duplicate bill shifts the comparison.
    """
    bills = filter_utility_bills(enriched, rules)
    sort_keys = [isnull("date"), "date", "id"]
    lagged_bills = with_lags(
        bills,
        series=["budget_id", "payee_name"],
        order=sort_keys,
        slicing=range_bucket_id_if_large(bills, *sort_keys),
        lags={
            "previous_month_amount": ("amount_spent", 1),
            "previous_year_amount": ("amount_spent", BILLS_PER_YEAR),
        },
    )
    amount = col("amount_spent")
    previous_month_amount = col("previous_month_amount")
    previous_year_amount = col("previous_year_amount")
    return lagged_bills.select(
        "budget_id",
        "id",
        "date",
        year("date").alias("year"),
        month_start("date").alias("first_day_of_month"),
        amount,
        "payee_name",
        "category_name",
        "account_name",
        previous_month_amount,
        safe_divide(amount - previous_month_amount, previous_month_amount).alias(
            "mom_change"
        ),
        previous_year_amount,
        safe_divide(amount - previous_year_amount, previous_year_amount).alias(
            "yoy_change"
        ),
    )
