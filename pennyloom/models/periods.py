"""Monthly and weekly reports. Rows with a null date form their own period, and missing periods are not filled."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    desc_nulls_first,
    lag,
    when,
)

from pennyloom.functions.dates import year_month
from pennyloom.functions.money import CENTS_TOTAL_TYPE, safe_divide
from pennyloom.models.transactions import is_income, is_spend
from pennyloom.operators.ranking import top_name_by

MONTH_KEYS = ["budget_id", "first_day_of_month"]
WEEK_KEYS = ["budget_id", "first_day_of_week"]


def _monthly_total(df: DataFrame, amount_col: str, output_col: str) -> DataFrame:
    return df.groupBy(*MONTH_KEYS).agg(
        year_month("first_day_of_month").alias("year_month"),
        F.sum(amount_col).alias(output_col),
    )


def monthly_income(income: DataFrame) -> DataFrame:
    """Return total income per budget and month."""
    return _monthly_total(income, "amount", "total_income")


def monthly_spend(spend: DataFrame) -> DataFrame:
    """Return total spending per budget and month, net of refunds."""
    return _monthly_total(spend, "amount_spent", "total_spend")


def _with_savings(monthly_totals: DataFrame) -> DataFrame:
    """Add savings metrics derived from the monthly ``total_income`` and ``total_spend`` columns.

    Null spending is not treated as zero, and spending with a null date is not subtracted from income with a null date.
    """
    income = col("total_income").cast(CENTS_TOTAL_TYPE)
    spend = when(
        col("first_day_of_month").isNotNull(), col("total_spend").cast(CENTS_TOTAL_TYPE)
    )
    savings = (income - spend).cast(CENTS_TOTAL_TYPE)
    return monthly_totals.select(
        *MONTH_KEYS,
        year_month("first_day_of_month").alias("year_month"),
        income.alias("total_income"),
        spend.alias("total_spend"),
        savings.alias("total_savings"),
        safe_divide(savings, income).alias("savings_rate"),
        when(savings > 0, "saved").alias("savings_status"),
    )


def monthly_savings(income_by_month: DataFrame, spend_by_month: DataFrame) -> DataFrame:
    """Compute savings for each month with income by joining the monthly income and spend reports."""
    return _with_savings(
        income_by_month.join(
            spend_by_month.select(*MONTH_KEYS, "total_spend"), MONTH_KEYS, "left"
        )
    )


def monthly_flows(enriched: DataFrame) -> DataFrame:
    """Return monthly income and spend totals, with ``has_income`` and ``has_spend`` flagging whether such rows exist."""
    income_flag = col("earned")
    spend_flag = col("spent")
    flagged = enriched.select(
        *MONTH_KEYS, "amount", is_income().alias("earned"), is_spend().alias("spent")
    )
    return flagged.groupBy(*MONTH_KEYS).agg(
        bool_or(income_flag).alias("has_income"),
        bool_or(spend_flag).alias("has_spend"),
        F.sum(when(income_flag, col("amount"))).alias("total_income"),
        (-F.sum(when(spend_flag, col("amount")))).alias("total_spend"),
    )


def savings_from_transactions(enriched: DataFrame) -> DataFrame:
    """Compute ``monthly_savings`` directly from enriched transactions, with one scan, one shuffle and no join."""
    return _with_savings(monthly_flows(enriched).filter("has_income"))


def weekly_spend(spend: DataFrame) -> DataFrame:
    """Compute each week's spending, its change from the previous week with data, and its top payee.

    The change is a fraction of the *current* week's total. The window runs over one row per week, regardless of
    the budget's size.
    """
    payee_totals = spend.groupBy(*WEEK_KEYS, "payee_name").agg(
        F.sum("amount_spent").alias("spend")
    )
    weekly_totals = payee_totals.groupBy(*WEEK_KEYS).agg(
        F.sum("spend").cast(CENTS_TOTAL_TYPE).alias("total_spend"),
        top_name_by(col("payee_name"), col("spend")).alias("top"),
    )
    total = col("total_spend")
    previous_total = col("previous_week_spend")
    week_window = Window.partitionBy("budget_id").orderBy(
        asc_nulls_last("first_day_of_week")
    )
    return weekly_totals.withColumn(
        "previous_week_spend", lag(total).over(week_window)
    ).select(
        *WEEK_KEYS,
        total,
        previous_total,
        when(total == 0, 0.0)
        .otherwise(safe_divide(total - previous_total, total))
        .alias("pct_change"),
        col("top.name").alias("top_payee_name"),
        col("top.figure").alias("top_payee_spend"),
    )


def newest_weeks_first(weekly_totals: DataFrame) -> DataFrame:
    """Sort ``weekly_spend`` for display, latest week first. This is a separate step because sorting shuffles."""
    return weekly_totals.orderBy("budget_id", desc_nulls_first("first_day_of_week"))
