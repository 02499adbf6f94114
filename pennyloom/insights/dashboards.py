"""Dashboard tables. All window functions run over daily or monthly aggregates, never over transactions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    dayofmonth,
    explode,
    greatest,
    grouping,
    grouping_id,
    lag,
    last,
    lead,
    lit,
    months_between,
    sequence,
    when,
    year,
)

from pennyloom.functions.dates import month_start, year_month
from pennyloom.functions.money import (
    CENTS_TOTAL_TYPE,
    safe_divide,
    sum_or_zero,
    to_rounded_dollars,
)
from pennyloom.functions.status import is_not_deleted, is_settled
from pennyloom.models.transactions import is_spend

TRAILING_DAYS = 30


def _drop_null_dates(df: DataFrame) -> DataFrame:
    return df.filter(col("date").isNotNull())


def _sum_spend_if(condition: Column) -> Column:
    """Sum the spending of rows matching ``condition``, returning 0 if none match."""
    return sum_or_zero(when(condition, col("amount_spent")), CENTS_TOTAL_TYPE)


def spend_rollup(spend: DataFrame) -> DataFrame:
    """Aggregate dated spending by month and category, with subtotals for months, years, categories and all time.

    Rows are pre-aggregated by payee, month and category, so the grouping sets expand only those aggregates.
    """
    dimensions = ["year", "year_month", "category_name"]
    levels = [dimensions, ["year", "year_month"], ["year"], ["category_name"], []]
    pre_aggregated = (
        _drop_null_dates(spend)
        .groupBy("budget_id", "first_day_of_month", "category_name", "payee_name")
        .agg(F.sum("amount_spent").alias("spend"), count("*").alias("rows"))
        .withColumns(
            {
                "year": year("first_day_of_month"),
                "year_month": year_month("first_day_of_month"),
            }
        )
    )
    level = (
        when(grouping_id() == 0, "month_category")
        .when(grouping("year_month") == 0, "month")
        .when(grouping("year") == 0, "year")
        .when(grouping("category_name") == 0, "category")
        .otherwise("all")
    )
    grouping_sets = [("budget_id", "payee_name", *level_cols) for level_cols in levels]
    payee_totals = pre_aggregated.groupingSets(
        grouping_sets, "budget_id", "payee_name", *dimensions
    ).agg(
        level.alias("level"), F.sum("spend").alias("spend"), F.sum("rows").alias("rows")
    )
    return payee_totals.groupBy("budget_id", "level", *dimensions).agg(
        F.sum("spend").cast(CENTS_TOTAL_TYPE).alias("total_spend"),
        F.sum("rows").alias("transaction_count"),
        count("payee_name").alias("payee_count"),
    )


def committed_costs(enriched: DataFrame) -> DataFrame:
    """What recurring fees, subscriptions and card fees cost per month, and their share of its spending.

    A row may carry several labels; ``committed`` counts it once.
    """
    cost_conditions = {
        "recurring_fees": col("fee_category") != "other",
        "subscriptions": col("subscription_category") != "other",
        "card_fees": col("credit_card_fee_category") != "other",
    }
    conditions = {
        "total_spend": lit(True),
        **cost_conditions,
        "committed": greatest(*cost_conditions.values()),
    }
    spend = _drop_null_dates(enriched.filter(is_spend()))
    monthly_totals = spend.groupBy("budget_id", "first_day_of_month").agg(
        year_month("first_day_of_month").alias("year_month"),
        *(
            _sum_spend_if(condition).alias(name)
            for name, condition in conditions.items()
        ),
    )
    ytd_window = Window.partitionBy("budget_id", year("first_day_of_month")).orderBy(
        "first_day_of_month"
    )
    return monthly_totals.withColumns(
        {
            "committed_share": safe_divide(col("committed"), col("total_spend")),
            "committed_year_to_date": F.sum("committed")
            .over(ytd_window)
            .cast(CENTS_TOTAL_TYPE),
        }
    ).drop("first_day_of_month")


def month_end_balances(ledger: DataFrame, today: date) -> DataFrame:
    """Compute each account's monthly settled inflow, outflow and closing balance, from its first month to today."""
    account_keys = ["budget_id", "account_id"]
    month = col("month")
    amount = to_rounded_dollars(col("amount"))
    settled = ledger.filter(
        is_not_deleted()
        & is_settled()
        & col("account_id").isNotNull()
        & (col("date") <= today)
    )
    monthly_flows = settled.groupBy(
        *account_keys, month_start("date").alias("month")
    ).agg(
        sum_or_zero(when(col("amount") > 0, amount), CENTS_TOTAL_TYPE).alias("inflow"),
        sum_or_zero(when(col("amount") < 0, -amount), CENTS_TOTAL_TYPE).alias(
            "outflow"
        ),
    )
    # Forward-fill each balance into the inactive months that follow, which avoids a calendar table join.
    window = Window.partitionBy(*account_keys).orderBy(month)
    gap_filled = monthly_flows.withColumns(
        {
            "closing_balance": F.sum(col("inflow") - col("outflow"))
            .over(window)
            .cast(CENTS_TOTAL_TYPE),
            "until": coalesce(
                add_months(lead(month).over(window), -1), lit(today.replace(day=1))
            ),
        }
    ).withColumn(
        "idle", explode(sequence(lit(0), months_between("until", month).cast("int")))
    )
    return gap_filled.select(
        *account_keys,
        add_months(month, "idle").alias("first_day_of_month"),
        *(
            when(col("idle") == 0, col(name)).otherwise(0).alias(name)
            for name in ("inflow", "outflow")
        ),
        "closing_balance",
    )


def _daily_spend(spend: DataFrame, today: date) -> DataFrame:
    """Return each budget's ``day_spend`` from its first day through today, filling missing days with 0."""
    day, day_offset = col("date"), col("idle")
    total = sum_or_zero("amount_spent", CENTS_TOTAL_TYPE)
    daily_totals = (
        spend.filter(day <= today).groupBy("budget_id", day).agg(total.alias("spend"))
    )
    next_active_day = lead(day).over(Window.partitionBy("budget_id").orderBy(day))
    return (
        daily_totals.withColumn(
            "until", coalesce(date_sub(next_active_day, 1), lit(today))
        )
        .withColumn("idle", explode(sequence(lit(0), datediff("until", day))))
        .select(
            "budget_id",
            date_add(day, day_offset).alias("date"),
            when(day_offset == 0, col("spend")).otherwise(0).alias("day_spend"),
        )
    )


def trailing_spend(spend: DataFrame, today: date) -> DataFrame:
    """Build a gap-free series of daily, trailing 30-day and month-to-date spending for each budget."""
    day, cum_sum = col("date"), col("running")
    window = Window.partitionBy("budget_id").orderBy(day)
    frame = window.rowsBetween(Window.unboundedPreceding, 0)
    daily = _daily_spend(spend, today).withColumn(
        "running", F.sum("day_spend").over(frame).cast(CENTS_TOTAL_TYPE)
    )

    # Subtract cumulative sums: this needs at most two rows per day, whereas a sliding frame would sum 30.
    before_month = last(
        when(dayofmonth(day) == 1, cum_sum - col("day_spend")), ignorenulls=True
    ).over(frame)
    before_window = lag(cum_sum, TRAILING_DAYS).over(window)
    return daily.select(
        "budget_id",
        day,
        "day_spend",
        (cum_sum - coalesce(before_window, lit(0)))
        .cast(CENTS_TOTAL_TYPE)
        .alias("trailing_30_days"),
        (cum_sum - coalesce(before_month, lit(0)))
        .cast(CENTS_TOTAL_TYPE)
        .alias("month_to_date"),
    )


def spending_pace(spend: DataFrame, today: date, months: int = 3) -> DataFrame:
    """Compare each category's month-to-date spending with the mean of the previous ``months`` months.

    ``usual_to_date`` covers the same days of those months and ``usual_month`` the full months. ``projected_month``
    assumes average spending for the rest of this month. Months without spending count as 0.
    """
    day = col("date")
    this_month = today.replace(day=1)
    is_past = day < this_month
    recent = spend.filter(day.between(add_months(lit(this_month), -months), today))
    category_stats = recent.groupBy("budget_id", "category_name").agg(
        _sum_spend_if(~is_past).alias("month_to_date"),
        safe_divide(
            _sum_spend_if(is_past & (dayofmonth(day) <= today.day)), lit(months)
        ).alias("usual_to_date"),
        safe_divide(_sum_spend_if(is_past), lit(months)).alias("usual_month"),
    )
    return category_stats.withColumn(
        "projected_month",
        col("month_to_date") + col("usual_month") - col("usual_to_date"),
    )
