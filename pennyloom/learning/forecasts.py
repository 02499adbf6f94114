"""Forecast monthly spending and utility bills. Neither model is fitted on amounts from its forecast period."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    col,
    count_distinct,
    exp,
    get,
    greatest,
    lit,
    log,
    median,
    month,
    months_between,
    posexplode,
    sort_array,
    when,
    year,
    zeroifnull,
)

from pennyloom.functions.dates import year_month
from pennyloom.functions.money import CENTS_TOTAL_TYPE, sum_or_zero
from pennyloom.learning.evaluation import stable
from pennyloom.operators.joins import join_per_group
from pennyloom.sources.scratch import materialize

MIN_HISTORY = 6

# Exponential decay weights for recent monthly purchase counts, newest first.
_RECENCY_WEIGHTS = [0.7**age for age in range(6)]

# A budget is inactive if it had no purchases in the last month of history but at least this many were expected.
_INACTIVITY_THRESHOLD = 2.0

# A bill's weight in its payee's level halves with each year of age, down to a minimum.
_YEARLY_FADE, _LEAST_WEIGHT = 0.5, 0.01

# Pseudocount of bills that shrinks each seasonal factor towards zero (no effect).
_SEASONAL_SHRINKAGE = 0.5

_SERIES = ["budget_id", "payee_name"]
_SEASON = ["category_name", "month"]


def _aggregate_category_months(spend: DataFrame, first_month: date) -> DataFrame:
    """Sum spending by category and month. ``age`` is 0 for the last historical month and negative after it."""
    return spend.groupBy("budget_id", "category_name", "first_day_of_month").agg(
        (months_between(lit(first_month), "first_day_of_month").cast("int") - 1).alias(
            "age"
        ),
        sum_or_zero("amount_spent", CENTS_TOTAL_TYPE).alias("total"),
        F.count("*").alias("count"),
    )


def _estimate_run_rate(category_months: DataFrame) -> DataFrame:
    """Estimate each budget's recency-weighted monthly ``purchases`` and their cost at typical prices (``by_habit``)."""
    age, count = col("age"), col("count")
    weight = get(
        lit([raw_weight / sum(_RECENCY_WEIGHTS) for raw_weight in _RECENCY_WEIGHTS]),
        age,
    )
    recent = category_months.filter(age.between(0, len(_RECENCY_WEIGHTS) - 1))
    category_stats = recent.groupBy("budget_id", "category_name").agg(
        median(col("total").cast("double") / count).alias("price"),
        F.sum(stable(weight * count)).alias("purchases"),
    )
    return category_stats.groupBy("budget_id").agg(
        F.sum(stable(col("price") * col("purchases"))).alias("by_habit"),
        F.sum("purchases").alias("purchases"),
    )


def forecast_monthly_spend(
    spend: DataFrame, first_month: date, horizon: int = 3
) -> DataFrame:
    """Forecast ``horizon`` months from ``first_month`` on, for budgets with at least ``MIN_HISTORY`` earlier months.

    The prediction is the mean of two estimates that are robust to a single outlier purchase: the median of the
    last three monthly totals, and the run rate (typical price times recent purchase count, summed over
    categories). ``actual_spend`` and ``last_month_spend`` are included for comparison.
    """
    category_months = materialize(
        _aggregate_category_months(spend, first_month), "category-months"
    )
    age = col("age")

    def sum_by_age(ages: range) -> Column:
        return array(
            *(
                sum_or_zero(when(age == target, col("total")), CENTS_TOTAL_TYPE)
                for target in ages
            )
        )

    budgets = category_months.groupBy("budget_id").agg(
        count_distinct(when(age >= 0, age)).alias("history"),
        bool_or(age == 0).alias("still_active"),
        sum_by_age(range(3)).alias("last_three"),
        sum_by_age(range(-1, -horizon - 1, -1)).alias("actuals"),
    )
    recent_median = sort_array("last_three")[1].cast("double")
    is_inactive = ~col("still_active") & (col("purchases") >= _INACTIVITY_THRESHOLD)
    predicted = when(is_inactive, 0.0).otherwise(
        (recent_median + zeroifnull("by_habit")) / 2
    )
    return (
        budgets.filter(col("history") >= MIN_HISTORY)
        .join(_estimate_run_rate(category_months), "budget_id", "left")
        .select("*", posexplode("actuals").alias("step", "actual_spend"))
        .select(
            "budget_id",
            year_month(add_months(lit(first_month), "step")).alias("year_month"),
            "actual_spend",
            predicted.alias("predicted_spend"),
            col("last_three")[0].alias("last_month_spend"),
        )
    )


def _aggregate_bill_history(bills: DataFrame, first_day: date) -> DataFrame:
    """Compute the count, sum and sum of log amounts of bills before ``first_day``, per series and month."""
    past = bills.filter(col("date") < first_day).withColumn(
        "years_ago", first_day.year - year("date")
    )
    return past.groupBy(*_SERIES, *_SEASON, "years_ago").agg(
        F.count("*").alias("bills"),
        F.sum("amount_spent").alias("paid"),
        F.sum(stable(log("amount_spent"))).cast("double").alias("logs"),
    )


def _weighted_mean_log_residual(
    offset: Column | float, weight: Column | float = 1, doubt: float = 0
) -> Column:
    """Return the weighted mean of log amounts minus ``offset``, as an aggregate over ``_aggregate_bill_history``.

    ``doubt`` is a pseudocount that shrinks the mean towards zero.
    """
    bill_count = col("bills")
    residual_sum = F.sum(stable(weight * (col("logs") - bill_count * offset))).cast(
        "double"
    )
    return residual_sum / (F.sum(stable(weight * bill_count)).cast("double") + doubt)


def forecast_utility_bills(bills: DataFrame, first_day: date) -> DataFrame:
    """Predict ``expected_amount`` for bills from ``first_day`` on, for payees with at least ``MIN_HISTORY`` past bills.

    A bill's log amount is modelled as its payee's level plus its category's seasonal factor for that calendar
    month. Factors are pooled across all budgets, so short series still get a seasonal estimate. Levels weight
    recent bills more heavily to track rising prices. ``baseline_amount`` is the unweighted mean, for comparison.
    """
    valid_bills = bills.filter(
        col("payee_name").isNotNull() & (col("amount_spent") > 0)
    )
    with_month = valid_bills.withColumn("month", month("date"))
    history = materialize(
        _aggregate_bill_history(with_month, first_day), "bill-history"
    )

    initial_levels = history.groupBy(*_SERIES).agg(
        _weighted_mean_log_residual(0).alias("level")
    )
    with_levels = join_per_group(history, initial_levels, _SERIES)
    factors = with_levels.groupBy(*_SEASON).agg(
        _weighted_mean_log_residual(col("level"), doubt=_SEASONAL_SHRINKAGE).alias(
            "factor"
        )
    )

    recency_weight = greatest(F.pow(_YEARLY_FADE, "years_ago"), lit(_LEAST_WEIGHT))
    with_factors = join_per_group(history, factors, _SEASON)
    levels = with_factors.groupBy(*_SERIES).agg(
        _weighted_mean_log_residual(col("factor"), recency_weight).alias("level"),
        (F.sum("paid").cast("double") / F.sum("bills")).alias("baseline_amount"),
        F.sum("bills").alias("bills"),
    )

    new_bills = with_month.filter(col("date") >= first_day)
    eligible_bills = join_per_group(
        new_bills, levels.filter(col("bills") >= MIN_HISTORY), _SERIES
    )
    expected = exp(col("level") + zeroifnull("factor"))
    return join_per_group(eligible_bills, factors, _SEASON, "left").select(
        "budget_id",
        "id",
        "date",
        "payee_name",
        "amount_spent",
        "baseline_amount",
        expected.alias("expected_amount"),
    )
