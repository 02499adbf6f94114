"""Repeat purchase frequency and projected next purchase dates.

All window functions run over one row per category and day, so partition size is bounded by the number of days
rather than the number of purchases in a category.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_if,
    date_format,
    datediff,
    lag,
    lead,
    lit,
    lower,
    try_divide,
    when,
    zeroifnull,
)

from pennyloom.functions.dates import fractional_months_between, add_mean_days
from pennyloom.functions.patterns import matches_any

# Default category patterns to track and the tracking start date.
TRACKED_CATEGORIES = ("%haircut%", "%gas%")
TRACKED_SINCE = date(2020, 1, 1)
HISTORY_YEARS = 4

SERIES_KEYS = ["budget_id", "category_name"]


def repeat_purchases(
    enriched: DataFrame,
    patterns: Sequence[str] = TRACKED_CATEGORIES,
    since: date = TRACKED_SINCE,
) -> DataFrame:
    """Return transactions in the tracked categories on or after ``since``, regardless of type or sign."""
    is_tracked = (col("date") >= since) & matches_any(lower("category_name"), patterns)
    return enriched.filter(is_tracked).select(
        *SERIES_KEYS, "id", "date", "amount", "amount_spent"
    )


def _aggregate_purchase_days(purchases: DataFrame) -> DataFrame:
    """Aggregate to one row per category and day, with the sum and count of the purchase gaps ending that day.

    Within a day, the purchase with the highest id is assigned the gap since the previous purchase date. The
    others are treated as same-day repeats with a gap of zero.
    """
    daily = purchases.groupBy(*SERIES_KEYS, "date").agg(
        count("*").alias("purchases"), F.max("id").alias("opening_id")
    )
    previous_day = col("previous_day")
    return daily.withColumn(
        "previous_day",
        lag("date").over(Window.partitionBy(*SERIES_KEYS).orderBy("date")),
    ).select(
        *SERIES_KEYS,
        "date",
        "opening_id",
        previous_day,
        datediff("date", previous_day).alias("gap_days"),
        (col("purchases") - previous_day.isNull().cast("int")).alias("gaps"),
    )


def _with_gaps(
    purchases: DataFrame, daily: DataFrame, *extra_cols: Column
) -> DataFrame:
    purchase_date = col("date")
    last_date = when(col("id") == col("opening_id"), col("previous_day")).otherwise(
        purchase_date
    )
    return purchases.join(daily, [*SERIES_KEYS, "date"]).select(
        "budget_id",
        "id",
        purchase_date,
        last_date.alias("last_date"),
        datediff(purchase_date, last_date).alias("days_between"),
        fractional_months_between(purchase_date, last_date).alias("months_between"),
        "category_name",
        "amount",
        "amount_spent",
        *extra_cols,
    )


def transaction_frequency(purchases: DataFrame) -> DataFrame:
    """Return each purchase with the days and fractional months since the previous purchase in its category."""
    return _with_gaps(purchases, _aggregate_purchase_days(purchases))


def next_projected_date(
    purchases: DataFrame, today: date, lookback_years: int = HISTORY_YEARS
) -> DataFrame:
    """Return the purchases on each category's latest date, projecting the next date from the mean gap.

    ``purchases`` is the output of ``repeat_purchases`` or ``transaction_frequency``. The mean covers the last
    ``lookback_years`` years, though the first included gap may start before that period.
    """
    series_window = Window.partitionBy(*SERIES_KEYS)
    recent_days = _aggregate_purchase_days(purchases).filter(
        col("date") >= add_months(lit(today), -12 * lookback_years)
    )
    latest_days = recent_days.withColumns(
        {
            "is_newest": col("date") == F.max("date").over(series_window),
            "gap_days": F.sum("gap_days").over(series_window),
            "gaps": F.sum("gaps").over(series_window),
        }
    ).filter("is_newest")
    gap_days = zeroifnull("gap_days")
    gap_count = col("gaps")
    return _with_gaps(
        purchases,
        latest_days,
        try_divide(gap_days, gap_count).alias("avg_days_between"),
        add_mean_days(col("date"), gap_days, gap_count).alias("next_projected_date"),
        lit(1).alias("rnk"),
    )


def projection_backtest(
    purchases: DataFrame, lookback_years: int = HISTORY_YEARS, tolerance_days: int = 7
) -> DataFrame:
    """Measure how well the mean gap as of each past purchase date predicted the next purchase date."""
    # Encode dates as YYYYMMDD integers so that a lookback of whole years is a constant range offset.
    day_number = date_format("date", "yyyyMMdd").cast("long")
    date_window = Window.partitionBy(*SERIES_KEYS).orderBy("day_number")
    lookback_window = date_window.rangeBetween(-10_000 * lookback_years, 0)
    rolling_stats = (
        _aggregate_purchase_days(purchases)
        .withColumn("day_number", day_number)
        .select(
            *SERIES_KEYS,
            zeroifnull(F.sum("gap_days").over(lookback_window)).alias("gap_days"),
            F.sum("gaps").over(lookback_window).alias("gaps"),
            datediff(lead("date").over(date_window), "date").alias("actual"),
        )
    )
    gap_days = col("gap_days")
    gap_count = col("gaps")
    actual_gap = col("actual")
    trials = rolling_stats.filter((gap_count > 0) & actual_gap.isNotNull())
    return trials.groupBy(*SERIES_KEYS).agg(
        count("*").alias("trials"),
        avg(gap_days / gap_count).alias("mean_predicted_gap"),
        avg(actual_gap).alias("mean_actual_gap"),
        avg(F.abs(gap_days / gap_count - actual_gap)).alias("mean_absolute_error"),
        count_if(
            F.abs(gap_days - actual_gap * gap_count) <= tolerance_days * gap_count
        ).alias("within_week"),
    )
