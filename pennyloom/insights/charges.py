"""Charge-level insights: duplicates, recurring charges, price changes, outliers and refunds."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from pennyloom.functions.money import safe_divide
from pennyloom.models.transactions import is_spend
from pennyloom.operators.as_of import join_as_of
from pennyloom.operators.columns import mark_for_shuffle_reuse
from pennyloom.operators.joins import join_per_group, prefilter_by_keys
from pennyloom.operators.series import (
    range_bucket_id_if_large,
    with_lags,
    with_row_number,
)
from pennyloom.sources.scratch import materialize

# Thresholds for classifying charges as monthly, and how long a bill stays active after its last charge.
MONTHLY_GAP_DAYS = (27, 34)
MIN_CHARGE_DAYS = 4
MIN_MONTHLY_SHARE = 0.75
ACTIVE_DAYS = 45


def _filter_charges(spend: DataFrame) -> DataFrame:
    return spend.filter(col("amount_spent") > 0)


def duplicate_charges(spend: DataFrame, max_days_apart: int = 3) -> DataFrame:
    """Find charges within ``max_days_apart`` days of an earlier one with the same account, payee and amount."""
    match_keys = ["account_name", "payee_name", "amount_spent"]
    valid_charges = _filter_charges(spend).filter(
        col("date").isNotNull() & col("account_name").isNotNull()
    )
    lagged = with_lags(
        valid_charges.select("budget_id", "id", "date", *match_keys),
        series=["budget_id", *match_keys],
        order=["date", "id"],
        slicing=range_bucket_id_if_large(valid_charges, "date", "id"),
        lags={"earlier_id": ("id", 1), "earlier_date": ("date", 1)},
    )
    days_apart = datediff("date", "earlier_date")
    return lagged.filter(days_apart <= max_days_apart).select(
        "budget_id",
        "id",
        "earlier_id",
        "date",
        days_apart.alias("days_apart"),
        *match_keys,
    )


def recurring_charges(spend: DataFrame, today: date) -> DataFrame:
    """Find payees that charge about once a month, based only on the intervals between charges."""
    payee_keys = ["budget_id", "payee_name"]
    gap = col("gap")
    charges_to_date = _filter_charges(spend).filter(col("date") <= today)
    daily_totals = charges_to_date.groupBy(*payee_keys, "date").agg(
        F.sum("amount_spent").alias("amount")
    )
    date_window = Window.partitionBy(*payee_keys).orderBy("date")
    gaps = daily_totals.withColumn(
        "gap", datediff("date", lag("date").over(date_window))
    )

    # Filter before the final aggregation to avoid computing medians for the many irregular payees.
    payee_window = Window.partitionBy(*payee_keys)
    is_monthly = (count("*").over(payee_window) >= MIN_CHARGE_DAYS) & (
        avg(gap.between(*MONTHLY_GAP_DAYS).cast("int")).over(payee_window)
        >= MIN_MONTHLY_SHARE
    )
    monthly_charges = gaps.withColumn("is_monthly", is_monthly).filter("is_monthly")
    return monthly_charges.groupBy(*payee_keys).agg(
        count("*").alias("charge_days"),
        F.median(gap).alias("median_gap"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        min_by("amount", "date").alias("first_amount"),
        max_by("amount", "date").alias("last_amount"),
        (datediff(lit(today), F.max("date")) <= ACTIVE_DAYS).alias("active"),
    )


def price_changes(enriched: DataFrame) -> DataFrame:
    """Find the dates when a subscription or recurring fee changed price after at least two equal charges in a row.

    The window runs over one row per payee, category and day.
    """
    service_keys = ["budget_id", "payee_name", "category_name"]
    price = col("new_price")
    is_committed = (col("subscription_category") != "other") | (
        col("fee_category") != "other"
    )
    bills = _filter_charges(enriched).filter(
        is_committed & is_spend() & col("date").isNotNull()
    )
    daily_totals = bills.groupBy(*service_keys, "date").agg(
        F.sum("amount_spent").alias("new_price")
    )

    window = Window.partitionBy(*service_keys).orderBy("date")
    old_price = col("old_price")
    lagged = daily_totals.withColumns(
        {"old_price": lag(price).over(window), "older": lag(price, 2).over(window)}
    )
    return lagged.filter((old_price == col("older")) & (price != old_price)).select(
        *service_keys,
        "date",
        old_price,
        price,
        safe_divide(price - old_price, old_price).alias("change"),
    )


def _with_weighted_median(
    prices: DataFrame, keys: list[str], value: Column, output_col: str
) -> DataFrame:
    """Add each group's exact median of ``value``, weighted by ``count``. ``total`` holds the group's total weight."""
    prices = materialize(prices, "prices")
    cum_count = col("up_to")
    ranked = with_row_number(
        prices,
        keys,
        [value],
        range_bucket_id_if_large(prices, value),
        "up_to",
        weight="count",
    )
    middle = ranked.filter(
        (2 * cum_count >= col("total"))
        & (2 * (cum_count - col("count")) <= col("total"))
    )
    median = (F.min(value) + F.max(value)) * lit(Decimal("0.5"))
    return join_per_group(
        prices, middle.groupBy(*keys).agg(median.alias(output_col)), keys
    )


def unusual_charges(
    spend: DataFrame, mad_threshold: int = 6, min_rows: int = 10
) -> DataFrame:
    """Find charges more than ``mad_threshold`` median absolute deviations (MAD) above their category's median.

    The median and MAD are exact. They are computed from counts per distinct price, range-bucketed where a category
    has many prices. Non-outlier rows are then dropped at the scan, as far as ``prefilter_by_keys`` allows.
    """
    keys = ["budget_id", "category_name"]
    amount = col("amount_spent")
    median, mad = col("median"), col("deviation")
    prices = mark_for_shuffle_reuse(
        _filter_charges(spend).groupBy(*keys, amount).count()
    )
    with_total = join_per_group(
        prices, prices.groupBy(*keys).agg(F.sum("count").alias("total")), keys
    )
    with_median = _with_weighted_median(
        with_total.filter(col("total") >= min_rows), keys, amount, "median"
    )
    with_mad = _with_weighted_median(
        with_median, keys, F.abs(amount - median), "deviation"
    )
    above_threshold = with_mad.filter(
        (mad > 0) & (amount - median > mad_threshold * mad)
    )
    join_keys = [*keys, "amount_spent"]
    outliers = materialize(
        above_threshold.select(*join_keys, median, mad), "unusual-prices"
    )
    return join_per_group(
        prefilter_by_keys(_filter_charges(spend), outliers, join_keys),
        outliers,
        join_keys,
    ).select(
        "budget_id",
        "id",
        "date",
        "payee_name",
        "category_name",
        amount,
        median.cast("double").alias("median_amount"),
        mad.cast("double").alias("median_deviation"),
        safe_divide(amount - median, mad).alias("score"),
    )


def match_refunds(spend: DataFrame, max_days: int = 90) -> DataFrame:
    """Match each dated refund to the latest purchase with the same payee and amount, up to ``max_days`` earlier."""
    join_keys = ["budget_id", "payee_name", "refund_amount"]
    dated = spend.filter(col("date").isNotNull()).withColumn(
        "refund_amount", F.abs("amount_spent")
    )
    refunds = materialize(
        dated.filter(col("amount_spent") < 0).select(*join_keys, "id", "date"),
        "refunds",
    )
    purchases = prefilter_by_keys(_filter_charges(dated), refunds, join_keys)
    matched = join_as_of(
        refunds, "date", purchases, join_keys, struct("id", "date"), "purchase"
    )
    purchase = when(datediff("date", "purchase.date") <= max_days, col("purchase"))
    return matched.select(
        "budget_id",
        "id",
        "date",
        "payee_name",
        "refund_amount",
        purchase["id"].alias("purchase_id"),
        purchase["date"].alias("purchase_date"),
        datediff("date", purchase["date"]).alias("days_to_refund"),
    )
