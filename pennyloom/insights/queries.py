"""Dashboard, charge insight and cross-budget benchmark queries over a snapshot directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pennyloom.insights import charges, dashboards, splits, yardsticks
from pennyloom.models import queries as models
from pennyloom.sources.dataset import SNAPSHOT_DAY, Dataset


def spend_dashboard_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spending by month and category, with subtotals at four coarser levels."""
    return dashboards.spend_rollup(models.spend_rows(spark, data_dir))


def fee_and_subscription_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly cost of recurring fees, subscriptions and card fees."""
    return dashboards.committed_costs(models.enrich_transactions(spark, data_dir))


def split_category_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly spending by category, with split transactions allocated to their line items.

    The other reports show a split under its parent's category, which says nothing about what was bought.
    """
    return splits.split_category_spend(models.stage_transactions(spark, data_dir))


def account_month_end_balances(
    spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DAY
) -> DataFrame:
    """Return each account's monthly inflow, outflow and closing balance."""
    return dashboards.month_end_balances(Dataset(spark, data_dir).ledger, today)


def trailing_30_day_spend(
    spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DAY
) -> DataFrame:
    """Return daily, trailing 30-day and month-to-date spending, without date gaps."""
    return dashboards.trailing_spend(models.spend_rows(spark, data_dir), today)


def spending_pace(
    spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DAY
) -> DataFrame:
    """Compare each category's month-to-date spending with its recent average and project the month's total."""
    return dashboards.spending_pace(models.spend_rows(spark, data_dir), today)


def duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate charges.

    They inflate the spend reports until their owner deletes them.
    """
    return charges.duplicate_charges(models.spend_rows(spark, data_dir))


def recurring_charges(
    spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DAY
) -> DataFrame:
    """Find monthly bills and subscriptions, and flag those that are still active.

    Detection uses only the intervals between charges, so it also catches those that no category rule covers.
    """
    return charges.recurring_charges(models.spend_rows(spark, data_dir), today)


def subscription_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """When subscriptions and recurring fees changed their price, and by how much."""
    return charges.price_changes(models.enrich_transactions(spark, data_dir))


def unusual_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find charges far above the median for their budget and category."""
    return charges.unusual_charges(models.spend_rows(spark, data_dir))


def match_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to the purchase that it most likely reverses."""
    return charges.match_refunds(models.spend_rows(spark, data_dir))


def category_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile purchase amount per category, across budgets.

    These serve as a benchmark for individual budgets. The rank error is within about 0.05%.
    """
    return yardsticks.category_spend_quantiles(models.spend_rows(spark, data_dir))


def distinct_payees_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct active payees and budgets per month, per year and over all time.

    The counts are estimates with a standard error of 0.8%.
    """
    return yardsticks.distinct_payees_by_period(models.spend_rows(spark, data_dir))


def frequent_payees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payees that account for at least 0.5% of all purchases.

    These benefit most from a correction rule shared by all budgets.
    """
    return yardsticks.frequent_payees(models.spend_rows(spark, data_dir))
