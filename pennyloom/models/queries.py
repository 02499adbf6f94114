"""Queries that compute the derived tables on demand from a snapshot directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pennyloom.models import accounts, frequency, periods, transactions, utilities
from pennyloom.sources.dataset import SNAPSHOT_DAY, Dataset


def stage_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-deleted, settled transactions with corrected payee names.

    Reports build on this so that they count only bank-confirmed transactions and use one canonical name per payee.
    """
    dataset = Dataset(spark, data_dir)
    return transactions.stage_transactions(dataset.ledger, dataset.payee_rules)


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged transactions with calendar columns, dollar amounts, type, fee labels and local load time."""
    rules = Dataset(spark, data_dir).category_rules
    return transactions.enrich_transactions(stage_transactions(spark, data_dir), rules)


def _enrich_without_fee_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich transactions without loading category rules, for reports that do not use fee labels."""
    return transactions.enrich_transactions(stage_transactions(spark, data_dir))


def _repeat_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return haircut and gas purchases. Their reports do not use payees, so no rules are loaded."""
    staged = transactions.stage_transactions(Dataset(spark, data_dir).ledger)
    return frequency.repeat_purchases(transactions.enrich_transactions(staged))


def income_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions classified as income."""
    return transactions.income_rows(_enrich_without_fee_labels(spark, data_dir))


def spend_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions classified as spending, including refunds."""
    return transactions.spend_rows(_enrich_without_fee_labels(spark, data_dir))


def monthly_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total income per budget and month."""
    return periods.monthly_income(income_rows(spark, data_dir))


def monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total spending per budget and month."""
    return periods.monthly_spend(spend_rows(spark, data_dir))


def monthly_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return savings and savings rate per budget for each month with income.

    For a month with no spending, savings are null rather than equal to the full income.
    """
    return periods.savings_from_transactions(
        _enrich_without_fee_labels(spark, data_dir)
    )


def weekly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spending per budget and week, with the change from the previous week with data and the top payee."""
    return periods.weekly_spend(spend_rows(spark, data_dir))


def card_usage(
    spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DAY
) -> DataFrame:
    """Return a usage profile for each account.

    The profile shows which cards are inactive and what each active card is mainly used for.
    """
    return accounts.card_usage(_enrich_without_fee_labels(spark, data_dir), today)


def account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's settled balance, pending balance and last-used date."""
    return accounts.account_balances(Dataset(spark, data_dir).ledger)


def utility_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each utility bill with the same payee's bills at lags 1 and 12.

    For monthly bills, these are the month-over-month and year-over-year changes.
    """
    return utilities.utility_trends(
        _enrich_without_fee_labels(spark, data_dir),
        Dataset(spark, data_dir).category_rules,
    )


def transaction_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time between consecutive purchases in each haircut and gas category."""
    return frequency.transaction_frequency(_repeat_purchases(spark, data_dir))


def next_projected_date(
    spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DAY
) -> DataFrame:
    """Project the date of the next haircut or gas purchase.

    The projection is the latest purchase date plus the mean gap over the last four years.
    """
    return frequency.next_projected_date(_repeat_purchases(spark, data_dir), today)


def projection_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error of the next-purchase projection against historical purchases."""
    return frequency.projection_backtest(_repeat_purchases(spark, data_dir))
