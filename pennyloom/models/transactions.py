"""Row-level transaction tables: staged, enriched, income and spend. None requires a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, dayofmonth, lower, month, when, year

from pennyloom import schemas
from pennyloom.functions import dates
from pennyloom.functions.money import to_rounded_dollars
from pennyloom.functions.patterns import matches, matches_any
from pennyloom.functions.status import is_not_deleted, is_settled
from pennyloom.rules import CategoryRules, PayeeRules

# Payee and category naming conventions used by the budgeting service and the banks.
TRANSFER_PAYEES = "transfer%"
INTEREST_PAYEES = ("%interest%", "%sav increase int paid%")
INCOME_CATEGORIES = "%ready to assign%"
CARD_FEE_CATEGORIES = "%💳%"
OPENING_BALANCE_PAYEE = "Starting Balance"

_UNCHANGED_FIELDS = [
    name for name in schemas.RECORD_FIELDS if name not in ("id", "date", "amount")
]

_SPEND_COLUMNS = [
    "budget_id",
    "id",
    "date",
    "first_day_of_month",
    "first_day_of_week",
    "year_month",
    "payee_name",
    "import_payee_name",
    "amount",
    "amount_spent",
    "cleared",
    "memo",
    "category_name",
    "account_name",
    "transaction_type",
    "load_timestamp_ct",
]
_INCOME_COLUMNS = [name for name in _SPEND_COLUMNS if name != "first_day_of_week"]


def stage_transactions(
    ledger: DataFrame, rules: PayeeRules = PayeeRules()
) -> DataFrame:
    """Filter the ledger to non-deleted, settled rows and correct their payee names."""
    return rules.correct(ledger.filter(is_not_deleted() & is_settled()))


def transaction_type() -> Column:
    """``transfer``, ``interest`` or ``non-transfer``, judged by the payee's name alone."""
    payee = lower("payee_name")
    return (
        when(matches(payee, TRANSFER_PAYEES), "transfer")
        .when(matches_any(payee, INTEREST_PAYEES), "interest")
        .otherwise("non-transfer")
    )


def enrich_transactions(
    staged: DataFrame,
    rules: CategoryRules = CategoryRules(),
    time_zone: str = dates.HOME_ZONE,
) -> DataFrame:
    """Add calendar columns, dollar amounts, the transaction type, fee labels and the local load time."""

    def label_category(label: str, *patterns: str) -> Column:
        return when(matches_any(col("lower_category"), patterns), label).otherwise(
            "other"
        )

    normalized = staged.withColumns(
        {
            "amount": to_rounded_dollars(col("amount")),
            "lower_category": lower("category_name"),
        }
    )
    return normalized.select(
        "budget_id",
        "id",
        "date",
        dates.month_start("date").alias("first_day_of_month"),
        dates.week_start("date").alias("first_day_of_week"),
        dates.year_month("date").alias("year_month"),
        year("date").alias("year"),
        month("date").alias("month"),
        dayofmonth("date").alias("day"),
        dates.weekday_name("date").alias("day_of_week"),
        "amount",
        (-col("amount")).alias("amount_spent"),
        *_UNCHANGED_FIELDS,
        transaction_type().alias("transaction_type"),
        label_category("recurring fees", *rules.recurring_fees).alias("fee_category"),
        label_category("subscription", *rules.subscriptions).alias(
            "subscription_category"
        ),
        label_category("credit card fee", CARD_FEE_CATEGORIES).alias(
            "credit_card_fee_category"
        ),
        dates.to_local_timestamp("load_timestamp", time_zone).alias(
            "load_timestamp_ct"
        ),
    )


def is_income() -> Column:
    """Match enriched rows that are income, including interest. Rows with a null payee or category never match."""
    return (
        matches(lower("category_name"), INCOME_CATEGORIES)
        & (col("payee_name") != OPENING_BALANCE_PAYEE)
        & (col("transaction_type") != "transfer")
    )


def is_spend() -> Column:
    """Match enriched rows that are spending, including refunds. Rows with a null payee or category never match."""
    return (
        ~matches(lower("category_name"), INCOME_CATEGORIES)
        & (col("payee_name") != OPENING_BALANCE_PAYEE)
        & (col("transaction_type") == "non-transfer")
    )


def income_rows(enriched: DataFrame) -> DataFrame:
    """Return the transactions classified as income."""
    return enriched.filter(is_income()).select(*_INCOME_COLUMNS)


def spend_rows(enriched: DataFrame) -> DataFrame:
    """Return the transactions classified as spending. Refunds have a negative ``amount_spent``."""
    return enriched.filter(is_spend()).select(*_SPEND_COLUMNS)
