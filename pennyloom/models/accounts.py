"""Usage profiles and balances of accounts and cards."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    desc_nulls_first,
    lit,
    posexplode,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from pennyloom.functions.money import (
    CENTS_TOTAL_TYPE,
    UNROUNDED_TYPE,
    dollars,
    sum_or_zero,
)
from pennyloom.functions.status import is_not_deleted, is_settled
from pennyloom.operators.columns import union_all
from pennyloom.operators.ranking import top_name_by

ACCOUNT_KEYS = ["budget_id", "account_id", "account_name"]


def _transaction_metrics(today: date) -> dict[str, Column]:
    """Return the per-transaction metric expressions, keyed by column name."""
    is_current_month = col("first_day_of_month") == today.replace(day=1)
    return {
        "spend": col("amount_spent"),
        "uses": lit(1),
        "month_spend": when(is_current_month, col("amount_spent")),
        "month_uses": when(is_current_month, 1),
        "first_date": col("date"),
        "last_date": col("date"),
    }


def _aggregate_metrics(condition: Column) -> list[Column]:
    """Return expressions that aggregate the metrics over the rows matching ``condition``."""

    def filtered_col(name: str) -> Column:
        return when(condition, col(name))

    return [
        F.sum(filtered_col("spend")).cast(CENTS_TOTAL_TYPE).alias("spend"),
        F.sum(filtered_col("uses")).alias("uses"),
        F.sum(filtered_col("month_spend")).cast(CENTS_TOTAL_TYPE).alias("month_spend"),
        F.sum(filtered_col("month_uses")).alias("month_uses"),
        F.min(filtered_col("first_date")).alias("first_date"),
        F.max(filtered_col("last_date")).alias("last_date"),
    ]


def card_usage(enriched: DataFrame, today: date) -> DataFrame:
    """Compute each account's lifetime and current-month totals, top payees and categories, and latest transaction.

    Transfers are the only type excluded, so income counts as negative spending. Accounts are keyed by id *and*
    name; if either is null, only the lifetime metrics are populated.

    No join is needed. Metrics are aggregated per payee and per category, then per account, with partial aggregation
    before each shuffle. The latest transaction (null dates rank first) is computed in a separate pass, so that its
    string columns are shuffled once per account rather than once per payee or category.
    """
    transactions = enriched.filter(
        ~col("deleted") & (col("transaction_type") != "transfer")
    )
    exploded = transactions.select(
        "*", posexplode(array("payee_name", "category_name")).alias("side", "name")
    )
    metrics_by_name = (
        exploded.withColumns(_transaction_metrics(today))
        .groupBy(*ACCOUNT_KEYS, "side", "name")
        .agg(*_aggregate_metrics(lit(True)))
    )
    recency_key = struct(
        (-unix_date("date")).alias("age"), "id", "payee_name", "amount_spent", "date"
    )
    latest_transactions = transactions.groupBy(*ACCOUNT_KEYS).agg(
        F.min(recency_key).alias("latest")
    )

    name, is_payee = col("name"), col("side") == 0
    accounts = (
        union_all([metrics_by_name, latest_transactions])
        .groupBy(*ACCOUNT_KEYS)
        .agg(
            F.min("latest").alias("latest"),
            top_name_by(name, col("spend"), is_payee).alias("payee"),
            top_name_by(name, col("uses"), is_payee).alias("usual_payee"),
            top_name_by(name, col("spend"), ~is_payee).alias("category"),
            top_name_by(
                name, col("month_spend"), ~is_payee & (col("month_uses") > 0)
            ).alias("month_category"),
            *_aggregate_metrics(is_payee),
        )
    )

    def null_if_key_missing(column: str) -> Column:
        return when(
            col("account_id").isNotNull() & col("account_name").isNotNull(), col(column)
        )

    return accounts.select(
        *ACCOUNT_KEYS,
        col("spend").alias("total_lifetime_spend"),
        col("uses").alias("total_lifetime_transaction_count"),
        col("last_date").alias("last_used_date"),
        col("first_date").alias("first_used_date"),
        datediff(lit(today), "last_date").alias("days_since_last_use"),
        null_if_key_missing("payee.name").alias("top_payee_name"),
        null_if_key_missing("payee.figure").alias("top_payee_spend"),
        null_if_key_missing("usual_payee.name").alias("top_payee_by_count_name"),
        null_if_key_missing("usual_payee.figure").alias(
            "top_payee_by_count_transactions"
        ),
        null_if_key_missing("latest.payee_name").alias("last_transaction_payee_name"),
        null_if_key_missing("latest.amount_spent").alias("last_transaction_amount"),
        null_if_key_missing("latest.date").alias("last_transaction_date"),
        zeroifnull(null_if_key_missing("month_spend")).alias("current_month_spend"),
        zeroifnull(null_if_key_missing("month_uses")).alias(
            "current_month_transaction_count"
        ),
        null_if_key_missing("category.name").alias("top_category_all_time"),
        null_if_key_missing("category.figure").alias("top_category_all_time_spend"),
        null_if_key_missing("month_category.name").alias("top_category_current_month"),
        null_if_key_missing("month_category.figure").alias(
            "top_category_current_month_spend"
        ),
    )


def last_used_first(usage: DataFrame) -> DataFrame:
    """Sort ``card_usage`` for display, most recently used first. This is a separate step because sorting shuffles."""
    return usage.orderBy(
        "budget_id", desc_nulls_first("last_used_date"), "account_id", "account_name"
    )


def account_balances(ledger: DataFrame) -> DataFrame:
    """Compute unrounded settled and pending balances and the last-used date per account id, excluding deleted rows."""
    amount = dollars(col("amount"))
    settled = is_settled().eqNullSafe(True)
    non_deleted = ledger.filter(is_not_deleted())
    return non_deleted.groupBy("budget_id", "account_id").agg(
        sum_or_zero(when(settled, amount), UNROUNDED_TYPE).alias("settled_balance"),
        sum_or_zero(when(~settled, amount), UNROUNDED_TYPE).alias("pending_balance"),
        count("*").alias("transaction_count"),
        F.max("date").alias("last_date"),
    )
