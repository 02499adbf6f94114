"""The five named queries. Each applies one set of arguments to all budgets.

They read the *raw* ledger: uncleared rows, income and transfers are included, names are not corrected, and amounts
are not rounded. Spending is positive.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    desc,
    isnull,
    lit,
    unix_date,
    when,
)

from pennyloom.functions.money import UNROUNDED_TYPE, dollars_spent
from pennyloom.functions.patterns import passes_filter
from pennyloom.functions.status import is_not_deleted
from pennyloom.operators.ranking import Ordering
from pennyloom.operators.series import range_bucket_id_if_large

PAYEE_LIMIT = 200
TRANSACTION_LIMIT = 20


def order_by_total_asc(name: str) -> Ordering:
    """Return the category ordering: total ascending (inflows first), nulls last."""
    total = col("total_dollars")
    sort_keys = [total.asc_nulls_last(), asc_nulls_last(name)]
    return Ordering(
        sort_keys,
        lambda df: range_bucket_id_if_large(
            df, total.isNull(), total, isnull(name), name
        ),
    )


def order_by_total_desc(name: str) -> Ordering:
    """Return the payee ordering: total descending, nulls first."""
    total = col("total_dollars")
    return Ordering(
        [total.desc_nulls_first(), col(name)],
        lambda df: range_bucket_id_if_large(df, -total, name),
    )


def order_by_date_desc() -> Ordering:
    """Return the transaction ordering: date descending, with ties broken by ``id``."""
    return Ordering(
        [desc("date"), col("id")],
        lambda df: range_bucket_id_if_large(df, -unix_date("date"), "id"),
    )


def is_active_between(start_date: date | str, end_date: date | str) -> Column:
    """Return whether a row is not deleted and falls within the inclusive date range."""
    return is_not_deleted() & col("date").between(start_date, end_date)


def _total_aggregates(condition: Column) -> list[Column]:
    return [
        F.sum(when(condition, dollars_spent(col("amount"))))
        .cast(UNROUNDED_TYPE)
        .alias("total_dollars"),
        count_if(condition).alias("transaction_count"),
    ]


def spending_by_category(
    ledger: DataFrame,
    start_date: date | str,
    end_date: date | str,
    category_filter: str | None = None,
) -> DataFrame:
    """Return net spending per category. Rows without a category form one group."""
    filtered = ledger.filter(
        is_active_between(start_date, end_date)
        & passes_filter("category_name", category_filter)
    )
    totals = filtered.groupBy("budget_id", "category_name").agg(
        *_total_aggregates(lit(True))
    )
    return order_by_total_asc("category_name").number(totals, ["budget_id"])


def spending_by_payee(
    ledger: DataFrame,
    start_date: date | str,
    end_date: date | str,
    payee_filter: str | None = None,
    limit: int | None = PAYEE_LIMIT,
) -> DataFrame:
    """Return the top ``limit`` payees by net spending. Rows without a payee name are excluded."""
    matches_payee = (col("payee_name") != "") & passes_filter(
        "payee_name", payee_filter
    )
    filtered = ledger.filter(is_active_between(start_date, end_date) & matches_payee)
    totals = filtered.groupBy("budget_id", "payee_name").agg(
        *_total_aggregates(lit(True))
    )
    return order_by_total_desc("payee_name").number(totals, ["budget_id"], limit)


def total_spending(
    ledger: DataFrame, start_date: date | str, end_date: date | str
) -> DataFrame:
    """Return total net spending. A budget with no transactions in the range has a null total and a count of 0."""
    return ledger.groupBy("budget_id").agg(
        *_total_aggregates(is_active_between(start_date, end_date))
    )


def recent_transactions(
    ledger: DataFrame,
    start_date: date | str,
    end_date: date | str,
    limit: int | None = TRANSACTION_LIMIT,
    category: str | None = None,
    payee_filter: str | None = None,
) -> DataFrame:
    """Return the ``limit`` most recent transactions."""
    matches_filters = passes_filter("category_name", category) & passes_filter(
        "payee_name", payee_filter
    )
    filtered = ledger.filter(is_active_between(start_date, end_date) & matches_filters)
    amount = dollars_spent(col("amount")).alias("amount_dollars")
    transactions = filtered.select(
        "budget_id", "id", "date", "payee_name", "category_name", amount, "memo"
    )
    return order_by_date_desc().number(transactions, ["budget_id"], limit).drop("id")


def date_range_available(ledger: DataFrame) -> DataFrame:
    """Return the earliest and latest transaction date, including deleted rows."""
    return ledger.groupBy("budget_id").agg(
        F.min("date").alias("min_date"), F.max("date").alias("max_date")
    )


TOOLS: dict[str, Callable[..., DataFrame]] = {
    tool.__name__: tool
    for tool in (
        spending_by_category,
        spending_by_payee,
        total_spending,
        recent_transactions,
        date_range_available,
    )
}


def run_query(ledger: DataFrame, name: str, **arguments: object) -> DataFrame:
    """Run one of the five queries by name."""
    if name not in TOOLS:
        raise ValueError(f"unknown query {name!r}; choose from {', '.join(TOOLS)}")
    return TOOLS[name](ledger, **arguments)
