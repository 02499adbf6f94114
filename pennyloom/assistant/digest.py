"""Compute the weekly spending digest and format it as chat messages."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    concat_ws,
    date_add,
    format_string,
    initcap,
    lit,
    lower,
    posexplode,
    sort_array,
    when,
    zeroifnull,
)

from pennyloom.assistant import tools
from pennyloom.assistant.wording import format_net_spending, format_table_pages
from pennyloom.functions.money import UNROUNDED_TYPE, dollars_spent
from pennyloom.operators.columns import mark_for_shuffle_reuse, union_all
from pennyloom.operators.joins import join_per_group

DIGEST_COLUMNS = [
    "budget_id",
    "week_start",
    "section",
    "row_no",
    "name",
    "total_dollars",
    "transaction_count",
]


def previous_week(today: date) -> tuple[date, date]:
    """Return the Monday and Sunday of the previous week, relative to ``today``."""
    monday = today - timedelta(days=today.weekday() + 7)
    return monday, monday + timedelta(days=6)


def _aggregate_totals(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("total_dollars").cast(UNROUNDED_TYPE).alias("total_dollars"),
        zeroifnull(F.sum("transaction_count")).alias("transaction_count"),
    )


def weekly_digest(
    ledger: DataFrame, today: date, payee_limit: int | None = tools.PAYEE_LIMIT
) -> DataFrame:
    """Summarize each budget's previous week in three sections: ``total``, ``category`` and ``payee``.

    All three share one aggregation. Only budget IDs are read from other weeks, to include budgets with no activity.
    """
    week_start, week_end = previous_week(today)
    unpivoted = ledger.filter(tools.is_active_between(week_start, week_end)).select(
        "budget_id",
        posexplode(array("category_name", "payee_name")).alias("is_payee", "name"),
        dollars_spent(col("amount")).alias("total_dollars"),
        lit(1).alias("transaction_count"),
    )
    totals_by_name = mark_for_shuffle_reuse(
        _aggregate_totals(unpivoted, "budget_id", "is_payee", "name")
    )
    categories = totals_by_name.filter("is_payee = 0")
    payees = totals_by_name.filter("is_payee = 1 AND name != ''")
    totals = _aggregate_totals(
        union_all([categories, ledger.select("budget_id")]), "budget_id"
    )
    sections = {
        "total": totals.withColumn("row_no", lit(1)),
        "category": tools.order_by_total_asc("name").number(categories, ["budget_id"]),
        "payee": tools.order_by_total_desc("name").number(
            payees, ["budget_id"], payee_limit
        ),
    }
    digest = union_all(
        df.withColumn("section", lit(name)) for name, df in sections.items()
    )
    return digest.withColumn("week_start", lit(week_start)).select(*DIGEST_COLUMNS)


def format_digest_messages(digest: DataFrame) -> DataFrame:
    """Format each budget's digest as a chat ``message`` with a headline, a category table and a payee table.

    Long tables are paginated across messages by ``part_no``. ``digest`` is read twice, so materialize it first.
    """
    section = col("section")
    week_start = col("week_start")
    part_no = col("part_no")
    total = col("total_dollars")
    count = col("transaction_count")
    table_rows = digest.filter(section != "total").withColumns(
        {"dollars": total, "heading": initcap(section)}
    )
    totals = digest.filter(section == "total").select(
        "budget_id", week_start, total, count
    )
    pages = format_table_pages(
        table_rows,
        ["budget_id"],
        totals.select("budget_id", total.alias("dollars"), count),
    )
    titled_table = format_string("\n*By %s*\n%s", lower("heading"), "table")
    parts = pages.groupBy("budget_id", part_no).agg(
        sort_array(collect_list(titled_table)).alias("tables")
    )

    title = format_string(
        "*Weekly summary: %s to %s*",
        week_start.cast("string"),
        date_add(week_start, 6).cast("string"),
    )
    headline = (
        when(count == 0, "No transactions were recorded.")
        .when(
            part_no == 1,
            concat(
                format_net_spending(total, count), lit(" Money in shows as negative.")
            ),
        )
        .otherwise("(continued)")
    )
    messages = join_per_group(totals, parts, ["budget_id"], "left").fillna(
        {"part_no": 1}
    )
    message = concat_ws("\n", title, headline, "tables").alias("message")
    return messages.select("budget_id", week_start, part_no, total, count, message)
