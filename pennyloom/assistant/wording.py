"""Format result rows as chat text. Long tables are paginated across messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    format_string,
    lit,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from pennyloom.functions.text_tables import (
    format_money_cell,
    name_cell,
    format_text_table,
)

LINES_PER_MESSAGE = 200

# The heading that identifies a table of individual transactions.
TRANSACTIONS_HEADING = "Date"


def format_net_spending(total: Column, count: Column) -> Column:
    """Format a total and its transaction count as a sentence."""
    return format_string(
        "Net spending was %s over %d transaction(s).", format_money_cell(total), count
    )


def _format_summary_line(label: Column, count: Column, dollars: Column) -> Column:
    transaction_cells = array(
        label,
        format_string("%d transaction(s)", count),
        lit(""),
        format_money_cell(dollars),
    )
    aggregate_cells = array(label, count.cast("string"), format_money_cell(dollars))
    return when(col("heading") == TRANSACTIONS_HEADING, transaction_cells).otherwise(
        aggregate_cells
    )


def format_transaction_line() -> Column:
    """Format a row's ``date``, ``payee_name``, ``category_name`` and ``dollars`` as an array of table cells."""
    names = map(name_cell, ("payee_name", "category_name"))
    return array(col("date").cast("string"), *names, format_money_cell(col("dollars")))


def page_number(row_no: Column) -> Column:
    """Return the page number (``part_no``) for a row number."""
    return ceil(row_no / LINES_PER_MESSAGE).cast("int")


def format_table_pages(
    lines: DataFrame,
    keys: Sequence[str],
    totals: DataFrame,
    cells: Column | None = None,
) -> DataFrame:
    """Render the ``table`` text for each page (``part_no``) of each table, identified by ``keys`` and ``heading``.

    Each line has ``row_no``, ``dollars`` and ``transaction_count``, and shows its ``name`` unless ``cells`` is given.
    ``totals`` holds the same two metrics before any row limit. The last page ends with a remainder line for any
    omitted rows, followed by the grand total, so the lines always sum to that total.

    ``lines`` is read twice, so it should be materialized. Pages are not reshuffled after aggregation, even by a
    downstream join on ``keys``, ``heading`` and ``part_no``.
    """
    table_keys = [*keys, "heading"]
    heading = col("heading")
    dollars = col("dollars")
    count = col("transaction_count")
    line = coalesce(lit(cells), _format_summary_line(name_cell("name"), count, dollars))
    pages = lines.groupBy(*table_keys, page_number(col("row_no")).alias("part_no")).agg(
        sort_array(collect_list(struct("row_no", line.alias("cells"))))["cells"].alias(
            "body"
        ),
        F.sum(dollars).alias("page_dollars"),
        F.sum(count).alias("page_count"),
    )
    listed_totals = lines.groupBy(*table_keys).agg(
        page_number(F.max("row_no")).alias("parts"),
        zeroifnull(F.sum(dollars)).alias("listed_dollars"),
        F.sum(count).alias("listed_count"),
    )
    table_totals = listed_totals.join(totals, list(keys)).withColumn(
        "part_no", explode(sequence(lit(1), "parts"))
    )

    is_last_page = col("part_no") == col("parts")
    remainder_count = count - col("listed_count")
    remainder_label = when(heading == TRANSACTIONS_HEADING, "(earlier)").otherwise(
        "(all others)"
    )
    remainder_line = _format_summary_line(
        remainder_label, remainder_count, dollars - col("listed_dollars")
    )
    subtotal_line = _format_summary_line(
        lit("This page"), col("page_count"), col("page_dollars")
    )
    page_columns = {
        "body": concat(
            "body",
            array_repeat(
                remainder_line, (is_last_page & (remainder_count > 0)).cast("int")
            ),
        ),
        "footer": when(
            is_last_page, _format_summary_line(lit("Total"), count, dollars)
        ).otherwise(subtotal_line),
    }
    transaction_table = format_text_table(
        [TRANSACTIONS_HEADING, "Payee", "Category", "Amount"],
        col("body"),
        col("footer"),
        left_aligned=3,
    )
    aggregate_table = format_text_table(
        [heading, "Count", "Amount"], col("body"), col("footer")
    )
    joined = pages.join(table_totals, [*table_keys, "part_no"]).withColumns(
        page_columns
    )
    return joined.select(
        *table_keys,
        "part_no",
        when(heading == TRANSACTIONS_HEADING, transaction_table)
        .otherwise(aggregate_table)
        .alias("table"),
    )
