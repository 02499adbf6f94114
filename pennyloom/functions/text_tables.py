"""Aligned plain-text tables for chat messages. Each table row is an array of non-null strings, one per column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    coalesce,
    concat,
    concat_ws,
    greatest,
    length,
    lit,
    lpad,
    regexp_replace,
    repeat,
    rpad,
    size,
    transform,
    trim,
    when,
    zip_with,
)

from pennyloom.functions.money import format_money

_CODE_FENCE = "```"


def name_cell(name: Column | str, default: str = "(none)") -> Column:
    """Format a name on a single line, removing backticks that would close the code block."""
    sanitized = trim(regexp_replace(name, r"(?U)[\s`]+", " "))
    return when(sanitized != "", sanitized).otherwise(default)


def format_money_cell(amount: Column) -> Column:
    """Format a dollar amount, or return a dash if it is null."""
    return coalesce(format_money(amount), lit("-"))


def _update_column_widths(widths: Column, row: Column) -> Column:
    return zip_with(widths, row, lambda width, cell: greatest(width, length(cell)))


def _format_code_block(rows: Column, widths: Column, left_aligned: int) -> Column:
    separator = array_join(
        transform(widths, lambda width: repeat(lit("-"), width)), "  "
    )

    def pad_cell(cell: Column, col_index: Column) -> Column:
        width = widths[col_index]
        return when(col_index < left_aligned, rpad(cell, width, " ")).otherwise(
            lpad(cell, width, " ")
        )

    def format_row(row: Column, row_index: Column) -> Column:
        needs_separator = (row_index == 1) | (row_index == size(rows) - 1)
        return concat_ws(
            "\n",
            when(needs_separator, separator),
            array_join(transform(row, pad_cell), "  "),
        )

    return concat_ws(
        "\n", lit(_CODE_FENCE), transform(rows, format_row), lit(_CODE_FENCE)
    )


def format_text_table(
    headers: Sequence[str | Column], body: Column, footer: Column, left_aligned: int = 1
) -> Column:
    """Render ``headers``, the ``body`` rows and ``footer`` as a code block, with separator lines between the sections.

    The first ``left_aligned`` columns are left-aligned and the rest are right-aligned. Each column is padded to the
    width of its longest cell.
    """
    initial_widths = array_repeat(lit(0), len(headers))

    def render_table(rows: Column) -> Column:
        return aggregate(
            rows,
            initial_widths,
            _update_column_widths,
            lambda widths: _format_code_block(rows, widths, left_aligned),
        )

    all_rows = concat(array(array(*map(lit, headers))), body, array(footer))
    # ``transform`` binds the rows to a lambda variable, so they are evaluated once rather than per reference.
    return transform(array(all_rows), render_table)[0]
