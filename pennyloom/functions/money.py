"""Exact decimal arithmetic for money. The ledger stores milliunits (1000 per dollar), and outflows are negative."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, try_divide

CENTS_TYPE = "decimal(18,2)"
CENTS_TOTAL_TYPE = "decimal(28,2)"
UNROUNDED_TYPE = "decimal(23,3)"


def dollars(milliunits: Column) -> Column:
    """Convert milliunits to unrounded dollars. Decimal multiplication avoids floating-point error."""
    return milliunits.cast("decimal(19,0)") * lit(Decimal("0.001"))


def dollars_spent(milliunits: Column) -> Column:
    """Convert milliunits to unrounded dollars, negated so that spending is positive."""
    return -dollars(milliunits)


def to_rounded_dollars(milliunits: Column) -> Column:
    """Convert milliunits to dollars and cents, rounding half away from zero."""
    return dollars(milliunits).cast(CENTS_TYPE)


def sum_or_zero(amount: Column | str, data_type: str) -> Column:
    """Sum ``amount``, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(amount), lit(0)).cast(data_type)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null for a zero denominator so that one bad row cannot fail the job."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def format_money(amount: Column) -> Column:
    """Format a dollar amount for chat messages, e.g. ``$1234.50`` or ``$-5.00``."""
    return concat(lit("$"), amount.cast(CENTS_TOTAL_TYPE).cast("string"))
